"""Shows how the sources of a language differ in their words: which sources are most unlike, and which words set each apart.

Terms that occur equally often in a source and equally often in its language get the same value, so values are computed
and ranked for these cells, each with its number of terms. Only the cells that reach the top ranks are turned back into
terms.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import stored, texts_of

MIN_DOCUMENTS = 10  # of a language, for a term to count
TOP_TERMS = 10
COUNTED_TERMS = 300_000  # that a task keeps before it hands their counts on
_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_TO_TERMS = bytes(c if c in _LETTERS else 32 for c in range(256)).lower()


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``documents`` that have it. Terms are runs of letters and of
    any characters beyond ASCII; only A to Z are made lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict = defaultdict(lambda: (Counter(), Counter()))
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.translate(_TO_TERMS).split()
                occurrences, holders = groups[lang, source]
                size -= len(holders)
                occurrences.update(terms)
                holders.update(set(terms))
                size += len(holders)
                if size > COUNTED_TERMS:
                    yield from _rows(groups)
                    groups.clear()
                    size = 0
        yield from _rows(groups)

    texts = _with_groups(documents).select("lang", "source", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "lang string, source string, term binary, n long, documents long").groupBy(
        "lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _rows(groups: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), (occurrences, holders) in groups.items():
        columns = [pa.repeat(pa.scalar(lang), len(occurrences)), pa.repeat(pa.scalar(source), len(occurrences)), pa.array(list(occurrences), pa.binary()),
                   pa.array(list(occurrences.values()), pa.int64()), pa.array([holders[t] for t in occurrences], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])


def _with_groups(documents: DataFrame) -> DataFrame:
    return texts_of(documents, *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")))


def _share(count: str, total: str, terms: str = "terms") -> Column:
    """How much of a group's text a term makes up, in billionths, with two more occurrences of every term."""
    return F.expr(f"1 + (1000000000 * cast({count} + 2 AS decimal(20,0))) div cast({total} + 2 * {terms} AS decimal(20,0))")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))")


def audit_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair`` the items are the other sources of
    the language, by how much they differ; in part ``term`` the words most typical of the source.

    A null text, language or source is empty. Sources without terms have pairs, all of value 0 if the language has no
    common terms either. Equal values rank by the item's bytes.
    """
    counts = stored(term_counts(documents), "term_counts")
    common = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")).where(
        F.col("documents") >= min_documents).drop("documents"), "common_terms")
    kept = stored(counts.drop("documents").join(common, ["lang", "term"]), "kept_terms")
    languages = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own_terms"))
    groups = stored(_with_groups(documents).select("lang", "source").distinct().join(languages, "lang", "left").join(
        sizes, ["lang", "source"], "left").fillna(0), "sources")

    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    pairs = source_pairs(kept, groups).withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(by_value))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select(columns).union(typical_terms(kept, groups, top_terms).withColumn("part", F.lit("term")).select(columns))


def typical_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms with the ``top`` values of each source, with their ``rank``."""
    cell = ["lang", "source", "n", "lang_n"]
    cells = kept.groupBy(cell).agg(F.count("*").alias("cell_terms")).join(groups, ["lang", "source"]).select(
        *cell, "cell_terms", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")).where("p > q").select(
        *cell, "cell_terms", _difference("p", "q").alias("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("cell_terms").alias("value_terms"))
    highest = Window.partitionBy("lang", "source").orderBy(F.col("value").desc())
    # A value has at least one term, so no value after the first few can reach the top; the sum goes over these.
    best = values.withColumn("nth", F.row_number().over(highest)).where(F.col("nth") <= top).withColumn(
        "before", F.coalesce(F.sum("value_terms").over(highest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).where(F.col("before") < top)
    chosen = cells.join(best.select("lang", "source", "value", "before"), ["lang", "source", "value"])
    same_value = Window.partitionBy("lang", "source", "value").orderBy("term")
    return kept.join(chosen, cell).withColumn("nth", F.row_number().over(same_value)).where(F.col("nth") <= top).withColumn(
        "rank", (F.col("before") + F.col("nth")).cast("int")).where(F.col("rank") <= top).withColumnRenamed("term", "item")


def source_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (each other source of the language) and ``value``.

    For two sources, terms are counted by how often they occur in each. Those that only one source has follow from its
    own counts, so only the terms of both meet in a join.
    """
    def ends(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        own = [c for c in df.columns if c not in ("lang", "term")]
        return df.withColumnsRenamed({c: f"{c}_a" for c in own}), df.withColumnsRenamed({c: f"{c}_b" for c in own})

    a, b = ends(kept.select("lang", "term", "source", "n"))
    both = a.join(b, ["lang", "term"]).where("source_a < source_b").groupBy("lang", "source_a", "source_b", "n_a", "n_b").agg(F.count("*").alias("m"))
    # Terms of both were also counted for each source alone.
    both = both.select("lang", "source_a", "source_b", F.expr(
        "inline(array(struct(n_a, n_b, m), struct(n_a, 0L AS n_b, -m AS m), struct(0L AS n_a, n_b, -m AS m), struct(0L AS n_a, 0L AS n_b, m)))"))

    a, b = ends(groups.select("lang", "source", "total", "own_terms", "terms"))
    pairs = a.join(b, "lang").where("source_a < source_b").select(
        "lang", "source_a", "source_b", "total_a", "total_b", "own_terms_a", "own_terms_b", F.col("terms_a").alias("terms"))
    alone = kept.groupBy("lang", "source", "n").agg(F.count("*").alias("m"))
    zero = F.lit(0).cast("long")
    pair = ["lang", "source_a", "source_b"]
    cells = both.union(
        pairs.join(alone.withColumnRenamed("source", "source_a"), ["lang", "source_a"]).select(*pair, "n", zero, "m")).union(
        pairs.join(alone.withColumnRenamed("source", "source_b"), ["lang", "source_b"]).select(*pair, zero, "n", "m")).union(
        pairs.select(*pair, zero, zero, F.expr("terms - own_terms_a - own_terms_b")))
    values = cells.groupBy(*pair, "n_a", "n_b").agg(F.sum("m").alias("m")).where("m > 0").join(pairs, pair).select(
        *pair, "m", _share("n_a", "total_a").alias("p"), _share("n_b", "total_b").alias("q")).groupBy(pair).agg(
        F.sum(F.col("m") * _difference("p", "q")).alias("value"))
    values = pairs.select(pair).join(values, pair, "left").fillna(0, ["value"])
    return values.select("lang", F.expr(
        "inline(array(struct(source_a AS source, source_b AS item, value), struct(source_b AS source, source_a AS item, value)))"))
