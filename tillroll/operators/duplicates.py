"""Customers who were entered more than once under slightly different names or addresses.

Only entries that can match are compared. Entries of one zip code meet each other; a crowded zip code is split by parts of
the names, and a crowded part by parts of the addresses. The split loses nothing: of two texts at most two edits apart, one
of three parts is found unchanged in the other, and only few places come into question for it.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.graph import group_roots

MAX_EDITS = 2
CROWDED = 200  # entries that are still compared with each other


def _accented() -> dict[str, str]:
    """Letters with marks that are one character, with their base letters."""
    plain = {chr(c): "".join(x for x in unicodedata.normalize("NFD", chr(c)) if not unicodedata.combining(x)) for c in range(0xC0, 0x3100)}
    return {letter: base for letter, base in plain.items() if len(base) == 1 and base != letter}


_ACCENTED = _accented()


def comparable(text: str | Column) -> Column:
    """A text without case, accents, outer white space and repeated spaces."""
    base = F.translate(F.lower(text), "".join(_ACCENTED), "".join(_ACCENTED.values()))
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(base, r"\p{M}+", ""), r"(?U)^\s+|\s+$", ""), " {2,}", " ")


def _part(text: str, start: str, length: str) -> str:
    """SQL for the ``i``-th part of a text of ``length`` characters, taken from ``text`` at ``start``."""
    return f"concat_ws(':', {length}, i, substring({text}, int({start}) + 1, int((i + 1) * {length} div {MAX_EDITS + 1} - i * {length} div {MAX_EDITS + 1})))"


def own_parts(text: str) -> Column:
    """The parts of a text, each marked with the text's length and the number of the part."""
    length = f"char_length({text})"
    return F.expr(f"transform(sequence(0, {MAX_EDITS}), i -> {_part(text, f'i * {length} div {MAX_EDITS + 1}', length)})")


def parts_to_find(text: str, longest: int = MAX_EDITS) -> Column:
    """What :func:`own_parts` gives for at least one part of every text within ``MAX_EDITS`` edits that is at most
    ``longest`` characters longer. A part moves by no more than the edits before it, nor by more than those after it."""
    length, at = f"char_length({text})", f"i * l div {MAX_EDITS + 1}"
    low = f"greatest(0, {at} - i, {at} + {length} - l - ({MAX_EDITS} - i))"
    high = f"least({length} - ((i + 1) * l div {MAX_EDITS + 1} - {at}), {at} + i, {at} + {length} - l + ({MAX_EDITS} - i))"
    starts = f"if({low} <= {high}, sequence({low}, {high}), array())"
    return F.expr(f"array_distinct(flatten(transform(sequence(greatest(0, {length} - {MAX_EDITS}), {length} + {longest}), "
                  f"l -> flatten(transform(sequence(0, {MAX_EDITS}), i -> transform({starts}, s -> {_part(text, 's', 'l')}))))))")


def _by_parts(rows: DataFrame, column: str, longest: int) -> DataFrame:
    """The same rows in smaller blocks, one for each part of a column that they have or look for."""
    parts = F.when(F.col("seeks"), parts_to_find(column, longest)).otherwise(own_parts(column))
    return rows.withColumn("part", F.explode(parts)).withColumn("block", F.concat_ws("|", "block", "part")).drop("part")


def _split(rows: DataFrame, crowded: int) -> tuple[DataFrame, DataFrame]:
    """The rows of blocks with few entries, and those of the others."""
    full = rows.where("NOT seeks").groupBy("block").count().where(F.col("count") > crowded).select("block")
    return rows.join(full, "block", "left_anti"), rows.join(full, "block", "left_semi")


def _close(rows: DataFrame) -> DataFrame:
    """Pairs of one block whose names and addresses are close."""
    a, b = (rows.where(side).select("block", *(F.col(c).alias(f"{c}_{end}") for c in ("entry", "name", "address")))
            for side, end in (("seeks", "a"), ("NOT seeks", "b")))
    edits = [f"levenshtein({c}_a, {c}_b, {MAX_EDITS}) >= 0" for c in ("name", "address")]
    return a.join(b, "block").where(" AND ".join(["entry_a <> entry_b", *edits])).select(
        F.least("entry_a", "entry_b").alias("a"), F.greatest("entry_a", "entry_b").alias("b"))


def similar_pairs(entries: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """All pairs ``a``, ``b`` of entries (``entry``, ``zip``, ``name``, ``address``) with one zip code whose names and
    addresses are each at most two edits apart."""
    roles = F.explode(F.array(F.lit(True), F.lit(False)))  # each entry looks for others and can be found
    by_zip, crowds = _split(entries.select(F.col("zip").alias("block"), "entry", "name", "address", roles.alias("seeks")), crowded)
    by_name, crowds = _split(_by_parts(crowds, "name", longest=0), crowded)  # the longer name looks for the shorter one
    by_address = _by_parts(crowds, "address", longest=MAX_EDITS)
    return _close(by_zip).union(_close(by_name)).union(_close(by_address)).distinct()


def duplicate_customers(entries: DataFrame, *more: str, crowded: int = CROWDED) -> DataFrame:
    """``customer_id``, the columns named in ``more``, ``group_id`` (the group's smallest customer_id) and ``group_size`` for
    entries that match others, directly or through a chain of matches.

    Entries without a name, address or zip code match nothing.
    """
    compared = entries.select("customer_id", *more, "zip", comparable(F.concat("first_name", F.lit(" "), "last_name")).alias("name"),
                              comparable("address").alias("address")).dropna(subset=["zip", "name", "address"])
    compared = compared.withColumn("entry", F.unhex(F.md5(F.concat_ws("\n", "zip", "name", "address").cast("binary"))))
    texts = compared.select("entry", "zip", "name", "address").dropDuplicates(["entry"])
    roots = group_roots(similar_pairs(texts, crowded))
    rooted = compared.select("customer_id", *more, "entry").join(roots.withColumnRenamed("node", "entry"), "entry", "left").withColumn(
        "root", F.coalesce("root", "entry"))
    groups = rooted.groupBy("root").agg(F.min("customer_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return rooted.join(groups, "root").select("customer_id", *more, "group_id", "group_size")
