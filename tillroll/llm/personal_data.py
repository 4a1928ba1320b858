"""Finds e-mail addresses, IP addresses, card numbers and phone numbers in texts, with DataFrame functions only.

Strict patterns give spans that always count. Looser forms, such as national phone numbers, are only candidates. Three
labelers vote on every candidate: its format, lists of known prefixes and endings, and the words before it.
Expectation-maximisation weighs the labelers against each other without labelled data; its verdicts train a naive Bayes
classifier over features of the span, which decides on the candidates of looser forms.
"""

from __future__ import annotations

from itertools import chain
from math import exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import stored, texts_of

KINDS = ["email", "ip", "card", "phone"]
ACCEPT_FROM = 0.9
EM_ROUNDS = 50

# Form: kind, whether it is strict, what a text must contain, characters to mask first, and the pattern. Masking puts one
# character in the place of separators that stand together, which ends a match there; it keeps patterns free of nested
# repetition, whose cost and stack depth grow with a text.
_LOCAL = r"A-Za-z0-9._%+-"
FORMS = {
    "email": ("email", True, r"@", (r"(?<=\.)\.|\.(?=\.)", "_"),
              rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++\.[A-Za-z0-9-][A-Za-z0-9.-]*(?<!\.)"),
    "ip": ("ip", True, r"[0-9]\.[0-9]", None, r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("card", True, r"[0-9](?:[ -]?[0-9]){11}", (r"(?<=[ -])[ -]|[ -](?=[ -])", "x"), r"[0-9][0-9 -]*(?<![ -])"),
    "phone": ("phone", True, r"\+[0-9]", None, r"\+[0-9][ ().0-9-]+[0-9]"),
    "spelled email": ("email", False, r"(?i)[(\[]at[)\]]", None,
                      rf"(?i)(?<![{_LOCAL}])[{_LOCAL}]++ ?[(\[]at[)\]] ?[a-z0-9-]++ ?(?:\.|[(\[]dot[)\]]) ?[a-z]{{2,}}+"),
    "national phone": ("phone", False, r"[0-9]{3}[ .-][0-9]{4}", None, r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
}
_CUES = {
    "email": r"e-?mail|mail|contact|write|reach", "ip": r"\bip\b|address|host|server|login|client",
    "card": r"card|visa|credit|debit|payment|account", "phone": r"phone|\btel\b|call|mobile|cell|fax|contact|reach",
}
_KNOWN = {
    "email": r"(?i)[. \])](com|org|net|edu|gov|info|io|co|uk|de|fr|es|it|nl|eu|us|ca|au|ch|at)$",
    "ip": r"^(?!(0|127|22[4-9]|2[3-5][0-9])\.)", "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)", "phone": r"^\+?(1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1-6]|9[0-8])|^\(?[2-9]",
}


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the numbers of strict spans ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``,
    ``base_sha256`` of the list of strict spans, and ``spans``, the list of all.

    A list has ``kind:start:end`` in code points, end exclusive, by start and kind, joined by commas. Null texts are
    empty. Rows that repeat a doc_id keep a row each.
    """
    found = stored(candidates(documents), "candidates")
    accepted = found.withColumn("counts", F.col("strict") | (_span_chance(found) >= ACCEPT_FROM))
    near = Window.partitionBy("row").orderBy("start", "place")
    strict_end, strict_start = F.when(F.col("strict"), F.col("end")), F.when(F.col("strict"), F.col("start"))
    before = F.coalesce(F.max(strict_end).over(near.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.min(strict_start).over(near.rowsBetween(1, Window.unboundedFollowing))
    free = (before <= F.col("start")) & (after.isNull() | (after >= F.col("end")))
    kept = accepted.withColumn("counts", F.col("counts") & (F.col("strict") | free))
    span = F.struct("start", "place", F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), F.col("place") + 1), "start", "end").alias("span"))

    def joined(condition: str) -> Column:
        return F.array_join(F.sort_array(F.collect_list(F.when(F.expr(condition), span)))["span"], ",")

    return kept.groupBy("row", "doc_id").agg(
        *(F.count_if(F.col("strict") & (F.col("place") == i)).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(joined("strict"), 256).alias("base_sha256"), joined("counts").alias("spans")).drop("row")


def candidates(documents: DataFrame) -> DataFrame:
    """A row for each span of any form, with its place, text and the text before it; documents without one keep a row."""
    texts = texts_of(documents).withColumn("row", F.monotonically_increasing_id())
    forms = [_matches(F.col("text"), form, *spec) for form, spec in FORMS.items()]
    rows = texts.select("row", "doc_id", F.explode_outer(F.concat(*forms)).alias("m")).select("row", "doc_id", "m.*")
    so_far = Window.partitionBy("row", "form").orderBy("i")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
    digits = F.regexp_replace("match", "[^0-9]", "")
    valid = (F.when(F.col("form") == "ip", F.forall(F.split("match", r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
             .when(F.col("form") == "card", F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False))
             .when(F.col("form") == "phone", F.length(digits).between(9, 15)).otherwise(True))
    strict = F.col("form").isin([form for form, spec in FORMS.items() if spec[1]])
    place = F.coalesce(*(F.when(F.col("form").isin([f for f, spec in FORMS.items() if spec[0] == kind]), i) for i, kind in enumerate(KINDS)))
    # A strict match that fails its check is no span, but its document keeps a row.
    checked = placed.select("row", "doc_id", "form", "match", "left", "start", "end", place.alias("place"), strict.alias("strict"), valid.alias("valid"))
    nothing = F.col("form").isNull() | ~F.col("valid")
    return checked.select("row", "doc_id", *(F.when(~nothing, F.col(c)).alias(c) for c in ("form", "match", "left", "start", "end", "place")),
                          F.coalesce(F.col("strict") & F.col("valid"), F.lit(False)).alias("strict"))


def _matches(text: Column, form: str, kind: str, strict: bool, needs: str, mask: tuple[str, str] | None, pattern: str) -> Column:
    """An array of the matches of a form, each with the length and the end of the text between it and the one before."""
    source = F.regexp_replace(text, *mask) if mask else text
    zipped = F.arrays_zip(F.split(source, pattern, -1).alias("gap"), F.regexp_extract_all(source, F.lit(pattern), 0).alias("match"))
    rows = F.transform(zipped, lambda x, i: F.struct(F.lit(form).alias("form"), i.alias("i"), F.length(x["gap"]).alias("gap"), F.right(x["gap"], F.lit(40)).alias("left"), x["match"].alias("match")))
    found = F.filter(rows, lambda x: x["match"].isNotNull())
    return F.when(text.rlike(needs), found).otherwise(F.filter(F.array(F.struct(
        F.lit(form).alias("form"), F.lit(0).alias("i"), F.lit(0).alias("gap"), F.lit("").alias("left"), F.lit("").alias("match"))), lambda x: F.lit(False)))


def _luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _votes() -> dict[str, Column]:
    """What each labeler says of a candidate: 1 for, -1 against, 0 if it can't tell."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("place") + 1)

    def of_kind(column: Column, patterns: dict[str, str]) -> Column:
        return F.coalesce(*(F.when(kind == k, column.rlike(p)) for k, p in patterns.items()))

    return {
        "format": F.when(F.col("strict"), 1).when((F.length(digits) > 3) & digits.rlike(r"^(\d)\1*$"), -1).otherwise(0),
        "gazetteer": F.when(of_kind(F.col("match"), _KNOWN), 1).otherwise(-1),
        "context": F.when(of_kind(F.lower("left"), _CUES), 1).when(F.col("left").rlike(r"[0-9#=]\s*$"), -1).otherwise(0),
    }


def _span_chance(found: DataFrame) -> Column:
    """The classifier, as a column of the chance that a candidate is personal data."""
    spans = found.where("form is not null")
    votes = _votes()
    features = {"form": F.col("form"), "length": F.least(F.length("match") / 4, F.lit(9)).cast("int").cast("string"),
                "before": F.regexp_extract("left", r"(\S?)\s*$", 1).rlike("[A-Za-z:,(]").cast("string")}
    # Both groupings have a few hundred groups at most.
    counts = [tuple(r) for r in spans.groupBy(*(v.alias(k) for k, v in votes.items())).count().collect()]
    verdicts = label_model([r[:-1] for r in counts], [r[-1] for r in counts])
    verdict = _lookup({",".join(map(str, pattern)): p for pattern, p in verdicts.items()}, F.concat_ws(",", *votes.values()), 0.5)
    sums = spans.select(verdict.alias("p"), *(v.alias(k) for k, v in features.items())).groupBy(*features).agg(F.sum("p"), F.count("*")).collect()
    yes, no = sum(r[-2] for r in sums) + 1, sum(r[-1] - r[-2] for r in sums) + 1
    odds = F.lit(log(yes / no))
    for at, (name, column) in enumerate(features.items()):
        values = {r[at] for r in sums}
        weights = {v: log((sum(r[-2] for r in sums if r[at] == v) + 1) / yes) - log((sum(r[-1] - r[-2] for r in sums if r[at] == v) + 1) / no) for v in values}
        odds = odds + _lookup(weights, column, 0.0)
    return F.coalesce(1 / (1 + F.exp(-odds)), F.lit(0.0))


def _lookup(values: dict[str, float], key: Column, default: float) -> Column:
    return F.coalesce(F.create_map(*map(F.lit, chain(*values.items())))[key], F.lit(default)) if values else F.lit(default)


def label_model(patterns: list[tuple[int, ...]], counts: list[int]) -> dict[tuple[int, ...], float]:
    """The chance of "yes" for each pattern of votes, by expectation-maximisation over how often it occurs.

    Each labeler has its own chances to vote either way on true and on false candidates; it starts as mostly right.
    """
    chance = {p: 1 / (1 + exp(-sum(p))) for p in patterns}
    for _ in range(EM_ROUNDS if patterns else 0):
        yes = sum(chance[p] * n for p, n in zip(patterns, counts)) + 1
        no = sum((1 - chance[p]) * n for p, n in zip(patterns, counts)) + 1
        ratios = []
        for at in range(len(patterns[0])):
            ratios.append({})
            for vote in (-1, 0, 1):
                same = [(chance[p], n) for p, n in zip(patterns, counts) if p[at] == vote]
                prior = exp(vote) / (1 + exp(vote))
                ratios[-1][vote] = log((sum(c * n for c, n in same) + prior) / yes) - log((sum((1 - c) * n for c, n in same) + 1 - prior) / no)
        chance = {p: 1 / (1 + exp(-max(-500, min(500, log(yes / no) + sum(r[v] for r, v in zip(ratios, p)))))) for p in patterns}
    return chance
