"""Duplicate customers against a comparison of all pairs. Names and addresses are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillroll.functions.graph import group_roots
from tillroll.operators import duplicates
from tillroll.operators.duplicates import comparable, duplicate_customers, own_parts, parts_to_find

SCHEMA = "customer_id long, first_name string, last_name string, address string, zip string"


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _slip(text, draw):
    for _ in range(draw.randrange(4)):
        at = draw.randrange(len(text) + 1)
        text = text[:at] + draw.choice(["", "x", "a"]) + text[at + draw.randrange(2):]
    return text


def _expected(rows):
    group = {i: i for i, *_ in rows}
    known = [(i, " ".join(f"{first} {last}".split()), " ".join(address.split()), code) for i, first, last, address, code in rows if None not in (first, address, code)]
    for i, *a in known:
        for j, *b in known:
            if a[2] == b[2] and group[i] != group[j] and _edits(a[0], b[0]) <= 2 and _edits(a[1], b[1]) <= 2:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    sizes = [*group.values()]
    return sorted((i, g, sizes.count(g)) for i, g in group.items() if sizes.count(g) > 1)


@pytest.mark.parametrize("crowded", [200, 5, 1])
def test_equals_a_comparison_of_all_pairs(spark, crowded):
    draw = random.Random(4)
    people = [(draw.choice(["anna", "bo", "carla"]), draw.choice(["li", "smith", "smythe"]), f"{draw.randrange(10, 99)} oak st") for _ in range(40)]
    rows = [(i, *(_slip(x, draw) for x in draw.choice(people)), draw.choice(["1", "1", "1", "2"])) for i in range(300)]
    rows += [(300, None, "li", "1 oak st", "1"), (301, "anna", "li", "1 oak st", None), (302, "", "", "", "1"), (303, "", "", "", "1")]
    found = duplicate_customers(spark.createDataFrame(rows, SCHEMA), crowded=crowded)
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_case_accents_and_spaces_do_not_count(spark):
    rows = spark.createDataFrame([(" \tJosé  ÅNGSTRÖM  ",), ("josé angstrom",), ("İlker Ǖ",)], "t string")
    assert [r[0] for r in rows.select(comparable("t")).collect()] == ["jose angstrom", "jose angstrom", "ilker u"]


def test_a_part_of_every_close_text_is_looked_for(spark):
    draw = random.Random(6)
    pairs = [(t, _slip(t, draw)) for t in ("".join(draw.choices("abc", k=draw.randrange(12))) for _ in range(2000))]
    pairs = [(a, b) for a, b in pairs if _edits(a, b) <= 2]
    missed = spark.createDataFrame(pairs, "a string, b string").where(~F.arrays_overlap(parts_to_find("a"), own_parts("b")))
    assert missed.collect() == []


def test_no_customers(spark):
    assert duplicate_customers(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_name_entries_by_short_keys(spark, monkeypatch):
    rows = [(1, "anna", "li", "10 oak st", "1"), (2, "ana", "li", "10 oak st", "1")]
    seen = []
    monkeypatch.setattr(duplicates, "group_roots", lambda links: seen.append(links) or group_roots(links))
    assert sorted(map(tuple, duplicate_customers(spark.createDataFrame(rows, SCHEMA)).collect())) == [(1, 1, 2), (2, 1, 2)]
    assert [tuple(r) for r in seen[0].select(F.octet_length("a"), F.octet_length("b")).collect()] == [(16, 16)]
