"""Exact duplicates against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import re

from tillroll.llm.exact_duplicates import drop_duplicates, mark_duplicates

SCHEMA = "doc_id long, text string, keep_id string, salt int"
TEXTS = ["a b", "a  b", "a\t\x0bb", " a b", "", None, "a\xa0b", "A b", "long " * 30_000, "long  " * 30_000]


def _documents(spark, texts):
    return spark.createDataFrame([(9 - i, t, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_groups_equal_texts(spark):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(9 - i)
    expected = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in mark_duplicates(_documents(spark, TEXTS)).collect()} == expected


def test_keeps_one_document_of_each_group_with_all_columns(spark):
    kept = drop_duplicates(_documents(spark, TEXTS))
    assert kept.columns == ["doc_id", "text", "keep_id", "salt"]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 6, 7]


def test_one_row_stays_of_each_group_without_ids_or_with_repeated_ones(spark):
    rows = [(None, "a"), (None, "b"), (None, "b"), (1, "a"), (1, "a"), (2, "a"), (1, "c"), (None, None), (3, "")]
    kept = drop_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a"), (1, "c"), (3, ""), (None, "b")]


def test_a_third_of_all_rows_with_one_text(spark):
    rows = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same text', concat('text ', id)) as text")
    found = mark_duplicates(rows).where("group_size > 1").groupBy("keep_id", "group_size").count().collect()
    assert [tuple(r) for r in found] == [(0, 1000, 1000)]


def test_empty_table(spark):
    assert mark_duplicates(_documents(spark, [])).count() == 0
