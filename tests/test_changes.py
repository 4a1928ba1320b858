"""Changes between two loads, found and applied. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tillroll import schema as S
from tillroll.operators.changes import apply_changes, table_changes, write_changes

DAY = dt.date(2024, 5, 1)


def _review(key, rating=5, text="fine", day=DAY):
    return key, 10, 20, rating, text, day


OLD = [_review(1), _review(2), _review(3, text=None), _review(4), _review(5, 4, None), _review(None)]
NEW = [_review(2), _review(3, text=""), _review(4, 1, None, None), _review(5, 4, None), _review(6, text=None), _review(None, 3)]


def _reviews(spark, rows):
    return spark.createDataFrame(rows, S.SCHEMAS[S.REVIEWS]).repartition(3)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_finds_every_difference_and_its_columns(spark):
    found = table_changes(_reviews(spark, OLD), _reviews(spark, NEW), "review_id")
    assert {r.review_id: (r.change, r.changed_columns) for r in found.collect()} == {
        1: ("removed", []), 3: ("changed", ["review_text"]), 4: ("changed", ["rating", "review_text", "review_date"]),
        6: ("added", []), None: ("changed", ["rating"])}


@pytest.mark.parametrize("old, new", [(OLD, NEW), (NEW, OLD), ([], NEW), (OLD, []), (OLD, OLD), ([*OLD, _review(2, 1)], NEW)])
def test_written_changes_lead_from_the_old_load_to_the_new(spark, scratch, old, new):
    tables = [{S.REVIEWS: _reviews(spark, rows)} for rows in (old, new)]
    listed = write_changes(*tables, scratch)
    assert listed.columns == ["table_name", "row_key", "change", "changed_columns"]
    assert listed.isEmpty() == (old == new)
    written = spark.read.parquet(os.path.join(scratch, S.REVIEWS))
    assert _rows(apply_changes(tables[0][S.REVIEWS], written, "review_id")) == sorted(new, key=str)


def test_values_that_swap_places_with_nulls_are_a_change(spark):
    first = spark.createDataFrame([(1, None, Decimal(2)), (2, 1, None)], "id long, a long, b decimal(18,2)")
    second = spark.createDataFrame([(1, 2, None), (2, None, Decimal(1))], "id long, a long, b decimal(18,2)")
    assert {r.id: r.changed_columns for r in table_changes(first, second, "id").collect()} == {1: ["a", "b"], 2: ["a", "b"]}


def test_a_key_on_several_new_rows_is_an_error(spark):
    with pytest.raises(Exception, match="several new rows have the review_id 2"):
        table_changes(_reviews(spark, OLD), _reviews(spark, [*NEW, _review(2, 1)]), "review_id").collect()


def test_each_load_is_shuffled_once_to_be_compared(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = table_changes(_reviews(spark, OLD), _reviews(spark, NEW), "review_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 3  # both loads, and the rows that differ
