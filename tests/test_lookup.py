"""Tables laid out for two lookups, and what each lookup reads of them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tillroll.operators.lookup import lookup_costs, write_for_lookup
from tillroll.sources.tables import read_shop_tables

COLUMNS = ("order_date", "customer_id")


def _written(spark, df, dest):
    write_for_lookup(df, COLUMNS, dest)
    return spark.read.schema(df.schema).parquet(dest)


def test_costs_equal_a_count_over_all_values_and_files(spark, odd_dir, scratch):
    orders = read_shop_tables(spark, odd_dir).orders
    dest = os.path.join(scratch, "orders")
    _written(spark, orders.limit(5), dest)
    back = _written(spark, orders, dest)  # replaces the first table
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0
    rows = back.select("_metadata.file_path", *COLUMNS).collect()
    for cost in lookup_costs(back, COLUMNS).collect():
        files = {}
        for row in rows:
            files.setdefault(row.file_path, []).append(row[cost.lookup_column])
        ranges = [(min(known), max(known), len(v)) for v in files.values() if (known := [x for x in v if x is not None])]
        values = {row[cost.lookup_column] for row in rows} - {None}
        share = sum(n for v in values for low, high, n in ranges if low <= v <= high) / len(rows) / len(values)
        assert cost.rows_written == len(rows) and abs(cost.read_share - share) < 1e-9


def test_both_lookups_read_little_with_a_customer_who_has_a_third_of_all_rows(spark, scratch):
    day = F.date_add(F.lit(dt.date(2023, 1, 1)), (F.xxhash64("id") % 365).cast("int"))
    customer = F.when(F.col("id") % 3 == 0, 77).otherwise(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5000)))
    orders = spark.range(100_000).select(day.alias("order_date"), customer.alias("customer_id"), F.col("id").alias("curve"))
    assert all(r.read_share <= 0.3 for r in lookup_costs(_written(spark, orders, os.path.join(scratch, "hot")), COLUMNS).collect())


def test_tables_without_rows_or_values(spark, scratch):
    schema = "order_date date, customer_id long"
    for name, rows in (("empty", []), ("nulls", [(None, None)] * 3)):
        costs = lookup_costs(_written(spark, spark.createDataFrame(rows, schema), os.path.join(scratch, name)), COLUMNS).collect()
        assert sorted(map(tuple, costs)) == [("customer_id", len(rows), None), ("order_date", len(rows), None)]
