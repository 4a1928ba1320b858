"""Table layout: partition folders with sorted files, bucketed catalog tables and statistics."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillroll.sources.layout import analyze_tables, save_bucketed_table, write_table
from tillroll.sources.tables import read_shop_tables


def test_partitioned_sorted_write_round_trips(spark, odd_dir, scratch):
    orders = read_shop_tables(spark, odd_dir).orders.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    dest = os.path.join(scratch, "orders")
    write_table(orders, dest, partition_by=["order_month"], sort_within=["status"], files_per_partition=3)
    back = spark.read.parquet(dest)
    assert back.count() == orders.count()
    assert back.select(*orders.columns).exceptAll(orders).count() == 0
    pruned = spark.read.parquet(dest).where(F.col("order_month") == "2024-11")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in pruned


def test_bucketed_tables_join_without_shuffle(spark, small_dir):
    t = read_shop_tables(spark, small_dir)
    save_bucketed_table(t.orders.dropDuplicates(["order_id"]), "orders_by_id", "order_id", 8)
    save_bucketed_table(t.order_items, "lines_by_order", "order_id", 8)
    analyze_tables(spark, ["orders_by_id", "lines_by_order"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("orders_by_id").join(spark.table("lines_by_order"), "order_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan
        assert joined.count() == t.order_items.join(t.orders.dropDuplicates(["order_id"]), "order_id").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
