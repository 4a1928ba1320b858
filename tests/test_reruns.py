"""Jobs answer for the tables as they are now, and inputs with other columns are refused, not misread."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.plans import analytics, loading, quality
from tillroll.sources import csv_io
from tillroll.sources.snapshots import SnapshotStore
from tillroll.streaming import jobs


def _copy(spark, source, folder, **changed):
    for name in S.ALL_TABLES:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        changed.get(name, lambda x: x)(df).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_changed_orders_change_the_answer(spark, small_dir, scratch):
    folder = _copy(spark, small_dir, os.path.join(scratch, "shop"))
    before = analytics.customer_rfm_segments(spark, folder).count()
    _copy(spark, small_dir, folder, shop_orders=lambda df: df.where("order_id % 4 = 0"))
    after = analytics.customer_rfm_segments(spark, folder).count()
    fresh = _copy(spark, small_dir, os.path.join(scratch, "fresh"), shop_orders=lambda df: df.where("order_id % 4 = 0"))
    assert after == analytics.customer_rfm_segments(spark, fresh).count() < before


def test_missing_and_differently_cased_columns_fail_the_gate(spark, small_dir, scratch):
    folder = _copy(spark, small_dir, scratch, shop_products=lambda df: df.drop("category").withColumnRenamed("supplier", "SUPPLIER"))
    absent = {(r.table_name, r.column_name) for r in quality.check_required_columns(spark, folder).where("not present").collect()}
    assert ("shop_products", "category") in absent and ("shop_products", "SUPPLIER") not in absent
    results = {r.table_name: r.passed for r in loading.load_shop_tables(spark, folder).collect()}
    assert results["shop_products"] is False


def test_publishing_an_earlier_snapshot_again_makes_it_current(spark, scratch):
    store = SnapshotStore(spark, scratch)
    for name in ("a", "b", "a"):
        store.write(name, {"t": spark.range(1)})
        store.publish(name)
        assert store.current() == name


def test_csv_keeps_empty_text_apart_from_null_and_times_in_utc(spark, scratch):
    rows = [(1, "", None, None), (2, None, None, None), (3, "NULL", None, " a,\"b\"\n ")]
    events = spark.createDataFrame(rows, "event_id long, status string, changed_at timestamp, channel string").select(
        "event_id", F.lit(7).cast("long").alias("order_id"), "status", F.expr("timestamp_seconds(1700000000)").alias("changed_at"), "channel")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        csv_io.export_csv(events, os.path.join(scratch, "events"))
        assert "2023-11-14T22:13:20.000000Z" in spark.read.text(os.path.join(scratch, "events")).agg(F.concat_ws("", F.collect_list("value"))).first()[0]
        back = csv_io.read_csv_table(spark, os.path.join(scratch, "events"), S.ORDER_EVENTS)
        assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_stream_takes_up_a_new_file_and_repeats_an_interrupted_batch(spark, small_dir, scratch):
    events = spark.read.parquet(os.path.join(small_dir, "shop_order_events.parquet"))
    events.where("event_id % 2 = 0").write.parquet(os.path.join(scratch, "shop_order_events.parquet"))
    first = jobs.stream_status_changes_per_day(spark, scratch).agg(F.sum("events")).first()[0]
    events.where("event_id % 2 = 1").write.mode("append").parquet(os.path.join(scratch, "shop_order_events.parquet"))
    both = jobs.stream_status_changes_per_day(spark, scratch).agg(F.sum("events")).first()[0]
    assert first < both == jobs.stream_status_changes_per_day(spark, small_dir).agg(F.sum("events")).first()[0]
