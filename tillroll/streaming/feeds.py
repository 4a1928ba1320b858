"""Streaming operators over the order table, the order lines and the status change feed.

Pattern: a file stream of the feed, stateful de-duplication on the row key (exact: late
rows still count, so no watermark drops state), an update-mode aggregation, and a
``foreachBatch`` sink that appends the changed aggregate rows to a table, whose readers take the
newest row of each key. Progress lives in the query's checkpoint, so a restart resumes after the
last committed batch and never counts a row twice; a repeated batch replaces its own rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schema as S
from tillroll.functions.columns import month_key, utc_date
from tillroll.operators.common import distinct_lines
from tillroll.operators.maintenance import canonical_status
from tillroll.sources import files

BATCH = "_batch"
MERGE_AFTER = 20  # batches that readers go through one by one


def append_to(table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch's rows to the table at ``table_path``, in a folder of the
    batch's own. A batch that is repeated after a stop replaces what it had written; no other batch is touched."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/{BATCH}={batch_id}")
    return write


def _batches(spark: SparkSession, table_path: str) -> tuple[int, list[int]]:
    """The last batch that has been merged, -1 without one, and the batches after it."""
    merged = [int(d) for d in files.list_dirs(spark, f"{table_path}/merged") if files.exists(spark, f"{table_path}/merged/{d}/_SUCCESS")]
    last = max(merged, default=-1)
    found = (int(d.partition("=")[2]) for d in files.list_dirs(spark, table_path) if d.startswith(f"{BATCH}="))
    return last, sorted(b for b in found if b > last)


def _newest_rows(spark: SparkSession, table_path: str, keys: Sequence[str], last: int, batches: Sequence[int]) -> DataFrame:
    parts = [spark.read.parquet(f"{table_path}/merged/{last}")] if last >= 0 else []
    if batches:
        parts.append(spark.read.option("basePath", table_path).parquet(*(f"{table_path}/{BATCH}={b}" for b in batches)))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy(*(F.col(k).alias(f"_key_{k}") for k in keys)).agg(F.max_by(F.struct(*rows.columns), BATCH).alias("_row")).select("_row.*")


def merge_batches(spark: SparkSession, table_path: str, keys: Sequence[str], merge_after: int = MERGE_AFTER) -> None:
    """Once a table has more than ``merge_after`` batches, writes the newest row of each key in all but the last batch, which
    may still be written, to a folder that readers use instead of these batches."""
    last, batches = _batches(spark, table_path)
    if len(batches) > merge_after:
        _newest_rows(spark, table_path, keys, last, batches[:-1]).write.mode("overwrite").parquet(f"{table_path}/merged/{batches[-2]}")


def read_table(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key."""
    return _newest_rows(spark, table_path, keys, *_batches(spark, table_path)).drop(BATCH)


def file_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files matching ``path`` (a folder or a glob), in arrival order, all
    new ones at a time unless ``files_per_batch`` is given."""
    reader = spark.readStream.schema(S.SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if any(ch in path for ch in "*?["):
        reader = reader.option("basePath", os.path.dirname(path))
    return reader.parquet(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, name: str,
           available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def valid_events(events: DataFrame) -> DataFrame:
    """Events with a known status (in canonical spelling), each event id once."""
    return (events.dropDuplicates(["event_id"]).withColumn("status", canonical_status())
            .where(F.col("status").isNotNull()))


def start_latest_order_status(spark: SparkSession, source: str, work_dir: str,
                              available_now: bool = False) -> list[StreamingQuery]:
    """Starts the two queries that keep ``<work_dir>/status`` current: each order's latest valid
    status event with its number of distinct valid events, upserted by order; and invalid
    events appended to ``<work_dir>/quarantine``. Without ``available_now`` they keep running
    on a 30-second trigger until stopped."""
    events = file_stream(spark, source, S.ORDER_EVENTS)
    latest = valid_events(events).groupBy("order_id").agg(
        F.max(F.struct("changed_at", "event_id", "status")).alias("last"),
        F.count(F.lit(1)).alias("event_count"))
    status = _start(latest, append_to(f"{work_dir}/status"), f"{work_dir}/checkpoint/status",
                    "latest_order_status", available_now)
    invalid = (events.dropDuplicates(["event_id"]).where(canonical_status().isNull())
               .withColumn("reason", F.lit("invalid_status")))
    quarantine = (invalid.writeStream.format("parquet").option("path", f"{work_dir}/quarantine")
                  .option("checkpointLocation", f"{work_dir}/checkpoint/quarantine"))
    quarantine = quarantine.trigger(availableNow=True) if available_now else quarantine.trigger(processingTime="30 seconds")
    return [status, quarantine.start()]


def read_latest_order_status(spark: SparkSession, work_dir: str) -> DataFrame:
    """The maintained status table: order_id, status, changed_at, event_count."""
    return read_table(spark, f"{work_dir}/status", ["order_id"]).select(
        "order_id", F.col("last.status").alias("status"), F.col("last.changed_at").alias("changed_at"),
        "event_count")


def latest_order_status(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Processes every event available in ``source`` (resuming from the checkpoint) and returns
    the maintained status table."""
    for query in start_latest_order_status(spark, source, work_dir, available_now=True):
        _run(query)
    merge_batches(spark, f"{work_dir}/status", ["order_id"])
    return read_latest_order_status(spark, work_dir)


def status_changes_per_day(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Distinct valid events and orders per UTC day and status, maintained as events arrive.

    The stream keeps one row per (day, status, order) with its event count, so both the
    event count and the distinct order count follow by a plain aggregate of that table."""
    events = file_stream(spark, source, S.ORDER_EVENTS)
    per_order = (valid_events(events).withColumn("day", utc_date("changed_at"))
                 .groupBy("day", "status", "order_id").agg(F.count(F.lit(1)).alias("events")))
    table = f"{work_dir}/per_order"
    _run(_start(per_order, append_to(table), f"{work_dir}/checkpoint",
                "status_changes_per_day", True))
    merge_batches(spark, table, ["day", "status", "order_id"])
    return (read_table(spark, table, ["day", "status", "order_id"]).groupBy("day", "status")
            .agg(F.sum("events").cast("long").alias("events"), F.count(F.lit(1)).alias("orders")))


def monthly_completed_revenue(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Completed orders, revenue and distinct customers per order month as order rows arrive;
    re-sent rows count once and late rows land in their own month."""
    orders = file_stream(spark, source, S.ORDERS)
    per_customer = (orders.dropDuplicates(["order_id"])
                    .where((F.col("status") == F.lit(S.COMPLETED)) & F.col("order_date").isNotNull())
                    .groupBy(month_key("order_date").alias("month"), "customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")))
    table = f"{work_dir}/per_customer"
    _run(_start(per_customer, append_to(table), f"{work_dir}/checkpoint",
                "monthly_completed_revenue", True))
    merge_batches(spark, table, ["month", "customer_id"])
    return (read_table(spark, table, ["month", "customer_id"]).groupBy("month")
            .agg(F.sum("orders").cast("long").alias("orders"), F.sum("revenue").cast(S.MONEY).alias("revenue"),
                 F.count("customer_id").alias("customers")))


def product_sales_totals(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Running lines, units and revenue per product as order lines arrive (each line once)."""
    items = file_stream(spark, source, S.ORDER_ITEMS)
    totals = (items.dropDuplicates(["order_item_id"]).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                   F.sum("line_total").alias("revenue")))
    table = f"{work_dir}/totals"
    _run(_start(totals, append_to(table), f"{work_dir}/checkpoint",
                "product_sales_totals", True))
    merge_batches(spark, table, ["product_id"])
    return read_table(spark, table, ["product_id"]).select("product_id", "lines", F.col("units").cast("long").alias("units"),
                                           F.col("revenue").cast(S.MONEY).alias("revenue"))


def monthly_line_revenue(spark: SparkSession, orders_source: str, items_source: str, work_dir: str, wait: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Completed orders, units and line revenue per order month, from orders and lines that arrive as separate streams.

    Each line is counted once, as soon as both it and its order are there. Lines of orders that never came are set aside
    in ``<work_dir>/without_order``. Unmatched rows are kept until their counterpart comes; with ``wait`` (such as
    ``'30 days'``) they are given up when files that much newer have arrived, so that the kept state stays bounded, and
    lines that come later than that are set aside too."""
    def arriving(source: str, table: str, *columns: str) -> DataFrame:
        rows = file_stream(spark, source, table, files_per_batch)
        if wait is None:
            return rows.select(*columns)
        timed = rows.select(*columns, F.col("_metadata.file_modification_time").alias(f"{table}_arrived"))
        return timed.withWatermark(f"{table}_arrived", wait)

    counts = (F.col("status") == F.lit(S.COMPLETED)) & F.col("order_date").isNotNull()
    orders = arriving(orders_source, S.ORDERS, "order_id", "status", "order_date").where(counts)
    orders = (orders.dropDuplicatesWithinWatermark(["order_id"]) if wait else orders.dropDuplicates(["order_id"])).withColumnRenamed("order_id", "_order")
    # Copies of a line pass: the table of matched lines is read by line, so each counts once there.
    lines = arriving(items_source, S.ORDER_ITEMS, "order_item_id", "order_id", "quantity", "line_total")
    near = f" AND {S.ORDER_ITEMS}_arrived BETWEEN {S.ORDERS}_arrived - INTERVAL {wait} AND {S.ORDERS}_arrived + INTERVAL {wait}"
    matched = lines.join(orders, F.expr("order_id = _order" + (near if wait else ""))).select(
        "order_item_id", "order_id", month_key("order_date").alias("month"), "quantity", "line_total")
    table = f"{work_dir}/lines"
    writer = matched.writeStream.outputMode("append").foreachBatch(append_to(table)).option("checkpointLocation", f"{work_dir}/checkpoint")
    _run(writer.queryName("monthly_line_revenue").trigger(availableNow=True).start())
    merge_batches(spark, table, ["order_item_id"])

    counted = read_table(spark, table, ["order_item_id"])
    left_out = _arrived(spark, orders_source, S.ORDERS).where(~F.coalesce(counts, F.lit(False))).select("order_id").distinct()
    missing = distinct_lines(_arrived(spark, items_source, S.ORDER_ITEMS), *S.SCHEMAS[S.ORDER_ITEMS].fieldNames()).join(
        counted, "order_item_id", "left_anti").join(left_out, "order_id", "left_anti")
    missing.write.mode("overwrite").parquet(f"{work_dir}/without_order")
    per_order = counted.groupBy("month", "order_id").agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    return per_order.groupBy("month").agg(F.count(F.lit(1)).alias("orders"), F.sum("units").cast("long").alias("units"),
                                          F.sum("revenue").cast(S.MONEY).alias("revenue"))


def _arrived(spark: SparkSession, source: str, table: str) -> DataFrame:
    """All rows that a stream of ``source`` has read."""
    return spark.read.schema(S.SCHEMAS[table]).parquet(source)
