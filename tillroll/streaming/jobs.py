"""Streaming jobs over a folder of shop tables: each streams one table's file(s) to the end,
then returns the maintained result. Running a job again resumes from its checkpoint and reads new files only. If a file
that was read has changed or is gone, the job starts anew, as its rows can't be taken back."""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema as S
from tillroll.session import job_dir
from tillroll.sources import files
from tillroll.sources.tables import table_path
from tillroll.streaming import feeds


def _source(tables_dir: str, table: str) -> str:
    return os.path.join(tables_dir, f"{table}*.parquet")


def _work(spark: SparkSession, name: str, tables_dir: str, *tables: str) -> str:
    """The folder of the job's last run if the files it read are as they were, else a new one."""
    paths = "\n".join(table_path(tables_dir, t) for t in tables)
    root = job_dir(spark, name, hashlib.sha256(paths.encode()).hexdigest()[:16])
    there = {path: state for t in tables for path, state in files.listing(spark, _source(tables_dir, t)).items()}
    runs = len(files.list_dirs(spark, root))
    work, noted = f"{root}/{max(1, runs):06}", {}
    notes = files.list_dirs(spark, f"{work}/inputs")
    for note in notes:
        noted |= json.loads(files.read_text(spark, f"{work}/inputs/{note}/files") or "{}")
    if any(there.get(path) != state for path, state in noted.items()):
        work, noted, notes = f"{root}/{runs + 1:06}", {}, []
    if new := {path: state for path, state in there.items() if path not in noted}:
        files.write_text(spark, f"{work}/inputs/{len(notes):06}/files", json.dumps(new))
    return work


def stream_latest_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's latest valid status, maintained from the status feed as a stream."""
    work = _work(spark, "stream_latest_order_status", tables_dir, S.ORDER_EVENTS)
    return feeds.latest_order_status(spark, _source(tables_dir, S.ORDER_EVENTS), work)


STREAM_LATEST_ORDER_STATUS_SQL = """
WITH v AS (SELECT *, CASE lower(trim(status)) WHEN 'completed' THEN 'Completed' WHEN 'processing' THEN 'Processing'
                     WHEN 'cancelled' THEN 'Cancelled' WHEN 'returned' THEN 'Returned' END AS canon
           FROM (SELECT DISTINCT * FROM shop_order_events)),
k AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, event_id DESC) AS rn,
             count(*) OVER (PARTITION BY order_id) AS event_count
      FROM v WHERE canon IS NOT NULL)
SELECT order_id, canon AS status, changed_at, event_count FROM k WHERE rn = 1
"""


def stream_status_changes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid status changes and orders per day and status, maintained from the feed."""
    work = _work(spark, "stream_status_changes_per_day", tables_dir, S.ORDER_EVENTS)
    return feeds.status_changes_per_day(spark, _source(tables_dir, S.ORDER_EVENTS), work)


STREAM_STATUS_CHANGES_PER_DAY_SQL = """
WITH v AS (SELECT *, CASE lower(trim(status)) WHEN 'completed' THEN 'Completed' WHEN 'processing' THEN 'Processing'
                     WHEN 'cancelled' THEN 'Cancelled' WHEN 'returned' THEN 'Returned' END AS canon
           FROM (SELECT DISTINCT * FROM shop_order_events))
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, canon AS status, count(*) AS events,
       count(DISTINCT order_id) AS orders
FROM v WHERE canon IS NOT NULL GROUP BY 1, 2
"""


def stream_monthly_completed_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders, revenue and customers per month, maintained as order rows stream in."""
    work = _work(spark, "stream_monthly_completed_revenue", tables_dir, S.ORDERS)
    return feeds.monthly_completed_revenue(spark, _source(tables_dir, S.ORDERS), work)


STREAM_MONTHLY_COMPLETED_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT * FROM shop_orders) WHERE status = 'Completed' AND order_date IS NOT NULL GROUP BY 1
"""


def stream_product_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running lines, units and revenue per product as order lines stream in."""
    work = _work(spark, "stream_product_sales_totals", tables_dir, S.ORDER_ITEMS)
    return feeds.product_sales_totals(spark, _source(tables_dir, S.ORDER_ITEMS), work)


STREAM_PRODUCT_SALES_TOTALS_SQL = """
SELECT product_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_total) AS DECIMAL(18,2)) AS revenue
FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY 1
"""


def stream_monthly_line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders, units and line revenue per month, as orders and their lines stream in separately."""
    work = _work(spark, "monthly_line_revenue", tables_dir, S.ORDERS, S.ORDER_ITEMS)
    return feeds.monthly_line_revenue(spark, _source(tables_dir, S.ORDERS), _source(tables_dir, S.ORDER_ITEMS), work)


STREAM_MONTHLY_LINE_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT o.order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_total) AS DECIMAL(18,2)) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_order_items) l ON l.order_id = o.order_id
WHERE status = 'Completed' AND order_date IS NOT NULL GROUP BY 1
"""
