"""Jobs on the status change feed as a whole. Equivalent SQL stands beside each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema as S
from tillroll.operators import feed
from tillroll.sources.tables import read_table


def order_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders in processing at the end of each day, with the day's inflow and outflow."""
    return feed.order_backlog_by_day(read_table(spark, tables_dir, S.ORDER_EVENTS))


ORDER_BACKLOG_BY_DAY_SQL = """
WITH v AS (SELECT DISTINCT order_id, event_id, changed_at, CAST(changed_at AS DATE) AS day, lower(trim(status)) = 'processing' AS open
           FROM shop_order_events WHERE lower(trim(status)) IN ('completed', 'processing', 'cancelled', 'returned')),
l AS (SELECT order_id, day, open FROM v QUALIFY row_number() OVER (PARTITION BY order_id, day ORDER BY changed_at DESC, event_id DESC) = 1),
b AS (SELECT *, coalesce(lag(open) OVER (PARTITION BY order_id ORDER BY day), false) AS before FROM l),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM v),
c AS (SELECT d.day, count(*) FILTER (WHERE open AND NOT before) AS opened, count(*) FILTER (WHERE before AND NOT open) AS closed
      FROM d LEFT JOIN b ON b.day = d.day GROUP BY 1)
SELECT day, opened, closed, CAST(sum(opened - closed) OVER (ORDER BY day) AS BIGINT) AS open_orders FROM c
"""


def late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that arrived after newer ones of the same order, per day of arrival, and their delays."""
    return feed.late_event_audit(read_table(spark, tables_dir, S.ORDER_EVENTS), read_table(spark, tables_dir, S.EVENT_RECEIPTS))


LATE_EVENT_AUDIT_SQL = """
WITH a AS (SELECT e.event_id, e.order_id, e.changed_at, r.arrived, CAST(r.arrived AS DATE) AS day,
                  epoch_us(r.arrived) - epoch_us(e.changed_at) AS delay
           FROM (SELECT DISTINCT * FROM shop_order_events) e
           JOIN (SELECT event_id, min(received_at) AS arrived FROM shop_event_receipts GROUP BY 1) r ON r.event_id = e.event_id),
l AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY delay) AS k, count(*) OVER (PARTITION BY day) AS n
      FROM a WHERE EXISTS (SELECT 1 FROM a f WHERE f.order_id = a.order_id AND f.changed_at > a.changed_at AND f.arrived < a.arrived)),
s AS (SELECT day, count(*) AS late_events, count(DISTINCT order_id) AS late_orders, min(delay) FILTER (WHERE 2 * k >= n) AS p50,
             min(delay) FILTER (WHERE 10 * k >= 9 * n) AS p90, max(delay) AS longest FROM l GROUP BY 1),
d AS (SELECT day, count(*) AS events FROM a GROUP BY 1)
SELECT d.day, events, coalesce(late_events, 0) AS late_events, coalesce(late_orders, 0) AS late_orders,
       p50 / 1e6 AS p50_delay_s, p90 / 1e6 AS p90_delay_s, longest / 1e6 AS max_delay_s
FROM d LEFT JOIN s ON s.day = d.day
"""
