"""Approximate aggregates for cheap dashboards over very large order tables.

All are single aggregations with small mergeable sketches per group (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles), so map tasks combine them
before the shuffle and memory stays bounded per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import month_key
from tillroll.operators.common import distinct_orders


def approx_distinct_customers_per_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per order month (relative standard deviation ``rsd``).
    Repeated rows need no de-duplication: they do not change a distinct count."""
    dated = orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return (dated.groupBy(month_key("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
            .orderBy("month"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: exact completed order count and approximate median, 90th and 99th percentile
    of the order value (rank error at most ``1 / accuracy`` of the month's orders)."""
    done = distinct_orders(orders, "order_date", "total_amount", completed_only=True).where(
        F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (done.groupBy(month_key("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))
            .orderBy("month"))


def approx_top_products(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all distinct order lines, with their line counts.

    Lines are counted per product in two grouping steps: (product, line) pairs collapse
    repeats map-side and spread a best-seller over many tasks, then per-product counts
    merge. The counts are exact, which is within any requested error."""
    pairs = items.select("product_id", "order_item_id").where(F.col("order_item_id").isNotNull())
    per_product = pairs.distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = per_product.agg(F.sum("lines")).first()[0] or 0
    return (per_product.where(F.col("lines") >= F.lit(min_share * total))
            .select("product_id", F.col("lines").cast("double").alias("approx_lines"))
            .orderBy(F.col("approx_lines").desc()))
