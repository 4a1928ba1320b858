"""Jobs that compare days, months and groups of orders. Equivalent SQL stands beside those with exact results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema as S
from tillroll.operators import summaries, trends
from tillroll.session import job_dir
from tillroll.sources.tables import read_shop_tables, read_table


def _kept(df: DataFrame, name: str) -> DataFrame:
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who bought in the last week, month and year, and who came back, by day, from stored daily summaries."""
    daily = summaries.daily_customers(read_table(spark, tables_dir, S.ORDERS))
    return summaries.rolling_active_customers(_kept(daily, "daily_customers"))


def monthly_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the values of each numeric column moved from one month to the next, from stored monthly summaries."""
    t = read_shop_tables(spark, tables_dir)
    return summaries.monthly_value_drift(_kept(summaries.monthly_values(t.orders, t.order_items, t.reviews), "monthly_values"))


def unusual_sales_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose completed revenue breaks the usual weekly pattern."""
    return trends.unusual_sales_days(read_table(spark, tables_dir, S.ORDERS))


UNUSUAL_SALES_DAYS_SQL = """
WITH r AS (SELECT order_date AS day, sum(coalesce(total_amount, 0)) AS revenue FROM (SELECT DISTINCT * FROM shop_orders)
           WHERE status = 'Completed' AND order_date IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r),
d AS (SELECT c.day, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue FROM c LEFT JOIN r ON r.day = c.day),
p AS (SELECT a.day, CAST(b.revenue AS DOUBLE) AS peer FROM d a JOIN d b ON a.day <> b.day AND abs(a.day - b.day) <= 56 AND (a.day - b.day) % 7 = 0),
e AS (SELECT day, median(peer) AS expected FROM p GROUP BY 1),
s AS (SELECT e.day, any_value(expected) AS expected, nullif(median(abs(peer - expected)), 0) AS spread FROM e JOIN p ON p.day = e.day GROUP BY 1)
SELECT d.day, revenue, expected, (revenue - expected) / (1.4826 * spread) AS score, coalesce(abs((revenue - expected) / (1.4826 * spread)) > 3.5, false) AS unusual
FROM d LEFT JOIN s ON s.day = d.day
"""


def category_order_value_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether orders with a category are worth more than others, as a confidence interval."""
    t = read_shop_tables(spark, tables_dir)
    return trends.category_order_value_interval(t.products, t.orders, t.order_items)


CATEGORY_ORDER_VALUE_INTERVAL_SQL = """
WITH o AS (SELECT DISTINCT order_id, CAST(total_amount AS DOUBLE) AS v FROM shop_orders WHERE total_amount IS NOT NULL),
h AS (SELECT DISTINCT category, order_id FROM shop_order_items JOIN shop_products USING (product_id)),
g AS (SELECT c.category, v, h.order_id IS NOT NULL AS has FROM (SELECT DISTINCT category FROM shop_products) c CROSS JOIN o
      LEFT JOIN h ON h.category = c.category AND h.order_id = o.order_id),
a AS (SELECT category, count(*) FILTER (WHERE has) AS orders_with, count(*) FILTER (WHERE NOT has) AS orders_without,
             avg(v) FILTER (WHERE has) - avg(v) FILTER (WHERE NOT has) AS difference,
             sqrt(var_samp(v) FILTER (WHERE has) / count(*) FILTER (WHERE has) + var_samp(v) FILTER (WHERE NOT has) / count(*) FILTER (WHERE NOT has)) AS s
      FROM g GROUP BY 1)
SELECT category, orders_with, orders_without, difference, difference - 1.96 * s AS low, difference + 1.96 * s AS high
FROM a WHERE orders_with >= 100 AND orders_without >= 100
"""
