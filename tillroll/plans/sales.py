"""Jobs on sales in detail. Each reads the shop tables from a folder; equivalent SQL stands beside it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import duckdb_round_double as rdbl
from tillroll.operators import sales
from tillroll.plans import analytics
from tillroll.session import job_dir
from tillroll.sources import files
from tillroll.sources.tables import read_shop_tables

_ONCE = """
orders_once AS (SELECT DISTINCT * FROM shop_orders),
completed AS (SELECT * FROM orders_once WHERE status = 'Completed'),
lines_once AS (SELECT DISTINCT * FROM shop_order_items)
"""


def discount_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed units, revenue, discount given and gross profit per category and discount level."""
    t = read_shop_tables(spark, tables_dir)
    return sales.discount_impact(t.products, t.orders, t.order_items)


DISCOUNT_IMPACT_SQL = f"""
WITH {_ONCE},
t AS (SELECT p.category, l.discount, count(*) AS lines, sum(l.quantity) AS units, sum(l.line_total) AS revenue,
             sum(l.quantity * l.unit_price * l.discount) AS given, sum(l.quantity * p.cost) AS cogs
      FROM lines_once l JOIN shop_products p ON p.product_id = l.product_id
      WHERE l.order_id IN (SELECT order_id FROM completed) GROUP BY 1, 2)
SELECT category, discount, lines, CAST(units AS BIGINT) AS units, units::DOUBLE / lines AS units_per_line,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(round(given, 2) AS DECIMAL(18,2)) AS discount_given,
       CAST(revenue - cogs AS DECIMAL(18,2)) AS gross_profit, {rdbl('100 * (revenue - cogs)', 'revenue', 2)} AS margin_pct
FROM t
"""


def returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return rate and refunded revenue per product."""
    t = read_shop_tables(spark, tables_dir)
    return sales.returns_by_product(t.products, t.orders, t.order_items)


RETURNS_BY_PRODUCT_SQL = f"""
WITH {_ONCE},
s AS (SELECT l.product_id, sum(l.quantity) AS sold, coalesce(sum(l.quantity) FILTER (WHERE o.status = 'Returned'), 0) AS returned,
             coalesce(sum(l.line_total) FILTER (WHERE o.status = 'Returned'), 0) AS refunded
      FROM lines_once l JOIN orders_once o ON o.order_id = l.order_id
      WHERE o.status IN ('Completed', 'Returned') GROUP BY 1)
SELECT p.product_id, p.name, p.category, CAST(sold AS BIGINT) AS units_sold, CAST(returned AS BIGINT) AS units_returned,
       CASE WHEN sold > 0 THEN returned::DOUBLE / sold::DOUBLE END AS return_rate, CAST(refunded AS DECIMAL(18,2)) AS refunded_revenue
FROM shop_products p JOIN s ON s.product_id = p.product_id
"""


def dashboard_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sales by month, category and shipping state, with every subtotal and the grand total."""
    t = read_shop_tables(spark, tables_dir)
    return sales.dashboard_sales_cube(t.orders, t.order_items, t.products)


DASHBOARD_SALES_CUBE_SQL = f"""
WITH {_ONCE},
s AS (SELECT strftime(o.order_date, '%Y-%m') AS month, p.category, o.shipping_state AS state, o.order_id, o.customer_id, l.quantity, l.line_total
      FROM completed o JOIN lines_once l ON l.order_id = o.order_id JOIN shop_products p ON p.product_id = l.product_id
      WHERE o.order_date IS NOT NULL)
SELECT CASE grouping(month, category, state) WHEN 7 THEN 'total' ELSE concat_ws('+', CASE WHEN grouping(month) = 0 THEN 'month' END,
           CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(state) = 0 THEN 'state' END) END AS level,
       month, category, state, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_total) AS DECIMAL(18,2)) AS revenue
FROM s GROUP BY CUBE (month, category, state)
"""


def customers_overdue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How overdue each repeat customer's next purchase is against their usual gap."""
    return sales.customers_overdue(read_shop_tables(spark, tables_dir).orders)


CUSTOMERS_OVERDUE_SQL = f"""
WITH {_ONCE},
o AS (SELECT customer_id, order_date, total_amount FROM completed WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
d AS (SELECT customer_id, order_date, sum(total_amount) AS revenue FROM o GROUP BY 1, 2),
g AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM d),
c AS (SELECT customer_id, count(*) AS purchase_days, max(order_date) AS last_purchase_date, quantile_disc(gap, 0.5) AS typical_gap_days,
             (SELECT max(order_date) FROM o) - max(order_date) AS days_since_last, coalesce(sum(revenue), 0) AS revenue
      FROM g GROUP BY 1 HAVING count(*) >= 3)
SELECT customer_id, purchase_days, last_purchase_date, typical_gap_days, days_since_last,
       days_since_last::DOUBLE / typical_gap_days AS overdue_ratio, CAST(revenue AS DECIMAL(18,2)) AS total_revenue
FROM c
"""


def review_complaint_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that set bad reviews apart from good ones in each category."""
    t = read_shop_tables(spark, tables_dir)
    return sales.review_complaint_terms(t.reviews, t.products)


REVIEW_COMPLAINT_TERMS_SQL = r"""
WITH r AS (SELECT p.category, v.rating <= 2 AS bad, v.review_text FROM shop_reviews v JOIN shop_products p ON p.product_id = v.product_id
           WHERE v.review_text IS NOT NULL AND v.rating IN (1, 2, 4, 5)),
n AS (SELECT category, count(*) FILTER (WHERE bad) AS b, count(*) FILTER (WHERE NOT bad) AS g FROM r GROUP BY 1),
w AS (SELECT category, bad, unnest(list_distinct(regexp_extract_all(lower(review_text), '[\p{L}\p{M}]+'))) AS word FROM r),
c AS (SELECT category, word, count(*) FILTER (WHERE bad) AS bad_reviews, count(*) FILTER (WHERE NOT bad) AS good_reviews FROM w GROUP BY 1, 2),
l AS (SELECT c.*, n.b, n.g, bad_reviews::HUGEINT * greatest(n.g, 1) - good_reviews::HUGEINT * n.b AS lead
      FROM c JOIN n ON n.category IS NOT DISTINCT FROM c.category),
k AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY lead DESC, word) AS rank FROM l WHERE lead > 0)
SELECT category, CAST(rank AS INTEGER) AS rank, word, bad_reviews, good_reviews, bad_reviews::DOUBLE / b AS bad_share,
       CASE WHEN g > 0 THEN good_reviews::DOUBLE / g ELSE 0 END AS good_share
FROM k WHERE rank <= 20
"""


def business_report_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, growth, customer concentration, ratings, categories and cohorts in figures.

    The figures are also written as a readable report, ``report.md``, beside the stored table."""
    figures = sales.business_report_metrics(
        analytics.monthly_revenue_trends(spark, tables_dir), analytics.high_value_customers(spark, tables_dir),
        read_shop_tables(spark, tables_dir).orders, analytics.rating_impact_on_sales(spark, tables_dir),
        analytics.product_performance_by_category(spark, tables_dir), analytics.customer_cohorts(spark, tables_dir))
    folder = job_dir(spark, "business_report")
    figures.write.parquet(os.path.join(folder, "figures"))
    stored = spark.read.parquet(os.path.join(folder, "figures"))
    files.write_text(spark, os.path.join(folder, "report.md"), _report_text(stored))
    return stored


_SECTIONS = {
    "Customers": {"top20_revenue": "Revenue of the 20 best customers", "top20_share_pct": "Their share of all revenue, %",
                  "weakest_cohort": "Lowest purchase rate of a cohort, %"},
    "Products": {"rated_4_5_share_pct": "Revenue share of products rated 4 to 5, %", "category_share_pct": "Revenue share, %"},
    "Growth": {"revenue_12m": "Revenue of the last twelve months", "peak_month": "Revenue of the best month",
               "latest_growth_pct": "Growth in the latest month, %"},
}


def _report_text(figures: DataFrame) -> str:
    """The figures by section; their number is that of the categories and a few more."""
    rows = figures.orderBy("metric", "detail").collect()
    lines = ["# Business report"]
    for section, titles in _SECTIONS.items():
        lines += ["", f"## {section}", ""]
        for metric, title in titles.items():
            for row in (r for r in rows if r["metric"] == metric):
                value = "none" if row["value"] is None else f"{row['value']:,.2f}"
                lines.append(f"- {title}{f' ({row.detail})' if row['detail'] else ''}: {value}")
    return "\n".join(lines) + "\n"


BUSINESS_REPORT_METRICS_SQL = f"""
WITH m AS (FROM ({analytics.MONTHLY_REVENUE_TRENDS_SQL})), h AS (FROM ({analytics.HIGH_VALUE_CUSTOMERS_SQL})),
r AS (FROM ({analytics.RATING_IMPACT_ON_SALES_SQL})), c AS (FROM ({analytics.PRODUCT_PERFORMANCE_BY_CATEGORY_SQL})),
k AS (FROM ({analytics.CUSTOMER_COHORTS_SQL}))
SELECT 'revenue_12m' AS metric, CAST(NULL AS VARCHAR) AS detail, CAST(sum(total_revenue) AS DOUBLE) AS value FROM m
UNION ALL (SELECT 'peak_month', year_month, total_revenue FROM m ORDER BY total_revenue DESC, year_month LIMIT 1)
UNION ALL (SELECT 'latest_growth_pct', year_month, month_over_month_growth FROM m ORDER BY year_month DESC LIMIT 1)
UNION ALL SELECT 'top20_revenue', NULL, sum(total_revenue) FROM h
UNION ALL SELECT 'top20_share_pct', NULL, 100 * sum(total_revenue)::DOUBLE /
    (SELECT sum(total_amount)::DOUBLE FROM (SELECT DISTINCT * FROM shop_orders) WHERE status = 'Completed') FROM h
UNION ALL SELECT 'rated_4_5_share_pct', NULL,
    100 * coalesce(sum(total_revenue) FILTER (WHERE rating_bucket = '4-5'), 0)::DOUBLE / sum(total_revenue)::DOUBLE FROM r
UNION ALL SELECT 'category_share_pct', category, 100 * total_revenue::DOUBLE / (SELECT sum(total_revenue)::DOUBLE FROM c) FROM c
UNION ALL (SELECT 'weakest_cohort', cohort_month, purchase_rate FROM k WHERE cohort_month IS NOT NULL ORDER BY purchase_rate, cohort_month LIMIT 1)
"""
