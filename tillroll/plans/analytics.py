"""Analytics jobs: each reads the shop tables from a folder and returns the report DataFrame.

Beside each job is equivalent SQL (DuckDB dialect, over the tables registered as views under
their own names) that states the same result independently; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import duckdb_round_double as rdbl
from tillroll.functions.columns import duckdb_round_money as rmoney
from tillroll.operators import analytics as A
from tillroll.operators import baskets
from tillroll.sources.tables import read_shop_tables

# Orders and lines counted once each (repeated rows are exact copies).
_ONCE = """
orders_once AS (SELECT DISTINCT * FROM shop_orders),
lines_once AS (SELECT DISTINCT * FROM shop_order_items),
completed AS (SELECT * FROM orders_once WHERE status = 'Completed'),
completed_lines AS (SELECT l.* FROM lines_once l WHERE l.order_id IN (SELECT order_id FROM completed))
"""


def high_value_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 customers with the most completed order revenue, with their favourite category."""
    t = read_shop_tables(spark, tables_dir)
    return A.high_value_customers(t.customers, t.orders, t.order_items, t.products)


HIGH_VALUE_CUSTOMERS_SQL = f"""
WITH {_ONCE},
per_customer AS (
  SELECT d.customer_id, sum(d.total_amount) AS revenue, count(*) AS order_count,
         count(d.total_amount) AS amount_count, min(d.order_date) AS first_purchase_date,
         max(d.order_date) AS last_purchase_date, any_value(c.first_name) AS first_name,
         any_value(c.last_name) AS last_name
  FROM completed d JOIN shop_customers c ON c.customer_id = d.customer_id
  GROUP BY d.customer_id),
top AS (SELECT * FROM per_customer ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 20),
category_spend AS (
  SELECT d.customer_id, p.category, sum(l.line_total) AS spent
  FROM completed d JOIN lines_once l ON l.order_id = d.order_id
  JOIN shop_products p ON p.product_id = l.product_id
  WHERE d.customer_id IN (SELECT customer_id FROM top)
  GROUP BY d.customer_id, p.category),
favourite AS (
  SELECT customer_id, category FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY spent DESC, category) AS rn
    FROM category_spend) WHERE rn = 1)
SELECT t.customer_id, t.first_name || ' ' || t.last_name AS customer_name,
       CAST(t.revenue AS DECIMAL(18,2)) AS total_revenue, t.order_count,
       {rmoney('t.revenue', 't.amount_count')} AS avg_order_value,
       t.first_purchase_date, t.last_purchase_date,
       CAST(coalesce(date_diff('day', t.first_purchase_date, t.last_purchase_date), 0) AS BIGINT) AS customer_tenure_days,
       coalesce(f.category, 'N/A') AS favorite_category
FROM top t LEFT JOIN favourite f ON f.customer_id = t.customer_id
ORDER BY t.revenue DESC NULLS LAST, t.customer_id
"""


def product_performance_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: products sold, completed revenue and units, weighted price and rating."""
    t = read_shop_tables(spark, tables_dir)
    return A.product_performance_by_category(t.orders, t.order_items, t.products, t.reviews)


PRODUCT_PERFORMANCE_BY_CATEGORY_SQL = f"""
WITH {_ONCE},
sales AS (
  SELECT product_id, sum(line_total) AS revenue, sum(quantity) AS units,
         sum(unit_price * quantity) AS price_qty
  FROM completed_lines GROUP BY product_id),
rv AS (SELECT product_id, count(*) AS n_reviews, sum(rating) AS rating_sum FROM shop_reviews GROUP BY product_id),
sold AS (
  SELECT p.category, s.*, coalesce(rv.n_reviews, 0) AS n_reviews, rv.rating_sum
  FROM sales s JOIN shop_products p ON p.product_id = s.product_id
  LEFT JOIN rv ON rv.product_id = s.product_id),
cat AS (
  SELECT category, count(*) AS product_count, sum(revenue) AS revenue, sum(units) AS units,
         sum(price_qty) AS price_qty, sum(n_reviews) AS review_count, sum(rating_sum) AS rating_sum
  FROM sold GROUP BY category)
SELECT category, product_count, CAST(revenue AS DECIMAL(18,2)) AS total_revenue,
       CAST(units AS BIGINT) AS total_units_sold,
       CASE WHEN units > 0 THEN {rmoney('price_qty', 'units')} ELSE 0 END AS avg_unit_price,
       {rdbl('rating_sum', 'review_count')} AS avg_rating,
       CAST(review_count AS BIGINT) AS review_count,
       {rmoney('revenue', 'product_count')} AS revenue_per_product
FROM cat ORDER BY total_revenue DESC, category
"""


def monthly_revenue_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue, orders, customers and month-over-month growth for the last twelve months."""
    t = read_shop_tables(spark, tables_dir)
    return A.monthly_revenue_trends(t.orders)


MONTHLY_REVENUE_TRENDS_SQL = f"""
WITH {_ONCE},
bounds AS (SELECT date_trunc('month', max(order_date)) - INTERVAL 11 MONTH AS start_month FROM completed),
monthly AS (
  SELECT date_trunc('month', order_date) AS month_start, sum(total_amount) AS revenue,
         count(*) AS order_count, count(DISTINCT customer_id) AS unique_customers
  FROM completed WHERE order_date IS NOT NULL
    AND order_date >= (SELECT start_month FROM bounds)
  GROUP BY 1),
lagged AS (SELECT *, lag(revenue) OVER (ORDER BY month_start) AS previous FROM monthly)
SELECT strftime(month_start, '%Y-%m') AS year_month, CAST(revenue AS DECIMAL(18,2)) AS total_revenue,
       order_count, unique_customers, {rmoney('revenue', 'order_count')} AS avg_order_value,
       {rdbl('(revenue - previous) * 100', 'previous', 2)} AS month_over_month_growth
FROM lagged ORDER BY year_month
"""


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration month: cohort size, purchase rate, and revenue and orders per customer."""
    t = read_shop_tables(spark, tables_dir)
    return A.customer_cohorts(t.customers, t.orders)


CUSTOMER_COHORTS_SQL = f"""
WITH {_ONCE},
per_customer AS (
  SELECT customer_id, count(*) AS n_orders, sum(coalesce(total_amount, 0)) AS spent
  FROM completed GROUP BY customer_id),
members AS (
  SELECT strftime(c.registration_date, '%Y-%m') AS cohort_month, pc.n_orders, pc.spent
  FROM shop_customers c LEFT JOIN per_customer pc ON pc.customer_id = c.customer_id),
cohorts AS (
  SELECT cohort_month, count(*) AS customer_count, count(*) FILTER (WHERE n_orders > 0) AS purchasers,
         sum(coalesce(spent, 0)) AS revenue, sum(coalesce(n_orders, 0)) AS orders
  FROM members GROUP BY cohort_month)
SELECT cohort_month, customer_count, purchasers AS total_customers_who_purchased,
       {rdbl('100 * purchasers', 'customer_count')} AS purchase_rate,
       {rmoney('revenue', 'customer_count')} AS avg_revenue_per_customer,
       {rdbl('orders', 'customer_count')} AS avg_orders_per_customer
FROM cohorts ORDER BY cohort_month
"""


def rating_impact_on_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bucketed by mean rating, with completed sales per bucket."""
    t = read_shop_tables(spark, tables_dir)
    return A.rating_impact_on_sales(t.orders, t.order_items, t.products, t.reviews)


_SOLD_AND_REVIEWED = """
sales AS (
  SELECT product_id, sum(quantity) AS units, sum(line_total) AS revenue
  FROM completed_lines WHERE product_id IN (SELECT product_id FROM shop_products) GROUP BY product_id),
rv AS (SELECT product_id, count(*) AS n_reviews, sum(rating) AS rating_sum FROM shop_reviews GROUP BY product_id),
rated AS (SELECT s.*, rv.n_reviews, rv.rating_sum FROM sales s JOIN rv ON rv.product_id = s.product_id)
"""

RATING_IMPACT_ON_SALES_SQL = f"""
WITH {_ONCE}, {_SOLD_AND_REVIEWED},
bucketed AS (
  SELECT CASE WHEN rating_sum < 2 * n_reviews THEN '1-2' WHEN rating_sum < 3 * n_reviews THEN '2-3'
              WHEN rating_sum < 4 * n_reviews THEN '3-4' ELSE '4-5' END AS rating_bucket,
         units, revenue FROM rated),
g AS (SELECT rating_bucket, count(*) AS product_count, sum(units) AS units, sum(revenue) AS revenue
      FROM bucketed GROUP BY rating_bucket)
SELECT rating_bucket, product_count, {rdbl('units', 'product_count')} AS avg_units_sold,
       {rmoney('revenue', 'product_count')} AS avg_revenue_per_product,
       CAST(revenue AS DECIMAL(18,2)) AS total_revenue
FROM g ORDER BY rating_bucket
"""


def product_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: orders, units, revenue, mean price and discount over all its lines."""
    t = read_shop_tables(spark, tables_dir)
    return A.product_sales_summary(t.products, t.order_items)


def _product_sales_sql(lines: str) -> str:
    return f"""
WITH {_ONCE},
per_product AS (
  SELECT product_id, count(DISTINCT order_id) AS total_orders, sum(quantity) AS total_quantity_sold,
         sum(line_total) AS total_revenue, sum(unit_price)::DOUBLE / count(*) AS avg_unit_price,
         sum(discount)::DOUBLE / count(*) AS avg_discount
  FROM {lines} GROUP BY product_id)
SELECT p.product_id, p.name, p.category, p.subcategory, CAST(coalesce(s.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(s.total_quantity_sold AS BIGINT) AS total_quantity_sold,
       CAST(s.total_revenue AS DECIMAL(18,2)) AS total_revenue, s.avg_unit_price, s.avg_discount
FROM shop_products p LEFT JOIN per_product s ON s.product_id = p.product_id
"""


PRODUCT_SALES_SUMMARY_SQL = _product_sales_sql("lines_once")


def product_sales_summary_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: orders, units, revenue, mean price and discount over completed lines."""
    t = read_shop_tables(spark, tables_dir)
    return A.product_sales_summary(t.products, t.order_items, t.orders, completed_only=True)


PRODUCT_SALES_SUMMARY_COMPLETED_SQL = _product_sales_sql("completed_lines")


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: orders, completed spend and mean, first and last order date."""
    t = read_shop_tables(spark, tables_dir)
    return A.customer_order_summary(t.customers, t.orders)


CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH {_ONCE},
per_customer AS (
  SELECT customer_id, count(*) AS total_orders, min(order_date) AS first_order_date,
         max(order_date) AS last_order_date,
         sum(total_amount) FILTER (WHERE status = 'Completed') AS spent,
         count(total_amount) FILTER (WHERE status = 'Completed') AS spent_count
  FROM orders_once WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email, c.registration_date,
       CAST(coalesce(pc.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(pc.spent, 0) AS DECIMAL(18,2)) AS total_spent,
       CASE WHEN pc.spent_count > 0 THEN pc.spent::DOUBLE / pc.spent_count END AS avg_order_value,
       pc.first_order_date, pc.last_order_date
FROM shop_customers c LEFT JOIN per_customer pc ON pc.customer_id = c.customer_id
"""


def monthly_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: completed orders with lines, customers, line revenue and the line-weighted mean order."""
    t = read_shop_tables(spark, tables_dir)
    return A.monthly_sales_summary(t.orders, t.order_items)


def _monthly_sales_sql(weighted: bool) -> str:
    if weighted:
        num = "sum(o.total_amount * o.n_lines)"
        den = "sum(o.n_lines) FILTER (WHERE o.total_amount IS NOT NULL)"
    else:
        num = "sum(o.total_amount)"
        den = "count(o.total_amount)"
    return f"""
WITH {_ONCE},
per_order AS (SELECT order_id, count(*) AS n_lines, sum(line_total) AS line_revenue FROM lines_once GROUP BY order_id),
o AS (SELECT d.*, p.n_lines, p.line_revenue FROM completed d JOIN per_order p ON p.order_id = d.order_id)
SELECT strftime(o.order_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS total_orders,
       count(DISTINCT o.customer_id) AS unique_customers,
       CAST(sum(o.line_revenue) AS DECIMAL(18,2)) AS total_revenue,
       CASE WHEN {den} > 0 THEN {num}::DOUBLE / {den} END AS avg_order_value
FROM o GROUP BY 1 ORDER BY 1
"""


MONTHLY_SALES_SUMMARY_SQL = _monthly_sales_sql(True)


def monthly_sales_summary_order_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: completed orders with lines, customers, line revenue and the plain mean order."""
    t = read_shop_tables(spark, tables_dir)
    return A.monthly_sales_summary(t.orders, t.order_items, line_weighted=False)


MONTHLY_SALES_SUMMARY_ORDER_MEAN_SQL = _monthly_sales_sql(False)


def top_selling_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most line revenue, with their sales summary."""
    t = read_shop_tables(spark, tables_dir)
    return A.top_selling_products(t.products, t.order_items)


TOP_SELLING_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCT_SALES_SUMMARY_SQL}) ORDER BY total_revenue DESC NULLS LAST, product_id LIMIT 10
"""


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the largest completed spend, with their order summary."""
    t = read_shop_tables(spark, tables_dir)
    return A.customer_lifetime_value(t.customers, t.orders)


CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT * FROM ({CUSTOMER_ORDER_SUMMARY_SQL}) ORDER BY total_spent DESC, customer_id LIMIT 10
"""


def product_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count and mean rating per catalogue product."""
    t = read_shop_tables(spark, tables_dir)
    return A.product_review_summary(t.products, t.reviews)


PRODUCT_REVIEW_SUMMARY_SQL = """
WITH rv AS (SELECT product_id, count(*) AS n, sum(rating) AS s FROM shop_reviews GROUP BY product_id)
SELECT p.product_id, p.name, CAST(coalesce(rv.n, 0) AS BIGINT) AS review_count,
       CASE WHEN rv.n > 0 THEN rv.s::DOUBLE / rv.n END AS avg_rating
FROM shop_products p LEFT JOIN rv ON rv.product_id = p.product_id
"""


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products with the most completed line revenue in each category."""
    t = read_shop_tables(spark, tables_dir)
    return A.top_products_per_category(t.products, t.order_items, t.orders)


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {_ONCE},
sales AS (SELECT product_id, sum(line_total) AS revenue, sum(quantity) AS units FROM completed_lines GROUP BY product_id),
ranked AS (
  SELECT p.category, p.product_id, p.name, s.revenue, s.units,
         row_number() OVER (PARTITION BY p.category ORDER BY s.revenue DESC, p.product_id) AS rank
  FROM sales s JOIN shop_products p ON p.product_id = s.product_id)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, name, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(units AS BIGINT) AS units
FROM ranked WHERE rank <= 5 ORDER BY category, rank
"""


def customer_acquisition_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New registrations and first-time completed buyers per month."""
    t = read_shop_tables(spark, tables_dir)
    return A.customer_acquisition_by_month(t.customers, t.orders)


CUSTOMER_ACQUISITION_BY_MONTH_SQL = f"""
WITH {_ONCE},
new AS (SELECT strftime(registration_date, '%Y-%m') AS month, count(*) AS n FROM shop_customers
        WHERE registration_date IS NOT NULL GROUP BY 1),
firsts AS (SELECT customer_id, min(order_date) AS first_date FROM completed
           WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM shop_customers)
           GROUP BY customer_id),
buyers AS (SELECT strftime(first_date, '%Y-%m') AS month, count(*) AS n FROM firsts GROUP BY 1)
SELECT coalesce(new.month, buyers.month) AS month, CAST(coalesce(new.n, 0) AS BIGINT) AS new_customers,
       CAST(coalesce(buyers.n, 0) AS BIGINT) AS first_time_buyers
FROM new FULL OUTER JOIN buyers ON new.month = buyers.month ORDER BY 1
"""


def revenue_by_calendar_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders and revenue per calendar month, with each month's share."""
    t = read_shop_tables(spark, tables_dir)
    return A.revenue_by_calendar_month(t.orders)


REVENUE_BY_CALENDAR_MONTH_SQL = f"""
WITH {_ONCE},
m AS (SELECT CAST(month(order_date) AS INTEGER) AS month_of_year, count(*) AS order_count,
             sum(total_amount) AS total_revenue
      FROM completed WHERE order_date IS NOT NULL GROUP BY 1)
SELECT month_of_year, order_count, CAST(total_revenue AS DECIMAL(18,2)) AS total_revenue,
       CASE WHEN sum(total_revenue) OVER () = 0 THEN NULL
            ELSE total_revenue::DOUBLE / (sum(total_revenue) OVER ())::DOUBLE END AS revenue_share
FROM m ORDER BY 1
"""


def margin_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue, cost of goods, gross profit and margin per category."""
    t = read_shop_tables(spark, tables_dir)
    return A.margin_by_category(t.products, t.order_items, t.orders)


MARGIN_BY_CATEGORY_SQL = f"""
WITH {_ONCE},
c AS (SELECT p.category, sum(l.line_total) AS revenue, sum(l.quantity * p.cost) AS cogs
      FROM completed_lines l JOIN shop_products p ON p.product_id = l.product_id GROUP BY p.category)
SELECT category, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(cogs AS DECIMAL(18,2)) AS cost_of_goods,
       CAST(revenue - cogs AS DECIMAL(18,2)) AS gross_profit,
       {rdbl('100 * (revenue - cogs)', 'revenue', 2)} AS margin_pct
FROM c ORDER BY category
"""


def inventory_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: completed units sold against stock on hand."""
    t = read_shop_tables(spark, tables_dir)
    return A.inventory_turnover(t.products, t.order_items, t.orders)


INVENTORY_TURNOVER_SQL = f"""
WITH {_ONCE},
s AS (SELECT product_id, sum(quantity) AS units FROM completed_lines GROUP BY product_id)
SELECT p.product_id, p.category, CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold, p.stock_quantity,
       CASE WHEN p.stock_quantity > 0 THEN coalesce(s.units, 0)::DOUBLE / p.stock_quantity END AS turnover
FROM shop_products p LEFT JOIN s ON s.product_id = p.product_id
"""


def rating_sales_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of mean rating with completed units and revenue across products."""
    t = read_shop_tables(spark, tables_dir)
    return A.rating_sales_correlation(t.orders, t.order_items, t.products, t.reviews)


RATING_SALES_CORRELATION_SQL = f"""
WITH {_ONCE}, {_SOLD_AND_REVIEWED},
x AS (SELECT rating_sum::DOUBLE / n_reviews AS rating, units::DOUBLE AS units, revenue::DOUBLE AS revenue FROM rated)
SELECT count(*) AS product_count,
       CASE WHEN count(*) >= 2 AND min(rating) < max(rating) AND min(units) < max(units) THEN corr(rating, units) END AS pearson_units,
       CASE WHEN count(*) >= 2 AND min(rating) < max(rating) AND min(revenue) < max(revenue) THEN corr(rating, revenue) END AS pearson_revenue
FROM x
"""


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and completed revenue per payment method and month, with the month's order share."""
    t = read_shop_tables(spark, tables_dir)
    return A.payment_method_mix(t.orders)


PAYMENT_METHOD_MIX_SQL = f"""
WITH {_ONCE},
g AS (SELECT strftime(order_date, '%Y-%m') AS month, payment_method, count(*) AS orders,
             sum(total_amount) FILTER (WHERE status = 'Completed') AS revenue
      FROM orders_once WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT month, payment_method, orders, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS completed_revenue,
       orders::DOUBLE / (sum(orders) OVER (PARTITION BY month))::DOUBLE AS order_share
FROM g ORDER BY 1, 2
"""


def customer_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer with completed orders."""
    t = read_shop_tables(spark, tables_dir)
    return A.customer_rfm_segments(t.orders)


CUSTOMER_RFM_SEGMENTS_SQL = f"""
WITH {_ONCE},
pc AS (SELECT customer_id, max(order_date) AS last_date, count(*) AS frequency,
              sum(coalesce(total_amount, 0)) AS monetary
       FROM completed WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(order_date) IS NOT NULL),
r AS (SELECT *, CAST(date_diff('day', last_date, (SELECT max(last_date) FROM pc)) AS BIGINT) AS recency_days,
             count(*) OVER () AS n FROM pc),
ranked AS (SELECT *,
  rank() OVER (ORDER BY recency_days DESC) AS r_rank,
  rank() OVER (ORDER BY frequency) AS f_rank,
  rank() OVER (ORDER BY monetary) AS m_rank FROM r)
SELECT customer_id, recency_days, CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DECIMAL(18,2)) AS monetary,
       CAST((r_rank - 1) * 5 // n + 1 AS INTEGER) AS r_score, CAST((f_rank - 1) * 5 // n + 1 AS INTEGER) AS f_score,
       CAST((m_rank - 1) * 5 // n + 1 AS INTEGER) AS m_score,
       CAST((r_rank - 1) * 5 // n + 1 AS VARCHAR) || CAST((f_rank - 1) * 5 // n + 1 AS VARCHAR)
         || CAST((m_rank - 1) * 5 // n + 1 AS VARCHAR) AS segment
FROM ranked
"""


def rollup_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's total recomputed from its lines."""
    t = read_shop_tables(spark, tables_dir)
    return A.rollup_order_totals(t.orders, t.order_items)


ROLLUP_ORDER_TOTALS_SQL = f"""
WITH {_ONCE},
s AS (SELECT order_id, sum(line_total) AS line_sum FROM lines_once GROUP BY order_id)
SELECT o.order_id, CAST(coalesce(s.line_sum, 0) AS DECIMAL(18,2)) AS total_amount
FROM (SELECT DISTINCT order_id FROM orders_once) o LEFT JOIN s ON s.order_id = o.order_id
"""


def order_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines."""
    t = read_shop_tables(spark, tables_dir)
    return A.order_total_reconciliation(t.orders, t.order_items)


ORDER_TOTAL_RECONCILIATION_SQL = f"""
WITH {_ONCE},
s AS (SELECT order_id, sum(line_total) AS line_sum FROM lines_once GROUP BY order_id),
j AS (SELECT o.order_id, o.status, o.total_amount AS stored_total,
             CAST(coalesce(s.line_sum, 0) AS DECIMAL(18,2)) AS line_sum
      FROM orders_once o LEFT JOIN s ON s.order_id = o.order_id)
SELECT order_id, status, stored_total, line_sum, CAST(stored_total - line_sum AS DECIMAL(18,2)) AS difference
FROM j WHERE stored_total IS NULL OR stored_total <> line_sum
"""


def category_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed line revenue, units and orders per product category and order month."""
    t = read_shop_tables(spark, tables_dir)
    return A.category_monthly_revenue(t.orders, t.order_items, t.products)


CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH {_ONCE}
SELECT p.category, strftime(o.order_date, '%Y-%m') AS month, count(DISTINCT o.order_id) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS units, CAST(sum(l.line_total) AS DECIMAL(18,2)) AS revenue
FROM completed o JOIN lines_once l ON l.order_id = o.order_id
JOIN shop_products p ON p.product_id = l.product_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def frequently_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs bought together in at least five completed orders, with support and confidence."""
    t = read_shop_tables(spark, tables_dir)
    return baskets.frequently_bought_together(t.orders, t.order_items)


FREQUENTLY_BOUGHT_TOGETHER_SQL = f"""
WITH {_ONCE},
b AS (SELECT DISTINCT order_id, product_id FROM completed_lines),
n AS (SELECT count(DISTINCT order_id) AS baskets FROM b),
s AS (SELECT product_id, count(*) AS with_p FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.product_a, p.product_b, p.orders_together,
       p.orders_together::DOUBLE / (SELECT baskets FROM n)::DOUBLE AS support,
       p.orders_together::DOUBLE / sa.with_p AS confidence_a_to_b,
       p.orders_together::DOUBLE / sb.with_p AS confidence_b_to_a
FROM p JOIN s sa ON sa.product_id = p.product_a JOIN s sb ON sb.product_id = p.product_b
"""


def customer_retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration cohort and months since registration: customers active that month."""
    t = read_shop_tables(spark, tables_dir)
    return A.customer_retention_matrix(t.customers, t.orders)


CUSTOMER_RETENTION_MATRIX_SQL = f"""
WITH {_ONCE},
active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS active_month FROM completed
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
members AS (SELECT customer_id, date_trunc('month', registration_date) AS cohort_start FROM shop_customers
            WHERE registration_date IS NOT NULL),
sizes AS (SELECT cohort_start, count(*) AS cohort_size FROM members GROUP BY 1),
offs AS (SELECT m.cohort_start, CAST(date_diff('month', m.cohort_start, a.active_month) AS INTEGER) AS months_since,
                count(*) AS active_customers
         FROM active a JOIN members m ON m.customer_id = a.customer_id
         WHERE a.active_month >= m.cohort_start GROUP BY 1, 2)
SELECT strftime(o.cohort_start, '%Y-%m') AS cohort_month, o.months_since, s.cohort_size, o.active_customers,
       {rdbl('100 * o.active_customers', 's.cohort_size')} AS retention_pct
FROM offs o JOIN sizes s ON s.cohort_start = o.cohort_start ORDER BY 1, 2
"""


def supplier_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier: catalogue size, sales, revenue, units, margin and mean rating."""
    t = read_shop_tables(spark, tables_dir)
    return A.supplier_performance(t.products, t.order_items, t.orders, t.reviews)


SUPPLIER_PERFORMANCE_SQL = f"""
WITH {_ONCE},
sales AS (SELECT product_id, sum(quantity) AS units, sum(line_total) AS revenue FROM completed_lines GROUP BY 1),
rv AS (SELECT product_id, count(*) AS n_reviews, sum(rating) AS rating_sum FROM shop_reviews GROUP BY 1),
s AS (SELECT p.supplier, count(*) AS products, count(sales.revenue) AS products_sold,
             coalesce(sum(sales.revenue), 0) AS revenue, coalesce(sum(sales.units), 0) AS units,
             coalesce(sum(sales.units * p.cost), 0) AS cogs, sum(rv.rating_sum) AS rating_sum,
             coalesce(sum(rv.n_reviews), 0) AS reviews
      FROM shop_products p LEFT JOIN sales ON sales.product_id = p.product_id
      LEFT JOIN rv ON rv.product_id = p.product_id GROUP BY p.supplier)
SELECT supplier, products, products_sold, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(units AS BIGINT) AS units,
       {rdbl('100 * (revenue - cogs)', 'revenue', 2)} AS margin_pct, CAST(reviews AS BIGINT) AS review_count,
       CASE WHEN reviews > 0 THEN rating_sum::DOUBLE / reviews END AS avg_rating
FROM s ORDER BY revenue DESC, supplier
"""


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders, line revenue and revenue share by number of distinct products per order."""
    t = read_shop_tables(spark, tables_dir)
    return baskets.basket_size_distribution(t.orders, t.order_items)


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_ONCE},
per_order AS (SELECT order_id, count(DISTINCT product_id) AS basket_size, sum(line_total) AS revenue
              FROM completed_lines GROUP BY order_id),
sizes AS (SELECT basket_size, count(*) AS orders, sum(revenue) AS revenue FROM per_order GROUP BY 1)
SELECT CAST(basket_size AS INTEGER) AS basket_size, orders, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE END AS revenue_share
FROM sizes ORDER BY 1
"""
