"""Data-quality jobs: each reads the shop tables from a folder and returns its check table.

Equivalent SQL (DuckDB dialect, tables registered as views under their names) sits beside
each job; the per-table checks are generated from the same table definitions.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema as S
from tillroll.operators import quality as Q
from tillroll.session import job_dir
from tillroll.sources.tables import read_shop_tables, read_tables_as_given

_ONCE = """
orders_once AS (SELECT DISTINCT * FROM shop_orders),
lines_once AS (SELECT DISTINCT * FROM shop_order_items)
"""


def _frames(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_shop_tables(spark, tables_dir).by_name()


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each table has every required column."""
    return Q.check_required_columns(spark, read_tables_as_given(spark, tables_dir, S.LOAD_ORDER))


CHECK_REQUIRED_COLUMNS_SQL = "WITH req(table_name, column_name) AS (VALUES " + ", ".join(
    f"('{t}', '{c}')" for t, cols in S.REQUIRED_COLUMNS.items() for c in cols) + """)
SELECT r.table_name, r.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = r.table_name AND c.column_name = r.column_name) AS present
FROM req r
"""


def check_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary-key values per table, with the five smallest as a sample."""
    return Q.check_duplicate_keys(_frames(spark, tables_dir))


CHECK_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS duplicate_keys,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows,
       (SELECT coalesce(list(k ORDER BY k), []::BIGINT[]) FROM (SELECT k FROM d_{t} ORDER BY k LIMIT 5)) AS sample_keys,
       count(*) = 0 AS passed
FROM d_{t}""" for t, k in S.PRIMARY_KEYS.items() if t in S.ALL_TABLES)
CHECK_DUPLICATE_KEYS_SQL = "WITH " + ",\n".join(
    f"d_{t} AS (SELECT {k} AS k, count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
    for t, k in S.PRIMARY_KEYS.items() if t in S.ALL_TABLES) + CHECK_DUPLICATE_KEYS_SQL


def check_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count in each required column of each table."""
    return Q.check_nulls(_frames(spark, tables_dir))


CHECK_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {t}"
    for t, cols in S.NOT_NULL_COLUMNS.items() for c in cols)


def check_unique_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses carried by more than one customer row, with those customers."""
    return Q.check_unique_email(_frames(spark, tables_dir)[S.CUSTOMERS])


CHECK_UNIQUE_EMAIL_SQL = """
SELECT email, count(*) AS customer_count, list(customer_id ORDER BY customer_id) AS customer_ids
FROM shop_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of each of the sixteen declared row rules."""
    return Q.check_constraints(_frames(spark, tables_dir))


CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.name}' AS rule, '{r.table}' AS table_name, count(*) FILTER (WHERE NOT ({r.sql})) AS violations, "
    f"count(*) FILTER (WHERE NOT ({r.sql})) = 0 AS passed FROM {r.table}" for r in S.RULES)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan child rows for each declared relationship."""
    return Q.check_foreign_keys(_frames(spark, tables_dir))


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fk.child_table}' AS child_table, '{fk.child_column}' AS child_column, "
    f"'{fk.parent_table}' AS parent_table, count(*) AS orphan_rows, count(*) = 0 AS passed "
    f"FROM {fk.child_table} c WHERE c.{fk.child_column} IS NULL OR NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent_table} p WHERE p.{fk.parent_column} = c.{fk.child_column})"
    for fk in S.FOREIGN_KEYS)


def orders_before_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders dated before their customer's registration."""
    t = read_shop_tables(spark, tables_dir)
    return Q.orders_before_registration(t.orders, t.customers)


ORDERS_BEFORE_REGISTRATION_SQL = f"""
WITH {_ONCE}
SELECT o.order_id, o.customer_id, o.order_date, c.registration_date,
       CAST(date_diff('day', o.order_date, c.registration_date) AS BIGINT) AS days_early
FROM orders_once o JOIN shop_customers c ON c.customer_id = o.customer_id
WHERE o.order_date < c.registration_date
"""


def reviews_before_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews written before the same customer's order of that product."""
    t = read_shop_tables(spark, tables_dir)
    return Q.reviews_before_order(t.reviews, t.order_items, t.orders)


REVIEWS_BEFORE_ORDER_SQL = f"""
WITH {_ONCE},
pairs AS (
  SELECT r.review_id FROM shop_reviews r
  JOIN lines_once l ON l.product_id = r.product_id
  JOIN orders_once o ON o.order_id = l.order_id AND o.customer_id = r.customer_id
  WHERE o.order_date > r.review_date)
SELECT CAST(count(*) AS BIGINT) AS pair_count, count(DISTINCT review_id) AS review_count, count(*) = 0 AS passed
FROM pairs
"""


def check_profit_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose margin lies outside the 20-50% band."""
    return Q.check_profit_margins(_frames(spark, tables_dir)[S.PRODUCTS])


CHECK_PROFIT_MARGINS_SQL = """
SELECT product_id, price, cost, (price - cost)::DOUBLE / price::DOUBLE AS margin
FROM shop_products
WHERE price IS NOT NULL AND cost IS NOT NULL AND price <> 0
  AND ((price - cost) * price < 0.20 * price * price OR (price - cost) * price > 0.50 * price * price)
"""


def check_line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose stored total is more than a cent from quantity x price x (1 - discount)."""
    return Q.check_line_totals(_frames(spark, tables_dir)[S.ORDER_ITEMS])


CHECK_LINE_TOTALS_SQL = f"""
WITH {_ONCE},
x AS (SELECT order_item_id, order_id, line_total,
             CAST(quantity * unit_price * (1 - discount) AS DECIMAL(38,6)) AS expected FROM lines_once)
SELECT order_item_id, order_id, line_total, expected, CAST(line_total - expected AS DECIMAL(38,6)) AS difference
FROM x WHERE abs(line_total - expected) > 0.01
"""


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and emptiness of each table."""
    return Q.table_row_counts(_frames(spark, tables_dir))


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) = 0 AS empty" for t in S.ALL_TABLES)


def date_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest value and NULL count of each date column."""
    return Q.date_ranges(_frames(spark, tables_dir))


DATE_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, min({c}) AS min_date, max({c}) AS max_date, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}" for t, c in S.DATE_COLUMNS)


def products_without_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products on no order line."""
    t = read_shop_tables(spark, tables_dir)
    return Q.products_without_sales(t.products, t.order_items)


PRODUCTS_WITHOUT_SALES_SQL = """
SELECT product_id, name, category FROM shop_products p
WHERE NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.product_id = p.product_id)
"""


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with no order of any status."""
    t = read_shop_tables(spark, tables_dir)
    return Q.customers_without_orders(t.customers, t.orders)


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, email, registration_date FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""


def orders_without_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with no order lines."""
    t = read_shop_tables(spark, tables_dir)
    return Q.orders_without_items(t.orders, t.order_items)


ORDERS_WITHOUT_ITEMS_SQL = f"""
WITH {_ONCE}
SELECT order_id, customer_id, status, total_amount FROM orders_once o
WHERE NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id)
"""


def orders_without_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose customer is missing."""
    t = read_shop_tables(spark, tables_dir)
    return Q.orders_without_customer(t.orders, t.customers)


ORDERS_WITHOUT_CUSTOMER_SQL = f"""
WITH {_ONCE}
SELECT order_id, customer_id, order_date, status FROM orders_once o
WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
"""


def check_expected_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each table against its configured target."""
    return Q.check_expected_counts(_frames(spark, tables_dir))


CHECK_EXPECTED_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({n} AS BIGINT) AS expected, count(*) AS actual, count(*) = {n} AS passed FROM {t}"
    for t, n in Q.DEFAULT_EXPECTED_COUNTS.items())


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of line revenue earned from the top fifth of customers."""
    t = read_shop_tables(spark, tables_dir)
    return Q.revenue_concentration(t.orders, t.order_items)


REVENUE_CONCENTRATION_SQL = f"""
WITH {_ONCE},
rev AS (SELECT o.customer_id, sum(l.line_total) AS revenue FROM lines_once l
        JOIN orders_once o ON o.order_id = l.order_id WHERE o.customer_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id) AS pos, count(*) OVER () AS n FROM rev),
s AS (SELECT count(*) AS customer_count, CAST(coalesce(max(ceil(n * 0.2)), 0) AS BIGINT) AS segment_size,
             CAST(coalesce(sum(revenue) FILTER (WHERE pos <= ceil(n * 0.2)), 0) AS DECIMAL(18,2)) AS segment_revenue,
             CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS total_revenue FROM ranked)
SELECT *, CASE WHEN total_revenue <> 0 THEN segment_revenue::DOUBLE / total_revenue::DOUBLE END AS share,
       CASE WHEN total_revenue <> 0 THEN segment_revenue::DOUBLE / total_revenue::DOUBLE >= 0.58 END AS passed
FROM s
"""


def category_order_value_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean order value of orders containing Electronics against all other orders."""
    t = read_shop_tables(spark, tables_dir)
    return Q.category_order_value_lift(t.orders, t.order_items, t.products)


CATEGORY_ORDER_VALUE_LIFT_SQL = f"""
WITH {_ONCE},
w AS (SELECT DISTINCT l.order_id FROM lines_once l JOIN shop_products p ON p.product_id = l.product_id
      WHERE p.category = 'Electronics'),
f AS (SELECT o.order_id, o.total_amount, o.order_id IN (SELECT order_id FROM w) AS is_with FROM orders_once o),
s AS (SELECT count(*) FILTER (WHERE is_with) AS orders_with, count(*) FILTER (WHERE NOT is_with) AS orders_without,
             avg(total_amount::DOUBLE) FILTER (WHERE is_with) AS mean_with,
             avg(total_amount::DOUBLE) FILTER (WHERE NOT is_with) AS mean_without FROM f)
SELECT *, mean_with >= mean_without AS passed FROM s
"""


def check_status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order status shares against their expected values."""
    return Q.check_status_distribution(_frames(spark, tables_dir)[S.ORDERS])


CHECK_STATUS_DISTRIBUTION_SQL = f"""
WITH {_ONCE},
e(status, expected_share) AS (VALUES ('Completed', 0.80), ('Processing', 0.10), ('Cancelled', 0.05), ('Returned', 0.05)),
t AS (SELECT count(*) AS total FROM orders_once),
o AS (SELECT e.status, e.expected_share::DOUBLE AS expected_share,
       CASE WHEN t.total > 0 THEN (SELECT count(*) FROM orders_once o WHERE o.status = e.status)::DOUBLE / t.total
            ELSE 0.0 END AS observed_share
       FROM e, t)
SELECT status, expected_share, observed_share, abs(observed_share - expected_share) <= 0.05 AS passed FROM o
"""


def enrich_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their product's name and category; fails if a product key repeats."""
    t = read_shop_tables(spark, tables_dir)
    return Q.enrich_order_lines(t.order_items, t.products)


ENRICH_ORDER_LINES_SQL = f"""
WITH {_ONCE}
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.line_total, p.name, p.category
FROM lines_once l LEFT JOIN shop_products p ON p.product_id = l.product_id
"""


def column_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the five tables: rows, NULLs, distinct values and extremes."""
    return Q.column_statistics(_frames(spark, tables_dir))


COLUMN_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(DISTINCT {c}) AS distinct_count, "
    f"CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value FROM {t}"
    for t in S.LOAD_ORDER for c in S.SCHEMAS[t].fieldNames())


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long-format audit of row counts, date ranges, orphans, rule violations and anomalies, as a
    table of its own beside the loaded snapshots."""
    path = os.path.join(job_dir(spark, "shop_store", "store"), "reports", uuid.uuid4().hex)
    Q.data_quality_report(_frames(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def _report_sql() -> str:
    parts = [f"SELECT 'rows:{t}' AS check_name, 'warning' AS severity, count(*) AS value, NULL::DATE AS min_date, "
             f"NULL::DATE AS max_date FROM {t}" for t in S.LOAD_ORDER]
    parts += [f"SELECT 'dates:{t}.{c}', 'info', count({c}), min({c}), max({c}) FROM {t}" for t, c in S.DATE_COLUMNS]
    parts += [f"SELECT 'orphans:{fk.child_table}.{fk.child_column}', 'error', count(*), NULL, NULL "
              f"FROM {fk.child_table} c WHERE c.{fk.child_column} IS NULL OR NOT EXISTS "
              f"(SELECT 1 FROM {fk.parent_table} p WHERE p.{fk.parent_column} = c.{fk.child_column})"
              for fk in S.FOREIGN_KEYS]
    for name, severity, sql in (
            ("orders_before_registration", "error", ORDERS_BEFORE_REGISTRATION_SQL),
            ("margin_violations", "error", CHECK_PROFIT_MARGINS_SQL),
            ("line_total_violations", "error", CHECK_LINE_TOTALS_SQL),
            ("products_without_sales", "anomaly", PRODUCTS_WITHOUT_SALES_SQL),
            ("customers_without_orders", "anomaly", CUSTOMERS_WITHOUT_ORDERS_SQL),
            ("orders_without_items", "anomaly", ORDERS_WITHOUT_ITEMS_SQL),
            ("orders_without_customer", "anomaly", ORDERS_WITHOUT_CUSTOMER_SQL)):
        parts.append(f"SELECT '{name}', '{severity}', count(*), NULL, NULL FROM ({sql})")
    parts.append(f"SELECT 'reviews_before_order', 'warning', pair_count, NULL, NULL FROM ({REVIEWS_BEFORE_ORDER_SQL})")
    body = "\nUNION ALL\n".join(parts)
    return f"""
SELECT check_name, severity, CAST(value AS BIGINT) AS value, min_date, max_date,
       CASE WHEN check_name LIKE 'rows:%' THEN value > 0 WHEN check_name LIKE 'dates:%' THEN true ELSE value = 0 END AS passed
FROM ({body})
"""


DATA_QUALITY_REPORT_SQL = _report_sql()
