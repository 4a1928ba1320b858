"""Sampling and assignment jobs over the shop tables (seeded; the same output on any cluster)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sampling as G
from tillroll.sources.tables import read_shop_tables


def assign_weighted_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded category draw per product from the catalogue category weights."""
    products = read_shop_tables(spark, tables_dir).products
    return G.assign_weighted_category(products.select("product_id")).select("product_id", "drawn_category")


def sample_whales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly a fifth of the customers, drawn uniformly, as heavy buyers."""
    return G.sample_whales(read_shop_tables(spark, tables_dir).customers)


def price_percentile_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's price percentile, ties sharing their average rank."""
    return G.price_percentile_rank(read_shop_tables(spark, tables_dir).products)


PRICE_PERCENTILE_RANK_SQL = """
SELECT product_id, price,
       ((rank() OVER (ORDER BY price) - 1) * 2 + count(*) OVER (PARTITION BY price) + 1)::DOUBLE
         / (2 * count(*) OVER ())::DOUBLE AS price_percentile
FROM shop_products WHERE price IS NOT NULL
"""


def weighted_pick_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A product drawn per order line by category appeal and price rank."""
    t = read_shop_tables(spark, tables_dir)
    return G.weighted_pick_products(t.order_items, t.products)


def weighted_review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines chosen for review: a revenue-weighted sample of 30% without replacement."""
    return G.weighted_review_sample(read_shop_tables(spark, tables_dir).order_items)


def seasonal_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seasonal order date per order between registration and the end of 2024."""
    t = read_shop_tables(spark, tables_dir)
    return G.seasonal_order_dates(t.orders, t.customers)


def allocate_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of 1 to 5 per order summing exactly to the number of distinct order lines."""
    t = read_shop_tables(spark, tables_dir)
    return G.allocate_line_counts(t.orders, t.order_items)


def unique_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mails rebuilt as first.last@domain, numbering collisions in customer id order."""
    return G.unique_emails(read_shop_tables(spark, tables_dir).customers)


UNIQUE_EMAILS_SQL = """
WITH c AS (
  SELECT customer_id, lower(trim(first_name)) || '.' || lower(trim(last_name)) AS base,
         lower(split_part(email, '@', -1)) AS domain
  FROM shop_customers
  WHERE email LIKE '%@%' AND first_name IS NOT NULL AND last_name IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY base, domain ORDER BY customer_id) AS k FROM c)
SELECT customer_id, base || CASE WHEN k = 1 THEN '' ELSE CAST(k - 1 AS VARCHAR) END || '@' || domain AS new_email FROM n
"""
