"""Jobs on customers and what they bought. Equivalent SQL stands beside each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import purchases
from tillroll.sources.tables import read_shop_tables


def verified_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase behind each review, and how many days later the review was written."""
    t = read_shop_tables(spark, tables_dir)
    return purchases.verified_reviews(t.reviews, t.orders, t.order_items)


VERIFIED_REVIEWS_SQL = """
WITH p AS (SELECT DISTINCT o.customer_id, l.product_id, o.order_id, o.order_date
           FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_order_items) l ON l.order_id = o.order_id)
SELECT r.review_id, count(p.order_id) > 0 AS verified, max(p.order_id) FILTER (WHERE p.order_date = latest) AS order_id,
       any_value(latest) AS order_date, any_value(r.review_date - latest) AS days_after, count(p.order_id) AS purchases
FROM (SELECT *, row_number() OVER () AS n FROM shop_reviews) r
LEFT JOIN (SELECT n, max(order_date) AS latest FROM (SELECT *, row_number() OVER () AS n FROM shop_reviews) r JOIN p
           ON p.customer_id = r.customer_id AND p.product_id = r.product_id AND p.order_date <= r.review_date GROUP BY 1) m ON m.n = r.n
LEFT JOIN p ON p.customer_id = r.customer_id AND p.product_id = r.product_id AND p.order_date <= r.review_date
GROUP BY r.n, r.review_id
"""
