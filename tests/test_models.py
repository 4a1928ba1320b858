"""Approximate aggregates against exact answers, and the learned models' held-out quality."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root, duck_query
from tillroll.operators import approx as X
from tillroll.operators import models as ML
from tillroll.sources.tables import read_shop_tables


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def test_approx_distinct_customers_within_five_percent(spark, odd_dir):
    orders = read_shop_tables(spark, odd_dir).orders
    got = {r["month"]: r["approx_customers"] for r in X.approx_distinct_customers_per_month(orders).collect()}
    exact = duck_query(odd_dir, "SELECT strftime(order_date, '%Y-%m') AS m, count(DISTINCT customer_id) AS n "
                                "FROM shop_orders WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1").to_pylist()
    assert set(got) == {r["m"] for r in exact}
    for r in exact:
        assert abs(got[r["m"]] - r["n"]) <= 0.05 * r["n"]


def test_approx_quantiles_within_rank_bounds(spark, odd_dir):
    orders = read_shop_tables(spark, odd_dir).orders
    got = {r["month"]: r for r in X.approx_order_value_quantiles(orders).collect()}
    amounts = duck_query(odd_dir, "SELECT strftime(order_date, '%Y-%m') AS m, list(total_amount::DOUBLE ORDER BY total_amount) AS v "
                                  "FROM (SELECT DISTINCT * FROM shop_orders) WHERE status = 'Completed' "
                                  "AND order_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1").to_pylist()
    for r in amounts:
        values, row = r["v"], got[r["m"]]
        n = len(values)
        assert row["orders"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= row[name] <= values[hi - 1]


def test_approx_top_products_bounds(spark, odd_dir):
    items = read_shop_tables(spark, odd_dir).order_items
    got = {r["product_id"]: r["approx_lines"] for r in X.approx_top_products(items).collect()}
    exact = duck_query(odd_dir, "SELECT product_id, count(DISTINCT order_item_id) AS n FROM shop_order_items GROUP BY 1").to_pylist()
    total = sum(r["n"] for r in exact)
    for r in exact:
        share = r["n"] / total
        if share >= 0.01:
            assert abs(got[r["product_id"]] - r["n"]) <= 0.001 * total
        if share < 0.005:
            assert r["product_id"] not in got


def test_sentiment_meets_quality_bar(spark, mid_dir, scratch):
    reviews = read_shop_tables(spark, mid_dir).reviews
    predicted = ML.review_sentiment_classifier(reviews, os.path.join(scratch, "model"))
    truth = reviews.select("review_id", ML.sentiment_label().alias("truth"))
    joined = predicted.join(truth, "review_id")
    hit = (F.col("truth") == F.col("predicted_sentiment")).cast("double")
    assert joined.agg(F.avg(hit)).first()[0] >= 0.9
    for row in joined.groupBy("truth").agg(F.avg(hit).alias("recall")).collect():
        assert row["recall"] >= 0.8, row
    usable = reviews.where(F.col("review_text").isNotNull() & F.col("rating").between(1, 5)
                           & (F.pmod("review_id", F.lit(5)) == 0))
    assert predicted.count() == usable.count()


def test_repeat_purchase_propensity_ranks_active_buyers_higher(spark, small_dir, scratch):
    t = read_shop_tables(spark, small_dir)
    scored = ML.repeat_purchase_propensity(t.customers, t.orders, t.order_items, os.path.join(scratch, "model"))
    rows = scored.collect()
    assert all(0.0 <= r["repeat_probability"] <= 1.0 for r in rows)
    active = [r["repeat_probability"] for r in rows if r["frequency"] >= 3 and r["recency_days"] <= 60]
    idle = [r["repeat_probability"] for r in rows if r["frequency"] == 1 and r["recency_days"] >= 300]
    if active and idle:
        assert sum(active) / len(active) > sum(idle) / len(idle)


def test_category_forecast_covers_each_category(spark, small_dir):
    t = read_shop_tables(spark, small_dir)
    out = ML.category_revenue_forecast(t.orders, t.order_items, t.products).collect()
    months = {r["forecast_month"] for r in out}
    assert len(months) == 1
    assert all(r["forecast_revenue"] >= 0 for r in out)
    assert len(out) == len({r["category"] for r in out})


def test_forecast_counts_empty_months_and_leaves_out_one_that_has_only_begun(spark, small_dir):
    t = read_shop_tables(spark, small_dir)
    product = t.products.where("price > 0").orderBy("product_id").limit(1)
    sales = [("2024-01-10", 100), ("2024-02-10", 200), ("2024-04-29", 400), ("2024-05-02", 5000)]
    day = F.element_at(F.array(*(F.lit(d).cast("date") for d, _ in sales)), F.col("order_id").cast("int"))
    total = F.element_at(F.array(*(F.lit(v) for _, v in sales)), F.col("order_id").cast("int"))
    ids = spark.range(1, 5).withColumnRenamed("id", "order_id")
    orders = ids.select("order_id", F.lit(1).cast("long").alias("customer_id"), day.alias("order_date"), F.lit("Completed").alias("status"))
    items = ids.crossJoin(product.select("product_id")).select(
        "order_id", "product_id", F.col("order_id").alias("order_item_id"), F.lit(1).cast("long").alias("quantity"),
        total.cast("decimal(18,2)").alias("unit_price"), F.lit(0).cast("decimal(5,4)").alias("discount"), total.cast("decimal(18,2)").alias("line_total"))
    [row] = ML.category_revenue_forecast(orders, items, product).collect()
    slope, level = np.polyfit(range(4), [100, 200, 0, 400], 1)
    assert (row.forecast_month, row.history_months) == ("2024-05", 4)
    assert abs(float(row.forecast_revenue) - (level + 4 * slope)) < 0.01 and abs(row.trend_per_month - slope) < 1e-6


def test_models_without_anything_to_learn_from_predict_nothing(spark, odd_dir, scratch):
    t = read_shop_tables(spark, odd_dir)
    no_reviews, no_orders = t.reviews.limit(0), t.orders.limit(0)
    recent = t.orders.where("order_date BETWEEN '2024-03-01' AND '2024-03-20'")
    assert ML.review_sentiment_classifier(no_reviews, f"{scratch}/a").count() == 0
    for orders in (no_orders, recent):
        assert ML.repeat_purchase_propensity(t.customers, orders, t.order_items, f"{scratch}/b").count() == 0
