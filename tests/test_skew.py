"""Hot keys: one customer places a third of the orders, one product is on a third of the lines
and one name group is large. The skew-handling paths (map-side partials, range-bucketed
positions, bounded basket pairing) must still give exactly what the equivalent SQL gives."""

from __future__ import annotations

import importlib
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match, duck_query
from tillroll import schema as S
from tillroll.operators import generate as GEN

SIZES = {S.PRODUCTS: 40, S.CUSTOMERS: 90, S.ORDERS: 600, S.ORDER_ITEMS: 1500, S.REVIEWS: 400}
JOBS = [
    ("tillroll.plans.analytics", "high_value_customers"),
    ("tillroll.plans.analytics", "customer_order_summary"),
    ("tillroll.plans.analytics", "product_sales_summary"),
    ("tillroll.plans.analytics", "customer_rfm_segments"),
    ("tillroll.plans.analytics", "frequently_bought_together"),
    ("tillroll.plans.analytics", "top_products_per_category"),
    ("tillroll.plans.quality", "reviews_before_order"),
    ("tillroll.plans.quality", "revenue_concentration"),
    ("tillroll.plans.quality", "check_foreign_keys"),
    ("tillroll.plans.sampling", "unique_emails"),
    ("tillroll.plans.sampling", "price_percentile_rank"),
]


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    tables = GEN.generate_dataset(spark, SIZES, seed=3)
    hot_orders = F.pmod(F.col("order_id"), F.lit(3)) == 0
    tables[S.ORDERS] = tables[S.ORDERS].withColumn(
        "customer_id", F.when(hot_orders, F.lit(1)).otherwise(F.col("customer_id")))
    tables[S.ORDER_ITEMS] = tables[S.ORDER_ITEMS].withColumn(
        "product_id", F.when(F.pmod(F.col("order_item_id"), F.lit(3)) == 0, F.lit(1)).otherwise(F.col("product_id")))
    tables[S.REVIEWS] = tables[S.REVIEWS].withColumn(
        "customer_id", F.when(F.pmod(F.col("review_id"), F.lit(3)) == 0, F.lit(1)).otherwise(F.col("customer_id")))
    # Invented names: a third of the customers share one first and last name.
    tables[S.CUSTOMERS] = (tables[S.CUSTOMERS]
                           .withColumn("first_name", F.when(F.pmod("customer_id", F.lit(3)) == 0, F.lit("Sam")).otherwise(F.col("first_name")))
                           .withColumn("last_name", F.when(F.pmod("customer_id", F.lit(3)) == 0, F.lit("Lee")).otherwise(F.col("last_name"))))
    for name, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    spark.createDataFrame([], S.SCHEMAS[S.ORDER_EVENTS]).write.parquet(os.path.join(folder, f"{S.ORDER_EVENTS}.parquet"))
    return folder


@pytest.mark.parametrize("module_name, name", JOBS)
def test_hot_keys_give_exact_results(spark, skewed_dir, module_name, name):
    module = importlib.import_module(module_name)
    job, sql = getattr(module, name), getattr(module, f"{name.upper()}_SQL")
    assert_frames_match(job(spark, skewed_dir), duck_query(skewed_dir, sql))


def test_status_transitions_with_a_hot_order(spark, tmp_path):
    import datetime as dt

    from tillroll.plans.loading import ORDER_STATUS_TRANSITIONS_SQL, order_status_transitions

    start = dt.datetime(2024, 5, 1)
    cycle = ["Processing", "Completed", "returned ", "Bogus"]
    # Invented feed: order 7 carries most events; ids repeat and one status is unknown.
    rows = [(i, 7, cycle[i % 4], start + dt.timedelta(hours=i), "web") for i in range(1, 400)]
    rows += [(1000 + i, 8 + i % 5, cycle[i % 2], start + dt.timedelta(days=i % 40), None) for i in range(60)]
    rows += rows[:10]
    folder = str(tmp_path)
    spark.createDataFrame(rows, S.SCHEMAS[S.ORDER_EVENTS]).write.parquet(os.path.join(folder, f"{S.ORDER_EVENTS}.parquet"))
    assert_frames_match(order_status_transitions(spark, folder), duck_query(folder, ORDER_STATUS_TRANSITIONS_SQL))
