"""Generated shop tables: exact sizes, no orphans, declared rules hold, repeatable per seed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.operators import generate as GEN
from tillroll.operators import quality as Q

SIZES = {S.PRODUCTS: 60, S.CUSTOMERS: 120, S.ORDERS: 360, S.ORDER_ITEMS: 960, S.REVIEWS: 300}


@pytest.fixture(scope="module")
def shop(spark):
    tables = GEN.generate_dataset(spark, SIZES, seed=11)
    return {name: df.cache() for name, df in tables.items()}


def test_sizes_are_exact(shop):
    for name, n in SIZES.items():
        assert shop[name].count() == n
        assert shop[name].select(S.PRIMARY_KEYS[name]).distinct().count() == n


def test_no_orphans(shop):
    assert all(r["orphan_rows"] == 0 for r in Q.check_foreign_keys(shop).collect())


def test_declared_rules_hold(shop):
    broken = {r["rule"]: r["violations"] for r in Q.check_constraints(shop).collect()}
    for rule in ("price_positive", "cost_range", "margin_range", "stock_nonnegative", "email_format",
                 "status_valid", "payment_valid", "total_nonnegative", "quantity_positive",
                 "unit_price_positive", "discount_range", "line_total_nonnegative", "line_total_matches",
                 "rating_range", "order_date_min", "review_date_min"):
        assert broken[rule] == 0, rule


def test_emails_are_unique(shop):
    assert Q.check_unique_email(shop[S.CUSTOMERS]).count() == 0


def test_order_totals_are_rolled_up(shop):
    mismatched = (shop[S.ORDERS].join(shop[S.ORDER_ITEMS].groupBy("order_id").agg(F.sum("line_total").alias("s")),
                                      "order_id", "left")
                  .where(F.col("total_amount") != F.coalesce(F.col("s"), F.lit(0))))
    assert mismatched.count() == 0


def test_orders_follow_registration_and_reviews_follow_orders(shop):
    assert Q.orders_before_registration(shop[S.ORDERS], shop[S.CUSTOMERS]).count() == 0
    bought = shop[S.ORDER_ITEMS].select("order_id", "product_id").join(
        shop[S.ORDERS].select("order_id", "customer_id", "order_date"), "order_id")
    matched = (shop[S.REVIEWS].join(bought, ["product_id", "customer_id"])
               .where(F.datediff("review_date", "order_date").between(1, 60))
               .select("review_id").distinct())
    assert matched.count() == shop[S.REVIEWS].count()
    assert shop[S.ORDERS].where(F.col("order_date") > F.lit("2024-12-31").cast("date")).count() == 0


def test_products_are_repeatable(spark):
    keys = spark.range(1, 40).withColumnRenamed("id", "product_id")
    first = sorted(GEN.generate_products(keys, seed=3).collect())
    again = sorted(GEN.generate_products(keys.repartition(3), seed=3).collect())
    assert first == again


def test_validation_passes_on_generated_tables(shop):
    checks = {r["check_name"]: r for r in GEN.validate_dataset(shop, SIZES).collect()}
    for name in ("rows:shop_orders", "orphans:shop_order_items.product_id", "orders_before_registration",
                 "margin_violations", "status_share:Completed"):
        assert checks[name]["passed"], name


def test_generated_tables_pass_the_gate_and_feed_the_reports(shop):
    from tillroll.operators import analytics as A
    from tillroll.operators import loading as L

    assert all(r["passed"] for r in L.gate(shop).collect())
    p, c, o, i, r = (shop[S.PRODUCTS], shop[S.CUSTOMERS], shop[S.ORDERS], shop[S.ORDER_ITEMS], shop[S.REVIEWS])
    reports = [A.high_value_customers(c, o, i, p), A.product_performance_by_category(o, i, p, r),
               A.monthly_revenue_trends(o), A.customer_cohorts(c, o), A.rating_impact_on_sales(o, i, p, r),
               A.product_sales_summary(p, i), A.customer_order_summary(c, o), A.monthly_sales_summary(o, i),
               A.top_selling_products(p, i), A.customer_lifetime_value(c, o), A.product_review_summary(p, r)]
    assert all(report.count() > 0 for report in reports)


def test_the_generated_shop_can_be_read_back_and_loaded(spark, small_dir, scratch):
    from tillroll.operators import loading as L
    from tillroll.plans.generate import generate_shop_dataset

    rows = {r["table_name"]: r for r in generate_shop_dataset(spark, small_dir).collect()}
    tables = {name: spark.read.parquet(rows[name]["folder"]) for name in S.LOAD_ORDER}
    assert {name: df.count() for name, df in tables.items()} == {name: r["row_count"] for name, r in rows.items()}
    assert all(r["published"] for r in L.load_tables(tables, scratch, "generated").collect())
