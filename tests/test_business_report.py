"""Headline figures on made-up reports with gaps."""

from __future__ import annotations

from tillroll.operators.sales import business_report_metrics


def test_a_month_without_revenue_is_not_the_peak(spark):
    monthly = spark.sql("SELECT * FROM VALUES ('2024-01', 5.00BD, 1D), ('2024-02', 9.00BD, 2D), ('2024-03', NULL, NULL) "
                        "AS t(year_month, total_revenue, month_over_month_growth)")
    top = spark.sql("SELECT 4.00BD AS total_revenue")
    orders = spark.sql("SELECT 1L AS order_id, 'Completed' AS status, 8.00BD AS total_amount")
    ratings = spark.sql("SELECT '4-5' AS rating_bucket, 8.00BD AS total_revenue")
    categories = spark.sql("SELECT 'Books' AS category, 8.00BD AS total_revenue")
    cohorts = spark.sql("SELECT '2024-01' AS cohort_month, 50D AS purchase_rate")
    found = {r.metric: (r.detail, r.value) for r in business_report_metrics(monthly, top, orders, ratings, categories, cohorts).collect()}
    assert found["peak_month"] == ("2024-02", 9.0)
    assert found["revenue_12m"][1] == 14.0
