"""Hand-made edge cases for the reports and checks: ties, gaps, exact boundaries and the
weighting rules that are easy to get subtly wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll import schema as S
from tillroll.operators import analytics as A
from tillroll.operators import quality as Q

D = Decimal


def _rows(spark, table, rows):
    """Rows given as dicts over the table's declared columns; missing columns are NULL, except
    text columns that must be filled, which get a placeholder."""
    names = S.SCHEMAS[table].fieldNames()
    filler = {"name": "item", "category": "Books", "subcategory": "Fiction", "supplier": "s", "first_name": "F",
              "last_name": "L", "email": "f.l@example.test", "address": "1 Main St", "city": "Town", "state": "ST",
              "zip": "00001", "country": "USA", "shipping_address": "1 Main St", "shipping_city": "Town",
              "shipping_state": "ST", "shipping_zip": "00001", "shipping_country": "USA", "status": "Completed",
              "payment_method": "Debit"}
    data = [tuple(r.get(c, filler.get(c)) for c in names) for r in rows]
    return spark.createDataFrame(data, S.SCHEMAS[table])


def _order(order_id, customer_id, day, total, status="Completed"):
    return {"order_id": order_id, "customer_id": customer_id, "order_date": day, "total_amount": D(total),
            "status": status}


def _line(item_id, order_id, product_id, total, qty=1, price=None, discount="0"):
    return {"order_item_id": item_id, "order_id": order_id, "product_id": product_id, "quantity": qty,
            "unit_price": D(price or total), "discount": D(discount), "line_total": D(total)}


def test_top_customers_tie_goes_to_smaller_id_and_favourite_ties_alphabetically(spark):
    customers = _rows(spark, S.CUSTOMERS, [{"customer_id": i} for i in (1, 2, 3)])
    products = _rows(spark, S.PRODUCTS, [{"product_id": 10, "category": "Sports"}, {"product_id": 11, "category": "Books"}])
    orders = _rows(spark, S.ORDERS, [_order(100, 2, dt.date(2024, 1, 1), "50.00"), _order(101, 1, dt.date(2024, 1, 2), "50.00"),
                                      _order(102, 3, dt.date(2024, 1, 3), "10.00")])
    items = _rows(spark, S.ORDER_ITEMS, [_line(1, 100, 10, "20.00"), _line(2, 100, 11, "20.00")])
    top = A.high_value_customers(customers, orders, items, products, n=2).collect()
    assert [r["customer_id"] for r in top] == [1, 2]
    assert {r["customer_id"]: r["favorite_category"] for r in top} == {1: "N/A", 2: "Books"}


def test_monthly_trend_window_ends_at_last_completed_order_and_growth_spans_gaps(spark):
    rows = [_order(i, 1, dt.date(2023, m, 15), "100.00") for i, m in enumerate([1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12], 1)]
    rows += [_order(50, 1, dt.date(2024, 1, 10), "342288.91"), _order(51, 1, dt.date(2024, 3, 10), "241887.84"),
             _order(52, 1, dt.date(2024, 6, 1), "999.00", status="Cancelled")]
    out = A.monthly_revenue_trends(_rows(spark, S.ORDERS, rows)).collect()
    months = [r["year_month"] for r in out]
    assert months[0] == "2023-05" and months[-1] == "2024-03" and "2024-02" not in months
    assert out[0]["month_over_month_growth"] is None
    assert out[-1]["month_over_month_growth"] == -29.33


def test_cohort_purchase_rate_divides_by_the_whole_cohort(spark):
    customers = _rows(spark, S.CUSTOMERS, [{"customer_id": i, "registration_date": dt.date(2024, 2, 1)} for i in range(35)])
    orders = _rows(spark, S.ORDERS, [_order(1000 + i, i, dt.date(2024, 3, 1), "10.00") for i in range(25)])
    row = A.customer_cohorts(customers, orders).first()
    assert (row["customer_count"], row["total_customers_who_purchased"], row["purchase_rate"]) == (35, 25, 71.43)


@pytest.mark.parametrize("ratings, bucket", [([2], "2-3"), ([3], "3-4"), ([4], "4-5"), ([5], "4-5"), ([1, 2], "1-2")])
def test_rating_buckets_at_exact_bounds(spark, ratings, bucket):
    products = _rows(spark, S.PRODUCTS, [{"product_id": 1}])
    orders = _rows(spark, S.ORDERS, [_order(1, 1, dt.date(2024, 1, 1), "10.00")])
    items = _rows(spark, S.ORDER_ITEMS, [_line(1, 1, 1, "10.00")])
    reviews = _rows(spark, S.REVIEWS, [{"review_id": i, "product_id": 1, "customer_id": 1, "rating": r,
                                        "review_date": dt.date(2024, 1, 5)} for i, r in enumerate(ratings)])
    assert [r["rating_bucket"] for r in A.rating_impact_on_sales(orders, items, products, reviews).collect()] == [bucket]


def test_product_summary_counts_cancelled_lines_unless_asked(spark):
    products = _rows(spark, S.PRODUCTS, [{"product_id": 1}])
    orders = _rows(spark, S.ORDERS, [_order(1, 1, dt.date(2024, 1, 1), "10.00", status="Cancelled")])
    items = _rows(spark, S.ORDER_ITEMS, [_line(1, 1, 1, "10.00")])
    assert A.product_sales_summary(products, items).first()["total_orders"] == 1
    only_completed = A.product_sales_summary(products, items, orders, completed_only=True).first()
    assert only_completed["total_orders"] == 0 and only_completed["total_revenue"] is None


def test_customer_with_only_a_cancelled_order(spark):
    customers = _rows(spark, S.CUSTOMERS, [{"customer_id": 1}])
    orders = _rows(spark, S.ORDERS, [_order(1, 1, dt.date(2024, 1, 1), "10.00", status="Cancelled")])
    row = A.customer_order_summary(customers, orders).first()
    assert (row["total_orders"], row["total_spent"], row["avg_order_value"]) == (1, D("0.00"), None)


def test_monthly_mean_weighs_orders_by_lines_unless_asked(spark):
    orders = _rows(spark, S.ORDERS, [_order(1, 1, dt.date(2024, 1, 1), "100.00"), _order(2, 2, dt.date(2024, 1, 2), "200.00")])
    items = _rows(spark, S.ORDER_ITEMS, [_line(1, 1, 1, "100.00")] + [_line(i, 2, 1, "50.00") for i in (2, 3, 4)])
    assert A.monthly_sales_summary(orders, items).first()["avg_order_value"] == 175.0
    assert A.monthly_sales_summary(orders, items, line_weighted=False).first()["avg_order_value"] == 150.0


def test_margin_bounds_pass_and_cent_tolerance(spark):
    products = _rows(spark, S.PRODUCTS, [{"product_id": 1, "price": D("100.00"), "cost": D("80.00")},
                                         {"product_id": 2, "price": D("100.00"), "cost": D("50.00")},
                                         {"product_id": 3, "price": D("100.00"), "cost": D("80.01")}])
    assert [r["product_id"] for r in Q.check_profit_margins(products).collect()] == [3]
    items = _rows(spark, S.ORDER_ITEMS, [_line(1, 1, 1, "10.01", qty=1, price="10.00")])
    assert Q.check_line_totals(items).count() == 0
    rules = {r["rule"]: r["violations"] for r in Q.check_constraints({S.ORDER_ITEMS: items}, tuple(S.rules_for(S.ORDER_ITEMS))).collect()}
    assert rules["line_total_matches"] == 1


def test_buying_again_after_a_review_is_one_pair(spark):
    orders = _rows(spark, S.ORDERS, [_order(1, 7, dt.date(2024, 1, 1), "10.00"), _order(2, 7, dt.date(2024, 3, 1), "10.00")])
    items = _rows(spark, S.ORDER_ITEMS, [_line(1, 1, 5, "10.00"), _line(2, 2, 5, "10.00")])
    reviews = _rows(spark, S.REVIEWS, [{"review_id": 1, "product_id": 5, "customer_id": 7, "rating": 4,
                                        "review_date": dt.date(2024, 2, 1)}])
    row = Q.reviews_before_order(reviews, items, orders).first()
    assert (row["pair_count"], row["review_count"], row["passed"]) == (1, 1, False)


def test_same_day_order_is_not_before_registration(spark):
    customers = _rows(spark, S.CUSTOMERS, [{"customer_id": 1, "registration_date": dt.date(2024, 1, 10)}])
    orders = _rows(spark, S.ORDERS, [_order(1, 1, dt.date(2024, 1, 10), "1.00"), _order(2, 1, dt.date(2024, 1, 9), "1.00")])
    assert [(r["order_id"], r["days_early"]) for r in Q.orders_before_registration(orders, customers).collect()] == [(2, 1)]


def test_a_null_key_has_no_parent_even_if_a_parent_key_is_null(spark):
    children = spark.createDataFrame([(1,), (1,), (2,), (None,)], "order_id long")
    parents = spark.createDataFrame([(1,), (3,), (None,)], "id long")
    matched = Q.matched_keys(children, "order_id", parents, "id").collect()
    assert {tuple(r) for r in matched} == {(1, 2, 1), (2, 1, None), (3, None, 1), (None, 1, None), (None, None, 1)}


def test_each_review_counts_its_lines_of_later_days(spark):
    days = [dt.date(2024, 1, d) for d in (1, 5, 5, 9)]
    orders = _rows(spark, S.ORDERS, [_order(i, 7, day, "10.00") for i, day in enumerate(days)])
    items = _rows(spark, S.ORDER_ITEMS, [_line(i, i, 5, "10.00") for i in range(4)])
    reviews = _rows(spark, S.REVIEWS, [{"review_id": i, "product_id": 5, "customer_id": 7, "rating": 4, "review_date": dt.date(2024, 1, d)}
                                       for i, d in enumerate((2, 2, 5, 9))])
    row = Q.reviews_before_order(reviews, items, orders).first()
    assert (row["pair_count"], row["review_count"]) == (7, 3)
