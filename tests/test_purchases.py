"""The purchases behind reviews against a plain search, on made-up orders with a hot customer and product."""

from __future__ import annotations

import datetime as dt
import random

from tillroll import schema as S
from tillroll.operators.purchases import verified_reviews


def _day(n):
    return None if n is None else dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_equals_a_search_through_all_purchases(spark):
    draw = random.Random(8)
    orders = [(i, draw.choice([1, 1, 1, 2, 3, None]), draw.choice([None, *range(60)]), "Returned") for i in range(900)]
    lines = [(i, draw.randrange(920), draw.choice([7, 7, 8, None])) for i in range(1500)]
    reviews = [(i, draw.choice([7, 8, 9]), draw.choice([1, 1, 2, 4]), draw.choice([None, *range(-3, 65)])) for i in range(400)]
    order_rows = spark.createDataFrame([(o, c, _day(d), s) for o, c, d, s in [*orders, *orders[:90]]], "order_id long, customer_id long, order_date date, status string")
    line_rows = spark.createDataFrame([*lines, *lines[:200]], "order_item_id long, order_id long, product_id long")
    review_rows = spark.createDataFrame([(r, p, c, _day(d)) for r, p, c, d in reviews], "review_id long, product_id long, customer_id long, review_date date")

    by_id = {o: (c, d) for o, c, d, _ in orders}
    bought = {(o, p) for _, o, p in lines if p is not None and o in by_id}
    expected = []
    for review, product, customer, day in reviews:
        found = [(by_id[o][1], o) for o, p in bought if p == product and by_id[o][0] == customer and None not in (day, by_id[o][1]) and by_id[o][1] <= day]
        last, order = max(found, default=(None, None))
        expected.append((review, bool(found), order, _day(last), day - last if found else None, len(found)))
    assert sorted(map(tuple, verified_reviews(review_rows, order_rows, line_rows).collect())) == expected


def test_empty_tables(spark):
    tables = [spark.createDataFrame([], S.SCHEMAS[t]) for t in (S.REVIEWS, S.ORDERS, S.ORDER_ITEMS)]
    assert verified_reviews(*tables).count() == 0
