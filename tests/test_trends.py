"""Estimates from stored summaries against exact answers, and the edge cases of comparisons between days."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import duck_query
from tillroll import schema as S
from tillroll.operators import summaries, trends
from tillroll.plans import trends as jobs

ACTIVE_SQL = """
WITH o AS (SELECT DISTINCT order_date, customer_id FROM shop_orders WHERE status = 'Completed' AND order_date IS NOT NULL AND customer_id IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM o),
p AS (SELECT day, customer_id, min(day - order_date) AS newest, bool_or(day - order_date BETWEEN 30 AND 59) AS earlier
      FROM d JOIN o ON order_date <= day AND day - order_date < 365 GROUP BY 1, 2)
SELECT day, count(*) FILTER (WHERE newest < 7), count(*) FILTER (WHERE newest < 30), count(*), count(*) FILTER (WHERE newest < 30 AND earlier),
       count(*) FILTER (WHERE newest < 60) FROM p GROUP BY 1
"""
DRIFT_SQL = """
WITH o AS (SELECT order_id, any_value(order_date) AS day, any_value(total_amount) AS total_amount FROM shop_orders GROUP BY 1),
l AS (SELECT DISTINCT * FROM shop_order_items),
v AS (SELECT 'shop_orders.total_amount' AS c, day, CAST(total_amount AS DOUBLE) AS v FROM o
      UNION ALL SELECT 'shop_order_items.quantity', day, quantity FROM l JOIN o USING (order_id)
      UNION ALL SELECT 'shop_order_items.unit_price', day, unit_price FROM l JOIN o USING (order_id)
      UNION ALL SELECT 'shop_order_items.discount', day, discount FROM l JOIN o USING (order_id)
      UNION ALL SELECT 'shop_order_items.line_total', day, line_total FROM l JOIN o USING (order_id)
      UNION ALL SELECT 'shop_reviews.rating', review_date, rating FROM shop_reviews),
m AS (SELECT c, date_trunc('month', day) AS m, v FROM v WHERE v IS NOT NULL AND day IS NOT NULL),
n AS (SELECT c, m, count(*) AS n FROM m GROUP BY 1, 2),
w AS (SELECT m.c, m.m, v, 1.0 / n AS w FROM m JOIN n ON n.c = m.c AND n.m = m.m
      UNION ALL SELECT m.c, m.m + INTERVAL 1 MONTH, v, -1.0 / n FROM m JOIN n ON n.c = m.c AND n.m = m.m),
s AS (SELECT c, m, abs(sum(sum(w)) OVER (PARTITION BY c, m ORDER BY v)) AS apart FROM w GROUP BY c, m, v)
SELECT s.c, strftime(s.m, '%Y-%m'), any_value(n.n), max(apart) FROM s JOIN n ON n.c = s.c AND n.m = s.m
JOIN n b ON b.c = s.c AND b.m = s.m - INTERVAL 1 MONTH GROUP BY 1, 2
"""


@pytest.fixture
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _exact(folder, sql):
    return [tuple(row.values()) for row in duck_query(folder, sql).to_pylist()]


def test_active_customers_are_within_five_percent(spark, larger_dir):
    found = {r.day: tuple(r)[1:] for r in jobs.rolling_active_customers(spark, larger_dir).collect()}
    exact = _exact(larger_dir, ACTIVE_SQL)
    assert exact and len(found) == (max(found) - min(found)).days + 1
    for day, *active, returning, either in exact:
        assert all(abs(a - b) <= 0.05 * a for a, b in zip(active, found[day])) and abs(returning - found[day][3]) <= 0.05 * either


def test_customers_in_spans_of_any_length(spark):
    first = dt.date(2023, 12, 27)
    rows = [(first + dt.timedelta(days=d), c, "Completed") for d in (0, 1, 5, 6, 20) for c in (d, 100)]
    daily = summaries.daily_customers(spark.createDataFrame(rows, "order_date date, customer_id long, status string"))
    spans = (1, 2, 3, 6, 7, 11, 21)
    found = summaries.customers_in_spans(daily, spans).selectExpr("day", *(f"coalesce(theta_sketch_estimate(last_{n}), 0)" for n in spans))
    for day, *counts in found.collect():
        for n, count in zip(spans, counts):
            assert count == len({c for d, c, _ in rows if 0 <= (day - d).days < n})


def test_value_drift_is_within_two_percent(spark, larger_dir):
    found = {(r.column_name, r.month): (r.value_count, r.distance) for r in jobs.monthly_value_drift(spark, larger_dir).collect()}
    exact = {(c, m): (n, d) for c, m, n, d in _exact(larger_dir, DRIFT_SQL)}
    assert found.keys() == exact.keys() and exact
    assert all(found[k][0] == n and abs(found[k][1] - d) <= 0.02 for k, (n, d) in exact.items())


def _orders(spark, revenues, factor=1):
    start = dt.date(2024, 1, 1)
    rows = [(i, start + dt.timedelta(days=i), "Completed", r * factor) for i, r in enumerate(revenues) if r is not None]
    return spark.createDataFrame(rows, "order_id long, order_date date, status string, total_amount long").selectExpr(
        "order_id", "order_date", "status", "cast(total_amount as decimal(18,2)) as total_amount")


def test_an_outage_and_a_rush_are_unusual_at_any_scale(spark):
    revenues = [100 + 10 * (i % 7) + i * 5 % 3 for i in range(80)]
    revenues[30], revenues[50] = None, 900
    found = [{r.day.toordinal(): (r.unusual, round(r.score, 9)) for r in trends.unusual_sales_days(_orders(spark, revenues, f)).collect() if r.unusual} for f in (1, 7)]
    assert sorted(d - dt.date(2024, 1, 1).toordinal() for d in found[0]) == [30, 50] and found[0] == found[1]


def test_days_without_peers_or_spread_have_no_score(spark):
    assert {(r.score, r.unusual) for r in trends.unusual_sales_days(_orders(spark, [5] * 20)).collect()} == {(None, False)}
    assert [tuple(r)[2:] for r in trends.unusual_sales_days(_orders(spark, [5])).collect()] == [(None, None, False)]


def test_empty_tables(spark):
    products, orders, items, reviews = (spark.createDataFrame([], S.SCHEMAS[t]) for t in (S.PRODUCTS, S.ORDERS, S.ORDER_ITEMS, S.REVIEWS))
    assert trends.unusual_sales_days(orders).count() == 0
    assert trends.category_order_value_interval(products, orders, items).count() == 0
    assert summaries.rolling_active_customers(summaries.daily_customers(orders)).count() == 0
    assert summaries.monthly_value_drift(summaries.monthly_values(orders, items, reviews)).count() == 0
