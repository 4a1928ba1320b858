"""Sampling and ranking: exact sizes, repeatability across partitionings, and shares within tolerance."""

from __future__ import annotations

import calendar
import datetime as dt
import math
from collections import Counter

from tillroll.functions.ranking import positions
from tillroll.operators import sampling as G
from tillroll.sources.tables import read_shop_tables


def test_positions_match_brute_force_with_ties_and_a_hot_group(spark):
    # One group holds most rows; values repeat inside groups.
    rows = [("hot", i % 7, i) for i in range(300)] + [("cold", i % 3, 1000 + i) for i in range(20)] + [("cold", None, 5000)]
    df = spark.createDataFrame(rows, "grp string, v long, id long")
    got = {r["id"]: (r["pos"], r["rk"]) for r in
           positions(positions(df, ["v", "id"], ["grp"], output="pos", num_buckets=4),
                     ["v"], ["grp"], method="rank", output="rk", num_buckets=4).collect()}
    for grp in ("hot", "cold"):
        members = sorted([r for r in rows if r[0] == grp], key=lambda r: ((r[1] is not None), r[1] or 0, r[2]))
        for i, (_, v, ident) in enumerate(members):
            below = sum(1 for m in members if (m[1] is None and v is not None) or
                        (m[1] is not None and v is not None and m[1] < v))
            assert got[ident][0] == i + 1
            assert got[ident][1] == below + 1


def test_weighted_prefix_sum_is_exact(spark):
    df = spark.createDataFrame([(i, (i * 37) % 11 + 1) for i in range(200)], "k long, w long")
    got = {r["k"]: r["lo"] for r in positions(df, ["k"], weight="w", output="lo", num_buckets=8).collect()}
    running = 0
    for i in range(200):
        assert got[i] == running
        running += (i * 37) % 11 + 1


def _tol(w, n):
    return 4 * math.sqrt(w * (1 - w) / n) + 0.002


def test_assign_weighted_category_shares_and_repeatability(spark, small_dir):
    products = read_shop_tables(spark, small_dir).products.select("product_id")
    first = {r[0]: r[1] for r in G.assign_weighted_category(products).collect()}
    again = {r[0]: r[1] for r in G.assign_weighted_category(products.repartition(7)).collect()}
    assert first == again
    n = len(first)
    counts = Counter(first.values())
    for name, w in G.CATEGORY_WEIGHTS:
        assert abs(counts[name] / n - w) <= _tol(w, n)


def test_sample_whales_is_exact_and_repeatable(spark, small_dir):
    customers = read_shop_tables(spark, small_dir).customers
    n = customers.select("customer_id").distinct().count()
    picked = [r[0] for r in G.sample_whales(customers).collect()]
    assert len(picked) == len(set(picked)) == math.floor(0.2 * n)
    assert sorted(picked) == sorted(r[0] for r in G.sample_whales(customers.repartition(5)).collect())
    assert sorted(picked) != sorted(r[0] for r in G.sample_whales(customers, seed=7).collect())


def test_weighted_review_sample_size(spark, small_dir):
    items = read_shop_tables(spark, small_dir).order_items
    lines = items.select("order_item_id").distinct().count()
    got = [r[0] for r in G.weighted_review_sample(items).collect()]
    assert len(got) == len(set(got)) == math.floor(0.3 * lines)


def test_weighted_sample_prefers_heavy_rows(spark):
    rows = [(i, 100.0 if i < 50 else 1.0) for i in range(1000)]
    df = spark.createDataFrame(rows, "k long, w double")
    got = [r["k"] for r in G.weighted_sample(df, "k", "w", k=100).collect()]
    assert len(got) == 100
    heavy = sum(1 for k in got if k < 50)
    # 50 heavy rows hold 5000 of 5950 weight: nearly all are drawn.
    assert heavy >= 40


def test_weighted_pick_products_category_shares(spark, small_dir):
    t = read_shop_tables(spark, small_dir)
    picked = G.weighted_pick_products(t.order_items, t.products)
    n_lines = t.order_items.select("order_item_id").distinct().count()
    assert picked.count() == n_lines
    weights = G.product_pick_weights(t.products).select("product_id", "category", "weight").collect()
    total = sum(r["weight"] for r in weights)
    expected = Counter()
    for r in weights:
        expected[r["category"]] += r["weight"] / total
    cat_of = {r["product_id"]: r["category"] for r in weights}
    observed = Counter(cat_of[r["picked_product_id"]] for r in picked.collect())
    for cat, s in expected.items():
        assert abs(observed[cat] / n_lines - s) <= 4 * math.sqrt(s * (1 - s) / n_lines) + 0.002


def test_seasonal_dates_follow_month_weights(spark):
    regs = [dt.date(2023, 1, 1) + dt.timedelta(days=(i * 13) % 600) for i in range(4000)]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(regs)], "k long, reg date")
    out = G.seasonal_dates(df, "k", "reg", "2024-12-31").collect()
    end = dt.date(2024, 12, 31)
    for r in out:
        assert r["reg"] <= r["new_date"] <= end
    # Brute force: each row's expected probability of landing in each calendar month.
    expected = Counter()
    for reg in regs:
        days = [reg + dt.timedelta(days=j) for j in range((end - reg).days + 1)]
        weights = [G.MONTH_WEIGHTS[d.month - 1] / calendar.monthrange(d.year, d.month)[1] for d in days]
        total = sum(weights)
        for d, w in zip(days, weights):
            expected[d.month] += w / total
    observed = Counter(r["new_date"].month for r in out)
    n = len(regs)
    for m in range(1, 13):
        p = expected[m] / n
        assert abs(observed[m] / n - p) <= 4 * math.sqrt(p * (1 - p) / n) + 0.002


def test_allocate_counts_hits_the_total(spark):
    df = spark.createDataFrame([(i,) for i in range(2000)], "k long")
    for total in (2000, 5200, 5600, 10000):
        got = G.allocate_counts(df, "k", total).collect()
        counts = [r["line_count"] for r in got]
        assert sum(counts) == total and all(1 <= c <= 5 for c in counts)
    shares = Counter(r["line_count"] for r in G.allocate_counts(df, "k", 5500).collect())
    for c, p in enumerate(G.LINE_COUNT_PROBABILITIES, start=1):
        assert abs(shares[c] / 2000 - p) <= 0.02 + abs(5500 - 2.75 * 2000) / 2000


def test_allocate_counts_rejects_an_impossible_total(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "k long")
    try:
        G.allocate_counts(df, "k", 9)
    except ValueError:
        return
    raise AssertionError("a total below the row count must be rejected")


def test_percentile_rank_shares_ties(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (3, 20), (4, 30), (5, None)], "k long, v long")
    got = {r["k"]: r["percentile"] for r in G.percentile_rank(df, "v").collect()}
    assert got == {1: 0.25, 2: 0.625, 3: 0.625, 4: 1.0}
