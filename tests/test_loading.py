"""Loading and maintenance: the gate, publication, reruns, SQL named queries and deletes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.operators import generate as GEN
from tillroll.operators import loading as L
from tillroll.operators import maintenance as M
from tillroll.sources import csv_io
from tillroll.sources.snapshots import SnapshotStore
from tillroll.sources.tables import read_shop_tables, register_shop_views, shop_tables_from

SIZES = {S.PRODUCTS: 30, S.CUSTOMERS: 60, S.ORDERS: 150, S.ORDER_ITEMS: 400, S.REVIEWS: 100}


@pytest.fixture(scope="module")
def clean_shop(spark):
    return {name: df.cache() for name, df in GEN.generate_dataset(spark, SIZES, seed=5).items()}


def test_clean_tables_publish_and_reload_is_stable(spark, clean_shop, scratch):
    first = L.load_tables(clean_shop, scratch, "snap1").collect()
    assert all(r["passed"] and r["published"] for r in first)
    store = SnapshotStore(spark, scratch)
    assert store.current() == "snap1"
    assert store.read(S.ORDERS).count() == SIZES[S.ORDERS]
    again = L.load_tables(clean_shop, scratch, "snap1").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in first]
    assert spark.read.parquet(store.path("snap1", "_quality_report")).count() == 22


def test_a_failed_load_keeps_the_previous_snapshot(spark, clean_shop, scratch):
    L.load_tables(clean_shop, scratch, "good")
    bad = dict(clean_shop)
    bad[S.ORDERS] = clean_shop[S.ORDERS].unionByName(clean_shop[S.ORDERS].limit(1))
    result = {r["table_name"]: r for r in L.load_tables(bad, scratch, "bad").collect()}
    assert not result[S.ORDERS]["passed"] and not result[S.ORDERS]["published"]
    assert result[S.PRODUCTS]["passed"]
    assert SnapshotStore(spark, scratch).current() == "good"


def test_missing_column_fails_the_gate_without_error(spark, clean_shop):
    frames = dict(clean_shop)
    frames[S.REVIEWS] = clean_shop[S.REVIEWS].drop("rating")
    result = {r["table_name"]: r["passed"] for r in L.gate(frames).collect()}
    assert result[S.REVIEWS] is False and result[S.CUSTOMERS] is True


def test_a_refusal_is_explained(spark, clean_shop, scratch):
    assert L.save_refusal(clean_shop, f"{scratch}/clean").count() == 0
    bad = dict(clean_shop)
    bad[S.REVIEWS] = clean_shop[S.REVIEWS].drop("rating")
    bad[S.ORDERS] = clean_shop[S.ORDERS].unionByName(clean_shop[S.ORDERS].where("order_id IN (3, 7)"))
    L.load_tables(bad, scratch, "bad")
    reasons = {tuple(r) for r in spark.read.parquet(f"{scratch}/gate/bad/reasons").selectExpr(
        "table_name", "check_name", "failing_rows", "array_join(sample_keys, ' ')").collect()}
    assert reasons == {(S.REVIEWS, "missing:rating", None, ""), (S.ORDERS, "duplicate_key", 4, "3 7")}


def test_repeated_keys_are_looked_for_in_all_shuffle_partitions(spark, clean_shop):
    plan = L.refusal_report(clean_shop)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2 * len(S.LOAD_ORDER)  # for the counts and for the sample keys


def test_dirty_tables_are_repaired_and_loaded(spark, clean_shop, scratch):
    from tillroll.operators.repair import load_repaired

    dirty = dict(clean_shop)
    one, two = F.col("order_id") == 1, F.col("order_id") == 2
    spoiled = clean_shop[S.ORDERS].withColumn("status", F.when(one, " completed ").when(two, "lost").otherwise(F.col("status")))
    dirty[S.ORDERS] = spoiled.union(spoiled.where("order_id = 3"))
    lines = {r["order_id"]: r["n"] for r in clean_shop[S.ORDER_ITEMS].groupBy("order_id").agg(F.count("*").alias("n")).collect()}
    dirty[S.ORDER_ITEMS] = clean_shop[S.ORDER_ITEMS].withColumn(
        "line_total", F.when(one, F.col("line_total") + 5).otherwise(F.col("line_total")).cast(S.MONEY))
    got = {r["table_name"]: tuple(r)[1:] for r in load_repaired(dirty, scratch, "mended").collect()}
    assert got[S.ORDERS] == (151, 1, 1, 149, 1)
    assert got[S.ORDER_ITEMS] == (400, 0, lines[2], 400 - lines[2], lines[1])
    store = SnapshotStore(spark, scratch)
    assert store.current() == "mended"
    assert store.read(S.ORDERS).where("order_id = 1").first()["status"] == "Completed"
    assert store.read(S.ORDER_ITEMS).exceptAll(clean_shop[S.ORDER_ITEMS]).isEmpty()
    rejected = spark.read.parquet(f"{scratch}/rejected/mended/{S.ORDERS}").first()
    assert rejected["order_id"] == 2 and rejected["reasons"] == ["rule:status_valid"]


def test_order_lines_are_shuffled_once_to_count_copies_and_find_their_orders(spark, clean_shop, small_dir):
    lines = clean_shop[S.ORDER_ITEMS]
    counted = L.copies_counted(lines.union(lines).union(lines.orderBy("order_item_id").limit(1)), S.ORDER_ITEMS)
    assert {(r["_copies"], r["n"]) for r in counted.groupBy("_copies").agg(F.count(F.lit(1)).alias("n")).collect()} == {
        (3, 1), (2, SIZES[S.ORDER_ITEMS] - 1)}
    tables = read_shop_tables(spark, small_dir)
    joined = L.copies_counted(tables.order_items, S.ORDER_ITEMS).join(tables.orders.select("order_id").hint("merge"), "order_id")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_order_lines_are_sorted_once_to_count_copies(spark, small_dir):
    counted = L.copies_counted(read_shop_tables(spark, small_dir).order_items, S.ORDER_ITEMS)
    assert counted._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_quarantine_splits_rows_that_were_judged_once(spark, clean_shop, scratch):
    orders = clean_shop[S.ORDERS]
    dirty = clean_shop | {S.ORDERS: orders.union(orders.limit(1)).union(orders.limit(1).withColumns(
        {"order_id": F.lit(10_000).cast("long"), "customer_id": F.lit(-1).cast("long")}))}  # made up: a copy and an order of nobody
    counts = {(r["table_name"], r["reason"]): r["rows"] for r in L.quarantine_invalid_rows(dirty, scratch).collect()}
    assert counts[S.ORDERS, "clean"] == SIZES[S.ORDERS] and counts[S.ORDERS, "repeat"] == 1
    assert counts[S.ORDERS, "orphan:customer_id"] == 1
    assert spark.read.parquet(os.path.join(scratch, "judged", S.ORDERS)).count() == SIZES[S.ORDERS] + 1


def test_named_sql_queries_over_views(spark, clean_shop, scratch):
    register_shop_views(spark, shop_tables_from(clean_shop))
    out = L.run_named_queries(spark, {
        "top_products": "SELECT * FROM product_sales_summary ORDER BY total_revenue DESC NULLS LAST LIMIT 3",
        "months": "SELECT month, total_orders FROM monthly_sales_summary",
    }, scratch, "run1").collect()
    assert {r["query_name"]: r["row_count"] for r in out}["top_products"] == 3
    with pytest.raises(ValueError):
        L.run_named_queries(spark, {}, scratch, "run2")


def test_failed_named_query_saves_nothing(spark, clean_shop, scratch):
    register_shop_views(spark, shop_tables_from(clean_shop))
    with pytest.raises(Exception):
        L.run_named_queries(spark, {"ok": "SELECT 1 AS x", "broken": "SELECT no_such_column FROM shop_orders"},
                            scratch, "run3")
    assert not os.path.exists(os.path.join(scratch, "run3", "ok"))
    assert not os.path.exists(os.path.join(scratch, "run3", "_PUBLISHED"))


def test_delete_cascade_and_restrict(spark):
    orders = spark.createDataFrame(
        [(1, 10, None, "Cancelled", None, "a", "c", "s", "z", "USA", None),
         (2, 11, None, "Completed", None, "a", "c", "s", "z", "USA", None)], S.SCHEMAS[S.ORDERS])
    items = spark.createDataFrame([(100, 1, 5, 1, None, None, None), (101, 2, 5, 1, None, None, None),
                                   (102, 9, 5, 1, None, None, None)], S.SCHEMAS[S.ORDER_ITEMS])
    left_orders, left_items, summary = M.delete_orders_cascade(orders, items)
    assert [r["order_id"] for r in left_orders.collect()] == [2]
    assert sorted(r["order_item_id"] for r in left_items.collect()) == [101, 102]
    assert tuple(summary.first()) == (1, 1, 1, 2)

    # Invented accounts: one malformed address with an order, one without.
    customers = spark.createDataFrame(
        [(10, "A", "B", "no-at-sign", None, "a", "c", "s", "z", "USA", None),
         (12, "C", "D", None, None, "a", "c", "s", "z", "USA", None),
         (13, "E", "F", "e.f@example.test", None, "a", "c", "s", "z", "USA", None)], S.SCHEMAS[S.CUSTOMERS])
    reviews = spark.createDataFrame([(1, 5, 12, 4, "ok", None), (2, 5, 13, 5, "fine", None)], S.SCHEMAS[S.REVIEWS])
    kept, kept_reviews, outcome = M.delete_customers_restrict(customers, orders, reviews)
    result = {r["customer_id"]: (r["outcome"], r["blocking_orders"], r["reviews_removed"]) for r in outcome.collect()}
    assert result == {10: ("refused", 1, 0), 12: ("deleted", 0, 1)}
    assert sorted(r["customer_id"] for r in kept.collect()) == [10, 13]
    assert [r["review_id"] for r in kept_reviews.collect()] == [2]


def test_status_merge_is_idempotent(spark, odd_dir):
    t = read_shop_tables(spark, odd_dir)
    merged, _ = M.apply_order_status_updates(t.orders, t.order_events)
    again, _ = M.apply_order_status_updates(merged.drop("last_changed_at"), t.order_events)
    assert merged.select("order_id", "status").exceptAll(again.select("order_id", "status")).count() == 0


def test_csv_reader_binds_by_name_and_keeps_text(spark, scratch):
    path = os.path.join(scratch, "customers.csv")
    # Invented rows: columns out of order, a quoted comma, a leading-zero ZIP, an impossible date, 'NA' text.
    with open(path, "w", encoding="utf-8") as f:
        f.write("zip,customer_id,first_name,last_name,email,address,city,state,registration_date\n")
        f.write('02134,1,NA,"Smith, Jr",a@b.test,"1 Main St, Apt 2",Town,MA,2024-02-30\n')
    df = csv_io.read_csv_table(spark, path, S.CUSTOMERS)
    row = df.first()
    assert row["zip"] == "02134" and row["first_name"] == "NA" and row["last_name"] == "Smith, Jr"
    assert row["registration_date"] is None and row["country"] == "USA" and row["phone"] is None
    with open(os.path.join(scratch, "bad.csv"), "w", encoding="utf-8") as f:
        f.write("customer_id,surprise\n1,x\n")
    with pytest.raises(ValueError):
        csv_io.read_csv_table(spark, os.path.join(scratch, "bad.csv"), S.CUSTOMERS)
    with pytest.raises(Exception):
        csv_io.read_csv_table(spark, os.path.join(scratch, "missing.csv"), S.CUSTOMERS)


def test_write_by_month_reads_back_every_row(spark, odd_dir, scratch):
    orders = read_shop_tables(spark, odd_dir).orders
    counts = L.write_by_month(orders, os.path.join(scratch, "by_month"))
    assert counts.agg(F.sum("rows")).first()[0] == orders.count()
    L.write_by_month(orders, os.path.join(scratch, "by_month"))
    assert spark.read.parquet(os.path.join(scratch, "by_month")).count() == orders.count()


def test_delete_with_integrity_follows_declared_rules(spark):
    from tillroll.sources.tables import shop_tables_from

    tables = {n: spark.createDataFrame([], S.SCHEMAS[n]) for n in S.ALL_TABLES}
    tables[S.CUSTOMERS] = spark.createDataFrame(
        [(1, "A", "B", "a@b.test", None, "a", "c", "s", "z", "USA", None),
         (2, "C", "D", "c@d.test", None, "a", "c", "s", "z", "USA", None)], S.SCHEMAS[S.CUSTOMERS])
    tables[S.ORDERS] = spark.createDataFrame(
        [(10, 1, None, "Completed", None, "a", "c", "s", "z", "USA", None)], S.SCHEMAS[S.ORDERS])
    tables[S.ORDER_ITEMS] = spark.createDataFrame([(100, 10, 7, 1, None, None, None)], S.SCHEMAS[S.ORDER_ITEMS])
    tables[S.REVIEWS] = spark.createDataFrame([(1, 7, 2, 5, "ok", None), (2, 7, 1, 4, "ok", None)], S.SCHEMAS[S.REVIEWS])
    shop_tables_from(tables)
    keys = spark.createDataFrame([(1,), (2,)], "customer_id long")
    after, outcome = M.delete_with_integrity(tables, S.CUSTOMERS, keys)
    assert {r["customer_id"]: r["outcome"] for r in outcome.collect()} == {1: "refused", 2: "deleted"}
    assert [r["customer_id"] for r in after[S.CUSTOMERS].collect()] == [1]
    assert [r["review_id"] for r in after[S.REVIEWS].collect()] == [2]
    after, outcome = M.delete_with_integrity(tables, S.ORDERS, spark.createDataFrame([(10,)], "order_id long"))
    assert after[S.ORDERS].count() == 0 and after[S.ORDER_ITEMS].count() == 0


def test_coerce_dates_and_table_writes(spark, scratch):
    from tillroll.sources.csv_io import coerce_dates
    from tillroll.sources.layout import write_table

    df = spark.createDataFrame([("2024-02-29", 1), ("2024-02-30", 2), ("", 3)], "d string, k long")
    got = {r["k"]: r["d"] for r in coerce_dates(df, ["d"]).collect()}
    assert str(got[1]) == "2024-02-29" and got[2] is None and got[3] is None
    assert write_table(df, os.path.join(scratch, "t"), partition_by=["k"], sort_within=["d"]) == 3
    assert write_table(df.limit(0), os.path.join(scratch, "empty"), skip_empty=True) == 0
    assert not os.path.exists(os.path.join(scratch, "empty"))


def test_reload_from_csv_publishes_generated_tables(spark, clean_shop, scratch):
    from tillroll.sources.csv_io import export_tables_csv

    export_tables_csv(spark, clean_shop, os.path.join(scratch, "csv"))
    result = L.reload_tables(spark, os.path.join(scratch, "csv"), os.path.join(scratch, "store"), "s1").collect()
    assert all(r["published"] for r in result)


def test_generic_uniqueness_emptiness_and_orphans(spark):
    from tillroll.operators import quality as Q

    df = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (3, "a", None), (4, "b", "y")], "id long, p string, q string")
    got = [tuple(r) for r in Q.check_unique(df, ["p", "q"], "id").collect()]
    assert got == [("a", "x", 2, [1, 2])]
    assert Q.check_not_empty(df.limit(0), "t").first()["passed"] is False
    parent = spark.createDataFrame([(1,)], "id long")
    child = spark.createDataFrame([(10, 1), (11, 2), (12, None)], "cid long, id long")
    assert sorted(r["cid"] for r in Q.orphan_rows(child, parent, "id").collect()) == [11, 12]
