"""Loading and maintenance jobs: validated publication, quarantine, exports, laid-out writes,
deletes under key rules and merging the status feed.

Outputs go below the session's shared folder (``spark.checkpoint.dir``). Output ids are
derived from the inputs, so a rerun after a stop rewrites the same place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema as S
from tillroll.operators import analytics as A
from tillroll.operators import loading as L
from tillroll.operators import lookup
from tillroll.operators import maintenance as M
from tillroll.operators.repair import load_repaired
from tillroll.plans import analytics as analytics_jobs
from tillroll.session import job_dir
from tillroll.sources import csv_io, files
from tillroll.sources.snapshots import SnapshotStore
from tillroll.sources.tables import read_shop_tables, read_table, read_tables_as_given, table_path


def _input_id(spark: SparkSession, tables_dir: str, *params: object) -> str:
    return files.fingerprint(spark, [table_path(tables_dir, t) for t in S.ALL_TABLES], *params)


def load_shop_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate the five tables and publish them as one snapshot only if all pass."""
    frames = read_tables_as_given(spark, tables_dir, S.LOAD_ORDER)
    root = job_dir(spark, "shop_store", "store")
    return L.load_tables(frames, root, _input_id(spark, tables_dir, "load"))


def load_refusal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed gate check per table, with the number of faulty rows and sample keys."""
    return L.save_refusal(read_tables_as_given(spark, tables_dir, S.LOAD_ORDER), job_dir(spark, "load_refusal"))


def load_repaired_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs the five tables, sets unsound rows aside and publishes the rest as one snapshot."""
    frames = read_tables_as_given(spark, tables_dir, S.LOAD_ORDER)
    return load_repaired(frames, job_dir(spark, "repaired_shop", "store"), uuid.uuid4().hex)


def _repaired_sql() -> tuple[str, str]:
    """For each table, its distinct rows after repairs (``fixed_``), then those without a fault (``sound_``), parents
    first; and the counts of both."""
    def spelling(column: str, known: tuple[str, ...]) -> str:
        cases = " ".join(f"WHEN '{k.lower()}' THEN '{k}'" for k in known)
        return f"CASE lower(trim({column})) {cases} ELSE {column} END"

    matches = next(r.sql for r in S.RULES if r.name == "line_total_matches")
    fixed = {S.ORDERS: {"status": spelling("status", S.ORDER_STATUSES), "payment_method": spelling("payment_method", S.PAYMENT_METHODS)},
             S.ORDER_ITEMS: {"line_total": f"CASE WHEN NOT ({matches}) THEN CAST(round(quantity * unit_price * (1 - discount), 2) "
                                           "AS DECIMAL(18,2)) ELSE line_total END"}}
    steps, results = [], []
    for t in S.LOAD_ORDER:
        repair = fixed.get(t, {})
        values = ", ".join(f"{repair.get(c, c)} AS {c}" for c in S.SCHEMAS[t].fieldNames())
        changed = " OR ".join(f"({v}) IS DISTINCT FROM {c}" for c, v in repair.items()) or "false"
        faults = [f"{c} IS NULL" for c in S.NOT_NULL_COLUMNS[t]] + [f"coalesce(NOT ({r.sql}), false)" for r in S.rules_for(t)]
        faults += [f"{fk.child_column} NOT IN (SELECT {fk.parent_column} FROM sound_{fk.parent_table})"
                   for fk in S.FOREIGN_KEYS if fk.child_table == t]
        if t == S.CUSTOMERS:
            faults.append(f"email IN (SELECT email FROM fixed_{t} WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")
        steps += [f"fixed_{t} AS (SELECT {values}, {changed} AS repaired FROM (SELECT DISTINCT * FROM {t}))",
                  f"sound_{t} AS (SELECT * FROM fixed_{t} WHERE NOT ({' OR '.join(faults)}))"]
        results.append(f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
                       f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM fixed_{t}) AS copies_dropped, "
                       f"(SELECT count(*) FROM fixed_{t}) - count(*) AS rows_rejected, count(*) AS rows_loaded, "
                       f"count(*) FILTER (WHERE repaired) AS rows_repaired FROM sound_{t}")
    return "WITH " + ",\n".join(steps), "\nUNION ALL ".join(results)


REPAIRED_TABLES_SQL, _REPAIRED_COUNTS_SQL = _repaired_sql()
LOAD_REPAIRED_SHOP_SQL = f"{REPAIRED_TABLES_SQL}\n{_REPAIRED_COUNTS_SQL}"


def _refusal_sql() -> str:
    """A query for each check of each table."""
    parts = []
    for t in S.LOAD_ORDER:
        k = S.PRIMARY_KEYS[t]
        checks = {f"null:{c}": f"{c} IS NULL" for c in S.NOT_NULL_COLUMNS[t]}
        checks |= {f"rule:{r.name}": f"NOT ({r.sql})" for r in S.rules_for(t)}
        checks["duplicate_key"] = f"{k} IN (SELECT {k} FROM {t} GROUP BY 1 HAVING count(*) > 1)"
        if t == S.CUSTOMERS:
            checks["duplicate_email"] = f"email IN (SELECT email FROM {t} GROUP BY 1 HAVING count(*) > 1)"
        checks |= {f"orphan:{fk.child_column}": f"{fk.child_column} IS NULL OR {fk.child_column} NOT IN (SELECT {fk.parent_column} "
                   f"FROM {fk.parent_table} WHERE {fk.parent_column} IS NOT NULL)" for fk in S.FOREIGN_KEYS if fk.child_table == t}
        parts += [f"SELECT '{t}' AS table_name, '{name}' AS check_name, count(*) AS failing_rows, "
                  f"coalesce(list_sort(list(DISTINCT {k}) FILTER (WHERE {k} IS NOT NULL))[1:5], []) AS sample_keys "
                  f"FROM {t} WHERE {where} HAVING count(*) > 0" for name, where in checks.items()]
    return "\nUNION ALL ".join(parts)


LOAD_REFUSAL_REPORT_SQL = _refusal_sql()


def _load_gate_sql() -> str:
    bad = {t: [] for t in S.LOAD_ORDER}
    for t in S.LOAD_ORDER:
        k = S.PRIMARY_KEYS[t]
        bad[t].append(f"(SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))")
        bad[t] += [f"(SELECT count(*) FROM {t} WHERE {c} IS NULL)" for c in S.NOT_NULL_COLUMNS[t]]
        bad[t] += [f"(SELECT count(*) FROM {t} WHERE NOT ({r.sql}))" for r in S.rules_for(t)]
    bad[S.CUSTOMERS].append("(SELECT count(*) FROM (SELECT email FROM shop_customers WHERE email IS NOT NULL "
                            "GROUP BY 1 HAVING count(*) > 1))")
    for fk in S.FOREIGN_KEYS:
        bad[fk.child_table].append(
            f"(SELECT count(*) FROM {fk.child_table} c WHERE c.{fk.child_column} IS NULL OR NOT EXISTS "
            f"(SELECT 1 FROM {fk.parent_table} p WHERE p.{fk.parent_column} = c.{fk.child_column}))")
    rows = "\nUNION ALL\n".join(
        f"SELECT {i} AS ord, '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
        f"({' + '.join(bad[t])}) = 0 AS passed" for i, t in enumerate(S.LOAD_ORDER))
    return f"""
WITH g AS ({rows})
SELECT table_name, rows_read, passed, bool_and(passed) OVER () AS published FROM g ORDER BY ord
"""


LOAD_SHOP_TABLES_SQL = _load_gate_sql()

NAMED_QUERIES = {
    "high_value_customers": (A.high_value_customers, ("customers", "orders", "order_items", "products")),
    "product_performance_by_category": (A.product_performance_by_category, ("orders", "order_items", "products", "reviews")),
    "monthly_revenue_trends": (A.monthly_revenue_trends, ("orders",)),
    "customer_cohorts": (A.customer_cohorts, ("customers", "orders")),
    "rating_impact_on_sales": (A.rating_impact_on_sales, ("orders", "order_items", "products", "reviews")),
}


def run_named_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the five business queries and saves each result under its name."""
    t = read_shop_tables(spark, tables_dir)
    builders = {name: (lambda fn=fn, args=args: fn(*[getattr(t, a) for a in args]))
                for name, (fn, args) in NAMED_QUERIES.items()}
    dest = job_dir(spark, "named_queries", "results")
    return L.run_named_queries(spark, builders, dest, uuid.uuid4().hex)


RUN_NAMED_QUERIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS query_name, count(*) AS row_count FROM ({getattr(analytics_jobs, name.upper() + '_SQL')})"
    for name in NAMED_QUERIES)


def export_tables_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes each of the six tables as a CSV folder with a header."""
    frames = read_shop_tables(spark, tables_dir).by_name()
    dest = job_dir(spark, "csv_export", _input_id(spark, tables_dir))
    return csv_io.export_tables_csv(spark, frames, dest)


EXPORT_TABLES_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written FROM {t}" for t in S.ALL_TABLES)


def write_orders_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the orders partitioned by order month and reports rows per month."""
    orders = read_shop_tables(spark, tables_dir).orders
    dest = job_dir(spark, "orders_by_month", _input_id(spark, tables_dir))
    return L.write_by_month(orders, dest)


WRITE_ORDERS_BY_MONTH_SQL = """
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS rows FROM shop_orders GROUP BY 1 ORDER BY 1
"""


def write_orders_for_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the orders so that lookups by day and by customer both read little, and reports how much they read."""
    orders = read_shop_tables(spark, tables_dir).orders
    dest = job_dir(spark, "orders_for_lookup", _input_id(spark, tables_dir))
    columns = ("order_date", "customer_id")
    lookup.write_for_lookup(orders, columns, dest)
    return lookup.lookup_costs(spark.read.schema(orders.schema).parquet(dest), columns)


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splits each table into clean and rejected rows; reports rows per reason."""
    frames = read_shop_tables(spark, tables_dir).by_name()
    dest = job_dir(spark, "quarantine", _input_id(spark, tables_dir))
    return L.quarantine_invalid_rows(frames, dest)


def _quarantine_sql() -> str:
    parts = []
    for t in S.LOAD_ORDER:
        checks = [f"CASE WHEN {c} IS NULL THEN 'null:{c}' END" for c in S.SCHEMAS[t].fieldNames()
                  if c not in S.QUARANTINE_NULLABLE.get(t, set())]
        checks += [f"CASE WHEN NOT ({r.sql}) THEN 'rule:{r.name}' END" for r in S.rules_for(t)]
        checks += [f"CASE WHEN {fk.child_column} IS NULL OR NOT EXISTS (SELECT 1 FROM {fk.parent_table} p "
                   f"WHERE p.{fk.parent_column} = d.{fk.child_column}) THEN 'orphan:{fk.child_column}' END"
                   for fk in S.FOREIGN_KEYS if fk.child_table == t]
        if t == S.CUSTOMERS:
            checks.append("CASE WHEN email IN (SELECT email FROM shop_customers WHERE email IS NOT NULL "
                          "GROUP BY email HAVING count(*) > 1) THEN 'duplicate_email' END")
        tagged = (f"(SELECT *, list_filter([{', '.join(checks)}], lambda x: x IS NOT NULL) AS reasons "
                  f"FROM (SELECT *, count(*) AS _copies FROM {t} GROUP BY ALL) d)")
        parts.append(f"SELECT '{t}' AS table_name, reason, CAST(sum(_copies) AS BIGINT) AS rows "
                     f"FROM (SELECT unnest(reasons) AS reason, _copies FROM {tagged}) GROUP BY reason")
        parts.append(f"SELECT '{t}', 'repeat', CAST(sum(_copies - 1) AS BIGINT) FROM {tagged} HAVING sum(_copies - 1) > 0")
        parts.append(f"SELECT '{t}', 'clean', count(*) FROM {tagged} WHERE len(reasons) = 0")
    return "\nUNION ALL\n".join(parts)


QUARANTINE_INVALID_ROWS_SQL = _quarantine_sql()


def delete_orders_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletes cancelled orders and their lines, writing the rest as a new snapshot."""
    t = read_shop_tables(spark, tables_dir)
    orders, lines, summary = M.delete_orders_cascade(t.orders, t.order_items)
    store = SnapshotStore(spark, job_dir(spark, "orders_after_delete", "store"))
    snapshot_id = _input_id(spark, tables_dir, "delete_cancelled")
    store.write(snapshot_id, {S.ORDERS: orders, S.ORDER_ITEMS: lines})
    store.publish(snapshot_id)
    return summary


DELETE_ORDERS_CASCADE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM shop_order_items),
d AS (SELECT order_id FROM o WHERE status = 'Cancelled')
SELECT (SELECT count(*) FROM d) AS orders_deleted,
       (SELECT count(*) FROM l WHERE order_id IN (SELECT order_id FROM d)) AS lines_deleted,
       (SELECT count(*) FROM o) - (SELECT count(*) FROM d) AS orders_remaining,
       (SELECT count(*) FROM l WHERE order_id NOT IN (SELECT order_id FROM d)) AS lines_remaining
"""


def delete_customers_restrict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletes customers with invalid e-mails unless orders reference them; reviews cascade."""
    t = read_shop_tables(spark, tables_dir)
    customers, reviews, outcome = M.delete_customers_restrict(t.customers, t.orders, t.reviews)
    store = SnapshotStore(spark, job_dir(spark, "customers_after_delete", "store"))
    snapshot_id = _input_id(spark, tables_dir, "delete_invalid_email")
    store.write(snapshot_id, {S.CUSTOMERS: customers, S.REVIEWS: reviews})
    store.publish(snapshot_id)
    return outcome


DELETE_CUSTOMERS_RESTRICT_SQL = """
WITH asked AS (SELECT DISTINCT customer_id FROM shop_customers WHERE email IS NULL OR NOT (email LIKE '%@%.%')),
b AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM shop_orders GROUP BY customer_id),
r AS (SELECT customer_id, count(*) AS n FROM shop_reviews GROUP BY customer_id)
SELECT a.customer_id, CASE WHEN coalesce(b.n, 0) > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
       CAST(coalesce(b.n, 0) AS BIGINT) AS blocking_orders,
       CAST(CASE WHEN coalesce(b.n, 0) > 0 THEN 0 ELSE coalesce(r.n, 0) END AS BIGINT) AS reviews_removed
FROM asked a LEFT JOIN b ON b.customer_id = a.customer_id LEFT JOIN r ON r.customer_id = a.customer_id
"""


def apply_order_status_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the status feed into the orders and writes the merged table and ignored events."""
    t = read_shop_tables(spark, tables_dir)
    merged, ignored = M.apply_order_status_updates(t.orders, t.order_events)
    store = SnapshotStore(spark, job_dir(spark, "orders_with_status", "store"))
    snapshot_id = _input_id(spark, tables_dir, "status_merge")
    store.write(snapshot_id, {S.ORDERS: merged, "ignored_events": ignored})
    store.publish(snapshot_id)
    return store.read(S.ORDERS, snapshot_id).select("order_id", "status", "last_changed_at")


APPLY_ORDER_STATUS_UPDATES_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
v AS (SELECT *, CASE lower(trim(status)) WHEN 'completed' THEN 'Completed' WHEN 'processing' THEN 'Processing'
                     WHEN 'cancelled' THEN 'Cancelled' WHEN 'returned' THEN 'Returned' END AS canon
      FROM (SELECT DISTINCT * FROM shop_order_events)),
k AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, event_id DESC) AS rn
      FROM v WHERE canon IS NOT NULL AND order_id IN (SELECT order_id FROM o))
SELECT o.order_id, coalesce(k.canon, o.status) AS status, k.changed_at AS last_changed_at
FROM o LEFT JOIN k ON k.order_id = o.order_id AND k.rn = 1
"""


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transitions between consecutive valid statuses of each order, per month and status pair."""
    return M.order_status_transitions(read_table(spark, tables_dir, S.ORDER_EVENTS))


ORDER_STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT *, CASE lower(trim(status)) WHEN 'completed' THEN 'Completed' WHEN 'processing' THEN 'Processing'
                     WHEN 'cancelled' THEN 'Cancelled' WHEN 'returned' THEN 'Returned' END AS canon
           FROM (SELECT DISTINCT * FROM shop_order_events)),
s AS (SELECT order_id, changed_at, canon AS to_status,
             lag(canon) OVER (PARTITION BY order_id ORDER BY changed_at, event_id) AS from_status
      FROM v WHERE canon IS NOT NULL)
SELECT strftime(changed_at, '%Y-%m') AS month, from_status, to_status, count(*) AS transitions,
       count(DISTINCT order_id) AS orders
FROM s WHERE from_status IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""
