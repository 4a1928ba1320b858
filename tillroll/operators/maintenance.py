"""Table maintenance under the declared key rules: cascading and restricted deletes, and
merging the order status feed into the orders table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.columns import month_key, utc_date
from tillroll.functions.ranking import positions
from tillroll.operators.common import distinct_lines, distinct_orders


def canonical_status(col: str = "status") -> Column:
    """The canonical spelling of a status that matches, trimmed and ignoring case, a known one; else NULL."""
    cleaned = F.lower(F.trim(F.col(col)))
    expr = None
    for status in S.ORDER_STATUSES:
        cond = cleaned == F.lit(status.lower())
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    return expr


def delete_orders_cascade(orders: DataFrame, items: DataFrame, status: str = "Cancelled") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deletes orders with exactly ``status`` and, by cascade, their lines.

    Returns (remaining orders, remaining lines, summary row). Orphan lines of other
    orders stay."""
    o = distinct_orders(orders, *S.SCHEMAS[S.ORDERS].fieldNames())
    doomed = o.where(F.col("status") == F.lit(status)).select("order_id")
    lines = distinct_lines(items, *S.SCHEMAS[S.ORDER_ITEMS].fieldNames())
    remaining_orders = o.join(doomed, "order_id", "left_anti")
    remaining_lines = lines.join(doomed, "order_id", "left_anti")
    flagged = lines.join(doomed.withColumn("_gone", F.lit(True)), "order_id", "left")
    line_counts = flagged.agg(F.count_if(F.col("_gone").isNotNull()).alias("lines_deleted"),
                              F.count_if(F.col("_gone").isNull()).alias("lines_remaining"))
    gone = F.col("status") == F.lit(status)
    order_counts = o.agg(F.count_if(gone).alias("orders_deleted"),
                         (F.count(F.lit(1)) - F.count_if(gone)).alias("orders_remaining"))
    summary = order_counts.unionByName(line_counts, allowMissingColumns=True).agg(
        F.max("orders_deleted").alias("orders_deleted"), F.max("lines_deleted").alias("lines_deleted"),
        F.max("orders_remaining").alias("orders_remaining"), F.max("lines_remaining").alias("lines_remaining"))
    return remaining_orders.select(*S.SCHEMAS[S.ORDERS].fieldNames()), \
        remaining_lines.select(*S.SCHEMAS[S.ORDER_ITEMS].fieldNames()), summary


def delete_customers_restrict(customers: DataFrame, orders: DataFrame, reviews: DataFrame,
                              requested: Column | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deletes the requested customers (default: NULL or malformed e-mail) unless an order
    references them; their reviews go with them.

    Returns (remaining customers, remaining reviews, one outcome row per requested customer)."""
    if requested is None:
        requested = F.col("email").isNull() | ~F.col("email").like("%@%.%")
    asked = customers.where(requested).select("customer_id").distinct()
    blocking = (orders.select("customer_id", "order_id").where(F.col("customer_id").isNotNull())
                .join(asked, "customer_id", "left_semi").groupBy("customer_id")
                .agg(F.count_distinct("order_id").alias("blocking_orders")))
    their_reviews = (reviews.select("customer_id").join(asked, "customer_id", "left_semi")
                     .groupBy("customer_id").agg(F.count(F.lit(1)).alias("reviews")))
    outcome = (asked.join(blocking, "customer_id", "left").join(their_reviews, "customer_id", "left")
               .select("customer_id",
                       F.when(F.coalesce(F.col("blocking_orders"), F.lit(0)) > 0, F.lit("refused"))
                        .otherwise(F.lit("deleted")).alias("outcome"),
                       F.coalesce(F.col("blocking_orders"), F.lit(0)).cast("long").alias("blocking_orders"),
                       F.when(F.coalesce(F.col("blocking_orders"), F.lit(0)) > 0, F.lit(0))
                        .otherwise(F.coalesce(F.col("reviews"), F.lit(0))).cast("long").alias("reviews_removed")))
    deleted = outcome.where(F.col("outcome") == "deleted").select("customer_id")
    return (customers.join(deleted, "customer_id", "left_anti").select(*S.SCHEMAS[S.CUSTOMERS].fieldNames()),
            reviews.join(deleted, "customer_id", "left_anti").select(*S.SCHEMAS[S.REVIEWS].fieldNames()),
            outcome)


def latest_valid_events(events: DataFrame, orders: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The latest valid status event per order (greatest changed_at, then event_id) and the
    ignored events with a reason ('invalid_status' or 'unknown_order').

    Events are de-duplicated by id; the latest per order is a max over a struct, which
    aggregates partially before the shuffle, so a busy order costs one row per task."""
    e = events.dropDuplicates(["event_id"]).withColumn("canonical", canonical_status())
    if orders is not None:
        known = distinct_orders(orders).withColumn("_known", F.lit(True))
        e = e.join(known, "order_id", "left")
    else:
        e = e.withColumn("_known", F.lit(True))
    reason = F.when(F.col("canonical").isNull(), F.lit("invalid_status")).when(
        F.col("_known").isNull(), F.lit("unknown_order"))
    e = e.withColumn("reason", reason)
    ignored = e.where(F.col("reason").isNotNull()).select(*S.SCHEMAS[S.ORDER_EVENTS].fieldNames(), "reason")
    valid = e.where(F.col("reason").isNull())
    latest = valid.groupBy("order_id").agg(
        F.max(F.struct("changed_at", "event_id", "canonical")).alias("_last"),
        F.count(F.lit(1)).alias("event_count"))
    latest = latest.select("order_id", F.col("_last.canonical").alias("status"),
                           F.col("_last.changed_at").alias("changed_at"), "event_count")
    return latest, ignored


def apply_order_status_updates(orders: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merges the status feed into the orders: each distinct order takes the status of its latest
    valid event, or keeps its stored status without one. Returns (merged orders with all
    columns plus ``last_changed_at``, ignored events with reasons). Applying the same feed
    again changes nothing, and arrival order does not matter."""
    latest, ignored = latest_valid_events(events, orders)
    o = distinct_orders(orders, *S.SCHEMAS[S.ORDERS].fieldNames())
    merged = o.join(latest.select("order_id", F.col("status").alias("_new"), "changed_at"), "order_id", "left")
    cols = [F.coalesce(F.col("_new"), F.col("status")).alias("status") if c == "status" else F.col(c)
            for c in S.SCHEMAS[S.ORDERS].fieldNames()]
    return merged.select(*cols, F.col("changed_at").alias("last_changed_at")), ignored


def delete_with_integrity(frames: dict[str, DataFrame], table: str,
                          keys: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Deletes the rows of ``table`` whose key is in ``keys`` (one column named like the key)
    under the declared rules: a key that a RESTRICT child references is refused; otherwise
    the row goes, and CASCADE children go with it, level by level.

    Returns the tables after the delete and one row per requested key: (key, outcome,
    blocking_rows)."""
    key = S.PRIMARY_KEYS[table]
    asked = keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    blocking = None
    for fk in S.FOREIGN_KEYS:
        if fk.parent_table != table or fk.on_delete != "RESTRICT":
            continue
        refs = (frames[fk.child_table].select(F.col(fk.child_column).alias(key))
                .join(asked, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("n")))
        blocking = refs if blocking is None else blocking.unionByName(refs)
    if blocking is not None:
        blocking = blocking.groupBy(key).agg(F.sum("n").alias("blocking_rows"))
        outcome = asked.join(blocking, key, "left").select(
            key, F.coalesce(F.col("blocking_rows"), F.lit(0)).cast("long").alias("blocking_rows"))
    else:
        outcome = asked.withColumn("blocking_rows", F.lit(0).cast("long"))
    outcome = outcome.withColumn("outcome", F.when(F.col("blocking_rows") > 0, "refused").otherwise("deleted"))
    doomed = {table: outcome.where(F.col("outcome") == "deleted").select(key)}
    after = dict(frames)
    pending = [table]
    while pending:
        parent = pending.pop(0)
        parent_key = S.PRIMARY_KEYS[parent]
        gone = doomed[parent]
        after[parent] = after[parent].join(gone, parent_key, "left_anti")
        for fk in S.FOREIGN_KEYS:
            if fk.parent_table != parent or fk.on_delete != "CASCADE":
                continue
            child_key = S.PRIMARY_KEYS[fk.child_table]
            hit = (frames[fk.child_table].join(gone.withColumnRenamed(parent_key, fk.child_column),
                                               fk.child_column, "left_semi").select(child_key).distinct())
            doomed[fk.child_table] = hit if fk.child_table not in doomed else doomed[fk.child_table].unionByName(hit)
            pending.append(fk.child_table)
    return after, outcome.select(key, "outcome", "blocking_rows")


def order_status_transitions(events: DataFrame) -> DataFrame:
    """Status changes between consecutive valid events of an order (by changed_at, then event_id),
    per month of the later event: transitions and distinct orders per (from, to) pair.

    Each order's events are numbered with range-bucketed positions (day-wide ranges of the
    change time) and event k is joined to event k + 1 on (order_id, position), a unique key,
    so even an order with a large share of the feed is never gathered into one task."""
    valid = (events.dropDuplicates(["event_id"]).withColumn("status", canonical_status())
             .where(F.col("status").isNotNull())
             .select("order_id", "event_id", "status", "changed_at", F.unix_micros("changed_at").alias("_t")))
    numbered = positions(valid, ["_t", "event_id"], partition_by=["order_id"], output="_pos",
                         bucket_width=86_400_000_000)
    before = numbered.select("order_id", (F.col("_pos") + 1).alias("_pos"), F.col("status").alias("from_status"))
    after = numbered.select("order_id", "_pos", F.col("status").alias("to_status"), "changed_at")
    steps = before.join(after, ["order_id", "_pos"])
    per_order = steps.groupBy(month_key(utc_date("changed_at")).alias("month"), "from_status", "to_status", "order_id").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_order.groupBy("month", "from_status", "to_status")
            .agg(F.sum("n").cast("long").alias("transitions"), F.count(F.lit(1)).alias("orders"))
            .orderBy("month", "from_status", "to_status"))
