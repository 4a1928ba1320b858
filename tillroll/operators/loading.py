"""Validated loading: the load gate, all-or-nothing publication, row-level quarantine,
laid-out writes and saving named query results.

The gate's checks are aggregates; only their few summary numbers reach the driver, which
then decides whether to write and publish.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from tillroll import schema as S
from tillroll.functions.columns import month_key
from tillroll.functions.partitions import spread
from tillroll.operators import quality as Q
from tillroll.sources import files
from tillroll.sources.snapshots import SnapshotStore


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """The table's declared columns in declared order and types; an absent optional column
    takes its default; a missing required column raises."""
    declared = S.SCHEMAS[table]
    defaults = S.COLUMN_DEFAULTS.get(table, {})
    cols = []
    for field in declared.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"{table}: missing column {field.name}")
    return df.select(*cols)


def gate(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows read and whether it meets every gate rule (columns, keys, NULLs, row
    rules, unique e-mail, foreign keys). Missing columns fail the table without scanning it.

    All row-level rules of a table (NULLs and the declared rules) are one aggregate over
    one scan; key-level rules group the key column only."""
    present = {t: all(c in frames[t].columns for c in S.SCHEMAS[t].fieldNames()) for t in S.LOAD_ORDER}
    usable = {t: conform_table(frames[t], t) for t in S.LOAD_ORDER if present[t]}
    parts: list[DataFrame] = []
    for table in S.LOAD_ORDER:
        df = frames[table]
        if table not in usable:
            parts.append(df.agg(F.count(F.lit(1)).alias("rows_read")).select(
                F.lit(table).alias("table_name"), "rows_read", F.lit(1).cast("long").alias("bad")))
            continue
        df = usable[table]
        row_bad = [F.count_if(F.col(c).isNull()) for c in S.NOT_NULL_COLUMNS[table]]
        row_bad += [F.count_if(~F.expr(r.sql)) for r in S.rules_for(table)]
        total_bad = row_bad[0]
        for b in row_bad[1:]:
            total_bad = total_bad + b
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_read"), total_bad.alias("bad")).select(
            F.lit(table).alias("table_name"), "rows_read", "bad"))
        key = S.PRIMARY_KEYS[table]
        dups = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("bad")))
        parts.append(dups.select(F.lit(table).alias("table_name"), F.lit(0).cast("long").alias("rows_read"), "bad"))
    if S.CUSTOMERS in usable:
        emails = Q.check_unique_email(usable[S.CUSTOMERS]).agg(F.count(F.lit(1)).alias("bad"))
        parts.append(emails.select(F.lit(S.CUSTOMERS).alias("table_name"), F.lit(0).cast("long").alias("rows_read"), "bad"))
    fks = tuple(fk for fk in S.FOREIGN_KEYS if fk.child_table in usable and fk.parent_table in usable)
    if fks:
        parts.append(Q.check_foreign_keys(usable, fks).select(F.col("child_table").alias("table_name"),
                                                               F.lit(0).cast("long").alias("rows_read"),
                                                               F.col("orphan_rows").alias("bad")))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return (merged.groupBy("table_name")
            .agg(F.sum("rows_read").cast("long").alias("rows_read"), F.sum("bad").alias("bad"))
            .select("table_name", "rows_read", (F.col("bad") == 0).alias("passed")))


def load_tables(frames: Mapping[str, DataFrame], store_root: str, snapshot_id: str) -> DataFrame:
    """Full refresh of the five tables as one new snapshot, published only if every table passes the gate; the quality
    report is written beside it. The faults that the gate finds are saved first, below ``gate``, and decide: a table
    passes if it has none. Returns (table_name, rows_read, passed, published)."""
    spark = next(iter(frames.values())).sparkSession
    reasons = _save_reasons(frames, os.path.join(store_root, "gate", snapshot_id))
    failed = {r["table_name"] for r in reasons.select("table_name").distinct().collect()}
    if not failed:
        store = SnapshotStore(spark, store_root)
        if not store.is_published(snapshot_id):
            store.write(snapshot_id, {t: conform_table(frames[t], t) for t in S.LOAD_ORDER})
            loaded = {t: spark.read.parquet(store.path(snapshot_id, t)) for t in S.LOAD_ORDER}
            Q.data_quality_report(loaded).write.mode("overwrite").parquet(store.path(snapshot_id, "_quality_report"))
        store.publish(snapshot_id)
    rows = [(t, frames[t].count(), t not in failed, not failed) for t in S.LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, passed boolean, published boolean")


def _faults(frames: Mapping[str, DataFrame], table: str) -> DataFrame:
    """(check_name, key, rows) for the faults that the gate finds in a table. Checks that need an absent column are left out."""
    df, present = frames[table], {t: set(f.columns) for t, f in frames.items()}
    has, key = present[table], S.PRIMARY_KEYS[table]
    key_value = F.col(key) if key in has else F.lit(None).cast("long")
    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in S.NOT_NULL_COLUMNS[table] if c in has]
    for rule in S.rules_for(table):
        if has.issuperset(c for c in S.SCHEMAS[table].fieldNames() if re.search(rf"\b{c}\b", rule.sql)):
            checks.append(F.when(~F.expr(rule.sql), F.lit(f"rule:{rule.name}")))
    one = F.lit(1).cast("long").alias("rows")
    faults = df.select(F.explode(F.array_compact(F.array(*checks))).alias("check_name"), key_value.alias("key"), one)
    if key in has:
        repeated = spread(df.select(key).where(F.col(key).isNotNull()), key).groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
        faults = faults.union(repeated.select(F.lit("duplicate_key"), key, "rows"))
    if table == S.CUSTOMERS and "email" in has:
        shared = df.where("email IS NOT NULL").groupBy("email").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        faults = faults.union(df.join(shared, "email", "left_semi").select(F.lit("duplicate_email"), key_value, one))
    for fk in S.FOREIGN_KEYS:
        if fk.child_table == table and fk.child_column in has and fk.parent_column in present[fk.parent_table]:
            # Each value looks for its parent once; only rows with a value that has none are read again.
            keys = Q.matched_keys(df.select(fk.child_column), fk.child_column, frames[fk.parent_table], fk.parent_column)
            values = keys.where("parents IS NULL").select(F.col(fk.child_column).alias("orphan"))
            orphans = df.join(values, F.col(fk.child_column).eqNullSafe(F.col("orphan")), "left_semi")
            faults = faults.union(orphans.select(F.lit(f"orphan:{fk.child_column}"), key_value, one))
    return faults.select(F.lit(table).alias("table_name"), "*")


def refusal_report(frames: Mapping[str, DataFrame], samples: int = 5) -> DataFrame:
    """Per table and failed check of the gate: the faulty rows and the smallest keys among them.

    An absent column has no count and no keys. Returns (table_name, check_name, failing_rows, sample_keys)."""
    spark = next(iter(frames.values())).sparkSession
    absent = [(t, f"missing:{c}", None, []) for t in S.LOAD_ORDER for c in S.SCHEMAS[t].fieldNames() if c not in frames[t].columns]
    check = ["table_name", "check_name"]
    faults = None
    for table in S.LOAD_ORDER:
        found = _faults(frames, table)
        faults = found if faults is None else faults.union(found)
    per_key = faults.groupBy(*check, "key").agg(F.sum("rows").alias("rows"))
    first = F.row_number().over(Window.partitionBy(*check).orderBy("key"))
    keys = per_key.where("key IS NOT NULL").select(*check, "key", first.alias("nth")).where(F.col("nth") <= samples).groupBy(*check).agg(
        F.array_sort(F.collect_list("key")).alias("sample_keys"))
    failed = per_key.groupBy(*check).agg(F.sum("rows").alias("failing_rows")).join(keys, check, "left").select(
        *check, "failing_rows", F.coalesce("sample_keys", F.array().cast("array<bigint>")).alias("sample_keys"))
    return failed.union(spark.createDataFrame(absent, "table_name string, check_name string, failing_rows bigint, sample_keys array<bigint>"))


def _save_reasons(frames: Mapping[str, DataFrame], folder: str) -> DataFrame:
    report, path = refusal_report(frames), os.path.join(folder, "reasons")
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def save_refusal(frames: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Saves why the gate refuses these tables (``reasons``) and, if no column is absent, their ``quality_report``.
    Returns the saved reasons; there are none, and no quality report, for tables that pass."""
    reasons = _save_reasons(frames, folder)
    if not reasons.isEmpty() and reasons.where("check_name LIKE 'missing:%'").isEmpty():
        conformed = {t: conform_table(frames[t], t) for t in S.LOAD_ORDER}
        Q.data_quality_report(conformed).write.mode("overwrite").parquet(os.path.join(folder, "quality_report"))
    return reasons


def reload_tables(spark: SparkSession, csv_dir: str, store_root: str, snapshot_id: str) -> DataFrame:
    """Repeatable full refresh from CSV exports: reads the five tables by header name and
    declared types, then gates and publishes them as one snapshot (see ``load_tables``)."""
    from tillroll.sources.csv_io import read_csv_tables

    return load_tables(read_csv_tables(spark, csv_dir), store_root, snapshot_id)


def copies_counted(df: DataFrame, table: str) -> DataFrame:
    """Each distinct row of a table with ``_copies``, how often it occurs. Order lines stay laid out by order, for the join
    with their orders that follows."""
    columns = df.columns
    if table != S.ORDER_ITEMS:
        return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    # Both windows have the same order, so the lines are sorted once.
    same = Window.partitionBy("order_id", *(c for c in columns if c != "order_id")).orderBy("order_item_id")
    counted = spread(df, "order_id").withColumns({
        "_copies": F.count(F.lit(1)).over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "_copy": F.row_number().over(same)})
    return counted.where("_copy = 1").drop("_copy")


def row_reasons(frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Per table: each distinct row with its multiplicity ``_copies`` and the array ``_reasons``
    of every rule it breaks (NULLs, row rules, orphan keys, a shared e-mail)."""
    out = {}
    for table in S.LOAD_ORDER:
        df = copies_counted(frames[table], table)
        checks: list[Column] = []
        tolerated = S.QUARANTINE_NULLABLE.get(table, set())
        for c in S.SCHEMAS[table].fieldNames():
            if c not in tolerated:
                checks.append(F.when(F.col(c).isNull(), F.lit(f"null:{c}")))
        for rule in S.rules_for(table):
            checks.append(F.when(~F.expr(rule.sql), F.lit(f"rule:{rule.name}")))
        for fk in S.FOREIGN_KEYS:
            if fk.child_table != table:
                continue
            flag = f"_has_{fk.child_column}"
            parents = (frames[fk.parent_table].select(F.col(fk.parent_column).alias(fk.child_column)).distinct()
                       .withColumn(flag, F.lit(True)))
            df = df.join(parents, fk.child_column, "left")
            checks.append(F.when(F.col(flag).isNull(), F.lit(f"orphan:{fk.child_column}")))
        if table == S.CUSTOMERS:
            shared = (frames[table].where(F.col("email").isNotNull()).groupBy("email")
                      .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                      .select("email", F.lit(True).alias("_shared")))
            df = df.join(shared, "email", "left")
            checks.append(F.when(F.col("_shared"), F.lit("duplicate_email")))
        reasons = F.filter(F.array(*checks), lambda x: x.isNotNull())
        out[table] = df.withColumn("_reasons", reasons).select(*S.SCHEMAS[table].fieldNames(), "_copies", "_reasons")
    return out


def quarantine_invalid_rows(frames: Mapping[str, DataFrame], dest: str) -> DataFrame:
    """Splits each table into clean rows and rejected rows with their reasons.

    Rows are judged once, into ``<dest>/judged/<table>``, and split from there.
    Writes ``<dest>/clean/<table>`` (one copy of each clean row) and
    ``<dest>/quarantine/<table>`` (each rejected distinct row with its reasons and its
    extra copies). Returns per table and reason the number of input rows having it:
    'repeat' counts the extra copies of full repeats, 'clean' the rows kept."""
    spark = next(iter(frames.values())).sparkSession
    tagged = row_reasons(frames)
    parts = []
    for table, judged in tagged.items():
        path = os.path.join(dest, "judged", table)
        judged.write.mode("overwrite").parquet(path)
        df = spark.read.schema(judged.schema).parquet(path)
        clean = df.where(F.size("_reasons") == 0)
        clean.select(*S.SCHEMAS[table].fieldNames()).write.mode("overwrite").parquet(os.path.join(dest, "clean", table))
        rejected = df.where((F.size("_reasons") > 0) | (F.col("_copies") > 1)).select(
            *S.SCHEMAS[table].fieldNames(), F.col("_reasons").alias("reasons"),
            (F.col("_copies") - 1).alias("extra_copies"))
        rejected.write.mode("overwrite").parquet(os.path.join(dest, "quarantine", table))
        stored = spark.read.parquet(os.path.join(dest, "quarantine", table))
        reasons = (stored.select(F.explode("reasons").alias("reason"), (F.col("extra_copies") + 1).alias("n"))
                   .groupBy("reason").agg(F.sum("n").alias("rows")))
        repeats = stored.agg(F.sum("extra_copies").alias("rows")).select(F.lit("repeat").alias("reason"), "rows")
        kept = spark.read.parquet(os.path.join(dest, "clean", table)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("clean").alias("reason"), "rows")
        summary = reasons.unionByName(repeats).where(F.col("rows") > 0).unionByName(kept)
        parts.append(summary.select(F.lit(table).alias("table_name"), "reason", F.col("rows").cast("long").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_by_month(orders: DataFrame, dest: str) -> DataFrame:
    """Writes every order row under ``order_month=yyyy-MM`` folders, rows ordered by status within
    each file, replacing any earlier output. Months are dealt out by size, so a busy one
    is written by several tasks and small ones share a task. Returns rows per month
    as read back from the written table."""
    laid_out = (orders.withColumn("order_month", month_key("order_date"))
                .hint("rebalance", "order_month")
                .sortWithinPartitions("order_month", "status"))
    laid_out.write.mode("overwrite").partitionBy("order_month").parquet(dest)
    schema = StructType(list(S.SCHEMAS[S.ORDERS].fields) + [StructField("order_month", StringType(), True)])
    written = orders.sparkSession.read.schema(schema).parquet(dest)
    return written.groupBy("order_month").agg(F.count(F.lit(1)).alias("rows")).orderBy("order_month")


def run_named_queries(spark: SparkSession, queries: Mapping[str, Callable[[], DataFrame] | str], dest: str,
                      run_id: str) -> DataFrame:
    """Runs every named query and saves each result as ``<dest>/<run_id>/<name>``; the run is
    published (``_PUBLISHED``) only when all succeed, and a failed run removes what it wrote.
    A query is a function returning a DataFrame or SQL text over registered views (see
    ``tillroll.sources.tables.register_shop_views``). Returns (query_name, row_count)."""
    if not queries:
        raise ValueError("no queries to run")
    queries = {name: (lambda text=q: spark.sql(text)) if isinstance(q, str) else q for name, q in queries.items()}
    run_dir = os.path.join(dest, run_id)
    store_marker = os.path.join(run_dir, "_PUBLISHED")
    published = files.exists(spark, store_marker)
    rows, written = [], []
    try:
        for name, build in queries.items():
            path = os.path.join(run_dir, name)
            if not published:
                written.append(path)  # before it is written: a query that fails halfway leaves files too
                build().write.mode("overwrite").parquet(path)
            rows.append((name, spark.read.parquet(path).count()))
    except Exception:
        # Remove only the results this run wrote; an unpublished run leaves nothing behind.
        for path in written:
            files.delete_own(spark, path)
        raise
    files.write_text(spark, store_marker, run_id)
    return spark.createDataFrame(rows, "query_name string, row_count bigint")
