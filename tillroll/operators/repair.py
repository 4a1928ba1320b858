"""Loading a dirty shop: repairs what has one right value, sets the rest aside and publishes what is sound."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.operators.loading import conform_table, copies_counted, gate
from tillroll.operators.quality import data_quality_report
from tillroll.sources.snapshots import SnapshotStore


def _canonical(column: str, spellings: tuple[str, ...]) -> Column:
    """The known spelling of a value that differs from it only in case and outer spaces."""
    known = F.create_map(*[F.lit(x) for s in spellings for x in (s.lower(), s)])
    return F.coalesce(known[F.lower(F.trim(column))], F.col(column))


def repairs(table: str) -> dict[str, Column]:
    """The repaired value of each column of a table that has a repair."""
    if table == S.ORDERS:
        return {"status": _canonical("status", S.ORDER_STATUSES),
                "payment_method": _canonical("payment_method", S.PAYMENT_METHODS)}
    if table == S.ORDER_ITEMS:
        matches = next(r.sql for r in S.RULES if r.name == "line_total_matches")
        due = F.round(F.expr("quantity * unit_price * (1 - discount)"), 2).cast(S.MONEY)
        return {"line_total": F.when(~F.expr(matches), due).otherwise(F.col("line_total"))}
    return {}


def judge_rows(df: DataFrame, table: str, accepted: Mapping[str, DataFrame]) -> DataFrame:
    """Each distinct row of a table after its repairs, with ``_copies`` (how often it was read), ``_repaired`` and
    ``_reasons`` (everything that keeps it from being loaded). ``accepted`` holds the parent tables as loaded."""
    columns = S.SCHEMAS[table].fieldNames()
    rows = copies_counted(df, table)
    fixed = repairs(table)
    changed = F.lit(False)
    for name, value in fixed.items():
        changed = changed | ~value.eqNullSafe(F.col(name))
    rows = rows.withColumns({"_repaired": changed, **fixed})

    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in S.NOT_NULL_COLUMNS[table]]
    checks += [F.when(~F.expr(r.sql), F.lit(f"rule:{r.name}")) for r in S.rules_for(table)]
    if table == S.CUSTOMERS:
        shared = rows.where("email IS NOT NULL").groupBy("email").agg(F.count(F.lit(1)).alias("_owners")).where("_owners > 1")
        rows = rows.join(shared, "email", "left")
        checks.append(F.when(F.col("_owners").isNotNull(), F.lit("duplicate_email")))
    for fk in S.FOREIGN_KEYS:
        if fk.child_table == table:
            found = f"_found_{fk.child_column}"
            parents = accepted[fk.parent_table].select(F.col(fk.parent_column).alias(fk.child_column)).distinct()
            rows = rows.join(parents.withColumn(found, F.lit(True)), fk.child_column, "left")
            checks.append(F.when(F.col(found).isNull(), F.lit(f"orphan:{fk.child_column}")))
    return rows.select(*columns, "_copies", "_repaired", F.array_compact(F.array(*checks)).alias("_reasons"))


def load_repaired(frames: Mapping[str, DataFrame], store_root: str, snapshot_id: str) -> DataFrame:
    """Repairs and loads the five tables as one new snapshot, parents first, so that rows whose parent was rejected
    are rejected too.

    Copies of a row are dropped first. Rejected rows go to ``<store_root>/rejected/<snapshot_id>/<table>`` with all
    their reasons. The snapshot, with its quality report, is published last and only if it passes the load gate:
    a run that stops leaves the previous one current. Returns, per table, the rows read, dropped as copies,
    rejected and loaded, and the loaded rows that a repair changed."""
    spark = next(iter(frames.values())).sparkSession
    store = SnapshotStore(spark, store_root)
    loaded, counts = {}, None
    for table in S.LOAD_ORDER:
        rejected = os.path.join(store_root, "rejected", snapshot_id, table)
        judged_path = os.path.join(store_root, "judged", snapshot_id, table)
        judge_rows(conform_table(frames[table], table), table, loaded).write.mode("overwrite").parquet(judged_path)
        judged, sound = spark.read.parquet(judged_path), F.size("_reasons") == 0
        judged.where(~sound).drop("_repaired").withColumnsRenamed({"_reasons": "reasons", "_copies": "copies"}).write.mode(
            "overwrite").parquet(rejected)
        store.write(snapshot_id, {table: judged.where(sound).drop("_copies", "_repaired", "_reasons")})
        loaded[table] = spark.read.parquet(store.path(snapshot_id, table))
        row = judged.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_read"),
                         F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("copies_dropped"),
                         F.count_if(~sound).alias("rows_rejected"), F.count_if(sound).alias("rows_loaded"),
                         F.count_if(sound & F.col("_repaired")).alias("rows_repaired")).select(F.lit(table).alias("table_name"), "*")
        counts = row if counts is None else counts.union(row)
    failed = [r["table_name"] for r in gate(loaded).where(~F.col("passed")).collect()]
    if failed:
        raise ValueError(f"repaired tables still fail the load gate: {', '.join(sorted(failed))}")
    data_quality_report(loaded).write.mode("overwrite").parquet(store.path(snapshot_id, "_quality_report"))
    store.publish(snapshot_id)
    return counts
