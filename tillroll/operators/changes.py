"""What changed between two loads of a table: rows added, removed or changed, with the columns that differ.

Both loads are read and shuffled once, by key. Only rows that differ go further.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schema as S

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row for each value of ``key`` whose rows differ: ``change``, ``changed_columns`` (in table order, empty unless
    the row was changed) and the columns of the table with their new values, null but for the key if it was removed.

    A null key is a key like any other. If several old rows share a key, a column counts as changed where any of them
    differs from the new row. Several new rows of one key are an error.
    """
    columns, match = new.columns, ["_key", "_no_key"]

    def versions(df: DataFrame, name: str) -> DataFrame:
        filler = F.lit(0).cast(df.schema[key].dataType)
        return df.select(F.coalesce(key, filler).alias("_key"), F.col(key).isNull().alias("_no_key"), F.struct(*columns).alias(name))

    nth = F.row_number().over(Window.partitionBy(*match).orderBy("_key"))
    both = versions(old, "old").join(versions(new, "new").withColumn("nth", nth), match, "full").where(
        (F.col("nth") > 1) | ~F.col("old").eqNullSafe(F.col("new")))
    repeated = F.raise_error(F.concat(F.lit(f"several new rows have the {key} "), F.col(f"new.{key}").cast("string"))).cast("string")
    change = F.when(F.col("nth") > 1, repeated).when(F.col("new").isNull(), REMOVED).when(F.col("old").isNull(), ADDED).otherwise(CHANGED)
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns)))
    found = both.select(*match, "new", change.alias("change"), differing.alias("differing")).groupBy(*match, "change").agg(
        F.max("new").alias("new"), F.flatten(F.collect_set("differing")).alias("differing"))
    names = F.when(F.col("change") == CHANGED, F.array_intersect(F.array(*map(F.lit, columns)), "differing")).otherwise(
        F.array().cast("array<string>"))
    values = [F.when(~F.col("_no_key"), F.col("_key")).alias(c) if c == key else F.col(f"new.{c}").alias(c) for c in columns]
    return found.select("change", names.alias("changed_columns"), *values)


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The new load, from the old one and its :func:`table_changes`."""
    replaced = changes.where(F.col("change") != ADDED).select(F.col(key).alias("_key"))
    kept = old.join(replaced, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    return kept.unionByName(changes.where(F.col("change") != REMOVED).select(old.columns))


def write_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], dest: str) -> DataFrame:
    """Writes the changes of each table to ``<dest>/<table>``, from where :func:`apply_changes` can use them, and returns
    all of them as ``table_name``, ``row_key``, ``change`` and ``changed_columns``."""
    found = None
    for table, frame in new.items():
        key, path = S.PRIMARY_KEYS[table], os.path.join(dest, table)
        table_changes(old[table].select(frame.columns), frame, key).write.mode("overwrite").parquet(path)
        written = frame.sparkSession.read.parquet(path).select(
            F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "change", "changed_columns")
        found = written if found is None else found.union(written)
    return found
