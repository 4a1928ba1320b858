"""Physical layout of written tables: partition folders, sorted files and bucketed catalog
tables, plus planner statistics. Layout replaces indexes: partition pruning and row-group
skipping serve date- and status-bounded reads, and bucketing co-locates join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = (),
                sort_within: Sequence[str] = (), files_per_partition: int | None = None,
                skip_empty: bool = False) -> int:
    """Writes Parquet under ``path``, optionally in ``partition_by`` folders with files sorted by
    ``sort_within``, and returns the rows written (counted from the files' footers).
    ``files_per_partition`` spreads each folder over that many files (hashed on all columns)
    so a large folder is written by several tasks, not one. With ``skip_empty`` an empty
    input writes nothing and returns 0."""
    if skip_empty and df.isEmpty():
        return 0
    out = df
    if partition_by and files_per_partition:
        out = (out.withColumn("_slice", F.pmod(F.xxhash64(*df.columns), F.lit(files_per_partition)))
               .repartition(*partition_by, "_slice").drop("_slice"))
    if sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def save_bucketed_table(df: DataFrame, table: str, bucket_by: str, buckets: int,
                        sort_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Saves ``df`` as a catalog table bucketed (and sorted) on ``bucket_by``; joins of two tables
    bucketed the same way on that key need no shuffle."""
    writer = df.write.mode(mode).format("parquet").bucketBy(buckets, bucket_by)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(table)


def analyze_tables(spark: SparkSession, tables: Sequence[str]) -> None:
    """Refreshes table and column statistics of catalog tables for the cost-based optimizer."""
    for table in tables:
        spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
