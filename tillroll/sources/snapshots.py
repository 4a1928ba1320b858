"""Published snapshots: several tables written together and made visible at once.

Parquet has no transaction across tables, so a snapshot is a folder of table folders that
readers ignore until its ``_PUBLISHED`` marker exists. Each publication is also recorded by
itself, so that publishing an earlier snapshot again makes it the current one. Snapshot ids are derived from
the inputs, so a rerun after a stop rewrites the same folder rather than leaving a second,
partial one; a failed run never publishes, and the previous snapshot stays current.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files

PUBLISHED = "_PUBLISHED"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, snapshot_id: str, table: str | None = None) -> str:
        base = os.path.join(self.root, "snapshots", snapshot_id)
        return os.path.join(base, table) if table else base

    def is_published(self, snapshot_id: str) -> bool:
        return files.exists(self.spark, os.path.join(self.path(snapshot_id), PUBLISHED))

    def current(self) -> str | None:
        """The most recently published snapshot, or None."""
        publications = os.path.join(self.root, "publications")
        for stamp in reversed(files.list_dirs(self.spark, publications)):
            snapshot_id = files.read_text(self.spark, os.path.join(publications, stamp, "snapshot_id"))
            if snapshot_id is not None:
                return snapshot_id
        return None

    def write(self, snapshot_id: str, frames: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> None:
        """Writes every table of ``frames`` into the (unpublished) snapshot folder, replacing any partial attempt."""
        if self.is_published(snapshot_id):
            return
        for name, df in frames.items():
            writer = df.write.mode("overwrite")
            if partition_by and name in partition_by:
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(self.path(snapshot_id, name))

    def publish(self, snapshot_id: str) -> None:
        """Marks the snapshot complete and makes it the current one."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        files.write_text(self.spark, os.path.join(self.path(snapshot_id), PUBLISHED), stamp)
        files.write_text(self.spark, os.path.join(self.root, "publications", stamp.replace(":", ""), "snapshot_id"), snapshot_id)

    def read(self, table: str, snapshot_id: str | None = None) -> DataFrame:
        snapshot_id = snapshot_id or self.current()
        if snapshot_id is None:
            raise FileNotFoundError(f"no published snapshot under {self.root}")
        return self.spark.read.parquet(self.path(snapshot_id, table))
