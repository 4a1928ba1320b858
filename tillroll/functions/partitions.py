"""How rows are dealt out to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt out by ``keys`` over all shuffle partitions of the session.

    Left alone, adaptive execution merges them to about one partition for each core, so that the memory a task needs for
    sorting them grows with the table. It keeps a number that is asked for."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
