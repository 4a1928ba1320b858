"""Global positions and running totals without a single-partition window.

A window with no PARTITION BY moves every row into one task. These helpers split the
ordering value into ranges (bounds from an approximate quantile sketch), total each
range, turn the range totals into offsets with a window over the few range rows, and
finish with a window inside each range. Hot groups are split the same way, because
the range is part of the window partition. The bounds only balance the work: results
are exact for any bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.partitions import spread

_BUCKET = "_range_bucket"


def _default_buckets(df: DataFrame) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(16, min(1024, 4 * parallelism))


def _bucket_expr(col: str, bounds: Sequence[float]) -> Column:
    """Index of the range holding ``col``: the number of bounds at or below it (a binary search tree of WHENs)."""
    value = F.col(col).cast("double")

    def build(lo: int, hi: int) -> Column:
        # bounds[lo:hi] decide the bucket among lo..hi
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value >= F.lit(bounds[mid]), build(mid + 1, hi)).otherwise(build(lo, mid))

    return F.coalesce(build(0, len(bounds)), F.lit(0))


def with_range_bucket(df: DataFrame, col: str, num_buckets: int | None = None) -> DataFrame:
    """Adds ``_range_bucket``, monotone in ``col``, with roughly equal row counts per bucket."""
    n = num_buckets or _default_buckets(df)
    probabilities = [i / n for i in range(1, n)]
    bounds = df.where(F.col(col).isNotNull()).approxQuantile(col, probabilities, 1.0 / (4 * n))
    bounds = sorted(set(b for b in bounds if b is not None))
    return df.withColumn(_BUCKET, _bucket_expr(col, bounds))


def positions(df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (),
              method: str = "row_number", output: str = "position",
              total: str | None = None, weight: str | None = None, ties: str | None = None,
              num_buckets: int | None = None, bucket_width: float | None = None) -> DataFrame:
    """Adds the 1-based position of each row within its group, ordered ascending by ``order_by``.

    ``method`` is ``row_number`` (distinct positions; ``order_by`` should be unique within
    a group) or ``rank`` (ties share the smallest position, i.e. 1 + rows strictly before).
    With ``weight`` the output is instead the running sum of ``weight`` over the rows
    strictly before (an exclusive prefix sum). ``total`` optionally adds the group's row
    count (or weight sum), and ``ties`` the number of rows of the group sharing this row's
    first ``order_by`` value. The first ``order_by`` column must be numeric.

    With ``bucket_width`` the ranges are fixed-width slices of the first ``order_by`` value
    (suited to values on a known scale, such as day numbers), which skips the quantile pass.
    """
    parts = list(partition_by)
    if bucket_width:
        bucketed = df.withColumn(_BUCKET, F.coalesce(F.floor(F.col(order_by[0]) / F.lit(bucket_width)), F.lit(0)))
    else:
        bucketed = with_range_bucket(df, order_by[0], num_buckets)
    if parts:
        bucketed = spread(bucketed, *parts, _BUCKET)
    measure = F.col(weight) if weight else F.lit(1)
    sums = bucketed.groupBy(*parts, _BUCKET).agg(F.sum(measure).alias("_bucket_sum"))
    before = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_offset", F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0)))
    if total:
        offsets = offsets.withColumn(total, F.sum("_bucket_sum").over(Window.partitionBy(*parts)))
    offsets = offsets.drop("_bucket_sum")
    if not parts and not bucket_width:
        # One row per bucket: bounded by num_buckets, so broadcasting is safe.
        offsets = F.broadcast(offsets)
    joined = bucketed.join(offsets, parts + [_BUCKET])
    inner = Window.partitionBy(*parts, _BUCKET).orderBy(*order_by)
    if weight:
        running = F.coalesce(F.sum(weight).over(inner.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        value = F.col("_offset") + running
    elif method == "rank":
        value = F.col("_offset") + F.rank().over(inner)
    elif method == "row_number":
        value = F.col("_offset") + F.row_number().over(inner)
    else:
        raise ValueError(f"unknown method {method!r}")
    out = joined.withColumn(output, value)
    if ties:
        same = Window.partitionBy(*parts, _BUCKET, order_by[0])
        out = out.withColumn(ties, F.count(F.lit(1)).over(same))
    return out.drop("_offset", _BUCKET)


def smallest(df: DataFrame, k: int, order_by: Sequence[str], num_buckets: int | None = None) -> DataFrame:
    """Exactly the ``k`` rows first in ``order_by`` order (ties broken by the later columns)."""
    ranked = positions(df, order_by, method="row_number", output="_pos", num_buckets=num_buckets)
    return ranked.where(F.col("_pos") <= F.lit(k)).drop("_pos")
