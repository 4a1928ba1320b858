"""Repeatable randomness.

``rand(seed)`` depends on how rows fall into partitions. Here every draw is a hash of
``(seed, stream, key)``, so a row's value depends only on its key: the same seed gives
the same output on any cluster size and after any task retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 20241113


def uniform(seed: int, stream: str, *keys: str | Column) -> Column:
    """A uniform double in (0, 1) from the top 53 bits of ``xxhash64(seed, stream, keys)``."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))


def weighted_choice(u: Column, choices: Sequence[tuple[object, float]]) -> Column:
    """The value whose cumulative-weight interval contains ``u`` (weights need not sum to 1)."""
    total = float(sum(w for _, w in choices))
    expr = None
    cumulative = 0.0
    for value, weight in choices[:-1]:
        cumulative += weight / total
        cond = u < F.lit(cumulative)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)


def uniform_int(u: Column, low: int, high: int) -> Column:
    """An integer uniform on ``[low, high]`` from a uniform ``u``."""
    return (F.floor(u * F.lit(high - low + 1)) + F.lit(low)).cast("long")
