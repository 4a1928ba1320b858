"""A table laid out so that lookups by either of two columns read little of it.

Rows are sorted along a Z-curve over both columns and cut into files of about equal size. Rows that are close in both
columns then share a file, and Parquet's smallest and largest values let a reader skip most files for either lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillroll.functions.ranking import positions

CURVE_BITS = 16  # steps of each column along the curve, as a power of two
MIN_FILES = 64
FILE_ROWS = 1_000_000  # at most about one row group of Parquet's usual size


def write_for_lookup(df: DataFrame, columns: tuple[str, str], dest: str) -> None:
    """Writes all rows of ``df``, replacing an earlier table at ``dest``. Both columns are dates or whole numbers; rows
    without a value are placed as if they had the smallest one."""
    a, b = (_number(df, c) for c in columns)
    rows, *ends = df.agg(F.count("*"), F.min(a), F.max(a), F.min(b), F.max(b)).first()
    steps = [_step(value, *ends[i:i + 2]) for value, i in ((a, 0), (b, 2))]
    curve = F.lit(0).cast("long")
    for bit in range(CURVE_BITS):
        for i, step in enumerate(steps):
            curve += F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), 2 * bit + i)
    files = max(MIN_FILES, -(-rows // FILE_ROWS))
    placed = df.select(F.struct("*").alias("row"), curve.alias("curve"))
    placed.repartitionByRange(files, "curve").sortWithinPartitions("curve").select("row.*").write.mode("overwrite").parquet(dest)


def lookup_costs(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Per column: ``lookup_column``, ``rows_written`` and ``read_share``, the mean share of all rows that lie in files
    whose range includes a value, over the column's distinct values; null if it has none.

    A file's range covers as many values as lie between its ends in the order of all values, so no value is compared
    with all files."""
    costs = []
    for column in columns:
        rows = table.select(_number(table, column).alias("value"), F.col("_metadata.file_path").alias("file"))
        files = rows.groupBy("file").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        places = positions(rows.select("value").where("value is not null").distinct(), ["value"], output="place")
        covered = (files.join(places.select(F.col("value").alias("low"), F.col("place").alias("first")), "low", "left")
                   .join(places.select(F.col("value").alias("high"), F.col("place").alias("last")), "high", "left"))
        # The last value of all is the end of some file, so the largest place is the number of values.
        read = F.sum(F.col("n").cast("double") * (F.col("last") - F.col("first") + 1)) / F.sum("n") / F.max("last")
        costs.append(covered.agg(F.lit(column).alias("lookup_column"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows_written"), read.alias("read_share")))
    out = costs[0]
    for cost in costs[1:]:
        out = out.unionByName(cost)
    return out


def _number(df: DataFrame, column: str) -> Column:
    return F.unix_date(column).cast("long") if isinstance(df.schema[column].dataType, DateType) else F.col(column).cast("long")


def _step(value: Column, low: int | None, high: int | None) -> Column:
    if low is None or low == high:
        return F.lit(0).cast("long")
    share = (value.cast("double") - low) / float(high - low)
    return F.coalesce(F.floor(share * ((1 << CURVE_BITS) - 1)), F.lit(0)).cast("long")
