"""CSV exchange files: lossless export and typed, header-bound reading of the shop tables.

Format: a header line of column names; comma separated; fields holding a comma, quote or
line break are wrapped in double quotes with inner quotes doubled; NULL is an empty
unquoted field and the empty string is ``""``; decimals keep their scale, dates are
``yyyy-MM-dd`` and timestamps ISO-8601 in UTC; text is UTF-8 and otherwise unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll import schema as S

_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "escapeQuotes": "true", "nullValue": "",
    "emptyValue": '""', "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"',
    # An empty field is NULL by itself; quoted empty text must not equal the NULL marker.
    "nullValue": "\x00NULL\x00", "emptyValue": "",
    "mode": "FAILFAST", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "enforceSchema": "false",
}


def export_csv(df: DataFrame, dest: str) -> int:
    """Writes ``df`` as one CSV folder with a header and returns the rows written (counted in the same pass)."""
    seen = Observation()
    (df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
     .options(**_WRITE_OPTIONS).csv(dest))
    return int(seen.get["rows"])


def export_tables_csv(spark: SparkSession, frames: dict[str, DataFrame], dest_dir: str) -> DataFrame:
    """One CSV folder per table under ``dest_dir``; returns (table_name, rows_written)."""
    rows = [(name, export_csv(df, os.path.join(dest_dir, name))) for name, df in frames.items()]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Reads one table's CSV folder, binding columns by header name and typing them by the
    table's declared schema. A value that does not parse becomes NULL; only an empty field
    is NULL; text is kept as written. An absent optional column takes its default. An
    unknown column, a missing required column or a missing path is an error."""
    raw = _read_as_text(spark, path, table)
    defaults = S.COLUMN_DEFAULTS.get(table, {})
    cols = []
    for field in S.SCHEMAS[table].fields:
        if field.name not in raw.columns:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, StringType):
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def lost_values(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Every value that ``read_csv_table`` turns into NULL because it doesn't fit the type of its column.

    Gives ``table_name``, ``row_key`` (the row's first declared column), ``column_name``, ``raw_text`` as in the file and
    ``file_name``. Empty fields are not lost, and text columns lose nothing."""
    raw = _read_as_text(spark, path, table)
    fields = S.SCHEMAS[table].fields
    lost = [F.when((F.col(f.name) != "") & F.col(f.name).try_cast(f.dataType).isNull(),
                   F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("raw_text")))
            for f in fields if f.name in raw.columns and not isinstance(f.dataType, StringType)]
    found = raw.select(F.col(fields[0].name).try_cast("bigint").alias("row_key"), F.col("_metadata.file_name").alias("file_name"),
                       F.explode(F.array_compact(F.array(*lost))).alias("lost"))
    return found.select(F.lit(table).alias("table_name"), "row_key", "lost.column_name", "lost.raw_text", "file_name")


def _read_as_text(spark: SparkSession, path: str, table: str) -> DataFrame:
    """All columns of the files as text, once their names are checked against the declared ones."""
    options = _READ_OPTIONS | {"multiLine": str(_has_line_breaks_in_fields(spark, path)).lower()}
    declared = S.SCHEMAS[table].fieldNames()
    header = spark.read.options(**options).csv(path).columns
    unknown = [c for c in header if c not in declared]
    if unknown:
        raise ValueError(f"{table}: unknown column(s) {unknown}")
    missing = [c for c in declared if c not in header and c not in S.COLUMN_DEFAULTS.get(table, {})]
    if missing:
        raise ValueError(f"{table}: missing column(s) {missing}")
    return spark.read.options(**options).schema(StructType([StructField(c, StringType(), True) for c in header])).csv(path)


def _has_line_breaks_in_fields(spark: SparkSession, path: str) -> bool:
    """Whether some record goes over several lines: its first line then has an odd number of quotes. Spark can only split
    a large file among tasks if none does."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_tables(spark: SparkSession, csv_dir: str, tables: tuple[str, ...] = S.LOAD_ORDER) -> dict[str, DataFrame]:
    """All given tables from ``<csv_dir>/<table>`` folders (or files)."""
    return {name: read_csv_table(spark, os.path.join(csv_dir, name), name) for name in tables}


def coerce_dates(df: DataFrame, columns: list[str], date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Parses text date columns; a value that is not a real date (such as 2024-02-30) becomes NULL,
    which the load gate's NULL check then rejects."""
    return df.select(*[F.try_to_timestamp(F.col(c), F.lit(date_format)).cast("date").alias(c)
                       if c in columns else F.col(c) for c in df.columns])
