"""What the corpus operators share: reading a table, a uniform view of texts, stored intermediate results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import job_dir


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet"))


def texts_of(documents: DataFrame, *more: Column | str) -> DataFrame:
    """``doc_id``, ``text`` (null becomes empty) and the named columns; whatever else the table has is left out."""
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def held_out(modulus: int, remainder: int) -> Column:
    """Whether a document is kept out of training, by the checksum of its id; rows without an id are kept out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(True))


def row_key(content: Column | str, doc_id: str = "doc_id") -> Column:
    """Tells rows apart by a digest of their content and their id, which may be missing."""
    return F.concat_ws(":", content, doc_id)


def one_of_each(documents: DataFrame, key: Column, keep: DataFrame) -> DataFrame:
    """One row, with all its columns, for each ``key`` that ``keep`` lists in its column of that name.

    Rows with one key are combined within each task first, so a large group of them never travels."""
    rows = documents.select(key.alias("key"), F.struct("*").alias("document"))
    first = rows.groupBy("key").agg(F.first("document").alias("document"))
    return first.join(keep, "key", "left_semi").select("document.*")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder below the shared one and read again, so that later steps neither compute it
    again nor depend on the executors that made it."""
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
