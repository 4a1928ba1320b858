"""Exact duplicates: documents whose texts are equal after white space is made uniform.

Copies are combined in three steps, so that no step gathers a large group of them: within each task, within each of a
fixed number of salts, and over the salts. Every step groups by the digest and the text itself, so equal digests alone
never merge two texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import one_of_each, row_key, texts_of

SALTS = 16


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` (its smallest doc_id) and ``group_size``.

    A null text counts as empty. Rows that repeat a doc_id count as documents of their own.
    """
    texts = _normalised(documents).withColumn("salt", F.spark_partition_id() % SALTS)
    # Spark combines equal texts inside each task before it sends anything to the salted groups.
    salted = texts.groupBy("text_sha256", "text", "salt").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
    distinct = salted.groupBy("text_sha256", "text").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("n"))
    groups = distinct.groupBy("text_sha256").agg(
        F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"), F.count("*").alias("texts"))
    different = F.raise_error(F.concat(F.lit("different texts share the digest "), "text_sha256")).cast("long")
    return groups.select("text_sha256", "keep_id", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(different).alias("group_size"))


def mark_duplicates(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text."""
    digests = _normalised(documents).select("doc_id", "text_sha256")
    return digests.join(duplicate_groups(documents), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns: one row of each group of equal texts.

    It is the one with the smallest id. Rows without an id only stay if no row of their group has one; of rows that also
    repeat the id, any one stays."""
    keep = duplicate_groups(documents).select(row_key("text_sha256", "keep_id").alias("key"))
    return one_of_each(documents, row_key(_digest(_uniform(F.coalesce("text", F.lit(""))))), keep)


def _normalised(documents: DataFrame) -> DataFrame:
    return texts_of(documents).select("doc_id", _uniform("text").alias("text")).withColumn("text_sha256", _digest("text"))


def _uniform(text: Column | str) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def _digest(text: Column | str) -> Column:
    return F.sha2(text, 256)
