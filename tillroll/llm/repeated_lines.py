"""Removes lines that many documents share, such as menus, notices and footers.

Lines are compared by a key without outer white space and case. Only hashes of the keys travel: a document sends each key
once, and Spark adds them up within every task first, so that a line that a third of all documents have stays small.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import stored, texts_of

MIN_DOCUMENTS = 3
MIN_LENGTH = 20
HOT_KEYS = 10_000  # no more keys than this can each hold more than one in so many of all lines
_NO_ID = -(1 << 63)


def _key_hash(line: Column, min_length: int) -> Column:
    """128 bits of a line's key in hexadecimal; null if the key is too short."""
    key = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    lower = F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(
        F.translate(key, string.ascii_uppercase, string.ascii_lowercase))
    return F.when(F.char_length(key) >= min_length, F.md5(lower.cast("binary")))


def drop_repeated_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH) -> DataFrame:
    """Per document: ``doc_id``, ``text`` without the lines dropped, ``n_lines`` (before) and ``n_dropped``.

    A line whose key has at least ``min_length`` characters and is in at least ``min_documents`` documents stays only in
    the document with the largest id that has it. A null or empty text is one empty line. Rows that repeat an id count as
    documents of their own and keep or lose the same lines; a row without an id comes before all others.
    """
    texts = texts_of(documents).select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text", F.xxhash64("text").alias("hash"))
    keys = stored(texts.select("doc_id", "hash", F.transform(F.split("text", "\n"), lambda line: _key_hash(line, min_length)).alias("keys")).where(
        F.size(F.array_compact("keys")) > 0), "line_keys")
    shared = stored(keys.select("doc_id", F.explode(F.array_distinct(F.array_compact("keys"))).alias("key")).groupBy("key").agg(
        F.count("*").alias("n"), F.max("doc_id").alias("last_id")).where(F.col("n") >= min_documents), "shared_lines")
    hot = F.col("n") * HOT_KEYS > (shared.agg(F.sum("n")).first()[0] or 0)

    lines = keys.select("doc_id", "hash", F.posexplode("keys").alias("at", "key")).where("key IS NOT NULL")
    found = lines.join(F.broadcast(shared.where(hot)), "key").unionByName(
        lines.join(F.broadcast(shared.where(hot).select("key")), "key", "left_anti").join(shared.where(~hot), "key"))
    dropped = found.where("doc_id < last_id").groupBy("doc_id", "hash").agg(F.collect_set("at").alias("dropped"))

    split = texts.join(dropped, ["doc_id", "hash"], "left").select(
        F.expr(f"nullif(doc_id, {_NO_ID})").alias("doc_id"), "text", F.split("text", "\n").alias("lines"), "dropped")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")  # keeps the order
    return split.select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
            F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
