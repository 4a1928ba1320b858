"""Scores the quality of documents by the make-up of their texts, as learned from labelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tillroll.llm import additive_model
from tillroll.llm.corpus import held_out, texts_of

KEEP_FROM = 0.3
MAX_TRAINING_ROWS = 20_000

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "space": b" \t\r", "line": b"\n", "stop": b".,;:?'\"()-", "exclaim": b"!", "bar": b"|", "sign": b"#$%&*+/<=>@[\\]^_`{}~",
}
_MEMBERS = np.array([[chr(b).encode("latin-1") in (bytes([c]) for c in members) for b in range(256)] for members in _CLASSES.values()], dtype=np.float64)


def text_features(text: str) -> list[float]:
    """Length, mean word length, shares of character classes, and how much words and lines repeat; all 0 if empty."""
    raw = text.encode("utf-8", "replace")
    shares = _MEMBERS @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(1, len(raw))
    words, lines = raw.split(), raw.split(b"\n")
    n = max(1, len(words))
    repeats = sum(map(eq, words, words[1:])) / n
    upper = shares[0] / max(1e-9, shares[0] + shares[1])
    return [*shares, upper, np.log1p(len(raw)), len(raw) / n, len(set(words)) / n**0.8, repeats, 1 - len(set(lines)) / len(lines)]


def score_quality(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` (the chance of good quality) and ``predicted``.

    The model learns from at most ``max_rows`` labelled documents, taken evenly by a hash of their id; a fifth of all
    documents is never learned from. Labels without a value are left out. Null and empty texts are scored like others.
    """
    chosen = (labels.select("doc_id", "quality").where("quality in (0, 1)").where(~held_out(5, 0))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = texts_of(documents).join(F.broadcast(chosen), "doc_id")  # max_rows ids at most
    rows = texts.select("quality", _features("text").alias("features")).toPandas()
    features = np.array(rows["features"].tolist()).reshape(len(rows), -1 if len(rows) else len(text_features("")))
    model = additive_model.fit(features, rows["quality"].to_numpy(dtype=float))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([text_features(t) for t in texts]).reshape(len(texts), -1)))

    return texts_of(documents).select("doc_id", held_out(5, 0).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def drop_poor_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, with all their columns."""
    poor = score_quality(documents, labels).where("predicted = 0").select("doc_id")
    return documents.join(poor, "doc_id", "left_anti")


@F.pandas_udf(ArrayType(DoubleType()))
def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(t) for t in texts])
