"""Identifies the language of texts by the character n-grams that occur in them.

Two texts are as similar as the share of n-grams, of one to four letters, that both contain. The similarities to a few
landmark texts stand for a text (Nyström's approximation), and a ridge regression per language tells it from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillroll.llm.corpus import held_out, texts_of

MAX_ROWS_PER_LANGUAGE, MAX_TRAINING_ROWS = 500, 2_000
LANDMARKS, RIDGE = 200, 1.0
SLOTS = 1 << 15  # n-grams are told apart by a hash of 15 bits
_LETTERS_ONLY = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def contained_ngrams(text: str) -> np.ndarray:
    """Which n-gram slots the letters of a text fill."""
    found = np.zeros(SLOTS, dtype=bool)
    letters = b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split())
    byte = np.frombuffer(b" " + letters + b" ", dtype=np.uint8).astype(np.uint32)
    gram = np.zeros(len(byte) + 1, dtype=np.uint32)
    for n in range(4):
        gram = (gram[:-1] << 8) + byte[n:]
        found[(gram + np.uint32(n)) * np.uint32(2654435761) >> np.uint32(17)] = True
    return found


def identify_language(documents: DataFrame, per_language: int = MAX_ROWS_PER_LANGUAGE, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` from 0 to 1.

    Learns from at most ``per_language`` documents of each language and ``max_rows`` in all, taken by a hash of their
    id; a quarter of all documents is never learned from. Texts without a letter, and all texts if there is nothing to
    learn from, are ``und`` with score 0.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    known = texts_of(documents, "lang").where(F.col("lang").isNotNull() & ~held_out(4, 2))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ids = known.select("doc_id", "lang", place.alias("place")).where(F.col("place") <= per_language).orderBy("place", *order).limit(max_rows)
    rows = known.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("lang", _packed("text").alias("ngrams")).toPandas()
    languages = np.array(sorted(set(rows["lang"])), dtype=object)
    if not len(languages):
        return texts_of(documents).select("doc_id", held_out(4, 2).alias("held_out"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    grams = np.unpackbits(np.array([np.frombuffer(g, np.uint8) for g in rows["ngrams"]]), axis=1)
    weights = fit(grams, np.searchsorted(languages, rows["lang"].to_numpy(dtype=object)), len(languages))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            blocks = [_similarities(texts.iloc[at:at + 256], weights) for at in range(0, len(texts), 256)]
            outputs = np.concatenate([np.empty((0, len(languages))), *blocks])
            best = outputs.argmax(axis=1)
            score = np.clip((outputs[np.arange(len(best)), best] + 1) / 2, 0, 1)
            lettered = np.array([any(map(str.isalpha, t)) for t in texts], dtype=bool)
            yield pd.DataFrame({"lang_pred": np.where(lettered, languages[best], "und"), "score": np.where(lettered, score, 0.0)})

    return texts_of(documents).select("doc_id", held_out(4, 2).alias("held_out"), predict("text").alias("p")).select("doc_id", "held_out", "p.*")


def fit(grams: np.ndarray, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """A column of n-gram weights per class: its regression over landmark similarities, multiplied by the landmarks.

    The similarity of texts x and y is |x and y| / sqrt(|x| |y|); rows of ``grams`` are 0 or 1.
    """
    scaled = grams.astype(np.float32)
    scaled /= np.sqrt(np.maximum(scaled.sum(axis=1, keepdims=True), 1))
    turn = np.argsort([(classes[:i] == c).sum() for i, c in enumerate(classes)], kind="stable")  # languages take turns
    landmarks = scaled[turn[:LANDMARKS]]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    usable = values > 1e-6 * values[-1]
    basis = vectors[:, usable] / np.sqrt(values[usable])
    mapped = scaled @ landmarks.T @ basis
    targets = np.where(classes[:, None] == np.arange(n_classes), 1.0, -1.0)
    solved = np.linalg.solve(mapped.T @ mapped + RIDGE * np.eye(mapped.shape[1]), mapped.T @ targets)
    return (landmarks.T @ (basis @ solved)).astype(np.float32)


def _similarities(texts: pd.Series, weights: np.ndarray) -> np.ndarray:
    grams = np.array([contained_ngrams(t) for t in texts], dtype=np.float32)
    return grams @ weights / np.sqrt(grams.sum(axis=1, keepdims=True))


@F.pandas_udf(BinaryType())
def _packed(texts: pd.Series) -> pd.Series:
    return pd.Series([np.packbits(contained_ngrams(t)).tobytes() for t in texts])
