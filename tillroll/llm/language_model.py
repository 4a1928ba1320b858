"""Scores texts with a smoothed model of one to three words that all training documents contribute to.

The model is a weighted automaton. Its states are the last words read: two of them, one, or none in the root. A state has an
arc for each word that followed it in training. A failure arc leads to the state without the oldest word, at the cost of
``p / (n + p)`` for a state seen ``n`` times, with ``p`` pseudo-counts for what the shorter state expects. So the chances of
all that can follow a state add up to one. The state after each word is known from the words themselves, so a text's whole
traversal is done with arrays, from the root's arcs to those of the longest states.

Documents are packed into blocks of numbered words. A block sends each sequence of words once, as a number, to the shard that
adds up its counts, and gets back the counts of its own sequences only, so that no task holds the whole model. The number of
shards grows with the corpus, and so does what tells two sequences apart.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import held_out, stored, texts_of

BLOCK_BYTES = 1 << 22  # of text
ROWS_AT_ONCE = 256  # texts that are Python objects at a time
SHARD_TOKENS = 1 << 21
PSEUDO_COUNTS = {2: 300.0, 3: 10.0}  # by the words of a sequence; of those tried, good on documents held out
KEY_BITS = 40  # of a sequence of several words within its shard; single words have all 64, less those of the shard
END = b" "  # which no word is
_NO_ID = np.iinfo(np.int64).max
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], dtype=np.uint64)


def score_documents(documents: DataFrame, pseudo_counts: dict[int, float] = PSEUDO_COUNTS) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (add-one
    smoothed words) and ``score`` (the automaton's log10 probability of the text). A null text is empty: its end alone.
    Documents held out, a seventh of all, and those without an id are scored but not learned from."""
    texts = texts_of(documents).select(F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                                       held_out(7, 2).alias("held_out"))
    blocks = stored(texts.mapInArrow(_packed, "ids binary, held_out binary, tokens binary, size long, words binary, n_tokens long, learned long").withColumn(
        "block", F.monotonically_increasing_id()), "texts")
    tokens, learned = blocks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("learned"), F.lit(0))).first()
    shard_bits = max(0, tokens // SHARD_TOKENS).bit_length()

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield _Block(row).counts(shard_bits)

    def score(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        return _Block(next(rows.itertuples())).scores(shard_bits, totals, learned, types, pseudo_counts)

    counts = blocks.mapInPandas(sequences, "words int, shard long, block long, keys binary, n binary")
    totals = stored(counts.groupBy("words", "shard").applyInPandas(_totals, "words int, shard long, block long, totals binary, types long"), "sequences")
    types = totals.where("words = 1").agg(F.coalesce(F.sum("types"), F.lit(0))).first()[0]
    scored = blocks.groupBy("block").cogroup(totals.drop("types").groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumn("doc_id", F.expr(f"nullif(doc_id, {_NO_ID})"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of many texts as numbers, with a hash of each word; every text ends in word 0."""
    def block() -> pd.DataFrame:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
        sizes = np.array([len(t) for t in tokens])
        learned = int(sizes[~np.array(out, bool)].sum())
        packed = _to_bytes(np.concatenate(tokens))
        row = np.array(ids, np.int64).tobytes(), np.array(out, bool).tobytes(), pa.compress(packed, "zstd", asbytes=True), len(packed), hashes.tobytes(), int(sizes.sum()), learned
        return pa.RecordBatch.from_pylist([dict(zip(["ids", "held_out", "tokens", "size", "words", "n_tokens", "learned"], row))])

    def start() -> tuple:
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        numbers[END]
        return [], [], [], 0, numbers

    ids, out, tokens, size, numbers = start()
    for rows in (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE)):
        for text, doc_id, held in zip(*(rows.column(c).to_pylist() for c in ("text", "doc_id", "held_out"))):
            ids.append(doc_id)
            out.append(held)
            tokens.append(np.fromiter(map(numbers.__getitem__, chain(text.lower().split(), (END,))), np.uint32))
            size += len(text)
            if size >= BLOCK_BYTES:
                yield block()
                ids, out, tokens, size, numbers = start()
    if ids:
        yield block()


class _Block:
    def __init__(self, row):
        self.block, self.ids, self.held_out = row.block, np.frombuffer(row.ids, np.int64), np.frombuffer(row.held_out, bool)
        tokens = pa.decompress(row.tokens, row.size, "zstd", asbytes=True)
        self.tokens, self.words = _from_bytes(tokens, np.uint32), np.frombuffer(row.words, np.uint64)
        ends = np.flatnonzero(self.tokens == 0)
        self.starts = np.append(0, ends[:-1] + 1)
        self.lengths = ends + 1 - self.starts
        self.learned = np.repeat(~self.held_out, self.lengths)
        # How many words of its own text stand before each word.
        self.before = np.arange(len(self.tokens), dtype=np.uint32) - np.repeat(self.starts, self.lengths).astype(np.uint32)

    def sequences(self, words: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where sequences of so many words end, their distinct numbers in order, and the place of each in these."""
        at = np.flatnonzero(self.before >= words - 1)
        if words == 1:
            order = np.argsort(self.words)
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            return at, self.words[order], rank[self.tokens]
        numbers = self.words[self.tokens[at]]
        for back in range(1, words):
            numbers = _mixed(numbers * _ODD[0] + self.words[self.tokens[at - back]])
        numbers >>= np.uint64(64 - min(64, KEY_BITS + shard_bits))
        return at, *np.unique(numbers, return_inverse=True)

    def counts(self, shard_bits: int) -> pd.DataFrame:
        rows = []
        for words in (1, 2, 3):
            at, numbers, place = self.sequences(words, shard_bits)
            n = np.bincount(place[self.learned[at]], minlength=len(numbers)).astype(np.uint32)
            bits = np.uint64(_key_bits(words, shard_bits))
            shard = numbers >> bits if shard_bits else np.zeros(len(numbers), np.uint64)
            bounds = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(numbers)] if len(numbers) else [0]
            rows += [(words, int(shard[a]), self.block, _to_bytes(np.diff(numbers[a:b], prepend=shard[a] << bits)), _to_bytes(n[a:b]))
                     for a, b in zip(bounds, bounds[1:])]
        return pd.DataFrame(rows, columns=["words", "shard", "block", "keys", "n"])

    def scores(self, shard_bits: int, totals: pd.DataFrame, tokens: int, types: int, pseudo_counts: dict[int, float]) -> pd.DataFrame:
        found = {words: np.concatenate([_from_bytes(t, np.int64) for t in rows.sort_values("shard")["totals"]]) for words, rows in totals.groupby("words")}
        at, _, place = self.sequences(1, shard_bits)
        seen = found[1][place]  # how often the sequence that ends at each word was seen
        known = seen > 0
        chance = (seen + 1) / (tokens + types + 1)
        base = np.log10(chance)
        for words, pseudo in pseudo_counts.items():
            at, _, place = self.sequences(words, shard_bits)
            state = seen[at - 1]
            longer = found[words][place] if len(at) else state
            failure = pseudo / (state + pseudo)
            chance[at] = longer / (state + pseudo) + failure * chance[at]
            seen = np.zeros(len(seen), np.int64)
            seen[at] = longer
        n_known, base, score = (np.add.reduceat(v, self.starts) for v in (known.astype(np.int64), base, np.log10(chance)))
        return pd.DataFrame({"doc_id": self.ids, "held_out": self.held_out, "n_tokens": self.lengths, "n_known": n_known,
                             "train_tokens": tokens, "base_score": base, "score": score})


def _key_bits(words: int, shard_bits: int) -> int:
    return 64 - shard_bits if words == 1 else min(64 - shard_bits, KEY_BITS)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers ^= numbers >> np.uint64(32)
    numbers *= _ODD[1]
    numbers ^= numbers >> np.uint64(29)
    return numbers


def _totals(shard: pd.DataFrame) -> pd.DataFrame:
    """For each block, the counts of its sequences in all blocks; the first row has the number of those that were learned."""
    keys = [np.cumsum(_from_bytes(k, np.uint64)) for k in shard["keys"]]
    bounds = np.cumsum([len(k) for k in keys])[:-1]
    keys, n = np.concatenate(keys), np.concatenate([_from_bytes(c, np.uint32) for c in shard["n"]])
    order = np.argsort(keys)
    new = np.append(True, np.diff(keys[order]) > 0)
    sums = np.add.reduceat(n[order], np.flatnonzero(new), dtype=np.int64)
    totals = np.empty(len(keys), np.int64)
    totals[order] = sums[np.cumsum(new) - 1]
    types = np.zeros(len(shard), np.int64)
    types[0] = (sums > 0).sum()
    return shard[["words", "shard", "block"]].assign(totals=[_to_bytes(t) for t in np.split(totals, bounds)], types=types)


def _to_bytes(values: np.ndarray) -> bytes:
    """The number of bytes that the largest value needs, then the lowest bytes of all values, the next ones and so on."""
    used = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([used]) + values.view(np.uint8).reshape(-1, values.itemsize).T[:used].tobytes()


def _from_bytes(data: bytes, kind: type) -> np.ndarray:
    stored_bytes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((stored_bytes.shape[1], np.dtype(kind).itemsize), np.uint8)
    values[:, :data[0]] = stored_bytes.T
    return values.view(kind).ravel()
