"""Packs tokenised documents into sequences of a fixed length, as few as possible.

Documents are cut only where they exceed a sequence. Parts of the corpus are packed best-fit decreasing, each beside a
lower bound on its sequences from dual-feasible functions. A part that meets its bound is certified; the others hand
the documents of their unfilled sequences over to new parts and are packed again, as long as that saves sequences.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.corpus import stored, texts_of

SEQUENCE_TOKENS = 2048
PART_PIECES = 16_384
MAX_EXCHANGES = 3
KNOWN_WORDS = 1_000_000  # how many words a task keeps with their ids
END_ID = 0
_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokens:
    """Token ids as little-endian 32-bit numbers, for a tokenizer that never joins text across white space, and whose
    tokens end in ``</w>`` where a run of letters ends. Words are encoded once and then looked up."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        ends = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]
        self.ends_word = np.isin(np.arange(self.tokenizer.get_vocab_size()), ends)

    def ids(self, text: str) -> bytes:
        words = text.encode().split()
        new = {w for w in words if w not in self.known}
        if new:
            # Marks after a run of letters are tokens of their own.
            stems = {w: s for w in new if (s := w.rstrip(_MARKS)) != w and s.decode().isalpha()}
            self._learn([w for w in new.difference(stems).union(stems.values()) if w not in self.known])
            for w, stem in stems.items():
                self.known[w] = self.known[stem] + self._encode(w[len(stem):])
        ids = b"".join(map(self.known.__getitem__, words))
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        return ids

    def _encode(self, word: bytes) -> bytes:
        if word not in self.known:
            ids = self._encoded(word)
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
        return self.known[word]

    def _encoded(self, text: bytes) -> list[int]:
        return self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids

    def _learn(self, words: list[bytes]) -> None:
        """Encodes runs of letters together, as far as their ends can be told, and all other words one by one."""
        plain = [w for w in words if w.decode().isalpha()]
        ids = np.array(self._encoded(b" ".join(plain)), dtype="<u4")
        ends = self.ends_word[ids].nonzero()[0] + 1
        if len(ends) == len(plain):
            self.known.update((w, ids[s:e].tobytes()) for w, s, e in zip(plain, [0, *ends[:-1]], ends))
        for word in words:
            self._encode(word)


_tokens: dict[str, WordTokens] = {}  # by path; stays with a worker process from task to task


def tokenised_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of the pieces of every document and its end id."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _tokens.get(tokenizer_path) or _tokens.setdefault(tokenizer_path, WordTokens(tokenizer_path))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = tokens.ids(text) + struct.pack("<I", END_ID)
                rows += [(doc_id, at // capacity, at, min(capacity, len(ids) // 4 - at), zlib.crc32(ids[4 * at:4 * (at + capacity)]))
                         for at in range(0, len(ids) // 4, capacity)]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": batch["doc_id"].dtype})

    return texts_of(documents).mapInPandas(cut, _PIECES)


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Per piece of a document: ``doc_id``, ``piece``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` in that sequence. A null or empty text is its end id alone."""
    return pack_pieces(stored(tokenised_pieces(documents, tokenizer_path, capacity), "pieces"), capacity)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, part_pieces: int = PART_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have at least a ``length`` of at most ``capacity``."""
    columns = pieces.columns
    packed = _pack(pieces, 0, capacity, part_pieces)
    done = None
    for exchange in range(1, MAX_EXCHANGES + 1):
        open_ = packed.where("open")
        again = _pack(open_.select(columns), exchange, capacity, part_pieces)
        if _sequences(again) >= _sequences(open_):
            break
        closed = packed.where("not open")
        done = closed if done is None else done.union(closed)
        packed = again
    packed = packed if done is None else done.union(packed)
    return packed.select(*columns, "sequence_id", "offset")


def _sequences(packed: DataFrame) -> int:
    return packed.where("offset = 0").count()


def _pack(pieces: DataFrame, exchange: int, capacity: int, part_pieces: int) -> DataFrame:
    parts = max(1, -(-pieces.count() // part_pieces))
    part = F.pmod(F.xxhash64(F.lit(exchange), *pieces.columns), F.lit(parts))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        number = int(rows.pop("part").iloc[0])
        rows = rows.sort_values(["length", *(c for c in rows.columns if c != "length")], ascending=False, ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        filled = np.bincount(bins, lengths)
        # Every part offers its least filled sequence, so that what is left over can come together.
        open_ = (filled < capacity) & ((len(filled) > lower_bound(lengths, capacity)) | (filled == filled.min()))
        return rows.assign(sequence_id=(exchange << 58) + (number << 28) + bins, offset=offsets, open=open_[bins])

    packed = pieces.withColumn("part", part).groupBy("part").applyInPandas(pack, f"{fields}, sequence_id long, offset long, open boolean")
    return stored(packed, "packed")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and offset of each length, given in decreasing order: each goes where it leaves the least room."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins, offsets, opened = 0, [], [], 0  # bit r of rooms: some bin has room for r more
    for length in lengths.tolist():
        fitting = rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                rooms ^= 1 << left
        else:
            left, chosen, opened = capacity, opened, opened + 1
        bins.append(chosen)
        offsets.append(capacity - left)
        room[left - length].append(chosen)
        if left > length:
            rooms |= 1 << left - length
    return np.array(bins, dtype=np.int64), np.array(offsets, dtype=np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """No packing has fewer bins: the best of several dual-feasible functions.

    One family counts lengths over ``capacity - e`` as whole bins and ignores those under ``e``; the other rounds
    lengths down to multiples of 1/k of a bin, after scaling by (k + 1)/k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    tokens, number = np.cumsum(counts * size), np.cumsum(counts)
    e = np.arange(1, capacity // 2 + 1)
    sums = (number[-1] - number[capacity - e]) * capacity + tokens[capacity - e] - tokens[e - 1]
    best = max(int(-(-tokens[-1] // capacity)), int(-(-sums.max() // capacity)) if len(sums) else 0)
    for k in range(1, 33):
        scaled = (k + 1) * size
        whole = scaled % capacity == 0
        parts = np.where(whole, size * k, scaled // capacity * capacity)  # in units of 1 / (k * capacity)
        best = max(best, int(-(-(counts * parts).sum() // (k * capacity))))
    return best
