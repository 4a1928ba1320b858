"""Removes passages that occur in an earlier document, byte by byte, however many documents share them.

A byte goes if a string of 50 bytes that covers it also starts in a document with a smaller doc_id. Strings are matched
through suffix arrays of shards. All strings whose smallest hash of 20 bytes is the same belong to one shard, so equal
strings always meet. Neighbouring strings travel together, as a stretch of text. Of stretches that are equal as a whole,
as their hashes tell, only the first stands for all; where different stretches share a smallest hash, the suffix array of
the shard finds the strings that they have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import texts_of
from tillroll.llm.suffix_array import common_prefixes, suffix_array

STRING_BYTES, HASHED_BYTES = 50, 20
BLOCK_ROWS, SHARD_ROWS = 4096, 4096  # documents of the corpus per block and per shard
_STRETCH = 64  # string starts that travel together at most
_AT_ONCE = 1 << 18
_SORTED_BYTES = 1 << 20
_MARK = np.dtype([("smallest", "<u4"), ("content", "<u8"), ("row", "<u4")])  # a stretch, as a shard first sees it
_PLACE = np.dtype([("row", "<u4"), ("start", "<i4"), ("size", "u1"), ("smallest", "<u4"), ("id", "<i8")])
_NO_ID = np.iinfo(np.int64).max
_VALUES = np.random.default_rng(50).integers(0, 2**64, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` of
    the bytes that stay. Null texts are empty. Documents without an id come after all others; rows that repeat an id
    don't remove each other's text."""
    return repeats(documents).select(
        F.expr(f"nullif(doc_id, {_NO_ID})").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay, of every document."""
    rows = documents.count()
    blocks, shards = (max(1, -(-rows // n)) for n in (BLOCK_ROWS, SHARD_ROWS))
    ids = F.coalesce("doc_id", F.lit(_NO_ID)).cast("long")
    texts = texts_of(documents).select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"), ids.alias("doc_id"), "text")
    by_block = texts.groupBy("block")

    def marks_of(block: pd.DataFrame) -> pd.DataFrame:
        return _Block(block, shards).marks(int(block["block"].iloc[0]))

    def stretches_of(key: tuple, block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return _Block(block, shards).stretches(int(key[0]), dict(zip(found["shard"], zip(found["later"], found["open"]))))

    marks = by_block.applyInPandas(marks_of, "shard long, block long, ids binary, marks binary")
    found = marks.groupBy("shard").applyInPandas(_first_of_equal, "shard long, block long, later binary, open binary")
    stretches = by_block.cogroup(found.groupBy("block")).applyInPandas(stretches_of, "shard long, block long, text binary, places binary")
    runs = stretches.groupBy("shard").applyInPandas(_match, "block long, runs binary")
    return by_block.cogroup(runs.groupBy("block")).applyInPandas(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


class _Block:
    """The texts of a block, and its stretches: runs of strings in one document with the same smallest hash."""

    def __init__(self, rows: pd.DataFrame, shards: int):
        self.ids, self.texts = _in_order(rows)
        found = [np.empty((5, 0), dtype=np.uint64)]
        at = 0
        while at < len(self.texts):
            upto, size = at, 0
            while upto < len(self.texts) and (upto == at or size < _AT_ONCE):
                size, upto = size + len(self.texts[upto]), upto + 1
            found.append(_stretches(self.texts[at:upto], at))
            at = upto
        smallest, self.content, *places = np.concatenate(found, axis=1)
        self.places, self.smallest = np.array(places, dtype=np.int64), (smallest >> np.uint64(7)).astype(np.uint32)
        # The first of equal stretches stands for all; rows are in the order of ids.
        _, self.first, self.same = np.unique(self.content ^ smallest, return_index=True, return_inverse=True)
        self.shard = (smallest * np.uint64(_FACTOR) >> np.uint64(32)).astype(np.int64)[self.first] % shards

    def by_shard(self) -> Iterator[tuple[int, np.ndarray]]:
        """The numbers, in ``first``, of the stretches that go to each shard."""
        order = np.argsort(self.shard, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(self.shard[order])) + 1) if len(order) else []:
            yield int(self.shard[part[0]]), part

    def marks(self, block: int) -> pd.DataFrame:
        rows = []
        for shard, part in self.by_shard():
            i = self.first[part]
            marks = np.empty(len(i), dtype=_MARK)
            marks["smallest"], marks["content"] = self.smallest[i], self.content[i]
            used, marks["row"] = np.unique(self.places[0, i], return_inverse=True)
            rows.append((shard, block, self.ids[used].tobytes(), marks.tobytes()))
        return pd.DataFrame(rows, columns=["shard", "block", "ids", "marks"])

    def stretches(self, block: int, found: dict[int, tuple[bytes, bytes]]) -> pd.DataFrame:
        """What each shard has to match. Stretches that an earlier document has as a whole go past the shards, as the row
        of a shard below 0."""
        later, open_ = np.zeros(len(self.first), dtype=bool), np.zeros(len(self.first), dtype=bool)
        for shard, part in self.by_shard():
            later[part], open_[part] = (np.unpackbits(np.frombuffer(b, np.uint8), count=len(part)) for b in found[shard])
        ids = self.ids[self.places[0]]
        gone = later[self.same] | (ids > ids[self.first][self.same])
        rows = [(-1 - block, block, b"", self.places[:, gone].T.tobytes())] if gone.any() else []
        sent = np.flatnonzero(open_[self.same] & ~gone)
        shards = self.shard[self.same[sent]]
        order = np.argsort(shards, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1) if len(order) else []:
            i = sent[part]
            places = np.empty(len(i), dtype=_PLACE)
            row, start, end = self.places[:, i]
            places["row"], places["start"], places["size"], places["smallest"], places["id"] = row, start, end - start, self.smallest[i], ids[i]
            text = b"".join(self.texts[r][s:e] for r, s, e in zip(row.tolist(), start.tolist(), end.tolist()))
            rows.append((int(shards[part[0]]), block, text, places.tobytes()))
        return pd.DataFrame(rows, columns=["shard", "block", "text", "places"])


def _first_of_equal(shard: pd.DataFrame) -> pd.DataFrame:
    """For each stretch, whether an earlier document has it as a whole, and if not, whether a different one has the same
    smallest hash."""
    parts = [np.frombuffer(m, _MARK) for m in shard["marks"]]
    marks = np.concatenate(parts)
    ids = np.concatenate([np.frombuffer(i, np.int64)[p["row"]] for i, p in zip(shard["ids"], parts)])
    order = np.lexsort((marks["content"], marks["smallest"]))
    smallest, content, own = marks["smallest"][order], marks["content"][order], ids[order]
    new_class = np.append(True, smallest[1:] != smallest[:-1])
    new = new_class | np.append(True, content[1:] != content[:-1])
    first = np.minimum.reduceat(own, np.flatnonzero(new))[np.cumsum(new) - 1]
    several = (np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_class)) > 1)[np.cumsum(new_class) - 1]
    later, open_ = np.empty(len(order), dtype=bool), np.empty(len(order), dtype=bool)
    later[order], open_[order] = first < own, several & (first == own)
    bounds = np.cumsum([len(p) for p in parts])[:-1]
    return shard[["shard", "block"]].assign(**{k: [np.packbits(b).tobytes() for b in np.split(v, bounds)] for k, v in (("later", later), ("open", open_))})


def _in_order(rows: pd.DataFrame) -> tuple[np.ndarray, list[bytes]]:
    rows = rows.sort_values(["doc_id", "text"])
    return rows["doc_id"].to_numpy(dtype=np.int64), [t.encode() for t in rows["text"]]


def _stretches(texts: list[bytes], first_row: int) -> np.ndarray:
    """Columns of smallest hash, hash of the content, row, start and end (exclusive) of each stretch of the texts."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < STRING_BYTES:
        return np.empty((5, 0), dtype=np.uint64)
    by_size = {1: _VALUES[data]}
    for n in (1, 2, 4, 8):
        by_size[2 * n] = _joined(by_size[n], by_size[n], n)
    hashes = _joined(by_size[16], by_size[4], 16)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    window, smallest = 1, hashes
    while 2 * window <= STRING_BYTES - HASHED_BYTES + 1:
        smallest, window = np.minimum(smallest[:-window], smallest[window:]), 2 * window
    rest = STRING_BYTES - HASHED_BYTES + 1 - window
    smallest = np.minimum(smallest[:len(smallest) - rest], smallest[rest:])
    ends = np.cumsum(lengths)
    row = np.repeat(np.arange(len(texts)), lengths)[:len(smallest)]
    start = np.arange(len(smallest)) - (ends - lengths)[row]
    inside = start + STRING_BYTES <= lengths[row]
    new = np.append(True, (smallest[1:] != smallest[:-1]) | (row[1:] != row[:-1]))
    at = np.arange(len(new))
    new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % _STRETCH == 0
    begins = np.flatnonzero(new & inside)
    new |= ~inside
    breaks = np.append(np.flatnonzero(new), len(new))
    until = breaks[np.searchsorted(breaks, begins, side="right")]
    last = until - begins + start[begins] + STRING_BYTES - 1
    size = last - start[begins]
    sums = np.append(np.uint64(0), np.cumsum(_VALUES[data] * _powers(_FACTOR, len(data))))
    content = (sums[begins + size] - sums[begins]) * _powers(pow(_FACTOR, -1, 2**64), len(data))[begins]  # wherever it begins
    content ^= content >> np.uint64(31)
    return np.array([smallest[begins], content, row[begins] + first_row, start[begins], last], dtype=np.uint64)


def _powers(factor: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, factor, dtype=np.uint64))


def _joined(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The hashes of strings made of one of ``size`` bytes and the one after it."""
    n = len(right) - size
    return left[:n] * np.uint64(pow(_FACTOR, size, 2**64)) + right[size:size + n]


def _match(shard: pd.DataFrame) -> pd.DataFrame:
    """The runs, by block, of the bytes that an earlier document of the shard has too."""
    done = shard[shard["shard"] < 0]
    out, rest = [done[["block"]].assign(runs=done["places"])], shard[shard["shard"] >= 0]
    if len(rest):
        places = [np.frombuffer(p, _PLACE) for p in rest["places"]]
        block = np.repeat(rest["block"].to_numpy(), [len(p) for p in places])
        places, text = np.concatenate(places), b"".join(rest["text"])
        ends = np.cumsum(places["size"], dtype=np.int64)
        order = np.argsort(places["smallest"], kind="stable")  # strings of one hash are sorted together
        new = np.append(True, np.diff(places["smallest"][order].astype(np.int64)) != 0)
        part = np.maximum.accumulate(np.where(new, np.cumsum(places["size"][order], dtype=np.int64) // _SORTED_BYTES, 0))
        for own in np.split(order, np.flatnonzero(np.diff(part)) + 1):
            contents = [text[e - n:e] for e, n in zip(ends[own].tolist(), places["size"][own].tolist())]
            i, start, end = _common_runs(contents, places["id"][own])
            runs = np.column_stack([places["row"][own[i]], places["start"][own[i]] + start, places["start"][own[i]] + end]).astype(np.int64)
            out.append(pd.DataFrame([(b, runs[k].tobytes()) for b, k in pd.Series(i).groupby(block[own[i]]).indices.items()], columns=["block", "runs"]))
    return pd.concat(out, ignore_index=True)


def _common_runs(contents: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of a content, start and end of each run that it shares with one of a smaller id."""
    length = np.array([len(c) + 1 for c in contents])
    begins = np.cumsum(length) - length
    which = np.repeat(np.arange(len(length)), length)
    offset = np.arange(len(which)) - begins[which]
    values = np.frombuffer(b"\xff".join([*contents, b""]), np.uint8) + np.uint8(1)  # no text has the byte that becomes 0
    order = suffix_array(values)
    group = np.cumsum(common_prefixes(values, order)[order] < STRING_BYTES) - 1
    string = (offset + STRING_BYTES < length[which])[order]
    own = np.where(string, ids[which[order]], _NO_ID)
    first = np.minimum.reduceat(own, np.flatnonzero(np.diff(group, prepend=-1)))
    repeated = np.zeros(len(values) + 1, dtype=np.int8)
    repeated[order[string & (first[group] < own)]] = 1
    edges = np.diff(repeated, prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    i = which[starts]
    return i, starts - begins[i], ends - begins[i] + STRING_BYTES - 1


def _cut(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    ids, texts = _in_order(rows)
    runs = np.frombuffer(b"".join(found["runs"]), np.int64).reshape(-1, 3)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    out = []
    for i, text in enumerate(texts):
        kept, end, removed, spans = [], 0, 0, 0
        for _, a, b in runs[bounds[i]:bounds[i + 1]].tolist():
            if a > end or not spans:
                kept.append(text[end:a])
                spans, removed, end = spans + 1, removed + b - a, b
            elif b > end:
                removed, end = removed + b - end, b
        out.append((ids[i], len(text), removed, spans, b"".join([*kept, text[end:]])))
    return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
