"""Finds benchmark items in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units are replaced by typed placeholders. Windows of five words are matched
by hash. A match counts if its names and units are those of the item, or the ones that mostly replace them in the passage.
Numbers may differ freely, as equal ones can have different roles. Only matches within one passage add up.

An item that has no window with enough plain words is compared as it stands: by windows without placeholders, or, if it has
fewer than five words, with the sentences of the documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from tillroll.llm.corpus import texts_of

WINDOW_WORDS = 5
MIN_WORDS = 3  # of a window that must be words, not placeholders; also the fewest words of an item
MIN_SHARE = 0.8
FILTER_BITS = 24
_EDGES = "\"'`.,;:!?()[]{}<>*_#|&%$“”‘’«»¿¡"
_NUMBER = re.compile(r"[+-]?\d[\d.,/:]*")
_UNITS = frozenset(
    "mm cm m km in ft yd mi inches feet yards miles meters metres kilometers kilometres mg g kg lb lbs oz grams kilograms pounds "
    "ounces ml l liters litres gallons s sec seconds min minutes h hours days weeks months years percent degrees "
    "dollars cents euros mph kmh".split())
# A template word is a 64-bit number whose lowest bits say what it may stand for.
_WORD, _NUM, _CAPITAL, _UNIT, _ENDS = 0, 1, 2, 3, 4
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15 ** k % 2**64 for k in range(1, WINDOW_WORDS + 1)], dtype=np.uint64)


class _Codes(dict):
    """The code of each word, made when it is first seen."""

    def __missing__(self, word: str) -> int:
        bare = word.strip(_EDGES)
        kind = _NUM if _NUMBER.fullmatch(bare) else _UNIT if bare.lower() in _UNITS else _CAPITAL if bare[:1].isupper() else _WORD
        code = xxhash.xxh64_intdigest(bare.lower()) & ~7 | kind | (_ENDS if word.rstrip("\"')”’»")[-1:] in tuple(".!?:") else 0)
        if len(self) > 500_000:
            self.clear()
        self[word] = code
        return code


_codes = _Codes()


class Template:
    """The words of a text, which of them are placeholders (``slot``), and the hash of each window.

    A capital letter makes a name, at the start of a sentence only if ``names_at_start``; a unit counts as one after a
    number. ``usable`` tells which windows have enough plain words.
    """

    def __init__(self, text: str, names_at_start: bool = False):
        self.words = text.split()
        codes = np.fromiter(map(_codes.__getitem__, self.words), dtype=np.uint64, count=len(self.words))
        kind, self.ends = codes & np.uint64(3), codes & np.uint64(_ENDS) > 0
        self.slot = kind == _NUM
        if names_at_start:
            self.slot |= kind == _CAPITAL
        self.slot[1:] |= (kind[1:] == _CAPITAL) & ~self.ends[:-1] | (kind[1:] == _UNIT) & (kind[:-1] == _NUM)
        self.plain = codes | np.uint64(7)
        codes = np.where(self.slot, kind, self.plain)
        n = max(0, len(self.words) - WINDOW_WORDS + 1)
        hashes, slots = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.int8)
        for k in range(WINDOW_WORDS if n else 0):
            hashes += codes[k:k + n] * _MULTIPLIERS[k]
            slots += self.slot[k:k + n]
        self.hashes, self.usable = hashes ^ hashes >> np.uint64(32), slots <= WINDOW_WORDS - MIN_WORDS

    def as_written(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the windows with too few plain words and the sentences shorter than a window begin, and their hashes
        without placeholders."""
        last = np.append(self.ends[:-1], True).nonzero()[0] if self.words else np.empty(0, dtype=np.int64)
        first = np.append(0, last[:-1] + 1)[:len(last)]
        found = [(np.flatnonzero(~self.usable), WINDOW_WORDS)]
        found += [(first[last - first + 1 == n], n) for n in range(MIN_WORDS, WINDOW_WORDS)]
        hashes = [sum((self.plain[at + k] * _MULTIPLIERS[k] for k in range(n)), np.full(len(at), n, dtype=np.uint64)) for at, n in found]
        hashes = np.concatenate(hashes)
        return np.concatenate([at for at, _ in found]), hashes ^ hashes >> np.uint64(32)


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` for each document with a passage that holds at least ``min_share`` of an
    item's windows.

    Items of one or two words can't be told from other text and never match. Null texts match nothing. Rows that repeat
    an item or a document id count as one.
    """
    items = benchmark.select(F.col("item_id").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    items = items.mapInPandas(_windows_in(None), _WINDOWS).select(
        "window", F.col("doc_id").alias("item_id"), F.col("at").alias("item_at"), F.col("slots").alias("item_slots")).distinct()
    hits = texts_of(documents).mapInPandas(_windows_in(_bitmap(items)), _WINDOWS)
    matches = hits.join(items, "window").groupBy("doc_id", "item_id").agg(
        F.collect_set(F.struct("at", "item_at", "item_slots", "slots")).alias("matches"))
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("windows"))
    possible = matches.join(sizes, "item_id").where(F.size("matches") >= min_share * F.col("windows"))
    return possible.select("doc_id", "item_id", (_in_one_passage("matches", "windows") / F.col("windows")).alias("share")).where(F.col("share") >= min_share)


@pandas_udf(LongType())
def _in_one_passage(matches: pd.Series, windows: pd.Series) -> pd.Series:
    return pd.Series([windows_in_passage(m, n) for m, n in zip(matches, windows)], dtype="int64")


def windows_in_passage(matches: list[dict], windows: int) -> int:
    """How many of an item's windows the best passage of a document holds.

    Words put in or left out move the rest of a passage against the item, by a quarter of the item's length at most.
    """
    by_shift: dict[int, list[dict]] = {}
    for match in matches:
        by_shift.setdefault(match["at"] - match["item_at"], []).append(match)
    placed = [(shift, at) for shift in sorted(by_shift) for at in _consistent(by_shift[shift])]
    reach, best, begin = max(WINDOW_WORDS, windows // 4), 0, 0
    inside: Counter[int] = Counter()
    for shift, at in placed:
        inside[at] += 1
        while placed[begin][0] < shift - reach:
            inside[placed[begin][1]] -= 1
            if not inside[placed[begin][1]]:
                del inside[placed[begin][1]]
            begin += 1
        best = max(best, len(inside))
    return best


def _consistent(windows: list[dict]) -> list[int]:
    """Where the windows begin that don't contradict the most frequent replacement of a name or unit."""
    pairs = [list(zip(w["item_slots"], w["slots"])) for w in windows]
    changed = [[(a, b) for a, b in p if a != b and not _NUMBER.fullmatch(a)] for p in pairs]
    if not any(changed):
        return [w["item_at"] for w in windows]
    counts = Counter(pair for p in pairs for pair in p)
    for a, b in counts:
        if a == b:  # a value at the edge is in fewer windows; one that is kept as often as replaced counts as kept
            counts[a, b] += WINDOW_WORDS - 1
    most: dict[str, int] = {}
    for (value, _), n in counts.items():
        most[value] = max(n, most.get(value, 0))
    usual = {value: min(b for (a, b), n in counts.items() if a == value and n == most[value]) for value in {a for p in changed for a, _ in p}}
    return [w["item_at"] for w, p in zip(windows, changed) if all(usual[a] == b for a, b in p)]


def drop_leaking_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return documents.join(find_leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


_WINDOWS = "doc_id long, at int, window long, slots array<string>"


def _bitmap(items: DataFrame) -> np.ndarray:
    """A bit for each value of the first bits of a window's hash: 2 MB for any benchmark. It spares the join most
    windows of the documents; the join decides."""
    bits = items.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("bit"))
    rows = bits.groupBy(F.expr("bit div 8").alias("byte")).agg(F.expr("bit_or(shiftleft(1, int(bit % 8)))").alias("bits")).toPandas()
    bitmap = np.zeros(1 << FILTER_BITS - 3, dtype=np.uint8)
    bitmap[rows["byte"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.uint8)
    return bitmap


def _windows_in(bitmap: np.ndarray | None):
    """Each window, and once more with the capitalised words at sentence starts as names if it has any. Without a bitmap,
    of the items: what is compared as written only counts for texts that have no other window."""
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                plain, named = Template(text), Template(text, names_at_start=True)
                found = [(plain, plain.usable.nonzero()[0], plain.hashes[plain.usable])]
                again = named.usable & (named.hashes != plain.hashes)
                found.append((named, again.nonzero()[0], named.hashes[again]))
                if bitmap is not None or not plain.usable.any() and not again.any():
                    found.append((plain, *plain.as_written()))
                for template, places, hashes in found:
                    if bitmap is not None:
                        bit = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                        known = bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0
                        places, hashes = places[known], hashes[known]
                    for at, window in zip(places.tolist(), hashes.view(np.int64).tolist()):
                        end = min(at + WINDOW_WORDS, len(template.words))
                        rows.append((doc_id, at, window, [template.words[k].strip(_EDGES).lower() for k in range(at, end) if template.slot[k]]))
            yield pd.DataFrame(rows, columns=["doc_id", "at", "window", "slots"]).astype({"doc_id": batch["doc_id"].dtype})

    return windows
