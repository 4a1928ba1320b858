"""Suffix arrays by induced sorting, with whole buckets moved at a time, and the common prefixes of neighbours.

A suffix is of type S if it is smaller than the next one, else of type L. The S suffixes that follow an L suffix, the
leftmost ones, are sorted first, by the names of the stretches between them; all others follow from them in two linear
passes over the buckets of first characters.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (uint8) in order. The last value must be 0 and the one before it not; other zeros separate parts
    and are ordered by what follows them, up to the end."""
    smaller = _smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        stretches = _induce(text, smaller, leftmost)
        named = stretches[np.isin(stretches, leftmost, kind="table")]
        names = np.zeros(len(text), dtype=np.int64)
        names[named] = np.cumsum(_differ(text, leftmost, named))
        leftmost = leftmost[_sorted_by_names(names[leftmost])]
    return _induce(text, smaller, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position of the text, how many values its suffix shares with the one before it in ``order``.

    Permuted to the order of the text, the length falls by one from each position to the next, unless the values before
    the two suffixes differ. Only those positions are compared.
    """
    previous = np.empty(len(text), dtype=np.int64)
    previous[order[1:]], previous[order[0]] = order[:-1], len(text) - 1
    at = np.arange(len(text))
    compared = (at == 0) | (previous == 0) | (text[at - 1] != text[previous - 1])
    starts = np.flatnonzero(compared)
    length, active = np.zeros(len(text), dtype=np.int64), starts
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    words = np.ndarray((len(text) + 1,), "<u8", padded, strides=(1,))
    while len(active):
        a, b = active + length[active], previous[active] + length[active]
        inside = np.maximum(a, b) < len(text)
        a, b, active = a[inside], b[inside], active[inside]
        unequal = words[a] ^ words[b]
        length[active] += np.where(unequal == 0, 8, (np.bitwise_count((unequal & (~unequal + np.uint64(1))) - np.uint64(1)) >> 3))
        active = active[unequal == 0]
    length = np.minimum(length, len(text) - np.maximum(at, previous))  # the last words compared may reach past the end
    last = np.maximum.accumulate(np.where(compared, at, 0))
    shared = length[last] - (at - last)
    shared[order[0]] = 0
    return shared


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    step = np.append(np.sign(np.diff(text.astype(np.int16))), 1)
    following = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(following[::-1])[::-1]] > 0


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes, given the leftmost S suffixes in order. In any other order, it sorts the stretches they start."""
    order = np.full(len(text), -1, dtype=np.int64)
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    heads, larger = ends - sizes, np.bincount(text[~smaller], minlength=256)
    of_bucket = text[leftmost]
    firsts = np.split(leftmost[np.argsort(of_bucket, kind="stable")], np.cumsum(np.bincount(of_bucket, minlength=256))[:-1])
    filled = heads.copy()
    for c in np.flatnonzero(sizes):
        at = heads[c]
        while at < filled[c]:
            batch, at = order[at:filled[c]], filled[c]
            _place(text, batch, ~smaller, order, filled, 1)
        _place(text, firsts[c], ~smaller, order, filled, 1)
    filled = ends.copy()
    for c in np.flatnonzero(sizes)[::-1]:
        at = ends[c]
        while at > filled[c]:
            batch, at = order[filled[c]:at][::-1], filled[c]
            _place(text, batch, smaller, order, filled, -1)
        _place(text, order[heads[c]:heads[c] + larger[c]][::-1], smaller, order, filled, -1)
        if c == text[-1]:  # the last suffix has none after it to come from
            rest = np.flatnonzero(order[heads[c]:ends[c]] < 0)
            order[heads[c] + rest] = len(text) - 1
    return order


def _place(text, batch, wanted, order, filled, step) -> None:
    """Puts the suffixes before those of ``batch``, if of the wanted type, at the next free places of their buckets."""
    before = batch[batch > 0] - 1
    before = before[wanted[before]]
    if not len(before):
        return
    first = text[before]
    by = np.argsort(first, kind="stable")
    counts = np.bincount(first, minlength=256)
    rank = np.arange(len(by)) - np.repeat(np.cumsum(counts) - counts, counts)
    bucket = first[by]
    order[filled[bucket] + rank if step > 0 else filled[bucket] - 1 - rank] = before[by]
    filled += step * counts


def _differ(text: np.ndarray, leftmost: np.ndarray, named: np.ndarray) -> np.ndarray:
    """Whether each stretch, up to the start of the next, differs from the one before it in ``named``."""
    until = np.full(len(text), len(text), dtype=np.int64)
    until[leftmost[:-1]] = leftmost[1:] + 1
    length = until[named] - named
    differ = np.append(True, length[1:] != length[:-1])
    same = np.flatnonzero(~differ)
    offset = 0
    while len(same):
        unequal = text[named[same] + offset] != text[named[same - 1] + offset]
        differ[same[unequal]] = True
        offset += 1
        same = same[~unequal & (length[same] > offset)]
    return differ


def _sorted_by_names(names: np.ndarray, reach: int = 1) -> np.ndarray:
    """The order of the suffixes of ``names``, which are ranked by ``reach`` names so far: joins each with the rank that
    begins where it ends, and goes on with these."""
    if names.max() == len(names) or reach >= len(names):
        return np.argsort(names)
    following = np.append(names[reach:], np.zeros(reach, dtype=np.int64))
    joined = names * (len(names) + 1) + following
    order = np.argsort(joined)
    ranks = np.empty(len(names), dtype=np.int64)
    ranks[order] = np.cumsum(np.append(True, np.diff(joined[order]) != 0))
    return _sorted_by_names(ranks, 2 * reach)
