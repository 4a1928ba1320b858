"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Each half of a fingerprint is compared through anchors: the words of a covering code, here the perfect Hamming code
over 31 bits, of which exactly one lies within one bit of any value. Two fingerprints at most three bits apart agree in
one half up to one bit. A fingerprint is therefore sent to every anchor within two bits (the covering radius and that
one bit) of either half, and meets all its neighbours there. Equal fingerprints travel as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.corpus import one_of_each, row_key, stored, texts_of

SHINGLE_WORDS = 3
MAX_BITS = 3
SLICE = 20_000  # fingerprints of one anchor that a task compares at a time
_AT_ONCE = 1 << 16


def fingerprint(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 if it has no words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts, ends[n - 1:])], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _AT_ONCE):
        part = hashes[at:at + _AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, *more: Column, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, the given columns and ``fingerprint`` (bigint) of every document."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return texts_of(documents, *more).withColumn("fingerprint", simhash("text")).drop("text")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id that a chain
    of links of at most three bits reaches. Documents without words have fingerprint zero and link like any other."""
    prints = stored(fingerprints(documents), "fingerprints")
    return prints.join(_groups(prints), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _groups(prints: DataFrame) -> DataFrame:
    """``fingerprint``, the ``root`` of its group and the ``component_id`` of the group."""
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(nodes))
    rooted = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(firsts, "root").select("fingerprint", "root", "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    It is the one with the smallest id. Rows without an id only stay if no row of their group has one; of rows that
    repeat the id, one stays."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    prints = stored(fingerprints(documents, row_key(digest).alias("key")), "fingerprints")
    first = prints.join(_groups(prints), "fingerprint").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return one_of_each(documents, row_key(digest), first.groupBy("root").agg(F.min("key").alias("key")))


def fingerprint_links(nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values at most three bits apart.

    An anchor links its k fingerprints by at most k - 1 pairs for each slice pair, never by all pairs. An anchor with
    more than ``SLICE`` fingerprints is compared slice against slice, in tasks of their own.
    """
    sent = nodes.select("fingerprint").mapInPandas(_to_anchors, "anchor long, fingerprint long")
    crowded = sent.groupBy("anchor").count().where(F.col("count") > SLICE).select(
        "anchor", F.ceil(F.col("count") / SLICE).cast("int").alias("slices"))
    slices = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), slices).cast("int")
    dealt = (sent.join(crowded, "anchor", "left")
             .select("anchor", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("other"))
             .select("anchor", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint"))
    together = dealt.repartition("anchor", "low", "high").sortWithinPartitions("anchor", "low", "high", "fingerprint")
    return together.mapInPandas(_compare, "a long, b long").distinct()


_PAIRS = {s: [(1 << i - 1) | (1 << (i ^ s) - 1) for i in range(1, 32) if 0 < i ^ s < i] for s in range(32)}
_FLIPS = np.array([[0] * 16 if s == 0 else [1 << s - 1, *_PAIRS[s]] for s in range(32)], dtype=np.int64)


def anchors(values: np.ndarray) -> np.ndarray:
    """For 31-bit values, a row each with the code words within two bits; a row repeats one where there are fewer."""
    syndrome = np.zeros(len(values), dtype=np.int64)
    for position in range(1, 32):
        syndrome ^= position * (values >> position - 1 & 1)
    return values[:, None] ^ _FLIPS[syndrome]


def _to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        for half in (0, 1):
            values = prints >> 32 * half & 0x7FFFFFFF
            words = anchors(values)
            first = np.ones(words.shape, dtype=bool)
            first[:, 1:] = words[:, 1:] != words[:, :1]
            yield pd.DataFrame({"anchor": words[first] | half << 32, "fingerprint": np.repeat(prints, first.sum(axis=1))})


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    keys, rest = ["anchor", "low", "high"], None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = (rows[keys] != rows[keys].iloc[-1]).any(axis=1).to_numpy().nonzero()[0]
        cut = last[-1] + 1 if len(last) else 0
        rest = rows.iloc[cut:]
        if cut:
            yield _link_groups(rows.iloc[:cut], keys)
    if rest is not None:
        yield _link_groups(rest, keys)


def _link_groups(rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    changes = (rows[keys].to_numpy()[1:] != rows[keys].to_numpy()[:-1]).any(axis=1)
    bounds = np.concatenate([[0], changes.nonzero()[0] + 1, [len(rows)]])
    prints, sizes = rows["fingerprint"].to_numpy(), np.diff(bounds)
    pairs = bounds[:-1][sizes == 2]
    near = pairs[np.bitwise_count((prints[pairs] ^ prints[pairs + 1]).view(np.uint64)) <= MAX_BITS]
    found = [np.stack([prints[near], prints[near + 1]], axis=1)]
    found += [spanning_links(prints[s:s + n]) for s, n in zip(bounds[:-1][sizes > 2], sizes[sizes > 2])]
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def spanning_links(prints: np.ndarray) -> np.ndarray:
    """Pairs at most three bits apart that join the distinct fingerprints as all such pairs would."""
    links, reached, left = [], prints[:0], prints
    while len(left):
        if not len(reached):
            reached, left = left[:1], left[1:]
        one, reached = reached[0], reached[1:]
        near = np.bitwise_count((left ^ one).view(np.uint64)) <= MAX_BITS
        if near.any():
            links.append(np.stack([np.full(near.sum(), one), left[near]], axis=1))
            reached, left = np.concatenate([reached, left[near]]), left[~near]
    return np.concatenate(links) if links else np.empty((0, 2), dtype=np.int64)
