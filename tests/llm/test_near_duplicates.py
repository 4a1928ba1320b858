"""SimHash groups against fingerprints and links found by brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tillroll.llm.components import connected_components
from tillroll.llm.near_duplicates import anchors, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string, root int"


def _plain_fingerprint(text):
    words = text.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_roots(values):
    roots = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3 and roots[a] > roots[b]:
                    roots[a], changed = roots[b], True
    return roots


def test_fingerprint_of_odd_texts():
    for text in ["", " \t", "One", "one TWO", "É é É é x", "a b c a b c a b c", "w\x1cx y\x85z u v", "many words " * 50_000]:
        assert fingerprint(text) & (1 << 64) - 1 == _plain_fingerprint(text)


def test_every_close_pair_meets_at_an_anchor():
    rng = random.Random(1)
    for _ in range(300):
        a = rng.getrandbits(31)
        near = np.array([a, *(a ^ 1 << i for i in range(31))])
        own, *others = (set(row) for row in anchors(near).tolist())
        assert all(own & other for other in others)
        assert all((a ^ c).bit_count() <= 2 for c in own)


def test_links_join_what_all_pairs_would_join(spark):
    rng = random.Random(2)
    values = []
    for _ in range(40):
        centre = rng.getrandbits(64)
        values += [centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) for _ in range(rng.randrange(1, 9))]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in (x & (1 << 64) - 1 for x in values)})
    nodes = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = fingerprint_links(nodes)
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 3 for r in links.collect())
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == _plain_roots(values)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, i) for i in range(1001, 1400)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1400)}


def test_groups_and_kept_documents(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, None, 1), (3, text.upper(), "x", 1), (8, text + " more", None, 1), (2, "Another text.", None, 1), (4, None, None, 1), (1, " ", None, 1)]
    documents = spark.createDataFrame(rows, SCHEMA)
    groups = {r.doc_id: r.component_id for r in near_duplicates(documents).collect()}
    assert groups == {5: 3, 3: 3, 8: 3, 2: 2, 4: 1, 1: 1}
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    assert near_duplicates(documents.limit(0)).count() == 0


def test_one_row_stays_of_each_group_without_ids_or_with_repeated_ones(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(None, text), (None, text + " more"), (None, "Another text."), (7, "Another text."), (7, "Another text."), (7, text[::-1]), (None, None), (None, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:7]) for r in kept) == [(0, ""), (0, text[:7]), (7, text[::-1][:7]), (7, "Another")]
