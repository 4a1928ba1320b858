"""Removed passages against a table of all strings, and suffix arrays against sorting."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tillroll.llm import repeated_text
from tillroll.llm.repeated_text import remove_repeats
from tillroll.llm.suffix_array import common_prefixes, suffix_array


def _expected(rows):
    first = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - 49):
            first[raw[i:i + 50]] = min(doc_id, first.get(raw[i:i + 50], doc_id))
    out = []
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 49):
            if first[raw[i:i + 50]] < doc_id:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((doc_id, len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def _documents():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé ") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    passages = [" ".join(rng.choices(words, k=rng.randrange(5, 60))) for _ in range(12)]
    texts = [" ".join(rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices(words, k=12)) for _ in range(rng.randrange(6))) for _ in range(120)]
    odd = [None, "", "x" * 49, "x" * 50, "x" * 51, "ab" * 4000, "b" + "ab" * 3000, "x" * 5000, "\0" * 60, "\0" * 70, passages[0][:50], texts[3], texts[3]]
    return [(i // 2 * 2 if i > 125 else i, t) for i, t in enumerate(texts + odd)]


def test_removes_what_an_earlier_document_has(spark, monkeypatch):
    rows = _documents()
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, block string")
    assert sorted(map(tuple, remove_repeats(documents).collect())) == _expected(rows)
    monkeypatch.setattr(repeated_text, "BLOCK_ROWS", 20)
    monkeypatch.setattr(repeated_text, "SHARD_ROWS", 30)
    assert sorted(map(tuple, remove_repeats(documents.repartition(3)).collect())) == _expected(rows)


def test_equal_stretches_have_equal_hashes_wherever_they_are():
    text = b" ".join(b"%d" % (i * i) for i in range(80))
    found = [{tuple(c[:2]): None for c in repeated_text._stretches(texts, 0).T.tolist()} for texts in ([text], [b"some other text, longer than a string of fifty bytes", b"x", text])]
    assert len(found[0]) > 5 and found[0].keys() <= found[1].keys()


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_arrays_and_common_prefixes():
    rng = np.random.default_rng(0)
    for _ in range(200):
        text = np.append(rng.integers(0, rng.integers(2, 6), rng.integers(0, 70)), [1, 0]).astype(np.uint8)
        raw = text.tobytes()
        order = sorted(range(len(raw)), key=lambda i: raw[i:])
        assert suffix_array(text).tolist() == order
        shared = [0] * len(raw)
        for a, b in zip(order, order[1:]):
            while max(a, b) + shared[b] < len(raw) and raw[a + shared[b]] == raw[b + shared[b]]:
                shared[b] += 1
        assert common_prefixes(text, np.array(order)).tolist() == shared
