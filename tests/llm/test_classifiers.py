"""Quality, language and word models on small invented texts, by held-out accuracy and worked-out sums."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from math import isclose, log10

from tillroll.llm import language_model
from tillroll.llm.language import identify_language
from tillroll.llm.language_model import score_documents
from tillroll.llm.quality import drop_poor_documents, score_quality

SYLLABLES = {"aa": ["the", "ing", "er", "on"], "bb": ["ção", "os", "ñe", "la"]}


def _texts(n=400):
    rng = random.Random(5)
    rows = []
    for i in range(n):
        lang = "aa" if i % 3 else "bb"
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 80))]
        rows.append((i, " ".join(w + "%$#" if i % 5 == 0 else w for w in words), lang))
    return rows


def _held_out(i, modulus, remainder):
    return zlib.crc32(str(i).encode()) % modulus == remainder


def test_quality_of_held_out_documents(spark):
    rows = _texts()
    odd = [(1000, None, "x"), (1001, "", "x"), (1002, "word " * 50_000, "x")]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i, *_ in rows] + [(3, None), (None, 1)], "doc_id long, quality int")
    scored = {r.doc_id: r for r in score_quality(documents, labels).collect()}
    assert len(scored) == len(rows) + 3 and all(0 <= r.score <= 1 for r in scored.values())
    assert all(r.held_out == _held_out(i, 5, 0) for i, r in scored.items())
    right = [scored[i].predicted == int(i % 5 != 0) for i, *_ in rows if scored[i].held_out]
    assert sum(right) >= 0.97 * len(right)
    assert drop_poor_documents(documents, labels).columns == documents.columns
    assert score_quality(documents, labels.limit(0)).count() == len(rows) + 3
    assert score_quality(documents.limit(0), labels).count() == 0


def test_language_of_held_out_documents(spark):
    rows = _texts() + [(1000, None, "aa"), (1001, "12 %! ² ½ ①", "aa"), (1002, "theing", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_language(documents).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:-3])
    assert [found[i].lang_pred for i in (1000, 1001)] == ["und", "und"] and found[1002].lang_pred == "aa"
    assert identify_language(documents.where("lang is null")).first().lang_pred == "und"


def test_word_model_against_plain_sums(spark):
    rows = [(i, t, lang) for i, t, lang in _texts(60)] + [(100, None, "x"), (101, "New Words\x1chere the", "x"), (102, "the\xa0the THE", "x")]
    tokens = {i: [*(t or "").encode().lower().split(), b" "] for i, t, _ in rows}
    counts = Counter(w for i, ws in tokens.items() if not _held_out(i, 7, 2) for w in ws)
    n = sum(counts.values())
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(3)).collect()
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r.doc_id]
        base = sum(log10((counts[w] + 1) / (n + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def _walk(tokens, counts, total, types, pseudo_counts={2: 300.0, 3: 10.0}):
    """One traversal of the automaton: a miss takes the failure arc to the state without the oldest word."""
    def arc(state, word):
        n, seen = len(state) + 1, counts[(*state, word)]
        if not state:
            return (seen + 1) / (total + types + 1)
        return (seen + pseudo_counts[n] * (arc(state[1:], word))) / (counts[state] + pseudo_counts[n])

    state, score = (), 0.0
    for word in tokens:
        while state and not counts[(*state, word)]:
            score += log10(pseudo_counts[len(state) + 1] / (counts[state] + pseudo_counts[len(state) + 1]))
            state = state[1:]
        score += log10(arc(state, word))
        state = (*state, word)[-2:] if counts[(*state, word)[-2:]] else (word,) if counts[word,] else ()
    return score


def test_word_model_walks_an_automaton_of_all_sequences(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 1 << 7)
    texts = {i: t for i, t, _ in _texts(60)} | {200 + i: f"rare{i % 40} pair{i % 40} word{i % 50} Rare{i}" for i in range(80)} | {300: "", 301: "a " * 20_000}
    tokens = {i: [*t.encode().lower().split(), b" "] for i, t in texts.items()}
    learned = [ws for i, ws in tokens.items() if not _held_out(i, 7, 2)]
    counts = Counter(s for ws in learned for n in (1, 2, 3) for s in zip(*(ws[k:] for k in range(n))))
    total, types = sum(map(len, learned)), sum(len(s) == 1 for s in counts)
    found = score_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)).collect()
    assert len(found) == len(texts)
    for r in found:
        assert isclose(r.score, _walk(tokens[r.doc_id], counts, total, types), rel_tol=1e-9)


def test_word_model_of_an_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
