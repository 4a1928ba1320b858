"""The audit of sources against a plain version that evaluates every term and every pair of sources."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tillroll.llm.source_divergence import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"


def _expected(rows, min_documents, top):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    found = []

    def share(count, total, terms):
        return 1 + 1_000_000_000 * (count + 2) // (total + 2 * terms)

    def add(key, part, values, top=None):
        ranked = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:top]
        found.extend((*key, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1))

    for lang, source in counts:
        kept = [t for t, n in holders[lang].items() if n >= min_documents]
        own = {s: counts[lang, s] for x, s in counts if x == lang}
        whole = sum(own.values(), Counter())
        shares = {s: {t: share(c[t], sum(c[k] for k in kept), len(kept)) for t in kept} for s, c in own.items()}
        shares[None] = {t: share(whole[t], sum(whole[k] for k in kept), len(kept)) for t in kept}

        def value(t, a, b):
            p, q = shares[a][t], shares[b][t]
            return (p - q) ** 2 // (p + q)

        add((lang, source), "pair", [(s, sum(value(t, source, s) for t in kept)) for s in own if s != source])
        add((lang, source), "term", [(t, value(t, source, None)) for t in kept if own[source][t] and shares[source][t] > shares[None][t]], top)
    return sorted(found)


def _found(spark, rows, **options):
    table = spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(rows)], SCHEMA).repartition(5)
    return sorted(tuple(r) for r in audit_sources(table, **options).collect())


def test_equals_a_plain_version(spark):
    draw = random.Random(5)
    words = ["the", "The", "a1b", "über", "ÜBER", "日本", "it's", "z", "\xa0x", "[y]", "{w}", "no\x7fne", "B", "c", "d", "e"]
    rows = [(" ".join(draw.choices(words, range(16, 0, -1), k=draw.randrange(12))), draw.choice("xy"), draw.choice("abcd")) for _ in range(300)]
    rows += [(None, "x", "a"), ("the a", None, None), ("", "x", "silent"), ("12 34", "lonely", "a"), ("12", "lonely", "b"), ("the " * 50_000, "y", "b"), *rows[:20]]
    assert _found(spark, rows, min_documents=10, top_terms=4) == _expected(rows, 10, 4)


def test_equal_values_rank_by_their_bytes(spark):
    rows = [(" ".join(f"word{chr(97 + i)}" for i in range(26)), "x", "a")] * 10 + [("other", "x", "b")] * 10
    assert _found(spark, rows) == _expected(rows, 10, 10)


def test_empty_table(spark):
    assert _found(spark, []) == []
