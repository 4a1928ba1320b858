"""Personal data, licences, benchmark leaks and packing on small invented texts.

The addresses, numbers and notices below are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm import packing
from tillroll.llm.benchmark_leaks import drop_leaking_documents, find_leaks
from tillroll.llm.licences import find_licences
from tillroll.llm.packing import best_fit, lower_bound, pack_documents, pack_pieces
from tillroll.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "é😀 ann@x.org, b@c.de.@d.fr a@b.c_d@e.f ..x..y@z..q.r a@b", "1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.004 1.2.3", None, "",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 1111 1111 - 5500005555555559-", "+1 (499) 555-6503. +44 20 +1 2 +123456789012345678",
    "call (555) 010-4477 now", "ann (at) mail (dot) org", "1 " * 9000 + "a." * 9000 + "@b" + ".c" * 9000, "+1 (499) 555-6503\n10.0.0.1",
]


def _valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_strict_personal_data_equals_the_plain_patterns(spark):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: r for r in find_personal_data(documents).collect()}
    for i, text in enumerate(TEXTS):
        spans = sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS.values()) for m in re.finditer(p, text or "") if _valid(list(PATTERNS)[k], m[0]))
        listed = [f"{list(PATTERNS)[k]}:{s}:{e}" for s, k, e in spans]
        assert found[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest(), text
        assert set(listed) <= set(found[i].spans.split(",")) | {""}
    assert find_personal_data(documents.limit(0)).count() == 0


def test_licences_by_notice_and_by_their_sentences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
           "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
           "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
           "subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all copies or "
           "substantial portions of the Software.")
    rows = [(1, "Some words. Licensed under CC BY-NC 4.0."), (2, mit.replace("to deal in", "to deal\nin")), (3, "This work is licensed under the GNU General Public License, version 3."),
            (4, "He lost his driving license."), (5, None), (6, "SPDX-License-Identifier: MIT\ncode\nReleased under the MIT License.")]
    found = sorted((r.doc_id, r.licence) for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(1, "CC-BY-NC-4.0"), (2, "MIT"), (3, "GPL-3.0"), (6, "MIT"), (6, "MIT")]


def test_licences_by_standard_headers_and_full_texts(spark):
    gnu = "This program is free software; you can redistribute it and/or modify\n{0}it under the terms of the GNU {1}General Public License as published by\n{0}the Free Software Foundation{2} either version {3} of the License, or\n{0}(at your option) any later version."
    texts = {
        "Apache-2.0": ['# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.',
                       '"License" shall mean the terms and conditions for use, reproduction,\n      and distribution as defined by Sections 1 through 9 of this document.'],
        "GPL-2.0": [gnu.format(" * ", "", ";", 2), "0. This License applies to any program or other work which contains\na notice placed by the copyright holder saying it may be distributed\nunder the terms of this General Public License."],
        "GPL-3.0": [gnu.format("", "", ",", 3), '"This License" refers to version 3 of the GNU General Public License.'],
        "LGPL-2.1": [gnu.format("", "Lesser ", ";", 2.1)],
        "AGPL-3.0": [gnu.format("", "Affero ", ",", 3), '"This License" refers to version 3 of the GNU Affero General Public License.'],
        "MIT": ["This project is licensed under the MIT License - see the LICENSE file for details."],
        "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.".replace("\nL", " L"), '1.5. "Incompatible With Secondary Licenses"\n    means'],
        "CC-BY-SA-4.0": ["Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Creative Commons Attribution-ShareAlike 4.0 International Public\nLicense"],
    }
    rows = [(i, text, licence) for i, (licence, text) in enumerate((k, t) for k, ts in texts.items() for t in ts)]
    found = {(r.doc_id, r.licence) for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string, expected string")).collect()}
    assert found == {(i, licence) for i, _, licence in rows}


def test_licences_denied_chosen_or_only_titled(spark):
    texts = {
        "This file is not licensed under the MIT license.": [], "It was never released under the terms of the Apache License 2.0.": [],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"], "// SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause)": ["BSD-3-Clause", "GPL-2.0"],
        "Licensed under either the MIT license or the Apache License, Version 2.0 at your option.": ["Apache-2.0", "MIT"],
        "Licensed under the GNU GPL version 2 or any later version.": ["GPL-2.0"], "License: MIT": ["MIT"], "The driving license: Mitchell has one.": [],
        "GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright": ["GPL-3.0"],
        "Released under the Eclipse Public License 2.0.": ["EPL-2.0"], "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "word " * 200_000 + "\nLicensed under the MIT license.": ["MIT"], "": [],
    }
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    found = {}
    for row in find_licences(documents).collect():
        found.setdefault(row.doc_id, []).append(row.licence)
    assert {t: sorted(found.get(i, [])) for i, t in enumerate(texts)} == texts
    assert find_licences(documents.limit(0)).count() == 0


def test_leaks_with_other_names_and_numbers(spark):
    item = "In the morning Anna buys 12 red apples and then Anna gives 5 of the apples to a friend who lives near the old mill."
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    rows = [(1, "Words before. " + item + " And after."), (2, "So: " + item.replace("Anna", "Omar").replace("12", "30")),
            (3, item.replace("then Anna", "then Omar")), (4, "In the morning it rains."), (5, None), (6, item[:60]), (7, "too short")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()) == [(1, 1), (2, 1)]
    assert sorted(r.doc_id for r in drop_leaking_documents(documents, benchmark).collect()) == [3, 4, 5, 6, 7]
    assert find_leaks(documents, benchmark.limit(0)).count() == 0
    assert find_leaks(documents.limit(0), benchmark).count() == 0


def test_leaks_of_short_items_and_items_full_of_numbers(spark):
    benchmark = spark.createDataFrame([(1, "Compute 12 times 13."), (2, "Add 3 5 8 9 and 12 14 15 16"), (3, "Why?")], "item_id long, text string")
    rows = [(1, "A task. Compute 12 times 13. Well done."), (2, "Compute 12 times 14."), (3, "Now compute 12 times 13 quickly."), (4, "So add 3 5 8 9 and 12 14 15 16 now"),
            (5, "So add 3 5 8 9 and 12 14 15 17 now or 1 2 3 4"), (6, "Why?"), (7, "compute 12 times 13")]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (4, 2), (5, 2), (7, 1)]


def test_leaks_are_passages_that_plain_comparison_finds_too(spark):
    """Lower-case words only, so that there is nothing to replace: the best passage is the one with most equal windows."""
    rng = random.Random(7)
    vocabulary = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    items = [rng.choices(vocabulary, k=n) for n in (8, 25, 60)]
    rows = []
    for item in items:
        windows = [item[i:i + 5] for i in range(len(item) - 4)]
        scattered = [w for window in reversed(windows) for w in window + rng.choices(vocabulary, k=20)]
        edited = [*item[:4], "new", *item[4:]]
        rows += [rng.choices(vocabulary, k=30) + item + ["end"], scattered, edited, item[:len(item) * 2 // 3], item * 3, (item + ["and"]) * 100]

    def share(words, item):
        windows, reach = len(item) - 4, max(5, (len(item) - 4) // 4)
        places = [(i - k, k) for i in range(len(words) - 4) for k in range(windows) if words[i:i + 5] == item[k:k + 5]]
        return max((len({k for s, k in places if shift <= s <= shift + reach}) / windows for shift in {s for s, _ in places[:500]}), default=0)

    expected = {(d, i): share(words, item) for d, words in enumerate(rows) for i, item in enumerate(items)}
    documents = spark.createDataFrame([(i, " ".join(words), "x") for i, words in enumerate(rows)] * 2, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] * 2, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in find_leaks(documents, benchmark).collect()}
    assert found == {k: v for k, v in expected.items() if v >= 0.8} and len(found) >= 9
    assert not {1, 7, 13} & {d for d, _ in found}  # the scattered ones


def test_leaks_with_other_names_at_sentence_starts(spark):
    item = "Anna buys 12 apples at the market. Anna gives 5 of them away to her friends. Anna then eats one more on the way home. How many are left in the end?"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    documents = spark.createDataFrame([(1, "A question. " + item.replace("Anna", "Omar"))], "doc_id long, text string")
    assert [r.share for r in find_leaks(documents, benchmark).collect()] == [1.0]


def test_leaks_with_equal_numbers_changed_apart_and_one_name_edited(spark):
    pets = "there are 3 cats and 3 dogs in the yard behind the house and all of them want to be fed"
    story = "in the morning Anna goes to the market " + "and buys a lot of bread and milk for the whole family " * 3 + "before Anna walks home again with all of it in a large bag"
    benchmark = spark.createDataFrame([(1, pets), (2, story)], "item_id long, text string")
    rows = [(1, pets.replace("3 cats", "4 cats").replace("3 dogs", "5 dogs")), (2, story.replace("before Anna", "before Omar"))]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2)]


def test_packed_pieces_hold_the_tokens_of_the_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["One two, three.", None, "", "It's <|endoftext|> İI x\x1cy\xa0z 漢字 é é", "long text again " * 300, "long text again " * 300]
    tokenizer = Tokenizer.from_file(path)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4") for i, t in enumerate(texts)}
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, 256).collect()
    assert all(zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in rows)
    assert {i: sum(r.length for r in rows if r.doc_id == i) for i in ids} == {i: len(v) for i, v in ids.items()}
    _check_sequences(rows, 256)


def _check_sequences(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_parts_exchange_what_is_left_over(spark, monkeypatch):
    pieces = spark.range(1200).selectExpr("id as doc_id", "1 + (id * 7919) % 97 as length")
    rows = pack_pieces(pieces, 100, 50).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1200))
    together = _check_sequences(rows, 100)
    monkeypatch.setattr(packing, "MAX_EXCHANGES", 0)
    assert lower_bound(np.array([r.length for r in rows]), 100) <= together < _check_sequences(pack_pieces(pieces, 100, 50).collect(), 100)


def test_best_fit_and_its_bound():
    bins, _ = best_fit(np.array([6, 5, 5, 4]), 10)
    assert bins.max() + 1 == lower_bound(np.array([6, 5, 5, 4]), 10) == 2
    assert lower_bound(np.array([6, 6, 6]), 10) == 3
