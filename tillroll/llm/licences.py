"""Recognises licences from their sentences.

Every sentence of a text is normalised and looked up among known licence sentences. The identifiers found, in the order
of the text, are then matched against rules: ordered sequences of identifiers that make up a licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import texts_of

_CC_KINDS = {
    "by": "attribution", "by-sa": "attribution-sharealike", "by-nd": "attribution-noderivatives", "by-nc": "attribution-noncommercial",
    "by-nc-sa": "attribution-noncommercial-sharealike", "by-nc-nd": "attribution-noncommercial-noderivatives",
}
# Licences by the names that a short notice gives them, in normalised form.
NAMES = {
    "Apache-2.0": ["apache license version 2.0", "apache license 2.0", "apache 2.0 license", "apache-2.0", "apache 2.0"],
    "MIT": ["mit license", "mit licence", "mit"],
    "BSD-2-Clause": ["bsd 2-clause license", "simplified bsd license", "bsd-2-clause"],
    "BSD-3-Clause": ["bsd 3-clause license", "new bsd license", "modified bsd license", "bsd-3-clause"],
    "ISC": ["isc license", "isc"],
    "GPL-2.0": ["gnu general public license version 2", "gnu general public license version 2.0", "gnu general public license v2", "gnu general public license v2.0", "gnu gpl version 2", "gpl-2.0", "gplv2", "gpl-2.0-only", "gpl-2.0-or-later"],
    "GPL-3.0": ["gnu general public license version 3", "gnu general public license version 3.0", "gnu general public license v3", "gnu general public license v3.0", "gnu gpl version 3", "gpl-3.0", "gplv3", "gpl-3.0-only", "gpl-3.0-or-later"],
    "LGPL-2.1": ["gnu lesser general public license version 2.1", "lgpl-2.1", "lgplv2.1", "lgpl-2.1-only", "lgpl-2.1-or-later"],
    "LGPL-3.0": ["lgpl-3.0-only", "lgpl-3.0-or-later", "gnu lesser general public license version 3", "lgpl-3.0", "lgplv3"],
    "AGPL-3.0": ["agpl-3.0-only", "agpl-3.0-or-later", "gnu affero general public license version 3", "agpl-3.0", "agplv3"],
    "MPL-2.0": ["mozilla public license version 2.0", "mozilla public license 2.0", "mpl-2.0"],
    "EPL-1.0": ["eclipse public license version 1.0", "eclipse public license v1.0", "eclipse public license 1.0", "epl-1.0"],
    "EPL-2.0": ["eclipse public license version 2.0", "eclipse public license v2.0", "eclipse public license v 2.0", "eclipse public license 2.0", "epl-2.0"],
    "BSL-1.0": ["boost software license version 1.0", "boost software license 1.0", "bsl-1.0"],
    "Unlicense": ["unlicense"],
    "CC0-1.0": ["cc0 1.0", "cc0-1.0", "cc0"],
} | {
    f"CC-{kind.upper()}-{version}": [f"cc {kind} {version}", f"cc-{kind}-{version}", f"creative commons {kind} {version}", f"creative commons {words} {version}"]
    for kind, words in _CC_KINDS.items() for version in ("3.0", "4.0")
}

# Sentences of licence texts, in lower case and without marks, each with its identifier.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files software "
    "to deal in software without restriction including without limitation rights to use copy modify merge publish distribute sublicense "
    "and/or sell copies of software and to permit persons to whom software is furnished to do so subject to following conditions": "grant-free",
    "above copyright notice and this permission notice shall be included in all copies or substantial portions of software": "keep-notice",
    "permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby granted provided that "
    "above copyright notice and this permission notice appear in all copies": "grant-isc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that following conditions are met": "bsd-grant",
    "redistributions of source code must retain above copyright notice this list of conditions and following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce above copyright notice this list of conditions and following disclaimer in documentation "
    "and/or other materials provided with distribution": "bsd-binary",
    "you may not use this file except in compliance with license": "apache-comply",
    "this is free and unencumbered software released into public domain": "public-domain",
}

# What only the full text of a licence says, in the same form; a sentence that begins so stands for the text.
FULL_TEXTS = {
    "license shall mean terms and conditions for use reproduction": "Apache-2.0",
    "this license applies to any program or other work which contains notice placed by": "GPL-2.0",
    "this license refers to version 3 of gnu general public license": "GPL-3.0",
    "this license agreement applies to any software library or other program which contains notice placed by": "LGPL-2.1",
    "as used herein this license refers to version 3 of gnu lesser general public license": "LGPL-3.0",
    "this license refers to version 3 of gnu affero general public license": "AGPL-3.0",
    "incompatible with secondary licenses means": "MPL-2.0",
    "this source code form is subject to terms of mozilla public": "MPL-2.0",
    "cc0 1.0 universal": "CC0-1.0",
} | {
    f"{start}{words} {version}": f"CC-{kind.upper()}-{number}" for kind, words in _CC_KINDS.items()
    for start, version, number in (("creative commons ", "4.0 international", "4.0"), ("", "3.0 unported", "3.0"))
}

# Each rule names the licence that a sequence of identifiers stands for. The longest rule that fits counts.
RULES = [
    ("MIT", ["grant-free", "keep-notice"]),
    ("ISC", ["grant-isc"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["notice:Apache-2.0", "apache-comply"]),
    ("Unlicense", ["public-domain"]),
    # The header of GNU licences often gives the version in a sentence of its own.
    *((f"{short}-{version if '.' in version else version + '.0'}", [f"gnu:{kind}", f"version:{version}"])
      for short, kind, version in (("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "lesser", "2.1"), ("LGPL", "lesser", "3"), ("AGPL", "affero", "3"))),
    *((name, [f"notice:{name}"]) for name in NAMES),
    *((name, [f"text:{name}"]) for name in sorted(set(FULL_TEXTS.values()))),
]
_MENTIONS = r"(?i)licen[sc]e|spdx|permission|redistribut|public domain"
# A line that goes on in lower case, also after the mark of a comment, belongs to the sentence before it.
_SENTENCE_END = r"(?<=[.;!?])\s+(?=\S)|\s*\n\s*(?!([*#/]+ +)?[a-z\s])"


def _any_of(phrases) -> str:
    return "|".join(map(re.escape, sorted(phrases, key=len, reverse=True)))


_NAMES = _any_of(n for names in NAMES.values() for n in names)


def normalised_sentence(sentence: Column) -> Column:
    """Lower case, without articles, quotes, list marks and closing signs, and with one form of licence notice."""
    steps = [
        (r"[\"'“”‘’*#|/]{2,}|[\"“”‘’*#|]", " "), (r"[,()\[\]]|[.;:!?]+(?=\s|$)", " "), (r"\b(the|a|an) ", " "), (r"\s+", " "),
        (r"^ ?(\d+ |- |[a-z] )?", ""), (r"^neither name of .* nor names of (its|their) contributors may be used to endorse .*", "bsd-endorse"),
        (rf"^({_any_of(FULL_TEXTS)})\b.*", "text $1"),
        (r"^.*\b(not|never|no longer|isn't|aren't) (\S+ )?(licensed|released|distributed|available|published) .*", ""),
        (r"^.*\b(licensed|released|distributed|available|published|modify it) (under|according to) (terms of )?", "notice "),
        (rf"^(spdx-license-identifier|(this project s )?licen[sc]e( is)?) (?=({_NAMES})( |$))", "notice "),
        (r"^gnu (lesser |affero |)general public license $", "gnu:$1"), (r"^version (\d(\.\d)?) \d+ \w+ \d{4} $", "version:$1"),
        (r"^notice (gnu (lesser |affero )?general public license) as published by .*\b(version \d(\.\d)?) .*", "notice $1 $3"),
        (r"^notice gnu (lesser |affero |)general public license as published by .*", "gnu:$1"),
        (r"^(free software foundation )?(either )?version (\d(\.\d)?) of license .*", "version:$3"),
        (r" $", ""),
    ]
    text = F.concat(F.lower(sentence), F.lit(" "))
    for pattern, by in steps:
        text = F.regexp_replace(text, pattern, by)
    return text


def _choices(sentence: Column) -> Column:
    """A notice of several licences as a notice of each, without the words that follow a name; any other sentence as it is."""
    parts = F.split(F.regexp_replace(sentence, "^notice (either |both )?", ""), f" (?:or|and) (?=(?:{_NAMES})(?: |$))")
    notices = F.transform(parts, lambda part: F.concat(F.lit("notice "), F.regexp_replace(part, f"^({_NAMES}) .*", "$1")))
    return F.when(sentence.startswith("notice "), notices).otherwise(F.array(sentence))


def find_licences(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``licence``, ``first_sentence`` (from 0) and ``sentences`` for each licence found in a document.

    Documents without one, or without text, have no row. A licence that occurs twice in a document has a row for each
    place. A notice that offers a choice of licences gives each of them.
    """
    known = {re.sub(r"\b(the|a|an) ", "", s): i for s, i in SENTENCES.items()} | {f"notice {n}": f"notice:{licence}" for licence, names in NAMES.items() for n in names}
    known |= {f"text {s}": f"text:{licence}" for s, licence in FULL_TEXTS.items()} | {i: i for _, ids in RULES for i in ids if i.startswith(("bsd-endorse", "gnu:", "version:"))}
    identifiers = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    sentences = texts_of(documents).where(F.col("text").rlike(_MENTIONS)).withColumn("row", F.monotonically_increasing_id()).select(
        "doc_id", "row", F.posexplode(F.split("text", _SENTENCE_END)).alias("at", "sentence"))
    named = sentences.where(F.col("sentence").rlike(_MENTIONS + "|copyright|source code|binary form|creative commons|cc0|attribution|^\\s*version \\d")).select(
        "doc_id", "row", "at", F.posexplode(_choices(normalised_sentence(F.col("sentence")))).alias("choice", "sentence"))
    named = named.withColumn("id", identifiers[F.col("sentence")]).where("id is not null")
    ordered = named.groupBy("doc_id", "row").agg(F.sort_array(F.collect_list(F.struct("at", "choice", "id"))).alias("found"))
    rules = F.array(*(F.struct(F.lit(name).alias("licence"), F.array(*map(F.lit, ids)).alias("ids")) for name, ids in sorted(RULES, key=lambda r: -len(r[1]))))

    def fitting(_, i):
        return F.get(F.filter(rules, lambda rule: F.slice("found.id", i + 1, F.size(rule["ids"])) == rule["ids"]), F.lit(0))

    placed = ordered.select("doc_id", "found", F.posexplode(F.transform("found", fitting)).alias("i", "rule")).where("rule is not null")
    return placed.select("doc_id", F.col("rule.licence").alias("licence"), F.col("found")[F.col("i")]["at"].alias("first_sentence"), F.size("rule.ids").alias("sentences"))
