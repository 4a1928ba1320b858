"""The removal of shared lines against a plain version over a dictionary."""

from __future__ import annotations

import re

from tillroll.llm.repeated_lines import drop_repeated_lines

SPACE = " \t\n\x0b\f\r"
MENU, NOTICE = "Home | About us | Contact", "ÉCOLE du village: tous droits réservés"
TEXTS = [
    f"{MENU}\nfirst text\n", f"\t{MENU.upper()} \r\nsecond text\n{MENU}", f"{MENU}\n{MENU}\n\nthird", None, "", "\n", "short\nline",
    "short\nother", "short", NOTICE, NOTICE.replace("É", "é"), NOTICE + "\nmore", "x" * 20 + "\n" + NOTICE.replace("É", "é"), "x" * 20,
    "x" * 20 + "\xa0", "x" * 20, "x" * 19 + "\n" + "\n".join(f"line number {i:012}" for i in range(3000)), f"{'long ' * 40_000}\n{MENU} "]


def _expected(rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))

    holders = {}
    for row, (doc_id, text) in enumerate(rows):
        for line in set(map(key, (text or "").split("\n"))):
            holders.setdefault(line, []).append(doc_id if doc_id is not None else -1)
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == (-1 if doc_id is None else doc_id)]
        found.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return found


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, key string, n int").repartition(3)


def _order(rows):
    return sorted(map(tuple, rows), key=str)


def test_equals_a_plain_version(spark):
    rows = [(i * 7 % 19, t) for i, t in enumerate(TEXTS)]
    assert _order(drop_repeated_lines(_documents(spark, rows)).collect()) == _order(_expected(rows))


def test_repeated_and_missing_ids(spark):
    rows = [(3, MENU), (3, MENU), (3, f"{MENU}\nmore"), (2, f"{MENU}\nmore"), (None, f"less\n{MENU}")]
    assert _order(drop_repeated_lines(_documents(spark, rows)).collect()) == _order(_expected(rows))


def test_a_line_in_a_third_of_all_documents(spark):
    rows = spark.range(3000).selectExpr("id as doc_id", f"if(id % 3 = 0, '{MENU}\n', '') || 'text of document number ' || id as text")
    found = {r.doc_id: r for r in drop_repeated_lines(rows).where("n_dropped > 0").collect()}
    assert sorted(found) == list(range(0, 2997, 3))
    assert found[3].text == "text of document number 3"


def test_empty_table(spark):
    assert drop_repeated_lines(_documents(spark, [])).count() == 0
