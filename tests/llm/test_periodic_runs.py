"""Runs against a scan of every period."""

from __future__ import annotations

import random

from meterflow.llm.periodic_runs import collapse, find_runs, periodic_runs
from tests.llm.texts import ODD, SCHEMA, documents


def scan(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_scan():
    draw = random.Random(5)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a", "b"] * 4, ["a", "b", "a"] * 300]
    for _ in range(1500):
        words = draw.choices("abc"[:draw.choice([1, 2, 2, 3])], k=draw.randrange(70))
        if words and draw.random() < 0.5:
            period, start = draw.randrange(1, 8), draw.randrange(len(words))
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        texts.append(words)
    found = find_runs(texts)
    assert found == [scan(t) for t in texts]
    assert sum(map(len, found)) > 500


def test_overlapping_runs_collapse():
    words = "x y y y y y y z y y y y y y z y y y y y y z y y y y y y z end".split()
    runs = scan(words)
    assert len(runs) == 5
    kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + length for s, length, q in runs)]
    assert collapse(words, runs).split() == kept


def test_whole_table(spark):
    texts = [*ODD, "go\x0bgo\tgo\x0cgo\rgo go go\xa0go", "loop de " * 40_000]
    docs = documents(spark, texts).selectExpr("*", "1 as runs", "2 as id")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    assert found[0].runs == [] and found[0].collapsed == "" == found[1].collapsed == found[2].collapsed
    assert [tuple(r) for r in found[7].runs] == [(0, 5000, 1)] and found[7].collapsed == "word"
    # A no-break space is part of a word.
    assert [tuple(r) for r in found[len(ODD)].runs] == [(0, 6, 1)] and found[len(ODD)].collapsed == "go go\xa0go"
    assert [tuple(r) for r in found[len(ODD) + 1].runs] == [(0, 80_000, 2)]
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
