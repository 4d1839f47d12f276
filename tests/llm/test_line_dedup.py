"""Removal of shared lines against a plain count."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterflow.llm.line_dedup import LineRuns, drop_repeated_lines
from tests.llm.texts import ODD, documents, prose


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def expected(texts, at_least):
    lines = [(t or "").split("\n") for t in texts]
    held = Counter(k for own in lines for k in {key(line) for line in own})
    kept = [[line for line in own if not key(line) or held[key(line)] < at_least] for own in lines]
    return [("\n".join(k), len(own), len(own) - len(k)) for own, k in zip(lines, kept, strict=True)]


@pytest.mark.parametrize("at_least", [2, 10])
def test_frequent_lines_go_everywhere(spark, at_least):
    texts = [*ODD, *[f"{prose(i, 4)}\n  Menu \x0b\nÉCLAIR\néclair\n\n{'MENU' if i % 2 else 'menu'}\n{i % 7}"
                     for i in range(60)], "menu", "Menu\nmenu\nown line"]
    docs = documents(spark, texts).withColumn("line", F.lit("a column of the caller"))
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, at_least).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, at_least)


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, [(1, "a\nb")] * 3 + [(None, "a"), (None, None)])
    assert sorted(r.text for r in drop_repeated_lines(docs, 4).collect()) == ["", "", "b", "b", "b"]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_runs_add_up_over_batches_and_levels(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path / "runs"), min_documents=10)
    total = Counter()
    for batch in range(11):
        counts = {line: 1 + (line * batch) % 4 for line in range(batch % 3, 40, 3)}
        total.update(counts)
        runs.add(spark.createDataFrame(list(counts.items()), "line bigint, documents bigint"))
    assert max(map(len, runs.levels)) < 3 and len(runs.levels) > 2
    assert {r.line for r in runs.frequent().collect()} == {line for line, n in total.items() if n >= 10}


def test_columns_of_the_caller_stay(spark):
    docs = documents(spark, ["a\nb"] * 3).withColumn("n_lines", F.lit(-1))
    kept = drop_repeated_lines(docs, 2)
    assert kept.columns == [*docs.columns, "n_dropped"]
    assert {(r.text, r.n_lines, r.n_dropped) for r in kept.collect()} == {("", -1, 2)}
