"""Sketches against exact shingle sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterflow.llm import fingerprints as fp
from meterflow.llm.neighbours import with_next
from tests.llm.texts import ODD, documents, prose


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_sketch_is_exact_for_short_texts(spark):
    texts = [*ODD, prose(2, 60), prose(2, 60) + " tail"]
    rows = documents(spark, texts).select("doc_id", fp.sketch("text").alias("s"))
    sketches = {r.doc_id: r.s for r in rows.collect()}
    for i, text in enumerate(texts):
        assert sketches[i] == sorted(sketches[i])
        assert len(sketches[i]) == min(len(shingle_set(text)), fp.SKETCH_SIZE)
    assert sketches[5] == sketches[6]


@pytest.mark.parametrize("k", [64, 128])
def test_estimates_follow_exact_values(spark, k):
    base = prose(3, 2000).split()
    pairs = [(" ".join(base), " ".join(base[:cut] + prose(cut, 2000 - cut).split())) for cut in (400, 1000, 1600, 2000)]
    pairs += [(" ".join(base[:700]), " ".join(base)), ("", ""), ("", "one two")]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    rows = rows.select("i", fp.sketch("a", k).alias("a"), fp.sketch("b", k).alias("b")).select(
        "i", fp.resemblance(F.col("a"), F.col("b"), k).alias("alike"),
        fp.containment(F.col("a"), F.col("b"), k).alias("inside"),
        fp.distinct_shingles(F.col("a"), k).alias("size"))
    for r in rows.collect():
        a, b = map(shingle_set, pairs[r.i])
        assert r.alike == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=2.5 / k ** 0.5)
        assert r.inside == pytest.approx(len(a & b) / len(a) if a else 1, abs=4 / k ** 0.5)
        assert r["size"] == pytest.approx(len(a), rel=4 / k ** 0.5)


def test_merged_parts_equal_the_sketch_of_all_shingles(spark):
    texts = [(i % 2, prose(i, 150)) for i in range(12)] + [(7, None), (7, "")]
    parts = spark.createDataFrame(texts, "part int, text string").withColumn("sketch", fp.sketch("text"))
    merged = {r.part: r.sketch for r in fp.merge_sketches(parts, ["part"]).collect()}
    for part in (0, 1, 7):
        own = parts.where(F.col("part") == part).select(F.explode("sketch").alias("h")).distinct()
        assert merged[part] == sorted(r.h for r in own.collect())[:fp.SKETCH_SIZE]


@pytest.mark.parametrize("ids", [[5], [], [3, 9, -4, 100, 7, 8], list(range(0, 900, 7)), [None, 1, 2, 2, 2, 3]])
def test_next_row_wraps_round(spark, ids):
    rows = documents(spark, [(i, f"t{i}") for i in ids]).withColumn("extra", F.lit(1))
    got = sorted((r.doc_id is not None, r.doc_id or 0, r.next_text) for r in with_next(rows, "doc_id", ["text"]).collect())
    order = sorted(ids, key=lambda i: (i is not None, i or 0))
    assert got == sorted((i is not None, i or 0, f"t{order[(n + 1) % len(ids)]}") for n, i in enumerate(order))
