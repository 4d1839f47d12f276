"""Held-out accuracy of the language and toxicity models, on texts made up for the test."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from meterflow.llm import language_id, toxicity
from tests.llm.texts import documents, prose

SYLLABLES = {"aa": "ka lo mi ru ta".split(), "bb": "sch ein ung acht".split(), "cc": "eau tion que ère".split()}
#: Stand-ins for insults.
MARKS = ("grumblehead", "snotweasel", "foulmuffin")


def spoken(lang, seed):
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(40))


def marked(seed):
    words = prose(seed, 150).split()
    for n in range(2):
        words.insert(random.Random(seed + n).randrange(150), MARKS[(seed + n) % 3].upper() if n else MARKS[seed % 3])
    return " ".join(words)


def test_languages_of_unseen_texts(spark):
    rows = [(i, spoken(lang, i), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    rows += [(500, None, "aa"), (None, spoken("aa", 1), "bb"), (501, "ka lo", None), (501, "ka lo", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.train(docs)
    unseen = [(lang, spoken(lang, i)) for i in range(1000, 1030) for lang in SYLLABLES]
    unseen += [("und", None), ("und", ""), ("und", "12 :-) \n"), ("bb", "scheinung " * 20_000)]
    found = spark.createDataFrame(unseen, "lang string, text string").select("lang", model.predict("text").alias("p")).collect()
    assert [r.p.lang for r in found] == [r.lang for r in found]
    assert all(0 <= r.p.score <= 1 for r in found)


def test_without_labelled_texts_no_language_is_known(spark):
    docs = documents(spark, ["one", None]).withColumn("lang", F.lit(None).cast("string"))
    model = language_id.train(docs)
    assert {r.p.lang for r in docs.select(model.predict("text").alias("p")).collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark):
    texts = [marked(i) if i % 4 == 0 else prose(i, 150) for i in range(400)]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [(900, None), (None, 1), (901, 1), (902, 7)]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = toxicity.train(documents(spark, [*enumerate(texts), (900, "x"), (None, None), (950, None)]), labels)
    unseen = [(1, marked(i)) for i in range(1000, 1060)] + [(0, prose(i, 300)) for i in range(2000, 2100)]
    unseen += [(0, None), (0, ""), (0, "a"), (0, prose(1, 30_000))]
    found = spark.createDataFrame(unseen, "toxic int, text string").select("toxic", model.score("text").alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in found) >= 0.97 * len(found)


def test_toxicity_without_both_labels(spark):
    docs = documents(spark, ["one", None])
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    scores = docs.select(toxicity.train(docs, none).score("text").alias("s")).collect()
    assert all(0 <= r.s < 0.5 for r in scores)


def test_scoring_copies_no_whole_batch():
    batch = pa.array([prose(i, 200) * 50 for i in range(500)])
    model = toxicity.ToxicityModel(np.arange(1000), np.zeros(1000), 0.0)
    tracemalloc.start()
    scores = model.score_batch(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.to_pylist() == [0.5] * 500
    assert peak < batch.nbytes / 2
