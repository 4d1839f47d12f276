"""Score texts for toxicity with a linear model over character n-grams.

A feature says whether an n-gram of three to six characters occurs in a text.  It is scaled
by its naive Bayes log-count ratio, which tells how much more often toxic texts have it than
others, and a logistic regression learns how far to trust each scaled feature.  N-grams are
hashed into ``BUCKETS`` buckets per length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.ngrams import char_ngrams, chunks
from meterflow.llm.text import whole
from meterflow.session import work_folder

LENGTHS = (3, 4, 5, 6)
BUCKETS = 1 << 18
#: The model is fitted on at most this many labelled texts of each label.
SAMPLE = 4000
#: The regression sees the features that tell most about the label: those with the largest
#: log-count ratio times difference in frequency.
FEATURES = 1000
#: Strength of the regression's pull towards zero.
PENALTY = 0.05


def occurring(texts: list[str], features: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, n-gram) of every distinct hashed n-gram of each text.

    With ``features``, which gives a number for each n-gram or -1, only numbered ones are
    listed, by their numbers.
    """
    found = []
    for place, (text, gram) in enumerate(char_ngrams(texts, LENGTHS, BUCKETS)):
        gram += place * BUCKETS
        if features is not None:
            gram = features[gram]
            kept = np.flatnonzero(gram >= 0)
            text, gram = text[kept], gram[kept]
        found.append(text * np.int64(len(LENGTHS) * BUCKETS) + gram)
    both = np.sort(np.concatenate(found))
    return np.divmod(both[np.append(True, both[1:] != both[:-1])[:len(both)]], len(LENGTHS) * BUCKETS)


@dataclass(frozen=True)
class ToxicityModel:
    """N-grams with their weights, and an intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """A score from 0 to 1 for each text; higher means more likely toxic."""
        text, feature = occurring(texts, _numbered(self.grams))
        return 1 / (1 + np.exp(-np.bincount(text, self.weights[feature], len(texts)) - self.intercept))

    def score_batch(self, batch: pa.Array) -> pa.Array:
        """The score of each text in an Arrow array, of which only a chunk at a time is turned into strings."""
        parts = [self.scores(texts) for _, texts in chunks(batch)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    def score(self, text: Column | str) -> Column:
        """The score of a text column; a null text counts as empty."""
        return F.arrow_udf(self.score_batch, "double")(whole(text))


def _numbered(grams: np.ndarray) -> np.ndarray:
    numbers = np.full(len(LENGTHS) * BUCKETS, -1, np.int32)
    numbers[grams] = np.arange(len(grams))
    return numbers


def _regression(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on scaled presence features by gradient steps of adaptive size."""
    text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate(rows).astype(np.int64) if rows else np.empty(0, np.int64)
    weights, intercept = np.ones(len(ratios)), 0.0
    speed, past = np.zeros(len(ratios) + 1), np.zeros(len(ratios) + 1)
    for step in range(1, 301):
        margin = np.bincount(text, (weights * ratios)[feature], len(rows)) + intercept
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels
        slope = np.bincount(feature, error[text], len(ratios)) * ratios / len(rows) + PENALTY * weights / len(ratios)
        slope = np.append(slope, error.mean())
        past = 0.9 * past + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope ** 2
        change = 0.05 * past / (1 - 0.9 ** step) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
        weights, intercept = weights - change[:-1], intercept - change[-1]
    return weights * ratios, float(intercept)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic) marks with 0 or 1.

    Texts of either label are drawn by a hash of their id, ``SAMPLE`` at most; the model's
    intercept is then set for the labels' true shares.  Without texts of both labels the
    model gives every text the share of toxic labels, or 0 if there are none.
    """
    spark = docs.sparkSession
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1) and doc_id is not null")
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    shares = (totals.get(0, 0), totals.get(1, 0))
    if not all(shares):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 30.0 if shares[1] else -30.0)
    drawn = [labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for label in (0, 1)]
    path = work_folder(spark, "toxicity-sample")
    # At most 2 * SAMPLE ids.
    (docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
     .select("toxic", "text").write.parquet(path))
    sample = spark.read.schema("toxic int, text string").parquet(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, len(LENGTHS) * BUCKETS), np.int64)
        for batch in batches:
            toxic = batch.column(0).to_numpy()
            for start, texts in chunks(batch.column(1)):
                text, gram = occurring(texts)
                np.add.at(held, (toxic[start + text], gram), 1)
        grams = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(held[0, grams]), pa.array(held[1, grams])],
                                         names=["gram", "clean", "toxic"])

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = ((F.sum(label) + 1) / (sizes.get(n, 0) + 2) for n, label in ((1, "toxic"), (0, "clean")))
    ranked = (sample.mapInArrow(count, "gram bigint, clean bigint, toxic bigint").groupBy("gram")
              .agg(F.log(toxic / clean).alias("ratio"), (toxic - clean).alias("more"))
              .orderBy(F.desc(F.col("ratio") * F.col("more")), "gram").limit(FEATURES).collect())
    grams, ratios = np.array([r.gram for r in ranked], np.int64), np.array([r.ratio for r in ranked])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _numbered(grams)
        for batch in batches:
            for start, texts in chunks(batch.column(1)):
                text, feature = occurring(texts, features)
                own = np.split(feature[np.argsort(text, kind="stable")], np.cumsum(np.bincount(text, minlength=len(texts)))[:-1])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(own, pa.list_(pa.int64()))],
                                                 names=["toxic", "features"])

    rows = sample.mapInArrow(describe, "toxic int, features array<bigint>").toArrow()
    toxic = rows["toxic"].to_numpy().astype(float)
    weights, intercept = _regression([np.asarray(r, np.int64) for r in rows["features"].to_pylist()], toxic, ratios)
    odds = np.log(shares[1] / shares[0]) - np.log(max(toxic.sum(), 1) / max((1 - toxic).sum(), 1))
    return ToxicityModel(grams, weights, intercept + float(odds))
