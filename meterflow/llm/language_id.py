"""Recognise the language of texts by comparing their character n-grams with example texts.

Two texts are as similar as the number of different n-grams of one to four characters that
both have, relative to what each has: the blended-spectrum presence kernel.  A kernel ridge
regression per language, one against the rest, learns from labelled texts.  Its kernel is
approximated by the similarities to ``LANDMARKS`` example texts.

A text's score is a weighted sum of its similarities to the landmarks.  Each similarity is a
product of two rows of n-gram presences, so the landmarks and their weights fold into one
matrix of n-grams by languages, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.ngrams import char_ngrams, chunks
from meterflow.llm.text import whole

LENGTHS = (1, 2, 3, 4)
BUCKETS = 1 << 13
LANDMARKS = 256
#: The model is fitted on at most this many labelled texts of each language.
SAMPLE = 300
RIDGE = 1e-2
#: Texts scored at once; their presences then stay small enough for the processor's cache.
BLOCK = 24
UNKNOWN = "und"


def presences(texts: list[str]) -> np.ndarray:
    """One row per text: 1 for every hashed n-gram it has, 0 for others."""
    width = len(LENGTHS) * BUCKETS
    held = np.zeros(len(texts) * width, np.float32)
    for place, (text, gram) in enumerate(char_ngrams(texts, LENGTHS, BUCKETS)):
        held[text * np.int64(width) + (gram + place * BUCKETS)] = 1
    return held.reshape(len(texts), width)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1), dtype=np.float32)


def fit(rows: np.ndarray, labels: np.ndarray, languages: int) -> np.ndarray:
    """The matrix of n-grams by languages, from texts' presences and their language numbers."""
    rows = _unit(rows)
    landmarks = rows[np.linspace(0, len(rows) - 1, min(LANDMARKS, len(rows))).astype(int)]
    kernel, own = rows @ landmarks.T, landmarks @ landmarks.T
    left = kernel.T @ kernel + RIDGE * (own + np.eye(len(own), dtype=np.float32))
    weights = np.linalg.solve(left.astype(np.float64), kernel.T @ np.eye(languages)[labels])
    return (landmarks.T @ weights).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    matrix: np.ndarray

    def predict_texts(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Each text's language and a score from 0 to 1; ``und`` and 0 for texts without letters."""
        lettered = np.array([any(map(str.isalpha, text)) for text in texts], bool)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        rows = presences(texts)
        scores = rows @ self.matrix / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
        best = scores.argmax(axis=1)
        names = [self.languages[b] if known else UNKNOWN for b, known in zip(best, lettered, strict=True)]
        return names, np.where(lettered, scores.max(axis=1).clip(0, 1), 0).astype(float)

    def predict(self, text: Column | str) -> Column:
        """(lang, score) of a text column; a null text has no letters."""
        @F.pandas_udf("lang string, score double")
        def predicted(column: pd.Series) -> pd.DataFrame:
            parts = [pd.DataFrame(dict(zip(("lang", "score"), self.predict_texts(texts), strict=True)))
                     for _, texts in chunks(pa.array(column, pa.large_string()), BLOCK)]
            return pd.concat(parts) if parts else pd.DataFrame({"lang": [], "score": []})

        return predicted(whole(text))


def train(docs: DataFrame) -> LanguageModel:
    """Learn from documents with ``text`` and a non-null ``lang``.

    Texts are drawn by a hash of their id, ``SAMPLE`` at most per language.  Only their
    n-gram presences reach the driver, a few kilobytes per text.  Without labelled documents
    the model answers ``und``.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = (docs.where("lang is not null and doc_id is not null").select("doc_id", "lang")
             .withColumn("place", F.row_number().over(first)).where(F.col("place") <= SAMPLE).select("doc_id"))
    # At most SAMPLE ids per language.
    sample = docs.select("doc_id", "lang", "text").where("lang is not null").join(F.broadcast(drawn.distinct()), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(batch.column(1), BLOCK):
                packed = np.packbits(presences(texts).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)),
                                                  pa.array([row.tobytes() for row in packed], pa.binary())],
                                                 names=["lang", "grams"])

    rows = sample.select("lang", "text").mapInArrow(describe, "lang string, grams binary").toArrow()
    rows = rows.sort_by([("grams", "ascending")])  # an order that mixes languages and never changes
    languages = sorted(set(rows["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.empty((0, 0), np.float32))
    packed = np.frombuffer(b"".join(rows["grams"].to_pylist()), np.uint8).reshape(len(rows), -1)
    numbers = np.array([languages.index(lang) for lang in rows["lang"].to_pylist()])
    return LanguageModel(languages, fit(np.unpackbits(packed, axis=1).astype(np.float32), numbers, len(languages)))
