"""Groups of equal texts against a plain dictionary."""

from __future__ import annotations

import hashlib
import string

import pytest

from meterflow.llm.exact_dedup import drop_copies, find_copies
from tests.llm.texts import ODD, SCHEMA, documents

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Half of the texts are the same, and letters beyond A to Z keep their case.
TEXTS = [*ODD, *["Common Text"] * 60, "common text", "ÄRGER Über", "Ärger über", "ärger über", "K", "k", "K", "A" * 100_000]


def groups(texts):
    found = {}
    for i, text in enumerate(texts):
        found.setdefault((text or "").translate(LOWER), []).append(i)
    return found


@pytest.mark.parametrize("largest, run_rows", [(True, 1 << 16), (False, 1 << 16), (True, 1), (False, 4)])
def test_copies_equal_a_dictionary(spark, largest, run_rows):
    docs = documents(spark, TEXTS, partitions=13)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest)
           for r in find_copies(docs, keep_largest=largest, run_rows=run_rows).collect()}
    keep = max if largest else min
    assert got == {i: (keep(ids), len(ids), i == keep(ids), hashlib.sha256(text.encode()).hexdigest())
                   for text, ids in groups(TEXTS).items() for i in ids}


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a", None, None, 1), (1, "a", None, None, 1), (None, "A", "en", None, 1), (None, None, None, None, None),
            (None, "", None, "web", 0), (7, "b", "en", "web", 1)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], f"{SCHEMA}, digest string").repartition(3)
    found = find_copies(docs)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "digest"]
    assert found.where("kept").count() == 3 and found.count() == 6
    kept = drop_copies(docs, keep_largest=True)
    assert kept.schema == docs.schema
    assert sorted((r.text or "").lower() for r in kept.collect()) == ["", "a", "b"]
    assert {r.doc_id for r in kept.where("text is not null and text != ''").collect()} == {1, 7}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert find_copies(docs).count() == 0 and drop_copies(docs).count() == 0
