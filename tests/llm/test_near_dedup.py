"""Near-copy groups against an all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from meterflow.llm import near_dedup
from meterflow.llm.bag_minhash import signatures
from meterflow.llm.components import connected_components
from meterflow.llm.near_dedup import bags, keep_one_of_each, near_duplicates, similarity
from tests.llm.texts import ODD, documents, prose


def bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def alike(a, b):
    union = sum((a | b).values())
    return sum((a & b).values()) / union if union else 1.0


def groups(texts, threshold=0.8):
    found, bagged = list(range(len(texts))), [bag(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            if found[i] != found[j] and alike(bagged[i], bagged[j]) >= threshold:
                low, high = sorted((found[i], found[j]))
                found = [low if f == high else f for f in found]
    return found


def edited(text, share, seed):
    draw = random.Random(seed)
    return " ".join(f"new{draw.random()}" if draw.random() < share else w for w in text.split(" "))


def test_similarity_is_exact():
    texts = [*(t or "" for t in ODD), prose(1, 200), edited(prose(1, 200), 0.03, 1), "a b c " * 40, "a b c " * 50]
    first, second = texts, texts[1:] + texts[:1]
    assert similarity(first, second) == pytest.approx([alike(bag(a), bag(b)) for a, b in zip(first, second, strict=True)])


def test_signatures_estimate_weighted_similarity():
    texts = ["a b c d e " * 40 + prose(4, 300), "a b c d e " * 90 + prose(4, 300), prose(4, 300), "one two"]
    text, shingle, count = bags(texts)
    signed = signatures(text, shingle, count, len(texts), 4096)
    for i in range(len(texts)):
        for j in range(i):
            exact = alike(bag(texts[i]), bag(texts[j]))
            assert np.mean(signed[i] == signed[j]) == pytest.approx(exact, abs=0.04)


@pytest.mark.parametrize("leaders", [0, near_dedup.LEADERS])
def test_groups_equal_all_pairs(spark, monkeypatch, leaders):
    """Also when no bucket has leaders, so that every link is left to the second comparison."""
    monkeypatch.setattr(near_dedup, "LEADERS", leaders)
    texts = [*ODD, *[prose(i, 80) for i in range(40, 70)]]
    texts += [edited(prose(i % 4, 400), 0.012 * (i % 3), i) for i in range(60)] + [prose(1, 3000).upper()]
    got = {r.doc_id: r.group_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == groups(texts)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [(7, "a b"), (3, "A  b"), (9, "c d"), (None, "a b"), (9, "c d")])
    assert sorted((r.doc_id or 0, r.text) for r in keep_one_of_each(docs).collect()) == [
        (0, "a b"), (3, "A  b"), (9, "c d"), (9, "c d")]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 800)]
    links = spark.createDataFrame(chain + star + [(2, 1), (2, 1), (4, 4)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 800)}, 1: 1, 2: 1}
    assert connected_components(links.limit(0)).count() == 0
