"""Proofs against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from meterflow.llm import merkle
from tests.llm.texts import ODD, SCHEMA


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def table(spark, sizes):
    texts = [*ODD, "some text"]
    rows = [(None if lang == "it" and not i else 10_000_000_000_000_000 * (lang == "de") + i,
             texts[i % len(texts)], lang, "web", i) for lang, size in sizes.items() for i in range(size)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


# Sizes around one superblock, a single row, and a row without a group.
@pytest.mark.parametrize("sizes", [
    {"en": 9, None: 1, "de": 8, "it": 73, "É": 2}, {"en": 1}, {"de": merkle.BLOCK + 1, "en": merkle.BLOCK, "fr": 1}])
def test_tree_and_proofs(spark, sizes):
    rows, docs = table(spark, sizes)
    columns = ["doc_id", "lang", "text"]
    found = merkle.prove(docs.selectExpr("*", "if(n_chars = 3, 'changed', text) as now"), columns,
                         found={"text": "now"}).collect()
    leaves = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        leaves.setdefault(row[2], []).append(leaf((row[0], row[2], row[1])))
    subroots = {lang: top(nodes) for lang, nodes in leaves.items()}
    root = top([subroots[lang] for lang in sorted(leaves, key=lambda v: (v is not None, (v or "").encode()))])
    assert sorted(r.leaf for r in found) == sorted(n for nodes in leaves.values() for n in nodes)
    assert {r.root for r in found} == {root} and {r.subroot for r in found} == set(subroots.values())
    assert {r.doc_id for r in found} == {r[0] for r in rows}
    assert all(merkle.fold(r.leaf, r.before, r.after) == root for r in found)
    assert sum(r.folded_root != root for r in found) == sum(r[4] == 3 for r in rows)


def test_repeated_rows_and_empty_table(spark):
    row = (1, "same", "en", "web", 4)
    docs = spark.createDataFrame([row] * 20, SCHEMA)
    found = merkle.prove(docs, ["doc_id", "text"]).collect()
    assert len(found) == 20 and {r.root for r in found} == {top([leaf((1, "same"))] * 20)}
    assert merkle.prove(docs.where("false"), ["doc_id", "text"]).count() == 0
