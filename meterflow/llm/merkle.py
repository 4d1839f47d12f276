"""Manifest of a dataset as a hash tree, with a proof for every row.

A row's leaf is the digest of its columns.  The leaves of each group, such as a language, are
put in order and hashed eight at a time, level by level, until one node is left.  The groups'
nodes are hashed in the same way into the root, which stands for the whole dataset.  A row's
proof is the list of its siblings on the way up: with it, anyone can check one row against the
root without the other rows.

The tree is cut into superblocks of ``ARITY ** BLOCK_LEVELS`` neighbouring nodes.  On the way
up, each superblock is reduced to its top node, and the top nodes form the next layer.  On the
way down, each superblock's nodes meet the part of the proof that lies outside of it.  That
part is one row, so a task holds one superblock at a time, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import work_folder

ARITY = 8
BLOCK_LEVELS = 4
BLOCK = ARITY ** BLOCK_LEVELS


def leaf(columns: Sequence[str | Column]) -> Column:
    """SHA-256 over each value's UTF-8 length, a colon and its text; a null is a single ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], tree_size: int) -> list[list[str]]:
    """A superblock's nodes and the levels above them.

    A tree that is one superblock is reduced to its last node.  In a larger one, every superblock
    is reduced by the same number of levels.
    """
    levels = [nodes]
    while len(levels) <= BLOCK_LEVELS if tree_size > BLOCK else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def _top(block: pd.DataFrame) -> pd.DataFrame:
    """The superblock's top node, with the number of such nodes in its tree."""
    block = block.sort_values("place")
    first, size = block.iloc[0], int(block["size"].iat[0])
    return pd.DataFrame({"below": [first["tree"]], "below_block": [first["block"]],
                         "node": _levels(block["node"].tolist(), size)[-1], "size": [-(-size // BLOCK)]})


def _siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """What stands before and after the node, and each node above it, in its run; one text a level."""
    before, after = [], []
    for level in levels[:-1]:
        start = place - place % ARITY
        before.append("".join(level[start:place]))
        after.append("".join(level[place + 1:start + ARITY]))
        place //= ARITY
    return before, after


def fold(node: str, before: Sequence[str], after: Sequence[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for left, right in zip(before, after):
        node = _hash(left + node + right)
    return node


def _prove(block: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
    """Each node's proof: its siblings in the superblock, then the part outside, one row."""
    block = block.sort_values("place")
    levels = _levels(block["node"].tolist(), int(block["size"].iat[0]))
    above = outside.iloc[0]
    proofs = [_siblings(levels, i) for i in range(len(block))]
    return block.assign(before=[before + list(above["before"]) for before, _ in proofs],
                        after=[after + list(above["after"]) for _, after in proofs],
                        subroot=above["subroot"], root=above["root"])


_PROOF = "before array<string>, after array<string>, subroot string, root string"
_INNER = f"below string, below_block bigint, node string, {_PROOF}"
_LEAVES = f"key string, node string, {_PROOF}, folded_root string"


def _prove_inner(block: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
    return _prove(block, outside)[["below", "below_block", "node", "before", "after", "subroot", "root"]]


def _prove_leaves(block: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
    proved = _prove(block, outside)
    found = proved["found"].where(proved["found"].notna(), proved["node"])
    proved["folded_root"] = [fold(*row) for row in zip(found, proved["before"], proved["after"])]
    return proved[["key", "node", "before", "after", "subroot", "root", "folded_root"]]


def _in_order(nodes: DataFrame, order: list[str], path: str) -> DataFrame:
    """Add each node's ``place`` in its tree, from 0, and the tree's ``size``, without one task per tree."""
    (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(path))
    stored = nodes.sparkSession.read.parquet(path).withColumn("part", F.shiftright("at", 33))
    # A tree has one row per partition here.
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("nodes"))
             .select("tree", "part", F.sum("nodes").over(tree).alias("size"),
                     (F.coalesce(F.sum("nodes").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (stored.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
            .drop("at", "part", "shift"))


def prove(docs: DataFrame, columns: Sequence[str], group: str = "lang", order: str = "doc_id",
          found: Mapping[str, str] | None = None) -> DataFrame:
    """Every row's leaf and proof, the node of its group, the root, and where the row as found leads.

    Columns: ``order``, ``leaf``, ``before`` and ``after`` (the siblings' digests on each level from
    the leaf up, joined), ``subroot``, ``root``, ``folded_root``.  ``found`` maps some of
    ``columns`` to columns with the values as they are now; ``folded_root`` differs from ``root``
    if one of them has changed.  A level without siblings is a pair of empty texts, and a row that
    is alone has no levels.

    A group's rows are ordered by ``order``, nulls first, and ties by their leaves.  Groups are
    ordered by their UTF-8 bytes, null first.  Repeated rows have a leaf each.  An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "hash-tree")

    def save(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    now = {c: (found or {}).get(c, c) for c in columns}
    changed = F.lit(False)
    for recorded, current in now.items():
        changed = changed | ~F.col(recorded).eqNullSafe(F.col(current))
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = save(docs.select(tree.alias("tree"), F.col(order).alias("key"), leaf(columns).alias("node"),
                              F.when(changed, leaf(list(now.values()))).alias("found"),
                              F.monotonically_increasing_id().alias("row")), "leaves")
    key_type = leaves.schema["key"].dataType
    block = F.floor(F.col("place") / BLOCK).alias("block")
    layer = _in_order(leaves, ["key", "node", "row"], f"{folder}/ordered-leaves")
    layer = layer.select("tree", block, "place", "size", F.col("key").cast("string"), "node", "found")

    layers, groups = [layer], 0
    while True:
        tops = save(layer.select("tree", "block", "place", "size", "node").groupBy("tree", "block")
                    .applyInPandas(_top, "below string, below_block bigint, node string, size bigint"),
                    f"tops-{len(layers)}")
        size = tops.agg(F.max("size")).first()[0] or 0
        if size > 1:
            layer = tops.select(F.col("below").alias("tree"), F.floor(F.col("below_block") / BLOCK).alias("block"),
                                F.col("below_block").alias("place"), "size", "below", "below_block", "node")
        elif not groups:
            groups = len(layers)
            named = tops.select(F.lit("").alias("tree"), "below", "below_block", "node")
            layer = _in_order(named, ["below"], f"{folder}/ordered-groups").select(
                "tree", block, "place", "size", "below", "below_block", "node")
        else:
            break
        layers.append(layer)

    nothing = F.array().cast("array<string>")
    outside = tops.select("below", "below_block", nothing.alias("before"), nothing.alias("after"),
                          F.lit("").alias("subroot"), F.col("node").alias("root"))
    for number in reversed(range(len(layers))):
        if number == groups - 1:
            outside = outside.withColumn("subroot", F.col("node"))
        outside = outside.select(F.col("below").alias("tree"), F.col("below_block").alias("block"),
                                 "before", "after", "subroot", "root")
        step, schema = (_prove_inner, _INNER) if number else (_prove_leaves, _LEAVES)
        outside = (layers[number].groupBy("tree", "block").cogroup(outside.groupBy("tree", "block"))
                   .applyInPandas(step, schema))
    return outside.select(F.col("key").cast(key_type).alias(order), F.col("node").alias("leaf"), "before", "after",
                          "subroot", "root", "folded_root")
