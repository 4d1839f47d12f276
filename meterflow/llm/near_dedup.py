"""Group documents whose texts are nearly the same.

A text is the bag of its five-word shingles, each weighted by how often it occurs.  Weighted
MinHash signatures (see ``bag_minhash``) are cut into bands, and documents that agree on a
band share a bucket.  Bags that look alike are then compared in full, and documents whose
weighted Jaccard similarity reaches the threshold are linked.  A group is a set of documents
connected by links.

Documents with the same bag are collapsed first, so copies cost nothing further.  Within a
bucket, documents are first compared with the ``LEADERS`` best-connected members only, those
that share most buckets with others.  Copies that were edited apart stay closest to their
common source, so this joins nearly all of a large group.  Members that are still apart from
most of their bucket are then compared with every member of another group that they can be alike
with.  Two documents can be alike only if the rare shingles that both have, and the common ones,
make up enough of their texts.  Rare shingles are counted by joining on them, which is cheap as few
documents hold one.  Pairs left out are within one group already or cannot be alike, so no group
is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.bag_minhash import signatures
from meterflow.llm.components import connected_components
from meterflow.llm.ngrams import chunks, mix, word_shingles
from meterflow.session import work_folder

SIMILARITY = 0.8
BANDS = 24
ROWS = 5
LEADERS = 1
RARE = 16
_SIGNED = "doc_id bigint, length bigint, bag_a bigint, bag_b bigint, bands array<bigint>"


def bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, shingle, count) of the texts' distinct shingles, ordered by text."""
    text, shingle = word_shingles(texts)
    _, first, count = np.unique(mix(text.astype(np.uint64)) ^ shingle, return_index=True, return_counts=True)
    order = np.argsort(text[first], kind="stable")
    return text[first][order].astype(np.int64), shingle[first][order], count[order]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in chunks(batch.column(1)):
            text, shingle, count = bags(texts)
            signed = signatures(text, shingle, count, len(texts), BANDS * ROWS).reshape(len(texts), BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(texts), BANDS))
            for row in range(ROWS):
                band = mix(band + signed[:, :, row])
            weighed = mix(shingle) * count.astype(np.uint64)
            digests = []
            for salt in (np.uint64(1), np.uint64(2)):
                digest = np.zeros(len(texts), np.uint64)
                np.add.at(digest, text, mix(weighed + salt))
                digests.append(pa.array(digest.view(np.int64)))
            flat = pa.array(np.ascontiguousarray(band).reshape(-1).view(np.int64))
            offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(texts)), pa.array(np.bincount(text, count, len(texts)).astype(np.int64)),
                 *digests, pa.ListArray.from_arrays(offsets, flat)],
                names=["doc_id", "length", "bag_a", "bag_b", "bands"])


def similarity(a: list[str], b: list[str]) -> np.ndarray:
    """Weighted Jaccard similarity of the texts' shingle bags, pair by pair; 1 if both are empty."""
    text, shingle, count = bags(a + b)
    pair = text % len(a)
    total = np.bincount(pair, count, len(a))
    key = mix(pair.astype(np.uint64)) ^ shingle
    order = np.argsort(key, kind="stable")
    key, count, pair = key[order], count[order], pair[order]
    same = np.flatnonzero(key[1:] == key[:-1])
    shared = np.bincount(pair[same], np.minimum(count[same], count[same + 1]), len(a))
    return np.where(total > 0, shared / np.maximum(total - shared, 1), 1.0)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in chunks(batch.column(2)):
            others = [t or "" for t in batch.column(3).slice(start, len(texts)).to_pylist()]
            alike = pa.array(similarity(texts, others))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(texts)), batch.column(1).slice(start, len(texts)), alike],
                names=["a", "b", "similarity"])


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in chunks(batch.column(1)):
            text, shingle, count = bags(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(start + text)), pa.array(shingle.view(np.int64)), pa.array(count)],
                names=["doc_id", "shingle", "times"])


def rare_shingles(shingles: DataFrame, most: int = RARE) -> DataFrame:
    """The rows of (doc_id, shingle, times) whose shingle occurs in at most ``most`` of them."""
    common = shingles.groupBy("shingle").agg(F.count("*").alias("rows")).where(F.col("rows") > most)
    return shingles.join(common.select("shingle"), "shingle", "left_anti")


def pairs_sharing(rare: DataFrame, measured: DataFrame, threshold: float) -> DataFrame:
    """(a, b): the pairs of different parts that may be alike and share a rare shingle.

    ``measured`` lists (doc_id, part, outside, length, common): a document's number of shingles, and
    how many of them are common ones.  What two documents share is at most their shared rare
    shingles and the fewer common ones, and has to be ``least`` of their joint length.  A shingle
    that is rare joins only a few rows, so the work grows with their number.
    """
    least = threshold / (1 + threshold)
    known = rare.join(measured, "doc_id")
    one = known.where("outside").select("shingle", *[F.col(c).alias(f"one_{c}") for c in
                                                     ("doc_id", "part", "length", "common", "times")])
    shared = (one.join(known, "shingle").where("part != one_part")
              .groupBy("one_doc_id", "doc_id", "one_length", "length", "one_common", "common")
              .agg(F.sum(F.least("times", "one_times")).alias("shared")))
    return (shared.where(F.col("shared") + F.least("one_common", "common") + 1e-6
                         >= least * (F.col("one_length") + F.col("length")))
            .select(F.least("one_doc_id", "doc_id").alias("a"), F.greatest("one_doc_id", "doc_id").alias("b")).distinct())


def pairs_apart(located: DataFrame, threshold: float) -> DataFrame:
    """(a, b): the pairs in a common bucket that belong to different parts and may be alike by common shingles alone.

    ``located`` lists (bucket, doc_id, part, largest, length, common, buckets): a document's part and its
    bucket's largest one, its number of shingles, and how many of them are common ones.  Two alike documents share at least ``least`` of their joint length, which
    ``common`` has to allow.  That bounds the length of possible partners, and documents are
    joined by classes of length within these bounds.  A document edited so much that it has
    no possible partner is not joined at all, and neither is a largest part with itself.
    """
    least = threshold / (1 + threshold)
    step = lambda length: F.floor(F.log(length) * 20).cast("int")
    shortest, longest = F.col("length") * threshold - 0.5, F.col("common") / least - F.col("length") + 0.5
    outside = (located.where((F.col("part") != F.col("largest")) & (longest >= shortest))
               .select("bucket", F.col("doc_id").alias("one"), F.col("part").alias("own"),
                       F.col("length").alias("one_length"), F.col("common").alias("one_common"),
                       F.col("buckets").alias("one_buckets"), F.explode(F.sequence(step(F.greatest(shortest, F.lit(0.5))), step(longest))).alias("class")))
    possible = F.least("one_common", "common") + 1e-6 >= least * (F.col("one_length") + F.col("length"))
    # A pair that shares several buckets is made in the first of them only.
    here = F.array_min(F.array_intersect("one_buckets", "buckets")) == F.col("bucket")
    return (outside.join(located.withColumn("class", step(F.col("length"))), ["bucket", "class"])
            .where((F.col("part") != F.col("own")) & possible & here)
            .select(F.least("one", "doc_id").alias("a"), F.greatest("one", "doc_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """(doc_id, group_id, group_size): every document with the smallest id of its group.

    A document like no other is a group of its own.  Documents without words, null texts
    included, are copies of each other.  Rows that share an id count as one document; rows
    without an id are left out.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "near-duplicates")

    def save(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where(F.col("doc_id").isNotNull())
    signed = save(docs.mapInArrow(_sign, _SIGNED), "signatures")
    classes = signed.groupBy("bag_a", "bag_b").agg(F.min("doc_id").alias("first"))
    classes = save(signed.select("doc_id", "bag_a", "bag_b").join(classes, ["bag_a", "bag_b"])
                   .select("doc_id", "first"), "classes")

    firsts = classes.where("doc_id = first").select("doc_id").distinct()
    banded = signed.join(firsts, "doc_id").select("doc_id", F.explode("bands").alias("bucket")).distinct()
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = save(banded.join(sizes, "bucket"), "buckets")
    # The ids are stored first, so that Spark knows their size and moves no text if they are few.
    # The comparisons below read only the texts that share a bucket.
    texts = save(docs.join(save(shared.select("doc_id").distinct(), "sharing"), "doc_id"), "texts")
    lengths = save(signed.groupBy("doc_id").agg(F.min("length").alias("shortest"), F.max("length").alias("longest")),
                   "lengths")
    connected = shared.groupBy("doc_id").agg(F.sum("size").alias("shares"))
    best = Window.partitionBy("bucket").orderBy(F.desc("shares"), "doc_id")
    leaders = (shared.join(connected, "doc_id").select("bucket", "shares", "doc_id")
               .withColumn("place", F.row_number().over(best)).where(F.col("place") <= LEADERS)
               .select("bucket", F.col("doc_id").alias("leader")))
    pairs = save(shared.join(leaders, "bucket").where("doc_id != leader")
                 .select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b"))
                 .distinct(), "pairs")

    def near_in_length(candidates: DataFrame) -> DataFrame:
        """The pairs whose lengths allow the similarity at all."""
        side = lambda end: lengths.select(*[F.col(c).alias(f"{c}_{end}") for c in lengths.columns])
        return (candidates.join(side("a"), F.col("a") == F.col("doc_id_a")).join(side("b"), F.col("b") == F.col("doc_id_b"))
                .where((F.col("longest_a") + 0.5 >= threshold * F.col("shortest_b"))
                       & (F.col("longest_b") + 0.5 >= threshold * F.col("shortest_a"))).select("a", "b"))

    def linked(candidates: DataFrame, name: str) -> DataFrame:
        candidates = save(near_in_length(candidates), f"{name}-candidates")
        compared = (candidates.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
                    .join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
                    .select("a", "b", "text_a", "text_b")
                    .mapInArrow(_verify, "a bigint, b bigint, similarity double"))
        return save(compared.where(F.col("similarity") >= threshold).select("a", "b"), name)

    grouped = connected_components(linked(pairs, "links"))
    located = save(shared.join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                   .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("part")), "parts")
    split = (located.groupBy("bucket", "part").agg(F.count("*").alias("size"))
             .groupBy("bucket").agg(F.max_by("part", F.struct("size", "part")).alias("largest"),
                                    F.count("*").alias("parts")).where("parts > 1").drop("parts"))
    divided = save(located.join(split, "bucket"), "divided")
    outside = F.max(F.col("part") != F.col("largest")).alias("outside")
    members = save(divided.groupBy("doc_id", "part").agg(outside), "members")
    spread = save(texts.join(members.select("doc_id"), "doc_id").select("doc_id", "text")
                  .mapInArrow(_spread, "doc_id bigint, shingle bigint, times bigint"), "shingles")
    rare = save(rare_shingles(spread), "rare-shingles")
    held = rare.groupBy("doc_id").agg(F.sum("times").alias("rare"))
    # Rows that share an id may hold different texts; all their shingles count as common.
    rows = signed.groupBy("doc_id").agg(F.collect_set("length").alias("lengths"), F.count("*").alias("rows"))
    own = F.when(F.col("rows") == 1, F.coalesce("rare", F.lit(0))).otherwise(0)
    measured = save(members.join(rows, "doc_id").join(held, "doc_id", "left")
                    .select("doc_id", "part", "outside", own.alias("own"), F.explode("lengths").alias("length"))
                    .select("doc_id", "part", "outside", "length", (F.col("length") - F.col("own")).alias("common")),
                    "measured")
    buckets = divided.groupBy("doc_id").agg(F.collect_set("bucket").alias("buckets"))
    by_common = pairs_apart(divided.join(measured.drop("part", "outside").join(buckets, "doc_id"), "doc_id"), threshold)
    apart = save(by_common.union(pairs_sharing(rare, measured, threshold)).distinct().join(pairs, ["a", "b"], "left_anti"),
                 "pairs-apart")
    part = located.select("doc_id", "part").distinct()
    bridges = (linked(apart, "links-apart")
               .join(part.withColumnsRenamed({"doc_id": "a", "part": "part_a"}), "a")
               .join(part.withColumnsRenamed({"doc_id": "b", "part": "part_b"}), "b")
               .select(F.col("part_a").alias("a"), F.col("part_b").alias("b")))
    whole = connected_components(bridges).withColumnsRenamed({"node": "part", "component": "whole"})
    joined = part.join(whole, "part", "left").select("doc_id", F.coalesce("whole", "part").alias("group"))
    result = save(classes.join(joined, classes["first"] == joined["doc_id"], "left")
                  .groupBy(classes["doc_id"]).agg(F.min(F.coalesce("group", "first")).alias("group_id")), "groups")
    members = result.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return result.join(members, "group_id").select("doc_id", "group_id", "group_size")


def keep_one_of_each(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The documents without near-copies: of each group, the one with the smallest id stays.

    All columns stay, and so do rows without an id.
    """
    copies = near_duplicates(docs, threshold).where("doc_id != group_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
