"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import work_folder

MAX_ROUNDS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): each linked node with the smallest node it is connected to.

    ``links`` has two whole-number columns, ``a`` and ``b``, in any order and with repeats.
    Every round points the larger neighbours of each node at its smallest one, and then the
    node itself, which halves long chains and keeps a node with very many links from being
    gathered in one place.  Rounds are written to the shared working folder, so a lost
    executor costs no more than one of them.
    """
    spark = links.sparkSession
    folder = work_folder(spark, "components")
    edge = "a bigint, b bigint"

    def smallest_first(pairs: DataFrame) -> DataFrame:
        return (pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a != b").distinct())

    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def save(pairs: DataFrame, name: str) -> DataFrame:
        pairs.write.parquet(f"{folder}/{name}")
        return spark.read.schema(edge).parquet(f"{folder}/{name}")

    current = save(smallest_first(links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint"))), "links")
    before = state(current)
    for number in range(MAX_ROUNDS):
        both = current.union(current.select("b", "a"))
        large = (both.join(lowest(both), "a")
                 .where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        large = smallest_first(large)
        low = lowest(large)
        small = (large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))))
        current = save(smallest_first(small), f"round-{number}")
        after = state(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"the links did not settle in {MAX_ROUNDS} rounds")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
