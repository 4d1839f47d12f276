"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch holds the ``k`` smallest distinct hashes of a text's five-word shingles, sorted.
Two sketches tell how alike their texts are, how much of one lies in the other, and how
many distinct shingles a text has.  The sketch of a union of texts follows from the sketches
of its parts, so parts can be fingerprinted apart and merged later.

A null or empty text has an empty sketch.  Equal texts have equal sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.text import SHINGLE_WORDS, let, shingles, whole

SKETCH_SIZE = 128


def sketch(text: Column | str, k: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The text's ``k`` smallest distinct shingle hashes, in ascending order."""
    return F.slice(F.sort_array(F.array_distinct(shingles(whole(text), words))), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of either text that both have, 0 to 1.

    Two texts without words are alike; one without words is unlike any other.
    """
    def share(smallest: Column) -> Column:
        both = F.size(F.array_intersect(F.array_intersect(a, b), smallest))
        return F.when(F.size(smallest) == 0, 1.0).otherwise(both / F.size(smallest))

    return let(F.slice(F.sort_array(F.array_union(a, b)), 1, k), share)


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact for fewer than ``k``."""
    largest = (F.get(a, F.lit(k - 1)).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / largest)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has, 0 to 1."""
    alike, own, other = resemblance(a, b, k), distinct_shingles(a, k), distinct_shingles(b, k)
    shared = alike * (own + other) / (1 + alike)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / own, F.lit(1.0)))


def merge_sketches(parts: DataFrame, keys: Sequence[str], column: str = "sketch",
                   k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per group of ``keys``: that of all its parts' shingles together.

    Repeated hashes are removed and each task keeps at most ``k`` hashes of a group before
    the shuffle, so one group may hold any share of the rows.  A group whose parts are all
    empty gets an empty sketch.  Null keys are a group.
    """
    smallest = Window.partitionBy(*keys).orderBy(F.col("_hash").asc_nulls_last())
    hashes = parts.select(*keys, F.explode_outer(column).alias("_hash")).distinct()
    return (hashes.withColumn("_place", F.row_number().over(smallest)).where(F.col("_place") <= k)
            .groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column)))


def as_text(sketched: Column) -> Column:
    """The sketch as one string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.hex(h), 16, "0")), "")
