"""Pair each row with the next one in the order of a key, without sorting in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_RANGES = 4000


def _range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are at or below the key, searched in two steps."""
    step = max(1, int(len(bounds) ** 0.5))
    parts = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    longs = lambda values: F.array(*map(F.lit, values)).cast("array<bigint>")
    below = lambda values: F.size(F.filter(values, lambda b: b <= key))
    part = below(longs([p[0] for p in parts]))
    inside = F.get(F.array(*[longs(p) for p in parts]), part - 1)
    return F.when(part == 0, 0).otherwise((part - 1) * step + below(inside))


def with_next(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Add ``next_<column>`` from the row that follows in ascending order of the whole number ``key``.

    The last row is followed by the first, and a single row by itself.  Rows without a key
    come before all others; rows that share one follow each other by their ``columns``.

    The key's range is cut at values found in the data, so ranges hold about as many rows
    each.  A range ends with a copy of the row that opens the next one.
    """
    lowest = -(1 << 63)
    place = F.coalesce(F.col(key).cast("bigint"), F.lit(lowest))
    ranges = min(MAX_RANGES, 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = F.percentile_approx(place, [i / ranges for i in range(1, ranges)], 10 * MAX_RANGES)
    first, found = rows.agg(F.min(place), cuts).first()
    if first is None:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    bounds = sorted(set(found) - {first})
    last = len(bounds)
    own = _range_of(place, bounds) if bounds else F.lit(0)
    copy = lambda r, order: F.struct(r.cast("int").alias("range"), F.lit(order).alias("order"))
    homes = [F.array(copy(own, 0)),
             F.when(place == first, F.array(copy(F.lit(last), 2))).otherwise(F.array())]
    if bounds:
        opens = F.get(F.array(*map(F.lit, bounds)).cast("array<bigint>"), own - 1) == place
        homes.append(F.when(opens, F.array(copy(own - 1, 1))).otherwise(F.array()))
    placed = rows.withColumn("_home", F.explode(F.concat(*homes)))
    following = Window.partitionBy("_home.range").orderBy("_home.order", place, *columns)
    ahead = placed.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns])
    return ahead.where(F.col("_home.order") == 0).drop("_home")
