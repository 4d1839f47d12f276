"""Column expressions over whole texts, evaluated by Spark itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The text's words, cut at white space."""
    return F.array_remove(F.split(text, r"\s+"), "")


def runs(tokens: Column, length: int) -> Column:
    """A hash of every run of ``length`` tokens; fewer tokens are one run, none give none."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - length, F.lit(0)))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(length)]))
    return F.when(F.size(tokens) > 0, hashes).otherwise(F.array().cast("array<bigint>"))


def shingles(text: Column, length: int = SHINGLE_WORDS) -> Column:
    """Hashes of the text's runs of ``length`` lower-cased words, repeats included."""
    return let(words(F.lower(text)), lambda tokens: runs(tokens, length))


def _sums(values: Column) -> Column:
    empty = F.array().cast("array<int>")
    return F.aggregate(values, empty, lambda sums, v: F.concat(
        sums, F.array(F.coalesce(F.element_at(F.when(F.size(sums) > 0, sums), -1), F.lit(0)) + v)))


def running_sums(values: Column) -> Column:
    """The sums of the array's first one, two, three and more whole numbers.

    Every step of an aggregate copies the sums so far, so long arrays are added up in blocks.
    """
    def blocks(values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(values))).cast("int")
        cut = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / width).cast("int")),
                          lambda b: _sums(F.slice(values, b * width + 1, width)))
        return F.when(F.size(values) > 0, let(cut, join)).otherwise(F.array().cast("array<int>"))

    def join(inner: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), _sums(F.transform(inner, lambda b: F.element_at(b, -1))))
        return F.flatten(F.transform(F.arrays_zip(inner.alias("sums"), before.alias("before")), lambda b: F.transform(
            F.coalesce(b["sums"], F.array().cast("array<int>")), lambda s: s + b["before"])))

    return let(values, blocks)


def row_key(*columns: Column | str) -> Column:
    """A 64-bit key for joining what was found in a row back to it.

    Rows that share a key must be free to share what was found: equal rows always do, and
    the callers' results stay right should two different rows ever meet.
    """
    return F.xxhash64(*columns)
