"""Remove lines that many documents share.

Line hashes are kept in sorted runs, each with the number of documents that hold the line.
A new batch of documents is joined against the runs: lines already known to be frequent need
no more counting and are left out, and the rest become a run of their own.  Whenever
``FAN_OUT`` runs of one level have gathered, they are merged into one run of the next level,
which sums their counts.  A corpus can so be extended batch by batch without counting the
earlier documents again.

Two lines are the same if they are equal once the ASCII white space at both ends is removed
and the letters A to Z are lower-cased.  Blank lines are never removed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.text import row_key, whole
from meterflow.session import work_folder

MIN_DOCUMENTS = 10
BATCH_BITS = 2
FAN_OUT = 3
_RUN = "line bigint, documents bigint"


def line_key(line: Column) -> Column:
    """Hash of the stripped and lower-cased line; null for a blank one."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    # On ASCII text lower() touches A to Z only, and is much faster than translate().
    lowered = (F.when(F.length(bare) == F.octet_length(bare), F.lower(bare))
               .otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)))
    return F.when(bare != "", F.xxhash64(lowered))


class LineRuns:
    """Runs of (line, documents) under ``folder``, by level."""

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS):
        self.spark, self.folder, self.min_documents = spark, folder, min_documents
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written:05d}"
        self.written += 1
        counts.sort("line").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(_RUN).parquet(*paths)

    def _total(self, paths: list[str]) -> DataFrame:
        return self._read(paths).groupBy("line").agg(F.sum("documents").alias("documents"))

    def add(self, counts: DataFrame) -> None:
        """File a batch's (line, documents), without lines that a run shows to be frequent."""
        if paths := [path for level in self.levels for path in level]:
            settled = self._read(paths).where(F.col("documents") >= self.min_documents)
            counts = counts.join(settled, "line", "left_anti")
        self._write(counts, 0)
        for level, paths in enumerate(self.levels):
            if len(paths) >= FAN_OUT:
                self.levels[level] = []
                self._write(self._total(paths), level + 1)

    def frequent(self) -> DataFrame:
        """The lines found in at least ``min_documents`` documents of all batches."""
        paths = [path for level in self.levels for path in level]
        return self._total(paths).where(F.col("documents") >= self.min_documents).select("line")


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                        folder: str | None = None) -> DataFrame:
    """The documents with every line removed that at least ``min_documents`` of them hold.

    All columns stay; ``text`` is the remaining lines, and ``n_lines`` and ``n_dropped``
    count the lines before removal and the removed ones, unless ``docs`` has columns of these names.  A null or empty text is one blank
    line and comes back empty.  Each row counts as one document, repeated rows too.  An empty
    table gives an empty result.

    The documents are dealt into batches by their content and added to the runs one after
    the other.  A document's line hashes are computed once and stored; the texts are read
    again for the result only.  ``folder`` takes the runs and the stored hashes; it defaults
    to a new one in the shared working folder.
    """
    spark = docs.sparkSession
    folder = folder or work_folder(spark, "line-runs")
    # Two independent hashes tell rows apart; one would mix up two of ten billion documents.
    key, check = row_key("doc_id", "text"), F.xxhash64("text", "doc_id", F.lit(1))
    hashed = F.transform(F.split(whole("text"), "\n"), line_key)
    batch = F.shiftrightunsigned(key, 64 - BATCH_BITS).cast("int")
    (docs.select(key.alias("_row"), check.alias("_check"), hashed.alias("_lines"), batch.alias("_batch"))
     .write.parquet(f"{folder}/hashes"))
    stored = (spark.read.schema("_row bigint, _check bigint, _lines array<bigint>, _batch int")
              .parquet(f"{folder}/hashes"))

    lines = F.explode(F.array_distinct(F.array_compact("_lines"))).alias("line")
    (stored.select("_batch", lines).groupBy("_batch", "line").agg(F.count("*").alias("documents"))
     .write.parquet(f"{folder}/counts"))
    counts = spark.read.schema(f"_batch int, {_RUN}").parquet(f"{folder}/counts")
    runs = LineRuns(spark, f"{folder}/runs", min_documents)
    for batch in range(1 << BATCH_BITS):
        runs.add(counts.where(F.col("_batch") == batch).drop("_batch"))

    # Stored first, the frequent lines have a known size: Spark sends them to the documents, or
    # splits the rows of a very common line over several tasks.
    runs.frequent().write.parquet(f"{folder}/frequent")
    frequent = spark.read.schema("line bigint").parquet(f"{folder}/frequent")
    dropped = (stored.select("_row", "_check", F.posexplode("_lines").alias("place", "line")).join(frequent, "line")
               .groupBy("_row", "_check").agg(F.collect_set("place").alias("_dropped")))
    joined = (docs.withColumns({"_row": key, "_check": check, "_split": F.split(whole("text"), "\n")})
              .join(dropped, ["_row", "_check"], "left"))
    places = F.array_except(F.sequence(F.lit(0), F.size("_split") - 1), "_dropped")
    kept = F.when(F.col("_dropped").isNull(), F.col("_split")).otherwise(
        F.transform(places, lambda place: F.get("_split", place)))
    added = {"n_lines": F.size("_split").cast("bigint"), "n_dropped": F.when(F.col("_dropped").isNull(), 0)
             .otherwise(F.size("_dropped")).cast("bigint")}
    return joined.select(
        *[F.array_join(kept, "\n").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        *[value.alias(name) for name, value in added.items() if name not in docs.columns])
