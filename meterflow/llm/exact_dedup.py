"""Find documents with equal texts by merging sorted runs of digests in a tree.

Each partition of the documents is a run: its texts' SHA-256 digests, each with the row that
stays and the number of copies.  In every round, ``FAN_IN`` neighbouring runs exchange their
entries and are merged into one, until a single run spans all documents.  Digests are
compared in full, and a digest keeps one entry per run, so a text that fills a third of the
corpus is a few entries from the first merge on.

The answer returns the same way: it goes to each first run that holds the text, and from there
to that run's documents.  No step gathers all copies of a text in one place.

Two texts are equal if they are the same once the letters A to Z are lower-cased.  A null
text is an empty one.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.text import whole
from meterflow.session import work_folder

RUN_ROWS = 1 << 16
FAN_IN = 8


def normalised(text: Column | str) -> Column:
    """The text with A to Z lower-cased and all other characters as they are."""
    text = whole(text)
    # On ASCII text lower() touches A to Z only, and is much faster than translate().
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def _merge_runs(entries: DataFrame, keep_largest: bool) -> DataFrame:
    """One entry per digest and run: the row that stays, and the number of copies."""
    best = F.max("stays") if keep_largest else F.min("stays")
    return entries.groupBy("digest", "run").agg(best.alias("stays"), F.sum("copies").alias("copies"))


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                keep_largest: bool = False, run_rows: int = RUN_ROWS) -> DataFrame:
    """(id, keep_id, group_size, kept, digest): every row with the id of the copy that stays.

    Of equal texts the row with the smallest id stays, or with the largest if ``keep_largest``.
    Just one row of a group is ``kept``: of rows that share the id as well, it is one of them.
    A row without an id counts as the smallest.  ``digest`` is the SHA-256 of the normalised
    text.  Other columns are not read.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "exact-copies")
    row = F.struct(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"))
    (docs.select(row.alias("own"), F.unhex(F.sha2(normalised(text_column), 256)).alias("digest"))
     .write.parquet(f"{folder}/digests"))
    digests = spark.read.parquet(f"{folder}/digests")
    rounds = max(1, math.ceil(math.log(max(digests.count(), 1) / run_rows, FAN_IN)))
    # The upper bits of a row's number tell its partition.
    partition = F.shiftright("own.row", 33)
    digests = digests.withColumn("run", F.pmod(partition, F.lit(FAN_IN ** rounds)).cast("int"))

    first = _merge_runs(digests.select("digest", "run", F.col("own").alias("stays"), F.lit(1).alias("copies")),
                        keep_largest)
    first.write.parquet(f"{folder}/runs")
    first = merged = spark.read.parquet(f"{folder}/runs")
    for _ in range(rounds):
        merged = _merge_runs(merged.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int")), keep_largest)
    answers = merged.where("copies > 1").select("digest", "stays", "copies")
    placed = first.select("digest", "run").join(answers, "digest")
    return digests.join(placed, ["digest", "run"], "left").select(
        F.col("own.id").alias(id_column), F.coalesce("stays", "own")["id"].alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
        (F.coalesce("stays", "own")["row"] == F.col("own.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("digest"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                keep_largest: bool = False) -> DataFrame:
    """The documents with one row for each different text, all columns unchanged.

    The documents are numbered and stored first, so that one of several wholly equal rows can stay.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "numbered-documents")
    (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                 F.struct(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("place")).alias("key"))
     .write.parquet(folder))
    stored = spark.read.parquet(folder)
    found = find_copies(stored.select("key", F.col(f"doc.`{text_column}`").alias("text")), "key", "text", keep_largest)
    dropped = found.where("not kept").select(F.col("key.place").alias("place"))
    return stored.join(dropped, F.col("key.place") == F.col("place"), "left_anti").select("doc.*")
