"""Count tokens, and never count the same text twice.

Counts are stored in a cache: a table of text digests and token counts, in one folder per
tokenizer version.  A run joins the digests of its texts with the cache, encodes each text
the cache lacks once, however many documents hold it, and appends the new counts.  A changed
tokenizer file is a new version, so stale counts are never used.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.ngrams import chunks
from meterflow.llm.text import whole
from meterflow.llm.tokens import LEADING_BLANKS, digest, encoder, read_file

_COUNTS = "digest string, n_tokens bigint"


class TokenCache:
    """Stored token counts of one tokenizer under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, tokenizer: str):
        self.spark = spark
        self.content = read_file(tokenizer)
        self.path = f"{folder}/tokenizer={digest(self.content)}"
        # An empty first part lets the first run read the cache like any later one.
        spark.createDataFrame([], _COUNTS).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """(digest, n_tokens), one row per text, also where two runs stored the same text."""
        return (self.spark.read.schema(_COUNTS).parquet(self.path)
                .groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")))

    def add(self, texts: DataFrame) -> None:
        """Encode the (digest, text) rows and append their counts."""
        content = self.content

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encode = encoder(content, LEADING_BLANKS)
            for batch in batches:
                for start, part in chunks(batch.column(1)):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, len(part)), pa.array([len(encode(t)) // 4 for t in part])],
                        names=["digest", "n_tokens"])

        texts.select("digest", "text").mapInArrow(count, _COUNTS).write.mode("append").parquet(self.path)


def count_tokens(docs: DataFrame, cache: TokenCache) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text, after adding the missing ones to the cache.

    The tokenizer must be a byte-level one that keeps blanks with the word after them.  A
    null text counts as empty.  Repeated rows each come back; an empty table gives an empty
    result.
    """
    texts = docs.select("doc_id", whole("text").alias("text")).withColumn("digest", F.sha2("text", 256))
    known = cache.read()
    # One document stands for all that share a text.  Its id finds the text again, so only
    # digests and ids are grouped.
    holder = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    missing = (texts.select("digest", holder.alias("holder")).join(known, "digest", "left_anti")
               .groupBy("digest").agg(F.min("holder").alias("holder")))
    cache.add(texts.withColumn("holder", holder).join(missing, ["digest", "holder"], "left_semi"))
    return (texts.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "digest")
            .join(cache.read(), "digest").select("doc_id", "n_bytes", "n_tokens"))
