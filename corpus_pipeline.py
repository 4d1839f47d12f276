"""Prepare a document corpus for training: clean, deduplicate, decontaminate and pack it.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables)``, where ``tables``
is the folder of the other tables, and returns the documents it keeps; the last one returns
where each document's tokens stand in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import decontamination, jobs, line_dedup, near_dedup, packing
from meterflow.session import work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    model = jobs.toxicity_model(docs, spark, tables)
    return docs.where(model.score("text") < 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    kept = line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))
    return kept.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_dedup.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark question."""
    return decontamination.drop_leaking(docs, jobs.table(spark, tables, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' token pieces and their places in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``, storing each one's result for the next."""
    docs = jobs.table(spark, tables, "documents")
    folder = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
