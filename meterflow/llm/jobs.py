"""The operators of this package over a folder of tables.

Each function takes ``(spark, tables)``, where ``tables`` is a folder that holds
``documents.parquet``, ``pages.parquet``, ``labels.parquet`` and ``benchmark.parquet``, and
returns one row per document, page or piece unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import (
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    secret_scan,
    token_cache,
    toxicity,
    warc,
)
from meterflow.session import work_folder


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out() -> Column:
    """A fifth of all documents, by their id, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials found in every document: counts, places, and a digest of the basic kinds."""
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    found = secret_scan.find_secrets(table(spark, tables, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    basic = F.filter("secrets", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(secret_scan.as_text(basic), 256).alias("base_sha256"),
        secret_scan.as_text(F.col("secrets")).alias("spans"))


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, as counts and a digest."""
    kept = line_dedup.drop_repeated_lines(table(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the id of the equal one that stays, the one with the largest id."""
    return exact_dedup.find_copies(table(spark, tables, "documents"), keep_largest=True).withColumnRenamed(
        "digest", "text_sha256")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of near-copies."""
    return near_dedup.near_duplicates(table(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain benchmark questions, one row per document and question."""
    return decontamination.find_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model trained on the documents not held out."""
    docs = table(spark, tables, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out())
    model = language_id.train(docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", model.predict("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def toxicity_model(docs: DataFrame, spark: SparkSession, tables: str) -> toxicity.ToxicityModel:
    """A model trained on the labelled ones of ``docs`` that are not held out."""
    return toxicity.train(docs, table(spark, tables, "labels").where(~held_out()))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity score of every document, by a model trained on labels not held out."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    model = toxicity_model(docs, spark, tables)
    return (docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page in compressed WARC files and list the records read back from them."""
    files = warc.write_archives(table(spark, tables, "pages"), work_folder(spark, "archive"))
    return warc.read_archives(spark, files).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    cache = token_cache.TokenCache(spark, work_folder(spark, "token-counts"), tokenizer("byte_bpe_50k.json"))
    counted = token_cache.count_tokens(table(spark, tables, "documents"), cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, tables, "documents"), tokenizer("word_bpe_49k.json"))
