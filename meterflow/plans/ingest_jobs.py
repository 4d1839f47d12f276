"""Bus decoding jobs in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import ingest as ingest_ops
from meterflow.plans import catalog


def decode_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every bus message decoded in clear, or its raw text when it does not decode."""
    return ingest_ops.decode_messages(catalog.bus(spark, tables))


def malformed_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every bus message the ingest rejects, with the first reason that applies."""
    return ingest_ops.malformed_messages(catalog.bus(spark, tables))


def rejection_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected bus messages per local delivery date and reason: the ingest's error counter."""
    return ingest_ops.rejection_counts(ingest_ops.malformed_messages(catalog.bus(spark, tables)))


def bus_redeliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries, distinct messages and re-deliveries per delivery date on the bus."""
    return ingest_ops.redeliveries(catalog.bus(spark, tables))


def wire_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Stored records written as bus lines for a replay, and what decoding each line gives back.

    Covers every typed record that a line can carry: with an event time, a finite usage or
    none, and no comma in its texts.
    """
    typed = catalog.typed_lake(spark, tables)
    commas = F.contains("number", F.lit(",")) | F.contains(F.coalesce("signature", F.lit("")), F.lit(","))
    finite = F.coalesce(F.abs("usage") < float("inf"), F.lit(True))
    lines = ingest_ops.encode_records(typed.where(F.col("event_time").isNotNull() & finite & ~commas))
    message = lines.select(
        F.col("message").alias("line"), F.lit(0).cast("bigint").alias("message_id"), F.col("message").cast("binary").alias("data"),
        F.lit(None).cast("timestamp").alias("publish_time"))
    return ingest_ops.decode_messages(message, kept=("line",)).select(
        "line", "number", "signature", "usage", "event_time")
