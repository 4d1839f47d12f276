"""Usage-alert jobs replayed over whole tables in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.config import ZONE
from meterflow.operators import alerts as alert_ops
from meterflow.operators import ingest as ingest_ops
from meterflow.operators.messages import alert_payload
from meterflow.plans import catalog


def usage_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Consenting subscribers above 8000 in a 30-second window and category."""
    return alert_ops.usage_alerts(catalog.typed_lake(spark, tables), catalog.consents(spark, tables))


def usage_alerts_15min(spark: SparkSession, tables: str) -> DataFrame:
    """Usage alerts over tumbling 15-minute windows."""
    return alert_ops.usage_alerts(catalog.typed_lake(spark, tables), catalog.consents(spark, tables),
                                  window="15 minutes")


def usage_alerts_sliding(spark: SparkSession, tables: str) -> DataFrame:
    """Usage alerts over 15-minute windows that start every 5 minutes."""
    return alert_ops.usage_alerts(catalog.typed_lake(spark, tables), catalog.consents(spark, tables),
                                  window="15 minutes", slide="5 minutes")


def usage_alerts_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Usage alerts over one-day windows aligned to UTC midnight."""
    return alert_ops.usage_alerts(catalog.typed_lake(spark, tables), catalog.consents(spark, tables),
                                  window="1 day")


def usage_alerts_per_instant(spark: SparkSession, tables: str) -> DataFrame:
    """Usage alerts summing only records of the same second."""
    return alert_ops.usage_alerts(catalog.typed_lake(spark, tables), catalog.consents(spark, tables),
                                  per_instant=True)


def usage_alerts_exclude_late(spark: SparkSession, tables: str) -> DataFrame:
    """Usage alerts with late records left out of the window totals."""
    return alert_ops.usage_alerts(catalog.typed_lake(spark, tables), catalog.consents(spark, tables),
                                  exclude_late=True)


def windowed_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Usage and record count per consenting subscriber, category and 30-second window."""
    return catalog.consents(spark, tables).aggregate_consenting(
        catalog.typed_lake(spark, tables), alert_ops.windowed_usage)


def alert_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The masked message published for each usage alert."""
    return alert_payload(usage_alerts(spark, tables))


def bus_usage_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Usage alerts straight from the bus: valid bodies, hashed, every delivery counted."""
    records = ingest_ops.ingest_records(catalog.bus(spark, tables))
    return alert_ops.usage_alerts(records, catalog.consents(spark, tables))


def redelivery_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Usage alerts on the bus that would not be raised if every message counted once."""
    classified = ingest_ops.classify(catalog.bus(spark, tables)).withColumn("message", ingest_ops.message_key())
    records = ingest_ops.lake_rows(classified, ZONE, "message")
    return catalog.consents(spark, tables).aggregate_consenting(records, alert_ops.redelivery_alerts)
