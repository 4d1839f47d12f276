"""Late-record jobs replayed over whole tables in batch.

Delay is measured at filing (``arrival_time``), so a replay gives the same
answer as the live stream would have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import ingest as ingest_ops
from meterflow.operators import lateness
from meterflow.operators.messages import late_payload
from meterflow.plans import catalog


def _consenting_typed(spark: SparkSession, tables: str) -> DataFrame:
    return catalog.consents(spark, tables).keep(catalog.typed_lake(spark, tables))


def late_records(spark: SparkSession, tables: str) -> DataFrame:
    """Consenting records filed more than 100 seconds after their event."""
    return lateness.late_records(_consenting_typed(spark, tables))


def on_time_records(spark: SparkSession, tables: str) -> DataFrame:
    """Consenting records filed within 100 seconds of their event."""
    return lateness.on_time_records(_consenting_typed(spark, tables))


def late_report(spark: SparkSession, tables: str) -> DataFrame:
    """Late records per consenting subscriber and 60-second window."""
    return lateness.late_report(catalog.typed_lake(spark, tables), catalog.consents(spark, tables))


def late_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The masked message published for each late-report row."""
    return late_payload(late_report(spark, tables))


def bus_late_report(spark: SparkSession, tables: str) -> DataFrame:
    """Late counts measured on the bus: delivery time against event time."""
    records = ingest_ops.ingest_records(catalog.bus(spark, tables))
    typed = lateness.with_delay(records, observed_at="arrival_time")
    return lateness.late_report(typed, catalog.consents(spark, tables))
