"""Lake reading and quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import lake as lake_ops
from meterflow.plans import catalog


def lake_typed_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The lake with typed event time, local hour and delay to filing."""
    return catalog.typed_lake(spark, tables)


def lake_validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per partition day: rows and each kind of bad row."""
    return lake_ops.validation_report(catalog.lake(spark, tables))


def late_day_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records filed under a later day than their local event day."""
    return lake_ops.late_day_records(catalog.typed_lake(spark, tables))
