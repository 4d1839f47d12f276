"""Names of the data model's tables and readers for a folder holding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.consent import ConsentSnapshot
from meterflow.operators.lake import typed_records
from meterflow.sources import (
    read_bus,
    read_consent_entries,
    read_lake,
    read_profiles,
    table_path,
)

LAKE = "usage_records"
BUS = "bus_messages"
CONSENT_ENTRIES = "consent_entries"
PROFILES = "hour_profiles"


def lake(spark: SparkSession, tables: str) -> DataFrame:
    return read_lake(spark, table_path(tables, LAKE))


def typed_lake(spark: SparkSession, tables: str) -> DataFrame:
    return typed_records(lake(spark, tables))


def bus(spark: SparkSession, tables: str) -> DataFrame:
    return read_bus(spark, table_path(tables, BUS))


def consent_entries(spark: SparkSession, tables: str) -> DataFrame:
    return read_consent_entries(spark, table_path(tables, CONSENT_ENTRIES))


def consents(spark: SparkSession, tables: str, materialise: bool = False) -> ConsentSnapshot:
    return ConsentSnapshot.load(consent_entries(spark, tables), materialise=materialise)


def stored_profiles(spark: SparkSession, tables: str) -> DataFrame:
    return read_profiles(spark, table_path(tables, PROFILES))
