"""Monthly profile jobs over the lake and the stored profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import profile as profile_ops
from meterflow.plans import catalog


def daily_hour_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Usage per arrival day, subscriber, category and local event hour."""
    return profile_ops.daily_hour_totals(catalog.typed_lake(spark, tables))


def hourly_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly hour-of-day profile for every arrival month in the lake."""
    return profile_ops.hourly_profile(catalog.typed_lake(spark, tables))


def hourly_profile_event_day(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly profile with days and months taken from the local event date."""
    return profile_ops.hourly_profile(catalog.typed_lake(spark, tables), day_basis="event")


def hourly_profile_consenting(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly profile of consenting subscribers only."""
    return catalog.consents(spark, tables).aggregate_consenting(
        catalog.typed_lake(spark, tables), profile_ops.hourly_profile)


def category_load(spark: SparkSession, tables: str) -> DataFrame:
    """Roll-up of the stored profile table per month, category and hour."""
    return profile_ops.category_load(catalog.stored_profiles(spark, tables))


def lake_category_load(spark: SparkSession, tables: str) -> DataFrame:
    """The roll-up computed straight from the lake's monthly profile."""
    return profile_ops.category_load(hourly_profile(spark, tables))


def usage_deviation(spark: SparkSession, tables: str, year: int = 2025, month: int = 1,
                    base_year: int = 2024, base_month: int = 12) -> DataFrame:
    """Day-and-hour totals of one month against the stored profile of a baseline month."""
    totals = profile_ops.daily_hour_totals(catalog.typed_lake(spark, tables))
    return profile_ops.usage_deviation(totals, catalog.stored_profiles(spark, tables),
                                       year, month, base_year, base_month)


def profile_month_changes(spark: SparkSession, tables: str, year: int = 2025,
                          month: int = 3) -> DataFrame:
    """Keys a refresh of one month would add, remove or change in the stored table."""
    typed = catalog.typed_lake(spark, tables)
    month_rows = typed.where((typed.year == year) & (typed.month == month))
    return profile_ops.profile_changes(catalog.stored_profiles(spark, tables),
                                       profile_ops.hourly_profile(month_rows), year, month)
