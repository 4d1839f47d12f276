"""Consent jobs: resolve the file, audit it and apply it to the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.consent import consent_conflicts as conflicts
from meterflow.operators.consent import hot_numbers, resolve_consents
from meterflow.operators.lake import is_stray_header
from meterflow.plans import catalog


def load_consents(spark: SparkSession, tables: str) -> DataFrame:
    """One decision per number: ``number, number_hash, consent, consents``."""
    return resolve_consents(catalog.consent_entries(spark, tables))


def consent_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Numbers whose consent rows disagree, with the value the last row gives."""
    return conflicts(catalog.consent_entries(spark, tables))


def consent_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Every lake row with its subscriber's raw resolved consent, null when unlisted."""
    return catalog.consents(spark, tables).lookup(catalog.lake(spark, tables))


def consenting_records(spark: SparkSession, tables: str) -> DataFrame:
    """Lake rows of consenting subscribers only, columns unchanged."""
    return catalog.consents(spark, tables).keep(catalog.lake(spark, tables))


def unlisted_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Subscribers with traffic but no consent-file row, denied by default.

    Traffic is aggregated per subscriber first (map-side combine), so the
    anti-join moves one row per subscriber rather than every record.
    """
    per_number = (catalog.lake(spark, tables).where(~is_stray_header())
                  .groupBy("number")
                  .agg(F.count(F.lit(1)).alias("records"),
                       F.sum("usage").alias("total_usage"),
                       F.min("arrival_time").alias("first_arrival"),
                       F.max("arrival_time").alias("last_arrival")))
    return catalog.consents(spark, tables).unlisted(per_number)


def consent_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Subscribers, records and usage per arrival month by consent status.

    Shows how much stored traffic the consent-filtered results can see.
    Records are aggregated per month and subscriber before the consent
    lookup, so the join moves one row per subscriber and month.
    """
    per_number = (catalog.lake(spark, tables).where(~is_stray_header())
                  .groupBy("year", "month", "number")
                  .agg(F.count(F.lit(1)).alias("records"), F.sum("usage").alias("total_usage")))
    with_status = catalog.consents(spark, tables).with_status(per_number)
    return with_status.groupBy("year", "month", "status").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.sum("records").alias("records"),
        F.sum("total_usage").alias("total_usage"))


def hot_subscribers(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Subscribers carrying more than 1% of all stored records (gateway lines and the like).

    At most 100 can qualify, so the list can always be broadcast; streams
    use it to salt the consent join.
    """
    lake = catalog.lake(spark, tables).where(~is_stray_header())
    return hot_numbers(lake, share)
