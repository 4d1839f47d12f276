"""Batch readers.

Tables are Parquet by default; CSV stays available as a format option for
lakes written as text.  Month and day selections are plain ``where`` clauses
on the partition columns, which Spark turns into partition filters on a
``year=/month=/day=`` layout and into row-group filters on a flat file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schema
from meterflow.sources.lake_files import current_lake, has_merged_files


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as one Parquet dataset in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _reader(spark: SparkSession, struct, fmt: str, options: dict):
    reader = spark.read.schema(struct).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.options(**options)


def read_lake(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Stored usage records with event time as sent (``timestamp_text``).

    A lake whose small files have been merged is read from the merged ones.
    """
    if fmt == "parquet" and not options and has_merged_files(spark, path):
        return current_lake(spark, path, schema.LAKE)
    return _reader(spark, schema.LAKE, fmt, options).load(path)


def read_ingested_lake(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The lake as written by this library's ingest: typed event time plus ``ingest_run``."""
    return spark.read.schema(schema.INGESTED_LAKE).format(fmt).load(path)


def read_quarantine(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Rejected messages kept by the ingest."""
    return spark.read.schema(schema.QUARANTINE).format(fmt).load(path)


def read_bus(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Retained bus messages: id, raw body bytes, publish and delivery times."""
    return _reader(spark, schema.BUS, fmt, options).load(path)


def read_consent_entries(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Consent file rows with their line numbers."""
    return _reader(spark, schema.CONSENT_ENTRIES, fmt, options).load(path)


def read_consent_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed ``number,consent`` CSV file as consent entries.

    Every row is read, including a last line without a newline.  ``line_no``
    follows file order: Spark splits one file into ordered partitions and
    ``monotonically_increasing_id`` increases along them.
    """
    rows = (spark.read.schema("number string, consent string")
            .option("header", True).csv(path))
    return rows.select(F.monotonically_increasing_id().alias("line_no"), "number", "consent")


def read_profiles(spark: SparkSession, path: str, year: int | None = None,
                  month: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Stored monthly profiles, optionally one month of them."""
    profiles = _reader(spark, schema.PROFILE, fmt, {}).load(path)
    if year is not None and month is not None:
        profiles = select_month(profiles, year, month)
    return profiles


def select_month(df: DataFrame, year: int, month: int) -> DataFrame:
    """Rows of one (year, month) partition."""
    return df.where((F.col("year") == year) & (F.col("month") == month))
