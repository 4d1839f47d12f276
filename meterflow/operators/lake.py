"""Typed view of the stored lake and its quality checks.

The lake stores each record as filed: event time is the device's wall-clock
text and nothing was validated upstream.  ``typed_records`` is the single
place where that text becomes a timestamp; every job reads through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.config import HEADER_NUMBER, LATE_LIMIT_SECONDS, ZONE
from meterflow.functions import local_date, local_hour, seconds_between, with_wall_clock

TYPED_COLUMNS = ("number", "signature", "usage", "event_time", "hour", "delay",
                 "arrival_time", "year", "month", "day")


def is_stray_header(number: str = "number"):
    """True for a header line filed as data (its number is the text 'number')."""
    return F.col(number).eqNullSafe(HEADER_NUMBER)


def _with_event_time(lake: DataFrame, zone: str) -> DataFrame:
    if "timestamp_text" in lake.columns:
        return with_wall_clock(lake, "timestamp_text", "event_time", zone)
    return lake


def typed_records(lake: DataFrame, zone: str = ZONE) -> DataFrame:
    """Lake rows with typed ``event_time``, local ``hour`` and filing ``delay``.

    Stray header rows are removed; repeated rows stay.  ``delay`` is whole
    seconds from event time to filing and is negative for records filed
    before their event time.  Accepts the stored layout (wall-clock text)
    and the layout written by this library's ingest (typed event time).
    """
    typed = _with_event_time(lake.where(~is_stray_header()), zone)
    return typed.select(
        "number", "signature", "usage", "event_time",
        local_hour("event_time", zone).alias("hour"),
        seconds_between("event_time", "arrival_time").alias("delay"),
        "arrival_time", "year", "month", "day",
    )


def validation_report(lake: DataFrame, zone: str = ZONE,
                      late_limit: int = LATE_LIMIT_SECONDS) -> DataFrame:
    """Per partition day: rows, stray headers and each kind of bad row.

    One aggregation pass; a row may count under several kinds.
    """
    checked = _with_event_time(lake, zone).select(
        "year", "month", "day", "usage", "signature",
        is_stray_header().alias("_header"),
        F.col("event_time").alias("_event_time"),
        seconds_between("event_time", "arrival_time").alias("_delay"),
    )
    body = ~F.col("_header")
    return checked.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_header").alias("stray_headers"),
        F.count_if(body & F.col("_event_time").isNull()).alias("bad_time"),
        F.count_if(body & F.col("usage").isNull()).alias("null_usage"),
        F.count_if(body & F.col("signature").isNull()).alias("null_signature"),
        F.count_if(body & (F.col("_delay") < 0)).alias("early"),
        F.count_if(body & (F.col("_delay") > late_limit)).alias("late"),
    )


def late_day_records(typed: DataFrame, zone: str = ZONE) -> DataFrame:
    """Records filed under a later day than their local event day.

    Such records move to another day in the arrival-day profile and lower
    its mean; this lists them with how many days late they were filed.
    """
    dated = typed.where(F.col("event_time").isNotNull()).select(
        "number", "signature", "usage", "event_time", "arrival_time",
        local_date("event_time", zone).alias("event_date"),
        F.make_date("year", "month", "day").alias("file_date"),
    )
    return (dated.where(F.col("file_date") > F.col("event_date"))
            .withColumn("days_late", F.datediff("file_date", "event_date")))
