"""Maintenance of the stored monthly profile table.

The table is partitioned by ``year`` and ``month``.  Refreshing a month
recomputes it from the lake and replaces only that partition; a backfill
replaces every month present in the lake.  Both are idempotent, so any
scheduler can call them as often as it likes and retry them after a
failure.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.config import ZONE
from meterflow.operators.lake import is_stray_header, typed_records
from meterflow.operators.profile import hourly_profile
from meterflow.schema import PROFILE
from meterflow.session import work_folder
from meterflow.sinks import (
    file_system,
    make_folder,
    overwrite_partition,
    partition_path,
    write_profile_month,
    write_profiles,
)
from meterflow.sinks.files import PROFILE_VALUE_COLUMNS
from meterflow.sources import read_profiles, select_month
from meterflow.sources.lake_files import empty_folders


def refresh_month(lake: DataFrame, table: str, year: int, month: int, zone: str = ZONE) -> str:
    """Recompute one arrival month's profile and replace its partition.

    Only that month of the lake is read (a partition filter on a
    ``year=/month=`` lake).  The stored month is replaced even when the
    lake has no rows for it.  Returns the partition folder.
    """
    typed = typed_records(select_month(lake, year, month), zone)
    return write_profile_month(hourly_profile(typed, zone=zone), table, year, month)


def backfill_profiles(lake: DataFrame, table: str, zone: str = ZONE) -> list[tuple[int, int]]:
    """Recompute every arrival month present in the lake and replace those months.

    Months are found with one small aggregation (one row per month); the
    profile is written with a dynamic partition overwrite; a month whose
    rows are all stray headers has no profile rows and is emptied
    explicitly.  Returns the months replaced.
    """
    months = (lake.groupBy("year", "month")
              .agg(F.count_if(~is_stray_header()).alias("records")).collect())
    write_profiles(hourly_profile(typed_records(lake, zone), zone=zone), table)
    spark = lake.sparkSession
    empty_schema = T.StructType([f for f in PROFILE.fields if f.name in PROFILE_VALUE_COLUMNS])
    for row in months:
        if row["records"] == 0:
            overwrite_partition(spark.createDataFrame([], empty_schema), table,
                                {"year": row["year"], "month": row["month"]})
    return sorted((row["year"], row["month"]) for row in months)


def scheduled_refresh(lake: DataFrame, table: str, log: str, now: dt.datetime,
                      since: dt.datetime | None = None, zone: str = ZONE) -> list[tuple[int, int]]:
    """Refresh every month that received records since the last successful run; returns those months.

    The run sees the records filed before ``now``.  ``log`` is a table with one row per successful
    run; the newest one before ``now`` tells where this run starts, unless ``since`` does.
    The first run refreshes every month.  A run that fails leaves no row, so the next one covers
    its records as well.  Both times must be aware of their zone.
    """
    spark = lake.sparkSession
    make_folder(spark, log)
    runs = spark.read.schema("finished_to timestamp").parquet(log)
    if since is None:
        last = runs.where(F.col("finished_to") < F.lit(now)).agg(F.unix_micros(F.max("finished_to"))).first()[0]
        since = dt.datetime.fromtimestamp((last or 0) / 1e6, dt.timezone.utc)
    seen = lake.where(F.col("arrival_time") < F.lit(now))
    months = sorted(tuple(r) for r in seen.where((F.col("arrival_time") >= F.lit(since)) & ~is_stray_header())
                    .select("year", "month").distinct().collect())
    if months:
        wanted = reduce(or_, [(F.col("year") == y) & (F.col("month") == m) for y, m in months])
        write_profiles(hourly_profile(typed_records(seen.where(wanted), zone), zone=zone), table)
    spark.range(1).select(F.lit(now).alias("finished_to")).write.mode("append").parquet(log)
    return months


def replace_profile_rows(spark: SparkSession, table: str, old: Column,
                         change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace every month that has rows for which ``old`` is true by what ``change`` makes of its rows."""
    stored = read_profiles(spark, table)
    months = stored.where(old).select("year", "month").distinct()
    touched = {tuple(r) for r in months.collect()}
    if not touched:
        return
    # The new rows are set aside first: a month cannot be replaced while it is read.
    aside = work_folder(spark, "profiles-kept")
    change(stored.join(F.broadcast(months), ["year", "month"], "left_semi")).write.parquet(aside)
    kept = spark.read.schema(PROFILE).parquet(aside)
    write_profiles(kept, table)
    emptied = touched - {tuple(r) for r in kept.select("year", "month").distinct().collect()}
    values = T.StructType([f for f in PROFILE.fields if f.name in PROFILE_VALUE_COLUMNS])
    empty_folders(spark, [partition_path(table, {"year": y, "month": m}) for y, m in emptied], values)
    fs, folder = file_system(spark, aside)
    fs.delete(folder, True)
