"""Refreshing, backfilling and exporting the stored profile table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from meterflow.plans import catalog
from meterflow.plans.profile_table import backfill_profiles, refresh_month
from meterflow.sinks import export_profile, write_profiles
from meterflow.sources import read_profiles
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture()
def stored_table(spark, tables, tmp_path):
    """A writable copy of the stored profile table, partitioned by month."""
    path = str(tmp_path / "hour_profiles")
    catalog.stored_profiles(spark, tables).write.partitionBy("year", "month").parquet(path)
    return path


def _rows(df):
    return spark_rows(df.select("number", "signature", "hour", "average_usage", "year", "month"))[1]


def test_refresh_of_a_month_without_traffic_empties_it(spark, tables, stored_table):
    stored = read_profiles(spark, stored_table)
    assert stored.where("year = 2024 and month = 6").count() > 0
    refresh_month(catalog.lake(spark, tables), stored_table, 2024, 6)
    after = read_profiles(spark, stored_table)
    assert after.where("year = 2024 and month = 6").count() == 0
    assert after.where("year = 2024 and month = 7").count() == stored.where(
        "year = 2024 and month = 7").count()


def test_backfill_of_an_empty_lake_changes_nothing(spark, tables, stored_table):
    before = _rows(read_profiles(spark, stored_table))
    empty_lake = catalog.lake(spark, tables).where(F.lit(False))
    assert backfill_profiles(empty_lake, stored_table) == []
    assert_same_rows(_rows(read_profiles(spark, stored_table)), before, "empty backfill")


def test_months_and_hours_have_few_files(spark, tmp_path):
    """Also when every task of the profile holds rows of each."""
    rows = spark.range(0, 2400, 1, 12).selectExpr(
        "string(id) AS number", "'video' AS signature", "int(id % 24) AS hour", "1D AS average_usage",
        "2025 AS year", "int(id % 3 + 1) AS month")
    write_profiles(rows, str(tmp_path / "profiles"))
    export_profile(rows.withColumn("month", F.lit(1)), str(tmp_path / "export"), 2025, 1)
    assert len(list(tmp_path.glob("profiles/year=2025/month=*/*.parquet"))) == 3
    assert len(list(tmp_path.glob("export/year=2025/month=1/hour=*/*.csv"))) == 24
    assert spark.read.parquet(str(tmp_path / "profiles")).count() == 2400
