"""Merging the lake's files, erasing a subscriber, and taking over a lake of CSV files."""

from __future__ import annotations

import datetime as dt
import glob
import hmac
import io
import os

import pytest
from pyspark.sql import functions as F

from meterflow import schema
from meterflow.operators.consent import ConsentSnapshot
from meterflow.operators.ingest import ingest_records
from meterflow.operators.lake import typed_records
from meterflow.plans import catalog
from meterflow.plans.erasure import erase_subscriber
from meterflow.sinks import VersionedTable
from meterflow.sources import lake_files, read_ingested_lake, read_lake
from meterflow.sources.csv_lake import import_csv_lake, read_csv_lake
from meterflow.streaming.ingest import backfill_day, deliveries_on
from tests.brute_force import md5
from tests.compare import assert_same_rows, spark_rows

DAY = dt.date(2025, 2, 1)
PARTS = ("year", "month", "day")


@pytest.fixture
def lake(spark, tables, tmp_path):
    folder = str(tmp_path / "lake")
    rows = catalog.lake(spark, tables).where("year = 2025 AND (month = 1 AND day > 22 OR month = 2 AND day < 5)")
    rows.repartition(3).write.partitionBy(*PARTS).parquet(folder)
    return folder


def rows_of(df):
    return spark_rows(df.select(*schema.LAKE.fieldNames()))[1]


def test_large_days_stay_in_several_files(spark, lake):
    assert lake_files.merge_days(spark, lake, schema.LAKE, DAY, target_bytes=6000) > 0
    live = lake_files._live(spark, lake, lake_files._manifest(lake).read(spark, lake_files._MANIFEST))
    assert live.where("merged").groupBy(*PARTS).count().agg(F.max("count")).first()[0] > 1


def test_failed_merge_changes_nothing(spark, lake, monkeypatch):
    before = rows_of(read_lake(spark, lake))

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(VersionedTable, "write", fail)
        with pytest.raises(OSError):
            lake_files.merge_days(spark, lake, schema.LAKE, DAY)
    assert_same_rows(rows_of(read_lake(spark, lake)), before, "after the failure")
    assert lake_files.merge_days(spark, lake, schema.LAKE, DAY) == 9
    assert_same_rows(rows_of(read_lake(spark, lake)), before, "after the second try")


def write_csv(root, path, text):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "w") as file:
        file.write("number,signature,usage,timestamp\n" + text)


def test_csv_lake(spark, tmp_path):
    root, lake = str(tmp_path / "csv"), str(tmp_path / "lake")
    # Made-up records; the second file has a header line among its rows.
    write_csv(root, "year=2025/month=1/day=5/10-00-00.csv",
              'ab,"a, ""b""",5.5,05/01/2025-09:58:00\nab,,,\n')
    write_csv(root, "year=2025/month=10/day=26/02-00-00.csv",
              "number,signature,usage,timestamp\ncd, x ,1,26/10/2025-01:00:00\ncd, x ,1,26/10/2025-01:00:00\n")
    for _ in range(2):
        import_csv_lake(spark, root, lake)
    got = spark_rows(typed_records(spark.read.schema(schema.INGESTED_LAKE).parquet(lake)).select(
        "number", "signature", "usage", "delay", "day"))[1]
    assert_same_rows(got, [("ab", 'a, "b"', 5.5, 120, 5), ("ab", None, None, None, 5),
                           ("cd", " x ", 1.0, 3600, 26), ("cd", " x ", 1.0, 3600, 26)], "imported")
    write_csv(root, "year=2025/month=1/day=6/records.csv", "ef,x,1,05/01/2025-09:58:00\n")
    with pytest.raises(Exception, match="no arrival time in the path"):
        read_csv_lake(spark, root).collect()


def test_ingest_and_consent_with_a_key(spark, tables, tmp_path, capfd):
    """A keyed ingest, consent filter and erasure agree on every number, and no plan shows the key."""
    key, folder = "made-up key", str(tmp_path / "lake")
    bus, day = catalog.bus(spark, tables), dt.date(2025, 4, 3)
    backfill_day(bus, folder, str(tmp_path / "quarantine"), day, key=key)
    filed = read_ingested_lake(spark, folder)
    plain = ingest_records(deliveries_on(bus, day))
    entries = catalog.consent_entries(spark, tables)
    kept = ConsentSnapshot.load(entries, key=key).keep(filed)
    assert 0 < kept.count() == ConsentSnapshot.load(entries).keep(plain).count() < filed.count()
    kept.explain("extended")
    shown = capfd.readouterr().out
    assert "keyed(" in shown and key not in shown
    profiles = str(tmp_path / "profiles")
    catalog.stored_profiles(spark, tables).limit(0).write.parquet(profiles)
    erase_subscriber(spark, "00770000000", folder, profiles, schema.INGESTED_LAKE, key=key)
    left = lake_files.current_lake(spark, folder, schema.INGESTED_LAKE).count()
    assert left == plain.where(F.col("number") != md5("00770000000")).count() < plain.count()
