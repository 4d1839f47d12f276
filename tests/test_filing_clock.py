"""Alerts whose windows close by filing time: nothing lost, nothing repeated, over many files and stops."""

from __future__ import annotations

import glob
import os

import pytest
from meterflow.sinks import VersionedTable
from meterflow.streaming.consent_uploads import ConsentUploads
from tests.builders import consent_df, lake_df, rome


def file_in_order(lake, folder, parts, first=0):
    """The lake as ``parts`` files in filing order, with increasing modification times."""
    staging = f"{folder}-{first}"
    lake.repartitionByRange(parts, "arrival_time").write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for i, path in enumerate(sorted(glob.glob(f"{staging}/part-*.parquet")), start=first):
        os.utime(path, (1_000_000_000 + i, 1_000_000_000 + i))
        os.rename(path, f"{folder}/{i:04d}.parquet")


def test_versions_survive_a_failed_write(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "table"), keep=2)
    schema = spark.range(0).schema
    assert table.read(spark, schema).count() == 0
    for version in range(5):
        table.write(spark.range(version), version)
    assert table.versions(spark) == [3, 4]
    # A write that stopped half-way leaves a folder without the mark of completion.
    os.makedirs(tmp_path / "table" / "version-000000000005")
    assert table.read(spark, schema).count() == 4
    table.write(spark.range(7), 5)
    table.write(spark.range(9), 5)
    assert table.read(spark, schema).count() == 7


def test_a_record_is_judged_by_the_consent_file_in_force(spark, tmp_path):
    uploads = ConsentUploads(str(tmp_path / "consents"))
    lake = lake_df(spark, [("1", "video", 1, "2025-01-01 09:00:00", f"2025-01-0{day} 10:00:00") for day in (1, 2, 3, 4)])
    assert uploads.keep(lake).count() == 0
    uploads.upload(consent_df(spark, [("1", "yes")]), rome("2025-01-02 10:00:00"))
    uploads.upload(consent_df(spark, [("1", "yes"), ("1", "no")]), rome("2025-01-04 10:00:00"))
    # An upload that has not been completed is not in force.
    os.makedirs(tmp_path / "consents" / f"version-{10**15:012d}")
    assert sorted(r.day for r in uploads.keep(lake).collect()) == [2, 3]
