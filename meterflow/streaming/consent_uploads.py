"""Consent files that are replaced while a stream runs.

Each upload is kept with its time.  A record is judged by the file in force when it was filed, so
a withdrawn consent counts from the upload on, without a restart, and a record that is read again
is judged in the same way.  An upload that is not complete yet is not seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schema
from meterflow.config import BROADCAST_MAX_ROWS
from meterflow.operators.consent import resolve_consents
from meterflow.sinks import VersionedTable


class ConsentUploads:
    """The consent files uploaded so far, under ``path``; ``key`` is the one that traffic is hashed with, if any."""

    def __init__(self, path: str, key: str | None = None):
        self.key = key
        # Every upload stays: records filed under an old one may have to be judged again.
        self.table = VersionedTable(path, keep=1 << 31)

    def upload(self, entries: DataFrame, at: dt.datetime) -> None:
        """Put a consent file in force from ``at`` on, to the microsecond; ``at`` knows its zone."""
        micros = (at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
        self.table.write(entries.select(schema.CONSENT_ENTRIES.fieldNames()), micros)

    def _granted(self, spark: SparkSession) -> tuple[DataFrame, list[int]]:
        versions = self.table.versions(spark)
        granted = spark.createDataFrame([], "upload bigint, number_hash string")
        for version in versions:
            decisions = resolve_consents(self.table.read(spark, schema.CONSENT_ENTRIES, version), key=self.key)
            granted = granted.union(decisions.where("consents").select(F.lit(version).alias("upload"), "number_hash"))
        return granted, versions

    def keep(self, records: DataFrame) -> DataFrame:
        """The records whose number consents by the file in force at their ``arrival_time``."""
        spark = records.sparkSession
        granted, versions = self._granted(spark)
        filed = F.unix_micros("arrival_time")
        in_force = F.array_max(F.filter(F.array(*map(F.lit, versions)).cast("array<bigint>"), lambda v: v <= filed))
        rows = sum(self.table.read(spark, schema.CONSENT_ENTRIES, v).count() for v in versions)
        side = F.broadcast(granted) if rows <= BROADCAST_MAX_ROWS else granted
        judged = records.withColumn("_upload", in_force)
        return judged.join(side, (judged["number"] == side["number_hash"]) & (judged["_upload"] == side["upload"]),
                           "left_semi").drop("_upload")
