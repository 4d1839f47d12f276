"""Ingest: bus messages to the lake, rejected messages to the quarantine.

Each micro-batch is decoded once (cached), then its valid rows are filed
into the lake under ``year=/month=/day=/ingest_run=`` of their local
delivery date and its rejected rows into the quarantine with the same
layout.  The run value names the query and the micro-batch, so a batch
replayed after a failure overwrites its own folders, and two queries never
touch each other's.

Every row carries its delivery's key.  Before a run files rows, it leaves out
deliveries that another query or a backfill has filed.  Streams, restarts
with a new checkpoint and one-day backfills can so follow each other in any
order, and the lake holds one row per delivery.  Files already there stay,
so a stream that tails the lake reads every record once.  Two runs that file
the same deliveries at the same moment do not see each other; run a backfill
for days that the stream has left behind.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce
from operator import or_
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.config import ZONE
from meterflow.functions import local_date
from meterflow.operators.ingest import classify, delivery_key, lake_rows, rejected_rows
from meterflow.sinks import BatchTable, make_folder, private_folder

PARTITIONS = ("year", "month", "day", "ingest_run")
_KEYS = "delivery string, year int, month int, day int, ingest_run string"


def _query_name(batch: DataFrame) -> str:
    """The streaming query's own id, which its checkpoint keeps over restarts."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"stream-{query}"


def _with_filing(rejected: DataFrame, zone: str) -> DataFrame:
    filed = local_date("delivery_time", zone)
    return rejected.withColumns({"year": F.year(filed), "month": F.month(filed),
                                 "day": F.dayofmonth(filed)})


def file_run(df: DataFrame, path: str, run: str) -> None:
    """File rows under ``year=/month=/day=/ingest_run=run`` of ``path``.

    A dynamic partition overwrite: filing the same run again replaces its
    folders, while other runs stay as they are.
    """
    (df.withColumn("ingest_run", F.lit(run))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(path))


def unfiled(df: DataFrame, path: str, query: str, run: str | None = None) -> DataFrame:
    """The rows whose delivery no run but those of ``query`` has filed under ``path``.

    Only keys filed under the rows' own days are read, and a query that has the lake to
    itself reads none.  With ``run`` given, rows of equal deliveries count as one delivery, and
    every run but this one is compared.
    """
    if run:
        df = df.dropDuplicates(["year", "month", "day", "delivery"])
    days = [tuple(r) for r in df.select("year", "month", "day").distinct().collect()]
    if not days:
        return df
    same_day = reduce(or_, [(F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d) for y, m, d in days])
    filed = (df.sparkSession.read.schema(_KEYS).parquet(path)
             .where(same_day & (F.col("ingest_run") != run if run else ~F.startswith("ingest_run", F.lit(query)))))
    return df.join(filed, ["year", "month", "day", "delivery"], "left_anti").select(df.columns)


def batch_counts(classified: DataFrame) -> DataFrame:
    """Messages per outcome ('filed' or the rejection reason) in one classified batch."""
    outcome = F.coalesce(F.col("reason"), F.lit("filed"))
    return classified.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))


def _filed_rows(classified: DataFrame, lake: str, quarantine: str, zone: str,
                key: str | None) -> list[tuple[DataFrame, str]]:
    """The rows for the lake and for the quarantine, each with its delivery's key."""
    keyed = classified.withColumn("delivery", delivery_key())
    return [(lake_rows(keyed, zone, "delivery", "message_id", key=key), lake),
            (_with_filing(rejected_rows(keyed, "delivery"), zone), quarantine)]


class IngestBatch:
    """``foreachBatch`` writer that files one micro-batch of bus messages.

    With ``counts`` set, the number of filed and rejected messages of every
    batch is kept in that table, one ``batch_id`` folder per batch.  With ``distinct``,
    messages equal in every column are one delivery and filed once.  With ``key``, numbers get keyed hashes.
    """

    def __init__(self, lake: str, quarantine: str, counts: str | None = None, zone: str = ZONE,
                 distinct: bool = False, key: str | None = None):
        self.lake = lake
        self.quarantine = quarantine
        self.counts = BatchTable(counts) if counts else None
        self.zone = zone
        self.distinct = distinct
        self.key = key

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch, self.zone).persist()
        query = _query_name(batch)
        try:
            for rows, path in _filed_rows(classified, self.lake, self.quarantine, self.zone, self.key):
                run = f"{query}-{batch_id:012d}"
                file_run(unfiled(rows, path, query, run if self.distinct else None), path, run)
            if self.counts is not None:
                self.counts(batch_counts(classified), batch_id)
        finally:
            classified.unpersist()


def start_ingest(bus: DataFrame, lake: str, quarantine: str, checkpoint: str,
                 every: str | None = "120 seconds", available_now: bool = False,
                 counts: str | None = None, zone: str = ZONE, distinct: bool = False,
                 key: str | None = None) -> StreamingQuery:
    """Start the ingest query on a streaming bus DataFrame.

    ``every`` is the processing-time trigger (how often files are flushed);
    ``available_now`` processes what is there and stops, for backfills and
    tests; ``counts`` names a table for per-batch filed/rejected counts;
    ``distinct`` files messages that are equal in every column once; ``key`` hashes numbers with a key.
    The lake's folder is created, so that streams can tail it before the first
    message; the quarantine folder is readable by its owner only.
    """
    make_folder(bus.sparkSession, lake)
    private_folder(bus.sparkSession, quarantine)
    writer = (bus.writeStream.foreachBatch(IngestBatch(lake, quarantine, counts, zone, distinct, key))
              .option("checkpointLocation", checkpoint)
              .queryName(f"ingest@{hashlib.md5(checkpoint.encode()).hexdigest()[:8]}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def day_bounds(day: dt.date, zone: str = ZONE) -> tuple[dt.datetime, dt.datetime]:
    """First instant of ``day`` and of the next day in ``zone``, as UTC datetimes."""
    tz = ZoneInfo(zone)
    start = dt.datetime.combine(day, dt.time(), tz)
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tz)
    return start.astimezone(dt.timezone.utc), end.astimezone(dt.timezone.utc)


def deliveries_on(bus: DataFrame, day: dt.date, zone: str = ZONE) -> DataFrame:
    """Bus messages delivered on local date ``day``.

    A range on ``delivery_time`` rather than a derived date, so the filter
    reaches the Parquet scan.
    """
    start, end = day_bounds(day, zone)
    return bus.where((F.col("delivery_time") >= F.lit(start)) & (F.col("delivery_time") < F.lit(end)))


def backfill_day(bus: DataFrame, lake: str, quarantine: str, day: dt.date,
                 zone: str = ZONE, distinct: bool = False, key: str | None = None) -> None:
    """Re-ingest one local delivery day in batch, filing what the lake lacks.

    The day then has exactly the rows the stream files for it, in the lake and in the
    quarantine, whatever part of it was there before.  Running it again changes nothing.
    """
    make_folder(bus.sparkSession, lake)
    private_folder(bus.sparkSession, quarantine)
    run = f"backfill-{uuid.uuid4().hex}"
    classified = classify(deliveries_on(bus, day, zone), zone).persist()
    try:
        for rows, path in _filed_rows(classified, lake, quarantine, zone, key):
            file_run(unfiled(rows, path, run, run if distinct else None), path, run)
    finally:
        classified.unpersist()
