"""Take over a lake of CSV files whose paths tell when they were filed.

Such a lake has headed files ``number,signature,usage,timestamp`` at
``year=Y/month=M/day=D/HH-MM-SS.csv``, dated by the local wall clock.  The records carry no
arrival time of their own, and without one no delay could be told.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import ZONE
from meterflow.functions import with_wall_clock
from meterflow.operators.lake import is_stray_header
from meterflow.streaming.ingest import file_run

_COLUMNS = "number string, signature string, usage double, timestamp string"
_FILED = r"year=(\d+)/month=(\d+)/day=(\d+)/(\d\d)-(\d\d)-(\d\d)\.csv"


def read_csv_lake(spark: SparkSession, root: str, zone: str = ZONE) -> DataFrame:
    """The records of every file under ``root``, with the arrival time that the file's path tells.

    Stray header rows are left out and repeated rows kept.  In the hour that autumn repeats, a
    path means the first occurrence.  The job fails if a path tells no time.
    """
    rows = (spark.read.schema(_COLUMNS).option("header", True).option("recursiveFileLookup", True)
            .option("escape", '"').option("multiLine", True)
            .csv(root).select("*", F.col("_metadata.file_path").alias("path")).where(~is_stray_header()))
    part = lambda n: F.regexp_extract("path", _FILED, n).try_cast("int")
    wall_clock = F.try_make_timestamp(*[part(n) for n in range(1, 7)], F.lit("UTC"))
    filed = F.coalesce(F.to_utc_timestamp(wall_clock, zone), F.raise_error(F.concat(
        F.lit("no arrival time in the path "), "path", F.lit("; expected year=Y/month=M/day=D/HH-MM-SS.csv"))).cast("timestamp"))
    dated = rows.select("number", "signature", "usage", "timestamp", filed.alias("arrival_time"),
                        part(1).alias("year"), part(2).alias("month"), part(3).alias("day"))
    return with_wall_clock(dated, "timestamp", "event_time", zone).select(
        "number", "signature", "usage", "event_time", "arrival_time", "year", "month", "day")


def import_csv_lake(spark: SparkSession, root: str, lake: str, zone: str = ZONE) -> None:
    """Add the records under ``root`` to the lake that the ingest writes; running it again adds nothing."""
    run = f"csv-{hashlib.md5(root.rstrip('/').encode()).hexdigest()}"
    file_run(read_csv_lake(spark, root, zone), lake, run)
