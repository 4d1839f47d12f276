"""Partition-replacing batch writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE_VALUE_COLUMNS = ("number", "signature", "hour", "average_usage")

# CSV options that keep text exactly as it is: Spark trims leading and
# trailing blanks on write unless told not to.
CSV_EXACT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def partition_path(table: str, partition: dict) -> str:
    """Folder of one partition in a ``key=value`` layout."""
    return "/".join([table.rstrip("/")] + [f"{k}={v}" for k, v in partition.items()])


def overwrite_partition(df: DataFrame, table: str, partition: dict, fmt: str = "parquet",
                        partition_by: tuple[str, ...] = (), **options) -> str:
    """Replace exactly one partition of ``table`` with ``df``.

    The partition is named explicitly, so it is replaced even when ``df`` is
    empty (a dynamic overwrite would leave the old rows in place, so the
    session's overwrite mode is not used).  The
    partition columns are dropped from the data since the path carries
    them.  Returns the partition folder.
    """
    path = partition_path(table, partition)
    writer = (df.drop(*partition).write.mode("overwrite").option("partitionOverwriteMode", "static")
              .format(fmt).options(**options))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_profile_month(profile: DataFrame, table: str, year: int, month: int,
                        fmt: str = "parquet") -> str:
    """Replace the (year, month) partition of a stored profile table."""
    rows = profile.where((F.col("year") == year) & (F.col("month") == month))
    return overwrite_partition(rows.select(*PROFILE_VALUE_COLUMNS), table,
                               {"year": year, "month": month}, fmt)


def write_profiles(profile: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Replace every (year, month) partition that ``profile`` has rows for.

    A dynamic partition overwrite: months absent from ``profile`` are left
    untouched, and each replaced month is swapped in from a staging folder.
    Rows are brought together by month first, so that a month has few files; adaptive
    execution splits large months.
    """
    (profile.select(*PROFILE_VALUE_COLUMNS, "year", "month").hint("rebalance", F.col("year"), F.col("month"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").format(fmt).save(table))


def export_profile(profile: DataFrame, root: str, year: int, month: int) -> str:
    """CSV export of one month, one sub-folder per hour, replacing that month.

    Other months' folders under ``root`` stay as they are.  A null hour gets
    Spark's default-partition folder and reads back as null.  Rows are brought together by
    hour first, so that an hour has few files.
    """
    rows = profile.where((F.col("year") == year) & (F.col("month") == month))
    path = partition_path(root, {"year": year, "month": month})
    (rows.select(*PROFILE_VALUE_COLUMNS).hint("rebalance", F.col("hour")).write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy("hour").options(**CSV_EXACT).csv(path))
    return path


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` if needed, on whichever file system it names."""
    fs, hadoop_path = file_system(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def private_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` if needed and make it readable by its owner only (mode 700).

    Used for the quarantine, whose rows still hold clear subscriber numbers.
    Goes through the Hadoop file system of the path, so it works on any
    store Spark writes to that has POSIX-style permissions.
    """
    fs, hadoop_path = file_system(spark, path)
    owner_only = spark.sparkContext._jvm.org.apache.hadoop.fs.permission.FsPermission.createImmutable(0o700)
    fs.mkdirs(hadoop_path, owner_only)
    fs.setPermission(hadoop_path, owner_only)
    return path
