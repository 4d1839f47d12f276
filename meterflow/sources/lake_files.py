"""The lake's data files: merge small ones, and read the current ones.

Streams that tail the lake see every file that appears in it, so files cannot be merged in
place.  Merged files go into the hidden folder ``_merged`` of the lake, which streams and plain
listings skip.  A manifest there names the files they replace.  ``current_lake`` reads the merged
files and every other file that is not replaced.  A new manifest takes effect as a whole, with
Spark's mark of completion, so a merge that fails half-way changes nothing.

Replaced files stay in the lake for streams that have yet to read them.  ``replaced_files`` lists
them for the store's own clean-up.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.sinks.files import file_system
from meterflow.sinks.versions import VersionedTable

DAY = ("year", "month", "day")
TARGET_BYTES = 256 << 20
# One row per merged file (live) and per file that it replaced.
_MANIFEST = T.StructType([T.StructField("path", T.StringType()), T.StructField("live", T.BooleanType()),
                          *[T.StructField(c, T.IntegerType()) for c in DAY]])


def _merged(lake: str) -> str:
    return f"{lake.rstrip('/')}/_merged"


def _manifest(lake: str) -> VersionedTable:
    return VersionedTable(f"{_merged(lake)}/manifest")


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length, year, month, day): the Parquet files under ``folder``, without reading them."""
    part = lambda name: F.regexp_extract("path", f"/{name}=(\\d+)/", 1).cast("int").alias(name)
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
            .load(folder).select("path", "length", *map(part, DAY)))


def _live(spark: SparkSession, lake: str, manifest: DataFrame) -> DataFrame:
    """(path, length, year, month, day, merged): the files that hold the lake's rows."""
    here = _listed(spark, lake).join(manifest.where("not live").select("path"), "path", "left_anti")
    here = here.withColumn("merged", F.lit(False))
    if manifest.isEmpty():
        return here
    merged = _listed(spark, f"{_merged(lake)}/rows").join(manifest.where("live").select("path"), "path", "left_semi")
    return here.union(merged.withColumn("merged", F.lit(True)))


def _read_files(spark: SparkSession, lake: str, schema: T.StructType, files: list) -> DataFrame:
    """The rows of the given live files, in the lake or merged."""
    rows = spark.createDataFrame([], schema)
    for merged, base in ((False, lake), (True, f"{_merged(lake)}/rows")):
        paths = [f.path for f in files if f.merged == merged]
        if paths:
            found = spark.read.schema(schema).option("basePath", base).parquet(*paths)
            rows = rows.union(found.select(schema.fieldNames()))
    return rows


def has_merged_files(spark: SparkSession, lake: str) -> bool:
    """True if ``lake`` is a folder with merged files."""
    fs, folder = file_system(spark, lake)
    return fs.exists(folder) and fs.getFileStatus(folder).isDirectory() and bool(_manifest(lake).versions(spark))


def current_lake(spark: SparkSession, lake: str, schema: T.StructType) -> DataFrame:
    """Every row of the lake once, from merged files where there are any."""
    manifest = _manifest(lake)
    if not manifest.versions(spark):
        return spark.read.schema(schema).parquet(lake)
    listed = manifest.read(spark, _MANIFEST)
    days = [tuple(r) for r in listed.select(*DAY).distinct().collect()]
    number = (F.col("year") * 100 + F.col("month")) * 100 + F.col("day")
    merged_days = [(y * 100 + m) * 100 + d for y, m, d in days]
    files = _live(spark, lake, listed).where(number.isin(merged_days)).collect()
    return (spark.read.schema(schema).parquet(lake).where(~number.isin(merged_days))
            .select(schema.fieldNames()).union(_read_files(spark, lake, schema, files)))


def replaced_files(spark: SparkSession, lake: str) -> DataFrame:
    """(path): files of the lake that merged ones have replaced, for removal once no stream needs them."""
    return _manifest(lake).read(spark, _MANIFEST).where("not live").select("path")


def _rewrite(spark: SparkSession, lake: str, schema: T.StructType, files: list,
             change: Callable[[DataFrame], DataFrame], target_bytes: int) -> None:
    """Replace ``files``, which are all live ones of their days, by few that hold what ``change`` makes of their rows."""
    sizes: dict[tuple, int] = {}
    for f in files:
        sizes[f.year, f.month, f.day] = sizes.get((f.year, f.month, f.day), 0) + f.length
    # Each day's files are written by tasks of their own, numbered on from the day before.
    tasks, targets = 0, []
    for day, size in sizes.items():
        parts = -(-size // target_bytes)
        targets.append((*day, tasks, parts))
        tasks += parts
    targets = spark.createDataFrame(targets, "year int, month int, day int, first int, parts int")
    rows = change(_read_files(spark, lake, schema, files))
    task = (F.col("first") + F.pmod(F.xxhash64(*schema.fieldNames()), F.col("parts"))).cast("int")
    folder = f"{_merged(lake)}/rows/merge={uuid.uuid4().hex}"
    # There is one target per day.
    (rows.join(F.broadcast(targets), list(DAY)).repartitionById(tasks, task).select(schema.fieldNames())
     .write.partitionBy(*DAY).parquet(folder))

    manifest = _manifest(lake)
    replaced = spark.createDataFrame([(f.path, False, f.year, f.month, f.day) for f in files], _MANIFEST)
    before = manifest.read(spark, _MANIFEST).join(replaced.select("path"), "path", "left_anti")
    new = _listed(spark, folder).select("path", F.lit(True).alias("live"), *DAY)
    manifest.write(before.unionByName(replaced).unionByName(new), max(manifest.versions(spark), default=-1) + 1)


def merge_days(spark: SparkSession, lake: str, schema: T.StructType, before: dt.date,
               target_bytes: int = TARGET_BYTES) -> int:
    """Merge the files of every day before ``before`` that has more of them than its size needs.

    Returns the number of days merged.  Running it again changes nothing, also after a run that
    failed.  Files that reach such a day later are read next to the merged ones, and join them
    with the next merge.  Two merges must not run at the same time.
    """
    files = _live(spark, lake, _manifest(lake).read(spark, _MANIFEST)).where(F.make_date(*DAY) < F.lit(before))
    crowded = (files.groupBy(*DAY).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
               .where(F.col("files") > F.ceil(F.col("bytes") / target_bytes)))
    found = files.join(crowded.select(*DAY), list(DAY), "left_semi").collect()
    if found:
        _rewrite(spark, lake, schema, found, lambda rows: rows, target_bytes)
    return len({(f.year, f.month, f.day) for f in found})


def remove_rows(spark: SparkSession, lake: str, schema: T.StructType, doomed: Column,
                target_bytes: int = TARGET_BYTES) -> int:
    """Remove the rows for which ``doomed`` is true, from every file; returns the number of days rewritten."""
    return replace_rows(spark, lake, schema, doomed, lambda rows: rows.where(~F.coalesce(doomed, F.lit(False))), target_bytes)


def replace_rows(spark: SparkSession, lake: str, schema: T.StructType, old: Column,
                 change: Callable[[DataFrame], DataFrame], target_bytes: int = TARGET_BYTES) -> int:
    """Rewrite every day that has rows for which ``old`` is true; returns the number of these days.

    ``change`` takes all rows of such days and must leave none that is old.  What it returns is
    written as merged files, so streams do not read it again.  All files that still hold old
    rows are then out of use, and their folders are overwritten with an empty file.  Running it
    again finishes a run that failed.
    """
    gone = F.coalesce(old, F.lit(False))
    touched = current_lake(spark, lake, schema).where(gone).select(*DAY).distinct()
    files = _live(spark, lake, _manifest(lake).read(spark, _MANIFEST)).join(touched, list(DAY), "left_semi").collect()
    if files:
        _rewrite(spark, lake, schema, files, change, target_bytes)

    manifest = _manifest(lake).read(spark, _MANIFEST)
    live = {f.path.rsplit("/", 1)[0] for f in _live(spark, lake, manifest).select("path").collect()}
    roots = [lake] if manifest.isEmpty() else [lake, f"{_merged(lake)}/rows"]
    dead = {folder for root in roots for folder in _folders_with(spark.read.schema(schema).parquet(root), gone)}
    if dead & live:
        raise RuntimeError(f"{min(dead & live)} still receives records; run again when its day is over")
    empty_folders(spark, dead, T.StructType([f for f in schema.fields if f.name not in (*DAY, "ingest_run")]))
    return len({(f.year, f.month, f.day) for f in files})


def _folders_with(rows: DataFrame, wanted: Column) -> list[str]:
    """The folders whose files hold rows for which ``wanted`` is true."""
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    jvm = rows.sparkSession.sparkContext._jvm
    return [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(r.folder)).toString()
            for r in rows.where(wanted).select(folder).distinct().collect()]


def empty_folders(spark: SparkSession, folders: Iterable[str], schema: T.StructType) -> None:
    """Overwrite each folder's files with an empty one, several folders at a time."""
    def overwrite(folder: str) -> None:
        (spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").parquet(folder))

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(overwrite, folders))
