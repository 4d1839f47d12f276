"""Tables that are replaced as a whole and can be read at any time.

Each result goes into a folder of its own, named by an increasing version.  Spark marks a folder as
complete with its last step, and readers take the newest complete one.  A reader that starts
during a replacement, or after one that failed, so gets the last complete result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterflow.sinks.files import file_system

_COMPLETE = "_SUCCESS"


class VersionedTable:
    """A Parquet table with one ``version-N`` folder per result.

    Folders that this object has written are removed once ``keep`` newer ones are complete.
    A reader has until then to finish.  Folders of earlier runs stay.
    """

    def __init__(self, path: str, keep: int = 3):
        self.path = path.rstrip("/")
        self.keep = keep
        self._written: list[int] = []

    def folder(self, version: int) -> str:
        """Where a version is, or will be."""
        return f"{self.path}/version-{version:012d}"

    def versions(self, spark: SparkSession) -> list[int]:
        """The complete versions, oldest first."""
        fs, root = file_system(spark, self.path)
        if not fs.exists(root):
            return []
        found = [status.getPath() for status in fs.listStatus(root) if status.getPath().getName().startswith("version-")]
        complete = [p for p in found if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, _COMPLETE))]
        return sorted(int(p.getName().split("-")[1]) for p in complete)

    def write(self, rows: DataFrame, version: int) -> None:
        """Add a version.  One that is complete already stays as it is, so a repeated write changes nothing."""
        spark = rows.sparkSession
        if version in self.versions(spark):
            return
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.folder(version))
        self._written.append(version)
        while len(self._written) > self.keep:
            fs, old = file_system(spark, self.folder(self._written.pop(0)))
            fs.delete(old, True)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write(batch, batch_id)

    def read(self, spark: SparkSession, schema: StructType, version: int | None = None) -> DataFrame:
        """The given version, or the newest one; no rows if there is none yet."""
        if version is None:
            version = max(self.versions(spark), default=None)
        if version is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.folder(version))
