"""Replace the plain hashes of subscriber numbers by keyed ones in every store.

There are few enough phone numbers to hash them all, so a plain hash can be undone by trying.  A hash
that depends on a secret key cannot.  Equal numbers keep equal hashes, in and across the stores.

Start the ingest and the consent filter with the same key first (their ``key`` argument), so that no
plain hash arrives while the stores are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import schema
from meterflow.config import HEADER_NUMBER
from meterflow.functions import keyed_hash
from meterflow.plans.profile_table import replace_profile_rows
from meterflow.sources.lake_files import current_lake, replace_rows


def rekey_subscribers(spark: SparkSession, key: str, lake: str, profiles: str,
                      lake_schema: T.StructType = schema.LAKE) -> None:
    """Replace each stored number by its HMAC-SHA-256 under ``key``; stray header rows stay as they are.

    A keyed hash has 64 hexadecimal digits and is never hashed again.  A run that failed can so be
    repeated, and goes on with the months that are left.  No file keeps a plain hash, and the key is in no store,
    plan or log.  All other columns and repeated rows stay, and streams that tail the lake read nothing twice.
    """
    number = F.col("number")
    plain = F.coalesce((number != HEADER_NUMBER) & ~number.rlike(r"^[0-9a-f]{64}\z"), F.lit(False))

    def rekeyed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("number", F.when(plain, keyed_hash(number, key)).otherwise(number))

    months = current_lake(spark, lake, lake_schema).where(plain).select("year", "month").distinct().collect()
    for year, month in sorted(tuple(r) for r in months):
        in_month = (F.col("year") == year) & (F.col("month") == month)
        replace_rows(spark, lake, lake_schema, in_month & plain, rekeyed)
    replace_profile_rows(spark, profiles, plain, rekeyed)
