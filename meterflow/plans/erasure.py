"""Right to erasure: remove one subscriber from every store.

The caller gives the clear number.  Only its hash enters a plan, so neither the stores nor
Spark's logs ever see the number.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import schema
from meterflow.plans.profile_table import replace_profile_rows
from meterflow.sources.lake_files import remove_rows


def erase_subscriber(spark: SparkSession, number: str, lake: str, profiles: str,
                     lake_schema: T.StructType = schema.LAKE, key: str | None = None) -> None:
    """Remove every record and profile row of the clear ``number``, taken as exact text.

    ``key`` is the one that the stores' numbers are hashed with, if any (see ``rekeying``).
    Only days and months that hold the subscriber are rewritten, and no file keeps the rows.
    Running it again changes nothing, or finishes a run that failed.
    """
    hashed = hashlib.md5(number.encode()).hexdigest()
    if key is not None:
        hashed = hmac.digest(key.encode(), hashed.encode(), "sha256").hex()
    own = F.coalesce(F.col("number") == hashed, F.lit(False))
    remove_rows(spark, lake, lake_schema, own)
    replace_profile_rows(spark, profiles, own, lambda rows: rows.where(~own))


def store_totals(lake: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rows and usage per store, month and number: what both stores hold of whom."""
    def totals(rows: DataFrame, store: str, usage: str) -> DataFrame:
        return (rows.groupBy("year", "month", "number")
                .agg(F.count(F.lit(1)).alias("records"), F.sum(usage).alias("total_usage"))
                .select(F.lit(store).alias("store"), "year", "month", "number", "records", "total_usage"))

    return totals(lake, "lake", "usage").unionByName(totals(profiles, "profiles", "average_usage"))
