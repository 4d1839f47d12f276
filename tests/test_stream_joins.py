"""Streams join large tables to every micro-batch without moving these tables again."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from meterflow import schema
from meterflow.config import STREAM_BROADCAST_MAX_ROWS
from meterflow.operators.consent import ConsentSnapshot
from meterflow.operators.lake import typed_records
from tests.brute_force import md5
from tests.builders import lake_df
from tests.compare import assert_same_rows, spark_rows
from tests.test_plans import plan_of

SUBSCRIBERS = STREAM_BROADCAST_MAX_ROWS + 1


@pytest.fixture(scope="module")
def consents(spark):
    """Made-up numbers 0, 1, 2 ...; the even ones consent."""
    entries = spark.range(SUBSCRIBERS).select(
        F.col("id").alias("line_no"), F.col("id").cast("string").alias("number"),
        F.when(F.col("id") % 2 == 0, "yes").otherwise("no").alias("consent"))
    snapshot = ConsentSnapshot.load(entries.select(schema.CONSENT_ENTRIES.fieldNames()), materialise=True)
    yield snapshot
    snapshot.release()


@pytest.fixture(scope="module")
def records(spark):
    """Number 0 and number 1 file most of the records; 'x' is not in the consent file."""
    numbers = ["0"] * 40 + ["1"] * 40 + [str(n) for n in range(2, 30)] + ["x"]
    return typed_records(lake_df(spark, [(n, "video", i, "2025-03-01 10:00:00", "2025-03-01 10:05:00")
                                         for i, n in enumerate(numbers)]))


def moved(df) -> list[str]:
    """What the inputs of joins are dealt by anew, in a plan that has not run yet."""
    plan = plan_of(df)
    return re.findall(r"hashpartitioning\((\w+)#\d+, \d+\), ENSURE_REQUIREMENTS", plan)


def test_many_consents_stay_where_they_are(spark, consents, records):
    wanted = spark_rows(records.where(F.col("number").isin([md5(str(n)) for n in range(0, 30, 2)])))[1]
    kept = consents.keep(records)
    assert moved(kept) == ["number"] and "BroadcastExchange" not in plan_of(kept)
    assert_same_rows(spark_rows(kept)[1], wanted, "all numbers alike")

    hot = spark.createDataFrame([(md5("0"),), (md5("1"),), (md5("x"),)], "number string")
    spread = consents.keep(records, hot=hot)
    assert "_key" in moved(spread) and "number_hash" not in moved(spread) and "_granted" not in moved(spread)
    assert_same_rows(spark_rows(spread)[1], wanted, "hot numbers apart")
