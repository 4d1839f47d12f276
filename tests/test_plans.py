"""Physical plans: pruning, pushdown, join strategy and no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from meterflow.operators.consent import ConsentSnapshot
from meterflow.plans import catalog
from meterflow.plans import profile_jobs
from tests.compare import assert_same_rows, spark_rows


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def partitioned_lake(spark, tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lake") / "usage_records")
    catalog.lake(spark, tables).write.partitionBy("year", "month", "day").parquet(path)
    return path


def test_read_schema_is_pruned(spark, tables):
    plan = plan_of(profile_jobs.category_load(spark, tables))
    assert "ReadSchema: struct<number" not in plan
    assert "ReadSchema: struct<signature:string,hour:int,average_usage:double,year:int,month:int>" in plan


def test_skewed_consent_join_is_split(spark):
    from pyspark.sql import functions as F

    from meterflow import schema
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Made-up traffic in which one subscriber sends two thirds of all rows.
        rows = spark.range(200000).select(
            F.md5(F.when(F.col("id") % 3 != 0, F.lit("hot"))
                  .otherwise((F.col("id") % 5000).cast("string"))).alias("number"), "id")
        entries = spark.range(5000).select(
            F.col("id").alias("line_no"), F.col("id").cast("string").alias("number"),
            F.lit("yes").alias("consent"))
        entries = entries.unionByName(
            spark.createDataFrame([(999999, "hot", "yes")], schema.CONSENT_ENTRIES))
        kept = ConsentSnapshot.load(entries, broadcast_max_rows=0).keep(rows)
        assert len(kept.collect()) == 200000
        assert "SortMergeJoin(skew=true)" in plan_of(kept)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_numbers_are_few_and_exact(spark, tables):
    from meterflow.operators.consent import hot_numbers
    lake = catalog.lake(spark, tables)
    share = 0.05
    hot = {r[0] for r in hot_numbers(lake, share).collect()}
    total = lake.count()
    counts = {r[0]: r[1] for r in lake.groupBy("number").count().collect()}
    assert hot == {n for n, c in counts.items() if c > share * total}
    assert 0 < len(hot) <= 1 / share


def test_salted_consent_join_keeps_the_same_rows_and_spreads_hot_rows(spark, tables):
    from pyspark.sql import functions as F

    from meterflow.operators.consent import hot_numbers
    lake = catalog.lake(spark, tables)
    entries = catalog.consent_entries(spark, tables)
    small = ConsentSnapshot.load(entries)
    large = ConsentSnapshot.load(entries, broadcast_max_rows=0)
    hot = hot_numbers(lake, 0.05)
    plain = spark_rows(small.keep(lake))[1]
    salted_df = large.keep(lake, hot=hot)
    assert_same_rows(spark_rows(salted_df)[1], plain, "salted semi-join")
    # The shuffle join is keyed on (number, salt), so a hot number's rows
    # spread over the salt buckets instead of one task.
    plan = plan_of(salted_df)
    assert re.search(r"Left keys \[2\]: \[number#\d+, _salt#\d+\]\s+Right keys \[2\]: \[number_hash#\d+, _salt#\d+\]", plan), plan
    hot_rows = lake.join(F.broadcast(hot), "number", "left_semi")
    salts = hot_rows.select(F.pmod(F.xxhash64(*[hot_rows[c] for c in hot_rows.columns]), F.lit(32)))
    assert salts.distinct().count() > 16
