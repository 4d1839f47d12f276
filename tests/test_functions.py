"""Column functions: wall-clock parsing, local fields and the consent rules."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.functions import format_local, local_date, local_hour, parse_wall_clock
from meterflow.operators.consent import ConsentSnapshot, consent_conflicts, resolve_consents
from tests.brute_force import consent_decisions, md5
from tests.builders import consent_df

UTC = dt.timezone.utc

CLOCK_CASES = [
    ("02/11/2020-10:00:05", dt.datetime(2020, 11, 2, 9, 0, 5)),
    ("30/03/2025-02:30:00", dt.datetime(2025, 3, 30, 1, 30)),    # skipped hour: reads 03:30
    ("26/10/2025-02:30:00", dt.datetime(2025, 10, 26, 0, 30)),   # repeated hour: earlier one
    ("31/02/2025-10:00:00", None),
    ("5/1/2025-10:00:00", None),
    ("05/01/2025-10:00:00 ", None),
    ("2025-01-05 10:00:00", None),
    ("1736448423000", None),
    ("01/01/2025-24:00:00", None),
    ("01/01/2025-10:00:60", None),
    ("", None),
    (None, None),
]


def _utc(v):
    if v is None or v.tzinfo is None:
        return v
    return v.astimezone(UTC).replace(tzinfo=None)


def test_parse_wall_clock(spark):
    df = spark.createDataFrame([(t,) for t, _ in CLOCK_CASES], "t string")
    got = [r["p"] for r in df.select(parse_wall_clock("t").alias("p")).toArrow().to_pylist()]
    assert [_utc(g) for g in got] == [e for _, e in CLOCK_CASES]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_local_fields_ignore_session_zone(spark, session_zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([("30/03/2025-03:30:00",), ("31/12/2024-23:59:59",)], "t string")
        rows = df.select(
            F.unix_seconds(parse_wall_clock("t")).alias("s"),
            local_hour(parse_wall_clock("t")).alias("h"),
            local_date(parse_wall_clock("t")).alias("d"),
            format_local(parse_wall_clock("t")).alias("f"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r["s"], r["h"], r["d"], r["f"]) for r in rows] == [
        (1743298200, 3, dt.date(2025, 3, 30), "2025-03-30 03:30:00"),
        (1735685999, 23, dt.date(2024, 12, 31), "2024-12-31 23:59:59"),
    ]


def test_consent_resolution(spark):
    # Numbers and values are made up for the test.
    entries = consent_df(spark, [
        ("100", "yes"), ("100", "no"),          # last row wins: denied
        ("200", "no"), ("200", "yes"),          # last row wins: granted
        ("300", "YES"), ("400", " yes"), ("500", None), ("600", ""),
        (" 700", "yes"), ("+800", "yes"), (None, "yes"),
        ("900", "yes"), ("900", None),          # a null last value denies
    ])
    got = {r["number"]: (r["number_hash"], r["consent"], r["consents"])
           for r in resolve_consents(entries).collect()}
    assert None not in got
    assert got["100"] == (md5("100"), "no", False)
    assert got["200"] == (md5("200"), "yes", True)
    assert {n for n, v in got.items() if v[2]} == {"200", " 700", "+800"}
    assert got["900"] == (md5("900"), None, False)
    conflicts = {r["number"]: tuple(r)[1:] for r in consent_conflicts(entries).collect()}
    assert conflicts == {"100": (2, 2, "no", False), "200": (2, 2, "yes", True),
                         "900": (2, 2, None, False)}


def test_consent_snapshot_survives_source_change(spark, tmp_path):
    path = str(tmp_path / "consents")
    consent_df(spark, [("1", "yes")]).write.parquet(path)
    snap = ConsentSnapshot.load(spark.read.parquet(path), materialise=True)
    consent_df(spark, [("1", "no")]).write.mode("overwrite").parquet(path)
    assert [r[0] for r in snap.granted_hashes().collect()] == [md5("1")]


# Made-up consent files: a few numbers (with blank and '+' variants) and values.
consent_files = st.lists(st.tuples(
    st.sampled_from(["100", "200", " 100", "+100", "300", None]),
    st.sampled_from(["yes", "no", "YES", " yes", "", None]),
), min_size=1, max_size=30)


@settings(max_examples=12, deadline=None)
@given(consent_files)
def test_consent_rules_match_plain_python(spark, pairs):
    entries = consent_df(spark, pairs)
    rows = [{"line_no": i + 1, "number": n, "consent": c} for i, (n, c) in enumerate(pairs)]
    expected = {n: (h, c, ok) for n, (h, c, ok) in consent_decisions(rows).items()}
    got = {r["number"]: (r["number_hash"], r["consent"], r["consents"])
           for r in resolve_consents(entries).collect()}
    assert got == expected
    by_number: dict = {}
    for row in rows:
        if row["number"] is not None:
            by_number.setdefault(row["number"], []).append(row["consent"])
    expected_conflicts = {n: (len(v), len(set(v)), expected[n][1], expected[n][2])
                          for n, v in by_number.items() if len(set(v)) > 1}
    assert {r["number"]: tuple(r)[1:] for r in consent_conflicts(entries).collect()} == expected_conflicts
