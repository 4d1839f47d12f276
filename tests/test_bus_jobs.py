"""Bus decoding, quarantine and bus-side reports against the plain-Python rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from meterflow.plans import alert_jobs, catalog, ingest_jobs, late_jobs
from tests import brute_force as bf
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _bus(folder):
    return pq.read_table(f"{folder}/bus_messages.parquet").to_pylist()


def _decisions(folder):
    return bf.consent_decisions(pq.read_table(f"{folder}/consent_entries.parquet").to_pylist())


def _valid_rows(folder):
    """(message, fields) for every delivery with a valid body."""
    for m in _bus(folder):
        reason, fields = bf.classify(m["data"])
        if reason is None:
            yield m, fields


def _fmt(ts):
    return bf.utc_naive(ts).isoformat(sep=" ")


def test_decode_messages(spark, folder):
    expected = []
    for m in _bus(folder):
        reason, fields = bf.classify(m["data"])
        head = (m["message_id"], _fmt(m["publish_time"]))
        if reason is None:
            number, signature, usage, event = fields
            expected.append(head + (number, signature, usage, event.isoformat(sep=" "), None))
        else:
            raw = m["data"].decode("utf-8", "replace")
            expected.append(head + (None, None, None, None, raw))
    _, got = spark_rows(ingest_jobs.decode_messages(spark, folder))
    assert_same_rows(got, expected, "decode_messages")


def test_malformed_messages(spark, folder):
    expected = []
    for m in _bus(folder):
        reason, _ = bf.classify(m["data"])
        if reason is not None:
            expected.append((m["message_id"], _fmt(m["delivery_time"]),
                             m["data"].decode("utf-8", "replace"), reason))
    cols, got = spark_rows(ingest_jobs.malformed_messages(spark, folder))
    assert cols == ["message_id", "delivery_time", "raw", "reason"]
    assert_same_rows(got, expected, "malformed_messages")
    assert {r[3] for r in expected} <= {"encoding", "header", "field_count", "usage", "timestamp"}


def _lake_rows(folder):
    for m, (number, signature, usage, event) in _valid_rows(folder):
        arrival = bf.utc_naive(m["delivery_time"])
        filed = bf.rome_date(arrival)
        yield (bf.md5(number), signature, usage, event.isoformat(sep=" "),
               arrival.isoformat(sep=" "), filed.year, filed.month, filed.day)


def test_bus_usage_alerts(spark, folder):
    granted = {h for h, _, ok in _decisions(folder).values() if ok}
    sums = defaultdict(float)
    seen = set()
    for m, (number, signature, usage, event) in _valid_rows(folder):
        h = bf.md5(number)
        if h not in granted:
            continue
        key = (bf.floor_window(event, 30), h, signature)
        seen.add(key)
        sums[key] += usage or 0.0
    expected = [(w.isoformat(sep=" "), (w + dt.timedelta(seconds=30)).isoformat(sep=" "), h, s,
                 float(f"{sums[(w, h, s)]:.10g}"))
                for (w, h, s) in seen if sums[(w, h, s)] > 8000]
    _, got = spark_rows(alert_jobs.bus_usage_alerts(spark, folder))
    assert_same_rows(got, expected, "bus_usage_alerts")


def test_bus_late_report(spark, folder):
    granted = {h for h, _, ok in _decisions(folder).values() if ok}
    counts = Counter()
    for m, (number, signature, usage, event) in _valid_rows(folder):
        h = bf.md5(number)
        arrival = bf.utc_naive(m["delivery_time"]).replace(microsecond=0)
        if h in granted and (arrival - event).total_seconds() > 100:
            counts[(bf.floor_window(event, 60), h)] += 1
    expected = [(w.isoformat(sep=" "), (w + dt.timedelta(seconds=60)).isoformat(sep=" "), h, n)
                for (w, h), n in counts.items()]
    _, got = spark_rows(late_jobs.bus_late_report(spark, folder))
    assert_same_rows(got, expected, "bus_late_report")
    assert expected, "the tables hold late bus records"


def test_replayed_lines_give_back_every_record(spark, tables_mid):
    typed = catalog.typed_lake(spark, tables_mid).where("event_time is not null").fillna({"signature": ""})
    columns = ["number", "signature", "usage", "event_time"]
    back = ingest_jobs.wire_round_trip(spark, tables_mid)
    assert_same_rows(spark_rows(back.select(columns))[1], spark_rows(typed.select(columns))[1], "round trip")
