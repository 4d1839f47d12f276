"""Small lake and consent tables built inside the tests."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from meterflow import schema
from tests.brute_force import md5

ROME = ZoneInfo("Europe/Rome")


def rome(text: str) -> dt.datetime:
    """'YYYY-MM-DD HH:MM:SS' on the Rome wall clock as an aware datetime."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=ROME)


def wire_clock(text: str) -> str:
    return dt.datetime.fromisoformat(text).strftime("%d/%m/%Y-%H:%M:%S")


def lake_rows(records):
    """Lake rows from (number, signature, usage, event, arrival) with Rome texts.

    The number is hashed as the ingest would; the partition date is the
    Rome date of arrival.
    """
    out = []
    for number, signature, usage, event, arrival in records:
        arrived = rome(arrival)
        out.append((md5(number), signature, None if usage is None else float(usage),
                    wire_clock(event), arrived, arrived.year, arrived.month, arrived.day))
    return out


def lake_df(spark, records):
    return spark.createDataFrame(lake_rows(records), schema.LAKE)


def consent_df(spark, pairs):
    """Consent entries from (number, consent) in file order."""
    rows = [(i + 1, n, c) for i, (n, c) in enumerate(pairs)]
    return spark.createDataFrame(rows, schema.CONSENT_ENTRIES)
