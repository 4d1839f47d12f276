"""Plain-Python statements of the bus and consent rules, row by row.

Slow but obvious; the tests check the Spark jobs against them on small
tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from zoneinfo import ZoneInfo

ROME = ZoneInfo("Europe/Rome")
HEADER = "number,signature,usage,timestamp"
CLOCK = re.compile(r"\d{2}/\d{2}/\d{4}-\d{2}:\d{2}:\d{2}")
DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def parse_clock(text):
    """Rome wall clock to a naive UTC datetime, or None."""
    if text is None or not CLOCK.fullmatch(text):
        return None
    try:
        local = dt.datetime.strptime(text, "%d/%m/%Y-%H:%M:%S")
    except ValueError:
        return None
    # fold=0 takes the earlier offset in a repeated hour and, for a skipped
    # hour, the offset before the gap, which moves the time forward.
    instant = local.replace(tzinfo=ROME).astimezone(dt.timezone.utc)
    return instant.replace(tzinfo=None)


def classify(body: bytes):
    """(reason, fields) for one bus body; reason is None when valid."""
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "encoding", None
    if text == HEADER:
        return "header", None
    fields = text.split(",")
    if len(fields) != 4:
        return "field_count", None
    number, signature, usage, clock = fields
    if usage != "" and not (DECIMAL.fullmatch(usage) and math.isfinite(float(usage))):
        return "usage", None
    event = parse_clock(clock)
    if event is None:
        return "timestamp", None
    return None, (number, signature, None if usage == "" else float(usage), event)


def utc_naive(ts: dt.datetime) -> dt.datetime:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def rome_date(ts_utc_naive: dt.datetime) -> dt.date:
    return ts_utc_naive.replace(tzinfo=dt.timezone.utc).astimezone(ROME).date()


def consent_decisions(entries: list[dict]) -> dict[str, tuple]:
    """number -> (number_hash, consent, consents) with the last line winning."""
    last: dict[str, dict] = {}
    for row in entries:
        if row["number"] is None:
            continue
        prev = last.get(row["number"])
        if prev is None or row["line_no"] > prev["line_no"]:
            last[row["number"]] = row
    return {n: (md5(n), r["consent"], r["consent"] == "yes") for n, r in last.items()}


def floor_window(ts: dt.datetime, seconds: int) -> dt.datetime:
    epoch = int(ts.replace(tzinfo=dt.timezone.utc).timestamp())
    start = epoch - epoch % seconds
    return dt.datetime.fromtimestamp(start, dt.timezone.utc).replace(tzinfo=None)
