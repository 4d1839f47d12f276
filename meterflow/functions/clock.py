"""Time expressions with an explicit zone.

Devices send wall-clock texts ``dd/MM/yyyy-HH:mm:ss`` in a local zone, while
stored timestamps are instants.  Spark's own ``hour``, ``to_date`` and
``date_format`` follow the session zone, which a shared cluster may set to
anything, so these helpers compute local fields from epoch seconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.config import ZONE

# Exactly two-digit day and month, four-digit year, two-digit time fields.
# \z, unlike $, does not match before a final line break.
WALL_CLOCK_PATTERN = r"^\d{2}/\d{2}/\d{4}-\d{2}:\d{2}:\d{2}\z"

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: Column | str, zone: str = ZONE) -> Column:
    """Read ``dd/MM/yyyy-HH:mm:ss`` in ``zone`` as a TIMESTAMP instant.

    Any other shape (unpadded fields, extra blanks, ISO text, epoch numbers),
    an impossible date or time, an empty text or null gives null instead of
    failing the job.  A time inside a skipped daylight-saving hour moves
    forward by the length of the gap; a repeated hour takes the earlier
    offset.

    The fields are first assembled as a UTC wall clock, which needs no zone
    rules, and then shifted from ``zone`` to UTC in one step; this is about
    twice as fast as building the instant in ``zone`` directly.
    """
    text = _col(text)

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    seconds = part(18, 2)
    wall_clock = F.try_make_timestamp(
        part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), seconds, F.lit("UTC"))
    return F.when(text.rlike(WALL_CLOCK_PATTERN) & (seconds < 60),
                  F.to_utc_timestamp(wall_clock, zone))


def local_seconds(ts: Column | str, zone: str = ZONE) -> Column:
    """Seconds since 1970-01-01 00:00 of the wall clock ``ts`` shows in ``zone``."""
    return F.unix_seconds(F.from_utc_timestamp(_col(ts), zone))


def local_hour(ts: Column | str, zone: str = ZONE) -> Column:
    """Hour of day, 0 to 23, of ``ts`` in ``zone``."""
    return (F.pmod(local_seconds(ts, zone), F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def local_date(ts: Column | str, zone: str = ZONE) -> Column:
    """Calendar date of ``ts`` in ``zone``."""
    secs = local_seconds(ts, zone)
    days = ((secs - F.pmod(secs, F.lit(_SECONDS_PER_DAY))) / _SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def format_local(ts: Column | str, zone: str = ZONE) -> Column:
    """Print ``ts`` as ``yyyy-MM-dd HH:mm:ss`` on the wall clock of ``zone``."""
    secs = local_seconds(ts, zone)
    of_day = F.pmod(secs, F.lit(_SECONDS_PER_DAY))
    return F.concat(
        local_date(ts, zone).cast("string"),
        F.format_string(
            " %02d:%02d:%02d",
            (of_day / 3600).cast("int"),
            (F.pmod(of_day, F.lit(3600)) / 60).cast("int"),
            F.pmod(of_day, F.lit(60)).cast("int"),
        ),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``; both are truncated to the second."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def with_wall_clock(df: DataFrame, text: Column | str, name: str = "event_time",
                    zone: str = ZONE) -> DataFrame:
    """Add column ``name``: ``text`` parsed by ``parse_wall_clock``, computed once per row.

    A plain ``withColumn`` would let the optimizer copy the parse into every
    filter pushed below it (``event_time IS NOT NULL``, ``delay > 100``, ...),
    parsing each row twice.  Producing the value from a one-element
    ``explode`` makes it the output of a generator, which filters cannot be
    pushed beneath, so the text is parsed exactly once.  Filters on other
    columns still reach the scan.
    """
    return df.select("*", F.explode(F.array(parse_wall_clock(text, zone))).alias(name))
