"""Decode and validate bus messages into lake rows.

A message body is UTF-8 text ``number,signature,usage,dd/MM/yyyy-HH:mm:ss``
with a clear subscriber number.  ``classify`` gives every message the first
reason it is rejected, or null; valid messages become lake rows with the
number replaced by its MD5 hash and are filed under the local date of
delivery.  Rejected messages go to a quarantine with their raw text, which
still holds the clear number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.config import WIRE_HEADER, ZONE
from meterflow.functions import (
    format_local,
    is_decimal_text,
    local_date,
    plain_decimal,
    pseudonymise,
    wire_fields,
    with_wall_clock,
)

# Room for a topic's partition number in a message id.
MAX_BROKER_PARTITIONS = 1 << 16

# Rejection reasons, in the order they are tested.
REASONS = ("encoding", "header", "field_count", "usage", "timestamp")


def classify(bus: DataFrame, zone: str = ZONE) -> DataFrame:
    """Add the decoded fields and the rejection ``reason`` (null when valid).

    Adds ``_text`` (raw body as text), ``_number``, ``_signature``,
    ``_usage`` and ``_event_time``; the field columns are meaningful only
    for valid bodies.
    """
    text = F.col("data").cast("string")
    fields = wire_fields(text)
    split = bus.select("*", text.alias("_text"), fields.alias("_fields"))
    timed = with_wall_clock(split, F.get(F.col("_fields"), 3), "_event_time", zone)
    fields = F.col("_fields")
    usage_text = F.get(fields, 2)
    reason = (F.when(~F.is_valid_utf8("_text"), F.lit("encoding"))
              .when(F.col("_text") == WIRE_HEADER, F.lit("header"))
              .when(F.size(fields) != 4, F.lit("field_count"))
              .when(~((usage_text == "") | is_decimal_text(usage_text)), F.lit("usage"))
              .when(F.col("_event_time").isNull(), F.lit("timestamp")))
    return timed.select(
        *bus.columns,
        "_text",
        F.get(fields, 0).alias("_number"),
        F.get(fields, 1).alias("_signature"),
        F.when(usage_text != "", usage_text.try_cast("double")).alias("_usage"),
        "_event_time",
        reason.alias("reason"),
    )


def _readable(text: Column) -> Column:
    return F.make_valid_utf8(text)


def decode_messages(bus: DataFrame, zone: str = ZONE, kept: tuple[str, ...] = ()) -> DataFrame:
    """Every message with its fields in clear, or its text when it does not decode.

    Valid bodies give ``number, signature, usage, event_time`` and a null
    ``corrupt``; any other body gives null fields and ``corrupt`` holding the
    body with invalid UTF-8 sequences replaced by U+FFFD.  The columns named
    in ``kept`` come back too.
    """
    c = classify(bus, zone)
    ok = F.col("reason").isNull()
    return c.select(
        "message_id", "publish_time",
        F.when(ok, F.col("_number")).alias("number"),
        F.when(ok, F.col("_signature")).alias("signature"),
        F.when(ok, F.col("_usage")).alias("usage"),
        F.when(ok, F.col("_event_time")).alias("event_time"),
        F.when(~ok, _readable(F.col("_text"))).alias("corrupt"),
        *kept,
    )


def message_key() -> Column:
    """A digest that all deliveries of a message share: its id and its body."""
    return F.md5(F.concat_ws("|", F.col("message_id").cast("string"), F.md5("data")))


def delivery_key() -> Column:
    """A digest that tells one delivery of a message from every other."""
    parts = ("message_id", F.unix_micros("publish_time"), F.unix_micros("delivery_time"), "delivery_attempt", F.md5("data"))
    texts = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws("|", *texts))


def lake_rows(classified: DataFrame, zone: str = ZONE, *kept: str, key: str | None = None) -> DataFrame:
    """Valid messages as pseudonymised lake rows filed by local delivery date.

    Each delivery gives one row: re-deliveries are kept because records
    carry no id that would tell a re-delivery from a genuine repeat.  The
    columns named in ``kept`` follow the lake's own.  With ``key``, numbers get keyed hashes.
    """
    filed = local_date("delivery_time", zone)
    return classified.where(F.col("reason").isNull()).select(
        pseudonymise("_number", key).alias("number"),
        F.col("_signature").alias("signature"),
        F.col("_usage").alias("usage"),
        F.col("_event_time").alias("event_time"),
        F.col("delivery_time").alias("arrival_time"),
        F.year(filed).alias("year"),
        F.month(filed).alias("month"),
        F.dayofmonth(filed).alias("day"),
        *kept,
    )


def rejected_rows(classified: DataFrame, *kept: str) -> DataFrame:
    """Rejected messages for the quarantine: id, delivery time, raw text, reason, and ``kept``."""
    return classified.where(F.col("reason").isNotNull()).select(
        "message_id", "delivery_time",
        _readable(F.col("_text")).alias("raw"),
        "reason",
        *kept,
    )


def ingest_records(bus: DataFrame, zone: str = ZONE) -> DataFrame:
    """Lake rows for the valid messages of ``bus``."""
    return lake_rows(classify(bus, zone), zone)


def malformed_messages(bus: DataFrame, zone: str = ZONE) -> DataFrame:
    """Quarantine rows for the rejected messages of ``bus``."""
    return rejected_rows(classify(bus, zone))


def rejection_counts(rejected: DataFrame, zone: str = ZONE) -> DataFrame:
    """Rejected messages per local delivery date and reason."""
    return (rejected.groupBy(local_date("delivery_time", zone).alias("delivery_date"), "reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def redeliveries(bus: DataFrame, zone: str = ZONE) -> DataFrame:
    """Deliveries, distinct messages and re-deliveries per local delivery date.

    The lake keeps every delivery, so this shows how much of a day's intake
    the bus duplicated.
    """
    return bus.groupBy(local_date("delivery_time", zone).alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("message_id").alias("distinct_messages"),
        F.count_if(F.col("delivery_attempt") > 1).alias("redeliveries"),
        F.max("delivery_attempt").alias("max_attempt"),
    )


def from_broker(messages: DataFrame) -> DataFrame:
    """Map a broker connector's columns (``value``, ``partition``, ``offset``, ``timestamp``) onto the bus layout.

    Offsets repeat across a topic's partitions, so the message id joins both; ``broker_place`` takes
    it apart.  The broker's timestamp is the delivery time, so a message is the same delivery
    whenever it is read.
    """
    return messages.select(
        (F.col("offset") * MAX_BROKER_PARTITIONS + F.col("partition")).cast("long").alias("message_id"),
        F.col("value").cast("binary").alias("data"),
        F.col("timestamp").alias("publish_time"),
        F.col("timestamp").alias("delivery_time"),
        F.lit(1).alias("delivery_attempt"),
    )


def broker_place(message_id: str = "message_id") -> tuple[Column, Column]:
    """The partition and the offset that a message id of ``from_broker`` stands for."""
    bits = MAX_BROKER_PARTITIONS.bit_length() - 1
    return F.col(message_id).bitwiseAND(MAX_BROKER_PARTITIONS - 1).cast("int"), F.shiftright(message_id, bits)


def encode_records(records: DataFrame, zone: str = ZONE) -> DataFrame:
    """Wire text ``number,signature,usage,dd/MM/yyyy-HH:mm:ss`` for typed records.

    The inverse of decoding: whole usage values print without a fraction,
    others as plain decimals without an exponent, a null signature or usage
    as an empty field, and the event time on the local wall clock of ``zone``.  Used to replay stored records onto a bus.
    """
    local = format_local("event_time", zone)
    clock = F.concat(F.substring(local, 9, 2), F.lit("/"), F.substring(local, 6, 2), F.lit("/"),
                     F.substring(local, 1, 4), F.lit("-"), F.substring(local, 12, 8))
    return records.select(F.concat_ws(
        ",", "number", F.coalesce("signature", F.lit("")), F.coalesce(plain_decimal("usage"), F.lit("")), clock).alias("message"))
