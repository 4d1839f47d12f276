"""Explicit schemas of every stored table and stream.

Nothing is read by inference: a schema is declared once here and passed to
every reader, so a dirty file can never change a column type.
"""

from pyspark.sql import types as T

# Stored lake as filed by earlier ingest runs: event time kept as sent.
LAKE = T.StructType([
    T.StructField("number", T.StringType()),
    T.StructField("signature", T.StringType()),
    T.StructField("usage", T.DoubleType()),
    T.StructField("timestamp_text", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

# Lake rows written by this library's ingest: event time already typed.
INGESTED = T.StructType([
    T.StructField("number", T.StringType()),
    T.StructField("signature", T.StringType()),
    T.StructField("usage", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

# The same rows as stored by the ingest: partitioned by arrival date and by
# the ingest run (micro-batch or backfill) that filed them, so that a run
# can be replayed by overwriting its own folders.
INGESTED_LAKE = T.StructType(INGESTED.fields + [T.StructField("ingest_run", T.StringType())])

# The ingest also keeps each record's message id, which tells its place in a broker's log.
IDENTIFIED_LAKE = T.StructType([T.StructField("message_id", T.LongType())] + INGESTED_LAKE.fields)

# Messages pulled from the bus subscription.
BUS = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("delivery_time", T.TimestampType()),
    T.StructField("delivery_attempt", T.IntegerType()),
])

# Rows of the consent file, in file order.
CONSENT_ENTRIES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("number", T.StringType()),
    T.StructField("consent", T.StringType()),
])

# Stored monthly hour-of-day profile, partitioned by year and month.
PROFILE = T.StructType([
    T.StructField("number", T.StringType()),
    T.StructField("signature", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("average_usage", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

# Rejected bus messages kept for operators, partitioned like the lake.
QUARANTINE = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("delivery_time", T.TimestampType()),
    T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("ingest_run", T.StringType()),
])

# Alerts recorded by the alert stream, one batch_id partition per micro-batch.
ALERTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("number", T.StringType()),
    T.StructField("signature", T.StringType()),
    T.StructField("total_usage", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])

# Totals of windows that may still grow, and one row with the newest filing time in microseconds (``clock``).
OPEN_WINDOWS = T.StructType(ALERTS.fields[:-1] + [T.StructField("clock", T.LongType())])

# Late records kept by the monitor, one batch_id partition per micro-batch.
LATE_RECORDS = T.StructType([
    T.StructField("number", T.StringType()),
    T.StructField("signature", T.StringType()),
    T.StructField("usage", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("delay", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

# Late counts kept by the late-report stream.
LATE_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("number", T.StringType()),
    T.StructField("late_count", T.LongType()),
])

# Update-mode late counts carry the micro-batch that emitted them.
LATE_UPDATES = T.StructType(LATE_COUNTS.fields + [T.StructField("batch_id", T.LongType())])

# Alerts on usage above the usual profile, without the micro-batch that raised them.
DEVIATIONS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("number", T.StringType()),
    T.StructField("signature", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("raised_at", T.TimestampType()),
    T.StructField("usage_so_far", T.DoubleType()),
    T.StructField("baseline", T.DoubleType()),
])
