"""Defaults shared by the jobs.

Every value here is only a default: each operator takes it as a keyword
argument, so a deployment can change windows, limits or the zone without
touching code.
"""

# Zone of the wall-clock texts sent by devices and of every local date,
# hour and printed time the jobs produce.
ZONE = "Europe/Rome"

# Wire layout of one usage record: number,signature,usage,timestamp.
WIRE_FIELDS = ("number", "signature", "usage", "timestamp")
WIRE_HEADER = "number,signature,usage,timestamp"
WIRE_SEPARATOR = ","

# Text that marks a stray header row inside stored data.
HEADER_NUMBER = "number"

# Environment variable that gives the commands the secret key of the number hashes.
KEY_VARIABLE = "METERFLOW_NUMBER_KEY"

# Usage alerts: window length, slide (None means tumbling) and threshold.
# A window alerts when its total is strictly above the threshold.
ALERT_WINDOW = "30 seconds"
ALERT_SLIDE = None
ALERT_THRESHOLD = 8000.0

# Event-time watermark of the streaming alert job.
ALERT_WATERMARK_SECONDS = 100
ALERT_WATERMARK = f"{ALERT_WATERMARK_SECONDS} seconds"

# A record is late when it is filed strictly more than this many seconds
# after its event time.
LATE_LIMIT_SECONDS = 100

# Window of the late-record report and the trigger of its stream.
LATE_WINDOW = "60 seconds"
LATE_TRIGGER = "60 seconds"

# How long the update-mode late report keeps a window open for late records.
LATE_RETENTION = "2 days"

# Streaming lake sources admit at most this many new files per micro-batch.
MAX_FILES_PER_TRIGGER = 2

# The value that grants consent, compared exactly.
CONSENT_GRANTED = "yes"

# A consent side is broadcast only when its row count is proven at or below
# this bound (a decision row is a 32-character hash plus a short value, so
# about 80 MB in memory at the bound); above it the join shuffles and
# adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 1_000_000

# A stream joins its consent side to every micro-batch, so what is broadcast is sent once per
# micro-batch.  Above this many rows the side stays on the executors instead.
STREAM_BROADCAST_MAX_ROWS = 10_000

# A subscriber is hot when it carries more than this share of all records;
# at most 1 / HOT_SHARE subscribers can be hot.  Their rows are spread over
# SALT_BUCKETS join keys when a consent join has to shuffle.
HOT_SHARE = 0.01
SALT_BUCKETS = 32

# Printed form of window bounds in published messages.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
