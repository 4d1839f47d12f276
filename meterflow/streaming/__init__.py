"""Structured Streaming jobs.

* ``ingest``  – bus messages to the pseudonymised lake and the quarantine,
  as a stream or as a one-day batch backfill that yields the same rows.
* ``monitor`` – the alert stream (watermarked, append mode) and the late
  report stream (complete or update mode) over one consent-filtered lake
  stream, each with its sinks.

``python -m meterflow.streaming`` runs the ingest and the monitor as one
long-running application.

Every query has a checkpoint; outputs are keyed on the micro-batch id so a
restart neither loses nor repeats rows.
"""
