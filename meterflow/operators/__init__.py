"""DataFrame operators.

Each module holds ``DataFrame -> DataFrame`` functions for one concern:

* ``consent``  – resolve the consent file, look up and filter by consent
  (broadcast when proven small, otherwise shuffled, with hot subscribers
  salted).
* ``lake``     – typed scan of stored records, validation and day checks.
* ``ingest``   – decode and validate bus messages into lake rows.
* ``profile``  – day-and-hour totals, monthly profiles and roll-ups.
* ``alerts``   – windowed usage totals and threshold alerts.
* ``lateness`` – arrival delay, the late/on-time split and late counts.
* ``messages`` – masked text payloads for publishing.

They work on batch and streaming inputs alike.
"""
