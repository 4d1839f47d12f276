"""Readers for the lake, the message bus, the consent file and stored profiles.

Batch readers live in ``tables``, streaming readers in ``streams``.  Every
reader takes the location as an argument and applies a declared schema.
"""
from meterflow.sources.tables import (
    read_bus,
    read_consent_csv,
    read_consent_entries,
    read_ingested_lake,
    read_lake,
    read_profiles,
    read_quarantine,
    select_month,
    table_path,
)

__all__ = [
    "read_bus",
    "read_consent_csv",
    "read_consent_entries",
    "read_ingested_lake",
    "read_lake",
    "read_profiles",
    "read_quarantine",
    "select_month",
    "table_path",
]
