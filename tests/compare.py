"""Row-multiset comparison of Spark results with reference results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pyarrow as pa

from meterflow.plans import catalog

VIEW_TABLES = (catalog.LAKE, catalog.BUS, catalog.CONSENT_ENTRIES, catalog.PROFILES)


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of_arrow(table: pa.Table) -> list[tuple]:
    cols = table.column_names
    return [tuple(_value(r[c]) for c in cols) for r in table.to_pylist()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return table.column_names, rows_of_arrow(table)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.sql(sql).to_arrow_table()
    return table.column_names, rows_of_arrow(table)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    if a == e:
        return
    ca, ce = {}, {}
    for r in a:
        ca[r] = ca.get(r, 0) + 1
    for r in e:
        ce[r] = ce.get(r, 0) + 1
    extra = [r for r in ca if ca[r] > ce.get(r, 0)][:5]
    missing = [r for r in ce if ce[r] > ca.get(r, 0)][:5]
    raise AssertionError(
        f"{label}: {len(a)} rows vs {len(e)} expected\n"
        f"unexpected: {extra}\nmissing: {missing}")
