"""Column expressions used inside the operators.

All but ``keyed_hash``, whose key must not show in plans, are compositions of Spark built-ins, so they
run in the JVM, take part in whole-stage code generation and never ship rows to Python.
They are also independent of ``spark.sql.session.timeZone``: every local
date, hour or printed time names its zone explicitly.
"""

from meterflow.functions.clock import (
    format_local,
    local_date,
    local_hour,
    local_seconds,
    parse_wall_clock,
    seconds_between,
    with_wall_clock,
)
from meterflow.functions.wire import (
    is_decimal_text,
    keyed_hash,
    mask_number,
    plain_decimal,
    pseudonymise,
    wire_fields,
)

__all__ = [
    "format_local",
    "is_decimal_text",
    "keyed_hash",
    "local_date",
    "local_hour",
    "local_seconds",
    "mask_number",
    "parse_wall_clock",
    "plain_decimal",
    "pseudonymise",
    "seconds_between",
    "wire_fields",
    "with_wall_clock",
]
