"""Expressions over the comma-separated wire text and subscriber numbers."""

from __future__ import annotations

import hmac

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.config import WIRE_SEPARATOR

# Optional sign, digits with an optional fraction, or a bare fraction.
# Excludes NaN, infinity, exponents, blanks and any other text.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pseudonymise(number: Column | str, key: str | None = None) -> Column:
    """Lower-case hex MD5 of the number's UTF-8 bytes, hashed again with ``key`` if there is one.

    Without a key it hides numbers from casual readers but is not anonymisation, since short
    numbers can be recovered by enumeration.
    """
    return F.md5(_col(number)) if key is None else keyed_hash(F.md5(_col(number)), key)


def keyed_hash(text: Column | str, key: str) -> Column:
    """Lower-case hex HMAC-SHA-256 of a text; null stays null.

    The key is part of the function's code.  As a literal of a Spark expression it would show in
    plans and event logs.
    """
    secret = key.encode()

    @F.pandas_udf("string")
    def keyed(texts: pd.Series) -> pd.Series:
        places, distinct = pd.factorize(texts)
        hashed = [hmac.digest(secret, t.encode(), "sha256").hex() for t in distinct]
        # A null has place -1.
        return pd.Series(np.array([*hashed, None], dtype=object)[places])

    return keyed(_col(text))


def mask_number(hashed: Column | str) -> Column:
    """Last four characters of a hashed number, the only part published."""
    return F.right(_col(hashed), F.lit(4))


def wire_fields(text: Column | str) -> Column:
    """Split a wire text on every comma, keeping empty and trailing fields."""
    return F.split(_col(text), WIRE_SEPARATOR, -1)


def plain_decimal(number: Column | str) -> Column:
    """A finite number as plain decimal text, never with an exponent; null stays null.

    It has the fewest digits that read back as the same value, and no point if it is whole.
    The exponent of the usual text only tells where the point goes.  That text can have more digits
    than needed (2E23 as 1.9999999999999998E23), so long ones, and those of the
    smallest numbers, are rounded for as long as they still read back the same.
    """
    size = F.abs(_col(number))
    usual = size.cast("string")
    rounded = F.transform(F.sequence(F.lit(0), F.lit(16)), lambda places: F.printf(
        F.concat(F.lit("%."), places.cast("string"), F.lit("E")), size))
    shortest = F.get(F.filter(rounded, lambda text: text.try_cast("double") == size), F.lit(0))
    text = F.when((F.length(usual) >= 15) | (size < 1e-300), F.coalesce(shortest, usual)).otherwise(usual)
    digits = F.rtrim(F.regexp_replace(F.regexp_extract(text, r"^([\d.]+)", 1), r"\.", ""), F.lit("0"))
    whole = (F.length(F.regexp_extract(text, r"^(\d+)", 1))
             + F.coalesce(F.regexp_extract(text, r"E\+?(-?\d+)", 1).try_cast("int"), F.lit(0)))
    zeros = lambda count: F.repeat(F.lit("0"), F.greatest(count, F.lit(0)))
    before = F.concat(F.substring(digits, F.lit(1), F.greatest(whole, F.lit(0))), zeros(whole - F.length(digits)))
    after = F.concat(zeros(-whole), F.substring(digits, F.greatest(whole, F.lit(0)) + 1, F.length(digits)))
    shown = F.regexp_replace(F.concat(before, F.lit("."), after), r"^0+(?=\d)", "")
    shown = F.regexp_replace(F.regexp_replace(shown, r"^\.", "0."), r"\.$", "")
    return F.concat(F.when(_col(number) < 0, "-").otherwise(""), shown)


def is_decimal_text(text: Column | str) -> Column:
    """True when the text is a finite plain decimal number."""
    return _col(text).rlike(DECIMAL_PATTERN)
