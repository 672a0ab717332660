"""Null-preserving arithmetic and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemline.functions.text import SPACES, regexp_extract_or_null

_DECIMAL = (
    rf"\A{SPACES}([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?){SPACES}\z"
)


def decimal_number(text: Column | str) -> Column:
    """Parse a finite decimal number. Unlike a cast, this returns null for 'NaN', 'inf', '1d' and '0x1p3'."""
    value = regexp_extract_or_null(text, _DECIMAL).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def whole_number(text: Column | str, type: str = "bigint") -> Column:
    """Parse an integer without precision loss. Accepts a trailing '.0' from tools that store the column as floats."""
    return regexp_extract_or_null(
        text, rf"\A{SPACES}([+-]?[0-9]++)(?:\.0*+)?{SPACES}\z"
    ).try_cast(type)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return F.when(value <= low, low).when(value >= high, high).otherwise(value)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return 100 * F.try_divide(numerator, denominator)


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(values), F.lit(0))


def sort_key(score: Column, decimals: int = 6) -> Column:
    """Return a sort key for the rounded score, so floating-point summation order cannot affect tie-breaking."""
    return F.rint(score * float(10**decimals))
