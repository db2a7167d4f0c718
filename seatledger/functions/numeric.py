"""Rounding and safe division for reported metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away_from_zero(value: Column, digits: int = 0) -> Column:
    """Scale the double, round it half away from zero, and scale it back.

    ``F.round(x, 2)`` rounds the shortest decimal representation of ``x`` instead. It rounds 1.005,
    which is stored as slightly less, to 1.01, whereas tools that compute in doubles report 1.0.
    """
    if digits == 0:
        return F.round(value)
    scale = float(10**digits)
    return F.round(value * scale) / scale


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is not positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def relative_change(value: Column, base: Column) -> Column:
    """Return ``(value - base) / base``, or null if the base is not positive."""
    return safe_divide(value - base, base)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return F.when(value > 0, value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))
