"""Exact numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import trim_whitespace


def round_half_even_ratio(total: Column, count: Column, digits: int = 1) -> Column:
    """``total / count`` rounded to ``digits`` decimals, exact halves to even.

    Works on the exact integer ratio (no floating-point mean in between), so a mean of
    exactly x.x5 always goes to the even neighbour. Null when ``count`` is 0 or null.
    Evaluated once per group, so the decimal arithmetic costs nothing noticeable.
    """
    scale = 10 ** digits
    scaled = total.cast("decimal(38,0)") * F.lit(scale).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    remainder = F.pmod(scaled, n)
    quotient = ((scaled - remainder) / n).cast("decimal(38,0)")
    twice = remainder * F.lit(2)
    bump = (F.when(twice > n, F.lit(1))
            .when((twice == n) & (F.pmod(quotient, F.lit(2)) == 1), F.lit(1))
            .otherwise(F.lit(0)))
    rounded = (quotient + bump).cast("double") / F.lit(float(scale))
    return F.when(count > 0, rounded)


def int_or_zero(text: Column, to_type: str = "bigint") -> Column:
    """Number from element text: absent or blank is 0; other non-numbers are null."""
    cleaned = trim_whitespace(text)
    return (F.when(text.isNull() | (cleaned == ""), F.lit(0).cast(to_type))
            .otherwise(cleaned.try_cast(to_type)))


def int_or_null(text: Column, to_type: str = "bigint") -> Column:
    """Number from element text: blank or non-numeric is null."""
    return trim_whitespace(text).try_cast(to_type)
