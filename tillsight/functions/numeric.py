"""Rounding and elapsed-time expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, digits: int) -> Column:
    """Round half away from zero on the scaled binary value, as SQL engines round doubles.

    x is multiplied by 10^digits; the product is rounded to the nearest
    integer with halves away from zero and divided back.
    """
    scale = float(10 ** digits)
    v = col.cast("double") * F.lit(scale)
    whole = F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v)).cast("double")
    rounded = whole + F.when(F.abs(v - whole) >= 0.5, F.signum(v)).otherwise(F.lit(0.0))
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(rounded / F.lit(scale))


def round_money(col: Column, digits: int = 2) -> Column:
    """Round an exactly summed money amount half away from zero in decimal arithmetic."""
    return F.round(col.cast("decimal(38,10)"), digits).cast("double")


def round_half_even(col: Column, digits: int) -> Column:
    """Round half to even on the binary value, as numpy's ``round`` does.

    The value is scaled by 10^digits, rounded to the nearest integer with ties
    to even (``rint``) and scaled back, so results match array libraries bit
    for bit rather than rounding the shortest decimal form of the double.
    """
    scale = float(10 ** digits)
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(F.rint(col * scale) / scale)


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end`` (floor of seconds / 86400)."""
    seconds = F.timestamp_diff("SECOND", start, end)
    return F.floor(seconds / F.lit(86400)).cast("bigint")


def money_sum(col: Column) -> Column:
    """Order-independent sum of money: each value to 6 decimals, summed exactly, as double.

    Double sums depend on the order rows are combined in, which varies with
    partitioning; an exact decimal sum makes totals and their rounding stable.
    """
    return F.sum(col.cast("decimal(20,6)")).cast("double")
