"""Percentage change between two totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fiscal_lake.functions._col import ColumnOrName, col


def round_to_cents_half_even(x: ColumnOrName) -> Column:
    """A double rounded to two places: ``x * 100`` to the nearest integer, ties to even, over 100.

    The scaled binary value is rounded, so 0.125 gives 0.12 and 1.015 (stored just below) 1.01.
    """
    return F.rint(col(x) * F.lit(100.0)) / F.lit(100.0)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """``(current / previous - 1) * 100`` in doubles, rounded to two places with ties to even.

    Null when either side is null or the previous total is zero. An unrounded 0.125 gives 0.12
    and 1.015 gives 1.01, because the scaled binary value is rounded.
    """
    cur = col(current).cast("double")
    prev = col(previous).cast("double")
    change = (cur / prev - F.lit(1.0)) * F.lit(100.0)
    return F.when(prev != 0, round_to_cents_half_even(change))
