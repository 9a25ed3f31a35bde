"""Year text to integer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fiscal_lake.functions._col import ColumnOrName, col


def parse_year(c: ColumnOrName) -> Column:
    """Read year text as ``int``: trim spaces, drop a trailing ``.0`` part, else null.

    ``' 2024 '`` and ``'2024.0'`` give 2024; ``''`` and ``'abc'`` give null.
    """
    text = F.regexp_replace(F.trim(col(c)), r"\.0*$", "")
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))
