"""Brazilian-format money text (``1.234.567,89``) to exact decimals, and back to report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fiscal_lake.functions._col import ColumnOrName, col

# Money is exact: decimal(18,2) holds 16 integer digits and two decimals. Sums widen to decimal(28,2).
MONEY_TYPE = "decimal(18,2)"
SUM_TYPE = "decimal(28,2)"
MAX_INTEGER_DIGITS = 16

# After the separators are swapped: an optional sign, then digits with at most one decimal point.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
_INTEGER_PART = r"^[+-]?([0-9]*)"


def parse_money(c: ColumnOrName) -> Column:
    """Parse money text into ``decimal(18,2)``.

    Every ``.`` is deleted and every ``,`` becomes ``.``; surrounding spaces are ignored. What is
    left must be an optionally signed decimal with at most 16 integer digits; a third decimal is
    rounded half up. Anything else (empty, ``n/d``, ``R$ 1,00``, ``- 5,00``, ``1,2,3``, ``NaN``)
    is null. ``1234.56`` reads as 123456.00, because dots are thousands separators.
    """
    text = F.trim(F.translate(col(c), ",.", "."))
    well_formed = text.rlike(_DECIMAL_TEXT) & (
        F.length(F.regexp_extract(text, _INTEGER_PART, 1)) <= MAX_INTEGER_DIGITS
    )
    return F.when(well_formed, text.try_cast(MONEY_TYPE))


def currency_text(c: ColumnOrName) -> Column:
    """Report text for an amount: ``R$ `` then comma thousands and two decimals (``R$ 7,400.00``)."""
    return F.concat(F.lit("R$ "), F.format_number(col(c), 2))
