"""Agency and parent-body name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fiscal_lake.functions._col import ColumnOrName, col

# ASCII whitespace: space, tab, newline, carriage return, form feed, vertical tab.
_ASCII_WHITESPACE_RUN = r"[ \t\n\r\f\x0B]+"

# Catalogue descriptions that contain this text, once upper-cased, mark an invalid code.
INVALID_MARKER = "INVALIDO"


def trimmed_upper(c: ColumnOrName) -> Column:
    """Silver form of a name: strip leading and trailing spaces (U+0020 only), upper-case.

    Tabs, no-break spaces, inner runs of spaces, accents and Unicode form are kept.
    """
    return F.upper(F.trim(col(c)))


def canonical_name(c: ColumnOrName) -> Column:
    """Dimension key of a name: each run of ASCII whitespace becomes one space, then trim and upper-case."""
    return F.upper(F.trim(F.regexp_replace(col(c), _ASCII_WHITESPACE_RUN, " ")))


def marks_invalid(c: ColumnOrName) -> Column:
    """True when a catalogue description marks its code invalid.

    The test is accent-sensitive: ``INVÁLIDO`` does not contain ``INVALIDO``.
    """
    return F.upper(col(c)).contains(INVALID_MARKER)
