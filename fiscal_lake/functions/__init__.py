"""Column expressions for public-spending data.

Every function here takes a column name or ``Column`` and returns a ``Column``,
so it runs inside Spark's generated code and composes with ``select``,
``withColumn`` and ``DataFrame.transform``.
"""

from fiscal_lake.functions.change import percent_change, round_to_cents_half_even
from fiscal_lake.functions.money import MONEY_TYPE, SUM_TYPE, currency_text, parse_money
from fiscal_lake.functions.names import canonical_name, marks_invalid, trimmed_upper
from fiscal_lake.functions.snapshots import (
    SNAPSHOT_STAMP_FORMAT,
    snapshot_downloaded_at,
    snapshot_file_name,
    snapshot_stamp,
    snapshot_year,
)
from fiscal_lake.functions.years import parse_year

__all__ = [
    "MONEY_TYPE",
    "SNAPSHOT_STAMP_FORMAT",
    "SUM_TYPE",
    "canonical_name",
    "currency_text",
    "marks_invalid",
    "parse_money",
    "parse_year",
    "percent_change",
    "round_to_cents_half_even",
    "snapshot_downloaded_at",
    "snapshot_file_name",
    "snapshot_stamp",
    "snapshot_year",
    "trimmed_upper",
]
