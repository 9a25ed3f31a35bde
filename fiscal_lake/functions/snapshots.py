"""Bronze snapshot file names: ``gastos_<year>_<yyyyMMdd>_<HHmmss>.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fiscal_lake.functions._col import ColumnOrName, col

SNAPSHOT_STAMP_FORMAT = "yyyyMMdd_HHmmss"


def snapshot_year(arquivo: ColumnOrName) -> Column:
    """The year a file was downloaded for: the digits between ``gastos_`` and the next ``_``."""
    return F.regexp_extract(col(arquivo), r"^gastos_([0-9]+)_", 1).try_cast("int")


def snapshot_stamp(arquivo: ColumnOrName) -> Column:
    """The download stamp ``yyyyMMdd_HHmmss`` of a file name, or null."""
    stamp = F.regexp_extract(col(arquivo), r"^gastos_[0-9]+_([0-9]{8}_[0-9]{6})\.csv$", 1)
    return F.when(stamp != "", stamp)


def snapshot_downloaded_at(arquivo: ColumnOrName) -> Column:
    """The download time in a file name, read as UTC."""
    stamp = snapshot_stamp(arquivo)

    def part(start: int, length: int) -> Column:
        return F.substring(stamp, start, length).cast("int")

    return F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2), F.lit("UTC")
    )


def snapshot_file_name(year: ColumnOrName, stamp: ColumnOrName) -> Column:
    """Inverse of the two parts: ``gastos_<year>_<stamp>.csv``."""
    return F.concat(F.lit("gastos_"), col(year).cast("string"), F.lit("_"), col(stamp), F.lit(".csv"))
