"""Bronze CSV scan: header files under snapshot folders, every column text, bound by header name."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscal_lake.functions import snapshot_file_name
from fiscal_lake.operators.cleaning import BRONZE_COLUMNS

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    # The writer stores null as an empty field and an empty string as "". Spark would read both
    # as null when nullValue is empty, so nullValue is set to a character no text field holds:
    # an empty field still reads as null and "" reads as the empty string.
    "nullValue": "\u0000",
    "emptyValue": "",
    # Each file's header is checked against the expected names, so a file whose columns are
    # ordered differently fails instead of binding values to the wrong columns.
    "enforceSchema": "false",
}

#: How snapshots keep each value on one line, so that a large file can be read by several tasks.
#: Backslashes are coded first and read back last.
ESCAPES = {"\\": "\\b", "\n": "\\n", "\r": "\\r"}

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BRONZE_COLUMNS]
    + [T.StructField("snapshot_year", T.IntegerType()), T.StructField("snapshot_stamp", T.StringType())]
)


def read_snapshots(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Every snapshot under ``path``: ``snapshot_year, snapshot_stamp`` and the eight text columns.

    A BOM is dropped, quoted commas and doubled quotes read back intact, an empty field is null
    and ``""`` is an empty string. Line breaks inside values come back from their escapes.
    ``multi_line`` is for files of other programs: texts are taken as they stand, line breaks
    included, and each file is read in one task.
    """
    frame = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .schema(SNAPSHOT_SCHEMA)
        .csv(path)
    )
    texts = [F.col(c) if multi_line else _unescaped(c) for c in BRONZE_COLUMNS]
    return frame.select("snapshot_year", "snapshot_stamp", *texts)


def _unescaped(column: str) -> Column:
    text = F.col(column)
    for plain, coded in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text.alias(column)


def snapshots_as_bronze(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows in bronze form: ``arquivo`` rebuilt from the folder names, then the text columns."""
    return snapshots.select(
        snapshot_file_name("snapshot_year", "snapshot_stamp").alias("arquivo"), *BRONZE_COLUMNS
    )


_SNAPSHOT_FOLDER = re.compile(r"snapshot_year=([0-9]+)/snapshot_stamp=([^/]+)/")


def listed_snapshot_names(snapshots: DataFrame) -> set[str]:
    """Snapshot file names (``gastos_<year>_<stamp>.csv``) read from the folder layout alone.

    Uses the file listing Spark keeps for the scan, so no snapshot data is read.
    """
    names = set()
    for path in snapshots.inputFiles():
        match = _SNAPSHOT_FOLDER.search(unquote(path))
        if match:
            names.add(f"gastos_{match.group(1)}_{match.group(2)}.csv")
    return names
