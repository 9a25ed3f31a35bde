"""Bronze snapshot sink: header CSV folders per snapshot year and download stamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscal_lake.functions import snapshot_stamp, snapshot_year
from fiscal_lake.operators.cleaning import BRONZE_COLUMNS
from fiscal_lake.sinks.parquet import balanced
from fiscal_lake.sinks.versioned import path_exists
from fiscal_lake.sources.bronze_csv import ESCAPES, read_snapshots

SNAPSHOT_PARTITIONS = ["snapshot_year", "snapshot_stamp"]

# CSV dialect of bronze files: header row, double quotes escaped by doubling, values written
# exactly (no trimming), null as an empty field and an empty string as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


def with_snapshot_parts(bronze: DataFrame) -> DataFrame:
    """Bronze rows with ``snapshot_year`` and ``snapshot_stamp`` taken from ``arquivo``."""
    return bronze.select(
        snapshot_year("arquivo").alias("snapshot_year"),
        snapshot_stamp("arquivo").alias("snapshot_stamp"),
        *BRONZE_COLUMNS,
    )


class SnapshotConflictError(ValueError):
    """Raised when a snapshot would replace an earlier one that holds other rows."""


def _escaped(column: str) -> Column:
    """A text on one line: line breaks and backslashes as a backslash and a letter."""
    text = F.col(column).cast("string")
    for plain, coded in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text.alias(column)


def _has_new_rows(typed: DataFrame, path: str) -> bool:
    """Whether ``typed`` adds rows to the snapshots of the same names; fails if it lacks any of theirs.

    Rows are counted with their repeats, in one grouping over both sides.
    """
    spark = typed.sparkSession
    if not path_exists(spark, path):
        return True
    names = typed.select(*SNAPSHOT_PARTITIONS).distinct()
    earlier = read_snapshots(spark, path).join(names, SNAPSHOT_PARTITIONS, "left_semi")
    both = typed.withColumn("change", F.lit(1)).unionByName(earlier.withColumn("change", F.lit(-1)))
    changes = both.groupBy(*typed.columns).agg(F.sum("change").alias("change"))
    found = changes.agg(F.min("change").alias("least"), F.max("change").alias("most")).first()
    if (found["least"] or 0) < 0:
        raise SnapshotConflictError(f"a snapshot under {path} holds rows that its new version lacks")
    return (found["most"] or 0) > 0


def append_snapshots(rows: DataFrame, path: str) -> None:
    """Add snapshot folders under ``path``; earlier snapshots keep their rows.

    ``rows`` carries ``snapshot_year``, ``snapshot_stamp`` and the eight text columns. Writing the
    same snapshot again changes nothing, and one that a stopped job left incomplete is completed.
    A snapshot that lacks rows of an earlier one of its name is refused with
    ``SnapshotConflictError``.
    """
    missing = [c for c in (*SNAPSHOT_PARTITIONS, *BRONZE_COLUMNS) if c not in rows.columns]
    if missing:
        raise ValueError(f"snapshot rows lack {missing}")
    typed = rows.select(
        F.col("snapshot_year").cast("int"), "snapshot_stamp", *[F.col(c).cast("string") for c in BRONZE_COLUMNS]
    )
    if not _has_new_rows(typed, path):
        return
    (
        balanced(typed.select(*SNAPSHOT_PARTITIONS, *map(_escaped, BRONZE_COLUMNS)), SNAPSHOT_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy(*SNAPSHOT_PARTITIONS)
        .csv(path)
    )
