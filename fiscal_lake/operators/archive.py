"""Repeated downloads kept only once: each record with the span of snapshot files that hold it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscal_lake.functions import snapshot_year
from fiscal_lake.operators.cleaning import BRONZE_COLUMNS

ARCHIVE_KEY = ["snapshot_year", *BRONZE_COLUMNS]


def archive_snapshots(bronze: DataFrame) -> DataFrame:
    """One row per record, year and unbroken series of that year's files that hold it equally often.

    A record is the eight text columns, null equal to null. Copies are counted before anything is
    shuffled, so a record meets itself at most once per file. Files whose names tell no year are
    a group of their own.
    """
    files = bronze.select("arquivo").distinct().withColumn("snapshot_year", snapshot_year("arquivo"))
    place = F.row_number().over(Window.partitionBy("snapshot_year").orderBy("arquivo"))  # one row per file
    numbered = files.select(F.col("arquivo").alias("file"), "snapshot_year", place.alias("place"))
    held = bronze.groupBy("arquivo", *BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("copias"))
    held = held.join(numbered, F.col("arquivo").eqNullSafe(F.col("file")))
    # Within files that follow each other, place and row number grow alike.
    series = F.col("place") - F.row_number().over(Window.partitionBy(*ARCHIVE_KEY, "copias").orderBy("place"))
    return (
        held.withColumn("series", series)
        .groupBy(*ARCHIVE_KEY, "copias", "series")
        .agg(F.min("arquivo").alias("de_arquivo"), F.max("arquivo").alias("ate_arquivo"))
        .select(*ARCHIVE_KEY, "de_arquivo", "ate_arquivo", "copias")
    )


def rebuild_snapshot(archive: DataFrame, arquivo: str) -> DataFrame:
    """The rows of one snapshot file, repeats included, from the archive alone."""
    year = snapshot_year(F.lit(arquivo))
    held = archive.where(F.col("snapshot_year").eqNullSafe(year) & F.lit(arquivo).between(F.col("de_arquivo"), F.col("ate_arquivo")))
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copias")))
    return held.select(F.lit(arquivo).alias("arquivo"), *BRONZE_COLUMNS, copies.alias("copy")).drop("copy")
