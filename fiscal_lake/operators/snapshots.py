"""Bronze snapshot files: which file feeds silver, and how files relate to each other.

A year is downloaded again about monthly, so the same agency and year recur in many files.
The newest download of a year is the file with the greatest name, because the stamp in the
name is ``yyyyMMdd_HHmmss``; arrival time plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscal_lake.functions import (
    snapshot_downloaded_at,
    snapshot_year,
)
from fiscal_lake.operators.cleaning import (
    BRONZE_COLUMNS,
    SILVER_COLUMNS,
    critical_null,
    drop_critical_nulls,
    type_bronze,
)

PER_YEAR = "per_year"
GLOBAL = "global"


class NoSnapshotError(FileNotFoundError):
    """Raised when no bronze snapshot file exists to build silver from."""


def latest_files(bronze: DataFrame, scope: str = PER_YEAR) -> DataFrame:
    """``snapshot_year, arquivo``: the newest file of each year, or the single greatest name overall.

    Reads only the ``arquivo`` column. Distinct names are found first (a partial aggregate, so
    each task ships one row per file), and the year is parsed from those names only.
    """
    names = bronze.select("arquivo").where(F.col("arquivo").isNotNull()).distinct()
    if scope == PER_YEAR:
        return (
            names.select(snapshot_year("arquivo").alias("snapshot_year"), "arquivo")
            .where(F.col("snapshot_year").isNotNull())
            .groupBy("snapshot_year")
            .agg(F.max("arquivo").alias("arquivo"))
        )
    if scope == GLOBAL:
        return names.agg(F.max("arquivo").alias("arquivo")).where(F.col("arquivo").isNotNull()).select(
            snapshot_year("arquivo").alias("snapshot_year"), "arquivo"
        )
    raise ValueError(f"scope must be {PER_YEAR!r} or {GLOBAL!r}, not {scope!r}")


def selected_file_names(bronze: DataFrame, scope: str = PER_YEAR) -> list[str]:
    """Names of the files that feed silver, one per snapshot year or one in all; raises ``NoSnapshotError`` when there are none."""
    rows = latest_files(bronze, scope).collect()
    if not rows:
        raise NoSnapshotError("no bronze snapshot file to build silver from")
    return sorted(r["arquivo"] for r in rows)


def snapshot_rows(bronze: DataFrame, scope: str = PER_YEAR) -> DataFrame:
    """Bronze rows of the selected files.

    The file names become an ``IN`` filter that reaches the Parquet scan, so row groups and
    partitions of other files are skipped rather than joined away.
    """
    return bronze.where(F.col("arquivo").isin(selected_file_names(bronze, scope)))


def latest_snapshot_summary(bronze: DataFrame, scope: str = PER_YEAR) -> DataFrame:
    """``snapshot_year, arquivo, n_rows`` for the selected files; rows are counted with repeats."""
    chosen = snapshot_rows(bronze, scope)
    return chosen.groupBy("arquivo").agg(F.count(F.lit(1)).alias("n_rows")).select(
        snapshot_year("arquivo").alias("snapshot_year"), "arquivo", "n_rows"
    )


def snapshot_inventory(bronze: DataFrame) -> DataFrame:
    """One row per file: year and download time from the name, arrival, size, and late arrival.

    A file landed late when another file of its year has a greater name and landed earlier.
    The window runs over the per-file summary, which has one row per download.
    """
    files = bronze.groupBy("arquivo").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n_rows")
    )
    newer = (
        Window.partitionBy("snapshot_year")
        .orderBy(F.col("arquivo").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        files.withColumn("snapshot_year", snapshot_year("arquivo"))
        .withColumn("earliest_newer_landing", F.min("landed_at").over(newer))
        .select(
            "arquivo",
            "snapshot_year",
            snapshot_downloaded_at("arquivo").alias("downloaded_at"),
            "landed_at",
            "n_rows",
            F.coalesce(F.col("earliest_newer_landing") < F.col("landed_at"), F.lit(False)).alias(
                "landed_late"
            ),
        )
    )


def row_audit(selected_rows: DataFrame) -> DataFrame:
    """Rows read, dropped for nulls, dropped as duplicates and written, per snapshot year.

    ``selected_rows`` are the bronze rows of the files that feed silver. A cleaned row that several
    years' files share is written once and counts for the lowest of these years, so ``rows_written``
    sums to the silver row count.
    """
    typed = type_bronze(selected_rows.withColumn("snapshot_year", snapshot_year("arquivo")), keep=("snapshot_year",))
    read = typed.groupBy("snapshot_year").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(critical_null()).alias("dropped_nulls"),
    )
    written = (
        drop_critical_nulls(typed)
        .groupBy(*SILVER_COLUMNS)
        .agg(F.min("snapshot_year").alias("snapshot_year"))
        .groupBy("snapshot_year")
        .agg(F.count(F.lit(1)).alias("rows_written"))
    )
    return (
        read.join(written, "snapshot_year", "left")
        .withColumn("rows_written", F.coalesce("rows_written", F.lit(0).cast("bigint")))
        .select(
            "snapshot_year",
            "rows_read",
            "dropped_nulls",
            (F.col("rows_read") - F.col("dropped_nulls") - F.col("rows_written")).alias("dropped_duplicates"),
            "rows_written",
        )
    )


def cleaned_all_files(bronze: DataFrame) -> DataFrame:
    """Every file cleaned: typed, critical nulls dropped, one copy of equal rows within a file."""
    typed = drop_critical_nulls(type_bronze(bronze, keep=("arquivo",)))
    return typed.dropDuplicates(["arquivo", *SILVER_COLUMNS]).select("arquivo", *SILVER_COLUMNS)


def snapshot_revisions(bronze: DataFrame) -> DataFrame:
    """How an agency's paid amount for a year changes from one download of that year to the next.

    Uses rows whose year matches the file's year and whose agency code is present; several rows
    of one code in one file count with their greatest ``pago``. Each code-year holds one row per
    download, so the ordering window stays small.
    """
    typed = drop_critical_nulls(type_bronze(bronze, keep=("arquivo",)))
    per_file = (
        typed.where(
            (F.col("ano") == snapshot_year("arquivo")) & F.col("codigo_orgao").isNotNull()
        )
        .groupBy("ano", "codigo_orgao", "arquivo")
        .agg(F.max("pago").alias("pago"))
    )
    order = Window.partitionBy("ano", "codigo_orgao").orderBy("arquivo")
    return (
        per_file.withColumn("prev_arquivo", F.lag("arquivo").over(order))
        .withColumn("prev_pago", F.lag("pago").over(order))
        .where(F.col("prev_arquivo").isNotNull())
        .select(
            "ano",
            "codigo_orgao",
            "arquivo",
            "prev_arquivo",
            "pago",
            "prev_pago",
            (F.col("pago") - F.col("prev_pago")).alias("delta"),
        )
    )


def duplicate_rows_per_file(bronze: DataFrame) -> DataFrame:
    """Per file: rows, rows repeated exactly in the raw text, rows that repeat only once cleaned."""
    raw_cols = ["arquivo", "landed_at", *BRONZE_COLUMNS]
    raw = (
        bronze.groupBy(*raw_cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("arquivo")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    )
    clean = (
        drop_critical_nulls(type_bronze(bronze, keep=("arquivo",)))
        .groupBy("arquivo", *SILVER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("arquivo")
        .agg(F.sum("copies").alias("clean_rows"), F.count(F.lit(1)).alias("clean_distinct"))
    )
    return raw.join(clean, "arquivo", "left").select(
        "arquivo",
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("raw_repeats"),
        F.coalesce(F.col("clean_rows") - F.col("clean_distinct"), F.lit(0)).cast("bigint").alias("clean_repeats"),
    )


def year_mismatch(bronze: DataFrame) -> DataFrame:
    """Per file, rows whose readable year differs from the year the file was downloaded for."""
    typed = type_bronze(bronze, keep=("arquivo",)).withColumn("ano_arquivo", snapshot_year("arquivo"))
    return (
        typed.where(F.col("ano").isNotNull() & ~F.col("ano").eqNullSafe(F.col("ano_arquivo")))
        .groupBy("arquivo", "ano_arquivo", F.col("ano").alias("ano_lido"))
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
