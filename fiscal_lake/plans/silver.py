"""Bronze to silver jobs and the questions asked of bronze snapshots.

Every job takes the Spark session and the folder holding the input tables, and returns a
DataFrame. Jobs that publish (``bronze_to_silver``, ``bronze_to_silver_global``) write their
table first and return it scanned back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fiscal_lake.functions import canonical_name, parse_money, parse_year, trimmed_upper
from fiscal_lake.operators import cleaning, snapshots
from fiscal_lake.operators.cleaning import SILVER_COLUMNS, SILVER_SCHEMA
from fiscal_lake.plans.sql_fragments import (
    NOT_CRITICAL_NULL_SQL,
    SILVER_COLUMNS_SQL,
    SILVER_CTES_SQL,
    TYPED_COLUMNS_SQL,
    canonical_sql,
    file_year_sql,
    money_sql,
    upper_trim_sql,
    year_sql,
)
from fiscal_lake.session import dataset_dir
from fiscal_lake.sinks.parquet import replace_table
from fiscal_lake.sinks.versioned import PublishedTable, new_version
from fiscal_lake.sources.tables import read_bronze


def silver_rows(spark: SparkSession, tables_dir: str, scope: str = snapshots.PER_YEAR) -> DataFrame:
    """Silver as a lazy plan: the selected snapshot files cleaned (no write)."""
    bronze = read_bronze(spark, tables_dir)
    return cleaning.clean(snapshots.snapshot_rows(bronze, scope))


# --- snapshot selection -------------------------------------------------------------------------


def latest_snapshot_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest bronze file of each downloaded year, with its row count."""
    return snapshots.latest_snapshot_summary(read_bronze(spark, tables_dir), snapshots.PER_YEAR)


LATEST_SNAPSHOT_PER_YEAR_SQL = f"""
SELECT CAST({file_year_sql()} AS INTEGER) AS snapshot_year, arquivo, CAST(count(*) AS BIGINT) AS n_rows
FROM spend_bronze
WHERE arquivo IN (
  SELECT max(arquivo) FROM spend_bronze WHERE {file_year_sql()} IS NOT NULL GROUP BY {file_year_sql()}
)
GROUP BY arquivo
"""


def latest_snapshot_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single greatest bronze file name overall; fails when bronze is empty."""
    summary = snapshots.latest_snapshot_summary(read_bronze(spark, tables_dir), snapshots.GLOBAL)
    return summary.select("arquivo", "snapshot_year", "n_rows")


LATEST_SNAPSHOT_GLOBAL_SQL = f"""
SELECT arquivo, {file_year_sql()} AS snapshot_year, CAST(count(*) AS BIGINT) AS n_rows
FROM spend_bronze
WHERE arquivo = (SELECT max(arquivo) FROM spend_bronze)
GROUP BY arquivo
"""


# --- value parsing ------------------------------------------------------------------------------


def money_text_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct money text of bronze with its exact decimal value."""
    bronze = read_bronze(spark, tables_dir)
    texts = bronze.select(F.explode(F.array("empenhado", "liquidado", "pago")).alias("texto"))
    return texts.where(F.col("texto").isNotNull()).distinct().select("texto", parse_money("texto").alias("valor"))


MONEY_TEXT_VALUES_SQL = f"""
WITH texts AS (
  SELECT empenhado AS texto FROM spend_bronze UNION
  SELECT liquidado FROM spend_bronze UNION
  SELECT pago FROM spend_bronze
)
SELECT texto, {money_sql('texto')} AS valor FROM texts WHERE texto IS NOT NULL
"""


def year_text_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct bronze year text with its integer year."""
    bronze = read_bronze(spark, tables_dir)
    texts = bronze.select(F.col("ano").alias("texto")).where(F.col("texto").isNotNull()).distinct()
    return texts.select("texto", parse_year("texto").alias("ano_int"))


YEAR_TEXT_VALUES_SQL = f"""
SELECT texto, {year_sql('texto')} AS ano_int
FROM (SELECT DISTINCT ano AS texto FROM spend_bronze WHERE ano IS NOT NULL)
"""


def name_normalisations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both normalisations of every distinct agency and parent name."""
    bronze = read_bronze(spark, tables_dir)
    names = bronze.select(F.explode(F.array("orgao", "orgaoSuperior")).alias("nome"))
    return (
        names.where(F.col("nome").isNotNull())
        .distinct()
        .select("nome", trimmed_upper("nome").alias("trimmed_upper"), canonical_name("nome").alias("canonical"))
    )


NAME_NORMALISATIONS_SQL = f"""
WITH names AS (SELECT orgao AS nome FROM spend_bronze UNION SELECT orgaoSuperior FROM spend_bronze)
SELECT nome, {upper_trim_sql('nome')} AS trimmed_upper, {canonical_sql('nome')} AS canonical
FROM names WHERE nome IS NOT NULL
"""


# --- typed rows and cleaning stages -------------------------------------------------------------


def typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze row renamed and typed, with its file; nothing dropped."""
    return cleaning.type_bronze(read_bronze(spark, tables_dir), keep=("arquivo",))


TYPED_ROWS_SQL = f"SELECT arquivo, {TYPED_COLUMNS_SQL} FROM spend_bronze"


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest file per year that cleaning drops, raw text kept, with the first reason."""
    chosen = snapshots.snapshot_rows(read_bronze(spark, tables_dir), snapshots.PER_YEAR)
    raw = ["arquivo", *cleaning.BRONZE_COLUMNS]
    typed = chosen.select(
        *[F.col(c).alias(f"raw_{c}") for c in raw], *cleaning.typed_columns()
    )
    return typed.where(cleaning.critical_null()).select(
        *[F.col(f"raw_{c}").alias(c) for c in raw], cleaning.rejection_reason().alias("reason")
    )


REJECTED_ROWS_SQL = f"""
WITH {SILVER_CTES_SQL},
chosen AS (
  SELECT b.*, {money_sql('b.empenhado')} AS e, {money_sql('b.liquidado')} AS l, {money_sql('b.pago')} AS p,
         {upper_trim_sql('b.orgao')} AS o
  FROM spend_bronze b WHERE arquivo IN (SELECT arquivo FROM latest_files)
)
SELECT arquivo, ano, orgao, codigoOrgao, orgaoSuperior, codigoOrgaoSuperior, empenhado, liquidado, pago,
       CASE WHEN o IS NULL THEN 'orgao' WHEN e IS NULL THEN 'empenhado'
            WHEN l IS NULL THEN 'liquidado' ELSE 'pago' END AS reason
FROM chosen WHERE o IS NULL OR e IS NULL OR l IS NULL OR p IS NULL
"""


def dedupe_all_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file cleaned, one copy of equal rows kept within each file."""
    return snapshots.cleaned_all_files(read_bronze(spark, tables_dir))


DEDUPE_ALL_SNAPSHOTS_SQL = f"""
SELECT DISTINCT arquivo, {SILVER_COLUMNS_SQL}
FROM (SELECT arquivo, {TYPED_COLUMNS_SQL} FROM spend_bronze)
WHERE {NOT_CRITICAL_NULL_SQL}
"""


def row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, dropped for nulls, dropped as duplicates and written, per selected snapshot year."""
    chosen = snapshots.snapshot_rows(read_bronze(spark, tables_dir), snapshots.PER_YEAR)
    return snapshots.row_audit(chosen)


ROW_AUDIT_SQL = f"""
WITH {SILVER_CTES_SQL},
chosen AS (
  SELECT {file_year_sql()} AS snapshot_year, * FROM typed WHERE arquivo IN (SELECT arquivo FROM latest_files)
),
read AS (
  SELECT snapshot_year, count(*) AS rows_read,
         count(*) FILTER (WHERE NOT ({NOT_CRITICAL_NULL_SQL})) AS dropped_nulls
  FROM chosen GROUP BY 1
),
written AS (
  SELECT snapshot_year, count(*) AS rows_written
  FROM (SELECT min(snapshot_year) AS snapshot_year FROM chosen WHERE {NOT_CRITICAL_NULL_SQL} GROUP BY {SILVER_COLUMNS_SQL})
  GROUP BY 1
)
SELECT r.snapshot_year, CAST(rows_read AS BIGINT) AS rows_read, CAST(dropped_nulls AS BIGINT) AS dropped_nulls,
       CAST(rows_read - dropped_nulls - COALESCE(rows_written, 0) AS BIGINT) AS dropped_duplicates,
       CAST(COALESCE(rows_written, 0) AS BIGINT) AS rows_written
FROM read r LEFT JOIN written w USING (snapshot_year)
"""


# --- silver builds that publish -----------------------------------------------------------------


class SilverBuild:
    """Counts observed while silver was written: rows read, dropped for nulls, and written."""

    def __init__(self, path: str, counts: dict[str, int]):
        self.path = path
        self.counts = counts

    @property
    def dropped_duplicates(self) -> int:
        c = self.counts
        return c["rows_read"] - c["dropped_nulls"] - c["rows_written"]


def build_silver(
    bronze: DataFrame, silver_path: str, scope: str = snapshots.PER_YEAR, files: list[str] | None = None
) -> SilverBuild:
    """Clean the selected snapshot files and replace the silver Parquet table, partitioned by ``ano``.

    Fails with ``NoSnapshotError`` when there is no snapshot file. ``files`` passes a selection
    already made. Stage counts are collected by observations on the single write, so bronze is
    read once; they are a log of the run (a map stage recomputed after a lost executor may count
    its rows twice), while ``row_audit`` computes exact counts as a query.
    """
    names = files if files is not None else snapshots.selected_file_names(bronze, scope)
    chosen = bronze.where(F.col("arquivo").isin(names))
    read_obs = Observation("silver_read")
    written_obs = Observation("silver_written")
    typed = cleaning.type_bronze(chosen).observe(
        read_obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(cleaning.critical_null()).alias("dropped_nulls"),
    )
    silver = cleaning.dedupe(cleaning.drop_critical_nulls(typed)).select(*SILVER_COLUMNS)
    silver = silver.observe(written_obs, F.count(F.lit(1)).alias("rows_written"))
    replace_table(silver, silver_path, partition_by=["ano"])
    counts = {**read_obs.get, **written_obs.get}
    return SilverBuild(silver_path, {k: int(v) for k, v in counts.items()})


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Scan the silver table back in its column order; a table without rows reads as empty."""
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_path).select(*SILVER_COLUMNS)


def publish_silver(spark: SparkSession, tables_dir: str, name: str, scope: str) -> DataFrame:
    """Build silver beside what is published as ``name``, make it the current one, and scan it back."""
    table, version = PublishedTable(spark, f"{dataset_dir(spark, tables_dir)}/{name}"), new_version()
    build_silver(read_bronze(spark, tables_dir), table.version_path(version), scope)
    table.point(version)
    return current_silver(spark, tables_dir, name)


def current_silver(spark: SparkSession, tables_dir: str, name: str = "silver") -> DataFrame:
    """The silver rows that the last completed build published; fails if there is none."""
    return read_silver(spark, PublishedTable(spark, f"{dataset_dir(spark, tables_dir)}/{name}").current_path())


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver from the newest file of each year, write it, and return it scanned back."""
    return publish_silver(spark, tables_dir, "silver", snapshots.PER_YEAR)


SILVER_SQL = f"WITH {SILVER_CTES_SQL} SELECT {SILVER_COLUMNS_SQL} FROM silver"


def bronze_to_silver_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver from the single greatest file name only, write it, and return it scanned back."""
    return publish_silver(spark, tables_dir, "silver_global", snapshots.GLOBAL)


SILVER_GLOBAL_SQL = f"""
SELECT DISTINCT {SILVER_COLUMNS_SQL}
FROM (SELECT arquivo, {TYPED_COLUMNS_SQL} FROM spend_bronze)
WHERE arquivo = (SELECT max(arquivo) FROM spend_bronze) AND {NOT_CRITICAL_NULL_SQL}
"""


def write_silver_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the published silver, partitioned by ``ano``, and scan it back."""
    return bronze_to_silver(spark, tables_dir)
