"""Questions about the bronze snapshots themselves: inventory, revisions, repeats, scope and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscal_lake.functions import SUM_TYPE, canonical_name, trimmed_upper
from fiscal_lake.operators import cleaning, snapshots
from fiscal_lake.plans.silver import silver_rows
from fiscal_lake.plans.sql_fragments import (
    NOT_CRITICAL_NULL_SQL,
    SILVER_COLUMNS_SQL,
    SILVER_CTES_SQL,
    TYPED_COLUMNS_SQL,
    canonical_sql,
    file_year_sql,
)
from fiscal_lake.sources.tables import read_bronze


def snapshot_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot file: year, download time, arrival, rows, and whether it arrived late."""
    return snapshots.snapshot_inventory(read_bronze(spark, tables_dir))


SNAPSHOT_INVENTORY_SQL = f"""
WITH files AS (
  SELECT arquivo, min(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS n_rows
  FROM spend_bronze GROUP BY arquivo
)
SELECT f.arquivo, {file_year_sql('f.arquivo')} AS snapshot_year,
       CAST(strptime(regexp_extract(f.arquivo, '^gastos_[0-9]+_([0-9]{{8}}_[0-9]{{6}})\\.csv$', 1), '%Y%m%d_%H%M%S') AS TIMESTAMP) AS downloaded_at,
       timezone('UTC', f.landed_at) AS landed_at, f.n_rows,
       EXISTS (
         SELECT 1 FROM files g
         WHERE {file_year_sql('g.arquivo')} = {file_year_sql('f.arquivo')}
           AND g.arquivo > f.arquivo AND g.landed_at < f.landed_at
       ) AS landed_late
FROM files f
"""


def snapshot_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each agency's paid amount for a year from one download to the next."""
    return snapshots.snapshot_revisions(read_bronze(spark, tables_dir))


SNAPSHOT_REVISIONS_SQL = f"""
WITH typed AS (SELECT arquivo, {TYPED_COLUMNS_SQL} FROM spend_bronze),
per_file AS (
  SELECT ano, codigo_orgao, arquivo, max(pago) AS pago
  FROM typed
  WHERE {NOT_CRITICAL_NULL_SQL} AND ano = {file_year_sql()} AND codigo_orgao IS NOT NULL
  GROUP BY ano, codigo_orgao, arquivo
),
ordered AS (
  SELECT *, lag(arquivo) OVER w AS prev_arquivo, lag(pago) OVER w AS prev_pago
  FROM per_file WINDOW w AS (PARTITION BY ano, codigo_orgao ORDER BY arquivo)
)
SELECT ano, codigo_orgao, arquivo, prev_arquivo, pago, prev_pago, CAST(pago - prev_pago AS DECIMAL(19,2)) AS delta
FROM ordered WHERE prev_arquivo IS NOT NULL
"""


def scope_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: silver rows and paid totals under the per-year rule and under the single-file rule."""

    def per_year(silver: DataFrame, suffix: str) -> DataFrame:
        return (
            silver.where(F.col("ano").isNotNull())
            .groupBy("ano")
            .agg(
                F.count(F.lit(1)).alias(f"rows_{suffix}"),
                F.sum("pago").cast(SUM_TYPE).alias(f"pago_{suffix}"),
            )
        )

    a = per_year(silver_rows(spark, tables_dir, snapshots.PER_YEAR), "per_year")
    b = per_year(silver_rows(spark, tables_dir, snapshots.GLOBAL), "global")
    zero_rows = F.lit(0).cast("bigint")
    zero_money = F.lit(0).cast(SUM_TYPE)
    return a.join(b, "ano", "full").select(
        "ano",
        F.coalesce("rows_per_year", zero_rows).alias("rows_per_year"),
        F.coalesce("rows_global", zero_rows).alias("rows_global"),
        F.coalesce("pago_per_year", zero_money).alias("pago_per_year"),
        F.coalesce("pago_global", zero_money).alias("pago_global"),
    )


SCOPE_DIFFERENCE_SQL = f"""
WITH {SILVER_CTES_SQL},
silver_global AS (
  SELECT DISTINCT {SILVER_COLUMNS_SQL} FROM typed
  WHERE arquivo = (SELECT max(arquivo) FROM spend_bronze) AND {NOT_CRITICAL_NULL_SQL}
),
a AS (SELECT ano, count(*) AS n, sum(pago) AS p FROM silver WHERE ano IS NOT NULL GROUP BY ano),
b AS (SELECT ano, count(*) AS n, sum(pago) AS p FROM silver_global WHERE ano IS NOT NULL GROUP BY ano)
SELECT COALESCE(a.ano, b.ano) AS ano,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS rows_per_year, CAST(COALESCE(b.n, 0) AS BIGINT) AS rows_global,
       CAST(COALESCE(a.p, 0) AS DECIMAL(28,2)) AS pago_per_year, CAST(COALESCE(b.p, 0) AS DECIMAL(28,2)) AS pago_global
FROM a FULL OUTER JOIN b ON a.ano = b.ano
"""


def name_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver agency names that differ exactly but meet under canonical whitespace collapsing.

    Rows are counted per exact name first, so the grouping by canonical name sees one row per
    distinct name rather than every silver row.
    """
    per_name = silver_rows(spark, tables_dir).groupBy("orgao").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_name.groupBy(canonical_name("orgao").alias("canonical"))
        .agg(
            F.count(F.lit(1)).alias("n_variantes"),
            F.array_sort(F.collect_list("orgao")).alias("variantes"),
            F.sum("rows").alias("linhas"),
        )
        .where(F.col("n_variantes") >= 2)
    )


NAME_VARIANT_GROUPS_SQL = f"""
WITH {SILVER_CTES_SQL},
per_name AS (SELECT orgao, count(*) AS n FROM silver GROUP BY orgao)
SELECT {canonical_sql('orgao')} AS canonical, CAST(count(*) AS BIGINT) AS n_variantes,
       list_sort(list(orgao)) AS variantes, CAST(sum(n) AS BIGINT) AS linhas
FROM per_name GROUP BY 1 HAVING count(*) >= 2
"""


def bronze_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows, exact raw repeats, and rows that only repeat once cleaned."""
    return snapshots.duplicate_rows_per_file(read_bronze(spark, tables_dir))


BRONZE_DUPLICATE_ROWS_SQL = f"""
WITH raw AS (
  SELECT arquivo, count(*) AS rows, count(*) - count(DISTINCT (arquivo, landed_at, ano, orgao, codigoOrgao,
         orgaoSuperior, codigoOrgaoSuperior, empenhado, liquidado, pago)) AS raw_repeats
  FROM spend_bronze GROUP BY arquivo
),
clean AS (
  SELECT arquivo, count(*) - count(DISTINCT ({SILVER_COLUMNS_SQL})) AS clean_repeats
  FROM (SELECT arquivo, {TYPED_COLUMNS_SQL} FROM spend_bronze) WHERE {NOT_CRITICAL_NULL_SQL}
  GROUP BY arquivo
)
SELECT arquivo, CAST(rows AS BIGINT) AS rows, CAST(raw_repeats AS BIGINT) AS raw_repeats,
       CAST(COALESCE(clean_repeats, 0) AS BIGINT) AS clean_repeats
FROM raw LEFT JOIN clean USING (arquivo)
"""


def snapshot_year_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, rows whose year differs from the year the file was downloaded for."""
    return snapshots.year_mismatch(read_bronze(spark, tables_dir))


SNAPSHOT_YEAR_MISMATCH_SQL = f"""
SELECT arquivo, {file_year_sql()} AS ano_arquivo, ano AS ano_lido, CAST(count(*) AS BIGINT) AS linhas
FROM (SELECT arquivo, {TYPED_COLUMNS_SQL} FROM spend_bronze)
WHERE ano IS NOT NULL AND ano IS DISTINCT FROM {file_year_sql()}
GROUP BY 1, 2, 3
"""


def code_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency codes that carry more than one cleaned name in silver."""
    silver = silver_rows(spark, tables_dir).where(F.col("codigo_orgao").isNotNull())
    return (
        silver.groupBy("codigo_orgao")
        .agg(
            F.countDistinct("orgao").alias("n_nomes"),
            F.array_sort(F.collect_set("orgao")).alias("nomes"),
            F.array_sort(F.collect_set("ano")).alias("anos"),
        )
        .where(F.col("n_nomes") >= 2)
    )


CODE_NAME_DRIFT_SQL = f"""
WITH {SILVER_CTES_SQL}
SELECT codigo_orgao, CAST(count(DISTINCT orgao) AS BIGINT) AS n_nomes,
       list_sort(list(DISTINCT orgao)) AS nomes,
       list_sort(list(DISTINCT ano) FILTER (WHERE ano IS NOT NULL)) AS anos
FROM silver WHERE codigo_orgao IS NOT NULL
GROUP BY codigo_orgao HAVING count(DISTINCT orgao) >= 2
"""


def approx_distinct_agencies(spark: SparkSession, tables_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct agency names per year across every download.

    HyperLogLog++ sketches are built per task and merged, so memory stays fixed however many
    rows a year holds; ``relative_sd`` 0.01 keeps estimates well within 5%.
    """
    bronze = read_bronze(spark, tables_dir)
    typed = cleaning.type_bronze(bronze).select("ano", "orgao")
    return (
        typed.where(F.col("ano").isNotNull() & F.col("orgao").isNotNull())
        .groupBy("ano")
        .agg(F.approx_count_distinct("orgao", rsd=relative_sd).alias("agencias"))
    )


def exact_distinct_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct agency names per year, the yardstick for the approximate count."""
    bronze = read_bronze(spark, tables_dir)
    typed = bronze.select(cleaning.typed_columns()[0], trimmed_upper("orgao").alias("orgao"))
    return (
        typed.where(F.col("ano").isNotNull() & F.col("orgao").isNotNull())
        .groupBy("ano")
        .agg(F.countDistinct("orgao").alias("agencias"))
    )
