"""Storage round trips: bronze CSV snapshots, the warehouse silver table, and the dashboard's fact load."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from fiscal_lake.operators import marts, reports
from fiscal_lake.plans.marts import YEAR_OVER_YEAR_SQL, gold
from fiscal_lake.plans.silver import build_silver, read_silver
from fiscal_lake.plans.sql_fragments import MARTS_CTES_SQL, file_year_sql
from fiscal_lake.session import dataset_dir, new_build_dir
from fiscal_lake.sinks.bronze_csv import append_snapshots, with_snapshot_parts
from fiscal_lake.sinks.warehouse import Warehouse
from fiscal_lake.sources.bronze_csv import read_snapshots
from fiscal_lake.sources.tables import read_bronze

FACT_TABLE = "gold.agency_year_fact"
SILVER_TABLE = "silver.gastos"


def write_bronze_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every bronze row to the CSV folder of its snapshot file and read everything back."""
    path = f"{dataset_dir(spark, tables_dir)}/bronze_csv"
    append_snapshots(with_snapshot_parts(read_bronze(spark, tables_dir)), path)
    return read_snapshots(spark, path)


WRITE_BRONZE_SNAPSHOT_SQL = f"""
SELECT {file_year_sql()} AS snapshot_year,
       regexp_extract(arquivo, '^gastos_[0-9]+_([0-9]{{8}}_[0-9]{{6}})\\.csv$', 1) AS snapshot_stamp,
       ano, orgao, codigoOrgao, orgaoSuperior, codigoOrgaoSuperior, empenhado, liquidado, pago
FROM spend_bronze
"""


def publish_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver to the warehouse table, replacing its rows, and read the table back."""
    out = dataset_dir(spark, tables_dir)
    silver_path = new_build_dir(spark, tables_dir, "silver")
    build_silver(read_bronze(spark, tables_dir), silver_path)
    warehouse = Warehouse.from_session(spark, root=f"{out}/warehouse")
    warehouse.replace(read_silver(spark, silver_path), SILVER_TABLE)
    return warehouse.read(SILVER_TABLE, read_silver(spark, silver_path).columns)


class FactCache:
    """The dashboard's fact, read from the warehouse once and kept for ``ttl_seconds``.

    Within the period the same cached DataFrame is returned without another read; after it,
    the cached data is released and the table read again. :meth:`shared` gives all jobs of a Spark
    application the same cache of a table.
    """

    _shared: dict[tuple[str, str | None, str], FactCache] = {}

    @classmethod
    def shared(cls, warehouse: Warehouse, table: str = FACT_TABLE) -> FactCache:
        key = (warehouse.spark.sparkContext.applicationId, warehouse.url or warehouse.root, table)
        return cls._shared.setdefault(key, cls(warehouse, table))

    def __init__(self, warehouse: Warehouse, table: str = FACT_TABLE, ttl_seconds: float = 3600.0):
        self.warehouse = warehouse
        self.table = table
        self.ttl_seconds = ttl_seconds
        self._frame: DataFrame | None = None
        self._loaded_at = 0.0

    def get(self) -> DataFrame:
        now = time.monotonic()
        if self._frame is None or now - self._loaded_at > self.ttl_seconds:
            self.forget()
            self._frame = self.warehouse.read(self.table, marts.FACT_COLUMNS, year_bounds=self._year_bounds()).persist()
            self._loaded_at = now
        return self._frame

    def forget(self) -> None:
        """Release the cached rows, as after a new publication of the table."""
        if self._frame is not None:
            self._frame.unpersist()
        self._frame = None

    def _year_bounds(self) -> tuple[int, int] | None:
        if not self.warehouse.url:
            return None
        bounds = self.warehouse.spark.read.format("jdbc").option("url", self.warehouse.url).option(
            "query", f"SELECT min(ano) AS lo, max(ano) AS hi FROM {self.table}"
        ).options(**self.warehouse.properties).load().first()
        if bounds is None or bounds["lo"] is None:
            return None
        return int(bounds["lo"]), int(bounds["hi"])


def publish_fact(spark: SparkSession, tables_dir: str) -> FactCache:
    """Build the fact from bronze and replace the warehouse table with it; returns the dashboard's cache of it."""
    out = dataset_dir(spark, tables_dir)
    silver_path = new_build_dir(spark, tables_dir, "silver")
    build_silver(read_bronze(spark, tables_dir), silver_path)
    fact = gold(spark, tables_dir, silver=read_silver(spark, silver_path)).fact
    warehouse = Warehouse.from_session(spark, root=f"{out}/warehouse")
    warehouse.replace(fact, FACT_TABLE)
    cache = FactCache.shared(warehouse)
    cache.forget()
    return cache


def dashboard_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the fact to the warehouse, then load it whole, split by year, into the dashboard cache."""
    return publish_fact(spark, tables_dir).get().select(*marts.FACT_COLUMNS)


def published_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact as last published, for questions that need no rebuild."""
    return FactCache.shared(Warehouse.from_session(spark, root=f"{dataset_dir(spark, tables_dir)}/warehouse")).get()


def dashboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the fact once and answer all of the dashboard's questions from it.

    The ranking of each year and the evolution are also written as header CSV tables under the
    column names that readers see.
    """
    figures = reports.dashboard_figures(publish_fact(spark, tables_dir).get())
    out = new_build_dir(spark, tables_dir, "dashboard")
    ranking = figures.where("pagina = 'ranking'").select("ano", "orgao", "valor")
    evolution = figures.where("pagina = 'evolucao'").select("ano", "orgao", "valor", "variacao_pct")
    labels = {"orgao": "Órgão", "valor": reports.TOTAL_LABEL}
    more = {"ano": "Ano", "variacao_pct": "Variação % (vs ano anterior)"}
    reports.relabel(ranking, labels).write.partitionBy("ano").option("header", "true").csv(f"{out}/ranking")
    reports.relabel(evolution, labels | more).write.option("header", "true").csv(f"{out}/evolucao")
    return figures


DASHBOARD_REPORT_SQL = f"""WITH {MARTS_CTES_SQL},
kpis AS (
  SELECT COALESCE(sum(total_gastos), 0) AS total, count(DISTINCT orgao) AS agencias, count(DISTINCT ano) AS anos FROM fact
),
in_year AS (
  SELECT ano, orgao, CAST(sum(total_gastos) AS DECIMAL(28,2)) AS total FROM fact WHERE ano IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ano ORDER BY total DESC, orgao NULLS FIRST) AS INTEGER) AS posicao FROM in_year
),
figures AS (
  SELECT 'inicio' AS pagina, 'Total Gasto' AS rotulo, NULL AS ano, NULL AS orgao, NULL AS posicao, total AS valor, NULL AS variacao_pct FROM kpis
  UNION ALL SELECT 'inicio', 'Órgãos', NULL, NULL, NULL, agencias, NULL FROM kpis
  UNION ALL SELECT 'inicio', 'Anos com Dados', NULL, NULL, NULL, anos, NULL FROM kpis
  UNION ALL SELECT 'ranking', 'Total Gasto (R$)', ano, orgao, posicao, total, NULL FROM ranked WHERE posicao <= 30
  UNION ALL SELECT 'evolucao', 'Total Gasto (R$)', ano, orgao, NULL, total_gastos, variacao_pct FROM ({YEAR_OVER_YEAR_SQL})
)
SELECT pagina, rotulo, CAST(ano AS INTEGER) AS ano, orgao, CAST(posicao AS INTEGER) AS posicao,
       CAST(valor AS DECIMAL(28,2)) AS valor, CAST(variacao_pct AS DOUBLE) AS variacao_pct
FROM figures
"""
