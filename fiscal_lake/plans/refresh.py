"""Publishing jobs: silver to marts, and the full refresh from landed pages to the marts.

Every output is replaced as a whole on each run (Parquet tables, the warehouse table), so a rerun
after a stop at any step, or after success, yields the same rows everywhere. Steps run in order
and an exception stops the later ones.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fiscal_lake.operators import marts, quality, snapshots
from fiscal_lake.operators.cleaning import BRONZE_COLUMNS, critical_null, type_bronze
from fiscal_lake.plans.ingest import stored_records, write_ingest_outputs
from fiscal_lake.plans.marts import gold
from fiscal_lake.plans.silver import build_silver, read_silver
from fiscal_lake.plans.sql_fragments import FACT_COLUMNS_SQL, NOT_CRITICAL_NULL_SQL, PAGES_CTES_SQL, marts_ctes_sql
from fiscal_lake.session import dataset_dir
from fiscal_lake.sinks.parquet import replace_table
from fiscal_lake.sinks.versioned import PublishedTable, new_version, path_exists
from fiscal_lake.sinks.warehouse import Warehouse
from fiscal_lake.sources.bronze_csv import listed_snapshot_names, read_snapshots, snapshots_as_bronze
from fiscal_lake.sources.tables import read_alias_seed, read_bronze, read_catalogue, read_pages

SILVER_TABLE = "silver.gastos"

log = logging.getLogger(__name__)


@dataclass
class MartsBuild:
    """Where the marts were written, and the data-check results."""

    fact_path: str
    dimension_path: str
    not_null_failures: int
    non_positive_rows: int


def write_marts(
    spark: SparkSession, tables_dir: str, silver: DataFrame, gold_dir: str, seed: marts.AliasSeed | None = None
) -> MartsBuild:
    """Store the alias seed, the fact (by year) and the dimension, then check them.

    ``gold_dir`` is a folder of this build only. The seed (``seed``, when already validated) is
    validated before anything is written; a repeated variant stops the build. Check results are written beside the marts and
    returned; they do not stop the build. The not-null report has one row per checked column, so
    it is collected once and written from the driver.
    """
    seed = seed if seed is not None and seed.fingerprint else marts.AliasSeed(read_alias_seed(spark, tables_dir)).validate()
    g = gold(spark, tables_dir, silver=silver)
    replace_table(seed.frame, f"{gold_dir}/alias_seed")
    fact_path, dim_path = f"{gold_dir}/agency_year_fact", f"{gold_dir}/agency_dimension"
    replace_table(g.fact, fact_path, partition_by=["ano"])
    fact = spark.read.schema(g.fact.schema).parquet(fact_path).select(*marts.FACT_COLUMNS)
    replace_table(marts.dimension_of_fact(fact), dim_path)

    report = quality.not_null_report({"staging": g.staging, "normalised": g.normalised, "fact": fact, "silver": silver})
    report_rows = report.collect()
    replace_table(spark.createDataFrame(report_rows, report.schema), f"{gold_dir}/checks/not_null_report")
    failures = sum(1 for r in report_rows if not r["passed"])
    counted = Observation("non_positive_totals")
    violations = quality.non_positive_totals(fact).observe(counted, F.count(F.lit(1)).alias("rows"))
    replace_table(violations, f"{gold_dir}/checks/non_positive_totals")
    non_positive = int(counted.get["rows"])
    return MartsBuild(fact_path, dim_path, failures, non_positive)


def publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver (per-year rule) written and scanned back, then fact and dimension stored, checked and published together."""
    seed = marts.AliasSeed(read_alias_seed(spark, tables_dir)).validate()
    table, version = published_marts(spark, tables_dir), new_version()
    build = table.version_path(version)
    build_silver(read_bronze(spark, tables_dir), f"{build}/silver")
    write_marts(spark, tables_dir, read_silver(spark, f"{build}/silver"), f"{build}/gold", seed=seed)
    table.point(version)
    return current_fact(spark, tables_dir)


def published_marts(spark: SparkSession, tables_dir: str) -> PublishedTable:
    """The marts by name: each version is a folder with its silver, fact, dimension and checks."""
    return PublishedTable(spark, f"{dataset_dir(spark, tables_dir)}/marts")


def current_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agency-year fact that :func:`publish_marts` last published; fails if there is none."""
    return spark.read.parquet(f"{published_marts(spark, tables_dir).current_path()}/gold/agency_year_fact").select(*marts.FACT_COLUMNS)


SILVER_TO_MARTS_SQL = f"WITH {marts_ctes_sql()} SELECT {FACT_COLUMNS_SQL} FROM fact"


def combined_bronze(spark: SparkSession, tables_dir: str, snapshots_path: str) -> DataFrame:
    """Bronze snapshot rows of the table together with the snapshots written by ingestion, if any."""
    table = read_bronze(spark, tables_dir).select("arquivo", *BRONZE_COLUMNS)
    if not path_exists(spark, snapshots_path):
        return table
    ingested = snapshots_as_bronze(read_snapshots(spark, snapshots_path))
    return table.unionByName(ingested)


def refresh_version(files: list[str], seed_fingerprint: str) -> str:
    """A new version for each attempt; its first part tells which snapshot files and seed fed it.

    A rerun over the same inputs never rewrites the live build, which stays readable if the rerun fails.
    """
    text = "\n".join([*sorted(files), seed_fingerprint])
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16] + "-" + uuid.uuid4().hex[:8]


def newest_files(spark: SparkSession, tables_dir: str, snapshots_path: str) -> list[str]:
    """The newest file of each year over the bronze table and the ingested CSV snapshots.

    The table's names come from its ``arquivo`` column (one row per year); the snapshots' names
    come from their folder layout, so the CSV files are not read to find them.
    """
    newest = {r["snapshot_year"]: r["arquivo"] for r in snapshots.latest_files(read_bronze(spark, tables_dir)).collect()}
    if path_exists(spark, snapshots_path):
        for name in listed_snapshot_names(read_snapshots(spark, snapshots_path)):
            year = int(name.split("_")[1])
            if year not in newest or name > newest[year]:
                newest[year] = name
    if not newest:
        raise snapshots.NoSnapshotError("no bronze snapshot file to build silver from")
    return sorted(newest.values())


@dataclass
class Refresh:
    """What a refresh used and made: the records ingested, bronze rows read, silver, rows loaded, and the marts."""

    records: DataFrame
    bronze: DataFrame
    silver: DataFrame
    loaded: int
    marts: MartsBuild


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest landed pages, rebuild and publish silver, rebuild fact and dimension; returns the fact."""
    return spark.read.parquet(run_refresh(spark, tables_dir).marts.fact_path).select(*marts.FACT_COLUMNS)


def run_refresh(spark: SparkSession, tables_dir: str) -> Refresh:
    """All steps of the full refresh.

    1. Records of kept pages of valid codes are appended as one bronze CSV snapshot per run,
       named by the run's year and first fetch time; keys cut short are reported.
    2. Silver is rebuilt from the newest file of each year over all bronze.
    3. Silver is published to the warehouse table, replacing its rows.
    4. Fact and dimension are rebuilt from the published silver and checked.

    Silver and the marts are written as a new version next to the previous one and published
    by moving a pointer once the whole build succeeded, so a failed step leaves the earlier
    published outputs readable. Every attempt writes a version of its own.
    """
    out = dataset_dir(spark, tables_dir)
    landed = read_pages(spark, tables_dir)
    catalogue_df = read_catalogue(spark, tables_dir)
    records = stored_records(spark, tables_dir, landed, catalogue_df)
    snapshots_path = f"{out}/bronze_snapshots"
    write_ingest_outputs(landed, catalogue_df, records, snapshots_path, f"{out}/ingest_reports")

    bronze = combined_bronze(spark, tables_dir, snapshots_path)
    files = newest_files(spark, tables_dir, snapshots_path)
    build = PublishedTable(spark, f"{out}/refresh/builds")
    seed = marts.AliasSeed(read_alias_seed(spark, tables_dir)).validate()
    version = refresh_version(files, seed.fingerprint)
    build_dir = build.version_path(version)
    build_silver(bronze, f"{build_dir}/silver", files=files)
    silver = read_silver(spark, f"{build_dir}/silver")

    loaded = Warehouse.from_session(spark, root=f"{out}/warehouse").replace(silver, SILVER_TABLE)
    built = write_marts(spark, tables_dir, silver, f"{build_dir}/gold", seed=seed)
    build.point(version)
    return Refresh(records, bronze.where(F.col("arquivo").isin(files)), silver, loaded, built)


def refresh_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full refresh; returns how many rows each stage handled, in order, and logs them."""
    done = run_refresh(spark, tables_dir)
    # Silver and the fact are read back, so no row is deduplicated or resolved a second time.
    read, dropped = type_bronze(done.bronze).agg(F.count(F.lit(1)), F.count_if(critical_null())).first()
    cleaned = done.silver.count()
    fact = spark.read.parquet(done.marts.fact_path).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("qtd_pagamentos"), F.lit(0)).alias("resolved")).first()
    counts = {
        "downloaded": done.records.count(),
        "read": read,
        "dropped_nulls": dropped,
        "dropped_duplicates": read - dropped - cleaned,
        "cleaned": cleaned,
        "loaded": done.loaded,
        "staged": marts.paid_rows(done.silver).count(),
        "resolved": fact["resolved"],
        "fact": fact["rows"],
        "dimension": spark.read.parquet(done.marts.dimension_path).count(),
    }
    log.info("refresh row counts: %s", counts)
    rows = [(place, stage, int(count)) for place, (stage, count) in enumerate(counts.items(), 1)]
    return spark.createDataFrame(rows, "posicao int, etapa string, linhas bigint")


def published_refresh(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the last refresh build that completed (silver, gold and checks)."""
    build = PublishedTable(spark, f"{dataset_dir(spark, tables_dir)}/refresh/builds")
    version = build.current_version()
    if version is None:
        raise FileNotFoundError("no refresh has completed")
    return build.version_path(version)


REFRESH_CTES_SQL = f"""{PAGES_CTES_SQL},
run_files AS (
  SELECT run_id, 'gastos_' || CAST(max(ano) AS VARCHAR) || '_' || strftime(timezone('UTC', min(fetched_at)), '%Y%m%d_%H%M%S') || '.csv' AS arquivo
  FROM spend_pages GROUP BY run_id
),
combined AS (
  SELECT arquivo, ano, orgao, codigoOrgao, orgaoSuperior, codigoOrgaoSuperior, empenhado, liquidado, pago FROM spend_bronze
  UNION ALL
  SELECT f.arquivo, r.ano, r.orgao, r.codigoOrgao, r.orgaoSuperior, r.codigoOrgaoSuperior, r.empenhado, r.liquidado, r.pago
  FROM records r JOIN run_files f USING (run_id)
  WHERE r.codigo IN (SELECT codigo FROM valid_codes)
),
{marts_ctes_sql('combined')}"""

FULL_REFRESH_SQL = f"WITH {REFRESH_CTES_SQL} SELECT {FACT_COLUMNS_SQL} FROM fact"

REFRESH_ROW_COUNTS_SQL = f"""WITH {REFRESH_CTES_SQL},
chosen AS (SELECT * FROM typed WHERE arquivo IN (SELECT arquivo FROM latest_files)),
counts AS (
  SELECT 1 AS posicao, 'downloaded' AS etapa, count(*) AS linhas FROM records WHERE codigo IN (SELECT codigo FROM valid_codes)
  UNION ALL SELECT 2, 'read', count(*) FROM chosen
  UNION ALL SELECT 3, 'dropped_nulls', count(*) FILTER (WHERE NOT ({NOT_CRITICAL_NULL_SQL})) FROM chosen
  UNION ALL SELECT 4, 'dropped_duplicates', count(*) FILTER (WHERE {NOT_CRITICAL_NULL_SQL}) - (SELECT count(*) FROM silver) FROM chosen
  UNION ALL SELECT 5, 'cleaned', count(*) FROM silver
  UNION ALL SELECT 6, 'loaded', count(*) FROM silver
  UNION ALL SELECT 7, 'staged', count(*) FROM staging
  UNION ALL SELECT 8, 'resolved', count(*) FROM normalised
  UNION ALL SELECT 9, 'fact', count(*) FROM fact
  UNION ALL SELECT 10, 'dimension', count(*) FROM dimension
)
SELECT CAST(posicao AS INTEGER) AS posicao, etapa, CAST(linhas AS BIGINT) AS linhas FROM counts
"""
