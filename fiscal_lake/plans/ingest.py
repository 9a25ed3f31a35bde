"""Ingest jobs: the catalogue, the download work list, landed pages and their records.

Pages are landed first (one row per request) and decoded afterwards with DataFrame operators,
so a retried fetch never duplicates records and every stop condition stays visible.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscal_lake.functions import RECORD_KEYS, SNAPSHOT_STAMP_FORMAT, parse_money, parse_year
from fiscal_lake.operators import catalogue, cleaning, pages, snapshots
from fiscal_lake.plans.sql_fragments import PAGES_CTES_SQL, TYPED_COLUMNS_SQL, file_year_sql, money_sql, year_sql
from fiscal_lake.session import dataset_dir, new_build_dir
from fiscal_lake.sinks.bronze_csv import append_snapshots
from fiscal_lake.sinks.parquet import replace_partitions, stored
from fiscal_lake.sources.bronze_csv import read_snapshots, snapshots_as_bronze
from fiscal_lake.sources.paged_api import (
    CATALOGUE_PATH,
    HttpTransport,
    Transport,
    catalogue_params,
    fetch_catalogue,
    fetch_pages,
)
from fiscal_lake.sources.spending_service import FORMAT, parent_totals, register_spending_service
from fiscal_lake.sources.tables import read_bronze, read_catalogue, read_pages

log = logging.getLogger(__name__)


# --- catalogue ----------------------------------------------------------------------------------


def valid_agency_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue codes whose description does not mark them invalid."""
    return catalogue.valid_codes(read_catalogue(spark, tables_dir))


VALID_AGENCY_CODES_SQL = "SELECT codigo FROM agency_catalogue WHERE NOT contains(upper(descricao), 'INVALIDO')"


def fetch_keys(spark: SparkSession, tables_dir: str, years: Sequence[int] = catalogue.DEFAULT_FETCH_YEARS) -> DataFrame:
    """Each distinct valid code for each requested year (default: the configured year)."""
    return catalogue.fetch_keys(read_catalogue(spark, tables_dir), years)


FETCH_KEYS_SQL = f"""
SELECT DISTINCT CAST(2024 AS INTEGER) AS ano, codigo FROM ({VALID_AGENCY_CODES_SQL})
"""


def catalogue_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue codes listed with more than one distinct description."""
    return catalogue.code_conflicts(read_catalogue(spark, tables_dir))


CATALOGUE_CODE_CONFLICTS_SQL = """
SELECT codigo, CAST(count(DISTINCT descricao) AS BIGINT) AS n_descricoes, list_sort(list(DISTINCT descricao)) AS descricoes
FROM agency_catalogue GROUP BY codigo HAVING count(DISTINCT descricao) >= 2
"""


def download_runs(landed: DataFrame) -> list[tuple[int, int]]:
    """``(run_id, ano)`` of every download run; a short list, one entry per download."""
    rows = landed.groupBy("run_id").agg(F.max("ano").alias("ano")).collect()
    return sorted((int(r["run_id"]), int(r["ano"]) if r["ano"] is not None else None) for r in rows)


def run_keys(valid: DataFrame, runs: list[tuple[int, int]]) -> DataFrame:
    """``run_id, ano, codigo``: every distinct valid code for every run, expanded per code."""
    run_values = F.array(*[F.struct(F.lit(r).cast("bigint").alias("run_id"), F.lit(a).cast("int").alias("ano")) for r, a in runs])
    if not runs:
        run_values = F.array().cast("array<struct<run_id:bigint,ano:int>>")
    return (
        valid.distinct()
        .select(F.explode(run_values).alias("run"), "codigo")
        .select("run.run_id", "run.ano", "codigo")
    )


def unfetched_valid_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per download run, the valid catalogue codes without any landed page."""
    landed = read_pages(spark, tables_dir)
    expected = run_keys(valid_agency_codes(spark, tables_dir), download_runs(landed))
    fetched = landed.select("run_id", "codigo").distinct()
    return expected.join(fetched, ["run_id", "codigo"], "left_anti").select("run_id", "codigo")


UNFETCHED_VALID_CODES_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id FROM spend_pages),
codes AS (SELECT DISTINCT codigo FROM ({VALID_AGENCY_CODES_SQL}))
SELECT r.run_id, c.codigo FROM runs r, codes c
WHERE NOT EXISTS (SELECT 1 FROM spend_pages p WHERE p.run_id = r.run_id AND p.codigo = c.codigo)
"""


# --- landed pages -------------------------------------------------------------------------------


def page_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages kept before each key's first terminal page, with their record counts."""
    return pages.page_cutoff(read_pages(spark, tables_dir))


PAGE_CUTOFF_SQL = f"WITH {PAGES_CTES_SQL} SELECT run_id, codigo, pagina, ano, n_records FROM kept"


def cut_short_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download keys whose paging stopped at an error, with the failing page and pages kept."""
    return pages.cut_short_keys(read_pages(spark, tables_dir))


CUT_SHORT_KEYS_SQL = f"""WITH {PAGES_CTES_SQL},
first_stop AS (
  SELECT run_id, codigo, arg_min(ano, pagina) AS ano, min(pagina) AS pagina, arg_min(stop_reason, pagina) AS reason
  FROM flagged WHERE terminal GROUP BY run_id, codigo
)
SELECT s.run_id, s.codigo, s.ano, s.pagina, s.reason,
       CAST((SELECT count(*) FROM flagged f WHERE f.run_id = s.run_id AND f.codigo = s.codigo AND f.pagina < s.pagina) AS BIGINT) AS pages_kept
FROM first_stop s WHERE s.reason <> 'end'
"""


def decode_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text row per spending record on the kept pages."""
    return pages.decode_pages(read_pages(spark, tables_dir))


DECODE_PAGES_SQL = f"""WITH {PAGES_CTES_SQL}
SELECT run_id, codigo, pagina, ano, orgao, codigoOrgao, orgaoSuperior, codigoOrgaoSuperior, empenhado, liquidado, pago
FROM records
"""


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: keys, landed and kept pages, records, and keys cut short."""
    return pages.ingest_audit(read_pages(spark, tables_dir))


INGEST_AUDIT_SQL = f"""WITH {PAGES_CTES_SQL},
first_stop AS (
  SELECT run_id, codigo, arg_min(stop_reason, pagina) AS reason FROM flagged WHERE terminal GROUP BY run_id, codigo
),
landed AS (
  SELECT run_id, max(ano) AS ano, count(DISTINCT codigo) AS keys, count(*) AS pages_landed FROM flagged GROUP BY run_id
),
kept_counts AS (SELECT run_id, count(*) AS pages_kept, sum(n_records) AS records FROM kept GROUP BY run_id),
cut AS (SELECT run_id, count(*) AS cut_keys FROM first_stop WHERE reason <> 'end' GROUP BY run_id)
SELECT l.run_id, l.ano, CAST(l.keys AS BIGINT) AS keys, CAST(l.pages_landed AS BIGINT) AS pages_landed,
       CAST(COALESCE(k.pages_kept, 0) AS BIGINT) AS pages_kept, CAST(COALESCE(k.records, 0) AS BIGINT) AS records,
       CAST(COALESCE(c.cut_keys, 0) AS BIGINT) AS cut_keys
FROM landed l LEFT JOIN kept_counts k USING (run_id) LEFT JOIN cut c USING (run_id)
"""


def download_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agency's paid amount in its latest page download against its latest bronze snapshot.

    Page side: per (year, agency code) the records of the greatest run, their greatest non-null
    ``pago``. Bronze side: the newest file downloaded for that year, its rows of that year and
    code, their greatest non-null ``pago``. Only pairs present on both sides are reported.
    """
    records = pages.decode_pages(read_pages(spark, tables_dir)).select(
        "run_id",
        parse_year("ano").alias("ano"),
        F.col("codigoOrgao").alias("codigo_orgao"),
        parse_money("pago").alias("pago"),
    )
    page_side = (
        records.where(F.col("ano").isNotNull() & F.col("codigo_orgao").isNotNull())
        .groupBy("ano", "codigo_orgao", "run_id")
        .agg(F.max("pago").alias("pago"))
        .groupBy("ano", "codigo_orgao")
        .agg(F.max_by("pago", "run_id").alias("pago_pages"))
    )
    newest = snapshots.snapshot_rows(read_bronze(spark, tables_dir), snapshots.PER_YEAR)
    typed = cleaning.type_bronze(newest, keep=("arquivo",))
    bronze_side = (
        typed.where(
            (F.col("ano") == snapshots.snapshot_year("arquivo")) & F.col("codigo_orgao").isNotNull()
        )
        .groupBy("ano", "codigo_orgao")
        .agg(F.max("pago").alias("pago_bronze"))
    )
    return page_side.join(bronze_side, ["ano", "codigo_orgao"], "inner").select(
        "ano",
        "codigo_orgao",
        "pago_pages",
        "pago_bronze",
        (F.col("pago_pages") - F.col("pago_bronze")).alias("delta"),
    )


DOWNLOAD_DRIFT_SQL = f"""WITH {PAGES_CTES_SQL},
page_rows AS (
  SELECT run_id, {year_sql('ano')} AS ano, codigoOrgao AS codigo_orgao, {money_sql('pago')} AS pago FROM records
),
page_side AS (
  SELECT ano, codigo_orgao, arg_max_null(pago, run_id) AS pago_pages
  FROM (SELECT ano, codigo_orgao, run_id, max(pago) AS pago FROM page_rows
        WHERE ano IS NOT NULL AND codigo_orgao IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
),
bronze_rows AS (SELECT arquivo, {TYPED_COLUMNS_SQL} FROM spend_bronze),
bronze_side AS (
  SELECT ano, codigo_orgao, max(pago) AS pago_bronze FROM bronze_rows
  WHERE codigo_orgao IS NOT NULL AND ano = {file_year_sql()}
    AND arquivo IN (SELECT max(arquivo) FROM spend_bronze WHERE {file_year_sql()} IS NOT NULL GROUP BY {file_year_sql()})
  GROUP BY ALL
)
SELECT ano, codigo_orgao, pago_pages, pago_bronze, CAST(pago_pages - pago_bronze AS DECIMAL(19,2)) AS delta
FROM page_side JOIN bronze_side USING (ano, codigo_orgao)
"""


# --- fetching and ingesting ---------------------------------------------------------------------


def fetch_spending_pages(
    spark: SparkSession,
    catalogue_df: DataFrame,
    runs: list[tuple[int, int]],
    transport_factory: Callable[[], Transport],
    landing_path: str,
    max_parallel_keys: int = 8,
    on_error: str = "continue",
    details: DataFrame | None = None,
) -> DataFrame:
    """Fetch every valid code for every run in parallel, land the pages, and return them landed.

    Each run's pages replace that run's folder, so fetching a run again leaves one copy. ``details``
    (run_id, codigo and further columns, one row per key) goes to the transport with each key.
    """
    keys = run_keys(catalogue.valid_codes(catalogue_df), runs)
    if details is not None:
        keys = keys.join(details, ["run_id", "codigo"], "left")
    fetched = fetch_pages(keys, transport_factory, max_parallel_keys=max_parallel_keys, on_error=on_error)
    replace_partitions(fetched, landing_path, ["run_id"])
    return spark.read.schema(fetched.schema).parquet(landing_path)


def run_snapshot_stamps(landed: DataFrame) -> DataFrame:
    """Per run: its year and the stamp of its first fetch (``yyyyMMdd_HHmmss``, UTC), naming its snapshot."""
    first_fetch = F.min("fetched_at")
    # date_format renders in the session time zone; shifting by that zone first renders UTC.
    in_utc = F.to_utc_timestamp(first_fetch, F.current_timezone())
    return landed.groupBy("run_id").agg(
        F.max("ano").alias("snapshot_year"),
        F.date_format(in_utc, SNAPSHOT_STAMP_FORMAT).alias("snapshot_stamp"),
    )


def pages_of_valid_codes(landed: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Landed pages whose parent code the catalogue lists as valid."""
    valid = catalogue.valid_codes(catalogue_df).distinct()
    return landed.join(valid, "codigo", "left_semi")


def ingested_records(landed: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Records of landed pages of valid catalogue codes, cut at each key's first terminal page."""
    return pages.decode_pages(pages_of_valid_codes(landed, catalogue_df))


def stored_records(spark: SparkSession, tables_dir: str, landed: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """:func:`ingested_records`, decoded once and kept, since several outputs are made from them."""
    path = new_build_dir(spark, tables_dir, "records")
    records = ingested_records(landed, catalogue_df)
    records.write.parquet(path)
    return spark.read.schema(records.schema).parquet(path)


def ingest_spending_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn landed pages of valid codes into bronze rows and append one CSV snapshot per run.

    Keys cut short by an error are written to a report beside the snapshots. Returns the
    records: ``run_id`` and the eight text columns.
    """
    out = dataset_dir(spark, tables_dir)
    landed = read_pages(spark, tables_dir)
    catalogue_df = read_catalogue(spark, tables_dir)
    records = stored_records(spark, tables_dir, landed, catalogue_df)
    write_ingest_outputs(landed, catalogue_df, records, f"{out}/bronze_snapshots", f"{out}/ingest_reports")
    return records.select("run_id", *RECORD_KEYS)


def write_ingest_outputs(
    landed: DataFrame, catalogue_df: DataFrame, records: DataFrame, snapshots_path: str, reports_path: str
) -> None:
    """Append the runs' bronze snapshots and replace the runs' report of valid keys cut short.

    A run's snapshot is named by its year and the first fetch of the run (all its pages).
    """
    stamps = run_snapshot_stamps(landed)
    append_snapshots(records.join(stamps, "run_id"), snapshots_path)
    cut = pages.cut_short_keys(pages_of_valid_codes(landed, catalogue_df))
    replace_partitions(cut, f"{reports_path}/cut_short_keys", ["run_id"])


def download_snapshots(
    spark: SparkSession,
    folder: str,
    runs: list[tuple[int, int]],
    catalogue_service: Callable[[], Transport],
    spending_service: Callable[[], Transport],
    catalogue_key: DataFrame | None = None,
    details: DataFrame | None = None,
    stamps: DataFrame | None = None,
) -> DataFrame:
    """From the catalogue to saved snapshots: one snapshot under ``folder`` for each (run_id, year) of ``runs``.

    The catalogue is listed first, and a failed page of it ends the job before anything is saved.
    Every valid code is then fetched for every run, the pages are decoded, and each run is saved
    under its year and the time of its first fetch, or as ``stamps`` (run_id, snapshot_year,
    snapshot_stamp) says. Keys cut short and the records of each key are written beside the pages;
    the totals are logged. Returns the snapshots of these runs, read back.
    """
    build = f"{folder}/downloads/{uuid.uuid4().hex}"
    fetch_catalogue(spark, catalogue_service, catalogue_key).write.parquet(f"{build}/catalogue")
    listed = spark.read.parquet(f"{build}/catalogue")
    landed = fetch_spending_pages(spark, listed, runs, spending_service, f"{build}/pages", details=details)
    decoded = pages.decode_pages(landed)
    decoded.write.parquet(f"{build}/records")
    records = spark.read.schema(decoded.schema).parquet(f"{build}/records")
    stamps = run_snapshot_stamps(landed) if stamps is None else stamps
    append_snapshots(records.join(stamps, "run_id"), f"{folder}/snapshots")

    pages.cut_short_keys(landed).write.parquet(f"{build}/cut_short_keys")
    records.groupBy("run_id", "codigo").agg(F.count(F.lit(1)).alias("records")).write.parquet(f"{build}/records_per_key")
    log.info(
        "downloaded %d records of %d valid codes; %d keys cut short",
        records.count(),
        catalogue.valid_codes(listed).distinct().count(),
        spark.read.parquet(f"{build}/cut_short_keys").count(),
    )
    names = stamps.select("snapshot_year", "snapshot_stamp").distinct()
    saved = read_snapshots(spark, f"{folder}/snapshots").join(names, ["snapshot_year", "snapshot_stamp"], "left_semi")
    return snapshots_as_bronze(saved)


def download_year(spark: SparkSession, folder: str, url: str, year: int, api_key_env: str = "SPENDING_API_KEY") -> DataFrame:
    """Download one year from the spending service at ``url`` and save it as a snapshot under ``folder``.

    The API key is read from the environment variable ``api_key_env`` wherever a request is made.
    """
    return download_snapshots(
        spark,
        folder,
        [(int(time.time()), year)],
        lambda: HttpTransport(url, api_key_env, path=CATALOGUE_PATH, params=catalogue_params),
        lambda: HttpTransport(url, api_key_env),
    )


INGEST_SPENDING_PAGES_SQL = f"""WITH {PAGES_CTES_SQL}
SELECT run_id, ano, orgao, codigoOrgao, orgaoSuperior, codigoOrgaoSuperior, empenhado, liquidado, pago
FROM records WHERE codigo IN (SELECT codigo FROM valid_codes)
"""


def page_retry_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of valid codes whose paging broke on an error, with the page to resume from.

    Feeding this work list to the paged fetch (as ``start_page``) re-requests only what a broken
    download missed, instead of the whole run.
    """
    landed = pages_of_valid_codes(read_pages(spark, tables_dir), read_catalogue(spark, tables_dir))
    stops = pages.first_stops(landed).where(F.col("stop_reason") != "end")
    return stops.select(
        "run_id", "ano", "codigo", F.col("pagina").alias("start_page"), F.col("stop_reason").alias("reason")
    )


PAGE_RETRY_PLAN_SQL = f"""WITH {PAGES_CTES_SQL},
first_stop AS (
  SELECT run_id, codigo, arg_min(ano, pagina) AS ano, min(pagina) AS pagina, arg_min(stop_reason, pagina) AS reason
  FROM flagged WHERE terminal GROUP BY run_id, codigo
)
SELECT run_id, ano, codigo, pagina AS start_page, reason FROM first_stop
WHERE reason <> 'end' AND codigo IN (SELECT codigo FROM valid_codes)
"""


def complete_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's newest complete spending, from every parent body's latest download that wasn't cut short.

    The records are saved as one new snapshot per year, named by the latest fetch of that year, below
    ``complete_downloads/snapshots``. Beside them lies ``keys``, a report of the keys whose newest
    download wasn't used (``older_run``) or that were never downloaded whole (``never_whole``).
    """
    landed = pages_of_valid_codes(read_pages(spark, tables_dir), read_catalogue(spark, tables_dir))
    chosen = stored(pages.chosen_downloads(landed))
    out = new_build_dir(spark, tables_dir, "complete_downloads")
    report = chosen.select(
        "ano", "codigo", "run_id", "newest_run", (F.col("run_id") < F.col("newest_run")).alias("older_run"), (~F.col("completo")).alias("never_whole")
    )
    report.where("older_run OR never_whole").write.parquet(f"{out}/keys")
    keys = chosen.select(F.col("ano").alias("ano_pedido"), *pages.DOWNLOAD_KEY, "completo")
    used = landed.join(keys.drop("ano_pedido", "completo"), pages.DOWNLOAD_KEY, "left_semi")
    records = stored(pages.decode_pages(used).join(keys, pages.DOWNLOAD_KEY).select("ano_pedido", "codigo", "run_id", "completo", *RECORD_KEYS))
    latest = F.to_utc_timestamp(F.max("fetched_at"), F.current_timezone())
    stamps = landed.groupBy(F.col("ano").alias("snapshot_year")).agg(F.date_format(latest, SNAPSHOT_STAMP_FORMAT).alias("snapshot_stamp"))
    append_snapshots(records.join(stamps, F.col("ano_pedido") == F.col("snapshot_year")), f"{out}/snapshots")
    return records


COMPLETE_DOWNLOADS_SQL = f"""WITH {PAGES_CTES_SQL},
downloads AS (
  SELECT DISTINCT p.ano AS ano_pedido, p.codigo, p.run_id,
         COALESCE((SELECT min_by(f.stop_reason, f.pagina) FROM flagged f WHERE f.terminal AND f.run_id = p.run_id AND f.codigo = p.codigo) = 'end', false) AS completo
  FROM pages p WHERE p.codigo IN (SELECT codigo FROM valid_codes)
),
chosen AS (SELECT * FROM downloads QUALIFY row_number() OVER (PARTITION BY ano_pedido, codigo ORDER BY completo DESC, run_id DESC) = 1)
SELECT c.ano_pedido, c.codigo, c.run_id, c.completo, r.ano, r.orgao, r.codigoOrgao, r.orgaoSuperior, r.codigoOrgaoSuperior, r.empenhado, r.liquidado, r.pago
FROM chosen c JOIN records r USING (run_id, codigo)
"""


def service_parent_totals(spark: SparkSession, transport_factory: Callable[[], Transport], years: Sequence[int], codes: DataFrame) -> DataFrame:
    """Ask the spending service what each parent body of ``codes`` has paid in ``years``, without downloading the rest.

    The answers' totals are kept once, so that no later step asks again; the number of requests goes to the log.
    """
    register_spending_service(spark, transport_factory)
    wanted = [row["codigo"] for row in codes.select("codigo").distinct().collect()]  # one per parent body
    responses = spark.read.format(FORMAT).options(years=json.dumps(list(years)), codes=json.dumps(wanted)).load()
    totals = stored(parent_totals(responses))
    log.info("the spending service was asked %d times", totals.agg(F.coalesce(F.sum("pedidos"), F.lit(0))).first()[0])
    return totals.drop("pedidos")
