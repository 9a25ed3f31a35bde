"""Run one job from the command line: ``python -m fiscal_lake <job> <tables_dir> [options]``.

The job's result is shown, or written as Parquet with ``--out``. Jobs that publish (silver,
marts, the full refresh) write their tables under ``--lake`` (default: the session's warehouse
folder).
"""

from __future__ import annotations

import argparse
import sys

from fiscal_lake.plans import bronze_reports, ingest, marts, refresh, silver, storage
from fiscal_lake.session import LAKE_DIR_CONF, build_session

JOBS = {
    "bronze_to_silver": silver.bronze_to_silver,
    "bronze_to_silver_global": silver.bronze_to_silver_global,
    "row_audit": silver.row_audit,
    "rejected_rows": silver.rejected_rows,
    "snapshot_inventory": bronze_reports.snapshot_inventory,
    "snapshot_revisions": bronze_reports.snapshot_revisions,
    "scope_difference": bronze_reports.scope_difference,
    "ingest_spending_pages": ingest.ingest_spending_pages,
    "download_year": ingest.download_year,
    "cut_short_keys": ingest.cut_short_keys,
    "ingest_audit": ingest.ingest_audit,
    "unfetched_valid_codes": ingest.unfetched_valid_codes,
    "silver_to_marts": refresh.publish_marts,
    "full_refresh": refresh.full_refresh,
    "publish_silver": storage.publish_silver,
    "refresh_row_counts": refresh.refresh_row_counts,
    "dashboard_report": storage.dashboard_report,
    "published_fact": storage.published_fact,
    "budget_execution": marts.budget_execution,
    "agency_year_fact": marts.agency_year_fact,
    "agency_dimension": marts.agency_dimension,
    "headline_kpis": marts.headline_kpis,
    "top_agencies": marts.top_agencies,
    "year_over_year": marts.year_over_year,
    "not_null_report": marts.not_null_report,
    "schema_report": marts.schema_report,
    "fact_dimension_reconciliation": marts.fact_dimension_reconciliation,
}


def _parse_param(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    if not name or not _:
        raise SystemExit(f"--param needs NAME=VALUE, got {text!r}")
    return name, int(value) if value.lstrip("-").isdigit() else value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fiscal_lake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding spend_bronze.parquet, spend_pages.parquet, ...; for download_year, where to save")
    parser.add_argument("--master", default=None, help="Spark master; default: as configured")
    parser.add_argument("--lake", default=None, help="folder for the tables jobs publish")
    parser.add_argument("--out", default=None, help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE",
        help="job parameter, e.g. --param year=2024 --param n=5 for top_agencies (integers are read as such)",
    )
    args = parser.parse_args(argv)
    params = dict(_parse_param(p) for p in args.param)

    conf = {LAKE_DIR_CONF: args.lake} if args.lake else {}
    spark = build_session(args.master, app_name=f"fiscal_lake {args.job}", **conf)
    result = JOBS[args.job](spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
