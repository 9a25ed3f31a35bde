"""Physical plans: pushdown, pruning, broadcasts, top-k, and no Python outside the paged fetch."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from fiscal_lake.plans import bronze_reports, ingest, marts, silver

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_snapshot_selection_reaches_the_scan(spark, sf_dir):
    plan = plan_of(silver.silver_rows(spark, sf_dir))
    assert "PushedFilters: [In(arquivo" in plan
    assert "landed_at" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_alias_join_broadcasts_and_fact_stays_in_the_jvm(spark, sf_dir):
    plan = plan_of(marts.agency_year_fact(spark, sf_dir))
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_ranking_is_a_top_k(spark, sf_dir):
    plan = plan_of(marts.top_agencies(spark, sf_dir, year=2024, n=10))
    assert "TakeOrderedAndProject" in plan


def test_year_filter_prunes_silver_partitions(spark, sf_dir):
    stored = silver.bronze_to_silver(spark, sf_dir)
    plan = plan_of(stored.where(F.col("ano") == 2024))
    assert "PartitionFilters: [isnotnull(ano" in plan and "(ano#" in plan


def test_reports_run_without_python(spark, sf_dir):
    for job in (
        silver.typed_rows,
        bronze_reports.snapshot_revisions,
        ingest.decode_pages,
        ingest.download_drift,
        marts.year_over_year,
        marts.not_null_report,
    ):
        plan = plan_of(job(spark, sf_dir))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_budget_levels_keep_null_parents_apart(spark):
    from fiscal_lake.operators.marts import budget_execution

    # Invented amounts, made up for this test.
    rows = spark.createDataFrame(
        [(2024, "P", "A", 10, 8, 5), (2024, None, "A", 0, 0, 1), (2024, "P", "B", 10, 10, 10)],
        "ano int, orgao_superior string, orgao string, empenhado int, liquidado int, pago int",
    )
    got = {(r["nivel"], r["orgao_superior"], r["orgao"]): (r["pago"], r["a_liquidar"], r["execucao_pct"]) for r in budget_execution(rows).collect()}
    assert got == {
        ("orgao", "P", "A"): (5, 2, 50.0),
        ("orgao", None, "A"): (1, 0, None),
        ("orgao", "P", "B"): (10, 0, 100.0),
        ("orgao_superior", "P", None): (15, 2, 75.0),
        ("orgao_superior", None, None): (1, 0, None),
        ("ano", None, None): (16, 2, 80.0),
    }
