"""Approximate aggregates against exact answers computed by brute force on the same rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fiscal_lake.operators import marts
from fiscal_lake.plans import bronze_reports
from fiscal_lake.plans import marts as mart_jobs
from fiscal_lake.plans.silver import silver_rows


def test_distinct_agencies_within_five_percent(spark, sf_dir):
    approx = {r["ano"]: r["agencias"] for r in bronze_reports.approx_distinct_agencies(spark, sf_dir).collect()}
    exact = {r["ano"]: r["agencias"] for r in bronze_reports.exact_distinct_agencies(spark, sf_dir).collect()}
    assert set(approx) == set(exact)
    for year, n in exact.items():
        assert abs(approx[year] - n) <= 0.05 * n, year


def test_payment_quantiles_within_rank_and_value_bounds(spark, sf_dir):
    approx = {r["ano"]: r for r in mart_jobs.approx_payment_quantiles(spark, sf_dir).collect()}
    staging = marts.paid_rows(silver_rows(spark, sf_dir)).where(F.col("ano").isNotNull())
    values = {}
    for r in staging.select("ano", F.col("pago").cast("double").alias("v")).collect():
        values.setdefault(r["ano"], []).append(r["v"])
    assert set(approx) == set(values)
    for year, vs in values.items():
        vs.sort()
        n = len(vs)
        for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            k = math.ceil(p * n)
            exact = vs[k - 1]
            got = approx[year][name]
            assert got in vs
            positions = [i + 1 for i, v in enumerate(vs) if v == got]
            assert min(abs(pos - k) for pos in positions) <= 0.01 * n
            assert abs(got - exact) <= 0.05 * abs(exact)
