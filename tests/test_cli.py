"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import os

from fiscal_lake.__main__ import JOBS, main
from tests.conftest import data_root


def test_cli_writes_a_job_result(spark, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_agencies", os.path.join(data_root(), "sf0.001"), "--lake", str(tmp_path / "lake"), "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("posicao").collect()
    assert [r["posicao"] for r in rows] == list(range(1, len(rows) + 1))
    assert 0 < len(rows) <= 10
    assert "full_refresh" in JOBS


def test_cli_passes_job_parameters(spark, tmp_path):
    out = str(tmp_path / "top3")
    args = ["top_agencies", os.path.join(data_root(), "sf0.001"), "--lake", str(tmp_path / "lake"), "--out", out]
    assert main([*args, "--param", "n=3"]) == 0
    assert spark.read.parquet(out).count() == 3
