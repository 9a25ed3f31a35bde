"""The full refresh on a small copy of the tables: reruns agree, and a failed build publishes nothing."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fiscal_lake.plans import refresh
from fiscal_lake.plans.sql_fragments import FACT_COLUMNS_SQL, marts_ctes_sql
from fiscal_lake.sources.tables import read_table
from tests.conftest import TABLES, data_root, duck_for


def copy_tables(spark, source, target):
    for name in TABLES:
        read_table(spark, source, name).write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_rerun_is_stable_and_failure_keeps_the_published_build(spark, tmp_path):
    tables = str(tmp_path / "tables")
    copy_tables(spark, os.path.join(data_root(), "sf0.001"), tables)
    first = rows(refresh.full_refresh(spark, tables))
    published = refresh.published_refresh(spark, tables)
    assert rows(refresh.full_refresh(spark, tables)) == first
    # A rerun has a build of its own and leaves the one before as it was.
    earlier, published = published, refresh.published_refresh(spark, tables)
    assert published != earlier
    assert sum(rows(spark.read.parquet(f"{earlier}/gold/agency_year_fact")).values()) == sum(first.values())

    # A seed with a repeated variant (made up for this test) must stop the build.
    bad = spark.createDataFrame([("MEC", "A"), ("MEC", "B")], "nome_variante string, nome_padrao string")
    bad.write.mode("overwrite").parquet(f"{tables}/alias_seed.parquet")
    with pytest.raises(Exception, match="alias seed repeats"):
        refresh.full_refresh(spark, tables)
    assert refresh.published_refresh(spark, tables) == published
    fact = spark.read.parquet(f"{published}/gold/agency_year_fact")
    assert sum(rows(fact).values()) == sum(first.values())


def test_marts_fact_matches_reference_sql(spark, tmp_path):
    tables = str(tmp_path / "tables")
    copy_tables(spark, os.path.join(data_root(), "sf0.001"), tables)
    con = duck_for(tables)
    want = Counter(tuple(r) for r in con.execute(f"WITH {marts_ctes_sql()} SELECT {FACT_COLUMNS_SQL} FROM fact").fetchall())
    got = rows(refresh.publish_marts(spark, tables))
    assert got == want


def test_refresh_with_no_decodable_pages(spark, tmp_path):
    tables = str(tmp_path / "tables")
    copy_tables(spark, os.path.join(data_root(), "sf0.001"), tables)
    # Every landed page replaced by an empty array, made up for this test: nothing to ingest.
    pages = spark.read.parquet(f"{tables}/spend_pages.parquet").withColumn("body", F.lit("[]"))
    pages.write.mode("overwrite").parquet(f"{tables}/spend_pages_empty.parquet")
    spark.read.parquet(f"{tables}/spend_pages_empty.parquet").write.mode("overwrite").parquet(f"{tables}/spend_pages.parquet")
    fact = refresh.full_refresh(spark, tables)
    assert sum(rows(fact).values()) > 0


def test_row_counts_come_from_what_the_refresh_wrote(spark, tmp_path, monkeypatch):
    tables = str(tmp_path / "tables")
    copy_tables(spark, os.path.join(data_root(), "sf0.001"), tables)

    def again(*_):
        raise AssertionError("rows are deduplicated or resolved a second time")

    done = refresh.run_refresh(spark, tables)
    monkeypatch.setattr(refresh, "run_refresh", lambda *_: done)
    monkeypatch.setattr(refresh.snapshots, "row_audit", again)
    monkeypatch.setattr(refresh.marts, "resolve_aliases", again)
    counts = {r.etapa: r.linhas for r in refresh.refresh_row_counts(spark, tables).collect()}
    assert counts["read"] == counts["dropped_nulls"] + counts["dropped_duplicates"] + counts["cleaned"]
    assert counts["loaded"] == counts["cleaned"] > 0 and counts["resolved"] == counts["staged"] > 0
