"""Merging snapshot files by year and keeping silver and the fact current from a stream."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest

from fiscal_lake.operators import cleaning, incremental, marts, snapshots
from fiscal_lake.operators.cleaning import BRONZE_COLUMNS
from fiscal_lake.sinks.versioned import KeyedVersions
from fiscal_lake.streaming import bronze_stream

BRONZE_SCHEMA = "arquivo string, landed_at timestamp, " + ", ".join(f"{c} string" for c in BRONZE_COLUMNS)


def row(name, ano, orgao, pago, codigo="1"):
    # Invented rows, made up for this test.
    return (name, dt.datetime(2025, 1, 1), ano, orgao, codigo, "Pasta", "9", "1,00", "1,00", pago)


F2023_OLD = "gastos_2023_20230601_060000.csv"
F2023_NEW = "gastos_2023_20240101_060000.csv"
F2024_OLD = "gastos_2024_20240601_060000.csv"
F2024_NEW = "gastos_2024_20250101_060000.csv"
ROWS = [
    row(F2023_OLD, "2023", "Alfa", "10,00"),
    row(F2023_NEW, "2023", "Alfa", "12,00"),
    row(F2023_NEW, "2023", "Beta", "5,00"),
    row(F2024_OLD, "2024", "Alfa", "3,00"),
    row(F2024_OLD, "2023", "Gama", "4,00"),
    row(F2024_NEW, "2024", "Alfa", "7,00"),
    row(F2024_NEW, None, "Delta", "2,00"),
]
SEED_SCHEMA = "nome_variante string, nome_padrao string"


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def bronze(spark):
    return spark.createDataFrame(ROWS, BRONZE_SCHEMA)


def full_silver(bronze):
    return cleaning.clean(snapshots.snapshot_rows(bronze))


def test_merge_order_and_repeats(spark, bronze, tmp_path):
    store = KeyedVersions(spark, str(tmp_path / "silver"), incremental.SILVER_KEY)
    for name in [F2024_NEW, F2023_OLD, F2024_OLD, F2023_NEW]:
        incremental.merge_snapshots(store, bronze.where(f"arquivo = '{name}'"))
    assert multiset(incremental.read_silver_store(store)) == multiset(full_silver(bronze))
    assert not incremental.merge_snapshots(store, bronze.where(f"arquivo = '{F2024_OLD}'")).replaced
    assert not incremental.merge_snapshots(store, bronze.where(f"arquivo = '{F2024_NEW}'")).replaced
    assert store.current_versions() == {2023: F2023_NEW, 2024: F2024_NEW}


def test_fact_refresh_touches_only_changed_years(spark, bronze, tmp_path):
    seed = marts.AliasSeed(spark.createDataFrame([], SEED_SCHEMA))
    store = KeyedVersions(spark, str(tmp_path / "silver"), incremental.SILVER_KEY)
    facts = KeyedVersions(spark, str(tmp_path / "fact"), incremental.FACT_KEY)
    incremental.merge_snapshots(store, bronze.where(f"arquivo IN ('{F2023_OLD}', '{F2024_OLD}')"))
    silver = incremental.read_silver_store(store)
    incremental.refresh_fact(facts, silver, seed, [2023, 2024], "start")
    merge = incremental.merge_snapshots(store, bronze.where(f"arquivo = '{F2024_NEW}'"))
    years = incremental.affected_fact_years(store, merge)
    assert years == [2023, 2024, None]
    incremental.refresh_fact(facts, incremental.silver_for_years(store, years), seed, years, "after-2024")
    merge = incremental.merge_snapshots(store, bronze.where(f"arquivo = '{F2023_NEW}'"))
    years = incremental.affected_fact_years(store, merge)
    assert years == [2023]
    incremental.refresh_fact(facts, incremental.silver_for_years(store, years), seed, years, "after-2023")
    expected = marts.agency_year_fact(marts.resolve_aliases(marts.paid_rows(full_silver(bronze)), seed))
    assert multiset(incremental.read_fact_store(facts)) == multiset(expected)


def land(spark, bronze, folder, arrival_order):
    bronze.repartition("arquivo").write.mode("overwrite").partitionBy("arquivo").parquet(folder)
    for i, name in enumerate(arrival_order):
        for path in glob.glob(os.path.join(folder, f"arquivo={name}", "*.parquet")):
            os.utime(path, (1_000_000 + i, 1_000_000 + i))


def test_stream_result_does_not_depend_on_arrival_or_restarts(spark, bronze, tmp_path):
    seed_df = spark.createDataFrame([("ALFA", "Alfa Padrão")], SEED_SCHEMA)
    expected_silver = multiset(full_silver(bronze))
    expected_fact = multiset(
        marts.agency_year_fact(marts.resolve_aliases(marts.paid_rows(full_silver(bronze)), marts.AliasSeed(seed_df)))
    )
    for n, order in enumerate([[F2024_NEW, F2023_NEW, F2024_OLD, F2023_OLD], [F2023_OLD, F2024_OLD, F2024_NEW, F2023_NEW]]):
        root = tmp_path / f"run{n}"
        land(spark, bronze, str(root / "landing"), order)
        paths = bronze_stream.SilverStreamPaths(
            silver_store=str(root / "silver"), checkpoint=str(root / "checkpoint"), fact_store=str(root / "fact")
        )
        bronze_stream.run_silver_stream(spark, str(root / "landing"), paths, marts.AliasSeed(seed_df), files_per_batch=1)
        bronze_stream.run_silver_stream(spark, str(root / "landing"), paths, marts.AliasSeed(seed_df), files_per_batch=1)
        assert multiset(bronze_stream.read_stream_silver(spark, paths)) == expected_silver
        assert multiset(bronze_stream.read_stream_fact(spark, paths)) == expected_fact


PAGE_SCHEMA = "run_id bigint, fetched_at timestamp, ano int, codigo string, pagina int, status int, body string, error string"


def test_stream_keeps_every_piece_of_a_file_split_across_batches(spark, bronze, tmp_path):
    landing = tmp_path / "landing"
    pieces = [
        bronze.where(f"arquivo <> '{F2023_NEW}'"),
        bronze.where(f"arquivo = '{F2023_NEW}' AND orgao = 'Alfa'"),
        bronze.where(f"arquivo = '{F2023_NEW}' AND orgao <> 'Alfa'"),
    ]
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(str(landing / f"piece={i}"))
        for path in glob.glob(str(landing / f"piece={i}" / "*.parquet")):
            os.utime(path, (1_000_000 + i, 1_000_000 + i))
    paths = bronze_stream.SilverStreamPaths(
        silver_store=str(tmp_path / "silver"), checkpoint=str(tmp_path / "checkpoint"), fact_store=str(tmp_path / "fact")
    )
    seed = marts.AliasSeed(spark.createDataFrame([], SEED_SCHEMA))
    bronze_stream.run_silver_stream(spark, str(landing), paths, seed, files_per_batch=1)
    assert multiset(bronze_stream.read_stream_silver(spark, paths)) == multiset(full_silver(bronze))
    expected = marts.agency_year_fact(marts.resolve_aliases(marts.paid_rows(full_silver(bronze)), seed))
    assert multiset(bronze_stream.read_stream_fact(spark, paths)) == multiset(expected)


class FailOnce:
    """Run a batch function, then fail once after the chosen batch's writes, before its commit."""

    def __init__(self, run, fail_batch):
        self.run, self.fail_batch, self.failed = run, fail_batch, False

    def __call__(self, batch, batch_id):
        self.run(batch, batch_id)
        if batch_id == self.fail_batch and not self.failed:
            self.failed = True
            raise RuntimeError("stopped after the batch's writes")


def run_until_done(spark, stream, fn, checkpoint):
    query = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def test_bronze_stream_replays_a_failed_batch_without_repeats(spark, bronze, tmp_path):
    land(spark, bronze, str(tmp_path / "landing"), [F2023_OLD, F2024_NEW, F2024_OLD, F2023_NEW])
    paths = bronze_stream.SilverStreamPaths(
        silver_store=str(tmp_path / "silver"), checkpoint=str(tmp_path / "checkpoint"), fact_store=str(tmp_path / "fact")
    )
    seed = marts.AliasSeed(spark.createDataFrame([], SEED_SCHEMA))
    stream = spark.readStream.schema(bronze_stream.BRONZE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "landing"))
    fn = FailOnce(bronze_stream.merge_batch(spark, paths, seed), fail_batch=1)
    with pytest.raises(Exception):
        run_until_done(spark, stream, fn, paths.checkpoint)
    run_until_done(spark, stream, fn, paths.checkpoint)
    assert multiset(bronze_stream.read_stream_silver(spark, paths)) == multiset(full_silver(bronze))
    expected = marts.agency_year_fact(marts.resolve_aliases(marts.paid_rows(full_silver(bronze)), seed))
    assert multiset(bronze_stream.read_stream_fact(spark, paths)) == multiset(expected)


def test_fact_is_whole_after_a_stop_between_silver_and_fact(spark, tmp_path, monkeypatch):
    from fiscal_lake.operators import marts
    from fiscal_lake.streaming import bronze_stream

    # Invented snapshots, made up for this test: the newer file no longer holds the row of 2023.
    def snapshot(stamp, *rows):
        name = f"gastos_2024_{stamp}_060000.csv"
        return spark.createDataFrame(
            [(name, None, year, agency, "1", "PASTA", "9", "5,00", "5,00", paid) for year, agency, paid in rows], bronze_stream.BRONZE_SCHEMA
        )

    seed = marts.AliasSeed(spark.createDataFrame([], "nome_variante string, nome_padrao string"))
    paths = bronze_stream.SilverStreamPaths(str(tmp_path / "silver"), str(tmp_path / "checkpoint"), str(tmp_path / "fact"))
    run = bronze_stream.merge_batch(spark, paths, seed)
    run(snapshot("20240301", ("2023", "ALFA", "1,00"), ("2024", "BETA", "2,00")), 0)
    newer = snapshot("20240401", ("2024", "BETA", "3,00"))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(bronze_stream.incremental, "refresh_fact", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            run(newer, 1)
    run(newer, 1)
    fact = bronze_stream.read_stream_fact(spark, paths).collect()
    assert [(r["ano"], r["orgao"], float(r["total_gastos"])) for r in fact] == [(2024, "BETA", 3.0)]
