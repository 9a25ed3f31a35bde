"""Writes and reads: CSV snapshots, silver Parquet, the Parquet warehouse; reruns change nothing."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from fiscal_lake.operators.cleaning import BRONZE_COLUMNS
from fiscal_lake.plans.silver import build_silver, read_silver
from fiscal_lake.sinks.bronze_csv import SnapshotConflictError, append_snapshots, with_snapshot_parts
from fiscal_lake.sinks.warehouse import Warehouse
from fiscal_lake.sources.bronze_csv import read_snapshots, snapshots_as_bronze

BRONZE_SCHEMA = "arquivo string, landed_at timestamp, " + ", ".join(f"{c} string" for c in BRONZE_COLUMNS)
LANDED = dt.datetime(2025, 1, 2, 7, 0)
# Invented names and amounts with the awkward characters bronze can hold, made up for this test.
ODD_ROWS = [
    ("gastos_2024_20250102_061735.csv", LANDED, "2024", 'Fundação "Alfa", Norte', "001", "Pasta, A", "100", "1.000,00", "900,00", "800,00"),
    ("gastos_2024_20250102_061735.csv", LANDED, " 2024 ", "\tAgência Beta ", "002", "Pasta B", "100", "", None, "n/d"),
    ("gastos_2024_20250102_061735.csv", LANDED, " 2024 ", "\tAgência Beta ", "002", "Pasta B", "100", "", None, "n/d"),
    ("gastos_2023_20240102_061735.csv", LANDED, None, "  ", None, "Ministério da Educação", "200", "R$ 1,00", ",5", "1234.56"),
    ("gastos_2023_20240102_061735.csv", LANDED, "2023.0", "MINISTÉRIO", "003", "Pasta C", "300", "-5,00", "7,10", "0,00"),
]


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_csv_snapshots_round_trip(spark, tmp_path):
    bronze = spark.createDataFrame(ODD_ROWS, BRONZE_SCHEMA)
    path = str(tmp_path / "bronze")
    append_snapshots(with_snapshot_parts(bronze), path)
    back = read_snapshots(spark, path)
    assert rows_of(back) == rows_of(with_snapshot_parts(bronze))
    assert rows_of(snapshots_as_bronze(back)) == rows_of(bronze.drop("landed_at"))


def test_csv_append_keeps_earlier_snapshots_and_rewrites_idempotently(spark, tmp_path):
    bronze = spark.createDataFrame(ODD_ROWS, BRONZE_SCHEMA)
    path = str(tmp_path / "bronze")
    first = bronze.where("arquivo LIKE 'gastos_2023%'")
    append_snapshots(with_snapshot_parts(first), path)
    append_snapshots(with_snapshot_parts(bronze.where("arquivo LIKE 'gastos_2024%'")), path)
    append_snapshots(with_snapshot_parts(first), path)
    assert rows_of(read_snapshots(spark, path)) == rows_of(with_snapshot_parts(bronze))


def test_silver_overwrite_twice_leaves_one_copy(spark, tmp_path):
    bronze = spark.createDataFrame(ODD_ROWS, BRONZE_SCHEMA)
    path = str(tmp_path / "silver")
    first = build_silver(bronze, path)
    once = rows_of(read_silver(spark, path))
    second = build_silver(bronze, path)
    assert rows_of(read_silver(spark, path)) == once
    assert first.counts == second.counts
    assert first.counts["rows_read"] == 5
    assert first.counts["dropped_nulls"] == 3
    assert first.counts["rows_written"] == 2
    assert first.dropped_duplicates == 0


def test_warehouse_replace_is_idempotent(spark, tmp_path):
    bronze = spark.createDataFrame(ODD_ROWS, BRONZE_SCHEMA)
    silver_path = str(tmp_path / "silver")
    build_silver(bronze, silver_path)
    silver = read_silver(spark, silver_path)
    warehouse = Warehouse(spark, root=str(tmp_path / "warehouse"))
    assert warehouse.replace(silver, "silver.gastos") == 2
    assert warehouse.replace(silver, "silver.gastos") == 2
    back = warehouse.read("silver.gastos", silver.columns)
    assert rows_of(back) == rows_of(silver)
    assert dict(back.dtypes)["pago"] == "decimal(18,2)" and dict(back.dtypes)["codigo_orgao"] == "string"


def test_seed_csv_and_batch_missing_a_column(spark, tmp_path):
    from fiscal_lake.operators import cleaning
    from fiscal_lake.sources.tables import read_alias_seed_csv

    # An invented seed file, made up for this test.
    path = tmp_path / "seed.csv"
    path.write_text("nome_variante,nome_padrao\nMEC,Ministério da Educação\n\"MIN. EDUC, CULT\",Ministério da Educação\n", encoding="utf-8")
    assert sorted(tuple(r) for r in read_alias_seed_csv(spark, str(path)).collect()) == [
        ("MEC", "Ministério da Educação"),
        ("MIN. EDUC, CULT", "Ministério da Educação"),
    ]
    batch = spark.createDataFrame([("2024", "Agência", "1,00", "2,00")], "ano string, orgao string, empenhado string, liquidado string")
    (row,) = cleaning.type_bronze(batch).collect()
    assert row["pago"] is None and row["codigo_orgao"] is None and row["liquidado"] == 2


def test_fact_cache_rereads_only_after_its_period(spark, tmp_path):
    from fiscal_lake.operators import marts as mart_ops
    from fiscal_lake.plans.storage import FactCache

    fact = spark.createDataFrame(
        [
            ("A", "P", 2024, Decimal(10), 1, 10.0, Decimal(10), Decimal(10)),
            ("B", None, None, Decimal(5), 1, 5.0, Decimal(5), Decimal(5)),
        ],
        "orgao string, orgao_superior string, ano int, total_gastos decimal(28,2), qtd_pagamentos bigint, "
        "ticket_medio double, menor_pagamento decimal(18,2), maior_pagamento decimal(18,2)",
    ).select(*mart_ops.FACT_COLUMNS)
    warehouse = Warehouse(spark, root=str(tmp_path / "warehouse"))
    warehouse.replace(fact, "gold.agency_year_fact")
    cache = FactCache(warehouse)
    first = cache.get()
    assert cache.get() is first
    assert rows_of(first) == rows_of(fact)
    expired = FactCache(warehouse, ttl_seconds=-1)
    one = expired.get()
    assert expired.get() is not one


def test_snapshot_names_come_from_the_folder_layout(spark, tmp_path):
    from fiscal_lake.sources.bronze_csv import listed_snapshot_names

    bronze = spark.createDataFrame(ODD_ROWS, BRONZE_SCHEMA)
    path = str(tmp_path / "bronze")
    append_snapshots(with_snapshot_parts(bronze), path)
    assert listed_snapshot_names(read_snapshots(spark, path)) == {r["arquivo"] for r in bronze.select("arquivo").distinct().collect()}


def test_csv_values_keep_line_breaks_and_backslashes(spark, tmp_path):
    # Invented agency names that span lines or hold backslashes, made up for this test.
    names = ["Agência\nNorte", "Agência\r\nSul", "Agência \\n Leste", "Agência \\b\\", "\n"]
    rows = [("gastos_2024_20250102_061735.csv", LANDED, "2024", name, "001", "Pasta", "100", "1,00", "1,00", "1,00") for name in names]
    bronze = spark.createDataFrame(rows, BRONZE_SCHEMA)
    path = str(tmp_path / "bronze")
    append_snapshots(with_snapshot_parts(bronze), path)
    assert rows_of(read_snapshots(spark, path)) == rows_of(with_snapshot_parts(bronze))


def test_a_snapshot_is_completed_but_never_replaced_by_other_rows(spark, tmp_path):
    parts = with_snapshot_parts(spark.createDataFrame(ODD_ROWS, BRONZE_SCHEMA).where("arquivo LIKE 'gastos_2024%'"))
    path = str(tmp_path / "bronze")
    append_snapshots(parts.where("codigoOrgao = '001'"), path)
    append_snapshots(parts, path)
    with pytest.raises(SnapshotConflictError):
        append_snapshots(parts.dropDuplicates(), path)
    assert rows_of(read_snapshots(spark, path)) == rows_of(parts)


def test_warehouse_choice_follows_the_session(spark, tmp_path):
    spark.conf.set("fiscal_lake.warehouse.url", "jdbc:postgresql://warehouse.invalid:5432/lake")
    spark.conf.set("fiscal_lake.warehouse.user", "reporting")
    try:
        jdbc = Warehouse.from_session(spark)
        assert jdbc.url.startswith("jdbc:postgresql://") and jdbc.properties == {"user": "reporting"}
    finally:
        spark.conf.unset("fiscal_lake.warehouse.url")
        spark.conf.unset("fiscal_lake.warehouse.user")
    files = Warehouse.from_session(spark, root=str(tmp_path / "wh"))
    assert files.url is None and files.root == str(tmp_path / "wh")


def test_gold_relations_as_views(spark, sf_dir):
    from fiscal_lake.plans.marts import gold, register_views

    names = register_views(gold(spark, sf_dir), prefix="t_")
    assert names == ["t_silver", "t_staging", "t_normalised", "t_fact", "t_dimension"]
    total = spark.sql("SELECT sum(total_gastos) FROM t_fact").first()[0]
    assert total == spark.sql("SELECT sum(pago) FROM t_staging").first()[0]
