"""The golden case: twelve invented bronze rows through silver, marts and every report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fiscal_lake.operators import cleaning, marts, quality, reports, snapshots
from fiscal_lake.operators.marts import AliasSeed, AliasSeedError

BRONZE_SCHEMA = (
    "arquivo string, landed_at timestamp, ano string, orgao string, codigoOrgao string, orgaoSuperior string, "
    "codigoOrgaoSuperior string, empenhado string, liquidado string, pago string"
)
FILES = {"2021": "gastos_2021_20220105_060000.csv", "2022": "gastos_2022_20230105_060000.csv", "2024": "gastos_2024_20250105_060000.csv"}
PARENTS = {"Pasta A": "00100", "Pasta B": "00200"}
# Invented agencies and amounts, made up for this test.
ROWS = [
    ("2021", "Agência Alfa", "00101", "Pasta A", "1.000,00"),
    ("2021", " agência alfa ", "00101", "Pasta A", "1.000,00"),
    ("2021", "Agência Alfa", "00102", "Pasta A", "500,00"),
    ("2022", "Agência Alfa", "00101", "Pasta A", "1.800,00"),
    ("2024", "Agência Alfa", "00101", "Pasta A", "900,00"),
    ("2024", "mec", "00201", "Pasta B", "2.000,00"),
    ("2024", "Ministério da Educação", "00202", "Pasta B", "300,00"),
    ("2024", "Agência  Beta", "00301", "Pasta B", "900,00"),
    ("2024", "Agência Gama", "00401", "Pasta B", "0,00"),
    ("2024", "Agência Gama", "00401", "Pasta B", "-10,00"),
    ("2024", None, "00501", "Pasta B", "50,00"),
    ("2024", "Agência Gama", "00401", "Pasta B", "n/d"),
]
SEED = [("MEC", "Ministério da Educação"), ("MINISTERIO DA EDUCACAO", "Ministério da Educação")]


@pytest.fixture(scope="module")
def golden(spark):
    landed = dt.datetime(2025, 1, 5, 7, 0)
    bronze = spark.createDataFrame(
        [(FILES[a], landed, a, o, c, p, PARENTS[p], "9.999,00", "9.999,00", pago) for a, o, c, p, pago in ROWS],
        BRONZE_SCHEMA,
    )
    seed = AliasSeed(spark.createDataFrame(SEED, "nome_variante string, nome_padrao string"))
    chosen = snapshots.snapshot_rows(bronze)
    silver = cleaning.clean(chosen)
    staging = marts.paid_rows(silver)
    normalised = marts.resolve_aliases(staging, seed)
    fact = marts.agency_year_fact(normalised)
    dimension = marts.agency_dimension(normalised)
    return {"bronze": bronze, "chosen": chosen, "silver": silver, "staging": staging, "normalised": normalised, "fact": fact, "dimension": dimension}


def test_row_counts(golden):
    assert golden["chosen"].count() == 12
    assert cleaning.drop_critical_nulls(cleaning.type_bronze(golden["chosen"])).count() == 10
    assert golden["silver"].count() == 9
    assert golden["staging"].count() == 7
    assert golden["normalised"].count() == 7


def test_row_audit(golden):
    audit = {r["snapshot_year"]: r for r in snapshots.row_audit(golden["chosen"]).collect()}
    assert audit[2021]["rows_read"] == 3 and audit[2021]["dropped_duplicates"] == 1
    assert audit[2024]["dropped_nulls"] == 2 and audit[2024]["rows_written"] == 6
    assert sum(r["rows_written"] for r in audit.values()) == 9


def test_fact(golden):
    got = {(r["orgao"], r["orgao_superior"], r["ano"]): r for r in golden["fact"].collect()}
    want = {
        ("AGÊNCIA ALFA", "PASTA A", 2021): (1500, 2, 750.0, 500, 1000),
        ("AGÊNCIA ALFA", "PASTA A", 2022): (1800, 1, 1800.0, 1800, 1800),
        ("AGÊNCIA ALFA", "PASTA A", 2024): (900, 1, 900.0, 900, 900),
        ("Ministério da Educação", "PASTA B", 2024): (2000, 1, 2000.0, 2000, 2000),
        ("MINISTÉRIO DA EDUCAÇÃO", "PASTA B", 2024): (300, 1, 300.0, 300, 300),
        ("AGÊNCIA  BETA", "PASTA B", 2024): (900, 1, 900.0, 900, 900),
    }
    assert set(got) == set(want)
    for key, (total, n, mean, low, high) in want.items():
        r = got[key]
        assert (r["total_gastos"], r["qtd_pagamentos"], r["ticket_medio"]) == (Decimal(total), n, mean)
        assert (r["menor_pagamento"], r["maior_pagamento"]) == (Decimal(low), Decimal(high))


def test_dimension(golden):
    rows = marts.dimension_in_read_order(golden["dimension"]).collect()
    got = [(r["orgao"], r["orgao_superior"], r["anos_com_dados"], r["primeiro_ano"], r["ultimo_ano"], r["total_historico"]) for r in rows]
    assert got == [
        ("AGÊNCIA ALFA", "PASTA A", 3, 2021, 2024, Decimal(4200)),
        ("MINISTÉRIO DA EDUCAÇÃO", "PASTA B", 1, 2024, 2024, Decimal(2300)),
        ("AGÊNCIA BETA", "PASTA B", 1, 2024, 2024, Decimal(900)),
    ]


def test_kpis(golden):
    r = reports.headline_kpis(golden["fact"]).first()
    assert (r["total_gastos"], r["total_texto"], r["agencias"], r["anos"]) == (Decimal(7400), "R$ 7,400.00", 4, 3)


def test_top_three_in_2024(golden):
    rows = reports.top_agencies(golden["fact"], year=2024, n=3).collect()
    assert [(r["posicao"], r["orgao"], r["total_gastos"]) for r in rows] == [
        (1, "Ministério da Educação", Decimal(2000)),
        (2, "AGÊNCIA  BETA", Decimal(900)),
        (3, "AGÊNCIA ALFA", Decimal(900)),
    ]
    assert reports.top_agencies(golden["fact"], n=3).collect() == rows


def test_year_over_year(golden):
    rows = reports.year_over_year(reports.agency_series(golden["fact"], ["AGÊNCIA ALFA"])).orderBy("ano").collect()
    assert [(r["ano"], r["variacao_pct"]) for r in rows] == [(2021, None), (2022, 20.0), (2024, -50.0)]
    gaps = reports.series_gaps(reports.agency_series(golden["fact"])).collect()
    assert [(r["orgao"], r["ano"], r["prev_ano"], r["gap_years"]) for r in gaps] == [("AGÊNCIA ALFA", 2024, 2022, 1)]


def test_empty_selection_gives_no_series(golden):
    assert reports.agency_series(golden["fact"], []).count() == 0


def test_year_list_and_defaults(golden):
    years = [(r["ano"], r["posicao"], r["is_default"]) for r in reports.year_list(golden["fact"]).orderBy("posicao").collect()]
    assert years == [(2024, 1, True), (2022, 2, False), (2021, 3, False)]
    names = [r["orgao"] for r in reports.default_agencies(golden["fact"]).orderBy("posicao").collect()]
    assert names == ["AGÊNCIA  BETA", "AGÊNCIA ALFA", "MINISTÉRIO DA EDUCAÇÃO", "Ministério da Educação"]


def test_checks_pass_and_totals_agree(golden):
    g = golden
    report = quality.not_null_report({"staging": g["staging"], "normalised": g["normalised"], "fact": g["fact"], "silver": g["silver"]})
    assert all(r["passed"] for r in report.collect())
    assert quality.non_positive_totals(g["fact"]).count() == 0
    rec = quality.reconciliation(g["staging"], g["normalised"], g["fact"], g["dimension"], reports.headline_kpis(g["fact"]))
    assert all(r["matches"] for r in rec.collect())


def test_repeated_seed_variant_fails(spark):
    seed = spark.createDataFrame([("MEC", "A"), ("MEC", "B"), ("MS", "C")], "nome_variante string, nome_padrao string")
    with pytest.raises(AliasSeedError):
        AliasSeed(seed).validate()
    staging = spark.createDataFrame([("P", "MEC", Decimal(1), 2024)], "orgao_superior string, orgao string, pago decimal(18,2), ano int")
    with pytest.raises(Exception, match="alias seed repeats"):
        marts.resolve_aliases(staging, AliasSeed(seed)).collect()


def test_no_snapshot_fails(spark):
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    with pytest.raises(snapshots.NoSnapshotError):
        snapshots.snapshot_rows(empty)
    with pytest.raises(snapshots.NoSnapshotError):
        snapshots.snapshot_rows(empty, snapshots.GLOBAL)


def test_snapshot_scopes(spark):
    landed = dt.datetime(2025, 1, 1)
    names = ["gastos_2024_20240301_060000.csv", "gastos_2024_20240401_060000.csv", "gastos_2023_20240501_060000.csv"]
    bronze = spark.createDataFrame([(n, landed, "2024", "A", "1", "P", "9", "1,00", "1,00", "1,00") for n in names], BRONZE_SCHEMA)
    assert snapshots.selected_file_names(bronze) == ["gastos_2023_20240501_060000.csv", "gastos_2024_20240401_060000.csv"]
    assert snapshots.selected_file_names(bronze, snapshots.GLOBAL) == ["gastos_2024_20240401_060000.csv"]


def test_empty_fact_kpis(spark, golden):
    empty = golden["fact"].limit(0)
    r = reports.headline_kpis(empty).first()
    assert (r["total_gastos"], r["total_texto"], r["agencias"], r["anos"]) == (Decimal(0), "R$ 0.00", 0, 0)


def test_null_year_reaches_fact_not_series(spark):
    landed = dt.datetime(2025, 1, 1)
    bronze = spark.createDataFrame(
        [
            ("gastos_2024_20250101_060000.csv", landed, "abc", "Agência X", "1", "Pasta", "9", "1,00", "1,00", "5,00"),
            ("gastos_2024_20250101_060000.csv", landed, "2024", "Agência X", "1", "Pasta", "9", "1,00", "1,00", "7,00"),
            ("gastos_2024_20250101_060000.csv", landed, "2024", "Agência X", "2", "Outra", "8", "1,00", "1,00", "3,00"),
        ],
        BRONZE_SCHEMA,
    )
    seed = AliasSeed(spark.createDataFrame([], "nome_variante string, nome_padrao string"))
    silver = cleaning.clean(snapshots.snapshot_rows(bronze))
    fact = marts.agency_year_fact(marts.resolve_aliases(marts.paid_rows(silver), seed))
    assert fact.where("ano IS NULL").count() == 1
    assert fact.count() == 3
    series = reports.agency_series(fact).collect()
    assert [(r["ano"], r["total_gastos"]) for r in series] == [(2024, Decimal(10))]
    top = reports.top_agencies(fact, n=5).collect()
    assert [(r["orgao"], r["total_gastos"]) for r in top] == [("AGÊNCIA X", Decimal(10))]
    multi = reports.multi_parent_agencies(fact).collect()
    assert [(r["orgao"], r["n_parents"]) for r in multi] == [("AGÊNCIA X", 2)]
