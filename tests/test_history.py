"""Payments and agencies across snapshots, with expected rows written by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fiscal_lake.operators import agencies, cleaning, marts, payments

CLEANED = "arquivo string, ano int, codigo_orgao string, codigo_orgao_superior string, pago decimal(18,2)"
SILVER = "ano int, orgao string, codigo_orgao string, codigo_orgao_superior string, pago decimal(18,2)"


def snapshot(year: int, day: str) -> str:
    return f"gastos_{year}_{day}_060000.csv"


@pytest.fixture(scope="module")
def calendar(spark):
    """Two years; in the first one agency is missing from the second file, and one file has no usable row."""
    early, middle, late, next_year = snapshot(2023, "20230201"), snapshot(2023, "20230301"), snapshot(2023, "20240101"), snapshot(2024, "20240201")
    rows = [
        (early, 2023, "1", None, Decimal(10)),
        (early, 2023, "2", "P", Decimal(5)),
        (middle, 2023, "2", "P", Decimal(4)),
        (late, 2023, "1", "P", Decimal(31)),
        (late, 2022, "1", "P", Decimal(999)),
        (next_year, 2024, "1", "P", Decimal(30)),
    ]
    files = spark.createDataFrame([(f,) for f in (early, middle, snapshot(2023, "20230401"), late, next_year)], "arquivo string")
    return payments.monthly_payments(spark.createDataFrame(rows, CLEANED), files), files


def test_missing_agencies_keep_their_amount(calendar):
    found = [(r.ano, r.codigo_orgao_superior, r.mes, r.acumulado, r.pago_periodo) for r in calendar[0].orderBy("arquivo").collect()]
    assert found == [(2023, "P", 1, 15, 15), (2023, "P", 2, 14, -1), (2023, "P", 3, 14, 0), (2023, "P", 12, 35, 21), (2024, "P", 1, 30, 30)]


def test_projection_uses_earlier_years_only(calendar):
    rows = payments.year_end_projection(*calendar).collect()
    assert [(r.ano, r.mes, r.anos_base, r.realizado, r.erro_pct) for r in rows] == [(2024, 1, 1, None, None)]
    assert rows[0].projecao == pytest.approx(30 / (15 / 35))


def test_history_starts_a_period_at_each_change(spark):
    rows = [
        (2018, "CAFÉ", "1", "P", 1),
        (2020, "CAFÉ", "1", "P", 1),
        (2021, "CAFÉ", "1", "Q", 1),
        (2021, "OTHER", "1", "P", 0),
        (2022, "TEA", "1", "P", 1),
        (2023, "OLD TEA", "1", "P", 1),
        (2024, " ", "1", "P", 1),
        (None, "CAFÉ", "1", "P", 1),
    ]
    silver = spark.createDataFrame([(*row[:4], Decimal(row[4])) for row in rows], SILVER)
    seed = marts.AliasSeed(spark.createDataFrame([("OLD TEA", "TEA")], "nome_variante string, nome_padrao string"))
    found = [tuple(r) for r in agencies.agency_history(silver, seed).orderBy("primeiro_ano").collect()]
    assert found == [
        ("1", 2018, 2020, "CAFÉ", "P", None, False),
        ("1", 2021, 2021, "CAFÉ", "Q", "superior", False),
        ("1", 2022, 2023, "TEA", "P", "ambos", True),
    ]


def test_suggestions_prefer_names_of_the_seed(spark):
    names = [("1", "A")] * 3 + [("1", "B"), ("2", "B"), ("2", "C"), ("2", "C"), ("3", "V"), ("3", "A"), ("3", "A"), (None, "A"), ("4", "")]
    seed = marts.AliasSeed(spark.createDataFrame([("V", "STANDARD")], "nome_variante string, nome_padrao string"))
    found = agencies.alias_suggestions(spark.createDataFrame(names, "codigo_orgao string, orgao string"), seed)
    assert {tuple(r) for r in found.collect()} == {("B", "A", 1, 1, True), ("B", "C", 1, 1, True), ("A", "STANDARD", 1, 2, True)}


def test_decimal_points_become_commas(spark):
    texts = ["1234.56", " -7.5 ", "1.000", "1.234,56", "12.", ".5", "1.2.3", None]
    bronze = spark.createDataFrame([(t, t, t) for t in texts], "empenhado string, liquidado string, pago string")
    assert [r.pago for r in cleaning.with_decimal_points(bronze).collect()] == ["1234,56", " -7,5 ", *texts[2:]]


def test_total_differences_count_missing_groups_as_zero(spark):
    schema = "orgao string, orgao_superior string, ano int, total_gastos decimal(28,2)"
    one = spark.createDataFrame([("A", None, 2024, Decimal(100)), ("B", "P", None, Decimal(5))], schema)
    other = spark.createDataFrame([("A", None, 2024, Decimal(1)), ("B", "P", None, Decimal(5)), ("C", "P", 2024, Decimal(2))], schema)
    found = {(r.orgao, r.total_publicado, r.total_corrigido, r.excesso) for r in marts.total_differences(one, other).collect()}
    assert found == {("A", 100, 1, 99), ("C", 0, 2, -2)}
