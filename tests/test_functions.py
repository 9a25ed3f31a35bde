"""Parsing and formatting rules on small inputs built here, odd values included."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fiscal_lake.functions import (
    canonical_name,
    currency_text,
    parse_money,
    parse_year,
    percent_change,
    round_to_cents_half_even,
    snapshot_downloaded_at,
    snapshot_stamp,
    snapshot_year,
    trimmed_upper,
)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


MONEY_CASES = [
    ("1.234,56", Decimal("1234.56")),
    ("-1.234,56", Decimal("-1234.56")),
    (" 7,10 ", Decimal("7.10")),
    (",5", Decimal("0.50")),
    ("1.000", Decimal("1000.00")),
    ("1234.56", Decimal("123456.00")),
    ("1,005", Decimal("1.01")),
    ("1,004", Decimal("1.00")),
    ("0,00", Decimal("0.00")),
    ("+3,00", Decimal("3.00")),
    ("9999999999999999,99", Decimal("9999999999999999.99")),
    ("", None),
    ("n/d", None),
    ("R$ 1,00", None),
    ("- 5,00", None),
    ("1,2,3", None),
    ("NaN", None),
    ("12345678901234567,00", None),
    ("\t5,00", None),
    (None, None),
]


def test_parse_money(spark):
    df = one_column(spark, [t for t, _ in MONEY_CASES]).select("x", parse_money("x").alias("v"))
    got = {r["x"]: r["v"] for r in df.collect()}
    for text, want in MONEY_CASES:
        assert got[text] == want, text


def test_money_round_trip(spark):
    # Formatting an amount as Brazilian text and parsing it gives the amount back.
    amounts = ["0.01", "12.30", "999.99", "1000.00", "1234567.89", "-45.60"]
    df = spark.createDataFrame([(Decimal(a),) for a in amounts], "v decimal(18,2)")
    text = F.regexp_replace(F.translate(F.format_number("v", 2), ",.", ".,"), " ", "")
    back = df.select("v", parse_money(text).alias("w")).collect()
    assert all(r["v"] == r["w"] for r in back)


@pytest.mark.parametrize(
    "text,want",
    [(" 2024 ", 2024), ("2024.0", 2024), ("2024", 2024), ("2024.00", 2024), ("abc", None), ("", None), (None, None), ("2024.5", None)],
)
def test_parse_year(spark, text, want):
    assert one_column(spark, [text]).select(parse_year("x")).first()[0] == want


def test_name_normalisations(spark):
    names = ["  agência  alfa ", "\tAgência Beta", "Ágil X ", "MINISTÉRIO  DA\tEDUCAÇÃO", "a\nb\x0bc"]
    rows = one_column(spark, names).select(
        "x", trimmed_upper("x").alias("t"), canonical_name("x").alias("c"),
        canonical_name(trimmed_upper("x")).alias("ct"), trimmed_upper(trimmed_upper("x")).alias("tt"),
        canonical_name(canonical_name("x")).alias("cc"),
    ).collect()
    got = {r["x"]: r for r in rows}
    assert got["  agência  alfa "]["t"] == "AGÊNCIA  ALFA"
    assert got["  agência  alfa "]["c"] == "AGÊNCIA ALFA"
    assert got["\tAgência Beta"]["t"] == "\tAGÊNCIA BETA"
    assert got["\tAgência Beta"]["c"] == "AGÊNCIA BETA"
    assert got["Ágil X "]["c"] == "ÁGIL X"
    assert got["MINISTÉRIO  DA\tEDUCAÇÃO"]["c"] == "MINISTÉRIO DA EDUCAÇÃO"
    assert got["a\nb\x0bc"]["c"] == "A B C"
    for r in rows:
        assert r["ct"] == r["c"] and r["tt"] == r["t"] and r["cc"] == r["c"]


@pytest.mark.parametrize(
    "cur,prev,want",
    [(1800.0, 1500.0, 20.0), (900.0, 1800.0, -50.0), (5.0, 0.0, None), (5.0, None, None), (None, 5.0, None)],
)
def test_percent_change(spark, cur, prev, want):
    df = spark.createDataFrame([(cur, prev)], "c double, p double")
    got = df.select(percent_change("c", "p")).first()[0]
    assert got == want


@pytest.mark.parametrize("x,want", [(0.125, 0.12), (1.015, 1.01), (0.135, 0.14), (-0.125, -0.12), (20.0, 20.0)])
def test_rounding_to_cents(spark, x, want):
    df = spark.createDataFrame([(x,)], "x double")
    assert df.select(round_to_cents_half_even("x")).first()[0] == want


def test_currency_text(spark):
    df = spark.createDataFrame([(Decimal("7400"),), (Decimal("0"),), (Decimal("1234567.89"),)], "v decimal(28,2)")
    assert [r[0] for r in df.select(currency_text("v")).collect()] == ["R$ 7,400.00", "R$ 0.00", "R$ 1,234,567.89"]


def test_snapshot_name_parts(spark):
    names = ["gastos_2024_20250102_061735.csv", "gastos_2016_20160202_071138.csv", "other.csv"]
    rows = one_column(spark, names).select(
        "x", snapshot_year("x").alias("y"), snapshot_stamp("x").alias("s"), snapshot_downloaded_at("x").alias("t")
    ).collect()
    got = {r["x"]: r for r in rows}
    assert got["gastos_2024_20250102_061735.csv"]["y"] == 2024
    assert got["gastos_2024_20250102_061735.csv"]["s"] == "20250102_061735"
    assert str(got["gastos_2024_20250102_061735.csv"]["t"]) == "2025-01-02 06:17:35"
    assert got["other.csv"]["y"] is None and got["other.csv"]["s"] is None


PAGE_CASES = [
    (200, '[{"ano": 2024}]', None, False, "end"),
    (200, "[]", None, True, "end"),
    (200, "  ", None, True, "end"),
    (200, None, None, True, "end"),
    (200, "<html>down</html>", None, True, "bad_json"),
    (200, '{"a": 1}', None, True, "bad_json"),
    (500, '{"mensagem": "Erro"}', "HTTP 500", True, "http"),
    (None, None, "read timeout", True, "network"),
]
