"""Histories, matches and comparisons of agencies on rows written by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fiscal_lake.operators import agencies, marts, payments, reports, sketches, versions
from fiscal_lake.operators.similarity import match_one_to_one, may_be_similar, part_bits, similar_pairs
from fiscal_lake.sinks.parquet import stored

SILVER = "ano int, orgao string, codigo_orgao string, orgao_superior string, codigo_orgao_superior string, empenhado decimal(18,2), liquidado decimal(18,2), pago decimal(18,2)"
SEED = "nome_variante string, nome_padrao string"


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.UTC)


def cleaned_rows(spark, rows):
    return spark.createDataFrame([(name, year, agency, "1", "P", "9", Decimal(0), Decimal(0), Decimal(paid)) for name, year, agency, paid in rows], f"arquivo string, {SILVER}")


def name(year: int, day: int) -> str:
    return f"gastos_{year}_202403{day:02}_000000.csv"


def test_a_late_older_file_makes_no_version(spark):
    landed = [(name(2024, 1), at(1)), (name(2024, 3), at(3)), (name(2024, 2), at(4)), (name(2024, 5), at(5)), (name(2024, 6), at(5)), (name(2024, 6), at(9)), (name(2023, 9), at(9)), ("other.csv", at(1))]
    cleaned = cleaned_rows(spark, [(name(2024, 1), 2024, "A", 5), (name(2024, 1), 2024, "B", 6), (name(2024, 2), 2024, "B", 6)])
    found = versions.silver_version_history(spark.createDataFrame(landed, "arquivo string, landed_at timestamp"), cleaned).orderBy("snapshot_year", "versao")
    assert [(r.snapshot_year, r.versao, r.arquivo, r.linhas, r.total_pago) for r in found.collect()] == [
        (2023, 1, name(2023, 9), 0, 0), (2024, 1, name(2024, 1), 2, 11), (2024, 2, name(2024, 3), 0, 0), (2024, 3, name(2024, 6), 0, 0),
    ]
    open_ended = found.where("live_until is null").select("arquivo").collect()
    assert {r.arquivo for r in open_ended} == {name(2023, 9), name(2024, 6)}


def test_refreshes_follow_what_had_landed(spark):
    landed = [(name(2024, 1), at(1, 6)), (name(2024, 2), at(1, 6, 1)), (name(2024, 1), at(3)), (name(2023, 1), at(5)), (name(2024, 0), at(8))]
    same = (2024, "A", 5)
    cleaned = cleaned_rows(spark, [(name(2024, 1), *same), (name(2024, 1), 2024, "V", 1), (name(2024, 2), *same), (name(2023, 1), *same), (name(2023, 1), None, "A", 2), (name(2023, 1), 2023, "A", -9)])
    seed = marts.AliasSeed(spark.createDataFrame([("V", "A")], SEED)).validate()
    found = versions.refresh_history(spark.createDataFrame(landed, "arquivo string, landed_at timestamp"), cleaned, seed).collect()
    nulls = ["fact.ano", "staging.ano"]
    assert [tuple(r)[1:] for r in found] == [
        ([name(2023, 1), name(2024, 2)], 3, 2, Decimal(7), nulls), ([name(2023, 1), name(2024, 2)], 3, 2, Decimal(7), nulls),
        ([name(2024, 2)], 1, 1, Decimal(5), []), ([name(2024, 1)], 2, 1, Decimal(6), []),
    ]
    hours = [r.h for r in spark.createDataFrame(found).select(F.date_format("refreshed_at", "dd HH").alias("h")).collect()]
    assert hours == ["08 06", "05 06", "02 06", "01 06"]


@pytest.mark.parametrize("share", ["0.8", "1", "0.01"])
def test_concentration_equals_a_running_sum(spark, share):
    dice = random.Random(2)
    totals = {(year, f"A{i}"): Decimal(dice.choice([1, 5, 5, 70])) for year in (2020, 2021) for i in range(60)}
    series = spark.createDataFrame([(*key, total) for key, total in totals.items()], "ano int, orgao string, total_gastos decimal(28,2)")
    expected = []
    for year in (2020, 2021):
        of_year = sorted((-total, agency) for (y, agency), total in totals.items() if y == year)
        so_far, whole = Decimal(0), -sum(total for total, _ in of_year)
        for place, (total, agency) in enumerate(of_year, 1):
            if so_far >= whole * Decimal(share):
                break
            so_far -= total
            expected.append((year, place, agency, -total, so_far))
    found = reports.spending_concentration(series, stored, Decimal(share)).orderBy("ano", "posicao").collect()
    assert [tuple(r)[:5] for r in found] == expected


def test_matching_takes_the_best_pairs_first(spark):
    dice = random.Random(4)
    pairs = list({(f"a{dice.randrange(30)}", f"b{dice.randrange(30)}"): dice.choice([1, 2, 3]) for _ in range(200)}.items())
    expected, old, new = set(), set(), set()
    for _, a, b in sorted((-score, a, b) for (a, b), score in pairs):
        if a not in old and b not in new:
            expected.add((a, b))
            old.add(a)
            new.add(b)
    frame = spark.createDataFrame([(a, b, score) for (a, b), score in pairs], "a string, b string, score int")
    found = match_one_to_one(frame, "a", "b", [(-F.col("score")).alias("s"), F.col("a").alias("x"), F.col("b").alias("y")], stored)
    assert {(r.a, r.b) for r in found.collect()} == expected


def test_successors_need_a_like_name_and_fitting_years(spark):
    lives = {
        "1": ("MINISTERIO DA PESCA", 2016, 2019), "2": ("MINISTERIO DA PESCA E AGUA", 2020, 2023), "3": ("MINISTÉRIO DA PESCA", 2019, 2022),
        "4": ("MINISTERIO DA PESCA", 2021, 2022), "5": ("TESOURO", 2020, 2023), "6": ("MINISTERIO DA PESCA", 2019, 2019), "7": ("MINISTERIO DA PESCA E AGUA", 2023, 2024),
    }
    rows = [(code, year, label, "9", Decimal(10)) for code, (label, first, last) in lives.items() for year in range(first, last + 1)]
    years = spark.createDataFrame(rows, "codigo_orgao string, ano int, nome string, codigo_orgao_superior string, pago decimal(18,2)")
    found = {r.codigo_antigo: (r.codigo_novo, r.ultimo_ano, r.primeiro_ano, r.razao) for r in agencies.successor_agencies(years, stored).collect()}
    assert found == {"1": ("3", 2019, 2019, 1.0), "2": ("7", 2023, 2023, 1.0), "6": ("2", 2019, 2020, 1.0)}


def test_names_alike_without_a_shared_code(spark):
    rows = [("Secretaria de Aviação Civil", "1", "9"), ("SECRETARIA DE AVIACAO CIVIL", "2", "9"), ("SECRETARIA DE AVIACAO CIVIL ", "2", None), ("SECRETARIA DE AVIACAO CIVIS", "1", "8"), ("AB", "5", None), ("ÁB", None, None), ("", "6", None), (None, "7", None)]
    typed = spark.createDataFrame(rows, "orgao string, codigo_orgao string, codigo_orgao_superior string")
    found = {(r.nome_a, r.nome_b): (round(r.semelhanca, 3), r.linhas_a, r.linhas_b, r.mesmo_superior) for r in agencies.similar_agency_names(typed).collect()}
    assert found == {
        ("SECRETARIA DE AVIACAO CIVIL", "SECRETARIA DE AVIAÇÃO CIVIL"): (1.0, 2, 1, True), ("SECRETARIA DE AVIACAO CIVIL", "SECRETARIA DE AVIACAO CIVIS"): (0.923, 2, 1, False), ("AB", "ÁB"): (1.0, 1, 1, False),
    }


def test_unusual_payments_and_steady_agencies(spark):
    def files(code, changes):
        paid, rows = 0, []
        for day, change in enumerate(changes, 1):
            paid += change
            rows.append((name(2024, day), 2024, "A", code, "P", "9", Decimal(0), Decimal(0), Decimal(paid)))
        return rows

    rows = files("steady", [5] * 9) + files("once", [5] * 8 + [6]) + files("jump", [10, 11, 9, 10, 12, 8, 900, 10, 11]) + files("back", [10, 11, 9, -80, 12, 8])
    found = payments.unusual_payments(spark.createDataFrame(rows, f"arquivo string, {SILVER}")).collect()
    assert {(r.codigo_orgao, int(r.pago_periodo), r.escore is None) for r in found} == {("once", 6, True), ("jump", 900, False), ("back", -80, False)}


def test_sketches_answer_for_sets_of_years(spark):
    years = {2020: range(3000), 2021: range(1500, 4000), 2022: range(9000, 9100)}
    rows = [(year, "A", str(code), "P", "9", Decimal(0), Decimal(0), Decimal(1)) for year, codes in years.items() for code in [*codes, *codes[:50]]]
    kept = stored(sketches.agency_sketches(spark.createDataFrame([*rows, (None, "A", "1", "P", "9", *[Decimal(1)] * 3)], SILVER)))
    assert {(r.ano_a, r.ano_b): (r.agencias_a, r.agencias_b, r.em_comum) for r in sketches.shared_by_pairs(kept).collect()} == {
        (2020, 2021): (3000, 2500, 1500), (2020, 2022): (3000, 100, 0), (2021, 2022): (2500, 100, 0),
    }
    assert tuple(sketches.shared_by_sets(kept, [2020, 2022], [2021, 2022]).first()) == (3100, 2600, 1600)
    assert tuple(sketches.shared_by_sets(kept, [1999], [2021]).first()) == (0, 2500, 0)


def test_pairs_that_share_few_parts_are_dropped_where_they_meet(spark):
    # Made-up parts: all texts share one, and two of them nearly all.
    rows = [(i, ["all", *(f"p{i}x{k}" for k in range(20))]) for i in range(30)] + [(30, ["all", *(f"p0x{k}" for k in range(19))])]
    texts = spark.createDataFrame(rows, "id long, parts array<string>")
    sides = [texts.select(F.size("parts").alias(f"{side}_size"), part_bits(F.col("parts")).alias(f"{side}_bits"), F.col("id").alias(f"{side}_id")) for side in ("left", "right")]
    left = sides[0].crossJoin(sides[1]).where("left_id < right_id").where(may_be_similar(80))
    assert [(r.left_id, r.right_id) for r in left.collect()] == [(0, 30)]


def test_similar_pairs_are_not_broadcast(spark):
    texts = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "b"]), (3, ["c"])], "id long, parts array<string>")
    pairs = similar_pairs(texts, texts, 80, only=F.col("left_id") < F.col("right_id"))
    assert [tuple(r) for r in pairs.collect()] == [(1, 2, 1.0)]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("strategy=merge") == 3
