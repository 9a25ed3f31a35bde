"""The snapshot archive, the search for column rules, changes of parent bodies and the choice of downloads, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from fiscal_lake.operators import archive, payments
from fiscal_lake.operators.cleaning import BRONZE_COLUMNS, SILVER_SCHEMA
from fiscal_lake.sinks.parquet import stored

BRONZE_SCHEMA = "arquivo string, " + ", ".join(f"{c} string" for c in BRONZE_COLUMNS)


def bronze_row(stamp: str, agency: str | None, paid: str = "1,00", year: str = "2023"):
    return (f"gastos_{year}_{stamp}.csv", year, agency, "1", "PARENT", "9", "2,00", "2,00", paid)


def test_archive_rebuilds_every_file(spark):
    one, two, three, four = "20230101_000000", "20230201_000000", "20230301_000000", "20230401_000000"
    rows = [
        *[bronze_row(stamp, "STEADY") for stamp in (one, two, three, four)],
        *[bronze_row(stamp, None) for stamp in (one, three)],  # away in between
        bronze_row(one, "TWICE"), bronze_row(two, "TWICE"), bronze_row(two, "TWICE"), bronze_row(three, "TWICE"),
        bronze_row("20230115_000000", "STEADY", year="2022"),
    ]
    kept = stored(archive.archive_snapshots(spark.createDataFrame(rows, BRONZE_SCHEMA)))
    spans = Counter((r["snapshot_year"], r["orgao"], r["de_arquivo"][12:20], r["ate_arquivo"][12:20], r["copias"]) for r in kept.collect())
    assert spans == Counter([
        (2023, "STEADY", "20230101", "20230401", 1), (2022, "STEADY", "20230115", "20230115", 1),
        (2023, None, "20230101", "20230101", 1), (2023, None, "20230301", "20230301", 1),
        (2023, "TWICE", "20230101", "20230101", 1), (2023, "TWICE", "20230201", "20230201", 2), (2023, "TWICE", "20230301", "20230301", 1),
    ])
    for name in {row[0] for row in rows}:
        assert Counter(map(tuple, archive.rebuild_snapshot(kept, name).collect())) == Counter(row for row in rows if row[0] == name)


def least_removed(rows, fixed, dependent):
    groups: dict = {}
    for row in rows:
        groups.setdefault(tuple(row[i] for i in fixed), Counter())[row[dependent]] += 1
    return sum(sum(values.values()) - max(values.values()) for values in groups.values())


def test_parent_change_drivers(spark):
    def paid(year, agency, parent, amount):
        return (year, "NAME", agency, "PARENT", parent, Decimal(0), Decimal(0), Decimal(amount))

    silver = [
        paid(2020, "grows", "A", 1), paid(2022, "grows", "A", 3),
        paid(2020, "moves", "A", 5), paid(2022, "moves", "B", 6),
        paid(2020, "ends", "B", 7), paid(2022, None, "B", 2),
        paid(2020, "same", None, 4), paid(2022, "same", None, 4), paid(2022, "unpaid", "A", 0), paid(None, "undated", "A", 9),
    ]
    found = payments.parent_change_drivers(spark.createDataFrame(silver, SILVER_SCHEMA)).collect()
    assert {(r["ano"], r["codigo_orgao_superior"], r["motivo"], r["agencias"], int(r["variacao"])) for r in found} == {
        (2022, "A", "aumento", 1, 2), (2022, "A", "cedida", 1, -5), (2022, "B", "recebida", 1, 6),
        (2022, "B", "encerrada", 1, -7), (2022, "B", "nova", 1, 2), (2022, None, "igual", 1, 0),
    }
