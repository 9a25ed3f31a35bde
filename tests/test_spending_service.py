"""The spending service as a table, and the watch for stalled downloads, on answers made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from fiscal_lake.plans import ingest
from fiscal_lake.sources.paged_api import PageResponse
from fiscal_lake.sources.spending_service import FORMAT, register_spending_service, service_records


class StrictService:
    """Two pages of a record each for code A, an error after one page for B; any other request is a fault."""

    def fetch(self, key: dict, pagina: int, page_size: int) -> PageResponse:
        if key["ano"] != 2024 or key["codigo"] not in ("A", "B"):
            raise AssertionError(f"nobody wanted {key}")
        if key["codigo"] == "B" and pagina == 2:
            return PageResponse(503, None, "HTTP 503")
        record = {"ano": 2023, "orgao": key["codigo"], "pago": "1.000,50" if pagina == 1 else "?"}
        return PageResponse(200, json.dumps([record] if pagina < 3 else []), None)


def strict_service() -> StrictService:
    return StrictService()


@pytest.fixture
def responses(spark):
    register_spending_service(spark, strict_service)
    return spark.read.format(FORMAT).options(years="[2022, 2023, 2024]", codes='["A", "B", "C", "D"]').load()


def test_filters_limit_the_requests(responses):
    # The service fails on every request that the filters should have spared.
    found = service_records(responses).where("ano = 2024 AND codigo IN ('A', 'B')").collect()
    assert sorted((r["ano"], r["codigo"], r["ano_registro"], r["orgao"], r["pago"]) for r in found) == [
        (2024, "A", "2023", "A", "1.000,50"), (2024, "A", "2023", "A", "?"), (2024, "B", "2023", "B", "1.000,50")
    ]
    assert responses.where("ano = 2024 AND codigo = 'A'").count() == 3
    assert responses.where("ano = 2020").count() == 0


def test_unlimited_requests_are_refused(spark):
    register_spending_service(spark, strict_service)
    with pytest.raises(Exception, match="which codigo to ask for"):
        spark.read.format(FORMAT).load().where("ano = 2024").collect()


def test_totals_of_chosen_parents(spark):
    codes = spark.createDataFrame([("A",), ("B",), ("A",)], "codigo string")
    found = ingest.service_parent_totals(spark, strict_service, [2024], codes).collect()
    assert sorted(map(tuple, found)) == [(2024, "A", 2, Decimal("1000.50"), False), (2024, "B", 1, Decimal("1000.50"), True)]
    assert ingest.service_parent_totals(spark, strict_service, [], codes).count() == 0


START = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def page(code: str, number: int, seconds: float, body: str = "[{}]", status: int = 200):
    return (1, START + dt.timedelta(seconds=seconds), 2024, code, number, status, body, None)
