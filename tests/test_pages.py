"""Page cut-off, stop reasons, decoding and the paged fetch, on pages built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from fiscal_lake.sources.paged_api import PageResponse, fetch_catalogue, fetch_pages, union_batches

PAGE_SCHEMA = "run_id bigint, fetched_at timestamp, ano int, codigo string, pagina int, status int, body string, error string"


def records(n, start=0):
    # Invented spending records, made up for this test.
    return json.dumps([{"ano": 2024, "orgao": f"Agência {start + i}", "pago": "1,00"} for i in range(n)])


def landed(key, pagina, status, body, error=None, run=1):
    return (run, dt.datetime(2024, 5, 1, 6, 0, pagina), 2024, key, pagina, status, body, error)


ROWS = [
    # A: ends at an empty array on page 3; a page after it landed anyway.
    landed("A", 1, 200, records(2)), landed("A", 2, 200, records(2)), landed("A", 3, 200, "[]"), landed("A", 4, 200, records(1)),
    # B: ends at a blank body.
    landed("B", 1, 200, records(1)), landed("B", 2, 200, records(1)), landed("B", 3, 200, "  "), landed("B", 4, 200, records(1)),
    # C: HTTP 500 on page 3.
    landed("C", 1, 200, records(1)), landed("C", 2, 200, records(1)), landed("C", 3, 500, '{"erro": 1}', "HTTP 500"), landed("C", 4, 200, records(1)),
    # D: an HTML body on page 3.
    landed("D", 1, 200, records(1)), landed("D", 2, 200, records(1)), landed("D", 3, 200, "<html>manutencao</html>"),
    # E: a timeout on page 3.
    landed("E", 1, 200, records(1)), landed("E", 2, 200, records(1)), landed("E", 3, None, None, "read timeout"),
    # F: a short page followed by a full one, then the end; page 1 landed twice.
    landed("F", 1, 200, records(1)), landed("F", 1, 200, records(1)), landed("F", 2, 200, records(3)), landed("F", 3, 200, "[]"),
    # G: paging never ended.
    landed("G", 1, 200, records(2)),
    # H: the first page is a JSON object, not an array.
    landed("H", 1, 200, '{"ano": 2024}'),
]


@pytest.fixture(scope="module")
def landed_pages(spark):
    return spark.createDataFrame(ROWS, PAGE_SCHEMA)


class ReplayService:
    """An in-memory service holding pages made up for this test."""

    PAGES = {
        ("A", 1): PageResponse(200, records(2), None),
        ("A", 2): PageResponse(200, records(1), None),
        ("B", 1): PageResponse(200, records(1), None),
        ("B", 2): PageResponse(503, None, "HTTP 503"),
        ("B", 3): PageResponse(200, records(1), None),
    }

    def fetch(self, key, pagina, page_size):
        return self.PAGES.get((key["codigo"], pagina), PageResponse(200, "[]", None))


def test_fetch_pages_pages_every_key(spark):
    keys = spark.createDataFrame([(7, 2024, "A"), (7, 2024, "B"), (7, 2024, "C")], "run_id bigint, ano int, codigo string")
    got = sorted((r["codigo"], r["pagina"], r["status"]) for r in fetch_pages(keys, ReplayService, max_parallel_keys=2).collect())
    assert got == [("A", 1, 200), ("A", 2, 200), ("A", 3, 200), ("B", 1, 200), ("B", 2, 503), ("C", 1, 200)]


def test_fetch_pages_can_fail_on_error(spark):
    keys = spark.createDataFrame([(7, 2024, "B")], "run_id bigint, ano int, codigo string")
    with pytest.raises(Exception, match="failed at page 2"):
        fetch_pages(keys, ReplayService, on_error="fail").collect()


class CatalogueService:
    """An in-memory catalogue of two pages, made up for this test."""

    PAGES = {
        1: PageResponse(200, '[{"codigo": "042000", "descricao": "Pasta A"}, {"codigo": "9", "descricao": "Codigo invalido"}]', None),
        2: PageResponse(200, '[{"codigo": "043000", "descricao": "Pasta B", "extra": 1}]', None),
    }

    def fetch(self, key, pagina, page_size):
        return self.PAGES.get(pagina, PageResponse(200, "[]", None))


class BrokenCatalogue(CatalogueService):
    def fetch(self, key, pagina, page_size):
        return PageResponse(500, None, "HTTP 500") if pagina == 2 else super().fetch(key, pagina, page_size)


def test_catalogue_scan(spark):
    rows = sorted(tuple(r) for r in fetch_catalogue(spark, CatalogueService).collect())
    assert rows == [("042000", "Pasta A"), ("043000", "Pasta B"), ("9", "Codigo invalido")]
    with pytest.raises(Exception, match="failed at page 2"):
        fetch_catalogue(spark, BrokenCatalogue).collect()


def test_union_batches_fills_missing_columns(spark):
    a = spark.createDataFrame([("1", "x")], "ano string, pago string")
    b = spark.createDataFrame([("2",), ("2",)], "ano string")
    rows = sorted(tuple(r) for r in union_batches([a, b]).collect())
    assert rows == [("1", "x"), ("2", None), ("2", None)]


def test_fetch_pages_resumes_from_a_start_page(spark):
    keys = spark.createDataFrame([(7, 2024, "A", 2), (7, 2024, "C", None)], "run_id bigint, ano int, codigo string, start_page int")
    got = sorted((r["codigo"], r["pagina"]) for r in fetch_pages(keys, ReplayService).collect())
    assert got == [("A", 2), ("A", 3), ("C", 1)]


def test_http_transport_builds_requests_without_storing_the_key(monkeypatch):
    from fiscal_lake.sources.paged_api import API_KEY_HEADER, HttpTransport, catalogue_params, spending_params

    # A made-up key for this test.
    monkeypatch.setenv("TEST_SPENDING_KEY", "not-a-real-key")
    transport = HttpTransport("https://service.invalid/api", api_key_env="TEST_SPENDING_KEY")
    assert transport._headers()[API_KEY_HEADER] == "not-a-real-key"
    assert "not-a-real-key" not in repr(vars(transport))
    key = {"run_id": 1, "ano": 2024, "codigo": "042000"}
    assert spending_params(key, 3, 500) == {"ano": 2024, "pagina": 3, "tamanhoPagina": 500, "orgaoSuperior": "042000"}
    assert catalogue_params(key, 2, 500) == {"pagina": 2}


def test_a_final_line_break_makes_money_and_years_unreadable(spark):
    from fiscal_lake.functions import parse_money, parse_year

    frame = spark.createDataFrame([("5,00\n", "2024\n"), ("5,00", "2024")], "money string, year string")
    assert [(r[0] is None, r[1]) for r in frame.select(parse_money("money"), parse_year("year")).collect()] == [(True, None), (False, 2024)]


class BlankCatalogue:
    """A service made up for this test, whose second catalogue page is blank."""

    def fetch(self, key, pagina, page_size):
        return PageResponse(200, '[{"codigo": "1", "descricao": "Pasta"}]' if pagina == 1 else " ", None)


def test_a_blank_catalogue_page_fails_the_listing(spark):
    with pytest.raises(Exception, match="failed at page 2"):
        fetch_catalogue(spark, BlankCatalogue).collect()
