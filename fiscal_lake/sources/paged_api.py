"""Keyed paged source: executors page through a REST service, one row per page fetched.

Each key (a parent code for one year and run) is paged from page 1 until the first terminal
response; pages of one key are fetched in order because the end is only known by fetching.
Keys are spread over a fixed number of tasks, which caps the number of requests in flight.
Fetched pages should be landed (written) before they are decoded: a retried task fetches again,
but only one attempt's output is committed, so decoding never sees a page twice.
"""

from __future__ import annotations

import datetime as dt
import inspect
import json
import os
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Request shape of the spending service: path, query parameters and the API-key header name.
SPENDING_PATH = "/despesas/por-orgao"
CATALOGUE_PATH = "/orgaos-siafi"
PARAM_YEAR = "ano"
PARAM_PAGE = "pagina"
PARAM_PAGE_SIZE = "tamanhoPagina"
PARAM_PARENT = "orgaoSuperior"
API_KEY_HEADER = "chave-api-dados"
DEFAULT_PAGE_SIZE = 500
DEFAULT_TIMEOUT_SECONDS = 30.0

PAGE_SCHEMA = (
    "run_id bigint, ano int, codigo string, pagina int, status int, body string, error string, "
    "fetched_at timestamp"
)


@dataclass(frozen=True)
class PageResponse:
    """What one request returned: HTTP status (None without a response), body text, error text."""

    status: int | None
    body: str | None
    error: str | None


class Transport(Protocol):
    """Fetches one page of one key."""

    def fetch(self, key: dict, pagina: int, page_size: int) -> PageResponse: ...


def response_is_terminal(r: PageResponse) -> bool:
    """The same stop rule as the landed-page cut-off: errors, blank, non-array or empty array."""
    if r.status is None or r.status >= 400 or r.error is not None:
        return True
    if r.body is None or not r.body.strip():
        return True
    try:
        value = json.loads(r.body)
    except ValueError:
        return True
    return not isinstance(value, list) or len(value) == 0


def response_is_error(r: PageResponse, blank_ends: bool = True) -> bool:
    """Terminal for a reason other than a normal end: an empty array or, if ``blank_ends``, a blank body."""
    if r.status is None or r.status >= 400 or r.error is not None:
        return True
    if r.body is None or not r.body.strip():
        return not blank_ends
    try:
        return not isinstance(json.loads(r.body), list)
    except ValueError:
        return True


class FetchError(RuntimeError):
    """Raised in ``on_error="fail"`` mode at the first failed page."""


def spending_params(key: dict, pagina: int, page_size: int) -> dict:
    """Query parameters of a spending page: year, page, page size and parent code."""
    return {PARAM_YEAR: key["ano"], PARAM_PAGE: pagina, PARAM_PAGE_SIZE: page_size, PARAM_PARENT: key["codigo"]}


def catalogue_params(key: dict, pagina: int, page_size: int) -> dict:
    """Query parameters of a catalogue page: the page number only."""
    return {PARAM_PAGE: pagina}


class HttpTransport:
    """GET requests with the API key sent as a header.

    The key is read on the executor from the environment variable named by ``api_key_env``;
    it is never part of a row, a file or a log line.
    """

    def __init__(
        self,
        base_url: str,
        api_key_env: str | None = None,
        path: str = SPENDING_PATH,
        timeout: float = DEFAULT_TIMEOUT_SECONDS,
        params: Callable[[dict, int, int], dict] = spending_params,
    ):
        self.base_url = base_url.rstrip("/")
        self.api_key_env = api_key_env
        self.path = path
        self.timeout = timeout
        self.params = params

    def _headers(self) -> dict[str, str]:
        headers = {"Accept": "application/json"}
        if self.api_key_env:
            key = os.environ.get(self.api_key_env)
            if key:
                headers[API_KEY_HEADER] = key
        return headers

    def fetch(self, key: dict, pagina: int, page_size: int) -> PageResponse:
        url = f"{self.base_url}{self.path}?{urllib.parse.urlencode(self.params(key, pagina, page_size))}"
        request = urllib.request.Request(url, headers=self._headers())
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return PageResponse(response.status, response.read().decode("utf-8"), None)
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", errors="replace") if e.fp else None
            return PageResponse(e.code, body, f"HTTP {e.code}")
        except (urllib.error.URLError, TimeoutError, OSError) as e:
            return PageResponse(None, None, str(getattr(e, "reason", e)))


def page_through(transport: Transport, key: dict, page_size: int, start: int = 1) -> Iterator[tuple[int, PageResponse]]:
    """Page numbers and responses of one key, up to and including its first terminal one."""
    pagina = start
    while True:
        response = transport.fetch(key, pagina, page_size)
        yield pagina, response
        if response_is_terminal(response):
            return
        pagina += 1


def _page_keys(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_dict("records")


def fetch_pages(
    keys: DataFrame,
    transport_factory: Callable[[], Transport],
    page_size: int = DEFAULT_PAGE_SIZE,
    max_parallel_keys: int = 8,
    on_error: str = "continue",
    rows_per_batch: int = 64,
    blank_ends: bool = True,
) -> DataFrame:
    """Page through every key in parallel and return one row per request made.

    ``keys`` has ``run_id, ano, codigo`` and, optionally, ``start_page`` (default 1) to resume a
    key where an earlier download broke; further columns reach the transport with the key. At most ``max_parallel_keys`` tasks run, each paging
    its keys one after another, so at most that many requests are in flight. Paging of a key
    stops after its first terminal response; a short page does not stop it. With
    ``on_error="fail"`` the first failed page fails the job; a blank body is one unless ``blank_ends``.
    """
    if on_error not in ("continue", "fail"):
        raise ValueError("on_error must be 'continue' or 'fail'")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        out: list[dict] = []
        for key in _page_keys(batches):
            start = key.get("start_page")
            first = 1 if start is None or pd.isna(start) else int(start)
            for pagina, response in page_through(transport, key, page_size, first):
                if on_error == "fail" and response_is_error(response, blank_ends):
                    raise FetchError(f"key ({key['run_id']}, {key['codigo']}) failed at page {pagina}")
                out.append(
                    {
                        "run_id": int(key["run_id"]),
                        "ano": int(key["ano"]),
                        "codigo": key["codigo"],
                        "pagina": pagina,
                        "status": response.status,
                        "body": response.body,
                        "error": response.error,
                        "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                    }
                )
                if len(out) >= rows_per_batch:
                    yield _frame(out)
                    out = []
        if out:
            yield _frame(out)

    ship_by_value(transport_factory)
    spread = keys.repartition(max_parallel_keys, "run_id", "codigo")
    return spread.mapInPandas(run, PAGE_SCHEMA)


def ship_by_value(*used: Callable) -> None:
    """Send this module and those of ``used`` to the Python workers with the task.

    Workers then need neither package installed nor the driver's import path; modules of
    installed libraries are still imported on the worker as usual.
    """
    modules = {sys.modules[__name__], *map(inspect.getmodule, used)}
    for module in modules:
        if module is not None and not module.__name__.startswith(("pyspark", "pandas", "numpy")):
            cloudpickle.register_pickle_by_value(module)


CATALOGUE_ENTRY = "struct<codigo:string,descricao:string>"


def catalogue_entries(body: str) -> Column:
    """The entries of a catalogue page; a page that isn't an array of objects fails the job."""
    texts = F.from_json(body, "array<string>")
    broken = texts.isNull() | F.exists(texts, lambda text: text.isNull() | ~text.rlike(r"^\s*\{"))
    message = F.concat(F.lit("malformed catalogue page: "), F.substring(body, 1, 200))
    return F.transform(F.when(broken, F.raise_error(message)).otherwise(texts), lambda text: F.from_json(text, CATALOGUE_ENTRY))


def fetch_catalogue(spark: SparkSession, transport_factory: Callable[[], Transport], key: DataFrame | None = None) -> DataFrame:
    """The parent-body catalogue: every entry of every page, paged until an empty page.

    One key is paged by one task; any failed, blank or malformed page fails the job, since a partial catalogue
    would silently drop parent bodies from the download. The result stays a DataFrame. ``key`` is the
    row that the transport gets, where it needs more than a page number.
    """
    if key is None:
        key = spark.createDataFrame([(0, 0, "")], "run_id bigint, ano int, codigo string")
    pages = fetch_pages(key, transport_factory, max_parallel_keys=1, on_error="fail", blank_ends=False)
    entries = pages.where(F.col("status") < 400).select(F.inline(catalogue_entries("body")))
    return entries.select("codigo", "descricao")


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Stack batches by column name; a column missing from a batch is null there; repeats are kept."""
    if not batches:
        raise ValueError("no batches to union")
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch, allowMissingColumns=True)
    return out


def _frame(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows)
    frame["status"] = frame["status"].astype("Int32")
    frame["pagina"] = frame["pagina"].astype("int32")
    frame["ano"] = frame["ano"].astype("int32")
    return frame
