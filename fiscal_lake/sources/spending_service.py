"""The spending service as a Spark table: filters on year and parent code decide which requests are made.

``register_spending_service`` makes the format ``spending_service`` known to a session::

    register_spending_service(spark, lambda: HttpTransport(url, api_key_env="API_KEY"))
    pages = spark.read.format("spending_service").load()
    service_records(pages).where("ano = 2024 AND codigo IN ('26000', '36000')")
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from fiscal_lake.functions import RECORD_KEYS, page_is_terminal, page_records, page_stop_reason, parse_money
from fiscal_lake.sources.paged_api import DEFAULT_PAGE_SIZE, Transport, page_through, ship_by_value

FORMAT = "spending_service"
RESPONSE_SCHEMA = "ano int, codigo string, pagina int, status int, body string, error string"


class ServiceReader(DataSourceReader):
    """Pages through the wanted years and codes; each task asks for its keys one after another."""

    def __init__(self, transport_factory: Callable[[], Transport], options: dict[str, str]):
        self.transport_factory = transport_factory
        self.page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))
        self.max_tasks = int(options.get("max_parallel_keys", 8))
        self.wanted = {column: json.loads(options[name]) if name in options else None for column, name in (("ano", "years"), ("codigo", "codes"))}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Leave out requests whose rows a filter would drop; Spark still applies every filter itself."""
        for condition in filters:
            if isinstance(condition, EqualTo | In) and condition.attribute[0] in self.wanted:
                values = [condition.value] if isinstance(condition, EqualTo) else condition.value
                earlier = self.wanted[condition.attribute[0]]
                self.wanted[condition.attribute[0]] = [v for v in values if earlier is None or v in earlier]
            yield condition

    def partitions(self) -> Sequence[InputPartition]:
        for column, values in self.wanted.items():
            if values is None:
                raise ValueError(f"the spending service needs to know which {column} to ask for: filter by it or set the option")
        keys = [(year, code) for year in sorted({v for v in self.wanted["ano"] if v is not None}) for code in sorted({v for v in self.wanted["codigo"] if v is not None})]
        return [InputPartition(keys[i :: self.max_tasks]) for i in range(min(self.max_tasks, len(keys)))] or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        transport = self.transport_factory()
        for year, code in partition.value:
            for pagina, response in page_through(transport, {"ano": year, "codigo": code}, self.page_size):
                yield year, code, pagina, response.status, response.body, response.error


def register_spending_service(spark: SparkSession, transport_factory: Callable[[], Transport]) -> None:
    """Make the format ``spending_service`` known to ``spark``, one row for each response.

    Options, all optional: ``years`` and ``codes`` (JSON arrays) limit what can be asked for, where filters don't;
    ``page_size``; ``max_parallel_keys``, the greatest number of requests in flight. Turns on the
    session's filter push-down for Python data sources. The transport is made on the executors, so that an API
    key read from their environment is in no plan, row or file.
    """

    class SpendingService(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return RESPONSE_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return ServiceReader(transport_factory, dict(self.options))

    ship_by_value(transport_factory, ServiceReader)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SpendingService)


def service_records(responses: DataFrame) -> DataFrame:
    """Responses as records: ``ano`` and ``codigo`` as asked for, then the texts of the record, its own year as ``ano_registro``.

    Filters on ``ano`` and ``codigo`` reach the service.
    """
    full = responses.where(~page_is_terminal("status", "body", "error"))
    texts = [F.col(k).alias("ano_registro" if k == "ano" else k) for k in RECORD_KEYS]
    records = full.select(F.col("ano").alias("asked_year"), "codigo", F.inline(page_records("body")))
    return records.select(F.col("asked_year").alias("ano"), "codigo", *texts)


def parent_totals(responses: DataFrame) -> DataFrame:
    """Per year and code asked for: its records, what they paid, and whether an error cut the answer short.

    ``pedidos`` is the number of requests made.
    """
    records = F.when(~page_is_terminal("status", "body", "error"), page_records("body"))
    paid = F.aggregate(records, F.lit(0).cast("decimal(28,2)"), lambda total, r: (total + F.coalesce(parse_money(r["pago"]), F.lit(0))).cast("decimal(28,2)"))
    each = responses.select("ano", "codigo", "pagina", F.size(F.coalesce(records, F.array())).alias("n"), paid.alias("paid"), page_stop_reason("status", "body", "error").alias("stop"))
    return each.groupBy("ano", "codigo").agg(
        F.sum("n").alias("registros"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("total_pago"),
        (F.max_by("stop", "pagina") != "end").alias("cortado"),
        F.count(F.lit(1)).alias("pedidos"),
    )
