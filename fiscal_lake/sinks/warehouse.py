"""The warehouse the dashboard and models read: a relational database over JDBC, or a Parquet table store.

``Warehouse.from_session`` picks JDBC when ``fiscal_lake.warehouse.url`` is set (with
``.user``, ``.password`` and ``.driver`` alongside), else a Parquet table store under the lake
folder. Both replace a table's rows on publish and read a table back split by year.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fiscal_lake.session import lake_dir
from fiscal_lake.sinks.versioned import PublishedTable

URL_CONF = "fiscal_lake.warehouse.url"
JDBC_BATCH_SIZE = 10_000
JDBC_WRITE_PARTITIONS = 8
JDBC_READ_PARTITIONS = 8


@dataclass
class Warehouse:
    spark: SparkSession
    url: str | None = None
    root: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_session(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        url = spark.conf.get(URL_CONF, None)
        if url:
            props = {
                k: v
                for k in ("user", "password", "driver")
                if (v := spark.conf.get(f"fiscal_lake.warehouse.{k}", None))
            }
            return cls(spark, url=url, properties=props)
        return cls(spark, root=root or f"{lake_dir(spark)}/warehouse")

    def replace(self, df: DataFrame, table: str, year_column: str | None = "ano") -> int:
        """Replace all rows of ``table`` with ``df``; returns the rows loaded.

        Over JDBC the table is truncated, not dropped, so views and grants on it survive while
        its columns are unchanged; inserts are batched from several tasks in parallel. In the table
        store each publication is a new version, so readers of the one before keep their rows.
        """
        obs = Observation(f"publish_{table}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if self.url:
            (
                counted.write.format("jdbc")
                .mode("overwrite")
                .option("url", self.url)
                .option("dbtable", table)
                .option("truncate", "true")
                .option("batchsize", JDBC_BATCH_SIZE)
                .option("numPartitions", JDBC_WRITE_PARTITIONS)
                .options(**self.properties)
                .save()
            )
        else:
            self._published(table).publish(counted, uuid.uuid4().hex, (year_column,) if year_column else ())
        return int(obs.get["rows"])

    def read(self, table: str, columns: list[str], year_column: str = "ano", year_bounds: tuple[int, int] | None = None) -> DataFrame:
        """Read a whole table back split by year; rows with a null year are included.

        Over JDBC the year column partitions the read into parallel range queries (the first
        range also takes null years); in the table store each year is a folder.
        """
        if self.url:
            reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", table)
            if year_bounds:
                reader = (
                    reader.option("partitionColumn", year_column)
                    .option("lowerBound", year_bounds[0])
                    .option("upperBound", year_bounds[1] + 1)
                    .option("numPartitions", JDBC_READ_PARTITIONS)
                )
            return reader.options(**self.properties).load().select(*columns)
        return self._published(table).read().select(*columns)

    def _published(self, table: str) -> PublishedTable:
        return PublishedTable(self.spark, f"{self.root}/{table.replace('.', '/')}")
