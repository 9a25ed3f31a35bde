"""Structured Streaming from arriving bronze files to silver, and optionally to the fact.

Files may arrive in any order: each micro-batch merges its files into the silver store per
snapshot year (a newer file replaces its year, an older late file changes nothing). With a
fact store, the fact rows of every row year touched by the merge are recomputed and replaced.
Each batch's writes are overwrites of folders named by the batch's content, so a batch replayed
after a restart from the checkpoint writes the same rows again rather than adding to them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fiscal_lake.operators import incremental, marts
from fiscal_lake.operators.cleaning import BRONZE_COLUMNS
from fiscal_lake.sinks.versioned import KeyedVersions, read_if_exists

BRONZE_SCHEMA = T.StructType(
    [T.StructField("arquivo", T.StringType()), T.StructField("landed_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in BRONZE_COLUMNS]
)


@dataclass
class SilverStreamPaths:
    silver_store: str
    checkpoint: str
    fact_store: str | None = None


def silver_store(spark: SparkSession, path: str) -> KeyedVersions:
    return KeyedVersions(spark, path, incremental.SILVER_KEY)


def fact_store(spark: SparkSession, path: str) -> KeyedVersions:
    return KeyedVersions(spark, path, incremental.FACT_KEY)


class TouchedYears:
    """The row years whose fact a batch must refresh, noted in storage before silver changes.

    A batch replayed after a stop no longer sees which versions it replaced; this note still tells.
    """

    def __init__(self, spark: SparkSession, path: str, batch_id: int):
        self.spark = spark
        self.path = f"{path}/touched_years/batch={batch_id}"

    def read(self) -> list[int | None]:
        noted = read_if_exists(self.spark, self.path)
        return [row["ano"] for row in noted.collect()] if noted is not None else []

    def note(self, years: list[int | None]) -> None:
        noted = self.read()
        if set(years) - set(noted):
            rows = [(year,) for year in {*years, *noted}]
            self.spark.createDataFrame(rows, "ano int").coalesce(1).write.mode("overwrite").parquet(self.path)


def merge_batch(spark: SparkSession, paths: SilverStreamPaths, seed: marts.AliasSeed | None):
    """The ``foreachBatch`` function: merge the batch's files, then refresh the touched fact years."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            silver = silver_store(spark, paths.silver_store)
            if not paths.fact_store:
                incremental.merge_snapshots(silver, batch, part=f"batch-{batch_id}")
                return
            touched = TouchedYears(spark, paths.fact_store, batch_id)
            merge = incremental.merge_snapshots(
                silver,
                batch,
                part=f"batch-{batch_id}",
                before_live=lambda merge: touched.note(incremental.affected_fact_years(silver, merge)),
            )
            if merge.changed:
                years = touched.read()
                merged = "\n".join(sorted([f for _, f in merge.replaced.values()] + list(merge.extended.values())))
                version = f"batch-{batch_id}-" + hashlib.sha1(merged.encode("utf-8")).hexdigest()[:12]
                incremental.refresh_fact(
                    fact_store(spark, paths.fact_store),
                    incremental.silver_for_years(silver, years),
                    seed,
                    years,
                    version,
                )
        finally:
            batch.unpersist()

    return run


def run_silver_stream(
    spark: SparkSession,
    landing_path: str,
    paths: SilverStreamPaths,
    seed: marts.AliasSeed | None = None,
    files_per_batch: int = 10,
) -> None:
    """Process every bronze file under ``landing_path`` (Parquet, as it arrives) and stop.

    Runs with ``availableNow``: all files present are taken in arrival order, a few per batch,
    and the query ends. Started again with the same checkpoint, it resumes with new files only.
    """
    stream = (
        spark.readStream.schema(BRONZE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_path)
    )
    query = (
        stream.writeStream.foreachBatch(merge_batch(spark, paths, seed))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_stream_silver(spark: SparkSession, paths: SilverStreamPaths) -> DataFrame:
    """Silver as maintained by the stream."""
    return incremental.read_silver_store(silver_store(spark, paths.silver_store))


def read_stream_fact(spark: SparkSession, paths: SilverStreamPaths) -> DataFrame:
    """The fact as maintained by the stream."""
    return incremental.read_fact_store(fact_store(spark, paths.fact_store))
