"""Parquet table writes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fiscal_lake.session import checkpoint_dir


def balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    Without it every task writes a file into every partition value it holds, which at scale
    means a great many small files. The rebalance hint shuffles by the partition columns and lets
    adaptive execution cut each value into files of the advisory size, splitting a value that
    holds a large share of the rows over several tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace everything at ``path`` with ``df``, partitioned by ``partition_by``.

    Writes stay parallel, one file per task and partition value; a null value gets a
    partition of its own. Rerunning with the same rows leaves the same rows.
    """
    writer = balanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for; others stay as they are."""
    (
        balanced(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def stored(df: DataFrame) -> DataFrame:
    """Write a frame to a new folder under the shared checkpoint folder and scan it back, so that later steps start there."""
    path = f"{checkpoint_dir(df.sparkSession)}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
