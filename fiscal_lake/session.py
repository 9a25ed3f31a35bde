"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. Time zone UTC keeps snapshot stamps and timestamps stable;
# adaptive execution coalesces small shuffles, splits skewed join partitions and turns
# joins against small runtime results into broadcasts.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

LAKE_DIR_CONF = "fiscal_lake.lake.dir"


def build_session(master: str | None = None, app_name: str = "fiscal_lake", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings; extra settings win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def lake_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    ``fiscal_lake.lake.dir`` when set, else a ``fiscal_lake`` folder in the session's
    warehouse directory, which a cluster places on shared storage.
    """
    configured = spark.conf.get(LAKE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/fiscal_lake"


def dataset_dir(spark: SparkSession, tables_dir: str) -> str:
    """Folder under the lake root for outputs built from one input folder.

    Outputs of different inputs never mix; rerunning a job on the same input replaces its own outputs.
    """
    name = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode("utf-8")).hexdigest()[:10]
    return f"{lake_dir(spark)}/{name}-{digest}"


def new_build_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A new folder for one build of an output, so that no job writes where another reads or writes."""
    return f"{dataset_dir(spark, tables_dir)}/{name}/build-{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the lake root is used (and given to the
    SparkContext for RDD checkpoints); the setting itself is left as the cluster has it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    path = lake_dir(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path
