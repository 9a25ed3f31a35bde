"""Parquet tables of a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BRONZE = "spend_bronze"
PAGES = "spend_pages"
CATALOGUE = "agency_catalogue"
ALIAS_SEED = "alias_seed"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet``; filters and projections reach the Parquet reader."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze snapshot rows: ``arquivo``, ``landed_at`` and the eight text columns."""
    return read_table(spark, tables_dir, BRONZE)


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed spending-service pages, one row per page fetched."""
    return read_table(spark, tables_dir, PAGES)


def read_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parent-body catalogue as served: ``codigo``, ``descricao``."""
    return read_table(spark, tables_dir, CATALOGUE)


def read_alias_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-kept map from agency-name variants to standard names."""
    return read_table(spark, tables_dir, ALIAS_SEED)


SEED_SCHEMA = "nome_variante string, nome_padrao string"


def read_alias_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The alias seed as kept by hand: a header CSV of variant and standard name, read as text."""
    return (
        spark.read.option("header", "true")
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .schema(SEED_SCHEMA)
        .csv(path)
    )
