"""From raw documents to token files: each stage works on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fiscal_lake.llm.decontaminate import drop_contaminated
from fiscal_lake.llm.jobs import END_OF_DOCUMENT, TARGET_SHARES, TOKENIZER, labelled_domains
from fiscal_lake.llm.language import keep_identified
from fiscal_lake.llm.mixing import take_copies
from fiscal_lake.llm.shared import new_folder, table
from fiscal_lake.llm.simhash import drop_near_duplicates
from fiscal_lake.llm.token_file import token_digests


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the target mix of domains asks for."""
    return take_copies(docs, labelled_domains(spark, folder), TARGET_SHARES)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return where each document lies."""
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_OF_DOCUMENT, split_words=True)


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("benchmark", decontaminate),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
