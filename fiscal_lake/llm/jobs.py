"""The corpus jobs: each applies one operator to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscal_lake.llm import language, quality, toxicity
from fiscal_lake.llm.decontaminate import contamination_digests, find_contamination
from fiscal_lake.llm.filter_audit import audit_filters
from fiscal_lake.llm.mixing import mix_documents
from fiscal_lake.llm.phrases import find_collocations
from fiscal_lake.llm.shared import table
from fiscal_lake.llm.simhash import near_duplicate_groups
from fiscal_lake.llm.suffix_automaton import remove_repeated_words
from fiscal_lake.llm.suffix_columns import remove_repeated_bytes
from fiscal_lake.llm.token_file import token_digests

#: Shares of tokens that a training mix should have.
TARGET_SHARES = {"sound": 0.9, "poor": 0.07, "toxic": 0.03}
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and every web page; doc_id or page_id tells which."""
    docs = table(spark, folder, "documents")
    items = language.documents_as_items(docs).unionByName(language.pages_as_items(table(spark, folder, "pages")))
    found = language.identify_language(items, language.train_text_model(docs))
    return found.select("item.doc_id", "item.page_id", "language", "posterior")


def labelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, domain) of the labelled documents: toxic, of poor quality, or sound."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "sound")
    return table(spark, folder, "labels").select("doc_id", domain.alias("domain"))


def mix_to_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The rate of every document in a mix with the target shares of domains."""
    return mix_documents(table(spark, folder, "documents"), labelled_domains(spark, folder), TARGET_SHARES).drop("text_hash")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in benchmark items."""
    return contamination_digests(find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a quarter of the documents, by a hash of doc_id, is held out of training."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(docs, quality.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, by fingerprints of four-word shingles."""
    groups = near_duplicate_groups(table(spark, folder, "documents"), shingle=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    kept = remove_repeated_bytes(table(spark, folder, "documents"), window=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 35 words that occur elsewhere."""
    kept = remove_repeated_words(table(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def tokenized(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document to sequence files and read them back."""
    return token_digests(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_OF_DOCUMENT, split_words=True)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a third of the documents, by a hash of doc_id, is held out of training."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in every order."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that stand out most."""
    return find_collocations(table(spark, folder, "documents"))
