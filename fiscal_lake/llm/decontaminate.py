"""Benchmark decontamination by a broadcast set of test n-grams, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscal_lake.llm.shared import join_documents, once, stored, text_hash, without

#: Words are runs of ASCII digits, letters and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Windows that are broadcast at most; a larger benchmark is joined by a shuffle instead.
BROADCAST_WINDOWS = 2_000_000


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; null has none."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), "")


def _n_windows(n_words: Column, length: int) -> Column:
    return F.greatest(n_words - (length - 1), F.lit(0))


def _window_hashes(words: Column, length: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - (length - 1))
    hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, length)))
    return F.when(F.size(words) >= length, hashes).otherwise(F.array().cast("array<long>"))


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """(hash, window, size, items) of each distinct window; an item shorter than a window is one."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words_of(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(length)))

    def windows_of(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(words) - F.col("size") + 1), lambda start: F.slice(words, start, F.col("size")))

    windows = items.select("item", "size", F.explode(once(F.col("words"), windows_of)).alias("window"))
    return windows.groupBy("window", "size").agg(F.collect_set("item").alias("items")).withColumn("hash", F.xxhash64("window"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 13, least_share: float = 0.05) -> DataFrame:
    """Find the words of each document that lie in a window of ``length`` words of a benchmark item.

    Returns one row per row of ``docs``: doc_id, text_hash, n_words, n_hit, items (sorted ids of the
    items found), spans (the hit words as [start, end), from 0) and contaminated, which is true if at
    least ``least_share`` of the words, and one at least, are hit. Texts without words are clean, null
    item ids count as an empty one, further columns are ignored and an empty benchmark finds nothing.
    """
    read = docs.select(F.col("doc_id").cast("long"), text_hash().alias("text_hash"), words_of(F.col("text")).alias("words"))
    found = matching_windows(read, stored(benchmark_windows(benchmark, length), "benchmark-windows"))
    # Hashes only name candidates; the words themselves decide.
    true_hits = once(F.col("words"), lambda words: F.filter("found", lambda hit: F.slice(words, hit["start"] + 1, F.size(hit["window"])) == hit["window"]))
    checked = join_documents(read, found, "left").select(
        "doc_id", "text_hash", F.size("words").alias("n_words"), F.coalesce(true_hits, F.array().cast(found.schema["found"].dataType)).alias("hits")
    )
    # Sets of word numbers, so that time grows with the hits and not with their square.
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda hit: F.sequence(hit["start"], hit["start"] + F.size(hit["window"]) - 1))))
    after = F.transform("covered", lambda place: place + 1)
    starts, ends = F.sort_array(F.array_except("covered", after)), F.sort_array(F.array_except(after, F.col("covered")))
    spanned = checked.select("*", covered.alias("covered")).select("*", F.zip_with(starts, ends, lambda start, end: F.struct(start.alias("start"), end.alias("end"))).alias("spans"))
    n_hit = F.size("covered")
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda hit: hit["items"]))))
    share = F.lit(least_share).cast("decimal(10,6)")
    return spanned.select("doc_id", "text_hash", "n_words", n_hit.alias("n_hit"), items.alias("items"), "spans").select(
        "*", ((F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words"))).alias("contaminated")
    )


def matching_windows(read: DataFrame, windows: DataFrame) -> DataFrame:
    """Look up the hash of every window of ``read`` (doc_id, text_hash, words) among the benchmark's.

    Returns, for each document with any, found: the start, words and items of its candidates.
    """
    sizes = sorted((row["size"] for row in windows.select("size").distinct().collect()), reverse=True)
    small = windows.count() <= BROADCAST_WINDOWS
    hashes = once(F.col("words"), lambda words: F.concat(F.array().cast("array<long>"), *(_window_hashes(words, size) for size in sizes)))
    # Only numbers are repeated for each window, never the text.
    looked_up = read.select("doc_id", "text_hash", F.size("words").alias("n_words"), hashes.alias("hashes")).select("doc_id", "text_hash", "n_words", F.posexplode("hashes").alias("place", "hash"))
    # The hashes of the longest windows come first, then those of the next size.
    before = F.lit(0)
    for i, size in enumerate(sizes):
        earlier = sum((_n_windows(F.col("n_words"), longer) for longer in sizes[:i]), F.lit(0))
        before = F.when(F.col("size") == size, earlier).otherwise(before)
    hits = looked_up.join(F.broadcast(windows) if small else windows, "hash").select("doc_id", "text_hash", F.struct((F.col("place") - before).alias("start"), "window", "items").alias("hit"))
    return hits.where("hit.start >= 0").groupBy("doc_id", "text_hash").agg(F.collect_set("hit").alias("found"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 13, least_share: float = 0.05) -> DataFrame:
    """Rows of ``docs`` that aren't contaminated, with their own columns."""
    found = find_contamination(docs, benchmark, length, least_share)
    return without(docs, found.where("contaminated").select("doc_id", "text_hash"))


def contamination_digests(found: DataFrame) -> DataFrame:
    """What :func:`find_contamination` found, with the item ids as one digest."""
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
