"""Phrases whose words occur together far more often than apart, found by their hashes and then counted exactly."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscal_lake.llm.shared import flat_bytes, stored

#: Bits of a bitmap that tells tasks which words or phrases can matter; one megabyte has 2**23.
BITMAP_BITS = 26
#: Hashes of phrases are counted in 2**9 blocks.
BLOCK_BITS = 9
#: Words that a task keeps at hand, with their hashes or counts.
KNOWN_WORDS = 200_000
#: Bytes of counted phrases at which a task ends a shard and begins the next.
SHARD_BYTES = 1 << 25
#: Phrases that a task hands over at once.
BATCH_ROWS = 1 << 15

#: Capitals become small letters, a tab a space, and marks that end a phrase a byte that UTF-8 never has.
_TABLE = bytearray(range(256))
_TABLE[0x41:0x5B] = range(0x61, 0x7B)
_TABLE[0x09] = 0x20
for _mark in b".,;:!?\n\x0b\x0c\r":
    _TABLE[_mark] = 0xFF
TABLE = bytes(_TABLE)
#: A token where a phrase must end, and one between two texts.
PHRASE_END, TEXT_END = b"\xff", b"\xfe"


def tokens_of(texts: pa.Array) -> list[bytes]:
    """The words of all texts in a row, with tokens of their own where phrases and texts end."""
    data, ends = flat_bytes(texts)
    data = data.tobytes().translate(TABLE)
    whole = b" \xfe ".join(data[start:end] for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True))
    return whole.replace(PHRASE_END, b" \xff ").split()


def some_texts(batches: Iterator[pa.RecordBatch], column: str = "text", rows: int = 500) -> Iterator[tuple[str, pa.Array]]:
    """Texts of one language after another, up to ``rows`` at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            some = batch.slice(start, rows)
            for lang in some["lang"].unique().to_pylist():
                yield lang, some[column].filter(pc.equal(some["lang"], lang))


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """(lang, word, hash, n) of every word."""

    def rows(lang: str, counts: Counter) -> pa.RecordBatch:
        del counts[PHRASE_END], counts[TEXT_END]
        hashes = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in counts), np.uint64, len(counts)).view(np.int64)
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), words, pa.array(hashes), pa.array(counts.values(), pa.int64())], ["lang", "word", "hash", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for lang, texts in some_texts(batches):
            counts[lang].update(tokens_of(texts))
            if sum(map(len, counts.values())) > KNOWN_WORDS:
                yield from (rows(*of_lang) for of_lang in counts.items())
                counts.clear()
        yield from (rows(*of_lang) for of_lang in counts.items())

    counted = docs.mapInArrow(add, "lang string, word string, hash long, n long")
    return stored(counted.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")), "words")


def distinct_hashes(docs: DataFrame) -> tuple[DataFrame, int]:
    """The counted words, with the first seed that gives no two words the same hash."""
    for seed in count():
        words = count_words(docs, seed)
        if words.groupBy("hash").agg((F.min("word") != F.max("word")).alias("clash")).withColumn("clash", F.expr("clash or hash in (0, 1)")).where("clash").isEmpty():
            return words, seed


def bitmap_of(frame: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits in column ``spot`` set."""
    blocks = frame.groupBy(F.bitmap_bucket_number("spot").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")).collect()
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for row in blocks:
        bitmap[(row["block"] - 1) * 4096 : row["block"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def spots_of(hashes: np.ndarray) -> np.ndarray:
    """The bit of each hash, from 1 on, as blocks of bits are numbered from 1."""
    return (hashes.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64) + 1


def is_set(bitmap: np.ndarray, spots: np.ndarray) -> np.ndarray:
    return bitmap[(spots - 1) >> 3] >> ((spots - 1) & 7).astype(np.uint8) & 1 == 1


def mixed(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases, each longer by one word."""
    mixed = (hashes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ words.view(np.uint64)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64)


class Phrases:
    """Counts of the phrases of some length in one shard and language."""

    def __init__(self, length: int) -> None:
        # Columns are a hash, each word and a count. They are joined and sorted one at a time, so hardly more than one is there twice.
        self.columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(length + 2)]
        self.rows, self.compact, self.row_bytes = 0, 1 << 18, 8 * (length + 2)

    def add(self, hashes: np.ndarray, words: list[np.ndarray]) -> None:
        """Count phrases given by their first, second and further words, and by a hash that equal phrases share."""
        for column, values in zip(self.columns, [hashes, *words, np.ones(len(hashes), np.int64)], strict=True):
            column.append(values)
        self.rows += len(hashes)
        if self.rows > self.compact:
            self.counted()
            self.compact = max(1 << 18, 2 * self.rows)

    def counted(self) -> list[np.ndarray]:
        """The columns with each phrase once."""
        order = np.argsort(np.concatenate(self.columns[0]))
        new = np.zeros(len(order), bool)
        new[:1] = True
        for column in self.columns:
            column[:] = [np.concatenate(column)]
            column[:] = [column[0][order]]
            if column is not self.columns[-1]:
                new[1:] |= column[0][1:] != column[0][:-1]
        first = np.flatnonzero(new)
        for column in self.columns[:-1]:
            column[:] = [column[0][first]]
        if len(first):
            self.columns[-1][:] = [np.add.reduceat(self.columns[-1][0], first)]
        self.rows = len(first)
        return [column[0] for column in self.columns]


class FrequentWords(dict):
    """The hash of each frequent word, 0 for others and where a phrase ends, and 1 where a text does."""

    def __init__(self, frequent: np.ndarray, seed: int) -> None:
        super().__init__({PHRASE_END: 0, TEXT_END: 1})
        self.frequent, self.seed = frequent, seed

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh64_intdigest(word, self.seed)
        spot = found >> (64 - BITMAP_BITS)
        if not self.frequent[spot >> 3] >> (spot & 7) & 1:
            return 0  # Most words are rare, and hardly any of those comes again.
        self[word] = found
        return found


def encoded(docs: DataFrame, seed: int, frequent: np.ndarray) -> DataFrame:
    """(lang, words): each text as the hashes of frequent words beside each other, with one 0 for whatever lies between them and at the end."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = FrequentWords(shared.value, seed)
        for lang, texts in some_texts(batches):
            if len(known) > KNOWN_WORDS:
                known = FrequentWords(shared.value, seed)
            tokens = [*tokens_of(texts), TEXT_END]
            words = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens)).view(np.int64)
            ends = np.flatnonzero(words == 1)
            words[ends] = 0
            good = np.concatenate([[False], words != 0, [False]])
            keep = good[1:-1] & (good[:-2] | good[2:])
            keep[1:] |= keep[:-1]  # The 0 after each run of frequent words stays.
            keep[ends] = True
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(keep)[ends]]), pa.int32()), pa.array(words[keep]))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(lists), pa.string()), lists], ["lang", "words"])

    return stored(docs.mapInArrow(encode, "lang string, words array<long>"), "encoded")


def phrases_in(words: np.ndarray, often: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length from 2 words on, where in encoded texts phrases begin that can be frequent, and their hashes.

    Both parts of a phrase that lack one word at its end or its start must be in the bitmap ``often``.
    """
    good = words != 0
    at = np.flatnonzero(good[:-1] & good[1:])
    hashes = mixed(words[at], words[at + 1])
    yield 2, at, hashes
    for length in range(3, longest + 1):
        chosen = is_set(often, spots_of(hashes))
        at, hashes = at[chosen], hashes[chosen]
        beside = at[1:] == at[:-1] + 1
        at, hashes = at[:-1][beside], hashes[:-1][beside]
        hashes = mixed(hashes, words[at + length - 1])
        yield length, at, hashes


def frequent_phrases(texts: DataFrame, length: int, often: np.ndarray, support: int) -> np.ndarray:
    """A bitmap of the phrases of ``length`` words that can occur ``support`` times, given that of shorter ones.

    Phrases are counted by 32 bits of their hashes. Some share a counter, so it may let others through, but misses none.
    A task hands over its counters in blocks, a few bytes for each, and each block is summed on its own.
    """
    shared = texts.sparkSession.sparkContext.broadcast(often)

    def rows(found: list[np.ndarray]) -> pa.RecordBatch:
        counters, n = np.unique(np.concatenate(found), return_counts=True)
        starts = np.searchsorted(counters, np.arange(1 << BLOCK_BITS, dtype=np.uint32) << np.uint32(32 - BLOCK_BITS))
        ends = np.append(starts, len(counters))
        blocks = np.flatnonzero(np.diff(ends))
        offsets = pa.py_buffer((4 * np.append(starts[blocks], len(counters))).astype(np.int32))
        packed = (pa.Array.from_buffers(pa.binary(), len(blocks), [None, offsets, pa.py_buffer(values.astype(np.uint32))]) for values in (counters, n))
        return pa.RecordBatch.from_arrays([pa.array(blocks), *packed], ["block", "counters", "n"])

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for _, some in some_texts(batches, "words"):
            *_, (_, _, hashes) = phrases_in(some.flatten().to_numpy(), shared.value, length)
            found.append((hashes.view(np.uint64) >> np.uint64(32)).astype(np.uint32))
            if 8 * sum(map(len, found)) > SHARD_BYTES:
                yield rows(found)
                found.clear()
        if found:
            yield rows(found)

    def add(block: pa.Table) -> pa.Table:
        counters, n = (np.frombuffer(b"".join(block[name].to_pylist()), np.uint32) for name in ("counters", "n"))
        order = np.argsort(counters)
        counters = counters[order]
        first = np.flatnonzero(np.append(True, counters[1:] != counters[:-1]))
        enough = counters[first][np.add.reduceat(n[order], first, dtype=np.int64) >= support]
        bits = np.zeros(1 << (BITMAP_BITS - BLOCK_BITS), bool)
        bits[(enough >> np.uint32(32 - BITMAP_BITS)) & np.uint32(len(bits) - 1)] = True
        return pa.table({"block": block["block"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    counted = texts.mapInArrow(count_hashes, "block long, counters binary, n binary")
    bitmap = np.zeros((1 << BLOCK_BITS, 1 << (BITMAP_BITS - BLOCK_BITS - 3)), np.uint8)
    for row in counted.groupBy("block").applyInArrow(add, "block long, bits binary").collect():
        bitmap[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def count_phrases(texts: DataFrame, often: np.ndarray, longest: int) -> DataFrame:
    """(lang, words, n) of the phrases in the bitmap ``often``, which may let others through."""
    shared = texts.sparkSession.sparkContext.broadcast(often)

    def rows(lang: str, phrases: Phrases, length: int) -> Iterator[pa.RecordBatch]:
        columns = phrases.counted()
        for start in range(0, phrases.rows, BATCH_ROWS):
            _, *words, n = (column[start : start + BATCH_ROWS] for column in columns)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, length * len(n) + 1, length), pa.int32()), pa.array(np.stack(words, 1).ravel()))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), lists, pa.array(n)], ["lang", "words", "n"])

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int], Phrases] = {}
        for lang, some in some_texts(batches, "words"):
            words = some.flatten().to_numpy()
            for length, at, hashes in phrases_in(words, shared.value, longest):
                chosen = is_set(shared.value, spots_of(hashes))
                phrases = found.setdefault((lang, length), Phrases(length))
                phrases.add(hashes[chosen], [words[at[chosen] + place] for place in range(length)])
            if sum(phrases.rows * phrases.row_bytes for phrases in found.values()) > SHARD_BYTES:
                for phrases in found.values():
                    phrases.counted()
                if sum(phrases.rows * phrases.row_bytes for phrases in found.values()) > SHARD_BYTES // 2:
                    for (lang, length), phrases in found.items():
                        yield from rows(lang, phrases, length)
                    found.clear()
        for (lang, length), phrases in found.items():
            yield from rows(lang, phrases, length)

    # Each task hands over a phrase once, however often it saw it. So few tasks with much text each hand over least.
    few = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    counted = few.mapInArrow(mine, "lang string, words array<long>, n long")
    return counted.groupBy("lang", "words").agg(F.sum("n").alias("n"))


def find_collocations(docs: DataFrame, support: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose parts occur together most above chance.

    Texts are split at the marks ``.,;:!?`` and at line ends, and there into words at spaces and tabs; A to Z count as
    small letters. A phrase has 2 to ``longest`` words and ``support`` occurrences, overlapping ones included. Cut in two
    after ``k`` words, it scores floor(1000 * a * n / (l * r)), from its own count ``a``, those of its parts ``l`` and ``r``, and
    all words ``n`` of its language; the lowest-scoring cut counts, the first of equal ones. Phrases that only
    occur within a longer one are left out.

    Returns lang, rank, phrase, a, l, r, n, score. Ties in score go by ``a`` descending, then by phrase. A null lang is
    ``und``, null texts are empty, repeated rows count each, and further columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    words, seed = distinct_hashes(docs)
    often = words.where(F.col("n") >= support)
    spot = F.shiftrightunsigned("hash", 64 - BITMAP_BITS) + 1
    texts = encoded(docs, seed, bitmap_of(often.select(spot.alias("spot"))))
    frequent = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for length in range(2, longest + 1):
        frequent |= frequent_phrases(texts, length, frequent, support)
    found = stored(count_phrases(texts, frequent, longest).where(F.col("n") >= support).withColumnRenamed("n", "a"), "phrases")

    # A part of a frequent phrase is frequent, so all counts that the scores need are there.
    parts = found.unionByName(often.select("lang", F.array("hash").alias("words"), F.col("n").alias("a")))
    cuts = found.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select("*", F.expr("slice(words, 1, k)").alias("head"), F.expr("slice(words, k + 1, size(words))").alias("tail"))
    heads, tails = (parts.select("lang", F.col("words").alias(side), F.col("a").alias(name)) for side, name in (("head", "l"), ("tail", "r")))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    exact = "(cast(1000 * a as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))"
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(F.broadcast(sizes), "lang").withColumn("score", F.expr(exact))
    scored = scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = "flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))"
    within = found.where("size(words) > 2").select("lang", F.explode(F.expr(inner)).alias("words"), "a")
    within = within.groupBy("lang", "words").agg(F.max("a").alias("longer"))
    left = scored.join(within, ["lang", "words"], "left").where("longer is null or longer < a")

    spelled = left.select("lang", "words", F.posexplode("words").alias("place", "hash")).join(often.select("lang", "hash", "word"), ["lang", "hash"])
    spelled = spelled.groupBy("lang", "words").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    named = left.join(spelled, ["lang", "words"]).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
