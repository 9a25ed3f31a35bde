"""Near-duplicate groups by SimHash fingerprints, with pigeonring filtering."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscal_lake.llm.components import connected_components
from fiscal_lake.llm.shared import join_rows, stored, text_hash, utf8_texts

SEED = 42
#: Longest run of one key that is compared place by place; longer ones are searched breadth first.
SHORT_RUN = 32


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text: a bit is set if more than half of the shingle hashes set it.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        starts = [0, *accumulate(len(word) + 1 for word in words)]
        hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, starts[shingle:])]
    bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, text_hash, simhash) of every row; simhash holds the unsigned bits in a signed long."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, shingle) for text in utf8_texts(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(found.view(np.int64))], ["doc_id", "text_hash", "simhash"]
            )

    keyed = docs.select(F.col("doc_id").cast("long"), text_hash().alias("text_hash"), F.col("text").cast("string"))
    return keyed.mapInArrow(prints, "doc_id long, text_hash long, simhash long")


def segments(max_distance: int) -> list[tuple[int, int]]:
    """(shift, width) of the segments of 64 bits: one more than the distance allowed."""
    if not 2 <= max_distance <= 15:
        raise ValueError("the bit distance must be from 2 to 15")
    ends = [64 * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def _segment(bits: Column, shift: int, width: int) -> Column:
    return F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))


def chain_keys(bits: Column, max_distance: int) -> Column:
    """Keys under which two fingerprints within the distance meet at least once.

    Lay the m = distance + 1 segments in a ring. Some chain of them then stays within its share of
    the distance at every length: none differing in the first segment, at most one bit in the first
    two. So the key is a segment with its right neighbour. To meet at one differing bit, those whose
    neighbour has an even number of set bits also take the keys with one of its bits flipped;
    their partners' number is odd.
    """
    ring, keys = segments(max_distance), []
    for i, (shift, width) in enumerate(ring):
        after, wide = ring[(i + 1) % len(ring)]
        own = _segment(bits, after, wide)
        key = F.shiftleft(F.lit(i).cast("long"), 56) + F.shiftleft(_segment(bits, shift, width), wide) + own
        flips = F.array(*(key.bitwiseXOR(F.lit(1 << bit).cast("long")) for bit in range(wide)))
        even = F.bit_count(own) % 2 == 0
        keys += [F.array(key), F.when(even, flips).otherwise(F.array().cast("array<long>"))]
    return F.concat(*keys)


def _near(one: np.ndarray, other: np.ndarray, first: np.ndarray, max_distance: int) -> np.ndarray:
    """Which pairs pass the ring test from the segment ``first`` on, and then the full distance."""
    ring = segments(max_distance)
    differ = one ^ other
    by_segment = np.stack([np.bitwise_count((differ >> np.uint64(s)) & np.uint64((1 << w) - 1)) for s, w in ring])
    so_far, passed = np.zeros(len(differ), np.int64), np.ones(len(differ), bool)
    for length in range(1, len(ring) + 1):
        so_far += by_segment[(first + length - 1) % len(ring), np.arange(len(differ))]
        passed &= so_far * len(ring) <= length * max_distance
    return passed & (np.bitwise_count(differ) <= max_distance)


def _links_of_runs(keys: np.ndarray, bits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints connected within each run of one key."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    lengths = np.diff(np.r_[starts, len(keys)])
    left, right = [], []
    room = np.repeat(np.where(lengths <= SHORT_RUN, starts + lengths, 0), lengths)  # where the own run ends
    for step in range(1, min(SHORT_RUN, lengths.max(initial=1))):
        at = np.flatnonzero(np.arange(len(keys)) + step < room)
        near = _near(bits[at], bits[at + step], keys[at] >> 56, max_distance)
        left.append(bits[at][near])
        right.append(bits[at + step][near])
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN], strict=True):
        rest, queue = bits[start : start + length], []
        while len(rest):
            if not queue:
                queue, rest = [rest[0]], rest[1:]
            here = queue.pop()
            near = _near(rest, here, np.full(len(rest), keys[start] >> 56), max_distance)
            left.append(np.full(near.sum(), here))
            right.append(rest[near])
            queue += list(rest[near])
            rest = rest[~near]
    return (np.concatenate(left), np.concatenate(right)) if left else (bits[:0], bits[:0])


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``simhash`` values within the distance.

    A large group of near copies gets links that span it, not one for every pair.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_keys, rest_bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.r_[rest_keys, batch["key"].to_numpy(zero_copy_only=False)]
            bits = np.r_[rest_bits, batch["simhash"].to_numpy(zero_copy_only=False).view(np.uint64)]
            cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last run may go on
            rest_keys, rest_bits = keys[cut:], bits[cut:]
            yield pairs(*_links_of_runs(keys[:cut], bits[:cut], max_distance))
        yield pairs(*_links_of_runs(rest_keys, rest_bits, max_distance))

    def pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    keyed = prints.select("simhash").distinct().select(F.explode(chain_keys(F.col("simhash"), max_distance)).alias("key"), "simhash")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``max_distance`` differing bits.

    Returns (doc_id, text_hash, simhash, component_id) for each row of ``docs``: component_id is the
    smallest doc_id that links lead to, its own included. Null and empty texts have fingerprint 0 and
    are linked like any other; a null doc_id is never the smallest unless the group has no other.
    Repeated rows stay, further columns are ignored, and an empty table gives no rows.
    """
    prints = stored(with_fingerprints(docs, shingle), "simhash")
    roots = connected_components(near_links(prints, max_distance))
    values = prints.groupBy("simhash").agg(F.min("doc_id").alias("least"))
    rooted = values.join(roots, values.simhash == roots.node, "left").select("simhash", "least", F.coalesce("root", "simhash").alias("root"))
    rooted = stored(rooted, "roots")
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(groups, "root").select("simhash", "component_id"), "simhash").select(
        "doc_id", "text_hash", "simhash", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep one row of each group: the one with the smallest doc_id, and of rows that share it the least one."""
    groups = near_duplicate_groups(docs, shingle, max_distance)
    rows = groups.groupBy("component_id", "doc_id", "text_hash").agg(F.count("*").alias("n"))
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = stored(rows.groupBy("component_id").agg(F.min_by(F.struct("doc_id", "text_hash", "n"), first).alias("kept")).select("kept.*"), "kept")
    single = join_rows(docs, kept.where("n = 1"), "left_semi")
    several = join_rows(docs, kept.where("n > 1"), "left_semi")
    least = several.groupBy(F.col("row.doc_id"), text_hash("row.text")).agg(F.min("row").alias("row")).select("row")
    return single.unionByName(least).select("row.*")
