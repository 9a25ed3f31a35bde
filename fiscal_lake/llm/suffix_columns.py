"""Removal of repeated byte strings by a suffix order built column by column."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fiscal_lake.llm.repeats import BASE, Spans, merged, mixed, repeated_ranges, with_places, with_ranges
from fiscal_lake.llm.shared import utf8_texts

#: No byte of UTF-8 text has this value.
NOTHING = 0xFF
BYTE_SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64) * BASE)


def windows_seen_before(spans: Spans, window: int, gram: int) -> Spans:
    """Which windows of some spans equal one of an earlier span with the same anchor.

    The spans are laid in columns with their anchors in line. One symbol of every span is inserted
    each round, from the last column to the first, which keeps the suffixes in order and updates how
    much neighbours have in common. Each column lies in a file of its own length that is read in
    turn. Where neighbours share a whole window, all but the earliest of them repeat.
    """
    count, reach = len(spans["anchor"]), window - gram
    first = reach - spans["back"]  # the column where a span starts
    lengths = spans["more"] + window
    seen = np.zeros((count, reach + 2), bool)
    with tempfile.TemporaryFile() as file:
        columns = np.memmap(file, np.uint8, "w+", shape=(reach + window, count))
        columns[:] = NOTHING
        rows = np.repeat(np.arange(count), lengths)
        inside = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        columns[first[rows] + inside, rows] = np.frombuffer(b"".join(spans["span"]), np.uint8)
        group = np.cumsum(np.r_[0, spans["anchor"][1:] != spans["anchor"][:-1]]) << 8
        order, common = np.arange(count), np.zeros(count + 1, np.int64)
        for column in range(reach + window - 1, -1, -1):
            inserted = columns[column][order]
            key = group[order] | inserted
            moved = np.argsort(key, kind="stable")
            common = _common_prefixes(common, key, moved, inserted, window)
            order = order[moved]
            if column <= reach:
                starts = np.flatnonzero(common[:-1] < window)
                earliest = np.repeat(np.minimum.reduceat(order, starts), np.diff(np.r_[starts, count]))
                seen[order[order != earliest], column] = True
        del columns
    edges = np.diff(np.c_[np.zeros(count, bool), seen].astype(np.int8), axis=1)
    row, begin = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1]
    start = spans["start"][row] + begin - first[row]
    return {"row": row, "start": start, "stop": start + end - begin - 1 + window}


def _common_prefixes(common: np.ndarray, key: np.ndarray, moved: np.ndarray, inserted: np.ndarray, most: int) -> np.ndarray:
    """What neighbours share after a round: one more than the least between their old places, if they got the same symbol."""
    left, right = moved[:-1], moved[1:]
    same = (key[left] == key[right]) & (inserted[left] != NOTHING)
    shared = np.where(same, common[right], 0)
    apart = np.flatnonzero(same & (right > left + 1))
    if len(apart):
        places = np.stack([left[apart] + 1, right[apart] + 1], axis=1).ravel()
        shared[apart] = np.minimum.reduceat(common, places)[::2]
    return np.r_[0, np.where(same, np.minimum(shared + 1, most), 0), 0]


def remove_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove each byte that a string of ``window`` bytes covers which also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same one. Strings never
    cross documents, may overlap, and are judged on the texts as they came. Returns, for each document,
    doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept (the remaining bytes, which can
    part a character). Null texts are empty; null doc_ids come first; whole repeats of doc_id and text
    count as one document, and other documents that share a doc_id are taken in the order of their hashes.
    """

    def cut(text: bytes, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        return [text[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, ranges in zip(batch["doc_id"].to_pylist(), utf8_texts(batch["text"]), batch["ranges"].to_pylist(), strict=True):
                spans = merged(ranges)
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((doc_id, len(text), len(text) - len(kept), len(spans), kept))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.record_batch([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=names)

    placed = with_places(docs)
    ranges = repeated_ranges(placed, window, _gram(window), lambda text: BYTE_SYMBOLS[np.frombuffer(text, np.uint8)], cut, windows_seen_before, keep_first=True)
    return with_ranges(placed, ranges).mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _gram(window: int) -> int:
    """The largest power of two up to a third of a window."""
    if not 6 <= window <= 128:
        raise ValueError("a window must have 6 to 128 symbols")
    return 1 << ((window // 3).bit_length() - 1)
