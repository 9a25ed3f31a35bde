"""Removal of repeated word sequences by matching against suffix automata."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from fiscal_lake.llm.repeats import Spans, merged, repeated_ranges, with_places, with_ranges
from fiscal_lake.llm.shared import utf8_texts


class SuffixAutomaton:
    """All substrings of the sequences added so far, each with the place where it first ended."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.ended = [-1], [0], [None]

    def _state(self, after: dict, link: int, length: int, ended) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.ended.append(ended)
        return len(self.next) - 1

    def _split(self, state: int, symbol, target: int) -> int:
        """Part the strings of ``target`` that are no longer than those of ``state`` and one symbol."""
        own = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1, self.ended[target])
        self.link[target] = own
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = own
            state = self.link[state]
        return own

    def add(self, sequence: list, name: int) -> None:
        last = 0
        for place, symbol in enumerate(sequence):
            target = self.next[last].get(symbol)
            if target is not None:
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, symbol, target)
                continue
            own = self._state({}, 0, self.length[last] + 1, (name, place))
            state = last
            while state >= 0 and symbol not in self.next[state]:
                self.next[state][symbol] = own
                state = self.link[state]
            if state >= 0:
                target = self.next[state][symbol]
                self.link[own] = target if self.length[target] == self.length[state] + 1 else self._split(state, symbol, target)
            last = own

    def matches(self, sequence: list, least: int) -> Iterator[tuple[int, tuple[int, int]]]:
        """Places where the longest match that ends there has ``least`` symbols or more, and where those first ended."""
        state, length = 0, 0
        for place, symbol in enumerate(sequence):
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            if length >= least:
                while self.length[self.link[state]] >= least:
                    state = self.link[state]
                    length = self.length[state]
                yield place, self.ended[state]


def windows_seen_twice(spans: Spans, window: int, gram: int) -> Spans:
    """Which windows of some spans equal one of another span with the same anchor.

    The spans of an anchor are a shard. Each is streamed through the automaton of those before it
    and then added to it. A match marks its own window and the one that it first met.
    """
    marked: set[tuple[int, int]] = set()
    automaton, last = SuffixAutomaton(), None
    for row, (anchor, span) in enumerate(zip(spans["anchor"].tolist(), spans["span"], strict=True)):
        if anchor != last:
            automaton, last = SuffixAutomaton(), anchor
        words = span.split()
        for place, earlier in automaton.matches(words, window):
            marked.add((row, place))
            marked.add(earlier)
        automaton.add(words, row)
    row, end = np.array(sorted(marked), np.int64).reshape(-1, 2).T
    stop = spans["start"][row] + end + 1
    return {"row": row, "start": stop - window, "stop": stop}


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove each word that a run of ``window`` words covers which also starts anywhere else.

    Words are runs without ASCII white space, compared as they are; runs never cross documents, may
    overlap, and are judged on the texts as they came. Returns, for each document, doc_id, n_words,
    n_removed and kept (the remaining words, joined by a space). Null texts have no words; whole
    repeats of doc_id and text count as one document; further columns are ignored.
    """

    def symbols(text: bytes) -> np.ndarray:
        return np.array([xxhash.xxh3_64_intdigest(word) for word in text.split()], np.uint64)

    def cut(text: bytes, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        words = text.split()
        return [b" ".join(words[a:b]) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, ranges in zip(batch["doc_id"].to_pylist(), utf8_texts(batch["text"]), batch["ranges"].to_pylist(), strict=True):
                words = text.split()
                edges = [0, *(x for span in merged(ranges) for x in span), len(words)]
                kept = [word for a, b in zip(edges[::2], edges[1::2], strict=True) for word in words[a:b]]
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept)))
            kinds = [pa.int64()] * 3 + [pa.binary()]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            columns[3] = columns[3].cast(pa.string())
            yield pa.record_batch(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    placed = with_places(docs)
    ranges = repeated_ranges(placed, window, 8, symbols, cut, windows_seen_twice, keep_first=False)
    return with_ranges(placed, ranges).mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
