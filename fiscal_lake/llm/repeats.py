"""Find sequences of a fixed length that occur more than once in a corpus.

All windows of a corpus are too many to shuffle. So each one is handed to its anchor: of the short
grams inside it, the one with the least hash. Equal windows have equal anchors at equal places, and
neighbouring windows mostly share theirs, so a few rows stand for a hundred windows:

1. every document gives one row for each anchor, with the span that its windows cover;
2. rows with equal spans settle themselves; only anchors whose spans differ in part need their symbols;
3. those spans are fetched and compared in full by the operator's own method.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscal_lake.llm.shared import stored, text_hash, utf8_texts

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIXER = np.uint64(0xBF58476D1CE4E5B9)
#: Bits of a hash that give way to a place within a block.
PLACE = np.uint64(127)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that close ones have hashes far apart."""
    values = (values ^ (values >> np.uint64(30))) * MIXER
    return values ^ (values >> np.uint64(29))


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count, base, np.uint64)])


def gram_hashes(symbols: np.ndarray, gram: int) -> np.ndarray:
    """Hashes of all runs of ``gram`` symbols, a power of two, built by doubling."""
    hashes, length = symbols, 1
    while length < gram:
        hashes = hashes[:-length] * (BASE ^ np.uint64(length << 1)) + hashes[length:]
        length *= 2
    return mixed(hashes)


def rightmost_least(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` hashes, at most 128, the place of the least; of equal ones the rightmost."""
    count = len(hashes) - window + 1
    padded = np.full(-(-len(hashes) // window) * window + window, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(hashes)] = hashes
    blocks = (padded & ~PLACE).reshape(-1, window) | (PLACE - np.arange(window, dtype=np.uint64))
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    # A run from place s on is the end of its block and the start of the next one, up to s + window - 1.
    starts = np.arange(count)
    own, following = after[:count], before[window - 1 : window - 1 + count]
    use = (following & ~PLACE) <= (own & ~PLACE)
    inside = (PLACE - (np.where(use, following, own) & PLACE)).astype(np.int64)
    return np.where(use, (starts + window - 1) // window, starts // window) * window + inside


def anchored_spans(symbols: np.ndarray, ends: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Anchors of texts laid end to end, text i from ``ends[i]`` to ``ends[i + 1]``.

    Gives, for each anchor, the text's number, the hash of the anchor and of its whole span, ``start``:
    the first of its windows, counted from the text's start, ``back``: how far the anchor lies behind
    it, and ``more``: how many windows follow the first.
    """
    lengths = np.diff(ends)
    held = np.maximum(lengths - window + 1, 0)
    texts = np.repeat(np.arange(len(lengths)), held)
    if not len(texts):
        return {name: np.zeros(0, np.int64) for name in ("text", "anchor", "digest", "start", "back", "more")}
    starts = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held) + ends[texts]
    hashes = gram_hashes(symbols, gram)
    places = rightmost_least(hashes, window - gram + 1)[starts]
    first = np.flatnonzero(np.r_[True, (places[1:] != places[:-1]) | (texts[1:] != texts[:-1])])
    more = np.diff(np.r_[first, len(starts)]) - 1
    first_start, anchor = starts[first], places[first]
    sums = np.r_[np.uint64(0), np.cumsum(symbols * _powers(int(BASE), len(symbols))[:-1])]
    digest = (sums[first_start + more + window] - sums[first_start]) * _powers(int(INVERSE), len(symbols))[first_start]
    back = anchor - first_start
    return {
        "text": texts[first],
        "anchor": hashes[anchor].view(np.int64),
        "digest": mixed(digest ^ (back * 256 + more).astype(np.uint64)).view(np.int64),
        "start": first_start - ends[texts[first]],
        "back": back,
        "more": more,
    }


#: Symbols whose anchors are found at once.
CHUNK = 1 << 18
#: Spans compared at once; all spans of one anchor stay together.
COMPARED = 40_000
#: What a row of :func:`_classified` is for.
SETTLED, COMPARE = 0, 1
#: Marks a row whose span repeats within its batch of documents.
REPEATED = 1 << 62

Spans = dict[str, np.ndarray]


def with_places(docs: DataFrame) -> DataFrame:
    """(doc_id, place, text): place is a distinct number for each document, in order of doc_id.

    It is the doc_id itself unless some are null or repeated. Then documents are numbered by doc_id
    and text; whole repeats of both count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shared = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if shared.isEmpty():
        return docs.select("doc_id", F.col("doc_id").alias("place"), "text")
    keyed = docs.withColumn("text_hash", text_hash())
    ranged = keyed.select("doc_id", "text_hash").distinct().repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
    places = stored(ranged.withColumn("place", F.monotonically_increasing_id()), "places").withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    joined = keyed.join(places, keyed.doc_id.eqNullSafe(places.id) & (keyed.text_hash == places.hash))
    return stored(joined.groupBy("doc_id", "place").agg(F.first("text").alias("text")), "placed")


def repeated_ranges(docs: DataFrame, window: int, gram: int, symbols: Callable[[bytes], np.ndarray], cut: Callable[[bytes, np.ndarray, np.ndarray], list[bytes]], compare: Callable[[Spans, int, int], Spans], keep_first: bool) -> DataFrame:
    """Ranges of symbols (place, start, stop) that windows occurring more than once cover.

    ``docs`` has (place, text). ``symbols`` gives a text as 64-bit values, ``cut`` the symbols of some
    ranges of a text. ``compare`` gets the spans of whole anchors, with those symbols, and gives the
    ranges that repeat. With ``keep_first`` a window's first occurrence doesn't count as repeated.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch["place"].to_numpy()
            waiting, size, first, rows = [], 0, 0, []
            for i, text in enumerate(utf8_texts(batch["text"])):
                waiting.append(symbols(text))
                size += len(waiting[-1])
                if size >= CHUNK or i == len(places) - 1:
                    found = anchored_spans(np.concatenate(waiting), np.r_[0, np.cumsum([len(x) for x in waiting])], window, gram)
                    at = found["start"] << 14 | found["back"] << 7 | found["more"]
                    rows.append(np.stack([found["anchor"], found["digest"], places[first + found["text"]], at]))
                    waiting, size, first = [], 0, i + 1
            if rows:
                yield _combined(np.concatenate(rows, axis=1))

    def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, text, wanted in zip(batch["place"], utf8_texts(batch["text"]), batch["wanted"], strict=True):
                at, anchor = (wanted.values.field(name).to_numpy() for name in ("at", "anchor"))
                spans = cut(text, at >> 14, (at >> 14) + (at & 127) + window)
                yield pa.record_batch({"anchor": anchor, "place": np.full(len(at), place.as_py()), "at": at, "span": pa.array(spans, pa.binary())})

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_anchors(batches):
            at = rows["at"].to_numpy()
            spans = {"anchor": rows["anchor"].to_numpy(), "start": at >> 14, "back": at >> 7 & 127, "more": at & 127}
            found = compare(spans | {"span": rows["span"].to_pylist()}, window, gram)
            yield pa.record_batch({"place": rows["place"].to_numpy()[found["row"]], "start": found["start"], "stop": found["stop"]})

    spans = docs.select("place", "text").mapInArrow(anchors, "anchor long, digest long, place long, at long")
    ordered = spans.repartition("anchor").sortWithinPartitions("anchor", "digest", "place", "at")
    known = stored(ordered.mapInArrow(lambda batches: _classified(batches, keep_first), "anchor long, place long, at long, use int"), "anchors")
    start = F.shiftright("at", 14)
    settled = known.where(F.col("use") == SETTLED).select("place", start.alias("start"), (start + F.col("at").bitwiseAND(F.lit(127)) + window).alias("stop"))
    wanted = known.where(F.col("use") == COMPARE).groupBy("place").agg(F.collect_list(F.struct("anchor", "at")).alias("wanted"))
    fetched = docs.select("place", "text").join(wanted, "place").mapInArrow(cut_spans, "anchor long, place long, at long, span binary")
    partly = fetched.repartition("anchor").sortWithinPartitions("anchor", "place", "at").mapInArrow(compared, "place long, start long, stop long")
    return settled.union(partly)


def _combined(rows: np.ndarray) -> pa.RecordBatch:
    """Settle what one batch of documents can, so that few rows of a frequent span meet in one task.

    Of rows with equal anchors and digests only the first has to meet others; ``REPEATED`` marks it. The
    others repeat for certain. They get a negative ``at`` and an anchor of their own that deals them out evenly.
    """
    rows = rows[:, np.lexsort(rows[::-1])]
    same = (rows[:2, 1:] == rows[:2, :-1]).all(axis=0)
    later, goes_on = np.r_[False, same][: rows.shape[1]], np.r_[same, False][: rows.shape[1]]
    rows[3] |= np.where(goes_on & ~later, REPEATED, 0)
    rows[0, later] = mixed(rows[2, later].view(np.uint64) ^ rows[3, later].view(np.uint64)).view(np.int64)
    rows[3, later] = ~rows[3, later]
    return pa.record_batch(dict(zip(("anchor", "digest", "place", "at"), rows, strict=True)))


def _classified(batches: Iterator[pa.RecordBatch], keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Tell which of the rows, sorted by anchor and digest, repeat as a whole and which need comparing.

    Rows of one anchor and digest have equal spans. The first of them stands for all where an anchor
    has several digests. It waits until the next digest comes, so that no group is ever held.
    """
    names = ["anchor", "digest", "place", "at"]
    waiting, joined, repeated = np.zeros((4, 0), np.int64), np.zeros(0, bool), np.zeros(0, bool)

    def told(rows: np.ndarray, joined: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
        whole = rows[:, repeated] if not keep_first else rows[:, :0]
        part = rows[:, joined]
        rows = np.concatenate([whole, part], axis=1)
        return result(rows, np.repeat([SETTLED, COMPARE], [whole.shape[1], part.shape[1]]))

    def result(rows: np.ndarray, use: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"anchor": rows[0], "place": rows[2], "at": rows[3], "use": use.astype(np.int32)})

    for batch in batches:
        if not len(batch):
            continue
        rows = np.stack([batch[name].to_numpy() for name in names])
        done = rows[3] < 0
        yield result(np.stack([*rows[:3, done], ~rows[3, done]]), np.full(done.sum(), SETTLED))
        rows = rows[:, ~done]
        if not rows.shape[1]:
            continue
        known_repeats = rows[3] & REPEATED > 0
        rows[3] &= REPEATED - 1
        # The class that waits goes on if the first rows are like it.
        before = np.concatenate([waiting, rows], axis=1)
        same = (before[:2, 1:] == before[:2, :-1]).all(axis=0)
        same = same if waiting.shape[1] else np.r_[False, same]
        yield result(rows[:, same], np.full(same.sum(), SETTLED))
        firsts = np.flatnonzero(~same)
        goes_on = np.r_[same, False][firsts + 1] | known_repeats[firsts]
        if waiting.shape[1]:
            repeated = repeated | same[:1]
        waiting = np.concatenate([waiting, rows[:, firsts]], axis=1)
        repeated = np.r_[repeated, goes_on]
        joined = np.r_[joined, np.zeros(len(firsts), bool)]
        alike = waiting[0, 1:] == waiting[0, :-1]
        joined |= np.r_[False, alike] | np.r_[alike, False]
        yield told(waiting[:, :-1], joined[:-1], repeated[:-1])
        waiting, joined, repeated = waiting[:, -1:], joined[-1:], repeated[-1:]
    yield told(waiting, joined, repeated)


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor, about ``COMPARED`` at once, never parting an anchor."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= COMPARED:
            rows = pa.Table.from_batches(waiting)
            anchors = rows["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield rows.slice(0, cut)
            waiting = rows.slice(cut).to_batches()
    if sum(map(len, waiting)):
        yield pa.Table.from_batches(waiting)


def merged(ranges: list[dict[str, int]] | None) -> list[tuple[int, int]]:
    """Ranges in order, with those that overlap or touch made one."""
    found: list[tuple[int, int]] = []
    for start, stop in sorted((x["start"], x["stop"]) for x in ranges or ()):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(stop, found[-1][1]))
        else:
            found.append((start, stop))
    return found


def with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add to (doc_id, place, text) each document's ranges, null if it has none."""
    gathered = ranges.groupBy("place").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    return docs.join(gathered, "place", "left").select("doc_id", "text", "ranges")
