"""Near copies and repeated passages against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from fiscal_lake.llm.components import connected_components
from fiscal_lake.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups
from fiscal_lake.llm.suffix_automaton import remove_repeated_words
from fiscal_lake.llm.suffix_columns import remove_repeated_bytes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts() -> list[str | None]:
    """Texts with copies, edited copies, shared passages, a run of one word, and none at all."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéü", k=draw.randint(1, 6))) for _ in range(400)]
    prose = [" ".join(draw.choices(words, k=draw.randint(1, 260))) for _ in range(30)]
    passage = " ".join(draw.choices(words, k=60))
    edited = []
    for text in prose[:10]:
        parts = text.split()
        parts[len(parts) // 2] = "Changed"
        edited.append(" ".join(parts))
    shared = [f"{text[:90]} {passage} {text[90:]}" for text in prose[10:18]]
    return [*prose, *edited, *shared, prose[3], prose[3], "again " * 300, None, "", " \t\n", "one", None]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    return spark.createDataFrame([(i * 3, text, "en", "made up", 1) for i, text in enumerate(texts)], SCHEMA)


def test_components_take_the_smallest_node(spark):
    links = [(5, 4), (4, 3), (3, 2), (9, 8), (8, 9), (7, 7), (2, 1), (20, 9)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {(r.node, r.root) for r in found.collect()} >= {(5, 1), (4, 1), (3, 1), (2, 1), (9, 8), (20, 8)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_counts_every_shingle():
    words = "A b c d A b c d e".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(b"A b\tc d  A b c d e", 4) == expected
    assert fingerprint(b" \n", 4) == 0


@pytest.mark.parametrize("distance", [2, 4, 12])
def test_near_duplicates_match_all_pairs(docs, distance):
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    prints = {doc_id: fingerprint(text, 4) for doc_id, text in texts.items()}
    least = {doc_id: doc_id for doc_id in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and least[b] < least[a]:
                    least[a], changed = least[b], True
    found = near_duplicate_groups(docs, 4, distance).collect()
    assert {r.doc_id: r.component_id for r in found} == least


def test_one_document_of_each_group_stays(spark, docs):
    repeated = docs.union(docs.limit(5)).union(spark.createDataFrame([(None, "all alone here now", None, None, None)] * 2, SCHEMA))
    kept = drop_near_duplicates(repeated)
    groups = near_duplicate_groups(repeated).select("component_id").distinct().count()
    assert kept.columns == docs.columns
    assert kept.count() == groups
    assert kept.where("doc_id is null").count() == 1


def expected_bytes(texts: dict[int, str]) -> dict[int, tuple[int, int, bytes]]:
    seen, found = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        marks = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                marks[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        found[doc_id] = (sum(marks), len(re.findall(b"\1+", bytes(marks))), bytes(b for b, m in zip(data, marks, strict=True) if not m))
    return found


def test_repeated_bytes_match_brute_force(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect()}
    assert found == expected_bytes(texts)
    assert sum(removed for removed, _, _ in found.values()) > 0


def expected_words(texts: dict[int, str], window: int) -> dict[int, tuple[int, str]]:
    words = {doc_id: text.encode().split() for doc_id, text in texts.items()}
    counts = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    found = {}
    for doc_id, own in words.items():
        marks = [False] * len(own)
        for i in range(len(own) - window + 1):
            if counts[tuple(own[i : i + window])] > 1:
                marks[i : i + window] = [True] * window
        found[doc_id] = (sum(marks), b" ".join(w for w, m in zip(own, marks, strict=True) if not m).decode())
    return found


def test_repeated_words_match_brute_force(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = {r.doc_id: (r.n_removed, r.kept) for r in remove_repeated_words(docs).collect()}
    assert found == expected_words(texts, 35)
    assert sum(removed for removed, _ in found.values()) > 0


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_repeated_and_missing_ids(spark, remove):
    long = " ".join(str(i) for i in range(200))
    rows = [(1, long), (1, long), (1, "other"), (None, long), (None, None)]
    found = remove(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as place")).collect()
    assert len(found) == 4  # whole repeats of id and text are one document
    assert remove(spark.createDataFrame([], "doc_id long, text string")).count() == 0
