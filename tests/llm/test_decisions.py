"""Operators that keep or drop rows: columns with clashing names, and contamination against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from fiscal_lake.llm.decontaminate import drop_contaminated, find_contamination
from fiscal_lake.llm.mixing import take_copies
from fiscal_lake.llm.simhash import drop_near_duplicates

CLASHING = ["text_hash", "row", "copies", "n", "words", "found", "root", "domain"]


@pytest.mark.parametrize("operator", ["contaminated", "near copies", "mixing"])
def test_columns_of_any_name_stay(spark, operator):
    texts = ["one two three four five six", "one two three four five six", "a quite different text with other words", None, ""]
    rows = [(i, text, *(f"{name} {i}" for name in CLASHING)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *CLASHING])
    if operator == "contaminated":
        kept, expected = drop_contaminated(docs, spark.createDataFrame([("x", "three four")], "item_id string, text string")), [2, 3, 4]
    elif operator == "near copies":
        kept, expected = drop_near_duplicates(docs), [0, 2, 3]
    else:
        kept, expected = take_copies(docs, spark.createDataFrame([], "doc_id long, domain string"), {"a": 1.0}), [0, 1, 2, 3, 4]
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[i] for i in expected]


def brute_force(text: str | None, items: dict[str, str], length: int):
    def words(value):
        return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or "")) if w]

    own, hit, found = words(text), set(), set()
    for name, item in items.items():
        parts = words(item)
        size = min(length, len(parts))
        windows = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()
        for start in range(len(own) - size + 1):
            if tuple(own[start : start + size]) in windows:
                hit |= set(range(start, start + size))
                found.add(name)
    spans = sorted((a, min(b for b in range(a + 1, len(own) + 1) if b not in hit)) for a in hit if a - 1 not in hit)
    return len(own), len(hit), sorted(found), spans, bool(hit) and 20 * len(hit) >= len(own)


def test_contamination_equals_brute_force(spark):
    draw = random.Random(11)
    texts = [" ".join(draw.choices(["a", "B", "cé", "d", "e-f"], k=draw.randint(0, 60))) for _ in range(60)] + [None, "", "?!"]
    items = {str(i): " ".join(draw.choices(["a", "b", "cé", "d"], k=k)) for i, k in enumerate([2, 3, 4, 5, 9, 14, 0])}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame(list(items.items()), "item_id string, text string"), length=4).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], list(map(tuple, r["spans"])), r["contaminated"]) for r in found} == {
        i: brute_force(text, items, 4) for i, text in enumerate(texts)
    }
