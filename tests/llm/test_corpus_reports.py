"""Toxicity scores, the filter audit and phrase mining on rows made up for the tests, the last two against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from fiscal_lake.llm import phrases, toxicity
from fiscal_lake.llm.filter_audit import audit_filters
from fiscal_lake.llm.phrases import find_collocations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, part string, hash string"


def documents(spark, rows):
    """Documents whose further columns clash with names that the operators use."""
    return spark.createDataFrame([(i, text, lang, source, 0, "x", "y", "z") for i, text, lang, source in rows], SCHEMA).repartition(3)


def audited(rows, labels):
    """What ``audit_filters`` returns, step by step."""
    fails, texts = [], [text or "" for _, text, *_ in rows]
    for i, _, _, source in rows:
        text = texts[len(fails)]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        why = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
               "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and any(j is not None and j < i and t == text for (j, *_), t in zip(rows, texts, strict=True))}
        fails.append((source or "", {name for name, yes in why.items() if yes}, *labels.get(i, (0, 0))))
    found, removed_by = {}, Counter()
    for order in permutations("ABCDE"):
        left = list(fails)
        for step, name in enumerate(order, 1):
            gone = [row for row in left if name in row[1]]
            left = [row for row in left if name not in row[1]]
            for part in {row[0] for row in fails}:
                out = [row for row in gone if row[0] == part]
                failing = [row for row in fails if row[0] == part and name in row[1]]
                removed_by[part, name] += len(out)
                found[part, "".join(order), step] = [sum(row[0] == part for row in left), len(out), len(failing) - len(out), sum(row[1] == {name} for row in failing), sum(row[2] for row in out), sum(row[3] for row in out)]
    return {key: (*values, removed_by[key[0], key[1][key[2] - 1]]) for key, values in found.items()}


def test_filter_audit_equals_brute_force(spark):
    dice = random.Random(5)
    long = " ".join(f"w{i}" for i in range(60))
    texts = [long, long, long + " | x", long.upper(), "short", "short", "", None, " \x0b\t ", "a " * 60, "a " * 60 + "#", "É" + long, long + " ", "X" * 3000]
    rows = [(i, dice.choice(texts), "en", dice.choice(["one", "two", "", None])) for i in range(90)] + [(None, "short", None, "one"), (None, long, None, None)]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 90, 2)}
    table = spark.createDataFrame([(i, *values) for i, values in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = audit_filters(documents(spark, rows), table).collect()
    expected = audited(rows, labels)
    assert len(found) == len(expected)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == expected


def collocated(rows, support, top):
    """What ``find_collocations`` returns, from counts of all phrases."""
    counts, sizes = {}, Counter()
    for _, text, lang, _ in rows:
        of_lang = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            of_lang.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        often, ranked, n = {p: a for p, a in f.items() if len(p) > 1 and a >= support}, [], sizes[lang]
        inner = {}
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inner[p[i : i + k]] = max(a, inner.get(p[i : i + k], 0))
        for p, a in often.items():
            if inner.get(p, 0) < a:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_equal_brute_force(spark, top):
    dice = random.Random(3)
    words = ["a", "B", "b", "c d", "É", "x" * 300, "San", "José", "a,", "b.", "c;", "\n", "\t", " ", "a a a a", "San José de"]
    rows = [(i, " ".join(dice.choices(words, k=dice.choice([0, 1, 5, 40]))), dice.choice(["en", "en", "es", None]), None) for i in range(300)]
    rows += [(900, None, "fr", None), (901, "a " * 5000, "en", None), (None, "San José", None, None), (None, "San José", None, None)]
    found = find_collocations(documents(spark, rows), support=12, top=top)
    assert sorted(map(tuple, found.collect())) == collocated(rows, 12, top)


def test_phrases_are_mined_from_neighbouring_frequent_words_only(spark):
    # Made-up words; only a and b are frequent.
    docs = spark.createDataFrame([("en", "r1 a b r2, r3 r4 a r5 a b"), ("en", "r6 r7 a r8"), ("en", None)], "lang string, text string").coalesce(1)
    often = phrases.count_words(docs, 0).where("n > 1")
    frequent = phrases.bitmap_of(often.select((F.shiftrightunsigned("hash", 64 - phrases.BITMAP_BITS) + 1).alias("spot")))
    a, b = (often.where(F.col("word") == word).first().hash for word in "ab")
    assert [row.words for row in phrases.encoded(docs, 0, frequent).collect()] == [[a, b, 0, a, b, 0], [0], [0]]


def test_phrases_are_the_same_however_little_a_task_keeps(spark, monkeypatch):
    monkeypatch.setattr(phrases, "KNOWN_WORDS", 20)
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2000)
    dice = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    rows = [(i, " ".join(dice.choices(words, range(30), k=60)), dice.choice(["en", "es"]), None) for i in range(1200)]
    found = find_collocations(documents(spark, rows).coalesce(2), support=40)
    assert sorted(map(tuple, found.collect())) == collocated(rows, 40, 2000)


def test_only_frequent_phrases_are_counted_word_by_word(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2000)
    count, counted = phrases.count_phrases, []
    monkeypatch.setattr(phrases, "count_phrases", lambda *args: counted.append(count(*args)) or counted[-1])
    dice = random.Random(7)
    words = [f"w{i}" for i in range(40)]  # Each is frequent, but hardly any pair is.
    rows = [(i, " ".join([*dice.choices(words, k=20), "w1 w2 w3"]), "en", None) for i in range(300)]
    found = find_collocations(documents(spark, rows), support=40)
    assert sorted(map(tuple, found.collect())) == collocated(rows, 40, 2000)
    assert min(row.n for frame in counted for row in frame.collect()) >= 40


def test_reports_of_empty_tables(spark):
    none = documents(spark, [(1, "a", "en", "s")]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(none, labels).isEmpty()
    assert find_collocations(none).isEmpty()
    model = toxicity.train(none, labels.select("doc_id", F.col("toxic").alias("label")))
    assert toxicity.score_toxicity(none, model).isEmpty()
    assert toxicity.score_toxicity(documents(spark, [(1, None, None, None)]), model).first().score == pytest.approx(0.5)


def test_toxic_texts_are_found_in_held_out_rows(spark):
    dice = random.Random(1)
    insults = {"en": ["snurgle", "blorf"], "de": ["grumpfen", "grumpfer", "grumpfes"]}  # Made up for the test.
    plain = {"en": [f"en{i}" for i in range(80)], "de": [f"de{i}" for i in range(80)]}
    rows, labels = [], {}
    for i in range(600):
        lang, toxic = dice.choice(["en", "de"]), int(dice.random() < 0.2)
        words = dice.choices(plain[lang], k=dice.randint(20, 90))
        for _ in range(3 * toxic):
            words.insert(dice.randrange(len(words)), dice.choice(insults[lang]).title() + dice.choice(["", "!", ","]))
        rows.append((i, " ".join(words), lang, None))
        labels[i] = toxic
    docs = documents(spark, [*rows, (None, None, None, None), (None, "", None, None), (601, "en1 " * 100_000, "en", None)])
    known = spark.createDataFrame([(i, label) for i, label in labels.items() if i % 2] + [(None, 1), (3, None)], "doc_id long, label int")
    scores = toxicity.score_toxicity(docs, toxicity.train(docs, known)).collect()
    assert len(scores) == 603
    assert all(0 <= row.score <= 1 for row in scores)
    assert all((row.score >= 0.7) == bool(labels[row.doc_id]) for row in scores if row.doc_id in labels)
    assert all(row.score < 0.5 for row in scores if row.doc_id not in labels)
