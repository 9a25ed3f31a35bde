"""Chat, benchmark, quality, language, mixing, fingerprint and token operators on rows made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fiscal_lake.llm import language, quality
from fiscal_lake.llm.chat import format_conversations, parse, render_turn
from fiscal_lake.llm.decontaminate import drop_contaminated, find_contamination
from fiscal_lake.llm.mixing import mix_documents, take_copies
from fiscal_lake.llm.token_file import SequenceFile, write_token_files
from fiscal_lake.llm.winnowing import hashes_of, likeness, places_of, with_fingerprints

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("text", ["", "\\", "\\\\", "###", "####", "\\### user: </turn> ok", "</turn>\n### user: x</turn>\n", "a: b\\", "\\\\</turn>"])
@pytest.mark.parametrize("role", ["user", "", "a: b", "###"])
def test_every_turn_reads_back(role, text):
    turn, start = render_turn(role, text)
    turns, places = parse(turn + render_turn("next", "one")[0])
    assert turns == [(role, text), ("next", "one")]
    assert places[0][0] == start


def test_conversations_keep_order_nulls_and_repeats(spark):
    rows = [(1, 1, "assistant", "</turn>"), (1, 0, "user", None), (1, 0, "user", None), (None, 0, None, "x")]
    found = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert parse(found[1].formatted)[0] == [("user", ""), ("user", ""), ("assistant", "</turn>")]
    assert [found[1].formatted[s.start : s.end] for s in found[1].loss_spans] == ["\\</turn>"]
    assert parse(found[None].formatted)[0] == [("", "x")]


def test_contamination_needs_whole_windows_and_short_items(spark):
    long = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(1, long), (2, "Tiny-Item"), (3, None), (4, "...")], "item_id long, text string")
    texts = ["x " + long.upper().replace(" ", ", "), " ".join(long.split()[:12]), "a tiny item É", None, "", "É é"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in find_contamination(docs, items).collect()}
    assert found == {0: (21, 20, ["1"], True), 1: (12, 0, [], False), 2: (4, 2, ["2"], True), 3: (0, 0, [], False), 4: (0, 0, [], False), 5: (2, 0, [], False)}
    assert {r.doc_id for r in drop_contaminated(docs, items).collect()} == {1, 3, 4, 5}
    assert find_contamination(docs, items.limit(0)).where("contaminated").count() == 0


def test_quality_is_learned_from_text():
    indicators = quality.Indicators()
    good, bad = "Some plain words, and a line number %d.", "LOUD!! WORDS!! AND$$$ %d|"
    model = quality.fit([(indicators((good if i % 3 else bad) % i), int(i % 3 > 0)) for i in range(90)])
    assert model.score(indicators(good % 500)) > 0.7 > model.score(indicators(bad % 500))
    assert 0 <= model.score(indicators("")) <= 1
    assert quality.fit([]).score(set()) == 0.5


def test_quality_tells_texts_that_differ_only_in_their_words(spark):
    good, bad = "the river runs past the old mill", "buy cheap pills from our great shop"
    rows = [(i, f"{good if i % 2 else bad} item{i}") for i in range(60)] + [(60, good), (61, bad), (62, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, label int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.train(docs, labels)).collect()}
    assert scores[60] > 0.7 > 0.3 > scores[61]
    assert len(scores) == 63


def test_language_and_mixing_on_odd_rows(spark):
    texts = {"en": "the house and the river were there with them", "de": "das haus und der fluss waren nicht sehr weit"}
    rows = [(i, f"{texts[lang]} {i}", lang, "host", 1) for i, lang in enumerate(["en", "de"] * 30)]
    odd = [(90, None, "en", None, None), (91, "123 !!", None, "host", 1), (None, texts["de"], None, None, None), (1, rows[1][1], "de", "host", 1)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(rows) + 2
    labelled = docs.where("doc_id < 60").select("doc_id", F.when(F.col("lang") == "en", "a").otherwise("b").alias("domain")).distinct()
    found = mix_documents(docs, labelled, {"a": 0.8, "b": 0.2})
    tokens = {r.side: r.tokens for r in found.groupBy((F.col("domains")["a"] > 0.5).alias("side")).agg(F.sum(F.col("rate") * F.col("n_tokens")).alias("tokens")).collect()}
    assert tokens[True] / sum(tokens.values()) == pytest.approx(0.8, abs=0.05)
    assert take_copies(docs, labelled.limit(0), {"a": 1.0}).count() == docs.count()


def test_language_of_texts_too_short_for_evidence(spark):
    texts = {"en": "the house and the river were there", "de": "das haus und der fluss waren nicht weit"}
    rows = [(i, f"{texts[lang]} {i}", lang, "host", 1) for i, lang in enumerate(["en", "de"] * 10)]
    docs = spark.createDataFrame([*rows, (90, "A.", "en", "host", 2), (91, "1.", "en", "host", 2)], SCHEMA)
    found = language.identify_language(language.documents_as_items(docs), language.train_text_model(docs)).where("item.doc_id >= 90")
    assert {r.doc_id: r.language for r in found.select("item.doc_id", "language").collect()} == {90: "en", 91: None}


def test_language_training_reads_with_all_scan_tasks(spark):
    docs = spark.range(0, 60, 1, 12).select(F.col("id").alias("doc_id"), F.lit("the house").alias("text"), F.lit("en").alias("lang"))
    context = spark.sparkContext
    context.setJobGroup("language training", "")
    language.train_text_model(docs)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("language training") for stage in tracker.getJobInfo(job).stageIds}
    tasks = [info.numCompletedTasks for stage in stages if (info := tracker.getStageInfo(stage))]
    # One scan counts the documents of each language, the other their trigrams.
    assert tasks.count(12) == 2


def test_mixing_tells_texts_that_repeat_a_word(spark):
    # Made-up texts without a word in common: only that one word is repeated tells the poor ones.
    plain = [(i, " ".join(f"w{i}x{k}" for k in range(30)), None, None, None) for i in range(60)]
    poor = [(i, " ".join([f"w{i}"] * 30), None, None, None) for i in range(60, 120)]
    docs = spark.createDataFrame(plain + poor, SCHEMA)
    labelled = docs.where("doc_id % 2 = 0").select("doc_id", F.when(F.col("doc_id") < 60, "sound").otherwise("poor").alias("domain"))
    found = mix_documents(docs, labelled, {"sound": 0.9, "poor": 0.1}).where("doc_id % 2 = 1")
    kept = {r.poor: r.tokens for r in found.groupBy((F.col("doc_id") >= 60).alias("poor")).agg(F.sum(F.col("rate") * F.col("n_tokens")).alias("tokens")).collect()}
    assert kept[True] / sum(kept.values()) == pytest.approx(0.1, abs=0.03)


def test_fingerprints_share_what_texts_share(spark):
    text = " ".join(f"w{i}" for i in range(60))
    frame = with_fingerprints(spark.createDataFrame([(text,), (text[:150] + " other end",), (None,), ("one",)], "text string"), "text", "prints")
    prints = [r[0] for r in frame.select(hashes_of(F.col("prints"))).collect()]
    assert set(prints[0]) & set(prints[1]) and prints[2] == [] and len(prints[3]) == 1
    same = frame.select(likeness(hashes_of(F.col("prints")), hashes_of(F.col("prints")))).collect()
    assert {r[0] for r in same} == {1.0}


@pytest.mark.parametrize("n_words", [3, 5, 8, 12, 20])
def test_short_texts_stay_like_their_edited_copies(spark, n_words):
    # Made-up words; the last third of each text is replaced.
    rows = []
    for k in range(20):
        text = " ".join(f"{'abcdefghijklmnopqrst'[(k + i) % 20] * 2}{k * i + 7}or" for i in range(n_words))
        n_edited = len(text) // 3
        rows.append((text, text[: len(text) - n_edited] + "UVWXYZ"[k % 6] * n_edited))
    prints = with_fingerprints(with_fingerprints(spark.createDataFrame(rows, "text string, edited string"), "text", "own"), "edited", "changed")
    near = [r[0] for r in prints.select(likeness(hashes_of(F.col("own")), hashes_of(F.col("changed")))).collect()]
    assert min(near) > 0 and sum(near) / len(near) > 0.4


def test_fingerprints_are_the_least_of_each_window(spark):
    # Made-up texts, from a single character to many windows.
    texts = ["".join(chr(97 + i * i * n % 23) for i in range(n)) for n in (1, 4, 5, 6, 11, 12, 13, 40, 300)]
    frame = with_fingerprints(spark.createDataFrame([(text,) for text in texts], "text string"), "text", "prints")
    grams = [(text[i : i + 5], i) for text in texts for i in range(max(len(text) - 4, 1))]
    hashes = {r.gram: r.hash & 0xFFFFFFFF for r in spark.createDataFrame(grams, "gram string, place int").select("gram", F.xxhash64("gram").alias("hash")).collect()}
    for text, found in frame.select("text", places_of(F.col("prints"))).collect():
        order = [(hashes[text[i : i + 5]], -i) for i in range(max(len(text) - 4, 1))]
        assert found == list(dict.fromkeys(-min(order[max(end - 7, 0) : end + 1])[1] for end in range(len(order))))


def test_fingerprints_of_long_words_and_of_white_space(spark):
    word = "".join(chr(0x4E00 + i * i % 5003) for i in range(300))
    rows = [(word,), ("\U0001f600" + word,), ("a few  plain\nwords ",), ("a few plain words",), (" \n",)]
    frame = with_fingerprints(spark.createDataFrame(rows, "text string"), "text", "prints")
    one, other, spaced, plain, blank = (r.prints for r in frame.select(hashes_of(F.col("prints")).alias("prints")).collect())
    assert len(set(one) & set(other)) > 0.9 * len(one)
    assert spaced == plain and blank == []


def test_token_files_give_back_every_id(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {5: "Plain words\nand a\tTAB", 3: None, 9: "é " * 3000, 1: ""}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    index = write_token_files(docs, str(tmp_path / "tokens"), path, 2, length=16, split_words=True).orderBy("start").collect()
    tokenizer, before = tokenizers.Tokenizer.from_file(path), 0
    assert [r.doc_id for r in index] == [1, 3, 5, 9]
    for row in index:
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert row.start == before
        assert np.array_equal(SequenceFile(str(tmp_path / "tokens"), row.file).ids(row.offset, row.n_tokens), ids)
        before += len(ids)
