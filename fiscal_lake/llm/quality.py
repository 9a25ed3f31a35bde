"""Text quality by Naive Bayes support vectors."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscal_lake.llm.shared import stored

#: Labelled rows that a model learns from, at most.
TRAINING_ROWS = 12_000
#: Training texts that must hold an n-gram for it to count.
LEAST_HOLDERS = 5
#: Words whose shapes a task keeps.
KNOWN_WORDS = 300_000

#: Signs of a shape: letters with a lower-case one among them or alone, capitals, digits, a mark repeated.
REDUCED = (
    (re.compile(r"[^\W\d_]*[a-z\u00df-\u00ff][^\W\d_]*"), "\x01"),
    (re.compile(r"[^\W\d_]{2,}"), "\x02"),
    (re.compile(r"[^\W\d_]"), "\x01"),
    (re.compile(r"\d+"), "0"),
    (re.compile(r"([^\w\s\x01\x02])\1+"), r"\1\1"),
)
#: Marks around a word, which its shape tells; what is left is the word itself.
AROUND = re.compile(r"^[\W_]+|[\W_]+$")
#: Begins the words themselves, so that none is taken for a shape.
WORD = "\x03"


def shape_of(word: str) -> str:
    """A word with its letters, capitals, digits and repeated marks each reduced to one sign."""
    for pattern, sign in REDUCED:
        word = pattern.sub(sign, word)
    return word


class Indicators:
    """The distinct 1- to 3-grams of word shapes and 1- and 2-grams of small-letter words in a text.

    A word that repeats the one before it has a shape of its own, and isn't counted as a word again.
    """

    def __init__(self) -> None:
        self.known: dict[str, tuple[str, str]] = {}

    def __call__(self, text: str) -> set:
        known, shapes, words, last = self.known, [], [], None
        for word in text.split():
            if word == last:
                shapes.append("=")
                continue
            last = word
            both = known.get(word)
            if both is None:
                both = shape_of(word), WORD + AROUND.sub("", word).lower()
                if len(known) < KNOWN_WORDS:
                    known[word] = both
            shapes.append(both[0])
            words.append(both[1])
        return {*shapes, *zip(shapes, shapes[1:]), *zip(shapes, shapes[1:], shapes[2:]), *words, *zip(words, words[1:])}


@dataclass(frozen=True)
class Model:
    """Weights of n-grams, and the line that turns a margin into log-odds."""

    weights: dict
    bias: float
    slope: float
    offset: float

    def score(self, grams: set) -> float:
        margin = self.bias + sum(self.weights.get(gram, 0.0) for gram in grams)
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def fit(rows: list[tuple[set, int]], cost: float = 1.0, rounds: int = 15, seed: int = 7) -> Model:
    """Fit on (n-grams, label 0 or 1) rows.

    Each indicator is scaled by the log ratio of its smoothed shares in the two classes. A linear
    support vector machine with squared hinge loss is then fitted by dual coordinate descent. A fifth
    of the rows only serves to turn margins into probabilities. Without rows of both classes the
    score is the share of label 1, one half without any rows.
    """
    labels = np.array([label for _, label in rows], float)
    if len(set(labels)) < 2:
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        return Model({}, 0.0, 1.0, float(np.log(share / (1 - share))))
    learn = [i for i in range(len(rows)) if i % 5] if len(rows) >= 50 else list(range(len(rows)))
    check = [i for i in range(len(rows)) if i % 5 == 0] if len(rows) >= 50 else learn
    counts = [Counter(gram for i in learn if labels[i] == label for gram in rows[i][0]) for label in (0, 1)]
    vocabulary = {gram: i for i, gram in enumerate(g for g, n in (counts[0] + counts[1]).items() if n > 1)}
    shares = [np.array([count[gram] + 1.0 for gram in vocabulary]) for count in counts]
    ratio = np.log(shares[1] / shares[1].sum()) - np.log(shares[0] / shares[0].sum())
    places = [np.array([vocabulary[gram] for gram in rows[i][0] if gram in vocabulary], int) for i in range(len(rows))]
    weights, bias, signs, alpha = np.zeros(len(ratio)), 0.0, 2 * labels - 1, np.zeros(len(rows))
    squares = np.array([(ratio[at] ** 2).sum() + 1 for at in places])
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(learn):
            at = places[i]
            gradient = signs[i] * (weights[at] @ ratio[at] + bias) - 1 + alpha[i] / (2 * cost)
            updated = max(0.0, alpha[i] - gradient / (squares[i] + 1 / (2 * cost)))
            step, alpha[i] = (updated - alpha[i]) * signs[i], updated
            weights[at] += step * ratio[at]
            bias += step
    final = weights * ratio
    margins = np.array([final[places[i]].sum() + bias for i in check])
    slope, offset = _calibrate(margins, labels[check])
    return Model({gram: float(final[i]) for gram, i in vocabulary.items()}, float(bias), slope, offset)


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of labels on margins by damped Newton steps, towards a slope of 1."""
    inputs, line = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        expected = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        slope = inputs.T @ (expected - labels) + 0.1 * (line - [1.0, 0.0])
        curve = (inputs * (expected * (1 - expected))[:, None]).T @ inputs + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        line = line - step / max(1.0, np.abs(step).max())
    return max(float(line[0]), 1e-3), float(line[1])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from up to ``TRAINING_ROWS`` rows of ``labels`` (doc_id, label), taken evenly by a hash of doc_id.

    Rows that share a doc_id count as one text.
    """
    usable = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indicators = Indicators()
        for batch in batches:
            found = [["\x00".join(g) if isinstance(g, tuple) else g for g in indicators(text.as_py() or "")] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(found, pa.list_(pa.string()))], ["doc_id", "label", "grams"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(sample, "doc_id").select("doc_id", F.col("label").cast("int").alias("label"), "text")
    found = stored(rows.mapInArrow(grams, "doc_id long, label int, grams array<string>"), "quality-grams")
    # Most n-grams are in a few texts only and tell little, so these stay on the executors.
    shared = found.select("doc_id", F.explode("grams").alias("gram")).groupBy("gram").agg(F.collect_set("doc_id").alias("holders")).where(F.size("holders") >= LEAST_HOLDERS)
    held = {row["doc_id"]: (set(), row["label"]) for row in found.select("doc_id", "label").distinct().orderBy("doc_id").collect()}
    for batch in shared.toArrow().sort_by("gram").to_batches(10_000):
        for text, holders in zip(batch["gram"].to_pylist(), batch["holders"].to_pylist(), strict=True):
            gram = tuple(text.split("\x00")) if "\x00" in text else text
            for doc_id in holders:
                held[doc_id][0].add(gram)
    return fit(list(held.values()))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every row: how likely its whole text has label 1, from 0 to 1.

    Only the text counts. Null texts score like empty ones, repeated rows stay, and further columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indicators, fitted = Indicators(), shared.value
        for batch in batches:
            scores = [fitted.score(indicators(text.as_py() or "")) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
