"""Toxicity by weak supervision: many voters, a model of how far each can be trusted, and a linear classifier."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscal_lake.llm.shared import stored

#: Labelled rows that voters are found in and the classifier is fitted on, at most.
TRAINING_ROWS = 12_000
#: Voters of a model, at most.
VOTERS = 100
#: Toxic training texts in which a voter must speak.
LEAST_TEXTS = 5
#: Lengths of the word beginnings that can be a pattern.
BEGINNINGS = range(3, 8)
#: Evidence, as a log ratio of likelihoods, from which a voter speaks, and from which it speaks clearly.
SPEAKS, CLEARLY = 1.0, 3.0
#: Words whose voters a task keeps at hand.
KNOWN_WORDS = 300_000

WORD = re.compile(r"[^\W_]+")


def terms_of(token: str) -> list[str]:
    """What can be a voter in a token without white space: its words in full, and their beginnings marked by ``*``."""
    found = []
    for word in WORD.findall(token):
        found.append(word)
        found += [word[:length] + "*" for length in BEGINNINGS if length <= len(word)]
    return found


@dataclass(frozen=True)
class Voters:
    """Words and word beginnings, each with its logarithmic gain for a hit and its cost for each word of a text."""

    terms: tuple[str, ...]
    gain: np.ndarray
    cost: np.ndarray


class Evidence:
    """What each voter finds in a text: the log ratio of the likelihoods of its hits in toxic and in other texts."""

    def __init__(self, voters: Voters) -> None:
        self.voters, self.places, self.known = voters, {term: i for i, term in enumerate(voters.terms)}, {}

    def __call__(self, text: str | None) -> np.ndarray:
        tokens = (text or "").lower().split()
        hits = np.zeros(len(self.places))
        known, places = self.known, self.places
        for token, n in Counter(tokens).items():
            found = known.get(token)
            if found is None:
                found = tuple(places[term] for term in terms_of(token) if term in places)
                if len(known) < KNOWN_WORDS:
                    known[token] = found
            for place in found:
                hits[place] += n
        return hits * self.voters.gain - len(tokens) * self.voters.cost


def votes_of(evidence: np.ndarray) -> np.ndarray:
    """0 where a voter is silent, 1 where it speaks, 2 where it speaks clearly."""
    return (evidence > SPEAKS).astype(np.uint8) + (evidence > CLEARLY)


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def find_voters(rows: DataFrame) -> Voters:
    """Terms that toxic texts hold more densely, from training rows (label, text).

    Rates are taken over the texts that hold a term, so that a term of a rare language isn't measured
    against texts of another one. Of terms that begin alike only the most telling is a voter.
    """

    def count_toxic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                texts.update({term for token in {*(text.as_py() or "").lower().split()} for term in terms_of(token)})
        yield pa.RecordBatch.from_arrays([pa.array(list(texts), pa.string()), pa.array(list(texts.values()), pa.int64())], ["term", "texts"])

    seen = rows.where("label = 1").mapInArrow(count_toxic, "term string, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
    # As many as a bounded number of training texts can hold.
    possible = rows.sparkSession.sparkContext.broadcast(frozenset(seen.where(F.col("texts") >= LEAST_TEXTS).toPandas()["term"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list[int]] = {term: [0] * 6 for term in possible.value}
        known: dict[str, list[str]] = {}
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"], strict=True):
                tokens, hits = (text.as_py() or "").lower().split(), defaultdict(int)
                for token, n in Counter(tokens).items():
                    terms = known.get(token)
                    if terms is None:
                        terms = known[token] = [term for term in terms_of(token) if term in sums]
                    for term in terms:
                        hits[term] += n
                for term, n in hits.items():
                    of_term = sums[term]
                    of_term[3 * label] += 1
                    of_term[3 * label + 1] += n
                    of_term[3 * label + 2] += len(tokens)
        table = np.array(list(sums.values()), np.int64).reshape(-1, 6)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), *(pa.array(table[:, i]) for i in range(6))], ["term", *COUNTS])

    counted = rows.mapInArrow(count, "term string, " + ", ".join(f"{name} long" for name in COUNTS)).groupBy("term").agg(*(F.sum(name).alias(name) for name in COUNTS))
    toxic_rate, other_rate = F.col("toxic_hits") / F.col("toxic_words"), (F.col("other_hits") + 0.5) / (F.col("other_words") + 1000)
    rated = counted.where(F.col("toxic_texts") >= LEAST_TEXTS).select("term", "toxic_texts", toxic_rate.alias("toxic"), other_rate.alias("other"))
    best = rated.where("toxic > 2 * other").orderBy(F.desc(F.col("toxic_texts") * F.ln(F.col("toxic") / F.col("other"))), "term").limit(50 * VOTERS).toPandas()
    chosen: list[tuple[str, float, float]] = []
    for term, toxic, other in zip(best["term"], best["toxic"], best["other"], strict=True):
        stem = term.rstrip("*")
        if not any(stem.startswith(s := t.rstrip("*")) or s.startswith(stem) for t, *_ in chosen):
            chosen.append((term, toxic, other))
        if len(chosen) == 2 * VOTERS:
            break
    toxic, other = (np.array([row[i] for row in chosen], float) for i in (1, 2))
    return Voters(tuple(term for term, *_ in chosen), np.log(toxic / other), toxic - other)


#: For each term: texts that hold it, its hits there and all words there, for other and for toxic texts.
COUNTS = [f"{kind}_{what}" for kind in ("other", "toxic") for what in ("texts", "hits", "words")]


def trusted(voters: Voters, evidence: np.ndarray, labels: np.ndarray) -> tuple[Voters, np.ndarray]:
    """The voters whose voice is, beyond doubt, over three times as frequent in toxic texts; and their columns of ``evidence``."""
    speaks = evidence > SPEAKS
    toxic, other = speaks[labels == 1].sum(0) + 0.5, speaks[labels == 0].sum(0) + 0.5
    surely = np.log(toxic / max(1, (labels == 1).sum())) - np.log(other / max(1, (labels == 0).sum())) - 2 * np.sqrt(1 / toxic + 1 / other)
    keep = np.flatnonzero((toxic >= LEAST_TEXTS) & (surely > np.log(3)))[:VOTERS]
    return Voters(tuple(voters.terms[i] for i in keep), voters.gain[keep], voters.cost[keep]), evidence[:, keep]


@dataclass(frozen=True)
class LabelModel:
    """How likely a text is toxic by its votes alone.

    ``ratios`` has the log ratio of each voter's voice (spoken, clearly) in toxic and other texts, ``weights`` what
    is left of it after the voters that speak along with it, ``prior`` and ``silent`` the log-odds of a text with any
    vote, before counting it, and of a text without votes.
    """

    ratios: np.ndarray
    weights: np.ndarray
    prior: float
    silent: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        told = sum((votes == level) * self.ratios[level - 1] for level in (1, 2)) @ self.weights
        return logistic(np.where(votes.any(1), self.prior, self.silent) + told)


def fit_label_model(votes: DataFrame, voters: int, rounds: int = 10) -> LabelModel:
    """Fit on the votes of all texts: rows (votes, label, n) of equal votes, ``label`` null where unknown.

    Each round estimates every text's label from the votes, except where it is known, and from these labels
    how often each voter speaks in toxic and in other texts, and which speak together beyond what the label explains.
    One Spark job sums up a round; only sums by voter and pair of voters come to the driver.
    """

    def summed(model: LabelModel | None) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, 2 + 2 * voters + voters * voters))
            for batch in batches:
                cast = np.frombuffer(b"".join(batch["votes"].to_pylist()), np.uint8).reshape(-1, voters)
                labels = batch["label"].to_numpy(zero_copy_only=False).astype(float)
                toxic = np.where(np.isnan(labels), model.posterior(cast) if model else 0, labels)
                n = batch["n"].to_numpy() * (~np.isnan(labels) if model is None else 1)
                speaks = (cast > 0).astype(float)
                for kind, share in enumerate((n * (1 - toxic), n * toxic)):
                    silent = share[~cast.any(1)].sum()
                    pairs = (share[:, None] * speaks).T @ speaks
                    total[kind] += np.concatenate([[share.sum(), silent], share @ (cast == 1), share @ (cast == 2), pairs.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

        sums = votes.mapInArrow(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        total = np.zeros((2, 2 + 2 * voters + voters * voters))
        total.ravel()[sums["place"]] = sums["value"]
        return total

    prior, model = None, None
    for _ in range(rounds):
        total = summed(model)
        texts, silent, levels = total[:, 0], total[:, 1], total[:, 2 : 2 + 2 * voters].reshape(2, 2, voters)
        prior = prior if prior is not None else float(np.log((texts[1] + 0.5) / (texts[0] + 0.5)))
        ratios = np.log((levels[1] + 0.5) / (texts[1] + 1)) - np.log((levels[0] + 0.5) / (texts[0] + 1))
        shared = np.zeros((voters, voters))
        for kind in (0, 1):
            n = max(texts[kind], 1.0)
            mean = levels[kind].sum(0) / n
            covariance = total[kind, 2 + 2 * voters :].reshape(voters, voters) / n - np.outer(mean, mean)
            spread = np.sqrt(np.clip(np.diag(covariance), 1e-12, None))
            shared += n / max(texts.sum(), 1.0) * np.clip(covariance / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(shared, 0)
        before, model = model, LabelModel(ratios, 1 / (1 + shared.sum(1)), prior, float(np.log((silent[1] + 0.5) / (silent[0] + 0.5))))
        if before is not None and np.abs(before.ratios - model.ratios).max(initial=0) < 0.01:
            break
    return model


@dataclass(frozen=True)
class Model:
    """A linear classifier over the evidence of voters."""

    voters: Voters
    weights: np.ndarray
    bias: float

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return logistic(signals(evidence) @ self.weights + self.bias)


def signals(evidence: np.ndarray) -> np.ndarray:
    """Evidence for toxicity, level from one step above clear on; a silent voter says nothing."""
    return np.clip(evidence, 0, CLEARLY + 1) / 2


def fit_classifier(found: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Logistic regression on labels between 0 and 1, by damped Newton steps."""
    inputs, line = np.hstack([found, np.ones((len(found), 1))]), np.zeros(found.shape[1] + 1)
    for _ in range(50):
        expected = logistic(inputs @ line)
        slope = inputs.T @ (expected - labels) + penalty * line
        curve = (inputs * (expected * (1 - expected))[:, None]).T @ inputs + penalty * np.eye(len(line))
        step = np.linalg.solve(curve, slope)
        line = line - step / max(1.0, np.abs(step).max())
    return line[:-1], float(line[-1])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from up to ``TRAINING_ROWS`` rows of ``labels`` (doc_id, label), taken evenly by a hash of doc_id.

    The labelled texts give the voters. The label model is fitted on the votes of all documents, and the
    classifier on what that model makes of the labelled texts. Without texts of both labels, or without
    a trustworthy voter, the score is the share of label 1, one half without any labelled text.
    """
    usable = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sample = stored(sample.select(F.col("doc_id").cast("long"), "label"), "toxicity-labels")
    rows = stored(texts.join(sample, "doc_id").select("doc_id", "label", "text"), "toxicity-rows")
    voters = find_voters(rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = Evidence(voters)
        for batch in batches:
            found = [evidence(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(found, pa.list_(pa.float64()))], ["doc_id", "label", "found"])

    measured = rows.mapInArrow(measure, "doc_id long, label int, found array<double>").toPandas().sort_values("doc_id")
    known = measured["label"].to_numpy(float)
    found = np.array(measured["found"].tolist(), float).reshape(len(measured), len(voters.terms))
    voters, found = trusted(voters, found, known)
    if not voters.terms:
        share = np.clip(known.mean() if len(known) else 0.5, 0.01, 0.99)
        return Model(voters, np.zeros(0), float(np.log(share / (1 - share))))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = Evidence(voters)
        for batch in batches:
            cast = [votes_of(evidence(text.as_py())).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(cast, pa.binary())], ["doc_id", "votes"])

    cast = texts.mapInArrow(vote, "doc_id long, votes binary").join(F.broadcast(sample), "doc_id", "left")
    votes = stored(cast.groupBy("votes", "label").agg(F.count(F.lit(1)).alias("n")), "toxicity-votes")
    posterior = fit_label_model(votes, len(voters.terms)).posterior(votes_of(found))
    return Model(voters, *fit_classifier(signals(found), posterior))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every row: how likely its whole text has label 1, from 0 to 1.

    Only the text counts. Null texts score like empty ones, repeated rows stay, and further columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        evidence = Evidence(fitted.voters)
        for batch in batches:
            found = np.array([evidence(text.as_py()) for text in batch["text"]]).reshape(len(batch), len(fitted.voters.terms))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(fitted.score(found))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
