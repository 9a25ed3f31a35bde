"""Mixing documents to target domain weights by soft membership, in DataFrame functions only."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscal_lake.llm.shared import join_rows, stored, text_hash

#: Labelled rows that the classifier learns from, at most.
TRAINING_ROWS = 20_000
#: Terms of each domain that the classifier weighs.
TERMS = 500
#: How much likelier, as a logarithm, a domain's documents hold a term than all do, at least;
#: less for a domain with over a third of the labelled rows.
LEAST_LIFT = 1.0
#: Evidence for a domain that a term gives over all labelled rows, at least.
LEAST_TOLD = 15.0
#: Posteriors are rounded to this share, so that documents alike share one rate.
GRID = 32


def terms_of(text: Column) -> Column:
    """Words and runs of marks of a text, in order."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"([!-/:-@\[-`{-~]+)", " $1 ")
    return F.array_remove(F.split(spaced, r"\s+"), "")


def repeated_words(text: Column) -> Column:
    """How many words of a text equal the one after them."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"(?<!\S)(\S++)\s++(?=\1(?!\S))"))


def held_terms(terms: Column, repeated: Column) -> Column:
    """What the classifier sees of a text: the empty term, each distinct term, and how much of it is repeated words.

    The last is a term of its own for each halving of the share. Long texts repeat a word now and then,
    so that they do tells little.
    """
    halvings = F.floor(F.log2(F.size(terms) / repeated)).cast("string")
    repeats = F.when(repeated > 0, F.array(F.concat(F.lit("repeated words "), halvings))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(F.lit("")), terms, repeats))


def domain_weights(docs: DataFrame, labelled: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Learn (term, weights) from ``labelled`` (doc_id, domain), and the log share of each domain.

    The model is naive Bayes on which of :func:`held_terms` a document has. It uses up to ``TERMS`` for each domain:
    those that tell most, of the ones that its documents hold clearly more often than others do. Common
    words are left out so, since holding many of them only shows that a text is long.
    """
    known = labelled.where("doc_id is not null and domain is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = docs.select("doc_id", "text").join(sample, "doc_id")
    read = rows.select("domain", terms_of(F.col("text")).alias("terms"), repeated_words(F.col("text")).alias("repeated"))
    held = stored(read.select("domain", F.explode(held_terms(F.col("terms"), F.col("repeated"))).alias("term")).groupBy("term", "domain").count(), "terms")
    sizes = {row["domain"]: row["count"] for row in held.where("term = ''").collect()}
    total = sum(sizes.values())
    counts = held.where("term <> ''").groupBy("term").agg(F.sum("count").alias("n"), *(F.sum(F.when(F.col("domain") == d, F.col("count")).otherwise(0)).alias(f"n{i}") for i, d in enumerate(sizes)))
    share = (F.col("n") + 1) / (total + 2)
    held_by = [(F.col(f"n{i}") + share) / (size + 1) for i, size in enumerate(sizes.values())]
    lift = [F.log(own) - F.log(share) for own in held_by]
    # No term can lift a domain further than to all of the documents that hold it.
    least = [min(LEAST_LIFT, 0.9 * math.log(total / size)) for size in sizes.values()]
    rated = counts.select("term", F.array(*(F.when(x >= least[i], x * F.col(f"n{i}")).otherwise(0.0) for i, x in enumerate(lift))).alias("told"),
                          F.array(*lift).alias("present"), F.array(*(F.log(1 - own) - F.log(1 - share) for own in held_by)).alias("absent"))
    best = rated.limit(0)
    for i in range(len(sizes)):
        best = best.union(rated.where(F.col("told")[i] >= LEAST_TOLD).orderBy(F.desc(F.col("told")[i]), "term").limit(TERMS))
    best = stored(best.dropDuplicates(["term"]), "telling-terms")
    # Every document holds the empty term. Its weight is what the absence of all others tells.
    weights = best.select("term", F.zip_with("present", "absent", lambda present, absent: present - absent).alias("weights"))
    absent = best.agg(F.array(*(F.coalesce(F.sum(F.col("absent")[i]), F.lit(0.0)) for i in range(len(sizes) or 1))).alias("weights"))
    return stored(weights.union(absent.select(F.lit("").alias("term"), "weights")), "weights"), {domain: size / total for domain, size in sizes.items()}


def domain_posteriors(docs: DataFrame, weights: DataFrame, shares: Mapping[str, float]) -> DataFrame:
    """(doc_id, text_hash, n_tokens, parts): parts are the rounded posteriors of the domains, in order of ``shares``."""
    n = len(shares)
    read = docs.select(F.col("doc_id").cast("long"), text_hash().alias("text_hash"), terms_of(F.col("text")).alias("terms"), repeated_words(F.col("text")).alias("repeated"))
    held = read.select("doc_id", "text_hash", F.size("terms").cast("long").alias("n_tokens"), F.explode(held_terms(F.col("terms"), F.col("repeated"))).alias("term"))
    # There are at most TERMS rows for each domain.
    found = held.join(F.broadcast(weights), "term").groupBy("doc_id", "text_hash", "n_tokens").agg(
        F.sum(F.when(F.col("term") == "", 1).otherwise(0)).alias("copies"), *(F.sum(F.col("weights")[i]).alias(f"w{i}") for i in range(n))
    )
    logs = [F.col(f"w{i}") / F.col("copies") + F.log(F.lit(float(share))) for i, share in enumerate(shares.values())]
    top = F.greatest(*logs) if n > 1 else logs[0]
    odds = [F.exp(log - top) for log in logs]
    whole = sum(odds, F.lit(0.0))
    return found.select("doc_id", "text_hash", "n_tokens", "copies", F.array(*(F.round(x / whole * GRID) / GRID for x in odds)).alias("parts"))


def fit_rates(cells: DataFrame, targets: list[float], rounds: int = 40, tolerance: float = 1e-3) -> list[list[float]]:
    """Steps of projected gradient descent to rates whose expected domain totals match ``targets``.

    ``cells`` has one row for each distinct ``parts`` with its ``tokens``. The rates start at one and
    minimise the squared distance of each domain's expected tokens from its target, in shares of
    what it has now. Returns the steps that :func:`rate_of` replays.
    """
    n, steps = len(targets), []
    now = cells.agg(*(F.sum(F.col("tokens") * F.col("parts")[i]).alias(f"d{i}") for i in range(n))).first()
    scale = [max(float(x or 0), 1.0) for x in now]
    for _ in range(rounds):
        reached = cells.agg(*(F.sum(F.col("tokens") * F.col("parts")[i] * rate_of(steps)).alias(f"d{i}") for i in range(n))).first()
        gaps = [((float(x or 0)) - target) / size for x, target, size in zip(reached, targets, scale, strict=True)]
        if max(map(abs, gaps)) < tolerance:
            break
        steps.append(gaps)
    return steps


def rate_of(steps: list[list[float]]) -> Column:
    """The rate of a document from its ``parts``: each step moves it against the gap of its domains, never below 0."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*(F.array(*map(F.lit, gaps)) for gaps in steps))
    terms = [F.col("parts")[i] for i in range(len(steps[0]))]
    return F.aggregate(moves, F.lit(1.0), lambda rate, gaps: F.greatest(rate - sum((part * gaps[i] for i, part in enumerate(terms)), F.lit(0.0)), F.lit(0.0)))


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], snap: float = 0.05) -> DataFrame:
    """Give every document a rate, so that expected domain token totals have the shares in ``targets``.

    ``labelled`` (doc_id, domain) teaches a classifier of domains, and each document belongs to all of
    them in part. The total is such that the domain with the
    largest share is taken once. Returns, for each
    distinct (doc_id, text), doc_id, text_hash, n_tokens, domains (a map of posteriors), rate and copies:
    how often to take the document, which is the rate rounded up or down by a hash of the text. Rates
    within ``snap`` of one are one. Null texts have no tokens; without labelled rows every rate is one.
    """
    weights, shares = domain_weights(docs, labelled)
    shares = {domain: share for domain, share in shares.items() if domain in targets} or {"": 1.0}
    parts = stored(domain_posteriors(docs, weights, shares), "domains")
    cells = stored(parts.groupBy("parts").agg(F.sum(F.col("n_tokens") * F.col("copies")).cast("double").alias("tokens")), "cells")
    now = cells.agg(*(F.sum(F.col("tokens") * F.col("parts")[i]).alias(f"d{i}") for i in range(len(shares)))).first()
    wanted = [targets.get(domain, 1.0) for domain in shares]
    largest = wanted.index(max(wanted))
    total = float(now[largest] or 0) / wanted[largest]
    steps = fit_rates(cells, [total * share for share in wanted])
    rate = F.when(F.abs(F.col("fitted") - 1) <= snap, 1.0).otherwise(F.col("fitted"))
    draw = F.pmod(F.xxhash64("text_hash", "doc_id"), F.lit(1 << 30)) / (1 << 30)
    names = F.array(*map(F.lit, shares))
    return parts.withColumn("fitted", rate_of(steps)).withColumn("rate", rate).select(
        "doc_id", "text_hash", "n_tokens", F.map_from_arrays(names, "parts").alias("domains"), "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies")
    )


def take_copies(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """Rows of ``docs``, each as often as :func:`mix_documents` says, with their own columns."""
    mixed = mix_documents(docs, labelled, targets).where("copies <> 1").select("doc_id", "text_hash", "copies")
    times = join_rows(docs, mixed, "left").select("row", F.coalesce("copies", F.lit(1)).alias("copies"))
    return times.where("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
