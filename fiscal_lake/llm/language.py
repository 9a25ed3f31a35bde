"""Language identification that fuses text, markup, address and host evidence."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscal_lake.llm.shared import flat_bytes, stored, text_hash, without

LANGUAGES = ("de", "en", "es", "fr")
#: Labelled documents of each language that the text model learns from, about.
TRAINING_DOCUMENTS = 2_000
BUCKETS = 1 << 15
#: Bytes handled at once.
CHUNK = 1 << 20

#: ASCII letters lower-cased, other ASCII as a space, bytes of other characters as they are.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint8)


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """The hash bucket of the three bytes from each place on; ``BUCKETS`` where they hold no letter."""
    folded = FOLDED[data].astype(np.uint32)
    one, two, three = folded[:-2], folded[1:-1], folded[2:]
    buckets = ((one * 961 + two * 31 + three) * np.uint32(2654435761)) >> np.uint32(17)
    buckets[(one == 32) & (two == 32) | (two == 32) & (three == 32)] = BUCKETS
    return buckets


def _chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``CHUNK`` bytes: the first text's number, the bytes, the ends."""
    data, ends = flat_bytes(column)
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK, "right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


class TextModel:
    """Log-probabilities of letter trigrams in each language."""

    def __init__(self, counts: np.ndarray):
        smoothed = counts + 0.5
        table = np.log(smoothed / smoothed.sum(axis=0))
        self.table = np.vstack([table - table.mean(axis=1, keepdims=True), np.zeros(counts.shape[1])]).astype(np.float32)

    def likelihoods(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text the log-likelihood of each language, up to a constant, and the number of trigrams."""
        sums, sizes = np.zeros((len(column), self.table.shape[1])), np.zeros(len(column), np.int64)
        for first, data, ends in _chunks(column):
            if len(data) < 3:
                continue
            buckets = np.r_[gram_buckets(data), BUCKETS, BUCKETS]
            inner = ends[1:][ends[1:] > 0]
            buckets[inner - 1] = BUCKETS  # trigrams that would reach into the next text
            buckets[np.maximum(inner - 2, 0)] = BUCKETS
            filled = np.flatnonzero(np.diff(ends))
            sums[first + filled] = np.add.reduceat(self.table[buckets], ends[filled], axis=0, dtype=np.float64)
            sizes[first + filled] = np.add.reduceat(buckets < BUCKETS, ends[filled], dtype=np.int64)
        return sums, sizes


def train_text_model(docs: DataFrame, languages: Sequence[str] = LANGUAGES) -> TextModel:
    """Count letter trigrams in a sample of about ``TRAINING_DOCUMENTS`` documents of each language in ``lang``."""
    labelled = docs.select(F.lower(F.col("lang")).alias("lang"), "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)).alias("draw")).where(F.col("lang").isin(*languages) & F.col("text").isNotNull())
    share = {row["lang"]: TRAINING_DOCUMENTS * 1e6 / row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    drawn = F.lit(False)
    for language, most in share.items():
        drawn = drawn | (F.col("lang") == language) & (F.col("draw") < most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS + 1), np.int64)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                if len(data) > 2:
                    counts[languages.index(lang)] += np.bincount(gram_buckets(data), minlength=BUCKETS + 1)
        language, bucket = np.nonzero(counts[:, :BUCKETS])
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(bucket), pa.array(counts[language, bucket])], ["language", "bucket", "n"])

    total = np.zeros((BUCKETS, len(languages)))
    sums = labelled.where(drawn).select("lang", "text").mapInArrow(count, "language long, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    total[sums["bucket"].to_numpy(), sums["language"].to_numpy()] = sums["n"].to_numpy()
    return TextModel(total)


def _shares(values: Column, count: int) -> list[Column]:
    return [values[i] for i in range(count)]


def identify_language(
    items: DataFrame,
    model: TextModel,
    languages: Sequence[str] = LANGUAGES,
    text_weight: float = 0.1,
    declared_trust: float = 0.9,
    prior_rows: float = 10.0,
    least_posterior: float = 0.5,
) -> DataFrame:
    """Find the language of each item from its text and from what surrounds it.

    ``items`` has the columns item (any), text, declared (the language its markup names), host and
    suffix (of its address). The posterior of a language is the product of

    * the likelihood of the text's letter trigrams, to the power ``text_weight`` as they depend on each other,
    * the chance that such a text declares what this one does: ``declared_trust`` for its own language,
    * its share on the host, from the other rows there, smoothed by ``prior_rows`` rows of its share
      under the suffix, which is smoothed in turn by its share everywhere.

    Returns (item, language, posterior); language is null for a text without letters and where no
    posterior reaches ``least_posterior``. Null declarations, hosts and suffixes say nothing or count as
    one place; repeated rows stay; further columns are ignored.
    """
    n = len(languages)
    shared = items.sparkSession.sparkContext.broadcast(model)
    kind = items.select("item").schema["item"].dataType

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, sizes = shared.value.likelihoods(batch["text"])
            evidence = text_weight * sums
            evidence -= evidence.max(axis=1, keepdims=True, initial=-np.inf)
            flat = pa.array(evidence.ravel())
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in ("item", "declared", "host", "suffix", "letters")), pa.array(sizes), pa.FixedSizeListArray.from_arrays(flat, n).cast(pa.list_(pa.float64()))], ["item", "declared", "host", "suffix", "letters", "n_grams", "evidence"])

    place = [F.coalesce(F.lower(F.col(x)), F.lit("")).alias(x) for x in ("host", "suffix")]
    declared = F.regexp_extract(F.lower(F.coalesce("declared", F.lit(""))), "^[a-z]+", 0).alias("declared")
    from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructType

    schema = StructType().add("item", kind)
    for name in ("declared", "host", "suffix"):
        schema = schema.add(name, StringType())
    schema = schema.add("letters", BooleanType()).add("n_grams", LongType()).add("evidence", ArrayType(DoubleType()))
    letters = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    weighed = stored(items.select("item", F.col("text").cast("string"), declared, *place, letters).mapInArrow(weigh, schema), "language-evidence")

    odds = F.transform("evidence", F.exp)
    alone = F.when(F.col("n_grams") > 0, F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)))
    weighed = weighed.withColumn("alone", F.coalesce(alone, F.array_repeat(F.lit(0.0), n)))
    totals = [F.sum(value).alias(f"n{i}") for i, value in enumerate(_shares(F.col("alone"), n))]
    hosts = stored(weighed.groupBy("suffix", "host").agg(*totals), "hosts")
    suffixes = hosts.groupBy("suffix").agg(*(F.sum(f"n{i}").alias(f"s{i}") for i in range(n)))
    everywhere = suffixes.agg(*(F.sum(f"s{i}").alias(f"g{i}") for i in range(n))).first() or [0.0] * n
    everywhere = np.array([(x or 0.0) + 1 for x in everywhere])
    everywhere /= everywhere.sum()

    def smoothed(counts: list[Column], above: list[Column]) -> list[Column]:
        total = sum(counts, F.lit(0.0))
        return [(count + prior_rows * share) / (total + prior_rows) for count, share in zip(counts, above, strict=True)]

    under_suffix = suffixes.select("suffix", F.array(*smoothed([F.col(f"s{i}") for i in range(n)], [F.lit(float(x)) for x in everywhere])).alias("under"))
    places = hosts.join(under_suffix, "suffix").select("suffix", "host", F.array(*(f"n{i}" for i in range(n))).alias("there"), "under")
    joined = weighed.join(places, ["suffix", "host"])
    others = [F.greatest(a - b, F.lit(0.0)) for a, b in zip(_shares(F.col("there"), n), _shares(F.col("alone"), n), strict=True)]
    prior = smoothed(others, _shares(F.col("under"), n))
    known = F.col("declared").isin(*languages)
    says = [F.when(known, F.when(F.col("declared") == language, declared_trust).otherwise((1 - declared_trust) / max(n - 1, 1))).otherwise(1.0) for language in languages]
    logs = F.array(*(evidence + F.log(chance) + F.log(share) for evidence, chance, share in zip(_shares(F.col("evidence"), n), says, prior, strict=True)))
    fused = joined.select("item", "letters", logs.alias("logs")).withColumn("best", F.array_max("logs"))
    posterior = 1 / F.aggregate("logs", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("best")))
    named = F.element_at(F.array(*map(F.lit, languages)), F.array_position("logs", F.col("best")).cast("int"))
    fused = fused.select("item", "letters", posterior.alias("posterior"), named.alias("language"))
    sure = F.col("letters") & (F.col("posterior") >= least_posterior)
    return fused.select("item", F.when(sure, F.col("language")).alias("language"), "posterior")


def documents_as_items(docs: DataFrame) -> DataFrame:
    """Documents declare ``lang``; their source stands for the host."""
    item = F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash"), F.lit(None).cast("long").alias("page_id"))
    return docs.select(item.alias("item"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit("").alias("suffix"))


def pages_as_items(pages: DataFrame) -> DataFrame:
    """Web pages with the text outside of markup, scripts, navigation and footers."""
    text = F.regexp_replace("html", r"(?is)<(script|style|nav|footer)\b.*?</\1>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    host = F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1)
    item = F.struct(F.lit(None).cast("long").alias("doc_id"), F.xxhash64("html").alias("text_hash"), F.col("page_id").cast("long").alias("page_id"))
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([\w-]+)", 1)
    return pages.select(item.alias("item"), text.alias("text"), declared.alias("declared"), host.alias("host"), F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose language can be told, with their own columns."""
    found = identify_language(documents_as_items(docs), train_text_model(docs))
    return without(docs, found.where("language is null").select("item.doc_id", "item.text_hash").distinct())
