"""How text filters act on each other: what each one removes, in every order in which they can be applied."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscal_lake.llm.shared import stored, text_hash

#: Characters that end a word.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Filters for prose, each by the condition under which a text fails. ``{text}`` is the text, never null,
#: ``{words}`` the array of its words.
PROSE_FILTERS = {
    "A": "size({words}) < 50",
    "B": "100 * size(array_distinct({words})) < 65 * size({words})",
    "C": "100 * octet_length(regexp_replace({text}, '[^A-Z]+', '')) > 5 * char_length({text})",
    "D": "{text} rlike '[#$%&*|]'",
}


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for a blank one."""
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+"))


def examined(docs: DataFrame, filters: dict[str, str], part: str) -> DataFrame:
    """(doc_id, text_hash, part, digest, one column for each filter): every text is read once, and stored without it."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow = docs.select(F.col("doc_id"), text_hash().alias("text_hash"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("body"))
    read = narrow.withColumn("body_words", words_of(F.col("body")))
    fails = [F.expr(condition.format(text="body", words="body_words")).alias(name) for name, condition in filters.items()]
    return stored(read.select("doc_id", "text_hash", "part", F.unhex(F.sha2("body", 256)).alias("digest"), *fails), "filter-examined")


def repeats(read: DataFrame) -> DataFrame:
    """(doc_id, text_hash) of the texts that a smaller doc_id has too."""
    repeated = read.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("digest", "first")
    return read.join(repeated, "digest").where("doc_id > first").select("doc_id", "text_hash")


def same_document(one: DataFrame, other: DataFrame) -> Column:
    return one["doc_id"].eqNullSafe(other["doc_id"]) & (one["text_hash"] == other["text_hash"])


def count_failures(read: DataFrame, failing: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): the documents of each part by the set of filters that they fail.

    ``failing`` has a table of failing (doc_id, text_hash) for each filter. One filter after another divides the
    documents: a left-semi join with its table gives those that it removes, a left-anti join those that it
    leaves. Bit i of ``failed`` stands for the i-th filter.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.expr("quality = 1")).alias("good"), F.max(F.expr("toxic = 1")).alias("toxic"))
    flags = [F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")]
    divided = read.join(known, "doc_id", "left").select("doc_id", "text_hash", "part", *flags, F.lit(0).alias("failed"))
    for bit, (name, ids) in enumerate(failing.items()):
        ids = stored(ids, f"failing-{name}")
        removed, left = (divided.join(ids, same_document(divided, ids), how) for how in ("left_semi", "left_anti"))
        divided = removed.withColumn("failed", F.col("failed") + (1 << bit)).unionByName(left)
        if name != list(failing)[-1]:
            divided = stored(divided, f"divided-by-{name}")
    return divided.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def every_order(counted: DataFrame, filters: list[str]) -> DataFrame:
    """The result of :func:`audit_filters` from the counts of :func:`count_failures`.

    What a step does depends only on which filters came before it, not on their order. So each count
    goes once to every such set and filter, and the orders are looked up afterwards.
    """
    everything = (1 << len(filters)) - 1
    steps = [(before, bit) for bit in range(len(filters)) for before in range(everything + 1) if not before >> bit & 1]
    step = F.explode(F.lit([before << 8 | bit for before, bit in steps])).alias("code")
    failed, own = F.col("failed"), F.expr("shiftleft(1, code & 255)")
    before = F.expr("code >> 8")
    fails, reached = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) == 0

    def total(condition: Column, value: str = "n") -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast("long")

    counts = counted.select("*", step).groupBy("part", "code").agg(
        total(reached & ~fails).alias("kept"), total(reached & fails).alias("removed"), total(~reached & fails).alias("redundant"),
        total(failed == own).alias("unique_fails"), total(reached & fails, "good").alias("good_lost"), total(reached & fails, "toxic").alias("toxic_lost"),
    )
    orders = []
    for order in permutations(range(len(filters))):
        before = 0
        for place, bit in enumerate(order):
            orders.append((before << 8 | bit, "".join(filters[i] for i in order), place + 1, bit))
            before |= 1 << bit
    spark = counted.sparkSession
    applied = counts.join(F.broadcast(spark.createDataFrame(orders, "code int, filter_order string, step int, bit int")), "code")
    shares = applied.groupBy("part", "bit").agg(F.sum("removed").alias("shapley"))
    return applied.join(shares, ["part", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = PROSE_FILTERS, repeats_as: str | None = "E", part: str = "source") -> DataFrame:
    """What every filter does at every step of every order, for each value of column ``part``.

    ``filters`` names each filter by one letter and states when a text fails it, as in :data:`PROSE_FILTERS`.
    ``repeats_as`` names one more filter, which removes texts that a smaller doc_id has too, kept or not.
    Returns for each part, filter_order and step: ``kept`` after the step and ``removed`` by it; ``redundant``, which
    fail its filter but went before; ``unique_fails``, which fail no other filter; ``good_lost`` and ``toxic_lost``, the removed
    ones with labels quality = 1 and toxic = 1; and ``shapley``, all that its filter removes, summed over all orders.

    Null texts are empty ones, a null part is an empty string, and a condition that is null doesn't fail. Repeated
    rows count each; rows without doc_id have no labels and are never repeats. Further columns are ignored. No
    documents give no rows.
    """
    read = examined(docs, filters, part)
    failing = {name: read.where(F.col(name)).select("doc_id", "text_hash").distinct() for name in filters}
    if repeats_as:
        failing[repeats_as] = repeats(read).distinct()
    return every_order(count_failures(read, failing, labels), list(failing))
