"""Names that are spelled alike: a join on shared parts, and one-to-one matching of what it finds."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """Names decomposed (Unicode form NFD) and without combining marks."""

    def bare(name: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")

    return names.map(bare, na_action="ignore")


def name_parts(plain: str) -> Column:
    """The distinct runs of three characters in a name; a shorter name is its own single part."""
    name, length = F.col(plain), F.char_length(plain)
    runs = F.transform(F.sequence(F.lit(1), F.greatest(length - 2, F.lit(1))), lambda place: F.substring(name, place, F.lit(3)))
    return F.array_distinct(runs)


def part_bits(parts: Column, words: int = 4) -> Column:
    """A bitmap of ``words`` longs in which each part sets one bit."""
    hashes = F.transform(parts, lambda part: F.xxhash64(part))

    def word(k: int) -> Column:
        mine = F.filter(hashes, lambda value: F.pmod(value, F.lit(words)) == k)
        return F.aggregate(mine, F.lit(0).cast("long"), lambda bits, value: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(value, 58).cast("int"))))

    return F.struct(*(word(k).alias(f"w{k}") for k in range(words)))


def may_be_similar(percent: int, words: int = 4) -> Column:
    """Whether sizes and bitmaps of two sides leave room for ``percent`` of common parts; misses no such pair.

    Each bit that only one side has stands for a part that only this side has.
    """
    left, right = F.col("left_size"), F.col("right_size")
    differing = sum((F.bit_count(F.col(f"left_bits.w{k}").bitwiseXOR(F.col(f"right_bits.w{k}"))) for k in range(words)), F.lit(0))
    return (100 * left >= percent * right) & (100 * right >= percent * left) & ((100 + percent) * differing <= (100 - percent) * (left + right))


def similar_pairs(left: DataFrame, right: DataFrame, percent: int, on: Sequence[str] = (), only: Column | None = None) -> DataFrame:
    """Pairs of rows that have at least ``percent`` of their parts in common: ``left_id, right_id, semelhanca``.

    Both sides have ``id``, ``parts`` and the columns ``on``, which must be equal; ``id`` occurs once for
    equal values of ``on``. ``only`` is a further condition on ``left_id`` and ``right_id``.

    Two such rows must share one of their rarest parts: with n parts, of which m must be shared, one of
    the n - m + 1 rarest. So only these are joined, and common parts never bring rows together. Most of
    the pairs that meet are dropped on the spot by :func:`may_be_similar`, before anything of them moves.
    The sides are never broadcast: parts take far more memory than the files that they are read from.
    """
    texts = left.select("parts").unionByName(right.select("parts"))
    frequency = texts.select(F.explode("parts").alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("texts"))

    def rarest(side: DataFrame, name: str) -> DataFrame:
        parts = side.withColumn("bits", part_bits(F.col("parts"))).select(F.col("id").alias(f"{name}_id"), *on, F.size("parts").alias(f"{name}_size"), F.col("bits").alias(f"{name}_bits"), F.explode("parts").alias("part"))
        place = F.row_number().over(Window.partitionBy(f"{name}_id", *on).orderBy("texts", "part"))
        shared = F.expr(f"({percent} * {name}_size + 99) div 100")
        return parts.join(frequency, "part").withColumn("place", place).where(F.col("place") <= F.col(f"{name}_size") - shared + 1).drop("place", "texts")

    met = rarest(left, "left").join(rarest(right, "right").hint("merge"), ["part", *on])
    near = met.where(may_be_similar(percent))
    near = (near if only is None else near.where(only)).select("left_id", "right_id", *on).distinct()
    for side, name in ((left, "left"), (right, "right")):
        near = near.join(side.select(F.col("id").alias(f"{name}_id"), *on, F.col("parts").alias(f"{name}_parts")).hint("merge"), [f"{name}_id", *on])
    shared, either = F.size(F.array_intersect("left_parts", "right_parts")), F.size(F.array_union("left_parts", "right_parts"))
    return near.where(100 * shared >= percent * either).select("left_id", "right_id", (shared / either).alias("semelhanca")).distinct()


def match_one_to_one(pairs: DataFrame, old: str, new: str, best_first: Sequence[Column], stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Accept pairs from the best on, each unless its ``old`` or ``new`` has one already.

    ``best_first`` orders the pairs, least first, and tells any two apart. A pair that is the best one of both its
    sides would be accepted in that order whatever comes before it. So each round accepts all of those
    at once, and drops the pairs that they rule out. ``stored`` keeps what a round leaves.
    """
    left = stored(pairs.withColumn("rank", F.struct(*best_first)))
    accepted = None
    while not left.isEmpty():
        best = (F.min("rank").over(Window.partitionBy(side)) for side in (old, new))
        chosen = stored(left.withColumns(dict(zip(("best_old", "best_new"), best, strict=True))).where("rank = best_old and rank = best_new").drop("best_old", "best_new"))
        accepted = chosen if accepted is None else accepted.unionByName(chosen)
        left = stored(left.join(chosen.select(old), old, "left_anti").join(chosen.select(new), new, "left_anti").select(*left.columns))
    return (left if accepted is None else accepted).drop("rank")
