"""Small summaries of each year's agencies, from which any sets of years can be compared."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the values that a summary keeps at most; 2**14 values give errors of about 1 %.
SKETCH_SIZE = 14


def agency_sketches(silver: DataFrame) -> DataFrame:
    """``ano, agencias``: one summary of the agency codes paid in each year."""
    paid = silver.where("pago > 0 and ano is not null and codigo_orgao is not null")
    return paid.groupBy("ano").agg(F.theta_sketch_agg("codigo_orgao", F.lit(SKETCH_SIZE)).alias("agencias"))


def shared_by_pairs(sketches: DataFrame) -> DataFrame:
    """How many agencies any two years have, and have in common, from their summaries alone."""
    years = F.array_sort(F.collect_list(F.struct("ano", "agencias")))
    # One row per year, so all years fit in one row.
    first = sketches.agg(years.alias("years")).select("years", F.posexplode("years").alias("place", "a"))
    pairs = first.select("a", F.explode(F.expr("slice(years, place + 2, size(years))")).alias("b"))
    one, other = F.col("a.agencias"), F.col("b.agencias")
    return pairs.select(
        F.col("a.ano").alias("ano_a"), F.col("b.ano").alias("ano_b"), F.theta_sketch_estimate(one).alias("agencias_a"), F.theta_sketch_estimate(other).alias("agencias_b"),
        F.theta_sketch_estimate(F.theta_intersection(one, other)).alias("em_comum"),
    )


def shared_by_sets(sketches: DataFrame, some: Iterable[int], others: Iterable[int]) -> DataFrame:
    """One row: how many agencies occur in any year of each set, and in both sets; a set without known years has none."""

    def of(years: Iterable[int]) -> DataFrame:
        return sketches.where(F.col("ano").isin(list(years))).agg(F.theta_union_agg("agencias", F.lit(SKETCH_SIZE)).alias("agencias"))

    one, other = of(some).scalar(), of(others).scalar()
    sides = sketches.sparkSession.range(1).select(one.alias("one"), other.alias("other"))
    estimates = {"agencias_a": F.col("one"), "agencias_b": F.col("other"), "em_comum": F.theta_intersection("one", "other")}
    return sides.select(*(F.coalesce(F.theta_sketch_estimate(value), F.lit(0)).alias(name) for name, value in estimates.items()))
