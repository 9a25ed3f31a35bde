"""Agency names and codes over time: renames, moves between parent bodies, and missing aliases."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fiscal_lake.functions import canonical_name
from fiscal_lake.operators.marts import AliasSeed, with_standard_names
from fiscal_lake.operators.similarity import match_one_to_one, name_parts, similar_pairs, without_accents


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names with each accented letter as one character (Unicode form NFC)."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def agency_years(silver: DataFrame, seed: AliasSeed) -> DataFrame:
    """``codigo_orgao, ano, nome, codigo_orgao_superior, pago``: what an agency code was in each year.

    Of several rows of a code in one year, the one with the greatest paid amount counts. Names are
    first reduced to one row per code, year, name and parent, so few of them reach Python.
    """
    known = silver.dropna(subset=["ano", "codigo_orgao", "codigo_orgao_superior"])
    names = known.groupBy("codigo_orgao", "ano", "orgao", "codigo_orgao_superior").agg(F.max("pago").alias("pago"))
    named = with_standard_names(names, seed).withColumn("nome", composed(canonical_name("orgao"))).where(F.col("nome") != "")
    leading = F.min(F.struct((-F.col("pago")).alias("rank"), "nome", "codigo_orgao_superior")).alias("row")
    return named.groupBy("codigo_orgao", "ano").agg(leading).select(
        "codigo_orgao", "ano", "row.nome", "row.codigo_orgao_superior", (-F.col("row.rank")).alias("pago")
    )


def agency_history(silver: DataFrame, seed: AliasSeed) -> DataFrame:
    """Periods in which an agency code kept its name and its parent body."""
    years = agency_years(silver, seed)
    code = Window.partitionBy("codigo_orgao")
    in_order = code.orderBy("ano")
    renamed = F.col("nome") != F.lag("nome").over(in_order)
    moved = F.col("codigo_orgao_superior") != F.lag("codigo_orgao_superior").over(in_order)
    changes = years.select(
        "*",
        F.lag("ano").over(in_order).alias("year_before"),
        F.max("ano").over(code).alias("last_year"),
        F.when(renamed & moved, "ambos").when(renamed, "nome").when(moved, "superior").alias("mudanca"),
    )
    starts = changes.where(F.col("year_before").isNull() | F.col("mudanca").isNotNull())
    # A period ends in the last year with data before the next one starts.
    ended = F.lead("year_before").over(in_order)
    return starts.select(
        "codigo_orgao",
        F.col("ano").alias("primeiro_ano"),
        F.coalesce(ended, "last_year").alias("ultimo_ano"),
        "nome",
        "codigo_orgao_superior",
        "mudanca",
        ended.isNull().alias("atual"),
    )


def alias_suggestions(typed: DataFrame, seed: AliasSeed) -> DataFrame:
    """Names that the seed lacks, each with the standard name of an agency code they share.

    A code's standard name is the one the seed gives to most of its rows or, without any seed
    variant among its names, its most frequent name.
    """
    names = (
        typed.where(F.col("codigo_orgao").isNotNull() & (F.col("orgao") != ""))
        .groupBy("codigo_orgao", "orgao")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(seed.guard())
    )
    aliases = seed.lookup()
    mapped = names.join(aliases, names["orgao"] == aliases["nome_variante"], "left").select(
        "codigo_orgao", "orgao", "n", F.col("nome_variante").isNull().alias("unmapped"), F.coalesce("nome_padrao", "orgao").alias("candidate")
    )
    standards = (
        mapped.groupBy("codigo_orgao", "unmapped", "candidate")
        .agg((-F.sum("n")).alias("rank"))
        .groupBy("codigo_orgao")
        .agg(F.min(F.struct("unmapped", "rank", "candidate"))["candidate"].alias("nome_padrao"))
    )
    pairs = (
        mapped.join(standards, "codigo_orgao")
        .groupBy("orgao", "unmapped", "nome_padrao")
        .agg(F.count(F.lit(1)).alias("codigos"), F.sum("n").alias("linhas"))
    )
    of_name = Window.partitionBy("orgao")
    ambiguous = F.min("nome_padrao").over(of_name) != F.max("nome_padrao").over(of_name)
    return (
        pairs.withColumn("ambigua", ambiguous)
        .where(F.col("unmapped") & (F.col("orgao") != F.col("nome_padrao")))
        .select(F.col("orgao").alias("nome_variante"), "nome_padrao", "codigos", "linhas", "ambigua")
    )


def similar_agency_names(typed: DataFrame, percent: int = 80, stored: Callable[[DataFrame], DataFrame] = lambda frame: frame) -> DataFrame:
    """Pairs of agency names that are spelled almost alike, but that no agency code has both of.

    ``stored`` keeps the names and the similar pairs, which several steps use.
    """
    rows = typed.groupBy("orgao", "codigo_orgao", "codigo_orgao_superior").agg(F.count(F.lit(1)).alias("linhas"))
    rows = stored(rows.withColumn("nome", composed(canonical_name("orgao"))).where("nome <> ''"))
    names = rows.groupBy("nome").agg(F.sum("linhas").alias("linhas"))
    texts = stored(names.select(F.col("nome").alias("id"), without_accents("nome").alias("plain")).select("id", name_parts("plain").alias("parts")))
    pairs = similar_pairs(texts, texts, percent, only=F.col("left_id") < F.col("right_id"))
    pairs = stored(pairs.withColumnsRenamed({"left_id": "nome_a", "right_id": "nome_b"}))

    def in_common(code: str) -> DataFrame:
        """The pairs whose names both occur with some value of ``code``."""
        known = rows.where(F.col(code).isNotNull()).select("nome", code).distinct()
        of_a, of_b = (known.withColumnRenamed("nome", name).hint("merge") for name in ("nome_a", "nome_b"))
        return pairs.select("nome_a", "nome_b").join(of_a, "nome_a").join(of_b, ["nome_b", code]).select("nome_a", "nome_b").distinct()

    both = ["nome_a", "nome_b"]
    same_parent = in_common("codigo_orgao_superior").withColumn("mesmo_superior", F.lit(True))
    found = pairs.join(in_common("codigo_orgao"), both, "left_anti").join(same_parent, both, "left")
    for name in both:
        found = found.join(names.select(F.col("nome").alias(name), F.col("linhas").alias(f"linhas_{name[-1]}")).hint("merge"), name)
    return found.select(*both, "semelhanca", "linhas_a", "linhas_b", F.coalesce("mesmo_superior", F.lit(False)).alias("mesmo_superior"))


def successor_agencies(years: DataFrame, stored: Callable[[DataFrame], DataFrame], percent: int = 50) -> DataFrame:
    """Which new agency code continues one that ended, each at most once, from rows of :func:`agency_years`.

    A code can follow one that ended in the year before its own first year, or in that year, if it lasts longer and
    began later. Of all such pairs with similar names, the most similar go first, then those with the closest paid amounts.
    """
    lives = years.groupBy("codigo_orgao").agg(
        F.min(F.struct("ano", "nome", "pago")).alias("first"), F.max(F.struct("ano", "nome", "pago")).alias("last")
    )
    parts = stored(
        lives.withColumns({"plain_first": without_accents("first.nome"), "plain_last": without_accents("last.nome")})
        .select("*", name_parts("plain_first").alias("first_parts"), name_parts("plain_last").alias("last_parts"))
    )
    next_year = F.explode(F.array(F.col("last.ano"), F.col("last.ano") + 1)).alias("ano")
    ended = parts.select(F.col("codigo_orgao").alias("id"), F.col("last_parts").alias("parts"), next_year)
    begun = parts.select(F.col("codigo_orgao").alias("id"), F.col("first_parts").alias("parts"), F.col("first.ano").alias("ano"))
    near = similar_pairs(ended, begun, percent, on=["ano"], only=F.col("left_id") != F.col("right_id"))
    old = lives.select(F.col("codigo_orgao").alias("left_id"), F.col("first.ano").alias("old_first"), F.col("last").alias("old"))
    new = lives.select(F.col("codigo_orgao").alias("right_id"), F.col("last.ano").alias("new_last"), F.col("first").alias("new"))
    possible = near.join(old, "left_id").join(new, "right_id").where("old_first < new.ano and new_last > old.ano")
    less, more = (which(F.col("old.pago"), F.col("new.pago")).cast("double") for which in (F.least, F.greatest))
    pairs = possible.select(
        F.col("left_id").alias("codigo_antigo"), F.col("right_id").alias("codigo_novo"), F.col("old.nome").alias("nome_antigo"), F.col("new.nome").alias("nome_novo"),
        F.col("old.ano").alias("ultimo_ano"), F.col("new.ano").alias("primeiro_ano"), "semelhanca", F.when(less > 0, less / more).otherwise(0.0).alias("razao"),
    )
    best_first = [(-F.col("semelhanca")).alias("a"), (-F.col("razao")).alias("b"), F.col("codigo_antigo").alias("c"), F.col("codigo_novo").alias("d")]
    return match_one_to_one(pairs, "codigo_antigo", "codigo_novo", best_first, stored)
