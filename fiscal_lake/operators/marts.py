"""Silver to gold: paid-row staging, alias resolution, the agency-year fact and the agency dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscal_lake.functions import SUM_TYPE, canonical_name

STAGING_COLUMNS = ["orgao_superior", "orgao", "pago", "ano"]
FACT_KEYS = ["orgao", "orgao_superior", "ano"]
FACT_COLUMNS = [
    *FACT_KEYS,
    "total_gastos",
    "qtd_pagamentos",
    "ticket_medio",
    "menor_pagamento",
    "maior_pagamento",
]
DIMENSION_COLUMNS = [
    "orgao",
    "orgao_superior",
    "anos_com_dados",
    "primeiro_ano",
    "ultimo_ano",
    "total_historico",
]

class AliasSeedError(ValueError):
    """Raised when a seed variant maps to more than one row."""


def paid_rows(silver: DataFrame) -> DataFrame:
    """Staging: silver rows with a positive paid amount, reduced to parent, agency, amount, year."""
    return silver.where(F.col("pago") > 0).select(*STAGING_COLUMNS)


def seed_check(seed: DataFrame) -> DataFrame:
    """One row per distinct variant: its seed rows, distinct standard names, and whether it is unique."""
    return (
        seed.groupBy("nome_variante")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("nome_padrao").alias("n_padroes"),
        )
        .withColumn("ok", F.col("n_rows") == 1)
    )


class AliasSeed:
    """The alias seed, checked so that every variant maps to one row.

    ``guard()`` carries the check inside the plan that uses the seed, so a repeated variant fails
    that job before it produces output; ``validate()`` runs the check on its own, for loads that
    must fail early. The join does not force a broadcast: the planner broadcasts the lookup when
    its estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` (a hand-kept seed is a
    few kilobytes), and adaptive execution re-checks the size at run time, falling back to a
    shuffled join beyond it.
    """

    def __init__(self, seed: DataFrame):
        self.frame = seed.select("nome_variante", "nome_padrao")
        self.fingerprint: str | None = None

    def validate(self) -> AliasSeed:
        """Fail with ``AliasSeedError`` when a variant repeats; returns the seed.

        The same small job also takes the seed's fingerprint (row count and sum of row hashes,
        independent of row order), kept in ``fingerprint`` to tell seed versions apart.
        """
        per_variant = self.frame.groupBy("nome_variante").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("nome_variante", "nome_padrao").cast("decimal(38,0)")).alias("h"),
        )
        stats = per_variant.agg(
            F.count_if(F.col("n") > 1).alias("repeats"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.sum("h").alias("hashes"),
        ).first()
        if stats["repeats"]:
            repeated = per_variant.where(F.col("n") > 1).limit(5).collect()
            names = ", ".join(repr(r["nome_variante"]) for r in repeated)
            raise AliasSeedError(f"alias seed repeats variant(s) {names}")
        self.fingerprint = f"{stats['rows']}:{stats['hashes']}"
        return self

    def lookup(self) -> DataFrame:
        """``nome_variante, nome_padrao`` as the join side; ``guard()`` makes sure variants are unique."""
        return self.frame

    def guard(self) -> Column:
        """A row condition that is true when no variant repeats and fails the job otherwise.

        It holds a scalar subquery over the seed, evaluated once per query, so a plan that
        filters on it fails before producing output; the optimizer can neither prune it nor
        drop it with the alias join. A plan without rows never asks it; a seed that was validated
        needs no second check.
        """
        if self.fingerprint:
            return F.lit(True)
        repeats = (
            self.frame.groupBy("nome_variante")
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("repeats"))
            .scalar()
        )
        return F.when(repeats == 0, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("alias seed repeats "), repeats.cast("string"), F.lit(" variant(s)")))
        )


def with_standard_names(rows: DataFrame, seed: AliasSeed) -> DataFrame:
    """Replace agency names that are seed variants by their standard name; one hop, exact match.

    A left join keeps every row and its other columns. Because variants are unique, the row count
    is unchanged.
    """
    aliases = seed.lookup()
    checked = rows.where(seed.guard())
    joined = checked.join(aliases, checked["orgao"] == aliases["nome_variante"], "left")
    return joined.withColumn("orgao", F.coalesce("nome_padrao", "orgao")).select(*rows.columns)


def resolve_aliases(staging: DataFrame, seed: AliasSeed) -> DataFrame:
    """Staging rows under their standard agency names."""
    return with_standard_names(staging, seed).select("orgao_superior", "orgao", "pago", "ano")


def agency_year_fact(resolved: DataFrame) -> DataFrame:
    """Paid total, row count, mean, least and greatest payment per agency, parent and year.

    Null parent or year form groups of their own. The mean is the exact decimal total divided by
    the count in doubles.
    """
    return (
        resolved.groupBy(*FACT_KEYS)
        .agg(
            F.sum("pago").cast(SUM_TYPE).alias("total_gastos"),
            F.count(F.lit(1)).alias("qtd_pagamentos"),
            F.min("pago").alias("menor_pagamento"),
            F.max("pago").alias("maior_pagamento"),
        )
        .withColumn("ticket_medio", F.col("total_gastos").cast("double") / F.col("qtd_pagamentos"))
        .select(*FACT_COLUMNS)
    )


def total_differences(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Groups whose paid total differs between two facts; a group that one of them lacks counts as 0 there.

    The totals meet in one grouping, in which null parents and years are equal.
    """
    zero = F.lit(0).cast(SUM_TYPE)
    sides = published.select(*FACT_KEYS, F.col("total_gastos").alias("published"), zero.alias("corrected")).unionByName(
        corrected.select(*FACT_KEYS, zero.alias("published"), F.col("total_gastos").alias("corrected"))
    )
    totals = sides.groupBy(*FACT_KEYS).agg(
        F.sum("published").cast(SUM_TYPE).alias("total_publicado"), F.sum("corrected").cast(SUM_TYPE).alias("total_corrigido")
    )
    excess = (F.col("total_publicado") - F.col("total_corrigido")).cast(SUM_TYPE)
    return totals.withColumn("excesso", excess).where(F.col("excesso") != 0)


def agency_dimension(resolved: DataFrame) -> DataFrame:
    """Per canonical agency name and parent: years with data, first and last year, lifetime total.

    Rows are first summed per (name, parent, year), so the distinct-year count needs no second
    shuffle of staging rows.
    """
    per_year = (
        resolved.groupBy(canonical_name("orgao").alias("orgao"), "orgao_superior", "ano")
        .agg(F.sum("pago").alias("total"))
    )
    return per_year.groupBy("orgao", "orgao_superior").agg(
        F.count("ano").alias("anos_com_dados"),
        F.min("ano").alias("primeiro_ano"),
        F.max("ano").alias("ultimo_ano"),
        F.sum("total").cast(SUM_TYPE).alias("total_historico"),
    )


def dimension_of_fact(fact: DataFrame) -> DataFrame:
    """The agency dimension from the fact, which already holds one total per agency, parent and year."""
    return agency_dimension(fact.select("orgao", "orgao_superior", "ano", F.col("total_gastos").alias("pago")))


def budget_execution(resolved_silver: DataFrame) -> DataFrame:
    """Committed, verified and paid amounts per agency, per parent body and per year, in one result.

    ``nivel`` names the level of a row; a null year or parent in the data is a group of its own at
    each level. One grouping computes all levels, from sums made before the shuffle.
    """
    sums = [F.sum(c).cast(SUM_TYPE).alias(c) for c in ("empenhado", "liquidado", "pago")]
    levels = resolved_silver.rollup("ano", "orgao_superior", "orgao").agg(F.grouping_id().alias("level"), *sums)
    named = F.when(F.col("level") == 0, "orgao").when(F.col("level") == 1, "orgao_superior").when(F.col("level") == 3, "ano")
    share = F.col("pago").cast("double") / F.col("empenhado").cast("double") * 100
    return levels.withColumn("nivel", named).where(F.col("nivel").isNotNull()).select(
        "nivel",
        "ano",
        "orgao_superior",
        "orgao",
        "empenhado",
        "liquidado",
        "pago",
        (F.col("empenhado") - F.col("liquidado")).cast(SUM_TYPE).alias("a_liquidar"),
        (F.col("liquidado") - F.col("pago")).cast(SUM_TYPE).alias("a_pagar"),
        F.when(F.col("empenhado") != 0, share).alias("execucao_pct"),
    )


def dimension_in_read_order(dimension: DataFrame) -> DataFrame:
    """The dimension as it is read: lifetime total descending, then name and parent."""
    return dimension.orderBy(F.col("total_historico").desc(), "orgao", "orgao_superior")
