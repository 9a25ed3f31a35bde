"""Dashboard questions over the agency-year fact: headline figures, rankings, series and change.

The fact holds one row per agency, parent and year, so these plans work on data that grows with
the number of agencies and years, not with spending rows. Orderings that number rows
(``posicao``) run over results that are already bounded: the top N, the distinct years, or the
first five names.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscal_lake.functions import SUM_TYPE, currency_text, percent_change

DEFAULT_TOP_N = 10
DEFAULT_AGENCY_COUNT = 5

#: Most agencies a reader of the ranking can ask for.
LONGEST_RANKING = 30
#: Labels of the dashboard's headline figures and of its amounts.
HEADLINE_LABELS = {"Total Gasto": "total_gastos", "Órgãos": "agencias", "Anos com Dados": "anos"}
TOTAL_LABEL = "Total Gasto (R$)"


def headline_kpis(fact: DataFrame) -> DataFrame:
    """One row: total paid (0 when empty) with its report text, distinct agencies, distinct years."""
    return fact.agg(
        F.coalesce(F.sum("total_gastos"), F.lit(0)).cast(SUM_TYPE).alias("total_gastos"),
        F.countDistinct("orgao").alias("agencias"),
        F.countDistinct("ano").alias("anos"),
    ).select("total_gastos", currency_text("total_gastos").alias("total_texto"), "agencias", "anos")


def year_list(fact: DataFrame) -> DataFrame:
    """Distinct years, newest first; the first is the default year of the ranking."""
    years = fact.where(F.col("ano").isNotNull()).select("ano").distinct()
    newest_first = Window.orderBy(F.col("ano").desc())
    return years.withColumn("posicao", F.row_number().over(newest_first).cast("int")).select(
        "ano", "posicao", (F.col("posicao") == 1).alias("is_default")
    )


def default_agencies(fact: DataFrame, count: int = DEFAULT_AGENCY_COUNT) -> DataFrame:
    """The first ``count`` distinct agency names in code-point order, the series page's default."""
    first = fact.where(F.col("orgao").isNotNull()).select("orgao").distinct().orderBy("orgao").limit(count)
    return first.withColumn("posicao", F.row_number().over(Window.orderBy("orgao")).cast("int"))


def latest_year(fact: DataFrame) -> DataFrame:
    """One row holding the greatest non-null year of the fact."""
    return fact.agg(F.max("ano").alias("ano")).where(F.col("ano").isNotNull())


def agency_totals_in_year(fact: DataFrame, year: int | None = None) -> DataFrame:
    """``orgao, total_gastos`` for one year, summing an agency's rows across parents.

    Without a year, the latest year of the fact is used; it is joined in as a one-row side.
    """
    if year is None:
        in_year = fact.join(F.broadcast(latest_year(fact)), "ano", "left_semi")
    else:
        in_year = fact.where(F.col("ano") == F.lit(year))
    return in_year.groupBy("orgao").agg(F.sum("total_gastos").cast(SUM_TYPE).alias("total_gastos"))


def top_agencies(fact: DataFrame, year: int | None = None, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` agencies that paid most in a year; ties break by name in code-point order."""
    if n < 1:
        raise ValueError("n must be positive")
    ranking = [F.col("total_gastos").desc(), F.col("orgao").asc()]
    if year is None:
        # The first n of every year are few rows, among which those of the latest year are found.
        totals = agency_series(fact)
        first = totals.withColumn("place", F.row_number().over(Window.partitionBy("ano").orderBy(*ranking))).where(F.col("place") <= n)
        latest = F.max("ano").over(Window.partitionBy())
        top = first.withColumn("latest", latest).where("ano = latest")
    else:
        top = agency_totals_in_year(fact, year).orderBy(*ranking).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*ranking)).cast("int").alias("posicao"),
        "orgao",
        "total_gastos",
    )


def agency_series(fact: DataFrame, agencies: Sequence[str] | None = None) -> DataFrame:
    """Yearly total per agency, summed across parents; missing years are not filled.

    ``agencies`` selects names exactly; ``None`` keeps all and an empty list keeps none.
    """
    rows = fact.where(F.col("ano").isNotNull() & F.col("orgao").isNotNull())
    if agencies is not None:
        names = list(agencies)
        rows = rows.where(F.col("orgao").isin(names)) if names else rows.where(F.lit(False))
    return rows.groupBy("ano", "orgao").agg(F.sum("total_gastos").cast(SUM_TYPE).alias("total_gastos"))


def series_in_read_order(series: DataFrame) -> DataFrame:
    """The series as the evolution page reads it: by year, then agency."""
    return series.orderBy("ano", "orgao")


def _by_agency_over_years() -> Window:
    return Window.partitionBy("orgao").orderBy("ano")


def year_over_year(series: DataFrame) -> DataFrame:
    """Percentage change against the agency's previous year present, even across a gap.

    The window is partitioned by agency, so each task orders only that agency's few years.
    """
    prev_total = F.lag("total_gastos").over(_by_agency_over_years())
    return series.select(
        "ano", "orgao", "total_gastos", percent_change("total_gastos", prev_total).alias("variacao_pct")
    )


def series_gaps(series: DataFrame) -> DataFrame:
    """Agency years whose change is measured against a year that is not the previous calendar year."""
    with_prev = series.withColumn("prev_ano", F.lag("ano").over(_by_agency_over_years()))
    return with_prev.where(F.col("prev_ano") < F.col("ano") - 1).select(
        "ano", "orgao", "prev_ano", (F.col("ano") - F.col("prev_ano") - 1).alias("gap_years")
    )


def multi_parent_agencies(fact: DataFrame) -> DataFrame:
    """Agency names under two or more parents in the same year, whose totals the ranking merges."""
    return (
        fact.where(F.col("ano").isNotNull())
        .groupBy("ano", "orgao")
        .agg(
            F.countDistinct("orgao_superior").alias("n_parents"),
            F.sum("total_gastos").cast(SUM_TYPE).alias("total_gastos"),
        )
        .where(F.col("n_parents") >= 2)
    )


def year_totals(fact: DataFrame) -> DataFrame:
    """Per year: total paid, distinct agencies and fact rows."""
    return (
        fact.where(F.col("ano").isNotNull())
        .groupBy("ano")
        .agg(
            F.sum("total_gastos").cast(SUM_TYPE).alias("total_gastos"),
            F.countDistinct("orgao").alias("agencias"),
            F.count(F.lit(1)).alias("linhas"),
        )
    )


def parent_year_totals(resolved: DataFrame) -> DataFrame:
    """Per parent body and year over resolved staging rows: total, distinct agencies, rows."""
    return resolved.groupBy("orgao_superior", "ano").agg(
        F.sum("pago").cast(SUM_TYPE).alias("total_gastos"),
        F.countDistinct("orgao").alias("agencias"),
        F.count(F.lit(1)).alias("linhas"),
    )


def rankings(fact: DataFrame, n: int) -> DataFrame:
    """``ano, posicao, orgao, total_gastos``: the ``n`` agencies that paid most, for every year of the fact."""
    totals = (
        fact.where(F.col("ano").isNotNull())
        .groupBy("ano", "orgao")
        .agg(F.sum("total_gastos").cast(SUM_TYPE).alias("total_gastos"))
    )
    order = Window.partitionBy("ano").orderBy(F.col("total_gastos").desc(), F.col("orgao").asc())
    ranked = totals.withColumn("posicao", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("posicao") <= n).select("ano", "posicao", "orgao", "total_gastos")


def dashboard_figures(fact: DataFrame, n: int = LONGEST_RANKING) -> DataFrame:
    """One row for each figure of the dashboard's three pages, answered from the fact alone."""
    money = "decimal(28,2)"
    kpis = headline_kpis(fact).select(
        F.inline(
            F.array(
                *(
                    F.struct(F.lit(label).alias("rotulo"), F.col(name).cast(money).alias("valor"))
                    for label, name in HEADLINE_LABELS.items()
                )
            )
        )
    )
    start = kpis.select(F.lit("inicio").alias("pagina"), "rotulo", "valor")
    ranking = rankings(fact, n).select(
        F.lit("ranking").alias("pagina"), F.lit(TOTAL_LABEL).alias("rotulo"), "ano", "orgao", "posicao", F.col("total_gastos").alias("valor")
    )
    evolution = year_over_year(agency_series(fact)).select(
        F.lit("evolucao").alias("pagina"), F.lit(TOTAL_LABEL).alias("rotulo"), "ano", "orgao", F.col("total_gastos").alias("valor"), "variacao_pct"
    )
    figures = evolution.unionByName(ranking, allowMissingColumns=True).unionByName(start, allowMissingColumns=True)
    return figures.select("pagina", "rotulo", "ano", "orgao", "posicao", "valor", "variacao_pct")


def relabel(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Rename result columns for display."""
    return df.withColumnsRenamed(labels)


def agency_parent_share(fact: DataFrame) -> DataFrame:
    """Each fact row's share of its parent body's total in that year.

    Parent-year totals are aggregated first (one row per parent and year) and joined back, so a
    parent holding most agencies is never gathered into one window partition.
    """
    parents = fact.groupBy(F.col("orgao_superior").alias("p_parent"), F.col("ano").alias("p_ano")).agg(
        F.sum("total_gastos").alias("parent_total")
    )
    joined = fact.join(
        parents,
        F.col("orgao_superior").eqNullSafe(F.col("p_parent")) & F.col("ano").eqNullSafe(F.col("p_ano")),
    )
    return joined.select(
        "orgao",
        "orgao_superior",
        "ano",
        "total_gastos",
        (F.col("total_gastos").cast("double") / F.col("parent_total").cast("double")).alias("participacao"),
    )


def spending_concentration(series: DataFrame, stored: Callable[[DataFrame], DataFrame], share: Decimal = Decimal("0.8")) -> DataFrame:
    """The fewest agencies that together make up ``share`` of each year's total, from rows of :func:`agency_series`.

    The ranking of all years is cut into ranges of rows, which are stored. Each range is summed up, and the sums
    of those before it in a year are added to the running totals within it. So no task sees more of a
    year than one range.
    """
    ranking = [F.desc("total_gastos"), F.asc("orgao")]
    ranged = stored(series.repartitionByRange("ano", *ranking).withColumn("range", F.spark_partition_id()))
    year, earlier = Window.partitionBy("ano"), Window.partitionBy("ano").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("ano", "range").agg(F.sum("total_gastos").alias("total"), F.count(F.lit(1)).alias("rows")).select(
        "ano", "range", F.sum("total").over(year).alias("year_total"),
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("total_before"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
    )
    within = Window.partitionBy("ano", "range").orderBy(*ranking)
    so_far = F.sum("total_gastos").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = ranged.withColumns({"place": F.row_number().over(within), "so_far": so_far}).join(sums, ["ano", "range"])
    total = (F.col("total_before") + F.col("so_far")).cast(SUM_TYPE)
    placed = running.select("ano", (F.col("rows_before") + F.col("place")).cast("int").alias("posicao"), "orgao", "total_gastos", total.alias("acumulado"), F.col("year_total").cast(SUM_TYPE).alias("year_total"))
    needed = placed.where((F.col("acumulado") - F.col("total_gastos")) < F.col("year_total") * F.lit(share))
    return needed.select("ano", "posicao", "orgao", "total_gastos", "acumulado", (F.col("acumulado").cast("double") / F.col("year_total").cast("double") * 100).alias("acumulado_pct"))
