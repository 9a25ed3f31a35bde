"""What was published when: silver versions as files arrived, and the daily refreshes that read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscal_lake.functions import SUM_TYPE, snapshot_year
from fiscal_lake.operators.cleaning import SILVER_COLUMNS
from fiscal_lake.operators.marts import AliasSeed, paid_rows, with_standard_names
from fiscal_lake.operators.quality import NOT_NULL_CHECKS

#: Hour of the day, in UTC, at which the refresh runs.
REFRESH_HOUR = 6


def landed_files(bronze: DataFrame) -> DataFrame:
    """``arquivo, snapshot_year, landed_at``: a file lands, whole, when its first row does."""
    files = bronze.groupBy("arquivo").agg(F.min("landed_at").alias("landed_at"))
    return files.select("arquivo", snapshot_year("arquivo").alias("snapshot_year"), "landed_at")


def live_periods(files: DataFrame, moment: str = "landed_at") -> DataFrame:
    """``snapshot_year, arquivo, live_from, live_until``: when each file was the newest one of its year.

    A file goes live if no file with a greater name is there at its ``moment``, and until the next
    one does; ``live_until`` is null for the current one. The windows run over one row per file.
    """
    year = Window.partitionBy("snapshot_year")
    newest = F.max("arquivo").over(year.orderBy(moment).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    went_live = files.where("snapshot_year is not null").withColumn("newest", newest).where("arquivo = newest")
    return went_live.select(
        "snapshot_year", "arquivo", F.col(moment).alias("live_from"), F.lead(moment).over(year.orderBy(moment)).alias("live_until")
    )


def silver_version_history(bronze: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Every version of each year's silver, numbered in order of landing, with its rows and paid total.

    ``cleaned`` are the cleaned rows of every file, each once per file.
    """
    number = F.row_number().over(Window.partitionBy("snapshot_year").orderBy("live_from"))
    sizes = cleaned.groupBy("arquivo").agg(F.count(F.lit(1)).alias("linhas"), F.sum("pago").alias("total_pago"))
    return live_periods(landed_files(bronze)).withColumn("versao", number).join(sizes, "arquivo", "left").select(
        "snapshot_year", "versao", "arquivo", "live_from", "live_until",
        F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas"), F.coalesce("total_pago", F.lit(0)).cast(SUM_TYPE).alias("total_pago"),
    )


def next_refresh(landed_at: Column) -> Column:
    """The first refresh that finds a file which landed at this time."""
    hours = F.expr(f"interval {REFRESH_HOUR} hours")
    return F.date_trunc("day", landed_at - hours - F.expr("interval 1 microsecond")) + F.expr("interval 1 day") + hours


def uncovered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with the part of their span from ``first`` to before ``last`` that no earlier span of the same ``keys`` covers."""
    earlier = Window.partitionBy(*keys).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest("first", F.coalesce(F.max("last").over(earlier), F.col("first")))
    return rows.withColumn("first", start).where("first < last")


def running_totals(spans: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """``build`` and, for each build with a change, the change of each measure summed over the spans that hold then."""
    valued = spans.select("first", "last", *(value.alias(name) for name, value in measures.items()))
    changes = valued.select(F.explode(F.array(
        F.struct(F.col("first").alias("build"), *measures), F.struct(F.col("last").alias("build"), *((-F.col(name)).alias(name) for name in measures))
    )).alias("change")).select("change.*")
    return changes.groupBy("build").agg(*(F.sum(name).alias(name) for name in measures))


def refresh_history(bronze: DataFrame, cleaned: DataFrame, seed: AliasSeed) -> DataFrame:
    """Every build of a refresh that runs daily, from the files that had landed by then, newest first.

    A day without a new file makes no build. No build is made again: each distinct silver row, and each
    group of the fact, counts from the build that it came with to the one that it went with. So the rows are
    shuffled once, however many builds there were. Only the list of builds is ordered as a whole.

    Checks are those of the not-null report. A total of the fact is a sum of positive amounts, so the check
    for totals that aren't positive never fails here.
    """
    files = landed_files(bronze).withColumn("refreshed_at", next_refresh(F.col("landed_at")))
    builds = files.select("refreshed_at").distinct().withColumn("build", F.row_number().over(Window.orderBy("refreshed_at")))
    # Of files that come with the same build, only the greatest name of a year is read.
    arrived = files.join(builds, "refreshed_at").groupBy("snapshot_year", "build").agg(F.max("arquivo").alias("arquivo"))
    after_all = F.lit(2**31 - 1)
    periods = live_periods(arrived, "build").select("arquivo", F.col("live_from").alias("first"), F.coalesce("live_until", after_all).alias("last"))

    silver = uncovered(cleaned.join(periods, "arquivo").select(*SILVER_COLUMNS, "first", "last"), SILVER_COLUMNS)
    # Staging keeps the span of each row beside its amount.
    paid = silver.where("pago > 0")
    groups = with_standard_names(paid.select("orgao", "orgao_superior", "ano", "first", "last").distinct(), seed)
    fact = uncovered(groups, ["orgao", "orgao_superior", "ano"])

    def nulls(relation: str, counts: Column) -> dict[str, Column]:
        return {f"{relation}.{column}": (F.col(column).isNull() & counts).cast("int") for column in NOT_NULL_CHECKS[relation]}

    is_paid, always = F.col("pago") > 0, F.lit(True)
    row_measures = {"silver_rows": F.lit(1), "total_gastos": F.when(is_paid, F.col("pago")).otherwise(0), **nulls("silver", always), **nulls("staging", is_paid)}
    fact_measures = {"fact_rows": F.lit(1), **nulls("fact", always), **nulls("normalised", always)}
    checks = sorted(name for name in {**row_measures, **fact_measures} if "." in name)

    def plain(measures: dict[str, Column]) -> dict[str, Column]:
        return {name.replace(".", "__"): value for name, value in measures.items()}

    so_far = Window.orderBy("build").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changed = builds.join(running_totals(silver, plain(row_measures)), "build", "left").join(running_totals(fact, plain(fact_measures)), "build", "left")
    totals = changed.select("build", "refreshed_at", *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in plain({**row_measures, **fact_measures})))
    failed = F.array_compact(F.array(*(F.when(F.col(name.replace(".", "__")) > 0, name) for name in checks)))

    newest = builds.agg(F.max("build")).scalar()
    read = periods.select("arquivo", F.explode(F.sequence("first", F.least(F.col("last") - 1, newest))).alias("build"))
    names = read.groupBy("build").agg(F.sort_array(F.collect_list("arquivo")).alias("arquivos"))
    return totals.join(names, "build", "left").select(
        "refreshed_at", F.coalesce("arquivos", F.array().cast("array<string>")).alias("arquivos"), F.col("silver_rows").cast("bigint"),
        F.col("fact_rows").cast("bigint"), F.col("total_gastos").cast(SUM_TYPE), failed.alias("failed_checks"),
    ).orderBy(F.desc("refreshed_at"))
