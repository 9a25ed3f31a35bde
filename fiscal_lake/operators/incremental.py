"""Incremental silver and fact: merge snapshot files by year, refresh only the fact years they change.

Silver is kept per snapshot year (the year a file was downloaded for): each year's live version
is the cleaned rows of its newest file. Merging a file replaces its year only when the file is
newer than the live one, so late or repeated files change nothing. The fact is kept per row
year and only the years whose silver rows changed are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscal_lake.operators import cleaning, marts, snapshots
from fiscal_lake.operators.cleaning import SILVER_COLUMNS, SILVER_SCHEMA
from fiscal_lake.sinks.versioned import VERSION, KeyedVersions

SILVER_KEY = "snapshot_year"
FACT_KEY = "ano"
FACT_SCHEMA = (
    "orgao string, orgao_superior string, total_gastos decimal(28,2), qtd_pagamentos bigint, "
    "ticket_medio double, menor_pagamento decimal(18,2), maior_pagamento decimal(18,2)"
)


@dataclass
class Merge:
    """What a merge changed: snapshot years replaced (previous file or None, new file) and
    snapshot years whose live file received another part."""

    replaced: dict[int, tuple[str | None, str]]
    extended: dict[int, str] = field(default_factory=dict)

    @property
    def changed(self) -> bool:
        return bool(self.replaced or self.extended)


def merge_snapshots(
    store: KeyedVersions, bronze_rows: DataFrame, part: str = "0", before_live: Callable[[Merge], None] | None = None
) -> Merge:
    """Merge bronze rows of one or more snapshot files into the silver store.

    For each snapshot year the newest file among ``bronze_rows`` replaces the year's live
    version when its name is greater, and is added as another part when it is the live file
    itself (a large file arriving in pieces); an older file changes nothing. ``part`` names this
    piece, so merging the same piece again rewrites it. The decision uses one row per year; only
    the chosen files' rows are cleaned and written. ``before_live`` is called with the merge when
    its rows are written but readers still see the versions before.
    """
    candidates = {r["snapshot_year"]: r["arquivo"] for r in snapshots.latest_files(bronze_rows).collect()}
    live = store.current_versions()
    winners = {y: f for y, f in candidates.items() if live.get(y) is None or f > live[y]}
    extended = {y: f for y, f in candidates.items() if live.get(y) == f}
    chosen_files = [*winners.values(), *extended.values()]
    if not chosen_files:
        return Merge({})
    chosen = bronze_rows.where(F.col("arquivo").isin(chosen_files))
    cleaned = cleaning.clean(chosen, extra_keys=("arquivo",)).select(
        snapshots.snapshot_year("arquivo").alias(SILVER_KEY),
        F.col("arquivo").alias(VERSION),
        *SILVER_COLUMNS,
    )
    store.write_rows(cleaned, part)
    merge = Merge({y: (live.get(y), f) for y, f in winners.items()}, extended)
    if before_live is not None:
        before_live(merge)
    store.point(winners)
    return merge


def read_silver_store(store: KeyedVersions) -> DataFrame:
    """Live silver rows; one copy of rows equal across snapshot years, as in a full rebuild."""
    return store.read(SILVER_SCHEMA).select(*SILVER_COLUMNS).dropDuplicates()


def affected_fact_years(store: KeyedVersions, merge: Merge) -> list[int | None]:
    """Row years present in replaced versions, their replacements, or extended versions."""
    if not merge.changed:
        return []
    rows = store.spark.read.parquet(store.rows_path)
    touched = F.lit(False)
    for year, (old, new) in merge.replaced.items():
        versions = [v for v in (old, new) if v is not None]
        touched = touched | ((F.col(SILVER_KEY) == year) & F.col(VERSION).isin(versions))
    for year, version in merge.extended.items():
        touched = touched | ((F.col(SILVER_KEY) == year) & (F.col(VERSION) == version))
    return sorted({r["ano"] for r in rows.where(touched).select("ano").distinct().collect()}, key=lambda y: (y is None, y))


def _year_condition(years: list[int | None]):
    wanted = [y for y in years if y is not None]
    cond = F.col("ano").isin(wanted) if wanted else F.lit(False)
    return cond | F.col("ano").isNull() if any(y is None for y in years) else cond


def silver_for_years(store: KeyedVersions, years: list[int | None]) -> DataFrame:
    """Live silver rows of the given row years, reading only the snapshot years that hold them.

    A scan of two columns (snapshot year and row year) finds the snapshot-year folders that hold
    any of the years; the full rows are then read from those folders only. Rows equal across
    snapshot years are still removed, since every copy of a row of these years is read.
    """
    live = store.read(SILVER_SCHEMA)
    holding = [
        r[SILVER_KEY]
        for r in live.where(_year_condition(years)).select(SILVER_KEY).distinct().collect()
    ]
    pruned = live.where(F.col(SILVER_KEY).isin(holding)) if holding else live.where(F.lit(False))
    return pruned.where(_year_condition(years)).select(*SILVER_COLUMNS).dropDuplicates()


def fact_rows_for_years(silver: DataFrame, seed: marts.AliasSeed, years: list[int | None]) -> DataFrame:
    """Fact rows of the given row years, recomputed from live silver (whole or already pruned)."""
    staging = marts.paid_rows(silver.where(_year_condition(years)))
    return marts.agency_year_fact(marts.resolve_aliases(staging, seed))


def refresh_fact(fact_store: KeyedVersions, silver: DataFrame, seed: marts.AliasSeed, years: list[int | None], version: str) -> None:
    """Replace the stored fact rows of ``years`` with rows recomputed from silver; other years stay."""
    if not years:
        return
    rows = fact_rows_for_years(silver, seed, years).withColumn(VERSION, F.lit(version))
    fact_store.write_rows(rows)
    fact_store.point({y: version for y in years})


def read_fact_store(fact_store: KeyedVersions) -> DataFrame:
    """The live stored fact."""
    return fact_store.read(FACT_SCHEMA).select(*marts.FACT_COLUMNS)
