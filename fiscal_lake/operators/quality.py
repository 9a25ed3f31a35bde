"""Data checks: not-null columns, positive totals, the typed schema, and totals that must agree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscal_lake.functions import SUM_TYPE, canonical_name, parse_money, parse_year
from fiscal_lake.operators.cleaning import BRONZE_COLUMNS

# Columns checked for nulls in each relation of the gold build.
NOT_NULL_CHECKS = {
    "staging": ["orgao", "pago", "ano"],
    "normalised": ["orgao"],
    "fact": ["orgao", "ano"],
    "silver": ["liquidado"],
}

# Bronze columns against the typed silver schema: expected type and whether null is allowed.
TYPED_SCHEMA_CHECKS = [
    ("ano", "int", True),
    ("orgao", "string", False),
    ("codigoOrgao", "string", True),
    ("orgaoSuperior", "string", True),
    ("codigoOrgaoSuperior", "string", True),
    ("empenhado", "decimal(18,2)", False),
    ("liquidado", "decimal(18,2)", False),
    ("pago", "decimal(18,2)", False),
]


def null_counts(relation: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """``relation, column_name, null_count, passed`` for each checked column, in one pass."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{relation} has no column(s) {missing}")
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_count").select(
        F.lit(relation).alias("relation"),
        "column_name",
        "null_count",
        (F.col("null_count") == 0).alias("passed"),
    )


def not_null_report(relations: dict[str, DataFrame], checks: dict[str, list[str]] = NOT_NULL_CHECKS) -> DataFrame:
    """Null counts of every checked column of every relation, with pass or fail."""
    parts = [null_counts(name, relations[name], cols) for name, cols in checks.items()]
    return reduce(DataFrame.unionByName, parts)


def non_positive_totals(fact: DataFrame) -> DataFrame:
    """Fact rows whose total is zero or negative; an empty result is a pass."""
    return fact.where(F.col("total_gastos") <= 0).select("orgao", "orgao_superior", "ano", "total_gastos")


def schema_report(bronze: DataFrame) -> DataFrame:
    """Per bronze column: nulls, values that fail their silver type, and violations, in one pass."""
    typed = {
        "ano": parse_year("ano"),
        "empenhado": parse_money("empenhado"),
        "liquidado": parse_money("liquidado"),
        "pago": parse_money("pago"),
    }
    aggs = []
    for name in BRONZE_COLUMNS:
        raw = F.col(name)
        aggs.append(F.count_if(raw.isNull()).alias(f"{name}__nulls"))
        failure = raw.isNotNull() & typed[name].isNull() if name in typed else F.lit(False)
        aggs.append(F.count_if(failure).alias(f"{name}__failures"))
    counts = bronze.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(kind).alias("expected_type"),
                F.lit(nullable).alias("nullable"),
                F.col(f"{name}__nulls").alias("null_count"),
                F.col(f"{name}__failures").alias("cast_failures"),
            )
            for name, kind, nullable in TYPED_SCHEMA_CHECKS
        ]
    )
    return counts.select(F.inline(rows)).withColumn(
        "violations",
        F.when(F.col("nullable"), F.lit(0)).otherwise(F.col("null_count")) + F.col("cast_failures"),
    )


def _relation_total(relation: str, df: DataFrame, amount: str) -> DataFrame:
    return df.agg(
        F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_TYPE).alias("total"),
        F.count(F.lit(1)).alias("rows"),
    ).select(F.lit(relation).alias("relation"), "total", "rows")


def reconciliation(staging: DataFrame, normalised: DataFrame, fact: DataFrame, dimension: DataFrame, kpis: DataFrame) -> DataFrame:
    """Totals of staging, normalised rows, fact, dimension and headline figures, each against staging."""
    parts = [
        _relation_total("staging", staging, "pago"),
        _relation_total("normalised", normalised, "pago"),
        _relation_total("fact", fact, "total_gastos"),
        _relation_total("dimension", dimension, "total_historico"),
        kpis.select(
            F.lit("kpi").alias("relation"),
            F.col("total_gastos").cast(SUM_TYPE).alias("total"),
            F.lit(1).cast("bigint").alias("rows"),
        ),
    ]
    totals = reduce(DataFrame.unionByName, parts)
    staging_total = F.max(F.when(F.col("relation") == "staging", F.col("total"))).over(Window.partitionBy())
    return totals.withColumn("matches", F.col("total") == staging_total)


def fact_dimension_key_mismatch(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Fact (agency, parent) pairs that no dimension row carries exactly, with their dimension key."""
    keys = fact.select("orgao", "orgao_superior").distinct()
    dim_keys = dimension.select(F.col("orgao").alias("d_orgao"), F.col("orgao_superior").alias("d_parent"))
    unmatched = keys.join(
        dim_keys,
        (keys["orgao"] == dim_keys["d_orgao"]) & keys["orgao_superior"].eqNullSafe(dim_keys["d_parent"]),
        "left_anti",
    )
    return unmatched.select("orgao", "orgao_superior", canonical_name("orgao").alias("dimension_orgao"))


def paid_over_verified(silver: DataFrame) -> DataFrame:
    """Per parent body and year: silver rows that paid more than was verified as due, and the excess.

    Paying above the verified amount happens in real data (earlier commitments paid late), so
    this is a report to watch, not a rule that drops rows.
    """
    over = silver.where(F.col("pago") > F.col("liquidado"))
    return over.groupBy("orgao_superior", "ano").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.sum(F.col("pago") - F.col("liquidado")).cast(SUM_TYPE).alias("excesso"),
    )
