"""A hot key and a heavily copied row: results stay whole and equal to a brute-force count."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from fiscal_lake.operators import cleaning, marts, snapshots
from fiscal_lake.operators.cleaning import BRONZE_COLUMNS

ROWS = 30_000


def skewed_bronze(spark):
    # Invented rows: a third under one parent, agency and year; one row copied 5,000 times.
    ids = spark.range(ROWS).withColumn("hot", F.col("id") % 3 == 0)
    copied = spark.range(5_000).select(F.lit(-1).cast("bigint").alias("id"), F.lit(True).alias("hot"))
    rows = ids.unionByName(copied)
    year = F.when(F.col("hot"), F.lit("2024")).otherwise((F.lit(2016) + F.col("id") % 9).cast("string"))
    return rows.select(
        F.concat(F.lit("gastos_"), year, F.lit("_20250101_060000.csv")).alias("arquivo"),
        F.lit(dt.datetime(2025, 1, 1)).cast("timestamp").alias("landed_at"),
        year.alias("ano"),
        F.when(F.col("hot"), F.lit("Agência Quente")).otherwise(F.concat(F.lit("Agência "), (F.col("id") % 97).cast("string"))).alias("orgao"),
        F.when(F.col("id") < 0, F.lit("1")).otherwise(F.col("id").cast("string")).alias("codigoOrgao"),
        F.when(F.col("hot"), F.lit("Pasta Quente")).otherwise(F.lit("Pasta Fria")).alias("orgaoSuperior"),
        F.lit("042000").alias("codigoOrgaoSuperior"),
        F.lit("1,00").alias("empenhado"),
        F.lit("1,00").alias("liquidado"),
        F.when(F.col("id") < 0, F.lit("7,00")).otherwise(F.format_string("%d,%02d", F.col("id") % 1000, F.col("id") % 100)).alias("pago"),
    ).select("arquivo", "landed_at", *BRONZE_COLUMNS)


def test_fact_under_skew_matches_brute_force(spark):
    bronze = skewed_bronze(spark)
    silver = cleaning.clean(snapshots.snapshot_rows(bronze))
    seed = marts.AliasSeed(spark.createDataFrame([], "nome_variante string, nome_padrao string"))
    fact = {(r["orgao"], r["orgao_superior"], r["ano"]): r for r in marts.agency_year_fact(
        marts.resolve_aliases(marts.paid_rows(silver), seed)).collect()}

    expected = defaultdict(lambda: [Decimal(0), 0])
    seen = set()
    for r in bronze.collect():
        pago = Decimal(r["pago"].replace(",", "."))
        key = (r["orgao"].upper(), r["orgaoSuperior"].upper(), int(r["ano"]))
        row = (*key, r["codigoOrgao"], pago)
        if row in seen or pago <= 0:
            continue
        seen.add(row)
        expected[key][0] += pago
        expected[key][1] += 1
    assert set(fact) == set(expected)
    for key, (total, n) in expected.items():
        assert (fact[key]["total_gastos"], fact[key]["qtd_pagamentos"]) == (total, n)
    hot = fact[("AGÊNCIA QUENTE", "PASTA QUENTE", 2024)]
    assert hot["qtd_pagamentos"] == expected[("AGÊNCIA QUENTE", "PASTA QUENTE", 2024)][1] > ROWS // 3 - 100
