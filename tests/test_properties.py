"""Properties: parsing inverts formatting, joins keep rows, results ignore partitioning."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fiscal_lake.functions import parse_money
from fiscal_lake.operators import marts, reports
from fiscal_lake.plans.marts import load_alias_seed
from fiscal_lake.plans.silver import silver_rows


def brazilian(amount: Decimal) -> str:
    sign = "-" if amount < 0 else ""
    whole, cents = f"{abs(amount):.2f}".split(".")
    groups = []
    while whole:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    return f"{sign}{'.'.join(groups)},{cents}"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.decimals(min_value=Decimal("-9999999999999999.99"), max_value=Decimal("9999999999999999.99"), places=2), min_size=1, max_size=40))
def test_parsing_inverts_formatting(spark, amounts):
    df = spark.createDataFrame([(brazilian(a), a) for a in amounts], "t string, v decimal(18,2)")
    assert df.where(~parse_money("t").eqNullSafe(F.col("v"))).count() == 0


def test_alias_join_keeps_every_staging_row(spark, sf_dir):
    staging = marts.paid_rows(silver_rows(spark, sf_dir))
    resolved = marts.resolve_aliases(staging, load_alias_seed(spark, sf_dir))
    assert resolved.count() == staging.count()
    assert resolved.agg(F.sum("pago")).first()[0] == staging.agg(F.sum("pago")).first()[0]


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    staging = marts.paid_rows(silver_rows(spark, sf_dir))
    seed = load_alias_seed(spark, sf_dir)

    def fact_of(frame):
        fact = marts.agency_year_fact(marts.resolve_aliases(frame, seed))
        return Counter(tuple(r) for r in fact.collect()), reports.top_agencies(fact).collect()

    one = fact_of(staging.coalesce(1))
    many = fact_of(staging.repartition(13, "pago"))
    assert one == many
