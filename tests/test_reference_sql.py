"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from fiscal_lake.plans import  marts, silver
from tests.compare import assert_same_rows

ORDERED = {
    "top_agencies": (marts.top_agencies, marts.TOP_AGENCIES_SQL),
    "latest_year_top10_from_bronze": (marts.latest_year_top10_from_bronze, marts.TOP_AGENCIES_SQL),
    "default_agencies": (marts.default_agencies, marts.DEFAULT_AGENCIES_SQL),
    "agency_dimension": (marts.agency_dimension, marts.AGENCY_DIMENSION_SQL),
    "agency_series": (marts.agency_series, marts.AGENCY_SERIES_SQL),
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_matches_reference_sql_in_order(name, spark, sf_dir, duck):
    job, sql = ORDERED[name]
    assert_same_rows(job(spark, sf_dir), duck, sql, ordered=True)
