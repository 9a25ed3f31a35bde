"""The parent-body catalogue: valid codes, the download work list, and listing conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscal_lake.functions import marks_invalid

# The year the spending download asks for when none is given.
DEFAULT_FETCH_YEARS = (2024,)


def valid_codes(catalogue: DataFrame) -> DataFrame:
    """Codes whose description does not mark them invalid; repeats kept, text exact."""
    return catalogue.where(~marks_invalid("descricao")).select("codigo")


def fetch_keys(catalogue: DataFrame, years: Sequence[int] = DEFAULT_FETCH_YEARS) -> DataFrame:
    """The download work list: each distinct valid code for each requested year.

    The requested years are a short parameter list, expanded per code with ``explode``.
    """
    year_values = F.array(*[F.lit(int(y)) for y in years]) if years else F.array().cast("array<int>")
    return (
        valid_codes(catalogue)
        .select(F.explode(year_values).alias("ano"), "codigo")
        .distinct()
    )


def code_conflicts(catalogue: DataFrame) -> DataFrame:
    """Codes listed with two or more distinct descriptions, compared exactly."""
    return (
        catalogue.groupBy("codigo")
        .agg(
            F.countDistinct("descricao").alias("n_descricoes"),
            F.array_sort(F.collect_set("descricao")).alias("descricoes"),
        )
        .where(F.col("n_descricoes") >= 2)
    )
