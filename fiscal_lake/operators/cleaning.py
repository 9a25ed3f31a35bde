"""Bronze to silver: rename, type, drop rows missing critical values, deduplicate.

The order matters: amounts are parsed before the null filter, so unreadable money drops its row,
and names are normalised before deduplication, so rows that differ only in name case or
surrounding spaces collapse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscal_lake.functions import parse_money, parse_year, trimmed_upper

# Bronze text columns, in file order.
BRONZE_COLUMNS = [
    "ano",
    "orgao",
    "codigoOrgao",
    "orgaoSuperior",
    "codigoOrgaoSuperior",
    "empenhado",
    "liquidado",
    "pago",
]

# Bronze names to silver snake case.
RENAMES = {
    "codigoOrgao": "codigo_orgao",
    "orgaoSuperior": "orgao_superior",
    "codigoOrgaoSuperior": "codigo_orgao_superior",
}

SILVER_COLUMNS = [
    "ano",
    "orgao",
    "codigo_orgao",
    "orgao_superior",
    "codigo_orgao_superior",
    "empenhado",
    "liquidado",
    "pago",
]

SILVER_SCHEMA = (
    "ano int, orgao string, codigo_orgao string, orgao_superior string, codigo_orgao_superior string, "
    "empenhado decimal(18,2), liquidado decimal(18,2), pago decimal(18,2)"
)

MONEY_COLUMNS = ["empenhado", "liquidado", "pago"]

# A row without any of these after typing is dropped from silver.
CRITICAL_COLUMNS = ["orgao", "empenhado", "liquidado", "pago"]


def typed_columns(present: list[str] | None = None) -> list[Column]:
    """The eight silver columns computed from bronze text columns.

    A bronze column missing from ``present`` (a batch whose records never carried that key)
    reads as null text.
    """

    def text(name: str) -> Column:
        return F.col(name) if present is None or name in present else F.lit(None).cast("string")

    return [
        parse_year(text("ano")).alias("ano"),
        trimmed_upper(text("orgao")).alias("orgao"),
        text("codigoOrgao").alias("codigo_orgao"),
        trimmed_upper(text("orgaoSuperior")).alias("orgao_superior"),
        text("codigoOrgaoSuperior").alias("codigo_orgao_superior"),
        parse_money(text("empenhado")).alias("empenhado"),
        parse_money(text("liquidado")).alias("liquidado"),
        parse_money(text("pago")).alias("pago"),
    ]


def type_bronze(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename and type bronze rows; nothing is dropped. ``keep`` columns are carried in front."""
    return bronze.select(*[F.col(c) for c in keep], *typed_columns(bronze.columns))


#: An amount written with a decimal point: no comma, and one or two digits behind a single point.
_POINTED_AMOUNT = r"^[+-]?[0-9]+\.[0-9]{1,2}\z"


def with_decimal_points(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose amounts like ``1234.56`` have a decimal comma instead, so that they aren't read as 123456."""
    amounts = {c: F.when(F.trim(c).rlike(_POINTED_AMOUNT), F.translate(c, ".", ",")).otherwise(F.col(c)) for c in MONEY_COLUMNS}
    return bronze.withColumns(amounts)


def critical_null(prefix: str = "") -> Column:
    """True when a typed row misses a name or an amount."""
    cond = F.lit(False)
    for c in CRITICAL_COLUMNS:
        cond = cond | F.col(prefix + c).isNull()
    return cond


def drop_critical_nulls(typed: DataFrame) -> DataFrame:
    """Keep typed rows that have a name and all three amounts; null year or parent survive."""
    return typed.dropna(subset=CRITICAL_COLUMNS)


def rejection_reason() -> Column:
    """The first critical column that is null after typing, in silver column order."""
    reason = F.lit(None).cast("string")
    for c in reversed(CRITICAL_COLUMNS):
        reason = F.when(F.col(c).isNull(), F.lit(c)).otherwise(reason)
    return reason


def dedupe(typed: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Keep one copy of rows equal in every silver column (and ``extra_keys``).

    Planned as a partial aggregate, so copies collapse on the map side before the shuffle and a
    heavily repeated row never lands whole on one reducer.
    """
    return typed.dropDuplicates([*extra_keys, *SILVER_COLUMNS])


def clean(bronze_rows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows to silver rows: type, drop critical nulls, deduplicate."""
    typed = type_bronze(bronze_rows, keep=extra_keys)
    return dedupe(drop_critical_nulls(typed), extra_keys).select(*extra_keys, *SILVER_COLUMNS)
