"""Gold jobs: staging, aliases, the agency-year fact, the agency dimension, and the dashboard questions."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscal_lake.operators import marts, quality, reports
from fiscal_lake.plans.silver import silver_rows
from fiscal_lake.plans.sql_fragments import FACT_COLUMNS_SQL, MARTS_CTES_SQL, canonical_sql, money_sql, year_sql
from fiscal_lake.session import dataset_dir
from fiscal_lake.sinks.versioned import PublishedTable
from fiscal_lake.sources.tables import read_alias_seed, read_bronze

log = logging.getLogger(__name__)


@dataclass
class Gold:
    """The relations of one gold build, as lazy plans over the same silver."""

    silver: DataFrame
    staging: DataFrame
    normalised: DataFrame
    fact: DataFrame
    dimension: DataFrame


def load_alias_seed(spark: SparkSession, tables_dir: str) -> marts.AliasSeed:
    """The alias seed; fails with ``AliasSeedError`` on a repeated variant, before any job uses it."""
    return marts.AliasSeed(read_alias_seed(spark, tables_dir)).validate()


def gold(spark: SparkSession, tables_dir: str, silver: DataFrame | None = None) -> Gold:
    """Staging, normalised rows, fact and dimension over silver (the per-year rule by default)."""
    silver = silver if silver is not None else silver_rows(spark, tables_dir)
    staging = marts.paid_rows(silver)
    normalised = marts.resolve_aliases(staging, load_alias_seed(spark, tables_dir))
    return Gold(
        silver=silver,
        staging=staging,
        normalised=normalised,
        fact=marts.agency_year_fact(normalised),
        dimension=marts.agency_dimension(normalised),
    )


def register_views(g: Gold, prefix: str = "") -> list[str]:
    """Expose silver, staging and normalised rows, fact and dimension as temporary views.

    Views are plans, not copies: a query over a view re-reads its inputs, as a database view does.
    """
    views = {"silver": g.silver, "staging": g.staging, "normalised": g.normalised, "fact": g.fact, "dimension": g.dimension}
    for name, frame in views.items():
        frame.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in views]


def paid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging: silver rows with a positive paid amount."""
    return marts.paid_rows(silver_rows(spark, tables_dir))


PAID_ROWS_SQL = f"WITH {MARTS_CTES_SQL} SELECT orgao_superior, orgao, pago, ano FROM staging"


def resolve_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows with seed variants replaced by their standard name."""
    return gold(spark, tables_dir).normalised


RESOLVE_ALIASES_SQL = f"WITH {MARTS_CTES_SQL} SELECT orgao_superior, orgao, pago, ano FROM normalised"


def alias_seed_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the alias seed; returns, per variant, its rows, its distinct standard names and whether it is unique.

    A repeated variant fails the load: the stored seed stays as it was, and the report tells why.
    """
    try:
        store_alias_seed(spark, tables_dir)
    except marts.AliasSeedError as error:
        log.error("alias seed not loaded: %s", error)
    return marts.seed_check(read_alias_seed(spark, tables_dir))


def store_alias_seed(spark: SparkSession, tables_dir: str) -> PublishedTable:
    """Replace the stored seed table; fails with ``AliasSeedError``, storing nothing, on a repeated variant."""
    seed = load_alias_seed(spark, tables_dir)
    stored = PublishedTable(spark, f"{dataset_dir(spark, tables_dir)}/alias_seed")
    stored.publish(seed.frame, uuid.uuid4().hex)
    return stored


def budget_execution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each year's budget was committed, verified and paid, per agency, parent body and year."""
    silver = silver_rows(spark, tables_dir)
    return marts.budget_execution(marts.with_standard_names(silver, load_alias_seed(spark, tables_dir)))


BUDGET_EXECUTION_SQL = f"""WITH {MARTS_CTES_SQL},
named AS (
  SELECT s.ano, s.orgao_superior, COALESCE(a.nome_padrao, s.orgao) AS orgao, s.empenhado, s.liquidado, s.pago
  FROM silver s LEFT JOIN alias_seed a ON s.orgao = a.nome_variante
),
levels AS (
  SELECT 'orgao' AS nivel, ano, orgao_superior, orgao, sum(empenhado) AS e, sum(liquidado) AS l, sum(pago) AS p FROM named GROUP BY ALL
  UNION ALL
  SELECT 'orgao_superior', ano, orgao_superior, NULL, sum(empenhado), sum(liquidado), sum(pago) FROM named GROUP BY ALL
  UNION ALL
  SELECT 'ano', ano, NULL, NULL, sum(empenhado), sum(liquidado), sum(pago) FROM named GROUP BY ALL
)
SELECT nivel, ano, orgao_superior, orgao, CAST(e AS DECIMAL(28,2)) AS empenhado, CAST(l AS DECIMAL(28,2)) AS liquidado,
       CAST(p AS DECIMAL(28,2)) AS pago, CAST(e - l AS DECIMAL(28,2)) AS a_liquidar, CAST(l - p AS DECIMAL(28,2)) AS a_pagar,
       CASE WHEN e <> 0 THEN CAST(p AS DOUBLE) / CAST(e AS DOUBLE) * 100 END AS execucao_pct
FROM levels
"""


ALIAS_SEED_CHECK_SQL = """
SELECT nome_variante, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT nome_padrao) AS BIGINT) AS n_padroes, count(*) = 1 AS ok
FROM alias_seed GROUP BY nome_variante
"""


def agency_year_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agency-year fact over resolved staging rows."""
    return gold(spark, tables_dir).fact


AGENCY_YEAR_FACT_SQL = f"WITH {MARTS_CTES_SQL} SELECT {FACT_COLUMNS_SQL} FROM fact"


def agency_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agency dimension, read in its order: lifetime total descending, then name and parent."""
    return marts.dimension_in_read_order(gold(spark, tables_dir).dimension)


AGENCY_DIMENSION_SQL = f"""WITH {MARTS_CTES_SQL}
SELECT orgao, orgao_superior, anos_com_dados, primeiro_ano, ultimo_ano, total_historico FROM dimension
ORDER BY total_historico DESC, orgao, orgao_superior
"""


def parent_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parent body and year: total paid, distinct agencies, rows."""
    return reports.parent_year_totals(gold(spark, tables_dir).normalised)


PARENT_YEAR_TOTALS_SQL = f"""WITH {MARTS_CTES_SQL}
SELECT orgao_superior, ano, CAST(sum(pago) AS DECIMAL(28,2)) AS total_gastos,
       CAST(count(DISTINCT orgao) AS BIGINT) AS agencias, CAST(count(*) AS BIGINT) AS linhas
FROM normalised GROUP BY orgao_superior, ano
"""


# --- dashboard questions ------------------------------------------------------------------------


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total paid with its report text, distinct agencies and distinct years."""
    return reports.headline_kpis(gold(spark, tables_dir).fact)


HEADLINE_KPIS_SQL = f"""WITH {MARTS_CTES_SQL}
SELECT CAST(COALESCE(sum(total_gastos), 0) AS DECIMAL(28,2)) AS total_gastos,
       'R$ ' || format('{{:,.2f}}', CAST(COALESCE(sum(total_gastos), 0) AS DECIMAL(28,2))) AS total_texto,
       CAST(count(DISTINCT orgao) AS BIGINT) AS agencias, CAST(count(DISTINCT ano) AS BIGINT) AS anos
FROM fact
"""


def year_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years of the fact, newest first; the first is the ranking's default."""
    return reports.year_list(gold(spark, tables_dir).fact)


YEAR_LIST_SQL = f"""WITH {MARTS_CTES_SQL}
SELECT ano, CAST(row_number() OVER (ORDER BY ano DESC) AS INTEGER) AS posicao,
       row_number() OVER (ORDER BY ano DESC) = 1 AS is_default
FROM (SELECT DISTINCT ano FROM fact WHERE ano IS NOT NULL)
"""


def default_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five agency names in code-point order."""
    return reports.default_agencies(gold(spark, tables_dir).fact)


DEFAULT_AGENCIES_SQL = f"""WITH {MARTS_CTES_SQL}
SELECT orgao, CAST(row_number() OVER (ORDER BY orgao) AS INTEGER) AS posicao
FROM (SELECT DISTINCT orgao FROM fact WHERE orgao IS NOT NULL ORDER BY orgao LIMIT 5)
"""


def top_agencies(spark: SparkSession, tables_dir: str, year: int | None = None, n: int = reports.DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` agencies that paid most in ``year`` (default: the latest year)."""
    return reports.top_agencies(gold(spark, tables_dir).fact, year=year, n=n)


TOP_AGENCIES_SQL = f"""WITH {MARTS_CTES_SQL},
totals AS (
  SELECT orgao, CAST(sum(total_gastos) AS DECIMAL(28,2)) AS total_gastos
  FROM fact WHERE ano = (SELECT max(ano) FROM fact) GROUP BY orgao
)
SELECT CAST(row_number() OVER (ORDER BY total_gastos DESC, orgao) AS INTEGER) AS posicao,
       orgao, total_gastos
FROM totals ORDER BY total_gastos DESC, orgao LIMIT 10
"""


def latest_year_top10_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end, raw bronze to ranking: the ten agencies that paid most in the latest year."""
    return reports.top_agencies(gold(spark, tables_dir).fact, year=None, n=10)


def agency_series(spark: SparkSession, tables_dir: str, agencies: Sequence[str] | None = None) -> DataFrame:
    """Yearly total per agency across parents, for the selected agencies (default all)."""
    return reports.series_in_read_order(reports.agency_series(gold(spark, tables_dir).fact, agencies))


AGENCY_SERIES_SQL = f"WITH {MARTS_CTES_SQL} SELECT ano, orgao, total_gastos FROM series ORDER BY ano, orgao"


def year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage change of each agency's yearly total against its previous year present."""
    return reports.year_over_year(reports.agency_series(gold(spark, tables_dir).fact))


YEAR_OVER_YEAR_SQL = f"""WITH {MARTS_CTES_SQL},
with_prev AS (
  SELECT *, lag(total_gastos) OVER (PARTITION BY orgao ORDER BY ano) AS prev FROM series
)
SELECT ano, orgao, total_gastos,
       CASE WHEN prev <> 0 THEN
         round_even((CAST(total_gastos AS DOUBLE) / CAST(prev AS DOUBLE) - 1.0) * 100.0 * 100.0, 0) / 100.0
       END AS variacao_pct
FROM with_prev
"""


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency years whose previous year present is not the previous calendar year."""
    return reports.series_gaps(reports.agency_series(gold(spark, tables_dir).fact))


SERIES_GAPS_SQL = f"""WITH {MARTS_CTES_SQL},
with_prev AS (SELECT ano, orgao, lag(ano) OVER (PARTITION BY orgao ORDER BY ano) AS prev_ano FROM series)
SELECT ano, orgao, prev_ano, CAST(ano - prev_ano - 1 AS INTEGER) AS gap_years
FROM with_prev WHERE prev_ano < ano - 1
"""


def multi_parent_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency names under two or more parents in one year."""
    return reports.multi_parent_agencies(gold(spark, tables_dir).fact)


MULTI_PARENT_AGENCIES_SQL = f"""WITH {MARTS_CTES_SQL}
SELECT ano, orgao, CAST(count(DISTINCT orgao_superior) AS BIGINT) AS n_parents,
       CAST(sum(total_gastos) AS DECIMAL(28,2)) AS total_gastos
FROM fact WHERE ano IS NOT NULL GROUP BY ano, orgao HAVING count(DISTINCT orgao_superior) >= 2
"""


def year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: total paid, distinct agencies and fact rows."""
    return reports.year_totals(gold(spark, tables_dir).fact)


YEAR_TOTALS_SQL = f"""WITH {MARTS_CTES_SQL}
SELECT ano, CAST(sum(total_gastos) AS DECIMAL(28,2)) AS total_gastos,
       CAST(count(DISTINCT orgao) AS BIGINT) AS agencias, CAST(count(*) AS BIGINT) AS linhas
FROM fact WHERE ano IS NOT NULL GROUP BY ano
"""


# --- data checks --------------------------------------------------------------------------------


def not_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the checked columns of staging, normalised rows, fact and silver."""
    g = gold(spark, tables_dir)
    return quality.not_null_report(
        {"staging": g.staging, "normalised": g.normalised, "fact": g.fact, "silver": g.silver}
    )


NOT_NULL_REPORT_SQL = f"""WITH {MARTS_CTES_SQL},
counts AS (
  SELECT 'staging' AS relation, 'orgao' AS column_name, count(*) FILTER (WHERE orgao IS NULL) AS n FROM staging
  UNION ALL SELECT 'staging', 'pago', count(*) FILTER (WHERE pago IS NULL) FROM staging
  UNION ALL SELECT 'staging', 'ano', count(*) FILTER (WHERE ano IS NULL) FROM staging
  UNION ALL SELECT 'normalised', 'orgao', count(*) FILTER (WHERE orgao IS NULL) FROM normalised
  UNION ALL SELECT 'fact', 'orgao', count(*) FILTER (WHERE orgao IS NULL) FROM fact
  UNION ALL SELECT 'fact', 'ano', count(*) FILTER (WHERE ano IS NULL) FROM fact
  UNION ALL SELECT 'silver', 'liquidado', count(*) FILTER (WHERE liquidado IS NULL) FROM silver
)
SELECT relation, column_name, CAST(n AS BIGINT) AS null_count, n = 0 AS passed FROM counts
"""


def non_positive_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose total is zero or negative; empty is a pass."""
    return quality.non_positive_totals(gold(spark, tables_dir).fact)


NON_POSITIVE_TOTALS_SQL = f"""WITH {MARTS_CTES_SQL}
SELECT orgao, orgao_superior, ano, total_gastos FROM fact WHERE total_gastos <= 0
"""


def fact_dimension_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of staging, normalised rows, fact, dimension and headline figures against staging."""
    g = gold(spark, tables_dir)
    return quality.reconciliation(g.staging, g.normalised, g.fact, g.dimension, reports.headline_kpis(g.fact))


FACT_DIMENSION_RECONCILIATION_SQL = f"""WITH {MARTS_CTES_SQL},
totals AS (
  SELECT 'staging' AS relation, CAST(COALESCE(sum(pago), 0) AS DECIMAL(28,2)) AS total, count(*) AS rows FROM staging
  UNION ALL SELECT 'normalised', CAST(COALESCE(sum(pago), 0) AS DECIMAL(28,2)), count(*) FROM normalised
  UNION ALL SELECT 'fact', CAST(COALESCE(sum(total_gastos), 0) AS DECIMAL(28,2)), count(*) FROM fact
  UNION ALL SELECT 'dimension', CAST(COALESCE(sum(total_historico), 0) AS DECIMAL(28,2)), count(*) FROM dimension
  UNION ALL SELECT 'kpi', CAST(COALESCE(sum(total_gastos), 0) AS DECIMAL(28,2)), 1 FROM fact
)
SELECT relation, total, CAST(rows AS BIGINT) AS rows,
       total = (SELECT total FROM totals WHERE relation = 'staging') AS matches
FROM totals
"""


def fact_dimension_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact (agency, parent) pairs that the dimension carries under a canonical name instead."""
    g = gold(spark, tables_dir)
    return quality.fact_dimension_key_mismatch(g.fact, g.dimension)


FACT_DIMENSION_KEY_MISMATCH_SQL = f"""WITH {MARTS_CTES_SQL}
SELECT DISTINCT f.orgao, f.orgao_superior, {canonical_sql('f.orgao')} AS dimension_orgao
FROM fact f
WHERE NOT EXISTS (
  SELECT 1 FROM dimension d WHERE d.orgao = f.orgao AND d.orgao_superior IS NOT DISTINCT FROM f.orgao_superior
)
"""


def approx_payment_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of paid amounts per year over staging rows.

    ``percentile_approx`` keeps a bounded sketch per year and task and merges them, so a year
    holding most rows never gathers its values into one place. The default accuracy bounds the
    rank error at 1/10,000 of the rows.
    """
    staging = marts.paid_rows(silver_rows(spark, tables_dir))
    probs = [0.25, 0.5, 0.75, 0.99]
    q = F.percentile_approx(F.col("pago").cast("double"), probs, accuracy)
    return (
        staging.where(F.col("ano").isNotNull())
        .groupBy("ano")
        .agg(q.alias("q"))
        .select("ano", *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])])
    )


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze against the typed silver schema: per column, nulls, cast failures and violations."""
    return quality.schema_report(read_bronze(spark, tables_dir))


def _schema_report_row(column: str, kind: str, nullable: bool, typed: str | None) -> str:
    failures = f"count(*) FILTER (WHERE {column} IS NOT NULL AND ({typed}) IS NULL)" if typed else "0"
    nulls = f"count(*) FILTER (WHERE {column} IS NULL)"
    violations = f"{failures}" if nullable else f"{nulls} + {failures}"
    return (
        f"SELECT '{column}' AS column_name, '{kind}' AS expected_type, {str(nullable).lower()} AS nullable, "
        f"CAST({nulls} AS BIGINT) AS null_count, CAST({failures} AS BIGINT) AS cast_failures, "
        f"CAST({violations} AS BIGINT) AS violations FROM spend_bronze"
    )


SCHEMA_REPORT_SQL = "\nUNION ALL\n".join(
    _schema_report_row(
        name,
        kind,
        nullable,
        year_sql(name) if kind == "int" else money_sql(name) if kind.startswith("decimal") else None,
    )
    for name, kind, nullable in quality.TYPED_SCHEMA_CHECKS
)


def agency_parent_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agency's share of its parent body's paid total per year."""
    return reports.agency_parent_share(gold(spark, tables_dir).fact)


AGENCY_PARENT_SHARE_SQL = f"""WITH {MARTS_CTES_SQL},
parents AS (SELECT orgao_superior, ano, sum(total_gastos) AS parent_total FROM fact GROUP BY ALL)
SELECT f.orgao, f.orgao_superior, f.ano, f.total_gastos,
       CAST(f.total_gastos AS DOUBLE) / CAST(p.parent_total AS DOUBLE) AS participacao
FROM fact f JOIN parents p
  ON f.orgao_superior IS NOT DISTINCT FROM p.orgao_superior AND f.ano IS NOT DISTINCT FROM p.ano
"""


def paid_over_verified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parent body and year, silver rows whose paid amount exceeds the verified amount."""
    return quality.paid_over_verified(silver_rows(spark, tables_dir))


PAID_OVER_VERIFIED_SQL = f"""WITH {MARTS_CTES_SQL}
SELECT orgao_superior, ano, CAST(count(*) AS BIGINT) AS linhas, CAST(sum(pago - liquidado) AS DECIMAL(28,2)) AS excesso
FROM silver WHERE pago > liquidado GROUP BY orgao_superior, ano
"""
