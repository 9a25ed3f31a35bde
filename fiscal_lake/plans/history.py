"""Jobs that follow payments and agencies across snapshots, and that find faults in names and amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fiscal_lake.operators import agencies, cleaning, marts, payments, snapshots
from fiscal_lake.plans.marts import gold, load_alias_seed
from fiscal_lake.plans.silver import silver_rows
from fiscal_lake.plans.sql_fragments import (
    MARTS_CTES_SQL,
    NOT_CRITICAL_NULL_SQL,
    SILVER_CTES_SQL,
    TYPED_COLUMNS_SQL,
    canonical_sql,
    file_year_sql,
    marts_ctes_sql,
)
from fiscal_lake.sources.tables import read_bronze


def monthly_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each parent body paid between one download of a year and the next."""
    bronze = read_bronze(spark, tables_dir)
    cleaned = cleaning.drop_critical_nulls(cleaning.type_bronze(bronze, keep=("arquivo",)))
    return payments.monthly_payments(cleaned, bronze.select("arquivo").distinct())


# States every agency's amount at every file, where the job sums changes.
MONTHLY_CTES_SQL = f"""
amounts AS (
  SELECT ano, codigo_orgao, arquivo, max(pago) AS pago, min(codigo_orgao_superior) AS parent
  FROM (SELECT arquivo, {TYPED_COLUMNS_SQL} FROM spend_bronze)
  WHERE {NOT_CRITICAL_NULL_SQL} AND ano = {file_year_sql()} AND codigo_orgao IS NOT NULL
  GROUP BY ano, codigo_orgao, arquivo
),
parents AS (
  SELECT ano, codigo_orgao, arg_max(parent, arquivo) FILTER (WHERE parent IS NOT NULL) AS codigo_orgao_superior
  FROM amounts GROUP BY ano, codigo_orgao
),
files AS (SELECT DISTINCT arquivo, {file_year_sql()} AS ano FROM spend_bronze WHERE {file_year_sql()} IS NOT NULL),
standing AS (
  SELECT f.ano, f.arquivo, a.codigo_orgao, arg_max(a.pago, a.arquivo) AS pago
  FROM files f JOIN amounts a ON a.ano = f.ano AND a.arquivo <= f.arquivo
  GROUP BY f.ano, f.arquivo, a.codigo_orgao
),
monthly AS (
  SELECT s.ano, p.codigo_orgao_superior, s.arquivo,
         (CAST(regexp_extract(s.arquivo, '^gastos_[0-9]+_([0-9]{{4}})', 1) AS INTEGER) - s.ano) * 12
           + CAST(regexp_extract(s.arquivo, '^gastos_[0-9]+_[0-9]{{4}}([0-9]{{2}})', 1) AS INTEGER) - 1 AS mes,
         CAST(sum(s.pago) AS DECIMAL(28,2)) AS acumulado
  FROM standing s JOIN parents p ON p.ano = s.ano AND p.codigo_orgao = s.codigo_orgao
  GROUP BY s.ano, p.codigo_orgao_superior, s.arquivo
)"""

MONTHLY_PAYMENTS_SQL = f"""
WITH {MONTHLY_CTES_SQL}
SELECT *, CAST(acumulado - lag(acumulado, 1, 0) OVER (PARTITION BY ano, codigo_orgao_superior ORDER BY arquivo) AS DECIMAL(28,2)) AS pago_periodo
FROM monthly
"""


def year_end_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parent body's projected final total at every month, with the error where the year is over."""
    files = read_bronze(spark, tables_dir).select("arquivo").distinct()
    return payments.year_end_projection(monthly_payments(spark, tables_dir), files)


YEAR_END_PROJECTION_SQL = f"""
WITH {MONTHLY_CTES_SQL},
newest AS (SELECT ano, max(arquivo) AS arquivo FROM files GROUP BY ano),
finals AS (SELECT m.ano, m.codigo_orgao_superior, m.acumulado AS final FROM monthly m JOIN newest n USING (ano, arquivo)),
months AS (
  SELECT m.ano, m.mes, m.codigo_orgao_superior, m.acumulado, f.final,
         CASE WHEN m.acumulado > 0 AND f.final > 0 THEN CAST(m.acumulado AS DOUBLE) / CAST(f.final AS DOUBLE) END AS share
  FROM monthly m JOIN finals f ON f.ano = m.ano AND f.codigo_orgao_superior IS NOT DISTINCT FROM m.codigo_orgao_superior
  WHERE NOT EXISTS (SELECT 1 FROM monthly l WHERE l.ano = m.ano AND l.mes = m.mes AND l.arquivo > m.arquivo)
),
based AS (
  SELECT m.ano, m.mes, m.codigo_orgao_superior, m.acumulado, m.final,
         CAST(count(e.share) AS INTEGER) AS anos_base, CAST(m.acumulado AS DOUBLE) / avg(e.share ORDER BY e.ano) AS projecao
  FROM months m JOIN months e
    ON e.mes = m.mes AND e.ano < m.ano AND e.codigo_orgao_superior IS NOT DISTINCT FROM m.codigo_orgao_superior
  WHERE m.mes BETWEEN 1 AND 12 AND e.share IS NOT NULL
  GROUP BY m.ano, m.mes, m.codigo_orgao_superior, m.acumulado, m.final
),
scored AS (SELECT *, CASE WHEN ano < (SELECT max(ano) FROM files) THEN final END AS realizado FROM based)
SELECT ano, mes, codigo_orgao_superior, acumulado, anos_base, projecao, realizado,
       CASE WHEN realizado <> 0 THEN (projecao / CAST(realizado AS DOUBLE) - 1) * 100 END AS erro_pct
FROM scored
"""


def agency_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods of each agency code under one name and one parent body."""
    return agencies.agency_history(silver_rows(spark, tables_dir), load_alias_seed(spark, tables_dir))


AGENCY_HISTORY_SQL = f"""
WITH {SILVER_CTES_SQL},
named AS (
  SELECT s.codigo_orgao, s.ano, s.pago, s.codigo_orgao_superior AS parent,
         nfc_normalize({canonical_sql('COALESCE(a.nome_padrao, s.orgao)')}) AS nome
  FROM silver s LEFT JOIN alias_seed a ON s.orgao = a.nome_variante
  WHERE s.ano IS NOT NULL AND s.codigo_orgao IS NOT NULL AND s.codigo_orgao_superior IS NOT NULL
),
years AS (
  SELECT * FROM named WHERE nome <> ''
  QUALIFY row_number() OVER (PARTITION BY codigo_orgao, ano ORDER BY pago DESC, nome, parent) = 1
),
flagged AS (
  SELECT *, lag(nome) OVER w AS old_nome, lag(parent) OVER w AS old_parent
  FROM years WINDOW w AS (PARTITION BY codigo_orgao ORDER BY ano)
),
numbered AS (
  SELECT *, sum(CASE WHEN nome = old_nome AND parent = old_parent THEN 0 ELSE 1 END) OVER (PARTITION BY codigo_orgao ORDER BY ano) AS period
  FROM flagged
)
SELECT codigo_orgao, min(ano) AS primeiro_ano, max(ano) AS ultimo_ano, any_value(nome) AS nome, any_value(parent) AS codigo_orgao_superior,
       max(CASE WHEN nome <> old_nome AND parent <> old_parent THEN 'ambos' WHEN nome <> old_nome THEN 'nome' WHEN parent <> old_parent THEN 'superior' END) AS mudanca,
       period = max(period) OVER (PARTITION BY codigo_orgao) AS atual
FROM numbered GROUP BY codigo_orgao, period
"""


def alias_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names to add to the alias seed, from agency codes that also carry a better-established name."""
    typed = cleaning.type_bronze(read_bronze(spark, tables_dir)).select("codigo_orgao", "orgao")
    return agencies.alias_suggestions(typed, load_alias_seed(spark, tables_dir))


ALIAS_SUGGESTIONS_SQL = f"""
WITH named AS (
  SELECT t.codigo_orgao AS codigo, t.orgao, a.nome_variante IS NOT NULL AS variant, COALESCE(a.nome_padrao, t.orgao) AS candidate
  FROM (SELECT {TYPED_COLUMNS_SQL} FROM spend_bronze) t LEFT JOIN alias_seed a ON t.orgao = a.nome_variante
  WHERE t.codigo_orgao IS NOT NULL AND t.orgao <> ''
),
standards AS (
  SELECT codigo, candidate AS standard FROM named GROUP BY codigo, candidate, variant
  QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY variant DESC, count(*) DESC, candidate) = 1
),
ambiguous AS (SELECT orgao, count(DISTINCT standard) > 1 AS ambigua FROM named JOIN standards USING (codigo) GROUP BY orgao)
SELECT n.orgao AS nome_variante, s.standard AS nome_padrao, CAST(count(DISTINCT n.codigo) AS BIGINT) AS codigos,
       CAST(count(*) AS BIGINT) AS linhas, any_value(b.ambigua) AS ambigua
FROM named n JOIN standards s USING (codigo) JOIN ambiguous b ON b.orgao = n.orgao
WHERE NOT n.variant AND n.orgao <> s.standard
GROUP BY n.orgao, s.standard
"""


def inflated_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published totals that change when amounts written with a decimal point are read as such."""
    chosen = snapshots.snapshot_rows(read_bronze(spark, tables_dir))
    published, corrected = (
        gold(spark, tables_dir, cleaning.clean(rows)).fact for rows in (chosen, cleaning.with_decimal_points(chosen))
    )
    return marts.total_differences(published, corrected)


def _comma_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({column}, ' '), '[+-]?[0-9]+\\.[0-9][0-9]?') THEN replace({column}, '.', ',') ELSE {column} END AS {column}"


INFLATED_TOTALS_SQL = f"""
WITH published AS (WITH {MARTS_CTES_SQL} SELECT orgao, orgao_superior, ano, total_gastos FROM fact),
rewritten AS (SELECT * REPLACE ({_comma_sql('empenhado')}, {_comma_sql('liquidado')}, {_comma_sql('pago')}) FROM spend_bronze),
corrected AS (WITH {marts_ctes_sql('rewritten')} SELECT orgao, orgao_superior, ano, total_gastos FROM fact),
both_totals AS (
  SELECT COALESCE(p.orgao, c.orgao) AS orgao, COALESCE(p.orgao_superior, c.orgao_superior) AS orgao_superior, COALESCE(p.ano, c.ano) AS ano,
         COALESCE(p.total_gastos, 0) AS total_publicado, COALESCE(c.total_gastos, 0) AS total_corrigido
  FROM published p FULL JOIN corrected c
    ON p.orgao = c.orgao AND p.orgao_superior IS NOT DISTINCT FROM c.orgao_superior AND p.ano IS NOT DISTINCT FROM c.ano
)
SELECT *, CAST(total_publicado - total_corrigido AS DECIMAL(28,2)) AS excesso FROM both_totals WHERE total_publicado <> total_corrigido
"""
