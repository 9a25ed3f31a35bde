"""Reference SQL (DuckDB dialect) for the cleaning steps, shared by the jobs' reference queries.

Each job module states the SQL of what it returns as a top-level constant built from these
pieces; the tests run that SQL over the same tables with DuckDB and compare it with the job.
The tables are visible as views named after them (``spend_bronze``, ``alias_seed``, ...).
"""

from __future__ import annotations


def money_sql(column: str) -> str:
    """Money text to decimal(18,2): drop dots, comma to dot, trim spaces, well-formed only."""
    text = f"trim(replace(replace({column}, '.', ''), ',', '.'), ' ')"
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"AND length(regexp_extract({text}, '^[+-]?([0-9]*)', 1)) <= 16 "
        f"THEN TRY_CAST({text} AS DECIMAL(18,2)) END"
    )


def year_sql(column: str) -> str:
    """Year text to integer: trim spaces, drop a trailing '.0' part, digits only."""
    text = f"regexp_replace(trim({column}, ' '), '\\.0*$', '')"
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"


def upper_trim_sql(column: str) -> str:
    return f"upper(trim({column}, ' '))"


def canonical_sql(column: str) -> str:
    return f"upper(trim(regexp_replace({column}, '[ \\t\\n\\r\\f\\x0B]+', ' ', 'g'), ' '))"


def file_year_sql(column: str = "arquivo") -> str:
    return f"TRY_CAST(regexp_extract({column}, '^gastos_([0-9]+)_', 1) AS INTEGER)"


TYPED_COLUMNS_SQL = f"""
    {year_sql('ano')} AS ano,
    {upper_trim_sql('orgao')} AS orgao,
    codigoOrgao AS codigo_orgao,
    {upper_trim_sql('orgaoSuperior')} AS orgao_superior,
    codigoOrgaoSuperior AS codigo_orgao_superior,
    {money_sql('empenhado')} AS empenhado,
    {money_sql('liquidado')} AS liquidado,
    {money_sql('pago')} AS pago"""

SILVER_COLUMNS_SQL = "ano, orgao, codigo_orgao, orgao_superior, codigo_orgao_superior, empenhado, liquidado, pago"

NOT_CRITICAL_NULL_SQL = "orgao IS NOT NULL AND empenhado IS NOT NULL AND liquidado IS NOT NULL AND pago IS NOT NULL"

def silver_ctes_sql(source: str = "spend_bronze") -> str:
    """CTEs typed (every row of ``source``), latest_files (newest file per year), silver (per-year rule)."""
    return f"""
typed AS (
  SELECT arquivo, {TYPED_COLUMNS_SQL}
  FROM {source}
),
latest_files AS (
  SELECT {file_year_sql()} AS snapshot_year, max(arquivo) AS arquivo
  FROM {source}
  WHERE {file_year_sql()} IS NOT NULL
  GROUP BY 1
),
silver AS (
  SELECT DISTINCT {SILVER_COLUMNS_SQL}
  FROM typed
  WHERE arquivo IN (SELECT arquivo FROM latest_files) AND {NOT_CRITICAL_NULL_SQL}
)"""


def marts_ctes_sql(source: str = "spend_bronze") -> str:
    """``silver_ctes_sql`` plus staging, normalised (aliases resolved), fact, dimension and series."""
    return f"""{silver_ctes_sql(source)},
staging AS (
  SELECT orgao_superior, orgao, pago, ano FROM silver WHERE pago > 0
),
normalised AS (
  SELECT s.orgao_superior, COALESCE(a.nome_padrao, s.orgao) AS orgao, s.pago, s.ano
  FROM staging s LEFT JOIN alias_seed a ON s.orgao = a.nome_variante
),
fact AS (
  SELECT orgao, orgao_superior, ano,
         CAST(sum(pago) AS DECIMAL(28,2)) AS total_gastos,
         CAST(count(*) AS BIGINT) AS qtd_pagamentos,
         CAST(sum(pago) AS DOUBLE) / count(*) AS ticket_medio,
         min(pago) AS menor_pagamento,
         max(pago) AS maior_pagamento
  FROM normalised
  GROUP BY orgao, orgao_superior, ano
),
dimension AS (
  SELECT {canonical_sql('orgao')} AS orgao, orgao_superior,
         CAST(count(DISTINCT ano) AS BIGINT) AS anos_com_dados,
         min(ano) AS primeiro_ano, max(ano) AS ultimo_ano,
         CAST(sum(pago) AS DECIMAL(28,2)) AS total_historico
  FROM normalised
  GROUP BY 1, 2
),
series AS (
  SELECT ano, orgao, CAST(sum(total_gastos) AS DECIMAL(28,2)) AS total_gastos
  FROM fact WHERE ano IS NOT NULL AND orgao IS NOT NULL
  GROUP BY ano, orgao
)"""


SILVER_CTES_SQL = silver_ctes_sql()
MARTS_CTES_SQL = marts_ctes_sql()

FACT_COLUMNS_SQL = (
    "orgao, orgao_superior, ano, total_gastos, qtd_pagamentos, ticket_medio, menor_pagamento, maior_pagamento"
)

# CTEs over landed pages: distinct pages, their stop flags, cut-offs, kept pages and records.
PAGES_CTES_SQL = """
pages AS (
  SELECT DISTINCT ON (run_id, codigo, pagina) run_id, fetched_at, ano, codigo, pagina, status, body, error
  FROM spend_pages
),
classified AS (
  SELECT *,
    CASE WHEN regexp_matches(body, '^\\s*\\[') AND json_valid(body) AND json_type(body) = 'ARRAY'
         THEN CAST(json_array_length(body) AS INTEGER) END AS n_records,
    COALESCE(regexp_full_match(body, '\\s*'), true) AS blank
  FROM pages
),
flagged AS (
  SELECT *,
    (status IS NULL OR status >= 400 OR error IS NOT NULL OR blank OR n_records IS NULL OR n_records = 0) AS terminal,
    CASE WHEN status IS NULL THEN 'network'
         WHEN status >= 400 OR error IS NOT NULL THEN 'http'
         WHEN NOT blank AND n_records IS NULL THEN 'bad_json'
         ELSE 'end' END AS stop_reason
  FROM classified
),
cutoffs AS (
  SELECT run_id, codigo, min(CASE WHEN terminal THEN pagina END) AS cutoff
  FROM flagged GROUP BY run_id, codigo
),
kept AS (
  SELECT f.* FROM flagged f JOIN cutoffs c USING (run_id, codigo)
  WHERE c.cutoff IS NULL OR f.pagina < c.cutoff
),
records AS (
  SELECT k.run_id, k.codigo, k.pagina,
         json_extract_string(e.value, '$.ano') AS ano,
         json_extract_string(e.value, '$.orgao') AS orgao,
         json_extract_string(e.value, '$.codigoOrgao') AS codigoOrgao,
         json_extract_string(e.value, '$.orgaoSuperior') AS orgaoSuperior,
         json_extract_string(e.value, '$.codigoOrgaoSuperior') AS codigoOrgaoSuperior,
         json_extract_string(e.value, '$.empenhado') AS empenhado,
         json_extract_string(e.value, '$.liquidado') AS liquidado,
         json_extract_string(e.value, '$.pago') AS pago
  FROM kept k, json_each(k.body) e
),
valid_codes AS (
  SELECT DISTINCT codigo FROM agency_catalogue WHERE NOT contains(upper(descricao), 'INVALIDO')
)"""

VALID_CODES_SQL = "SELECT DISTINCT codigo FROM agency_catalogue WHERE NOT contains(upper(descricao), 'INVALIDO')"
