"""Reference SQL (DuckDB) for the publishing queries with a fixed layout."""

from anais.plans.names_sql import AUTHOR_MENTIONS_CTE, fold_key_sql, fold_sql
from anais.plans.records_sql import CURRENT_RECORDS_CTE

PARTS_CTE = f"""{CURRENT_RECORDS_CTE},
mods AS (
  SELECT unnest(map_keys(m)) AS k, unnest(map_values(m)) AS v
  FROM (SELECT CAST(json_extract(conf, '$.modalidade') AS MAP(VARCHAR, VARCHAR)) AS m FROM pub_config)
),
size AS (SELECT CAST(json_extract(conf, '$.part_size') AS INTEGER) AS s FROM pub_config),
numbered AS (
  SELECT r.codigo, m.v AS prefix, row_number() OVER (PARTITION BY m.v ORDER BY r.codigo) AS ct
  FROM records r JOIN mods m ON m.k = r.modalidade_aprovada
),
parts AS (SELECT codigo, prefix, ct, (floor((ct - 1) / (SELECT s FROM size)) + 1)::INTEGER AS part FROM numbered)"""

ASSIGN_PARTS_SQL = f"WITH {PARTS_CTE} SELECT * FROM parts"

CONFIG_LOOKUP_SQL = f"""WITH {PARTS_CTE}
SELECT r.codigo, r.modalidade_aprovada, m.v AS code FROM records r LEFT JOIN mods m ON m.k = r.modalidade_aprovada"""

MARKDOWN_DUMP_SQL = f"""WITH {PARTS_CTE}
SELECT p.prefix || '-' || printf('%02d', p.part) AS doc, p.ct AS ord, p.codigo,
       concat(chr(10) || '## ', p.codigo::VARCHAR, '. ', r.titulo, chr(10) || chr(10), r.autores,
              chr(10) || chr(10), r.resumo) AS content
FROM parts p JOIN records r USING (codigo)"""

_ESC = "replace(replace(replace(titulo, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"

ANCHOR_TABLE_SQL = f"""WITH {CURRENT_RECORDS_CTE},
s AS (
  SELECT codigo, titulo, {fold_sql("regexp_replace(titulo, '[^\\p{L}\\p{N}_]+', '_', 'g')")} AS slug FROM records
)
SELECT codigo, slug, substr(md5(titulo), 1, 5) AS md5_key,
       '<a name="' || slug || '">' || {_ESC} || '</a>' AS anchor,
       count(*) OVER (PARTITION BY slug) > 1 AS collides
FROM s"""

# One row per element of each record's JSON 'contribs' list, in list order;
# invalid JSON, a non-object, or a missing or non-list 'contribs' gives none.
JSON_CONTRIBUTORS_SQL = """
WITH ok AS (
  SELECT codigo, metadata::JSON AS m FROM contributors
  WHERE metadata IS NOT NULL AND json_valid(metadata) AND json_type(metadata::JSON) = 'OBJECT'
    AND json_type(metadata::JSON, '$.contribs') = 'ARRAY'
),
el AS (SELECT codigo, unnest(generate_series(1, json_array_length(m, '$.contribs')::BIGINT)) AS pos, m FROM ok)
SELECT codigo, pos::INTEGER AS pos,
       CASE WHEN json_type(m, '$.contribs[' || (pos - 1) || '].nome_full') = 'VARCHAR'
            THEN json_extract_string(m, '$.contribs[' || (pos - 1) || '].nome_full') END AS nome_full
FROM el"""

# Records per listed presentation type and theme, then the total over all records.
CONTENTS_SUMMARY_SQL = f"""WITH {PARTS_CTE},
g AS (
  SELECT modalidade_aprovada AS modality, temario AS theme, count(*) AS n FROM records
  WHERE modalidade_aprovada IN (SELECT k FROM mods) GROUP BY modalidade_aprovada, temario
)
SELECT modality, theme, n,
       '<p class="tema">' || coalesce(replace(replace(replace(theme, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '')
       || ' (' || n::VARCHAR || ')</p>' AS html
FROM g
UNION ALL
SELECT NULL, NULL, count(*), '<p>Total geral ' || count(*)::VARCHAR || ' resumos</p>' FROM records"""

# Names on one side only: the author list of a current record, or its metadata.
CONTRIBUTOR_RECONCILIATION_SQL = f"""WITH {AUTHOR_MENTIONS_CTE},
listed AS ({JSON_CONTRIBUTORS_SQL}),
signed AS (SELECT DISTINCT codigo, trim({fold_key_sql('raw')}, ' .,;') AS name FROM mentions),
named AS (
  SELECT DISTINCT codigo, trim({fold_key_sql('nome_full')}, ' .,;') AS name
  FROM listed WHERE nome_full IS NOT NULL AND codigo IN (SELECT codigo FROM records)
)
SELECT codigo, name, 'metadata' AS missing_from FROM (FROM signed EXCEPT FROM named) WHERE name <> ''
UNION ALL
SELECT codigo, name, 'authors' FROM (FROM named EXCEPT FROM signed) WHERE name <> ''"""
