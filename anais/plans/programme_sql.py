"""Reference SQL (DuckDB) for the programme outline."""

from anais.plans.names_sql import MENTIONS_CTE, fold_key_sql
from anais.plans.records_sql import CURRENT_RECORDS_CTE

_RECASE = (
    "array_to_string(list_transform(string_split(lower(tema), ' '), "
    "lambda w: array_to_string(list_transform(string_split(w, '-'), lambda p: upper(p[1]) || p[2:]), '-')), ' ')"
)

OUTLINE_CTE = f"""
typed AS (
  SELECT line_no, trim(sigla, ' ') AS sigla, trim(tema, ' ') AS tema,
         CASE WHEN codigo IS NULL OR regexp_replace(codigo, '\\s', '', 'g') = '' THEN NULL
              ELSE CAST(trim(codigo, ' ' || chr(9)) AS BIGINT) END AS codigo
  FROM outline
),
marked AS (
  SELECT *, tema IS NOT NULL AND tema <> '' AS heading FROM typed
  WHERE (tema IS NOT NULL AND tema <> '') OR codigo IS NOT NULL
),
filled AS (
  SELECT *,
    last_value(CASE WHEN heading THEN tema END IGNORE NULLS)
      OVER (PARTITION BY sigla ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ftema,
    last_value(CASE WHEN heading THEN line_no END IGNORE NULLS)
      OVER (PARTITION BY sigla ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hline
  FROM marked
),
items AS (SELECT line_no, sigla, ftema AS tema, codigo, hline FROM filled WHERE NOT heading AND ftema IS NOT NULL),
cfg AS (
  SELECT unnest(map_keys(m)) AS sigla, unnest(map_values(m)) AS sigla_seq
  FROM (SELECT CAST(json_extract(conf, '$.sigla_seq') AS MAP(VARCHAR, VARCHAR)) AS m FROM pub_config)
),
heads AS (SELECT t.line_no, t.sigla, t.tema, c.sigla_seq FROM typed t JOIN cfg c USING (sigla) WHERE t.tema <> ''),
themes AS (
  SELECT line_no, sigla_seq,
         (row_number() OVER (PARTITION BY sigla ORDER BY line_no))::INTEGER AS tema_seq, sigla,
         CASE WHEN upper(tema) = tema AND lower(tema) <> tema THEN {_RECASE} ELSE tema END AS tema,
         (row_number() OVER (ORDER BY list_transform(string_split(sigla_seq, '.'), lambda x: x::INTEGER), sigla, line_no))::INTEGER AS tema_id
  FROM heads
)"""

TYPED_OUTLINE_SQL = f"WITH {OUTLINE_CTE} SELECT * FROM typed"

OUTLINE_FILL_SQL = f"WITH {OUTLINE_CTE} SELECT line_no, sigla, tema, codigo FROM items"

THEME_SEQUENCE_SQL = f"WITH {OUTLINE_CTE} SELECT * FROM themes"

ITEM_SEQUENCE_SQL = f"""WITH {OUTLINE_CTE}
SELECT i.line_no, t.sigla_seq || '.' || t.tema_seq AS seq, i.sigla,
       (row_number() OVER (PARTITION BY i.sigla ORDER BY i.line_no))::INTEGER AS rnum, i.codigo
FROM items i JOIN themes t ON t.line_no = i.hline"""

OUTLINE_RECONCILIATION_SQL = f"""WITH {CURRENT_RECORDS_CTE}, {OUTLINE_CTE},
outline_items AS (SELECT * FROM typed WHERE codigo IS NOT NULL AND (tema IS NULL OR tema = '')),
first_head AS (SELECT sigla, min(line_no) AS h FROM typed WHERE tema <> '' GROUP BY sigla),
per AS (
  SELECT i.codigo, count(*) AS n_rows, count(*) FILTER (WHERE f.h IS NULL OR i.line_no < f.h) AS n_early
  FROM outline_items i LEFT JOIN first_head f USING (sigla) GROUP BY i.codigo
)
SELECT codigo, 'not_in_outline' AS issue, 0::BIGINT AS n FROM records WHERE codigo NOT IN (SELECT codigo FROM per)
UNION ALL SELECT codigo, 'unknown_id', n_rows FROM per WHERE codigo NOT IN (SELECT codigo FROM records)
UNION ALL SELECT codigo, 'listed_twice', n_rows FROM per WHERE n_rows >= 2
UNION ALL SELECT codigo, 'before_heading', n_early FROM per WHERE n_early > 0"""

OUTLINE_MODALITY_MISMATCH_SQL = f"""WITH {CURRENT_RECORDS_CTE}, {OUTLINE_CTE},
mods AS (
  SELECT unnest(map_keys(m)) AS k, unnest(map_values(m)) AS v
  FROM (SELECT CAST(json_extract(conf, '$.modalidade') AS MAP(VARCHAR, VARCHAR)) AS m FROM pub_config)
)
SELECT i.line_no, i.codigo, i.sigla, r.modalidade_aprovada, m.v AS prefix
FROM items i JOIN records r USING (codigo) LEFT JOIN mods m ON m.k = r.modalidade_aprovada
WHERE m.v IS NULL OR NOT starts_with(i.sigla, m.v)"""

THEME_BALANCE_SQL = f"""WITH {CURRENT_RECORDS_CTE}, {OUTLINE_CTE}, {MENTIONS_CTE},
types AS (SELECT unnest(json_keys(conf, '$.modalidade')) AS k FROM pub_config),
listed AS (
  SELECT i.sigla, i.tema, {fold_key_sql('i.tema')} AS theme, i.codigo, t.k AS modalidade
  FROM items i JOIN records r USING (codigo)
  LEFT JOIN types t ON {fold_key_sql('t.k')} = {fold_key_sql('r.modalidade_aprovada')}
),
spelt AS (SELECT theme, max(tema) AS tema FROM listed GROUP BY theme),
per_type AS (SELECT sigla, theme, modalidade, count(DISTINCT codigo) AS n FROM listed GROUP BY ALL),
authors AS (
  SELECT l.sigla, l.theme, count(DISTINCT m.autor) AS n FROM listed l JOIN mentions m USING (codigo)
  WHERE m.autor <> '' GROUP BY ALL
)
SELECT p.sigla, s.tema, sum(p.n)::BIGINT AS n_records, coalesce(any_value(a.n), 0) AS n_authors,
       list({{'modalidade': p.modalidade, 'n': p.n}} ORDER BY p.modalidade NULLS LAST) AS modalidades
FROM per_type p JOIN spelt s USING (theme) LEFT JOIN authors a USING (sigla, theme)
GROUP BY p.sigla, s.tema"""

PROGRAMME_NOTICES_SQL = f"""WITH {CURRENT_RECORDS_CTE}, {OUTLINE_CTE},
seqs AS ({ITEM_SEQUENCE_SQL.split(OUTLINE_CTE)[1]}),
pieces AS (SELECT codigo, titulo, unnest(regexp_split_to_array(lower(e_mail), '[\\s,;]+')) AS address FROM records),
usable AS (
  SELECT DISTINCT codigo, titulo, address FROM pieces
  WHERE regexp_full_match(address, '[a-z0-9_\\-.]+@[^@]+')
    AND split_part(address, '@', 2) NOT IN (SELECT domain FROM mx_snapshot WHERE has_mx = false)
)
SELECT u.address, s.line_no, s.codigo, u.titulo, s.seq, s.rnum FROM seqs s JOIN usable u USING (codigo)"""
