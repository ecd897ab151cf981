"""Reference SQL (DuckDB) for the review round trip."""

from anais.plans.names_sql import AUTHOR_MENTIONS_CTE, fold_sql

SHEET_CTE = """
sheet AS (
  SELECT perc_semelhanca, usar, dif_12, trim(nome1, ' ') AS nome1, trim(nome2, ' ') AS nome2, correto
  FROM review_answers
),
edges AS (
  SELECT CASE WHEN usar = '1' THEN nome2 ELSE nome1 END AS from_name,
         CASE WHEN usar = '1' THEN nome1 ELSE nome2 END AS to_name, correto
  FROM sheet WHERE usar IN ('1', '2')
),
onward AS (
  SELECT from_name AS via, count(DISTINCT to_name) AS k, min(to_name) AS nxt
  FROM edges WHERE lower(correto) <> 'nao' GROUP BY from_name
),
cmap AS (
  SELECT DISTINCT e.from_name,
         CASE WHEN lower(e.correto) = 'nao' THEN coalesce(o.nxt, e.to_name) ELSE e.to_name END AS to_name
  FROM edges e LEFT JOIN onward o ON o.via = e.to_name
)"""

REVIEW_SHEET_LOAD_SQL = f"WITH {SHEET_CTE} SELECT * FROM sheet"

REVIEW_EDGES_SQL = f"WITH {SHEET_CTE} SELECT * FROM edges"

CORRECTION_MAP_SQL = f"WITH {SHEET_CTE} SELECT * FROM cmap"

ANSWER_VALIDITY_SQL = """
SELECT usar, correto, count(*) AS n,
       coalesce(usar IN ('1', '2'), false) AS counted,
       coalesce(usar IN ('1', '2'), false) AND coalesce(lower(correto) = 'nao', false) AS provisional
FROM review_answers GROUP BY usar, correto"""

APPLY_CORRECTIONS_SQL = f"""WITH {AUTHOR_MENTIONS_CTE}, {SHEET_CTE},
keyed AS (
  SELECT {fold_sql("trim(from_name, ' .,;')")} AS key, count(DISTINCT to_name) AS k, min(to_name) AS to_name
  FROM cmap GROUP BY 1
),
named AS (
  SELECT m.codigo, m.pos, coalesce(k.to_name, m.raw) AS name, k.to_name IS NOT NULL AS changed
  FROM mentions m LEFT JOIN keyed k ON k.key = {fold_sql("trim(m.autor, ' .,;')")} AND k.k = 1
)
SELECT codigo, array_to_string(list(name ORDER BY pos), '; ') AS autores, (count(*) FILTER (WHERE changed))::INTEGER AS n_changed
FROM named GROUP BY codigo"""
