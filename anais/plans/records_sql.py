"""Reference SQL (DuckDB) for the record-loading queries.

Tables are views named after the stored tables. ``CURRENT_RECORDS_CTE`` is
the shared definition of the current records; the other statements start
from it.
"""

TEXT_COLUMNS = "titulo, resumo, temario, modalidade_aprovada, e_mail, instituicao, cidade, estado, pais, autores"

_TRIMMED = ", ".join(f"trim({c}, ' ') AS {c}" for c in TEXT_COLUMNS.split(", "))

CURRENT_RECORDS_CTE = f"""
trimmed AS (SELECT DISTINCT codigo, {_TRIMMED}, exported_at FROM submissions),
latest AS (
  SELECT *, count(*) OVER (PARTITION BY codigo) AS n_versions
  FROM (SELECT *, max(exported_at) OVER (PARTITION BY codigo) AS newest FROM trimmed)
  WHERE exported_at = newest
),
records AS (
  SELECT codigo, {TEXT_COLUMNS}, exported_at FROM latest
  WHERE n_versions = 1 AND titulo IS NOT NULL AND titulo <> ''
)"""

CURRENT_RECORDS_SQL = f"WITH {CURRENT_RECORDS_CTE} SELECT * FROM records"

QUARANTINE_SQL = f"""WITH {CURRENT_RECORDS_CTE}
SELECT CASE WHEN n_versions > 1 THEN 'conflicting_versions' ELSE 'missing_title' END AS rule,
       codigo, titulo, temario, modalidade_aprovada, autores, instituicao, exported_at
FROM latest
WHERE n_versions > 1 OR titulo IS NULL OR titulo = ''"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH g AS (
  SELECT exported_at, codigo, count(*) AS n_rows,
         count(*) FILTER (WHERE titulo IS NULL OR trim(titulo, ' ') = '') AS n_no_title
  FROM submissions GROUP BY exported_at, codigo
)
SELECT 'duplicate_key' AS rule, 'codigo' AS "column", exported_at, codigo, n_rows AS n
FROM g WHERE codigo IS NOT NULL AND n_rows > 1
UNION ALL
SELECT 'null_key', 'codigo', exported_at, NULL, n_rows FROM g WHERE codigo IS NULL
UNION ALL
SELECT 'not_null', 'titulo', exported_at, codigo, n_no_title FROM g WHERE n_no_title > 0"""

_CHANGED = ", ".join(
    f"CASE WHEN cur.{c} IS DISTINCT FROM prev.{c} THEN '{c}' END" for c in TEXT_COLUMNS.split(", ")
)

_ANY = ", ".join(f"any_value({c}) AS {c}" for c in TEXT_COLUMNS.split(", "))

EXPORT_CHANGES_SQL = f"""
WITH trimmed AS (SELECT DISTINCT codigo, {_TRIMMED}, exported_at FROM submissions),
per AS (
  SELECT codigo, exported_at, count(*) AS n, {_ANY} FROM trimmed
  GROUP BY codigo, exported_at
),
seq AS (
  SELECT *, lag(exported_at) OVER (PARTITION BY codigo ORDER BY exported_at) AS previous_exported_at FROM per
)
SELECT cur.codigo, cur.exported_at, cur.previous_exported_at,
       list_sort(list_filter([{_CHANGED}], lambda x: x IS NOT NULL)) AS changed
FROM seq cur JOIN per prev ON prev.codigo = cur.codigo AND prev.exported_at = cur.previous_exported_at
WHERE cur.n = 1 AND prev.n = 1"""

RECORDS_AS_OF_THIRD_EXPORT_SQL = f"""
WITH cutoff AS (
  SELECT exported_at AS t FROM (SELECT DISTINCT exported_at FROM submissions) ORDER BY t LIMIT 1 OFFSET 2
),
trimmed AS (
  SELECT DISTINCT codigo, {_TRIMMED}, exported_at FROM submissions WHERE exported_at <= (SELECT t FROM cutoff)
),
latest AS (
  SELECT *, count(*) OVER (PARTITION BY codigo) AS n_versions
  FROM (SELECT *, max(exported_at) OVER (PARTITION BY codigo) AS newest FROM trimmed)
  WHERE exported_at = newest
)
SELECT codigo, {TEXT_COLUMNS}, exported_at FROM latest
WHERE n_versions = 1 AND titulo IS NOT NULL AND titulo <> ''"""

METADATA_REPORT_SQL = f"WITH {CURRENT_RECORDS_CTE} SELECT codigo, titulo, e_mail, instituicao, cidade FROM records"

REVISED_RECORDS_SQL = f"""WITH {CURRENT_RECORDS_CTE},
later AS (
  SELECT r.codigo, v.exported_at AS revised_at, trim(v.resumo, ' ') AS new
  FROM records r JOIN abstract_revisions v ON v.codigo = r.codigo AND v.exported_at > r.exported_at
  WHERE trim(v.resumo, ' ') <> ''
),
usable AS (SELECT codigo, revised_at, min(new) AS new FROM later GROUP BY ALL HAVING count(DISTINCT new) = 1),
newest AS (SELECT codigo, max(revised_at) AS revised_at, arg_max(new, revised_at) AS new FROM usable GROUP BY codigo)
SELECT r.* REPLACE (coalesce(n.new, r.resumo) AS resumo), n.revised_at FROM records r LEFT JOIN newest n USING (codigo)"""
