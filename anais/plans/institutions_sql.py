"""Reference SQL (DuckDB) for the institution clean-up."""

from anais.plans.names_sql import MENTIONS_CTE, fold_key_sql
from anais.plans.records_sql import CURRENT_RECORDS_CTE


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def units_sql(source: str, col: str) -> str:
    """CTE text splitting ``source.col`` into (codigo, affiliation_pos, level, unit)."""
    keep = "lambda x: x NOT IN ('', '-', '??')"
    return f"""
affs AS (
  SELECT codigo, list_filter(list_transform(string_split({col}, ';'), lambda x: {strip_sql('x')}), {keep}) AS a
  FROM {source} WHERE {col} IS NOT NULL
),
aff_rows AS (SELECT codigo, unnest(generate_series(1, len(a))) AS ap, unnest(a) AS aff FROM affs),
levels AS (
  SELECT codigo, ap, list_filter(list_transform(string_split(aff, ' / '), lambda x: {strip_sql('x')}), {keep}) AS l
  FROM aff_rows
),
units AS (
  SELECT codigo, ap::INTEGER AS affiliation_pos, lv::INTEGER AS level, unit
  FROM (SELECT codigo, ap, unnest(generate_series(1, len(l))) AS lv, unnest(l) AS unit FROM levels)
)"""


INSTITUTION_UNITS_SQL = f"WITH {CURRENT_RECORDS_CTE}, {units_sql('records', 'instituicao')} SELECT * FROM units"

OVERRIDES_CTE = f"""{CURRENT_RECORDS_CTE},
usable AS (
  SELECT codigo, {strip_sql('instituicao')} AS v FROM institution_overrides
),
per AS (
  SELECT codigo, count(DISTINCT v) AS k, min(v) AS v FROM usable
  WHERE v IS NOT NULL AND v NOT IN ('', '-', '??') GROUP BY codigo
),
overridden AS (
  SELECT r.codigo, coalesce(p.v, r.instituicao) AS instituicao, p.v IS NOT NULL AS overridden
  FROM records r LEFT JOIN per p ON p.codigo = r.codigo AND p.k = 1
),
aliases AS (
  SELECT CASE WHEN {strip_sql('abreviacao')} IN ('', '-') THEN NULL ELSE {strip_sql('abreviacao')} END AS abr,
         CASE WHEN {strip_sql('abrev')} IN ('', '-') THEN NULL ELSE {strip_sql('abrev')} END AS abrev,
         CASE WHEN {strip_sql('nome')} IN ('', '-') THEN NULL ELSE {strip_sql('nome')} END AS nome
  FROM institution_aliases
),
expanded AS (
  SELECT o.codigo, o.instituicao, a.abrev, a.nome, coalesce(a.nome, o.instituicao) AS institution,
         a.abr IS NOT NULL AS matched
  FROM overridden o LEFT JOIN (SELECT * FROM aliases WHERE abr IS NOT NULL) a ON a.abr = {strip_sql('o.instituicao')}
),
{units_sql('expanded', 'institution')}"""

APPLY_INSTITUTION_OVERRIDES_SQL = f"WITH {OVERRIDES_CTE} SELECT * FROM overridden"

EXPAND_INSTITUTION_ALIASES_SQL = f"WITH {OVERRIDES_CTE} SELECT codigo, instituicao, abrev, nome, institution FROM expanded"

NORMALIZE_INSTITUTIONS_SQL = f"WITH {OVERRIDES_CTE} SELECT * FROM units"

INSTITUTION_COUNTS_SQL = f"""WITH {OVERRIDES_CTE}
SELECT unit, count(DISTINCT codigo) AS n_records,
       count(DISTINCT codigo) FILTER (WHERE affiliation_pos = 1) AS n_first,
       count(DISTINCT codigo) / (SELECT count(*) FROM records)::DOUBLE AS share
FROM units WHERE level = 1 GROUP BY unit"""

INSTITUTION_ALIAS_GAPS_SQL = f"""WITH {OVERRIDES_CTE}
SELECT instituicao, count(*) AS n_records FROM expanded WHERE matched AND nome IS NULL GROUP BY instituicao"""

AUTHOR_INSTITUTIONS_SQL = f"""WITH {OVERRIDES_CTE},{MENTIONS_CTE}
SELECT m.autor, list_sort(list(DISTINCT u.unit)) AS institutions, count(DISTINCT m.codigo) AS n_records
FROM mentions m JOIN units u ON u.codigo = m.codigo AND u.level = 1
WHERE m.autor <> '' GROUP BY m.autor"""

AUTHOR_INSTITUTION_CONFLICTS_SQL = f"""WITH {OVERRIDES_CTE},{MENTIONS_CTE},
keyed AS (SELECT codigo, unit, {fold_key_sql('unit')} AS key FROM units WHERE level = 1),
shown AS (SELECT key, max(unit) AS instituicao FROM keyed GROUP BY key),
signed AS (SELECT DISTINCT m.autor, k.key, m.codigo FROM mentions m JOIN keyed k USING (codigo) WHERE m.autor <> ''),
several AS (SELECT autor FROM signed GROUP BY autor HAVING count(DISTINCT key) > 1)
SELECT autor, instituicao, list_sort(list(codigo)) AS codigos
FROM signed JOIN several USING (autor) JOIN shown USING (key) GROUP BY autor, key, instituicao"""
