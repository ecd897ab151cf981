"""Reference SQL (DuckDB) for the e-mail and category audits."""

from anais.plans.names_sql import fold_sql
from anais.plans.records_sql import CURRENT_RECORDS_CTE


def fold_key_sql(expr: str) -> str:
    """Accent-free lower case with whitespace runs collapsed and trimmed."""
    return f"trim(regexp_replace({fold_sql(expr)}, '\\s+', ' ', 'g'))"


DOMAINS_CTE = """
record_domains AS (
  SELECT DISTINCT codigo, flagged, lower(regexp_replace(piece, '^[^@]+@', '')) AS domain
  FROM (
    SELECT codigo,
           NOT regexp_matches(lower(e_mail), '^[a-z0-9_\\-\\.]+@') AS flagged,
           unnest(regexp_split_to_array(e_mail, '[\\s,;]+')) AS piece
    FROM records WHERE e_mail IS NOT NULL
  )
)"""

INVALID_EMAILS_SQL = f"""WITH {CURRENT_RECORDS_CTE}
SELECT codigo, e_mail FROM records
WHERE e_mail IS NOT NULL AND NOT regexp_matches(lower(e_mail), '^[a-z0-9_\\-\\.]+@')"""

EMAIL_DOMAINS_SQL = f"WITH {CURRENT_RECORDS_CTE}, {DOMAINS_CTE} SELECT DISTINCT domain FROM record_domains"

DOMAIN_MX_STATUS_SQL = f"""WITH {CURRENT_RECORDS_CTE}, {DOMAINS_CTE}
SELECT d.domain,
       CASE WHEN m.has_mx THEN 'ok' WHEN NOT m.has_mx THEN 'fail' ELSE 'unknown' END AS status
FROM (SELECT DISTINCT domain FROM record_domains) d LEFT JOIN mx_snapshot m ON m.domain = d.domain"""

EMAIL_AUDIT_SQL = f"""WITH {CURRENT_RECORDS_CTE}, {DOMAINS_CTE}
SELECT d.domain,
       CASE WHEN m.has_mx THEN 'ok' WHEN NOT m.has_mx THEN 'fail' ELSE 'unknown' END AS status,
       count(*) AS n_records, count(*) FILTER (WHERE flagged) AS n_flagged
FROM record_domains d LEFT JOIN mx_snapshot m ON m.domain = d.domain
GROUP BY d.domain, m.has_mx"""

MODALITY_COUNTS_SQL = f"""WITH {CURRENT_RECORDS_CTE}
SELECT modalidade_aprovada AS value, count(*) AS n,
       count(*) / (SELECT count(*) FROM records)::DOUBLE AS share
FROM records GROUP BY modalidade_aprovada"""

THEME_MODALITY_COUNTS_SQL = f"""WITH {CURRENT_RECORDS_CTE}
SELECT temario, modalidade_aprovada, count(*) AS n FROM records GROUP BY temario, modalidade_aprovada"""

# Presentation-type spellings mapped to the configured type with the same
# accent-free, lower-case, whitespace-collapsed form.
MODALITY_CLEANUP_SQL = f"""WITH {CURRENT_RECORDS_CTE},
keys AS (SELECT unnest(json_keys(json_extract(conf, '$.modalidade'))) AS canonical FROM pub_config),
folded_keys AS (SELECT canonical, {fold_key_sql('canonical')} AS f FROM keys),
counts AS (
  SELECT modalidade_aprovada AS value, count(*) AS n FROM records
  WHERE modalidade_aprovada IS NOT NULL GROUP BY modalidade_aprovada
)
SELECT c.value, k.canonical, coalesce(c.value = k.canonical, false) AS exact, c.n
FROM counts c LEFT JOIN folded_keys k ON k.f = {fold_key_sql('c.value')}"""
