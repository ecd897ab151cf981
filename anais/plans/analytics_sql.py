"""Reference SQL (DuckDB) for the corpus analytics that SQL can state exactly."""

from anais.plans.records_sql import CURRENT_RECORDS_CTE

# Every pair of current records whose abstracts' word 5-shingle sets have a
# Jaccard index of at least 0.8, by brute force over shared shingles.
NEAR_DUPLICATE_ABSTRACTS_SQL = f"""WITH {CURRENT_RECORDS_CTE},
w AS (
  SELECT codigo, list_filter(string_split_regex(lower(resumo), '\\s+'), lambda x: x <> '') AS w
  FROM records WHERE resumo IS NOT NULL
),
starts AS (SELECT codigo, w, unnest(range(1, greatest(len(w) - 4, 1) + 1)) AS i FROM w WHERE len(w) > 0),
sh AS (SELECT DISTINCT codigo, array_to_string(w[i:i + 4], ' ') AS s FROM starts),
sizes AS (SELECT codigo, count(*) AS n FROM sh GROUP BY codigo),
inter AS (
  SELECT a.codigo AS codigo1, b.codigo AS codigo2, count(*) AS k
  FROM sh a JOIN sh b ON a.s = b.s AND a.codigo < b.codigo GROUP BY 1, 2
),
scored AS (
  SELECT codigo1, codigo2, k::DOUBLE / (s1.n + s2.n - k)::DOUBLE AS similarity
  FROM inter JOIN sizes s1 ON s1.codigo = codigo1 JOIN sizes s2 ON s2.codigo = codigo2
)
SELECT codigo1, codigo2, similarity FROM scored WHERE similarity >= 0.8"""
