"""Reference SQL (DuckDB) for the author-name queries that SQL can state."""

from anais.plans.records_sql import CURRENT_RECORDS_CTE


def fold_sql(expr: str) -> str:
    """DuckDB form of the accent folding used by the library (lower case)."""
    out = f"strip_accents({expr})"
    for a, b in [("ß", "ss"), ("æ", "ae"), ("Æ", "AE"), ("œ", "oe"), ("Œ", "OE"), ("ø", "o"), ("Ø", "O")]:
        out = f"replace({out}, '{a}', '{b}')"
    return f"lower({out})"


def fold_key_sql(expr: str) -> str:
    """The same with every run of white space as one space, and none at the ends."""
    return f"trim(regexp_replace({fold_sql(expr)}, '[\\s\\x0b\\x{{85}}\\p{{Z}}]+', ' ', 'g'), ' ')"


# Mentions and roll-up over a `records` CTE defined before them.
MENTIONS_CTE = f"""
lists AS (
  SELECT codigo, string_split_regex(trim(autores, ' ;.,'), '\\s*;[;\\s]*') AS l FROM records WHERE autores IS NOT NULL
),
pieces AS (SELECT codigo, unnest(generate_series(1, len(l))) AS pos, unnest(l) AS raw FROM lists),
mentions AS (SELECT codigo, pos::INTEGER AS pos, raw, {fold_sql('raw')} AS autor FROM pieces),
rollup AS (
  SELECT autor, count(*) AS n, list_sort(list(codigo)) AS codigos FROM mentions WHERE autor <> '' GROUP BY autor
)"""

AUTHOR_MENTIONS_CTE = f"{CURRENT_RECORDS_CTE},{MENTIONS_CTE}"

AUTHOR_MENTIONS_SQL = f"WITH {AUTHOR_MENTIONS_CTE} SELECT * FROM mentions"

AUTHOR_ROLLUP_SQL = f"WITH {AUTHOR_MENTIONS_CTE} SELECT * FROM rollup"

NAME_PARTS_SQL = f"""WITH {AUTHOR_MENTIONS_CTE},
t AS (SELECT autor, trim(autor, ' .,;') AS autor_trm FROM rollup),
w AS (SELECT autor, autor_trm, string_split(autor_trm, ' ') AS w FROM t WHERE autor_trm <> '')
SELECT autor, autor_trm, w[1] AS given, w[-1] AS last_token,
       CASE WHEN len(w) = 1 THEN w[1]
            WHEN w[-1] IN ('junior', 'jr', 'jr.', 'filho', 'filha', 'neto', 'neta') THEN w[-2]
            ELSE w[-1] END AS surname
FROM w"""

AUTHOR_THEME_SETS_SQL = f"""WITH {AUTHOR_MENTIONS_CTE}
SELECT m.autor,
       CASE WHEN count(r.temario) > 0 THEN list_sort(list(DISTINCT r.temario) FILTER (WHERE r.temario IS NOT NULL)) END AS themes,
       bool_or(r.temario IS NULL) AS has_null
FROM mentions m JOIN records r USING (codigo) WHERE m.autor <> '' GROUP BY m.autor"""

TOP_AUTHORS_SQL = f"""WITH {AUTHOR_MENTIONS_CTE},
per AS (SELECT autor, count(DISTINCT codigo) AS n_records FROM mentions WHERE autor <> '' GROUP BY autor)
SELECT (row_number() OVER (ORDER BY n_records DESC, autor))::INTEGER AS rank, autor, n_records
FROM per ORDER BY n_records DESC, autor LIMIT 100"""

COAUTHOR_PAIRS_SQL = f"""WITH {AUTHOR_MENTIONS_CTE},
rn AS (SELECT DISTINCT codigo, autor FROM mentions WHERE autor <> '')
SELECT a.autor AS autor1, b.autor AS autor2, count(*) AS n
FROM rn a JOIN rn b ON a.codigo = b.codigo AND a.autor < b.autor GROUP BY a.autor, b.autor"""

APPROX_AUTHORS_BY_THEME_SQL = f"""WITH {AUTHOR_MENTIONS_CTE}
SELECT r.temario, count(DISTINCT m.autor) AS n_authors, count(*) AS n_mentions
FROM mentions m JOIN records r USING (codigo) WHERE m.autor <> '' GROUP BY r.temario"""

DUPLICATE_TITLES_SQL = f"""WITH {CURRENT_RECORDS_CTE},
k AS (SELECT codigo, trim(regexp_replace({fold_sql('titulo')}, '\\s+', ' ', 'g'), ' ') AS title_key FROM records)
SELECT title_key, count(*) AS n, list_sort(list(codigo)) AS codigos FROM k
WHERE title_key IS NOT NULL GROUP BY title_key HAVING count(*) >= 2"""
