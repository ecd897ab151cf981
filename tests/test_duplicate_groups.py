"""Groups of duplicate submissions and of institution spellings, against links followed one by one."""

import pytest

from anais.functions.text import fold_key
from anais.operators import institutions as I
from anais.operators import stats as S
from anais.plans import institutions as P
from anais.plans.analytics import duplicate_submission_groups
from anais.plans.common import load_current

from conftest import data_root


def groups(links):
    """Node -> all nodes connected with it."""
    found = {}
    for a, b in links:
        both = found.get(a, {a}) | found.get(b, {b})
        found.update(dict.fromkeys(both, both))
    return found


def runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_placeholder_titles_join_nothing(spark):
    # Made-up records: two versions of one work, two works under a placeholder title, one without an abstract.
    rows = [
        (5, "A Study", "one two three four five six"),
        (3, " a  study", "zero one two three four five"),
        (1, "Title", "some other words about quite different things"),
        (2, "Title", "nothing that the first one says is here"),
        (4, "Title", None),
        (9, "Short", "ok"),
        (8, "short", "OK"),
    ]
    found = S.duplicate_groups(spark.createDataFrame(rows, "codigo long, titulo string, resumo string"))
    assert sorted(map(tuple, found.collect())) == [(3, 3, 2), (5, 3, 2), (8, 8, 2), (9, 8, 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_duplicate_groups_equal_all_pairs(spark, folder):
    d = f"{data_root()}/{folder}"
    rows = load_current(spark, d, "titulo", "resumo").select("codigo", fold_key(S.F.col("titulo")), "resumo").collect()
    sets = [(c, t, runs(text)) for c, t, text in rows]
    links = []
    for i, (a, s, x) in enumerate(sets):
        for b, t, y in sets[i + 1 :]:
            common = len(x & y)
            if common and (s == t or common >= 0.8 * (len(x) + len(y) - common)):
                links.append((a, b))
    want = {(c, min(g), len(g)) for c, g in groups(links).items()}
    assert want and set(map(tuple, duplicate_submission_groups(spark, d).collect())) == want


def test_reviews_link_single_institutions(spark):
    units = "codigo long, affiliation_pos int, level int, unit string"
    submitted = spark.createDataFrame([(1, 1, 1, "UXA"), (2, 1, 1, "a"), (2, 2, 1, "b"), (3, 1, 1, "same"), (4, 1, 1, "x")], units)
    cleaned = spark.createDataFrame([(1, 1, 1, "Univ. A"), (1, 1, 2, "Unit"), (2, 1, 1, "c"), (3, 1, 1, "Same"), (4, 1, 1, "y")], units)
    reviewed = spark.createDataFrame([(1, True), (2, True), (3, True), (4, False)], "codigo long, overridden boolean")
    assert [tuple(r) for r in I.override_links(submitted, cleaned, reviewed).collect()] == [("uxa", "univ. a")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_follow_all_links(spark, folder):
    d = f"{data_root()}/{folder}"
    cleaned = P._units(spark, d)
    reviewed = I.override_links(P.institution_units(spark, d), cleaned, P.apply_institution_overrides(spark, d))
    links = [tuple(r)[:2] for r in P.institution_variant_pairs(spark, d).collect()] + [tuple(r) for r in reviewed.collect()]
    used = {}
    for codigo, unit, key in cleaned.filter("level = 1").select("codigo", "unit", fold_key(S.F.col("unit"))).collect():
        used.setdefault(key, {}).setdefault(unit, set()).add(codigo)
    want = set()
    for key, group in groups(links).items():
        spellings = [(-len(ids), unit) for k in group for unit, ids in used.get(k, {}).items()]
        want.add((key, min(spellings)[1], len(group)))
    assert want and set(map(tuple, P.institution_clusters(spark, d).collect())) == want
