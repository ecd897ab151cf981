"""Author lists, name parts, Metaphone codes, blocked pairs and diff masks."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from anais.functions.diff import diff_ops
from anais.functions.phonetic import metaphone
from anais.operators import names as N
from anais.plans.common import load_current
from anais.plans.jobs import _name_tables

# Codes the encoder must reproduce (published Metaphone variant).
PINNED_CODES = {
    "thalita": "0LT", "uchoa": "UX", "thyago": "0YK", "alexandre": "ALKSN", "souza": "SS",
    "carvalho": "KRFLH", "amandha": "AMNTH", "bittencourt": "BTNKR", "queiroz": "KRS", "gueiros": "KRS",
    "stinghen": "STNFN", "d'almeida": "TLMT", "schwartz": "XWRTS", "hernandes": "HRNNT", "joao": "J",
    "giovanna": "JFN", "ximenes": "SMNS", "garcia": "KRX", "cristiano": "KRSXN", "nascimento": "NSMNT",
    "washington": "WXNKT", "red": "RT", "blue": "BL", "large": "LRJ", "new": "N", "cold": "KLT",
    "hot": "HT", "old": "OLT", "small": "SML", "ring": "RNK", "bolt": "BLT", "widget": "WJT",
    "gear": "JR", "gizmo": "JSM", "plate": "PLT", "rod": "RT", "anvil": "ANFL",
}


@pytest.mark.parametrize("word,code", sorted(PINNED_CODES.items()))
def test_metaphone_pinned(word, code):
    assert metaphone(word) == code


def test_metaphone_empty_and_non_letters():
    assert metaphone("") == ""
    assert metaphone("'-") == ""
    assert metaphone(None) is None


def test_metaphone_column_matches_python(spark):
    words = list(PINNED_CODES) + ["", "knight", "aeon", "xavier", "wright"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = dict(N.word_codes(df).collect())
    assert got == {w: metaphone(w) for w in set(words)}


# Author lists made up for the tests.
AUTHOR_ROWS = [
    (1, "Nóra Vidal; Otto Prado Júnior."),
    (2, "NORA VIDAL ;; nora vidal"),
    (3, "Nora Vidal.; Ivo"),
    (4, "Ada Neto; Ada Corvo Filho Jr"),
    (5, "Vidal, Nora"),
    (6, ";"),
    (7, None),
]


@pytest.fixture()
def author_records(spark):
    return spark.createDataFrame(AUTHOR_ROWS, "codigo bigint, autores string")


def test_author_mentions_rules(author_records):
    m = {(r.codigo, r.pos): (r.raw, r.autor) for r in N.author_mentions(author_records).collect()}
    assert m[(1, 1)] == ("Nóra Vidal", "nora vidal")
    assert m[(1, 2)] == ("Otto Prado Júnior", "otto prado junior")
    assert m[(2, 1)][1] == "nora vidal" and m[(2, 2)][1] == "nora vidal"
    assert m[(3, 1)][1] == "nora vidal."
    assert m[(5, 1)][1] == "vidal, nora"
    assert m[(6, 1)] == ("", "")
    assert not any(k[0] == 7 for k in m)


def test_author_rollup_counts_repeats(author_records):
    r = {x.autor: (x.n, x.codigos) for x in N.author_rollup(N.author_mentions(author_records)).collect()}
    assert r["nora vidal"] == (3, [1, 2, 2])
    assert "" not in r
    assert "nora vidal." in r


def test_name_parts_suffixes(author_records):
    rollup = N.author_rollup(N.author_mentions(author_records))
    p = {x.autor: x for x in N.name_parts(rollup.select("autor")).collect()}
    assert p["otto prado junior"].surname == "prado"
    assert p["ivo"].surname == "ivo"
    assert p["ada neto"].surname == "ada"
    assert p["ada corvo filho jr"].surname == "filho"
    assert p["nora vidal."].autor_trm == "nora vidal"


# Pairs made up for the tests: (nome1 later member, nome2, score, kept, mask).
PAIRS = [
    ("nora telles vidal", "nora teles vidal", 94, True, "NORA TE?LES VIDAL"),
    ("nora teles vidol", "nora teles vidal", 94, True, "NORA TELES VID??L"),
    ("otto prado", "otto edgar prado", 62, True, "OTTO?????? PRADO"),
    ("ivo luan", "ivo lua", 88, True, "IVO LUA?"),
    ("ada bel corvina", "ada bel corvxyz", 80, False, None),
    ("abel corvo", "abel cwxyz", 60, False, None),
    ("nora vidal", "nora vidal", 100, True, "NORA VIDAL"),
]


def _pair_members(spark):
    rows = []
    for i, (n1, n2, *_rest) in enumerate(PAIRS):
        rows.append(("B", str(i), 1, n2, 2))
        rows.append(("B", str(i), 2, n1, 2))
    return spark.createDataFrame(rows, "first string, last string, pos int, nome string, n bigint")


def test_similar_pairs_fixture(spark):
    got = {(r.nome1, r.nome2): r.score for r in N.similar_pairs(_pair_members(spark)).collect()}
    for n1, n2, score, kept, _ in PAIRS:
        assert ((n1, n2) in got) == kept, (n1, n2)
        if kept:
            assert got[(n1, n2)] == score


def test_similar_pairs_strict_without_relax(spark):
    got = {(r.nome1, r.nome2) for r in N.similar_pairs(_pair_members(spark), relax=False).collect()}
    assert ("otto prado", "otto edgar prado") not in got


def test_review_sheet_masks(spark):
    sheet = {(r.nome1, r.nome2): r for r in N.review_sheet(N.similar_pairs(_pair_members(spark))).collect()}
    for n1, n2, score, kept, mask in PAIRS:
        if kept:
            row = sheet[(n1, n2)]
            assert row.dif_12 == mask
            assert row.perc_semelhanca == score
            assert row.usar is None and row.correto is None


def test_html_diff(spark):
    df = spark.createDataFrame([("ab", "ac")], "nome1 string, nome2 string")
    row = N.pair_diffs(df, bold=False).first()
    assert row.dif_html == "A<del>b</del><ins>c</ins>"


def test_diff_rebuilds_both_names():
    rnd = random.Random(7)
    for _ in range(300):
        a = "".join(rnd.choice("abc d") for _ in range(rnd.randint(0, 9)))
        b = "".join(rnd.choice("abc d") for _ in range(rnd.randint(0, 9)))
        ops = diff_ops(a, b)
        assert "".join(o[2:] for o in ops if o[0] != "+") == a
        assert "".join(o[2:] for o in ops if o[0] != "-") == b


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_blocked_join_equals_all_pairs_with_tiles(spark):
    """A large block cut into tiles gives exactly the all-pairs result."""
    rnd = random.Random(3)
    alphabet = "aeiorstn "
    rows = []
    for block, size in [("big", 40), ("small", 5), ("pair", 2)]:
        names = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(3, 12))).strip() or "x" for _ in range(size)]
        for pos, name in enumerate(names, 1):
            rows.append((block, "L", pos, name, size))
    members = spark.createDataFrame(rows, "first string, last string, pos int, nome string, n bigint")
    got = sorted((r.first, r.pos1, r.pos2, r.score) for r in N.similar_pairs(members, tile=7).collect())
    want = []
    by_block = {}
    for b, _l, pos, name, _n in rows:
        by_block.setdefault(b, []).append((pos, name))
    for b, ms in by_block.items():
        for (p1, n1), (p2, n2) in itertools.permutations(ms, 2):
            if p1 <= p2:
                continue
            d = _lev(n1, n2) / max(len(n1), len(n2))
            one = n1.count(" ") == 1 or n2.count(" ") == 1
            if d < 0.2 or (one and d < 0.4):
                want.append((b, p1, p2, round(100 * (1 - d))))
    assert got == sorted(want)


def test_pairs_at_the_bounds_of_every_length(spark):
    """Distances just below, at and above both bounds, for names of up to 60 letters made up for the test."""
    rows, want = [], {}
    for length, relaxed in itertools.product(range(2, 61), (False, True)):
        for edits in {int(length * share) + k for share in (0.2, 0.4) for k in (-1, 0, 1)} & set(range(length)):
            name = " " + "a" * (length - 1) if relaxed else "a" * length
            block = f"{length}-{edits}-{relaxed}"
            rows += [(block, "L", 1, name, 2), (block, "L", 2, name[: length - edits] + "b" * edits, 2)]
            d = edits / length
            if d < 0.2 or relaxed and d < 0.4:
                want[block] = round(100 * (1 - d))
    members = spark.createDataFrame(rows, "first string, last string, pos int, nome string, n bigint")
    assert {r.first: r.score for r in N.similar_pairs(members).select("first", "score").collect()} == want


def test_edit_distance_runs_once_to_choose_a_pair_and_once_for_its_score(spark):
    plan = N.similar_pairs(_pair_members(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("levenshtein(") == 2


def test_names_are_taken_from_the_export_once(spark, sf0001):
    from anais.plans.names import phonetic_keys

    assert "submissions.parquet" not in phonetic_keys(spark, sf0001)._jdf.queryExecution().toString()


def test_block_members_leave_out_missing_codes_and_count_equal_names(spark):
    rows = [("A", "B", "x", "x"), ("A", "B", "x", "x"), ("A", None, "y", "y"), ("A", None, "z", "z"), (None, "B", "w", "w")]
    keyed = spark.createDataFrame(rows, "first string, last string, autor string, autor_trm string")
    assert sorted(map(tuple, N.block_members(keyed).collect())) == [("A", "B", 1, "x", 2), ("A", "B", 2, "x", 2)]


def test_block_members_order(spark):
    keyed = spark.createDataFrame(
        [("A", "B", "x", "maria  silva"), ("A", "B", "y", "maria silva"), ("A", "B", "z", "maria-silva"), ("C", "D", "w", "solo")],
        "first string, last string, autor string, autor_trm string",
    )
    m = sorted((r.pos, r.nome) for r in N.block_members(keyed).collect())
    assert [n for _, n in m] == ["maria  silva", "maria silva", "maria-silva"]
    blocks = N.phonetic_blocks(keyed).collect()
    assert len(blocks) == 1 and blocks[0].autores == "maria  silva|maria silva|maria-silva" and blocks[0].n == 3


def test_similar_pairs_plan_has_no_cartesian_product(spark, sf0001):
    from anais.plans.names import similar_pairs

    plan = similar_pairs(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from anais.plans.names import review_sheet

    a = sorted(map(tuple, review_sheet(spark, sf0001).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = sorted(map(tuple, review_sheet(spark, sf0001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


def test_sheet_of_the_reports_is_stored_before_it_is_sorted(spark, sf0001):
    *_, sheet = _name_tables(load_current(spark, sf0001, "autores"))
    assert "ArrowEvalPython" not in sheet._jdf.queryExecution().toString()
    assert sheet.count() > 0


def test_block_report_is_sorted_where_its_names_were_grouped(spark, sf0001):
    _, blocks, _ = _name_tables(load_current(spark, sf0001, "autores"))
    plan = blocks.orderBy("first", "last")._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("InMemoryTableScan")[0].count("Exchange") == 1
    assert blocks.count() > 0
