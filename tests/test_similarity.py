"""Exact similarity joins against brute force."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from anais.operators.similarity import edit_distance_pairs, lsh_candidates, minhash_signatures, shingle_hashes
from anais.operators.stats import near_duplicates


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_edit_distance_pairs_miss_nothing(spark):
    rnd = random.Random(1)
    base = ["universidade federal de campo alvo", "hospital das clinicas", "faculdade de medicina", "instituto aa"]
    keys = set(base)
    for _ in range(150):
        s = list(rnd.choice(base))
        for _ in range(rnd.randint(0, 5)):
            op = rnd.randint(0, 2)
            i = rnd.randrange(len(s))
            if op == 0:
                s[i] = rnd.choice("abcde ")
            elif op == 1:
                s.insert(i, rnd.choice("abcde"))
            elif len(s) > 3:
                del s[i]
        keys.add("".join(s))
    keys |= {"aaaa", "aaab", "ab", "ba", "aaaaaaaaaaaaaaaa", "aaaaaaaaaaaaaaab"}
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {(r.key1, r.key2): r.distance for r in edit_distance_pairs(df, 0.15).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(keys), 2):
        d = _lev(a, b)
        if d / max(len(a), len(b)) < 0.15:
            want[(a, b)] = d
    assert got == want


@pytest.mark.parametrize("ratio", [0.25, 0.4, 0.5])
def test_edit_distance_pairs_of_short_strings(spark, ratio):
    keys = ["".join(x) for n in (1, 2, 3, 4) for x in itertools.product("abx", repeat=n)] + ["abc", "axc", "abcdefg", "xbxdefg"]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {(r.key1, r.key2) for r in edit_distance_pairs(df, ratio).collect()}
    pairs = itertools.combinations(sorted(keys), 2)
    assert got == {(a, b) for a, b in pairs if _lev(a, b) / max(len(a), len(b)) < ratio}


def test_edit_distance_pairs_reject_ratios_they_cannot_serve(spark):
    with pytest.raises(ValueError):
        edit_distance_pairs(spark.createDataFrame([("a",)], "key string"), 0.6)


def _shingles(text: str, k: int = 5) -> set[str]:
    w = text.lower().split()
    if len(w) < k:
        return {" ".join(w)} if w else set()
    return {" ".join(w[i:i + k]) for i in range(len(w) - k + 1)}


def test_near_duplicates_exact_and_high_recall(spark):
    rnd = random.Random(2)
    vocab = [f"w{i}" for i in range(400)]
    texts = {}
    cid = 1
    for _ in range(30):
        base = [rnd.choice(vocab) for _ in range(rnd.randint(60, 120))]
        texts[cid] = " ".join(base)
        cid += 1
        for _ in range(rnd.randint(0, 2)):
            v = base[:]
            v[rnd.randrange(len(v))] = rnd.choice(vocab)
            texts[cid] = " ".join(v)
            cid += 1
    texts[cid] = "short text"
    texts[cid + 1] = "Short  TEXT"
    df = spark.createDataFrame([(k, v) for k, v in texts.items()], "codigo bigint, resumo string")
    got = {(r.codigo1, r.codigo2): r.similarity for r in near_duplicates(df).collect()}
    truth = {}
    for a, b in itertools.combinations(sorted(texts), 2):
        sa, sb = _shingles(texts[a]), _shingles(texts[b])
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.8:
            truth[(a, b)] = j
    assert set(got) <= set(truth)
    for k, v in got.items():
        assert abs(v - truth[k]) < 1e-12
    assert len(got) >= 0.95 * len(truth)


def test_signing_makes_no_row_for_each_shingle(spark):
    texts = spark.createDataFrame([(k, " ".join(f"w{k // 2}x{i}" for i in range(40))) for k in range(6)], "codigo long, resumo string")
    signed = minhash_signatures(shingle_hashes(texts, "codigo", "resumo"), 10)
    assert "Generate" not in signed._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, lsh_candidates(signed, 5, 2).collect())) == [(0, 1), (2, 3), (4, 5)]


def test_shingles_match_the_runs_of_any_text(spark):
    # Made up for the test: odd spacing, capitals with special small forms, short, blank and missing texts.
    texts = [
        "a b c d e f", "A  B\tC\nD E F ", "a b c d e a b c d e", "a b c", " A b\x0bC", "c b a", "", " \n ", None, "  x",
        "ΟΔΟΣ İstanbul Ç É ß æ", "οδος i̇stanbul ç é ß æ", "a b c d e f g", "ab c d e f", "a bc d e f",
    ] + [f"w{i} x y z w{i // 2} v" for i in range(2500)]
    df = spark.createDataFrame(list(enumerate(texts)), "codigo bigint, resumo string").coalesce(1)
    got = {r.id: r.shingles for r in shingle_hashes(df, "codigo", "resumo").collect()}
    pairs = set()
    for i, text in enumerate(texts):
        w = re.findall(r"[^ \t-\r]+", (text or "").lower())
        runs = [" ".join(w[at:at + 5]) for at in range(max(len(w) - 4, 1))] if w else []
        pairs |= set(zip(runs, got.pop(i, []), strict=True))
    assert not got
    # One hash for each run, and one run for each hash.
    assert len(pairs) == len({run for run, _ in pairs}) == len({value for _, value in pairs})


def test_the_search_handles_no_word_or_bucket_as_a_list_item_of_its_own(spark):
    texts = spark.createDataFrame([(k, " ".join(f"w{k // 3}x{i}" for i in range(40))) for k in range(6)], "codigo long, resumo string")
    sets = shingle_hashes(texts, "codigo", "resumo")
    assert "lambda" not in sets._jdf.queryExecution().optimizedPlan().toString()
    found = lsh_candidates(minhash_signatures(sets, 10), 5, 2)
    assert "collect_set" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(0, 1), (0, 2), (1, 2), (3, 4), (3, 5), (4, 5)]


def test_texts_without_words_have_no_near_duplicates(spark):
    blank = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, " \n")], "codigo long, resumo string").coalesce(1)
    assert shingle_hashes(blank, "codigo", "resumo").count() == 0
    assert near_duplicates(blank).count() == 0
