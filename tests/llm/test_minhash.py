"""MinHash components against all pairs of small made-up documents."""

import numpy as np

from anais.llm.minhash import SIDE, minhash_duplicates, minhash_keys
from tests.llm.test_near_duplicates import all_pairs, made_up_texts


def test_components_equal_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, n string")
    for width, percent in ((5, 85), (3, 90)):
        got = {r[0]: (r[1], r[2]) for r in minhash_duplicates(docs, width, percent).collect()}
        assert got == all_pairs(texts, width, percent)


def test_keys_find_nearly_every_similar_pair():
    rng = np.random.default_rng(5)
    sets, n = [], 3000
    for _ in range(n):
        common = rng.integers(0, 1 << 63, 85, dtype=np.uint64)
        sets += [np.r_[common, rng.integers(0, 1 << 63, k, dtype=np.uint64)] for k in (7, 8)]
    same = minhash_keys(sets).reshape(n, 2, 2, SIDE)
    same = (same[:, 0] == same[:, 1]).any(axis=2).all(axis=1)
    assert same.sum() >= n - 1


def test_ids_that_repeat_or_are_missing_and_an_empty_table(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (9, text), (8, None)], "doc_id long, text string")
    assert sorted(minhash_duplicates(docs).collect()) == [(7, 26, 7), (7, 26, 7), (8, 0, 8), (9, 26, 7)]
    assert minhash_duplicates(docs.limit(0)).count() == 0
