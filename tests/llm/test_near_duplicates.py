"""Near-duplicate components against all pairs of small made-up documents."""

import random
import re

from anais.llm.near_duplicates import _Join, near_duplicates, without_near_duplicates


def all_pairs(texts, width, percent):
    """Shingle counts and components, from every pair of texts."""
    sets = {}
    for k, t in texts.items():
        w = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        sets[k] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    part = {k: k for k in texts}

    def top(k):
        while part[k] != k:
            k = part[k]
        return k

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                one, other = sorted((top(a), top(b)))
                part[other] = one
    return {k: (len(sets[k]), top(k)) for k in texts}


def made_up_texts():
    """Families of edited copies, shared passages, short texts and odd ones."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 6)))
    passage = [word() for _ in range(40)]
    texts = ["", None, " \n", "a", "A", "a b", "b a", "a b c", "Ü b c d"]
    for _ in range(8):
        base = [word() for _ in range(rng.choice([12, 60, 150]))] + passage * rng.randrange(2)
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy[: len(copy) - rng.randrange(3)]))
    texts += [" ".join([word(), *passage, word()]) for _ in range(25)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_components_equal_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, n string")
    for width, percent in ((3, 90), (5, 80)):
        got = {r[0]: (r[1], r[2]) for r in near_duplicates(docs, width, percent).collect()}
        want = all_pairs(texts, width, percent)
        assert got == want
        kept = without_near_duplicates(docs, width, percent)
        assert kept.columns == docs.columns
        assert {r[0] for r in kept.select("doc_id").collect()} == {c for _, c in want.values()}


def test_copies_that_share_an_id_or_have_none(spark):
    one, two, three = (" ".join(f"{w}{k}" for k in range(30)) for w in "abc")
    rows = [(None, one), (7, one), (7, one), (7, two), (None, three), (None, three), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in without_near_duplicates(docs, 3, 90).collect()]
    assert sorted(kept, key=str) == sorted([(7, one), (7, two), (None, three), (None, None), (8, "")], key=str)


def test_texts_from_one_template_do_not_meet(spark):
    text = "404 the item number {} is no longer available in our shop please go back"
    docs = spark.createDataFrame([(k, text.format(k)) for k in range(500)], "doc_id long, text string")
    assert _Join(docs, 3, 90).shared().count() == 0
    small = spark.createDataFrame([(k, f"item {k} sold out") for k in range(500)], "doc_id long, text string")
    assert _Join(small, 3, 90).shared().count() == 0


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
