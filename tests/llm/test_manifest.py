"""Roots and proofs against a manifest built level by level, on made-up documents."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from anais.llm.manifest import build_manifest, fold, record_digest, siblings


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proofs(nodes):
    """The root over some nodes, and for each node its siblings from the bottom up."""
    found, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            other = place ^ 1
            found[k] += [nodes[other]] if other < len(nodes) else []
            at[k] = place // 2
        nodes = [h(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], found


def by_levels(rows):
    """{doc_id: (leaf, subroot, root, siblings)}, with the levels of every tree at once."""
    def field(x):
        return "-" if x is None else f"{len(str(x).encode())}:{x}"

    rows = sorted(rows, key=lambda r: ((r[1] or "").encode(), r[1] is not None, r[0]))
    trees = [(lang, list(group)) for lang, group in groupby(rows, key=lambda r: r[1])]
    trees.sort(key=lambda t: (t[0] is not None, (t[0] or "").encode()))
    below = [proofs([h(*map(field, r)) for r in group]) for _, group in trees]
    root, above = proofs([subroot for subroot, _ in below])
    return {
        r[0]: (h(*map(field, r)), subroot, root, "".join(own + top))
        for (_, group), (subroot, found), top in zip(trees, below, above)
        for r, own in zip(group, found)
    }


def built(spark, rows, levels=12):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string").repartition(3)
    leaf = record_digest(*map(F.col, docs.columns)).alias("leaf")
    return build_manifest(docs.select("doc_id", "lang", "root", leaf), "lang", "doc_id", "leaf", levels)


@pytest.mark.parametrize("levels", [2, 12])
def test_roots_and_proofs_equal_a_plain_build(spark, levels):
    sizes = {"en": 70, "de": 17, "é": 5, "": 4, None: 3, "fr": 1}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(7 * k % 1009 - 90, lang, "ä" * (k % 5) if k % 11 else None, None) for k, lang in enumerate(langs)]
    found = built(spark, rows, levels).select("row.doc_id", "row.leaf", "subroot", "root", siblings(F.col("steps")), fold(F.col("row.leaf"), F.col("steps")))
    want = by_levels(rows)
    got = found.collect()
    assert len(got) == len(rows)
    for doc_id, *values, folded in got:
        assert tuple(values) == want[doc_id]
        assert folded == values[2]


def test_a_changed_row_fails(spark):
    found = built(spark, [(k, "en", "text", None) for k in range(9)])
    changed = fold(F.sha2(F.lit("made up"), 256), F.col("steps"))
    assert found.filter(changed == F.col("root")).count() == 0


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    rows = [(None, None, None, None)] * 3 + [(1, "en", "a", None)] * 2 + [(1, "en", "b", None)]
    found = built(spark, rows).select("*", fold(F.col("row.leaf"), F.col("steps")).alias("folded"))
    assert found.filter("folded = root").count() == 6
    assert built(spark, rows).select("root").distinct().count() == 1
    assert built(spark, []).count() == 0


def test_one_row(spark):
    row = built(spark, [(5, "en", "a", None)]).select("row.leaf", "subroot", "root", "steps").first()
    assert row.leaf == row.subroot == row.root and row.steps == []
