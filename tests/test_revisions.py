"""Shortest edits against a plain table of distances, and the changes between exports."""

import datetime
import random

import pytest

from anais.functions import edits
from anais.functions.edits import shortest_edit
from anais.operators.revisions import text_revisions
from anais.plans.records import abstract_revision_diffs

from conftest import data_root


def least_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last if x == y else 1 + min(row[j], row[j - 1])
    return row[-1]


def sides(ops):
    return tuple("".join(op[2:] for op in ops if op[:2] in ("  ", mark)) for mark in ("- ", "+ "))


@pytest.mark.parametrize("table_bits", [1, 60, edits.TABLE_BITS])
def test_edits_are_right_and_shortest(monkeypatch, table_bits):
    monkeypatch.setattr(edits, "TABLE_BITS", table_bits)
    rng = random.Random(3)
    texts = ["", "a", "ação 🙂", "ação"] + ["".join(rng.choices("ab é", k=rng.randrange(30))) for _ in range(40)]
    for a in texts:
        for b in texts:
            ops = shortest_edit(a, b)
            assert sides(ops) == (a, b)
            assert sum(len(op) - 2 for op in ops if op[:2] != "  ") == least_edits(a, b)
            assert all(len(op) > 2 for op in ops) and all(x[:2] != y[:2] for x, y in zip(ops, ops[1:]))


def test_long_texts():
    rng = random.Random(5)
    a = "".join(rng.choices("abcdefgh ", k=100_000))
    b = "".join(c for c in a if rng.random() > 0.02) + "end"
    ops = shortest_edit(a, b)
    assert sides(ops) == (a, b)
    assert sum(len(op) - 2 for op in ops if op[:2] == "- ") - sum(len(op) - 2 for op in ops if op[:2] == "+ ") == len(a) - len(b)


def test_changes_between_exports(spark):
    day = [datetime.datetime(2026, 1, d) for d in range(1, 6)]
    # Made-up versions: repeated rows, a null, outer spaces, and an export with two texts.
    rows = [(1, day[0], "old text"), (1, day[0], " old text "), (1, day[1], "new text"), (1, day[2], "new text"), (1, day[3], None)]
    rows += [(2, day[0], "a"), (2, day[1], "b"), (2, day[1], "c"), (2, day[2], "d"), (2, day[4], "d e"), (3, day[0], "alone")]
    found = text_revisions(spark.createDataFrame(rows, "codigo long, exported_at timestamp, resumo string"), "resumo")
    got = {(r[0], r[1]): tuple(r[2:]) for r in found.collect()}
    assert got == {
        (1, day[1]): (day[0], ["- old", "+ new", "   text"], 3, 3),
        (1, day[3]): (day[2], ["- new text"], 8, 0),
        (2, day[4]): (day[2], ["  d", "+  e"], 0, 2),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_abstracts(spark, folder):
    found = abstract_revision_diffs(spark, f"{data_root()}/{folder}").collect()
    assert found and len({(r["codigo"], r["exported_at"]) for r in found}) == len(found)
    for r in found:
        old, new = sides(r["ops"])
        assert old != new and r["n_inserted"] - r["n_deleted"] == len(new) - len(old)
