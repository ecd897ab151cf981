"""Connected components and co-author groups against a plain union-find."""

from __future__ import annotations

import random

from anais.operators.graph import connected_components
from anais.operators.stats import coauthor_components


def union_find_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find_on_a_random_graph(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    # A long path, which needs many rounds without pointer jumping.
    edges += [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(60)]
    # A self link only registers its node.
    edges.append(("lonely", "lonely"))
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    seen = sorted({x for e in edges for x in e})
    assert got == union_find_components([e for e in edges if e[0] != e[1]], seen)


def test_coauthor_components_link_names_through_shared_records(spark):
    # Made-up mentions: (codigo, pos, raw, autor); empty names belong to no group.
    mentions = [
        (1, 1, "A", "ana"), (1, 2, "B", "bia"),
        (2, 1, "B", "bia"), (2, 2, "C", "caio"), (2, 3, "C", "caio"),
        (3, 1, "D", "davi"),
        (4, 1, "", ""), (4, 2, "E", "eva"), (4, 3, "F", "fabio"),
        (5, 1, "F", "fabio"), (5, 2, "G", "gil"),
        (6, 1, "", ""),
    ]
    df = spark.createDataFrame(mentions, "codigo bigint, pos int, raw string, autor string")
    got = {(r.autor, r.component, r.size) for r in coauthor_components(df).collect()}
    assert got == {
        ("ana", "ana", 3), ("bia", "ana", 3), ("caio", "ana", 3),
        ("davi", "davi", 1),
        ("eva", "eva", 3), ("fabio", "eva", 3), ("gil", "eva", 3),
    }


def test_components_of_long_paths_in_any_order(spark):
    path = [1, *range(500, 1, -1)]
    edges = [(f"{a:04d}", f"{b:04d}") for a, b in zip(path, path[1:])] + [("x", None), (None, "y"), (None, None), ("z", "z")]
    rows = connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert sorted(map(tuple, rows)) == [(f"{k:04d}", "0001") for k in range(1, 501)] + [(c, c) for c in "xyz"]
