"""Institution variant pairs against an all-pairs brute force over the real keys."""

from __future__ import annotations

import pytest

from anais.operators import institutions as I
from anais.plans import institutions as P

from conftest import data_root


def edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_variant_pairs_equal_all_pairs(spark, folder):
    d = f"{data_root()}/{folder}"
    keys = sorted({r[0] for r in I.unit_keys(P._units(spark, d)).collect() if r[0] is not None})
    want = set()
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            longer = max(len(a), len(b))
            # The distance is at least the length gap, so wider gaps cannot pass.
            if abs(len(a) - len(b)) >= 0.15 * longer:
                continue
            dist = edit_distance(a, b)
            if dist / longer < 0.15:
                want.add((a, b, dist))
    got = {(r.key1, r.key2, r.distance) for r in P.institution_variant_pairs(spark, d).collect()}
    assert got == want
