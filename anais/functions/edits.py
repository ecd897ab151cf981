"""The shortest edit between two texts, character by character.

A row of the longest-common-subsequence table is one whole number: a bit is 0 where the
common part grows by that character of the second text. So a row takes a few operations on
long numbers. Small tables are kept and traced back. Of large ones only the middle row is
computed, from both ends, and the two halves are solved alone; memory then grows with
the texts and not with their product.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Ship this module's code inside the UDFs, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEPT, DELETED, INSERTED = "  ", "- ", "+ "
# Tables with more bits than this are split.
TABLE_BITS = 1 << 25


def shared_start(a: str, b: str) -> int:
    """Number of characters that both texts start with."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def table_rows(a: str, b: str) -> Iterator[int]:
    """The table's row after each character of ``a``."""
    places: dict[str, int] = {}
    for j, c in enumerate(b):
        places[c] = places.get(c, 0) | 1 << j
    full = row = (1 << len(b)) - 1
    for c in a:
        seen = row & places.get(c, 0)
        row = (row + seen | row - seen) & full
        yield row


def common_lengths(a: str, b: str) -> np.ndarray:
    """Longest common subsequence of ``a`` with each start of ``b``, from the empty one on."""
    row = 0
    for row in table_rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.r_[0, np.cumsum(1 - bits[: len(b)].astype(np.int64))]


def traced(a: str, b: str) -> list[tuple[str, str]]:
    """Single-character edits from ``a`` to ``b``, by the whole table."""
    rows, steps = list(table_rows(a, b)), []
    i, j = len(a), len(b)
    while i and j:
        if a[i - 1] == b[j - 1]:
            i, j = i - 1, j - 1
            steps.append((KEPT, a[i]))
        elif rows[i - 1] >> (j - 1) & 1:
            j -= 1
            steps.append((INSERTED, b[j]))
        else:
            i -= 1
            steps.append((DELETED, a[i]))
    return [(DELETED, a[:i]), (INSERTED, b[:j]), *reversed(steps)]


def edits(a: str, b: str) -> Iterator[tuple[str, str]]:
    """Pieces of text to keep, delete and insert, in order."""
    start = shared_start(a, b)
    end = shared_start(a[start:][::-1], b[start:][::-1])
    yield KEPT, a[:start]
    inner, other = a[start : len(a) - end], b[start : len(b) - end]
    if not inner or not other:
        yield from [(DELETED, inner), (INSERTED, other)]
    elif len(inner) == 1 or len(inner) * len(other) <= TABLE_BITS:
        yield from traced(inner, other)
    else:
        middle = len(inner) // 2
        left, right = inner[:middle], inner[middle:]
        cut = int(np.argmax(common_lengths(left, other) + common_lengths(right[::-1], other[::-1])[::-1]))
        yield from edits(left, other[:cut])
        yield from edits(right, other[cut:])
    yield KEPT, a[len(a) - end :]


def shortest_edit(a: str, b: str) -> list[str]:
    """Runs of characters with their mark; between kept runs the deleted one comes first."""
    runs = []
    for kept, some in groupby((e for e in edits(a, b) if e[1]), key=lambda e: e[0] == KEPT):
        pieces = list(some)
        for mark in [KEPT] if kept else [DELETED, INSERTED]:
            text = "".join(t for m, t in pieces if m == mark)
            runs += [mark + text] if text else []
    return runs


@F.pandas_udf(ArrayType(StringType()))
def shortest_edit_column(a: pd.Series, b: pd.Series) -> pd.Series:
    """``shortest_edit`` of two columns without nulls."""
    return pd.Series([shortest_edit(x, y) for x, y in zip(a, b)])
