"""Original Metaphone (L. Philips, "Hanging on the Metaphone", 1990).

This is the variant found in common SQL extensions: 'th' is the digit 0, 'sh'
sounds are X, a 'gh' is F unless a B, D or H stands three letters back (or an H
four back), 'sch' before 'w' is X, 'chr' and 'sch' are K, and only ASCII letters
count. The encoder is a per-word helper; the operators call it once per
distinct word through an Arrow-batched pandas UDF and join the codes back.
"""

from __future__ import annotations

import sys
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark import cloudpickle

# Ship this module's code inside the UDFs, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOWELS = set("AEIOU")
SOFTENERS = set("EIY")          # make C and G soft
H_AFFECTORS = set("CGPST")      # an H after these is silent
GH_BLOCKERS = set("BDH")        # keep GH silent three letters on
PASS_THROUGH = set("FJLMNR")


def metaphone(word: str | None, max_len: int = 5) -> str | None:
    """Metaphone code of one word, upper case, cut to ``max_len`` characters."""
    if word is None:
        return None
    w = word.upper()
    n = len(w)

    def at(i: int) -> str:
        return w[i] if 0 <= i < n else ""

    def is_letter(ch: str) -> bool:
        return "A" <= ch <= "Z" if ch else False

    out: list[str] = []
    i = 0
    while i < n and not is_letter(w[i]):
        i += 1
    if i >= n:
        return ""

    # Word beginnings.
    c, nx = w[i], at(i + 1)
    if c == "A":
        if nx == "E":
            out.append("E")
            i += 2
        else:
            out.append("A")
            i += 1
    elif c in "GKP":
        if nx == "N":
            out.append("N")
            i += 2
    elif c == "W":
        if nx == "R":
            out.append("R")
            i += 2
        elif nx == "H" or nx in VOWELS and nx:
            out.append("W")
            i += 2
    elif c == "X":
        out.append("S")
        i += 1
    elif c in "EIOU":
        out.append(c)
        i += 1

    while i < n and len(out) < max_len:
        c = w[i]
        skip = 0
        if not is_letter(c):
            i += 1
            continue
        prev = at(i - 1)
        if c == prev and c != "C":
            i += 1
            continue
        nx = at(i + 1)
        after = at(i + 2) if nx else ""
        if c == "B":
            if not (prev == "M" and nx == ""):
                out.append("B")
        elif c == "C":
            if nx in SOFTENERS and nx:
                if nx == "I" and after == "A":
                    out.append("X")
                elif prev == "S":
                    pass
                else:
                    out.append("S")
            elif nx == "H":
                out.append("K" if (after == "R" or prev == "S") else "X")
                skip = 1
            else:
                out.append("K")
        elif c == "D":
            if nx == "G" and after in SOFTENERS and after:
                out.append("J")
                skip = 1
            else:
                out.append("T")
        elif c == "G":
            if nx == "H":
                if not (at(i - 3) in GH_BLOCKERS and at(i - 3) or at(i - 4) == "H"):
                    out.append("F")
                    skip = 1
            elif nx == "N":
                end_after = not is_letter(after)
                if not (end_after or (after == "E" and at(i + 3) == "D")):
                    out.append("K")
            elif nx in SOFTENERS and nx and prev != "G":
                out.append("J")
            else:
                out.append("K")
        elif c == "H":
            if nx in VOWELS and nx and prev not in H_AFFECTORS:
                out.append("H")
        elif c == "K":
            if prev != "C":
                out.append("K")
        elif c == "P":
            out.append("F" if nx == "H" else "P")
        elif c == "Q":
            out.append("K")
        elif c == "S":
            if nx == "I" and after in ("O", "A"):
                out.append("X")
            elif nx == "H":
                out.append("X")
                skip = 1
            elif nx == "C" and at(i + 2) == "H" and at(i + 3) == "W":
                out.append("X")
                skip = 2
            else:
                out.append("S")
        elif c == "T":
            if nx == "I" and after in ("O", "A"):
                out.append("X")
            elif nx == "H":
                out.append("0")
                skip = 1
            elif not (nx == "C" and after == "H"):
                out.append("T")
        elif c == "V":
            out.append("F")
        elif c == "W":
            if nx in VOWELS and nx:
                out.append("W")
        elif c == "X":
            out.append("K")
            out.append("S")
        elif c == "Y":
            if nx in VOWELS and nx:
                out.append("Y")
        elif c == "Z":
            out.append("S")
        elif c in PASS_THROUGH:
            out.append(c)
        i += 1 + skip
    return "".join(out)[:max_len]


def metaphone_column(col, max_len: int = 5):
    """Arrow-batched Metaphone over a string column."""

    @F.pandas_udf(StringType())
    def _encode(words: pd.Series) -> pd.Series:
        return words.map(lambda s: metaphone(s, max_len) if isinstance(s, str) else None)

    return _encode(col)
