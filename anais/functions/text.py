"""Column-level text helpers shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so the work
stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decomposable_latin() -> tuple[str, str]:
    """Build the accent table from Unicode decomposition rather than by hand.

    Every letter in the Latin-1 supplement and the Latin extended blocks whose
    canonical decomposition starts with an ASCII letter maps to that letter.
    """
    src, dst = [], []
    ranges = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]
    for lo, hi in ranges:
        for cp in range(lo, hi):
            ch = chr(cp)
            base = unicodedata.normalize("NFD", ch)[0]
            if base != ch and base.isascii() and base.isalpha():
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


_ACCENT_SRC, _ACCENT_DST = _decomposable_latin()

# Letters with no canonical decomposition that are still folded to ASCII.
EXPANSIONS = [
    ("ß", "ss"), ("ẞ", "SS"),
    ("æ", "ae"), ("Æ", "AE"),
    ("œ", "oe"), ("Œ", "OE"),
    ("ø", "o"), ("Ø", "O"),
]

# Characters stripped from both ends of author names and lists.
NAME_EDGE_CHARS = " ;.,"


def unaccent(c: Column) -> Column:
    """Replace accented letters by their base letter; ß becomes ss, æ ae, ø o."""
    out = F.translate(c, _ACCENT_SRC, _ACCENT_DST)
    # Combining marks left over from decomposed input.
    out = F.regexp_replace(out, r"\p{Mn}+", "")
    for a, b in EXPANSIONS:
        out = F.replace(out, F.lit(a), F.lit(b))
    return out


def fold(c: Column) -> Column:
    """Accent-free lower case, the form used to compare names."""
    return F.lower(unaccent(c))


def strip_chars(c: Column, chars: str) -> Column:
    """Remove any of ``chars`` from both ends."""
    return F.btrim(c, F.lit(chars))


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and newlines stay."""
    return F.btrim(c, F.lit(" "))


def collapse_ws(c: Column) -> Column:
    """Collapse every run of (Unicode) whitespace to one space and trim."""
    return trim_spaces(F.regexp_replace(c, r"(?U)\s+", " "))


def fold_key(c: Column) -> Column:
    """Accent-free lower case with whitespace runs collapsed and trimmed."""
    return collapse_ws(fold(c))


def name_key(c: Column) -> Column:
    """Matching key of a person's name: edges stripped, unaccented, lower."""
    return fold(strip_chars(c, NAME_EDGE_CHARS))


def html_escape(c: Column) -> Column:
    """Escape &, < and > for HTML and XML text."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def xml_escape(c: Column) -> Column:
    """Escape text for an XML element body or attribute value."""
    return F.replace(html_escape(c), F.lit('"'), F.lit("&quot;"))


def concat_skip_nulls(*cols: Column) -> Column:
    """Concatenate, treating nulls as empty strings."""
    return F.concat_ws("", *cols)


def count_char(c: Column, ch: str) -> Column:
    """Number of occurrences of a single character."""
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def initcap_upper_only(c: Column) -> Column:
    """Re-case a text written entirely in capitals; leave other texts alone.

    The first letter after the start, a space or a hyphen becomes upper case,
    every other letter lower case.
    """
    lowered = F.lower(c)
    # Upper-case the first letter of each space- or hyphen-separated word.
    words = F.split(lowered, "(?<=[ -])", -1)
    recased = F.array_join(
        F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))),
        "",
    )
    is_all_caps = (F.upper(c) == c) & (F.lower(c) != c)
    return F.when(is_all_caps, recased).otherwise(c)
