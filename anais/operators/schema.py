"""Schema-level operators: header normalisation and typed loading.

These act on column names and casts only; row values pass through Spark
expressions untouched.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anais.functions.text import trim_spaces

# Display headers of the submission system's export, in column order.
DISPLAY_HEADERS = [
    "Código", "Título", "Resumo", "Temário", "Modalidade aprovada", "E-mail",
    "Instituição", "Cidade", "Estado", "País", "Autores",
]


def identifier(header: str, ascii_only: bool = True) -> str:
    """'Modalidade aprovada' → 'modalidade_aprovada', 'E-mail' → 'e_mail'.

    Accented letters become their base letters; every run of characters other
    than ASCII letters, digits and underscore becomes one '_'; then lower case.
    Outer underscores are kept. With ``ascii_only=False`` letters, digits and
    hyphens of any script are kept.
    """
    if ascii_only:
        base = "".join(ch for ch in unicodedata.normalize("NFD", header) if not unicodedata.combining(ch))
        return re.sub(r"[^A-Za-z0-9_]+", "_", base).lower()
    return re.sub(r"[^\w-]+", "_", header).lower()


def normalize_columns(df: DataFrame, ascii_only: bool = True) -> DataFrame:
    """Rename every column to its identifier; two columns with one name fail."""
    names = [identifier(c, ascii_only) for c in df.columns]
    seen: dict[str, str] = {}
    for orig, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {orig!r} both become {new!r}")
        seen[new] = orig
    return df.toDF(*names)


def typed_load(df: DataFrame, fields: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """Map columns by position to ``fields``, trim spaces and cast.

    ``types`` maps a field to any Spark DDL type (default string). Under ANSI
    mode a value that does not cast fails the load.
    """
    types = types or {}
    if len(fields) > len(df.columns):
        raise ValueError(f"{len(fields)} fields for {len(df.columns)} columns")
    cols = []
    for src, name in zip(df.columns, fields):
        c = trim_spaces(F.col(src))
        t = types.get(name, "string")
        cols.append((c if t == "string" else c.cast(t)).alias(name))
    return df.select(*cols)
