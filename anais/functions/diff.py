"""Character-level edit annotations between two spellings.

``difflib.Differ`` compares the two names one character at a time; its opcode
list is produced in an Arrow-batched pandas UDF and rendered back in Spark with
``transform`` and ``array_join``. Only kept name pairs reach this code.
"""

from __future__ import annotations

import sys
import difflib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from anais.functions.text import html_escape
from pyspark import cloudpickle

# Ship this module's code inside the UDFs, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def diff_ops(a: str | None, b: str | None) -> list[str] | None:
    """Differ's per-character lines ('  x', '- x', '+ x'); hint lines are dropped."""
    if a is None or b is None:
        return None
    return [line for line in difflib.Differ().compare(a, b) if not line.startswith("?")]


@F.pandas_udf(ArrayType(StringType()))
def _ops_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([diff_ops(x, y) if isinstance(x, str) and isinstance(y, str) else None for x, y in zip(a, b)])


def diff_ops_column(a: Column, b: Column) -> Column:
    return _ops_udf(a, b)


def render_mask(ops: Column, placeholder: str = "?") -> Column:
    """Shared characters upper-cased; each inserted or deleted one as ``placeholder``."""
    return F.array_join(
        F.transform(
            ops,
            lambda op: F.when(F.substring(op, 1, 2) == F.lit("  "), F.upper(F.substring(op, 3, 1 << 20))).otherwise(
                F.lit(placeholder)
            ),
        ),
        "",
    )


def render_html(ops: Column, bold: bool = True) -> Column:
    """Shared characters upper-cased; edits wrapped in <ins>/<del>, escaped."""
    ob, cb = ("<b>", "</b>") if bold else ("", "")

    def one(op: Column) -> Column:
        tag = F.substring(op, 1, 2)
        ch = html_escape(F.substring(op, 3, 1 << 20))
        return (
            F.when(tag == F.lit("  "), F.upper(ch))
            .when(tag == F.lit("+ "), F.concat(F.lit(ob + "<ins>"), ch, F.lit("</ins>" + cb)))
            .when(tag == F.lit("- "), F.concat(F.lit(ob + "<del>"), ch, F.lit("</del>" + cb)))
        )

    return F.array_join(F.transform(ops, one), "")


def rebuild_side(ops: Column, side: str) -> Column:
    """Rebuild the first ('a') or second ('b') string from the opcodes."""
    drop = "+ " if side == "a" else "- "
    kept = F.filter(ops, lambda op: F.substring(op, 1, 2) != F.lit(drop))
    return F.array_join(F.transform(kept, lambda op: F.substring(op, 3, 1 << 20)), "")
