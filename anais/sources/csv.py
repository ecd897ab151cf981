"""CSV in the source system's dialect, in both directions.

Rules: comma separators; a field holding a comma, double quote, line break or
leading or trailing whitespace is quoted and its quotes doubled; a null is an
empty unquoted field and an empty string is ``""``; quoted fields may span
lines. Spark's CSV writer does not quote outer whitespace, so lines are built
with Spark expressions and written as text, each part file starting with the
header. Reading uses Spark's CSV reader with options that keep ``""`` and
null apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Token no export contains; it makes only a bare empty field read as null.
_NULL_TOKEN = "\u0000\u0001null"


def csv_field(c: Column) -> Column:
    """One CSV field, quoted only where the dialect needs it."""
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(c.isNull(), F.lit(""))
        .when(c == F.lit(""), F.lit('""'))
        .when(c.rlike(r'[,"\r\n]|^\s|\s$'), quoted)
        .otherwise(c)
    )


def _as_text(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, ArrayType):
        # Arrays are written as {a,b,c}, as the source database prints them.
        return F.concat(F.lit("{"), F.array_join(c.cast("array<string>"), ",", "NULL"), F.lit("}"))
    if isinstance(dt, StringType):
        return c
    return c.cast("string")


def csv_lines(df: DataFrame) -> Column:
    """The CSV line of each row."""
    return F.concat_ws(",", *[csv_field(_as_text(df, n)) for n in df.columns])


def _header_line(columns: list[str]) -> str:
    def q(s: str) -> str:
        if s == "" or any(ch in s for ch in ',"\r\n') or s != s.strip():
            return '"' + s.replace('"', '""') + '"'
        return s

    return ",".join(q(c) for c in columns)


def csv_report_sink(
    df: DataFrame,
    path: str,
    order_by: list | None = None,
    header: bool = True,
    single_file: bool = False,
) -> int:
    """Write a sorted CSV report, replacing what is at ``path``.

    The global sort range-partitions the rows, so part files follow one
    another in order; ``single_file`` gathers them in one task, which only
    suits small reports. An empty report is a header alone. Returns the number of
    data rows written, counted during the write.
    """
    rows = df.orderBy(*order_by) if order_by else df
    written = Observation()
    body = rows.select(csv_lines(df).alias("value")).observe(written, F.count(F.lit(1)).alias("n"))
    if single_file:
        body = body.coalesce(1)
    head = _header_line(df.columns)
    if header:
        # The low 33 bits of the row id count from 0 within each partition.
        first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
        body = body.select(F.when(first, F.concat(F.lit(head + "\n"), "value")).otherwise(F.col("value")).alias("value"))
    body.write.mode("overwrite").option("lineSep", "\n").text(path)
    n = int(written.get["n"])
    if header and not n:
        df.sparkSession.createDataFrame([(head,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return n


def csv_scan(spark: SparkSession, path: str, columns: list[str] | None = None, header: bool = True) -> DataFrame:
    """Read CSV files with every column as text, quoted fields spanning lines.

    A bare empty field reads as null and ``""`` as the empty string.
    """
    r = (
        spark.read.option("header", header)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _NULL_TOKEN)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
    )
    if columns is not None:
        r = r.schema(StructType([StructField(c, StringType()) for c in columns]))
    return r.csv(path)


# Schema of an answered review sheet; ``usar`` stays text on purpose.
REVIEW_SHEET_SCHEMA = [
    ("perc_semelhanca", "int"), ("usar", "string"), ("dif_12", "string"),
    ("nome1", "string"), ("nome2", "string"), ("correto", "string"),
]


def review_sheet_load(sheet: DataFrame) -> DataFrame:
    """Take a review sheet's columns by name into the fixed schema.

    Extra columns are dropped; names lose outer spaces; the answer columns
    stay exactly as written.
    """
    cols = []
    for name, typ in REVIEW_SHEET_SCHEMA:
        c = F.col(name)
        if name in ("nome1", "nome2"):
            c = F.btrim(c, F.lit(" "))
        if typ != "string":
            c = c.cast(typ)
        cols.append(c.alias(name))
    return sheet.select(*cols)


def review_sheet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read an answered review sheet written as CSV."""
    raw = csv_scan(spark, path)
    trimmed = raw.select(
        *[F.trim(F.col(c)).alias(c) if c == "perc_semelhanca" else F.col(c) for c in raw.columns]
    )
    return review_sheet_load(trimmed)
