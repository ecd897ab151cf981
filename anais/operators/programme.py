"""Programme outline: typed rows, headings carried down, section numbers.

The outline is a hand-edited sheet whose meaning depends on line order: a
heading row (a theme) covers the item rows below it in the same group
(``sigla``). Group section numbers such as ``1.3`` come from configuration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from anais.functions.text import fold_key, initcap_upper_only, trim_spaces
from anais.operators.emails import usable_addresses
from anais.operators.sequence import DEFAULT_BUCKET, fill_forward, running_number

INTEGER_ID = r"\A[+-]?[0-9]+\z"


def typed_outline(outline: DataFrame) -> DataFrame:
    """(line_no, sigla, tema, codigo bigint); a non-integer id fails the job.

    The failure is raised by the row that carries the bad id, naming its line,
    whenever the rows are computed; a write of the result then aborts and
    leaves nothing behind.
    """
    raw = F.col("codigo")
    blank = raw.isNull() | (F.regexp_replace(raw, r"(?U)\s", "") == F.lit(""))
    t = F.btrim(raw, F.lit(" \t"))
    parsed = t.try_cast("bigint")
    good = t.rlike(INTEGER_ID) & parsed.isNotNull()
    codigo = (
        F.when(blank, F.lit(None).cast("bigint"))
        .when(good, parsed)
        .otherwise(
            F.raise_error(
                F.concat(F.lit("outline line "), F.col("line_no").cast("string"), F.lit(": record id is not an integer: "), raw)
            ).cast("bigint")
        )
    )
    return outline.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        trim_spaces(F.col("sigla")).alias("sigla"),
        trim_spaces(F.col("tema")).alias("tema"),
        codigo.alias("codigo"),
    )


def is_heading(tema: Column) -> Column:
    return tema.isNotNull() & (tema != F.lit(""))


def outline_fill(typed: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Items with the theme of the nearest heading above them in their group.

    (line_no, sigla, tema, codigo, heading_line). Items before any heading of
    their group are dropped; ids listed twice keep both rows.
    """
    head = is_heading(F.col("tema"))
    rows = typed.filter(head | F.col("codigo").isNotNull())
    filled = fill_forward(rows, "sigla", "line_no", head, ["tema"], bucket)
    items = filled.filter(~is_heading(F.col("tema")) & F.col("codigo").isNotNull() & F.col("filled_tema").isNotNull())
    return items.select(
        "line_no", "sigla", F.col("filled_tema").alias("tema"), "codigo",
        F.col("filled_line_no").alias("heading_line"),
    )


def group_order(seq: Column) -> Column:
    """Sort key of a dotted section number, compared number by number."""
    return F.transform(F.split(seq, r"\."), lambda x: x.try_cast("int"))


def theme_sequence(typed: DataFrame, sigla_seq: DataFrame) -> DataFrame:
    """Headings numbered within their group and across the programme.

    (line_no, sigla_seq, tema_seq, sigla, tema, tema_id). ``sigla_seq`` has
    (key=sigla, value=section number) and is a few configuration rows. Within
    a group headings are numbered by a window over that group's headings
    only; the running total across groups comes from per-group counts.
    """
    cfg = F.broadcast(sigla_seq.select(F.col("key").alias("sigla"), F.col("value").alias("sigla_seq")))
    heads = typed.filter(is_heading(F.col("tema"))).join(cfg, "sigla")
    heads = running_number(heads, "sigla", "line_no", "tema_seq")
    counts = heads.groupBy("sigla", "sigla_seq").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(group_order(F.col("sigla_seq")), F.col("sigla")).rowsBetween(Window.unboundedPreceding, -1)
    # One row per configured group: a tiny window, independent of data size.
    offsets = counts.select("sigla", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_off"))
    j = heads.join(F.broadcast(offsets), "sigla")
    return j.select(
        "line_no", "sigla_seq", F.col("tema_seq").cast("int").alias("tema_seq"), "sigla",
        initcap_upper_only(F.col("tema")).alias("tema"),
        (F.col("_off") + F.col("tema_seq")).cast("int").alias("tema_id"),
    )


def item_sequence(filled: DataFrame, themes: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """(line_no, seq, sigla, rnum, codigo): dotted number and running number per group."""
    t = themes.select(F.col("line_no").alias("heading_line"), "sigla_seq", "tema_seq")
    j = filled.join(t, "heading_line")
    j = running_number(j, "sigla", "line_no", "rnum", bucket)
    return j.select(
        "line_no",
        F.concat(F.col("sigla_seq"), F.lit("."), F.col("tema_seq").cast("string")).alias("seq"),
        "sigla", F.col("rnum").cast("int").alias("rnum"), "codigo",
    )


def seq_order(seq: Column) -> Column:
    """Sort key for dotted item numbers: 1.3.10 after 1.3.9."""
    return group_order(seq)


def outline_reconciliation(typed: DataFrame, records: DataFrame) -> DataFrame:
    """(codigo, issue, n): missing, unknown, repeated and orphaned outline items."""
    items = typed.filter(F.col("codigo").isNotNull() & ~is_heading(F.col("tema")))
    first_head = typed.filter(is_heading(F.col("tema"))).groupBy("sigla").agg(F.min("line_no").alias("_h"))
    # One row per programme group.
    it = items.join(F.broadcast(first_head), "sigla", "left")
    early = F.col("_h").isNull() | (F.col("line_no") < F.col("_h"))
    per = it.groupBy("codigo").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(early).alias("n_early"))
    ids = records.select("codigo", F.lit(True).alias("_cur"))
    j = per.join(ids, "codigo", "full")
    issues = F.array(
        F.when(F.col("n_rows").isNull(), F.struct(F.lit("not_in_outline").alias("issue"), F.lit(0).cast("bigint").alias("n"))),
        F.when(F.col("n_rows").isNotNull() & F.col("_cur").isNull(), F.struct(F.lit("unknown_id").alias("issue"), F.col("n_rows").alias("n"))),
        F.when(F.col("n_rows") >= 2, F.struct(F.lit("listed_twice").alias("issue"), F.col("n_rows").alias("n"))),
        F.when(F.col("n_early") > 0, F.struct(F.lit("before_heading").alias("issue"), F.col("n_early").alias("n"))),
    )
    out = j.select("codigo", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("i"))
    return out.select("codigo", F.col("i.issue").alias("issue"), F.col("i.n").cast("bigint").alias("n"))


def modality_mismatch(filled: DataFrame, records: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Items placed in a group that does not start with their record's prefix."""
    pre = F.broadcast(prefixes.select(F.col("key").alias("modalidade_aprovada"), F.col("value").alias("prefix")))
    rec = records.select("codigo", "modalidade_aprovada").join(pre, "modalidade_aprovada", "left")
    j = filled.select("line_no", "codigo", "sigla").join(rec, "codigo")
    bad = F.col("prefix").isNull() | ~F.col("sigla").startswith(F.col("prefix"))
    return j.filter(bad).select("line_no", "codigo", "sigla", "modalidade_aprovada", "prefix")


def item_places(filled: DataFrame, items: DataFrame) -> DataFrame:
    """(codigo, sigla, tema, seq, rnum): each record's place; one listed several times has its first line's."""
    themed = items.join(filled.select("line_no", "tema"), "line_no")
    first = themed.groupBy("codigo").agg(F.min(F.struct("line_no", "sigla", "tema", "seq", "rnum")).alias("p"))
    return first.select("codigo", "p.sigla", "p.tema", "p.seq", "p.rnum")


def theme_balance(filled: DataFrame, kinds: DataFrame, mentions: DataFrame) -> DataFrame:
    """(sigla, tema, n_records, n_authors, modalidades): what each theme of each programme group holds.

    ``kinds`` has (codigo, modalidade) of every record. Themes that differ only in case, accents or
    spacing are one, shown in the spelling that comes last in binary order. A record that a theme lists
    twice counts once.
    """
    listed = filled.join(kinds, "codigo").withColumn("theme", fold_key(F.col("tema")))
    spelt = listed.groupBy("theme").agg(F.max("tema").alias("tema"))
    placed = listed.select("sigla", "theme", "codigo", "modalidade").distinct()
    per_kind = placed.groupBy("sigla", "theme", "modalidade").agg(F.count(F.lit(1)).alias("n"))
    # One entry for each presentation type; those without a type come last.
    entry = F.struct(F.col("modalidade").isNull().alias("last"), "modalidade", "n")
    types = per_kind.groupBy("sigla", "theme").agg(F.sum("n").alias("n_records"), F.array_sort(F.collect_list(entry)).alias("types"))
    signed = placed.join(mentions.filter("autor != ''").select("codigo", "autor").distinct(), "codigo")
    authors = signed.groupBy("sigla", "theme").agg(F.countDistinct("autor").alias("n_authors"))
    return types.join(authors, ["sigla", "theme"], "left").join(spelt, "theme").select(
        "sigla", "tema", "n_records", F.coalesce("n_authors", F.lit(0)).cast("bigint").alias("n_authors"),
        F.transform("types", lambda t: F.struct(t["modalidade"].alias("modalidade"), t["n"].alias("n"))).alias("modalidades"),
    )


def programme_notices(records: DataFrame, items: DataFrame, mx_snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Who is told about which place in the programme, and which records have nobody to tell.

    The notices are (address, line_no, codigo, titulo, seq, rnum), one for each usable address of a
    record and each of its places. The second table is (codigo, titulo, e_mail).
    """
    placed = records.select("codigo", "titulo", "e_mail").join(items.select("codigo").distinct(), "codigo", "left_semi")
    addresses = usable_addresses(placed, mx_snapshot)
    notices = items.join(placed.select("codigo", "titulo"), "codigo").join(addresses, "codigo")
    silent = placed.join(addresses, "codigo", "left_anti")
    return notices.select("address", "line_no", "codigo", "titulo", "seq", "rnum"), silent
