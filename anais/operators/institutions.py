"""Institution clean-up: reviewed overrides, abbreviation expansion, units.

An institution text lists affiliations separated by ';', each a hierarchy of
levels separated by ' / '. Splitting is done with array functions on each row,
so it needs no shuffle; only the overrides (keyed by record) and the alias
sheet (keyed by abbreviation) are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anais.functions.text import fold_key
from anais.operators.graph import component_sizes, connected_components

# Values that mean "unknown" in the clean-up sheets and unit lists.
UNKNOWN_VALUES = ["", "-", "??"]


def strip_ws(c: Column) -> Column:
    """Remove outer (Unicode) whitespace."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _kept(arr: Column) -> Column:
    return F.filter(F.transform(arr, strip_ws), lambda x: ~x.isin(*UNKNOWN_VALUES))


def institution_units(records: DataFrame, col: str = "instituicao") -> DataFrame:
    """(codigo, affiliation_pos, level, unit) of every kept piece."""
    # Levels are split before anything is trimmed: a trailing " / " is a separator too.
    affs = F.filter(F.split(F.col(col), ";", -1), lambda x: ~strip_ws(x).isin(*UNKNOWN_VALUES))
    a = records.filter(F.col(col).isNotNull()).select("codigo", F.posexplode(affs).alias("ap", "aff"))
    u = a.select("codigo", "ap", F.posexplode(_kept(F.split(F.col("aff"), " / ", -1))).alias("lv", "unit"))
    return u.select(
        "codigo",
        (F.col("ap") + 1).cast("int").alias("affiliation_pos"),
        (F.col("lv") + 1).cast("int").alias("level"),
        "unit",
    )


def apply_overrides(records: DataFrame, overrides: DataFrame) -> DataFrame:
    """(codigo, instituicao, overridden): the reviewed value where one usable value exists."""
    v = strip_ws(F.col("instituicao"))
    usable = overrides.select("codigo", v.alias("v")).filter(F.col("v").isNotNull() & ~F.col("v").isin(*UNKNOWN_VALUES))
    per = usable.groupBy("codigo").agg(F.countDistinct("v").alias("_k"), F.min("v").alias("_v"))
    one = per.filter(F.col("_k") == 1).select("codigo", "_v")
    j = records.select("codigo", "instituicao").join(one, "codigo", "left")
    return j.select(
        "codigo",
        F.coalesce(F.col("_v"), F.col("instituicao")).alias("instituicao"),
        F.col("_v").isNotNull().alias("overridden"),
    )


def clean_aliases(aliases: DataFrame) -> DataFrame:
    """The alias sheet with '-' and blank cells read as null."""

    def cell(c: str) -> Column:
        t = strip_ws(F.col(c))
        return F.when(t.isin("", "-"), F.lit(None).cast("string")).otherwise(t)

    return aliases.select(cell("abreviacao").alias("abreviacao"), cell("abrev").alias("abrev"), cell("nome").alias("nome")).filter(
        F.col("abreviacao").isNotNull()
    )


def expand_aliases(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add (abrev, nome, institution, matched) for whole-field abbreviations.

    The alias sheet is a hand-kept table; the planner broadcasts it when its
    measured size allows and shuffles otherwise.
    """
    al = clean_aliases(aliases).withColumnRenamed("abreviacao", "_abr")
    j = rows.withColumn("_key", strip_ws(F.col("instituicao"))).join(al, F.col("_key") == F.col("_abr"), "left")
    return j.select(
        *rows.columns,
        "abrev", "nome",
        F.coalesce(F.col("nome"), F.col("instituicao")).alias("institution"),
        F.col("_abr").isNotNull().alias("matched"),
    )


def normalize_institutions(records: DataFrame, overrides: DataFrame, aliases: DataFrame) -> DataFrame:
    """Overrides, then aliases, then units of the resulting institution."""
    expanded = expand_aliases(apply_overrides(records, overrides), aliases)
    return institution_units(expanded.select("codigo", "institution"), "institution")


def institution_counts(units: DataFrame, n_records: Column) -> DataFrame:
    """Per first-level unit: records taking part, records where it is affiliation 1, share."""
    first = units.filter(F.col("level") == 1)
    g = first.groupBy("unit").agg(
        F.countDistinct("codigo").alias("n_records"),
        F.countDistinct(F.when(F.col("affiliation_pos") == 1, F.col("codigo"))).alias("n_first"),
    )
    return g.select("unit", "n_records", "n_first", (F.col("n_records").cast("double") / n_records.cast("double")).alias("share"))


def alias_gaps(expanded: DataFrame) -> DataFrame:
    """Abbreviations used as a whole institution that the sheet cannot expand."""
    return (
        expanded.filter(F.col("matched") & F.col("nome").isNull())
        .groupBy("instituicao")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def unit_keys(units: DataFrame) -> DataFrame:
    """Distinct comparison keys of first-level units."""
    return units.filter(F.col("level") == 1).select(fold_key(F.col("unit")).alias("key")).distinct()


def institution_conflicts(mentions: DataFrame, units: DataFrame) -> DataFrame:
    """(autor, instituicao, codigos) for author names with two or more institutions.

    Spellings that differ only in case, accents or spacing are one institution, shown in the
    spelling that comes last in binary order.
    """
    first = units.filter(F.col("level") == 1).select("codigo", "unit", fold_key(F.col("unit")).alias("key"))
    shown = first.groupBy("key").agg(F.max("unit").alias("instituicao"))
    signed = mentions.filter(F.col("autor") != "").select("codigo", "autor").join(first.select("codigo", "key"), "codigo")
    several = signed.groupBy("autor").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter("low < high")
    found = signed.join(several, "autor", "left_semi").groupBy("autor", "key").agg(F.array_sort(F.collect_set("codigo")).alias("codigos"))
    return found.join(shown, "key").select("autor", "instituicao", "codigos")


def override_links(submitted: DataFrame, cleaned: DataFrame, overridden: DataFrame) -> DataFrame:
    """(src, dst): keys of a record's submitted and reviewed institution, where it has exactly one of each."""

    def single(units: DataFrame, name: str) -> DataFrame:
        per = units.filter("level = 1").groupBy("codigo").agg(F.count(F.lit(1)).alias("n"), F.min("unit").alias("unit"))
        return per.filter("n = 1").select("codigo", fold_key(F.col("unit")).alias(name))

    reviewed = single(submitted, "src").join(single(cleaned, "dst"), "codigo").join(overridden.filter("overridden"), "codigo", "left_semi")
    return reviewed.select("src", "dst").filter("src != dst").distinct()


def institution_clusters(cleaned: DataFrame, links: DataFrame) -> DataFrame:
    """(key, representative, size): spellings connected by ``links``, with the one to use for all of them.

    The representative is the cleaned spelling that most records have; of equals, the first in binary order.
    """
    clusters = component_sizes(connected_components(links))
    used = cleaned.filter("level = 1").groupBy("unit").agg(F.countDistinct("codigo").alias("n"))
    ranked = used.withColumn("node", fold_key(F.col("unit"))).join(clusters, "node")
    best = ranked.groupBy("component").agg(F.min(F.struct(-F.col("n"), "unit")).alias("best"))
    return clusters.join(best, "component").select(F.col("node").alias("key"), F.col("best.unit").alias("representative"), "size")
