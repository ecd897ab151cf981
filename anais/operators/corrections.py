"""Reviewer answers → directed edges → spelling correction map → corrected lists.

A reviewer answers each look-alike pair with ``1`` (keep nome1) or ``2`` (keep
nome2); any other answer is ignored. ``correto = 'nao'`` marks the kept name as
provisional: the map then follows that name's own answer exactly one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anais.functions.text import fold, name_key, trim_spaces
from anais.operators.graph import connected_components, component_sizes, follow_pointers


def review_edges(answers: DataFrame) -> DataFrame:
    """(from_name, to_name, correto): the rejected spelling points at the kept one."""
    counted = answers.filter(F.col("usar").isin("1", "2"))
    keep1 = F.col("usar") == "1"
    return counted.select(
        F.when(keep1, F.col("nome2")).otherwise(F.col("nome1")).alias("from_name"),
        F.when(keep1, F.col("nome1")).otherwise(F.col("nome2")).alias("to_name"),
        "correto",
    )


def answer_validity(answers: DataFrame) -> DataFrame:
    """Answer values as written, counted, with whether the correction step uses them."""
    g = answers.groupBy("usar", "correto").agg(F.count(F.lit(1)).alias("n"))
    counted = F.coalesce(F.col("usar").isin("1", "2"), F.lit(False))
    provisional = counted & F.coalesce(F.lower(F.col("correto")) == "nao", F.lit(False))
    return g.select("usar", "correto", "n", counted.alias("counted"), provisional.alias("provisional"))


def correction_map(edges: DataFrame) -> DataFrame:
    """Distinct (from_name, to_name) after following provisional answers one step.

    A provisional edge looks for edges leaving its target whose own correto is
    not 'nao' (null does not qualify). If they disagree on the target, the job
    fails when the row is computed; identical targets count once.
    """
    provisional = F.lower(F.col("correto")) == "nao"
    onward = (
        edges.filter(F.lower(F.col("correto")) != "nao")
        .groupBy(F.col("from_name").alias("_via"))
        .agg(F.countDistinct("to_name").alias("_k"), F.min("to_name").alias("_next"))
    )
    prov = edges.filter(F.coalesce(provisional, F.lit(False)))
    rest = edges.filter(~F.coalesce(provisional, F.lit(False))).select("from_name", "to_name")
    stepped = prov.join(onward, prov["to_name"] == onward["_via"], "left").select(
        "from_name",
        F.when(
            F.col("_k") > 1,
            F.raise_error(F.concat(F.lit("correction map: two different targets after "), F.col("to_name"))),
        )
        .otherwise(F.coalesce(F.col("_next"), F.col("to_name")))
        .cast("string")
        .alias("to_name"),
    )
    return rest.unionByName(stepped).distinct()


def keyed_map(cmap: DataFrame) -> DataFrame:
    """(key, to_name, n_targets) per from_name key; ambiguous keys have n_targets > 1."""
    g = cmap.groupBy(name_key(F.col("from_name")).alias("key")).agg(
        F.countDistinct("to_name").alias("n_targets"), F.min("to_name").alias("to_name"),
        F.array_sort(F.collect_set("to_name")).alias("targets"),
    )
    return g


def ambiguous_names(cmap: DataFrame) -> DataFrame:
    """from_name keys with two or more different targets, and those targets."""
    return keyed_map(cmap).filter(F.col("n_targets") > 1).select("key", "targets")


def apply_corrections(mentions: DataFrame, cmap: DataFrame) -> DataFrame:
    """Rewrite author lists through the map: (codigo, autores, n_changed).

    Mentions match by key (edges stripped, unaccented, lower case); a match
    takes the map's to_name as written, every other mention keeps its raw
    spelling. Order follows the mention positions.
    """
    usable = keyed_map(cmap).filter(F.col("n_targets") == 1).select("key", F.col("to_name").alias("_to"))
    m = mentions.withColumn("key", name_key(F.col("autor"))).join(usable, "key", "left")
    named = m.select(
        "codigo", "pos",
        F.coalesce(F.col("_to"), F.col("raw")).alias("name"),
        F.col("_to").isNotNull().alias("changed"),
    )
    g = named.groupBy("codigo").agg(
        F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("s"),
        F.count_if(F.col("changed")).cast("int").alias("n_changed"),
    )
    return g.select("codigo", F.array_join(F.transform("s", lambda x: x["name"]), "; ").alias("autores"), "n_changed")


def corrected_records(records: DataFrame, corrected: DataFrame) -> DataFrame:
    """Records with autores replaced where a correction changed something."""
    ch = corrected.filter(F.col("n_changed") > 0).select("codigo", F.col("autores").alias("_new"))
    j = records.join(ch, "codigo", "left")
    cols = [F.coalesce(F.col("_new"), F.col("autores")).alias("autores") if c == "autores" else F.col(c) for c in records.columns]
    return j.select(*cols)


def correction_closure(cmap: DataFrame) -> DataFrame:
    """(from_name, final_name, hops): corrections followed to the end of the chain."""
    names = cmap.select(name_key(F.col("from_name")).alias("src"), name_key(F.col("to_name")).alias("dst"))
    keyed = names.filter(F.col("src") != F.col("dst"))
    pointers = keyed.groupBy("src").agg(
        F.min("dst").alias("dst"), (F.countDistinct("dst") > 1).alias("ambiguous")
    )
    r = follow_pointers(pointers).select(F.col("src").alias("from_name"), F.col("final").alias("final_name"), "hops")
    # A name whose only targets are null leads nowhere.
    lost = names.groupBy("src").agg(F.count("dst").alias("targets")).filter("src is not null and targets = 0")
    nowhere = lost.select(F.col("src").alias("from_name"), F.lit(None).cast("string").alias("final_name"), F.lit(None).cast("int").alias("hops"))
    return r.unionByName(nowhere)


def name_clusters(edges: DataFrame) -> DataFrame:
    """Names linked by any chain of answers: (name, cluster, size)."""
    links = edges.select(
        fold(trim_spaces(F.col("from_name"))).alias("src"), fold(trim_spaces(F.col("to_name"))).alias("dst")
    )
    labels = component_sizes(connected_components(links))
    return labels.select(F.col("node").alias("name"), F.col("component").alias("cluster"), "size")
