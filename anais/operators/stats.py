"""Corpus statistics: author sets, rankings, sketches, duplicates, co-authorship."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from anais.functions.text import fold_key
from anais.operators.graph import component_sizes, connected_components
from anais.operators.similarity import jaccard, lsh_candidates, minhash_signatures, shingle_hashes
from anais.session import materialize


def named_mentions(mentions: DataFrame) -> DataFrame:
    return mentions.filter(F.col("autor") != "")


def author_theme_sets(mentions: DataFrame, records: DataFrame) -> DataFrame:
    """(autor, themes, has_null): sorted distinct themes of each name's records."""
    j = named_mentions(mentions).select("codigo", "autor").join(records.select("codigo", "temario"), "codigo")
    g = j.groupBy("autor").agg(
        F.array_sort(F.collect_set("temario")).alias("t"),
        F.max(F.col("temario").isNull()).alias("has_null"),
    )
    return g.select("autor", F.when(F.size("t") > 0, F.col("t")).alias("themes"), "has_null")


def top_names(mentions: DataFrame, k: int = 100) -> DataFrame:
    """(rank, autor, n_records): the ``k`` names with most distinct records.

    The ordered limit is planned as a per-partition top-k and a merge of
    those, so only ``k`` rows per partition ever move.
    """
    per = named_mentions(mentions).groupBy("autor").agg(F.countDistinct("codigo").alias("n_records"))
    top = per.orderBy(F.col("n_records").desc(), F.col("autor").asc()).limit(k)
    w = Window.orderBy(F.col("n_records").desc(), F.col("autor").asc())
    # A window over at most k rows.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "autor", "n_records")


def approx_authors_by_theme(mentions: DataFrame, records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(temario, n_authors ≈ distinct names, n_mentions exact) per theme.

    HyperLogLog++ sketches merge map-side, so a theme holding a third of the
    mentions is summarised in fixed memory per task.
    """
    j = named_mentions(mentions).select("codigo", "autor").join(records.select("codigo", "temario"), "codigo")
    return j.groupBy("temario").agg(
        F.approx_count_distinct("autor", rsd).alias("n_authors"),
        F.count(F.lit(1)).alias("n_mentions"),
    )


def length_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Abstract length per presentation type: n, p50, p90, p99 (approximate), max.

    ``percentile_approx`` keeps a bounded summary per group whose rank error
    is at most n / accuracy.
    """
    lens = records.select("modalidade_aprovada", F.length("resumo").alias("len")).filter(F.col("len").isNotNull())
    g = lens.groupBy("modalidade_aprovada").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("len").alias("max_len"),
    )
    return g.select(
        "modalidade_aprovada", "n",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"), F.col("max_len").cast("int").alias("max_len"),
    )


def duplicate_titles(records: DataFrame) -> DataFrame:
    """(title_key, n, codigos): titles equal apart from case, accents and spacing."""
    k = records.select("codigo", fold_key(F.col("titulo")).alias("title_key")).filter(F.col("title_key").isNotNull())
    g = k.groupBy("title_key").agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("codigo")).alias("codigos"))
    return g.filter(F.col("n") >= 2)


def near_duplicates(
    records: DataFrame, threshold: float = 0.8, shingle: int = 5, bands: int = 20, rows: int = 5
) -> DataFrame:
    """(codigo1, codigo2, similarity): abstract pairs with Jaccard ≥ threshold.

    Banded MinHash proposes candidates (with 20 bands of 5 rows a pair at 0.8
    is found with probability above 0.999); every candidate is then checked
    with the exact Jaccard index of its shingle sets. Only the texts of candidates
    are read again for that, so no shingle set is stored or moved for the others.
    """
    texts = records.filter(F.col("resumo").isNotNull()).select("codigo", "resumo")
    signatures = minhash_signatures(shingle_hashes(texts, "codigo", "resumo", shingle), bands * rows)
    cand, _ = materialize(lsh_candidates(signatures, bands, rows), "alike-texts")
    named = cand.select(F.explode(F.array("id1", "id2")).alias("codigo")).distinct()
    sh, _ = materialize(shingle_hashes(texts.join(named, "codigo", "left_semi"), "codigo", "resumo", shingle), "candidate-shingles")
    a = sh.select(F.col("id").alias("id1"), F.col("shingles").alias("s1"))
    b = sh.select(F.col("id").alias("id2"), F.col("shingles").alias("s2"))
    j = cand.join(a, "id1").join(b, "id2")
    sim = jaccard("s1", "s2")
    return j.select(
        F.col("id1").alias("codigo1"), F.col("id2").alias("codigo2"), sim.alias("similarity")
    ).filter(F.col("similarity") >= F.lit(threshold))


def record_names(mentions: DataFrame) -> DataFrame:
    return named_mentions(mentions).select("codigo", "autor").distinct()


def coauthor_pairs(mentions: DataFrame) -> DataFrame:
    """(autor1, autor2, n): records signed by both names, autor1 < autor2."""
    rn = record_names(mentions)
    a = rn.select("codigo", F.col("autor").alias("autor1"))
    b = rn.select("codigo", F.col("autor").alias("autor2"))
    pairs = a.join(b, "codigo").filter(F.col("autor1") < F.col("autor2"))
    return pairs.groupBy("autor1", "autor2").agg(F.count(F.lit(1)).alias("n"))


def coauthor_components(mentions: DataFrame) -> DataFrame:
    """(autor, component, size): connected groups of names sharing records.

    Each record links its names to the record's smallest name (a star), so a
    record with k names adds k links rather than k² pairs.
    """
    rn = record_names(mentions)
    hub = rn.groupBy("codigo").agg(F.min("autor").alias("hub"))
    links = rn.join(hub, "codigo").select(F.col("autor").alias("src"), F.col("hub").alias("dst"))
    labels = component_sizes(connected_components(links))
    return labels.select(F.col("node").alias("autor"), "component", "size")


def author_institutions(mentions: DataFrame, units: DataFrame) -> DataFrame:
    """(autor, institutions, n_records): cleaned first-level units of each name's records."""
    u = units.filter(F.col("level") == 1).select("codigo", "unit")
    j = named_mentions(mentions).select("codigo", "autor").join(u, "codigo")
    return j.groupBy("autor").agg(
        F.array_sort(F.collect_set("unit")).alias("institutions"),
        F.countDistinct("codigo").alias("n_records"),
    )


def same_title_links(records: DataFrame, shingle: int = 5) -> DataFrame:
    """(src, dst): links between records with the same title whose abstracts share a run of words.

    Every record is linked to the first one with its title and run, which connects the same records
    as all pairs would.
    """
    titled = records.select("codigo", fold_key(F.col("titulo")).alias("key"))
    repeated = titled.groupBy("key").agg(F.min("codigo").alias("title"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # From here on, a title is the number of its first record.
    same, _ = materialize(titled.join(repeated, "key").select("codigo", "title"), "repeated-titles")
    texts = records.join(same, "codigo", "left_semi")
    # Stored, because a filter on the shingles would else be moved to where all records are.
    sets, _ = materialize(shingle_hashes(texts, "codigo", "resumo", shingle), "titled-runs")
    runs = sets.select(F.col("id").alias("codigo"), F.explode(F.array_distinct("shingles")).alias("run"))
    tagged = runs.join(same, "codigo")
    first = tagged.groupBy("title", "run").agg(F.min("codigo").alias("dst"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return tagged.join(first, ["title", "run"]).select(F.col("codigo").alias("src"), "dst").filter("src != dst").distinct()


def duplicate_groups(records: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(codigo, keep, size): records that are one work submitted several times, and which of them to keep.

    Records are linked by near-identical abstracts, or by equal titles if their abstracts share a run
    of words, so a placeholder title joins nothing. Records without an abstract are left out.
    """
    alike = near_duplicates(records, threshold).select(F.col("codigo1").alias("src"), F.col("codigo2").alias("dst"))
    found = component_sizes(connected_components(alike.unionByName(same_title_links(records))))
    return found.select(F.col("node").alias("codigo"), F.col("component").alias("keep"), "size")
