"""Author-name resolution: split, fold, block by sound, score by edit distance.

The pipeline is ``author_mentions`` → ``author_rollup`` → ``name_parts`` →
``phonetic_keys`` → ``phonetic_blocks`` → ``similar_pairs`` → ``review_sheet``.
Blocking is what keeps it cheap: only names that share both sound-alike codes
are compared, through an equi-join on the block key. Names are numbered over sorted
ranges and large blocks are cut into tiles, so no single task sorts or compares a whole
hot block. Bounds on length and letters that follow from the distance rule drop hopeless
pairs before any edit distance is computed; neither changes the result.
"""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anais.functions.diff import diff_ops_column, render_html, render_mask
from anais.functions.phonetic import metaphone_column
from anais.functions.text import NAME_EDGE_CHARS, count_char, fold, name_key, strip_chars, trim_spaces
from anais.operators.sequence import sorted_number

# Family suffixes skipped (one word only) when finding a surname.
SURNAME_SUFFIXES = ["junior", "jr", "jr.", "filho", "filha", "neto", "neta"]

# Authors in a list are separated by a semicolon with optional whitespace
# before it and any run of semicolons and whitespace after it.
AUTHOR_SPLIT = r"\s*;[;\s]*"

# Members per tile when a block is compared in pieces.
DEFAULT_TILE = 512


def author_mentions(records: DataFrame, list_col: str = "autores") -> DataFrame:
    """One row per author mention: (codigo, pos, raw, autor)."""
    cleaned = strip_chars(F.col(list_col), NAME_EDGE_CHARS)
    exploded = records.filter(F.col(list_col).isNotNull()).select(
        "codigo", F.posexplode(F.split(cleaned, AUTHOR_SPLIT, -1)).alias("p", "raw")
    )
    return exploded.select(
        "codigo", (F.col("p") + 1).cast("int").alias("pos"), "raw", fold(F.col("raw")).alias("autor")
    )


def author_rollup(mentions: DataFrame) -> DataFrame:
    """Per non-empty folded name: mention count and ascending record ids."""
    return (
        mentions.filter(F.col("autor") != "")
        .groupBy("autor")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("codigo")).alias("codigos"))
    )


def name_parts(names: DataFrame, suffixes: list[str] = SURNAME_SUFFIXES) -> DataFrame:
    """Given name, last word and surname of each distinct name."""
    trm = strip_chars(F.col("autor"), NAME_EDGE_CHARS)
    words = F.split(F.col("autor_trm"), " ", -1)
    n = F.size(words)
    last = F.element_at(words, -1)
    surname = (
        F.when(n == 1, F.element_at(words, 1))
        .when(last.isin(*suffixes), F.try_element_at(words, F.lit(-2)))
        .otherwise(last)
    )
    return (
        names.select("autor", trm.alias("autor_trm"))
        .filter(F.col("autor_trm") != "")
        .select(
            "autor", "autor_trm", F.element_at(words, 1).alias("given"), last.alias("last_token"),
            surname.alias("surname"),
        )
    )


def word_codes(words: DataFrame, word_col: str = "word", length: int = 5) -> DataFrame:
    """Metaphone code per distinct word: (word, code)."""
    distinct = words.select(F.col(word_col).alias("word")).filter(F.col("word").isNotNull()).distinct()
    return distinct.select("word", metaphone_column(F.col("word"), length).alias("code"))


def phonetic_keys(parts: DataFrame, length: int = 5) -> DataFrame:
    """Attach (first, last) Metaphone codes of given name and surname.

    The encoder runs once per distinct word; codes are joined back by word.
    The dictionary grows with the vocabulary, not with the records, and the
    adaptive planner broadcasts it only when its measured size allows.
    """
    words = parts.select(F.explode(F.array("given", "surname")).alias("word"))
    codes = word_codes(words, length=length).cache()
    g = codes.select(F.col("word").alias("given"), F.col("code").alias("first"))
    s = codes.select(F.col("word").alias("surname"), F.col("code").alias("last"))
    return parts.join(g, "given", "left").join(s, "surname", "left").select(
        "autor", "autor_trm", "first", "last"
    )


def _member_order(trm: Column, autor: Column) -> list[Column]:
    return [F.regexp_replace(trm, "[^a-z0-9]", ""), trm, autor]


def block_members(keyed: DataFrame) -> DataFrame:
    """Members of blocks with two or more names, numbered in review order.

    (first, last, pos, nome, n): pos is 1-based in the block's order, n the
    block size. All names are sorted together over many tasks, so a large block
    is spread over several of them.
    """
    order = [c.alias(f"o{i}") for i, c in enumerate(_member_order(F.col("autor_trm"), F.col("autor")))]
    names, block = keyed.select("first", "last", *order), ["first", "last"]
    placed = sorted_number(names, [*block, "o0", "o1", "o2"], "pos", within=block, size="n")
    return placed.filter("n > 1").select(*block, F.col("pos").cast("int").alias("pos"), F.col("o1").alias("nome"), "n")


def letter_bits(name: Column) -> Column:
    """Two bits for each letter from a to z: it stands in the name, and it does so more than once.

    One edit changes at most two of the bits.
    """
    bits = F.lit(0).cast("bigint")
    for i, letter in enumerate(ascii_lowercase):
        n = count_char(name, letter)
        bits += F.when(n > 1, F.lit(3 << 2 * i)).when(n == 1, F.lit(1 << 2 * i)).otherwise(F.lit(0)).cast("bigint")
    return bits


def phonetic_blocks(keyed: DataFrame) -> DataFrame:
    """Blocks with two or more members: names joined by '|' in review order."""
    o = _member_order(F.col("autor_trm"), F.col("autor"))
    g = keyed.groupBy("first", "last").agg(
        F.array_sort(F.collect_list(F.struct(*[c.alias(f"k{i}") for i, c in enumerate(o)]))).alias("m"),
        F.count(F.lit(1)).alias("n"),
    )
    return g.filter(F.col("n") > 1).select(
        "first", "last", F.array_join(F.transform("m", lambda x: x["k1"]), "|").alias("autores"), "n"
    )


def similar_pairs(
    members: DataFrame, cut: float = 0.2, relax: bool = True, sep: str = " ", tile: int = DEFAULT_TILE
) -> DataFrame:
    """Close pairs within each block: (first, last, pos1, pos2, nome1, nome2, score).

    Every two positions i > j of a block are compared once. A pair is kept
    when d < cut, or (with ``relax``) when either name holds exactly one
    separator and d < 2 * cut; d is the edit distance over the longer length.
    """
    m = members.select(
        "first", "last", "pos", "nome", F.length("nome").alias("len"), letter_bits(F.col("nome")).alias("bits"),
        (F.lit(relax) & (count_char(F.col("nome"), sep) == 1)).alias("wide"),
        F.floor((F.col("pos") - 1) / tile).cast("int").alias("tile"),
        F.floor((F.col("n") - 1) / tile).cast("int").alias("last_tile"),
    )
    left = m.select(
        "first", "last", F.col("tile").alias("ta"), F.explode(F.sequence(F.lit(0), "tile")).alias("tb"),
        *[F.col(c).alias(f"{c}1") for c in ("pos", "nome", "len", "bits", "wide")],
    )
    right = m.select(
        "first", "last", F.explode(F.sequence("tile", "last_tile")).alias("ta"), F.col("tile").alias("tb"),
        *[F.col(c).alias(f"{c}2") for c in ("pos", "nome", "len", "bits", "wide")],
    )
    maxlen = F.greatest(F.col("len1"), F.col("len2"))
    share = F.when(F.col("wide1") | F.col("wide2"), F.lit(2.0 * cut)).otherwise(F.lit(cut))
    bound = share * maxlen
    cond = (
        (F.col("pos1") > F.col("pos2"))
        # The distance is at least the length gap and half the number of differing bits, so this loses no pair.
        & (F.abs(F.col("len1") - F.col("len2")) < bound)
        & (F.bit_count(F.col("bits1").bitwiseXOR(F.col("bits2"))) < 2 * bound)
    )
    # The number of tasks is fixed, because the work grows with the pairs and not with the bytes, by which Spark merges tasks.
    keys, tasks = ["first", "last", "ta", "tb"], int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = left.repartition(tasks, *keys).join(right.repartition(tasks, *keys), keys).filter(cond)
    # The greatest distance that is kept. Beyond it levenshtein gives -1, so it runs once for a pair, not once for each test.
    whole = F.floor(bound).cast("int")
    limit = F.when(whole / maxlen < share, whole).otherwise(whole - 1)
    dist = F.call_function("levenshtein", F.col("nome1"), F.col("nome2"), limit)
    return pairs.filter(dist >= 0).select(
        "first", "last", "pos1", "pos2", "nome1", "nome2",
        F.bround(F.lit(100.0) * (F.lit(1.0) - dist / maxlen), 0).cast("int").alias("score"),
    )


def pair_diffs(pairs: DataFrame, placeholder: str | None = "?", bold: bool = True) -> DataFrame:
    """Add ``ops`` (Differ lines), the mask ``dif_12`` and an HTML rendering."""
    with_ops = pairs.withColumn("ops", diff_ops_column(F.col("nome1"), F.col("nome2")))
    return with_ops.select(
        "*",
        render_mask(F.col("ops"), placeholder or "?").alias("dif_12"),
        render_html(F.col("ops"), bold).alias("dif_html"),
    )


def review_sheet(pairs: DataFrame) -> DataFrame:
    """The reviewer's sheet with blank answer columns."""
    with_ops = pairs.withColumn("ops", diff_ops_column(F.col("nome1"), F.col("nome2")))
    return with_ops.select(
        F.col("score").cast("int").alias("perc_semelhanca"),
        F.lit(None).cast("string").alias("usar"),
        render_mask(F.col("ops")).alias("dif_12"),
        "nome1", "nome2",
        F.lit(None).cast("string").alias("correto"),
    )


def sheet_order(text_order: bool = False) -> list[Column]:
    """Written order of the sheet: score descending, then mask, then nome1."""
    score = F.col("perc_semelhanca").cast("string") if text_order else F.col("perc_semelhanca")
    return [score.desc_nulls_last(), F.col("dif_12").asc_nulls_last(), F.col("nome1").asc_nulls_last()]


def nested_pairs(pairs: DataFrame) -> DataFrame:
    """Per block, the kept pairs as an array of [nome1, nome2, score] arrays."""
    g = pairs.groupBy("first", "last").agg(
        F.array_sort(
            F.collect_list(F.struct("pos1", "pos2", F.array("nome1", "nome2", F.col("score").cast("string")).alias("a")))
        ).alias("s")
    )
    return g.select("first", "last", F.transform("s", lambda x: x["a"]).alias("pairs"))


def explode_nested(df: DataFrame, col: str, mode: str = "rows") -> DataFrame:
    """Unnest a two-dimensional array: one row per inner array, or per cell."""
    keep = [c for c in df.columns if c != col]
    arr = F.col(col) if mode == "rows" else F.flatten(F.col(col))
    out = df.select(*keep, F.posexplode(arr).alias("p", "item"))
    return out.select(*keep, (F.col("p") + 1).cast("int").alias("pos"), "item")


def unordered_name_key(a: Column, b: Column) -> list[Column]:
    ka, kb = fold(trim_spaces(a)), fold(trim_spaces(b))
    return [F.least(ka, kb).alias("_k1"), F.greatest(ka, kb).alias("_k2")]


def uncovered_pairs(sheet: DataFrame, answers: DataFrame) -> DataFrame:
    """Sheet rows whose two names no answered row holds, in either order."""
    seen = answers.select(*unordered_name_key(F.col("nome1"), F.col("nome2"))).filter(
        F.col("_k1").isNotNull() & F.col("_k2").isNotNull()
    ).distinct()
    keyed = sheet.select("*", *unordered_name_key(F.col("nome1"), F.col("nome2")))
    return keyed.join(seen, ["_k1", "_k2"], "left_anti").drop("_k1", "_k2")


def name_match_key(c: Column) -> Column:
    return name_key(c)
