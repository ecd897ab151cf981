"""Publishing: parts, anchors, contents, author index and document fragments.

Documents are built as ordered fragments ``(doc, ord, codigo, content)``; the
opening and closing tags are the first and last fragment. Nothing folds a
whole corpus into one value: numbering uses the bucketed scan of
``anais.operators.sequence`` and the writers in ``anais.sources.documents``
stream fragments in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anais.functions.text import (
    NAME_EDGE_CHARS,
    collapse_ws,
    concat_skip_nulls,
    fold_key,
    html_escape,
    strip_chars,
    unaccent,
    xml_escape,
)
from anais.operators.programme import seq_order
from anais.operators.sequence import running_number, sorted_number

# Characters XML 1.0 does not allow in a document.
XML_INVALID = "[^\\x09\\x0A\\x0D\\x20-\\x{D7FF}\\x{E000}-\\x{FFFD}\\x{10000}-\\x{10FFFF}]"

# Numbering buckets of record ids; each bucket is one small sort.
ID_BUCKET = 1 << 14


def with_prefix(records: DataFrame, prefixes: DataFrame, how: str = "left") -> DataFrame:
    """Add ``code``: the configured prefix of the record's presentation type.

    ``prefixes`` is (key, value) from the configuration, a few rows.
    """
    p = F.broadcast(prefixes.select(F.col("key").alias("_m"), F.col("value").alias("code")))
    return records.join(p, records["modalidade_aprovada"] == p["_m"], how).drop("_m")


def assign_parts(records: DataFrame, prefixes: DataFrame, size: Column) -> DataFrame:
    """(codigo, prefix, ct, part): records numbered by id within each prefix."""
    r = with_prefix(records.select("codigo", "modalidade_aprovada"), prefixes, "inner")
    r = r.select("codigo", F.col("code").alias("prefix"))
    r = running_number(r, "prefix", "codigo", "ct", ID_BUCKET)
    return r.select(
        "codigo", "prefix", F.col("ct").cast("bigint").alias("ct"),
        (F.floor((F.col("ct") - 1) / size) + 1).cast("int").alias("part"),
    )


def markdown_record(
    title: Column | str = "titulo", authors: Column | str = "autores", abstract: Column | str = "resumo", escape: bool = False
) -> Column:
    """One record as Markdown: a heading with its id and title, then authors and abstract.

    Each part is any text derived from the record. Nulls leave nothing. ``escape`` writes
    &, < and > as entities, for readers that take HTML inside Markdown.
    """
    texts = [F.col(t) if isinstance(t, str) else t for t in (title, authors, abstract)]
    titled, signed, body = (html_escape(t) for t in texts) if escape else texts
    return concat_skip_nulls(
        F.lit("\n## "), F.col("codigo").cast("string"), F.lit(". "), titled, F.lit("\n\n"), signed, F.lit("\n\n"), body
    )


def markdown_fragments(parts: DataFrame, records: DataFrame, **contents: Column) -> DataFrame:
    """(doc, ord, codigo, content): one Markdown record per row.

    ``contents`` names other versions to render, each from ``markdown_record``.
    """
    contents = contents or {"content": markdown_record()}
    return parts.join(records, "codigo").select(
        F.concat(F.col("prefix"), F.lit("-"), F.format_string("%02d", F.col("part"))).alias("doc"),
        F.col("ct").cast("bigint").alias("ord"),
        "codigo",
        *[text.alias(name) for name, text in contents.items()],
    )


def json_contributors(contributors: DataFrame) -> DataFrame:
    """(codigo, pos, nome_full) from each record's JSON metadata.

    Invalid or unexpected JSON gives no rows and never fails the job. Each list element
    is read by itself, so one that is no object only loses its own name.
    """
    text = F.col("metadata")
    # The parser stops at the end of the first value. Text behind it breaks one of these two frames.
    listed, named = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), F.try_parse_json(F.concat(F.lit('{"m":'), text, F.lit("}")))
    whole = contributors.select("codigo", F.when(listed.isNotNull(), named).alias("m"))
    elements = whole.select("codigo", F.posexplode(F.try_variant_get("m", "$.m.contribs", "array<variant>")).alias("p", "c"))
    name = F.try_variant_get("c", "$.nome_full", "variant")
    return elements.select(
        "codigo",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get("c", "$.nome_full", "string")).alias("nome_full"),
    )


def slug(title: Column) -> Column:
    """Runs of non-word characters become '_', then accents go and case drops."""
    return F.lower(unaccent(F.regexp_replace(title, r"[^\p{L}\p{M}\p{N}_]+", "_")))


def anchor(title: Column, key: Column, link: bool = False) -> Column:
    """The title as a place named ``key`` in a page, or as a link to that place. A null title leaves nothing."""
    start = '<a href="#' if link else '<a name="'
    return concat_skip_nulls(F.lit(start), key, F.lit('">'), html_escape(title), F.lit("</a>"))


def anchor_table(records: DataFrame, title: str = "titulo", key: str | None = None, trunc: int = 5) -> DataFrame:
    """(codigo, slug, md5_key, anchor, collides) per record."""
    s = F.col(key) if key else slug(F.col(title))
    base = records.select(
        "codigo",
        s.alias("slug"),
        F.substring(F.md5(F.col(title)), 1, trunc).alias("md5_key"),
        anchor(F.col(title), s).alias("anchor"),
    )
    counts = base.groupBy("slug").agg(F.count(F.lit(1)).alias("_n"))
    return base.join(counts, "slug").select(
        "codigo", "slug", "md5_key", "anchor", (F.col("_n") > 1).alias("collides")
    )


def contents_summary(records: DataFrame, modalities: DataFrame) -> DataFrame:
    """(modality, theme, n, html) for listed presentation types, then the total."""
    keys = F.broadcast(modalities.select(F.col("key").alias("modalidade_aprovada")))
    g = records.join(keys, "modalidade_aprovada").groupBy("modalidade_aprovada", "temario").agg(
        F.count(F.lit(1)).alias("n")
    )
    rows = g.select(
        F.col("modalidade_aprovada").alias("modality"),
        F.col("temario").alias("theme"),
        "n",
        F.concat(
            F.lit('<p class="tema">'), F.coalesce(html_escape(F.col("temario")), F.lit("")),
            F.lit(" ("), F.col("n").cast("string"), F.lit(")</p>"),
        ).alias("html"),
    )
    total = records.groupBy().agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(None).cast("string").alias("modality"),
        F.lit(None).cast("string").alias("theme"),
        "n",
        F.concat(F.lit("<p>Total geral "), F.col("n").cast("string"), F.lit(" resumos</p>")).alias("html"),
    )
    return rows.unionByName(total)


def index_name(name: Column) -> Column:
    """'Surname, Given names' from 'Given names Surname'."""
    words = F.split(name, " ")
    n = F.size(words)
    return F.when(
        n > 1,
        F.concat(F.element_at(words, -1), F.lit(", "), F.array_join(F.slice(words, 1, n - 1), " ")),
    ).otherwise(name)


def author_index(contribs: DataFrame, pub_ids: DataFrame) -> DataFrame:
    """(autor, n_items, html): one index paragraph per author."""
    c = contribs.select("codigo", collapse_ws(F.col("nome_full")).alias("autor")).filter(
        F.col("autor").isNotNull() & (F.col("autor") != "")
    )
    j = c.join(pub_ids.select("codigo", "pub_id"), "codigo")
    link = F.concat(
        F.lit('<a href="#'), F.replace(F.col("pub_id"), F.lit("\u00a0"), F.lit("")), F.lit('">'),
        F.col("pub_id"), F.lit("</a>"),
    )
    g = j.groupBy("autor").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.array_sort(F.collect_list(F.struct(F.col("pub_id"), link.alias("l")))).alias("links"),
    )
    html = F.concat(
        F.lit("<p>"), html_escape(index_name(F.col("autor"))), F.lit("..."),
        F.array_join(F.transform("links", lambda x: x["l"]), ", "), F.lit("</p>"),
    )
    return g.select("autor", "n_items", html.alias("html"))


def numbered(records: DataFrame) -> DataFrame:
    """Add ``_ord``: the position of each record by id.

    Numbered records stay as they are, so a caller can store them for several documents.
    """
    if "_ord" in records.columns:
        return records
    r = records.withColumn("_all", F.lit(0))
    return running_number(r, "_all", "codigo", "_ord", ID_BUCKET).drop("_all")


def _wrap(doc: str, body: DataFrame, open_tag: str, close_tag: str, records: DataFrame) -> DataFrame:
    n = records.groupBy().agg(F.count(F.lit(1)).alias("n"))
    spark = records.sparkSession
    head = spark.range(1).select(
        F.lit(doc).alias("doc"), F.lit(0).cast("bigint").alias("ord"), F.lit(None).cast("bigint").alias("codigo"),
        F.lit(open_tag).alias("content"),
    )
    tail = n.select(
        F.lit(doc).alias("doc"), (F.col("n") + 1).cast("bigint").alias("ord"), F.lit(None).cast("bigint").alias("codigo"),
        F.lit(close_tag).alias("content"),
    )
    return head.unionByName(body).unionByName(tail)


def xml_text(c: Column) -> Column:
    return xml_escape(F.regexp_replace(c, XML_INVALID, ""))


def xml_dump(records: DataFrame, columns: list[str] | None = None, doc: str = "dump") -> DataFrame:
    """One <article-dump> element per record under <dumps>, as fragments."""
    cols = columns or ["titulo", "autores", "resumo", "temario", "modalidade_aprovada", "instituicao"]
    children = [
        F.when(F.col(c).isNotNull(), F.concat(F.lit(f"<{c}>"), xml_text(F.col(c)), F.lit(f"</{c}>")))
        for c in cols
    ]
    frag = F.concat(
        F.lit('\n\n<article-dump codigo="'), F.col("codigo").cast("string"), F.lit('"><codigo>'),
        F.col("codigo").cast("string"), F.lit("</codigo>"), concat_skip_nulls(*children), F.lit("</article-dump>"),
    )
    body = numbered(records).select(
        F.lit(doc).alias("doc"), F.col("_ord").cast("bigint").alias("ord"), "codigo", frag.alias("content")
    )
    return _wrap(doc, body, "<dumps>", "</dumps>", records)


def html_text(c: Column) -> Column:
    return html_escape(c)


def html_body(records: DataFrame, doc: str = "body") -> DataFrame:
    """All records as HTML sections under a root <div>, block tags on new lines."""
    paragraphs = F.array_join(
        F.transform(F.split(html_text(F.col("resumo")), r"\n+"), lambda p: F.concat(F.lit("\n<p>"), p, F.lit("</p>"))),
        "",
    )
    frag = F.concat(
        F.lit('\n<section id="r'), F.col("codigo").cast("string"), F.lit('">'),
        F.lit("\n<h2>"), F.coalesce(html_text(F.col("titulo")), F.lit("")), F.lit("</h2>"),
        F.lit('\n<p class="autores">'), F.coalesce(html_text(F.col("autores")), F.lit("")), F.lit("</p>"),
        F.lit('\n<div class="resumo">'), F.coalesce(paragraphs, F.lit("")), F.lit("</div>"),
        F.lit("</section>"),
    )
    body = numbered(records).select(
        F.lit(doc).alias("doc"), F.col("_ord").cast("bigint").alias("ord"), "codigo", frag.alias("content")
    )
    return _wrap(doc, body, "<div>", "</div>", records)


def ordered_html(df: DataFrame, doc: str, order: list[Column]) -> DataFrame:
    """Fragments of a document from an ``html`` column in the given row order."""
    # After a global sort the generated ids grow in sort order (gaps allowed).
    ranked = df.orderBy(*order).select("*", F.monotonically_increasing_id().alias("_o"))
    return ranked.select(
        F.lit(doc).alias("doc"), F.col("_o").cast("bigint").alias("ord"), F.lit(None).cast("bigint").alias("codigo"),
        F.col("html").alias("content"),
    )


def programme_items(edited: DataFrame) -> DataFrame:
    """(ord, seq, tema, codigo, link, section): the records of a programme in its order.

    ``edited`` has the edited records; those without a place (``seq``) are left out. Each link of the
    contents page leads to the name in the item's section, the display id or else the record id.
    """
    key = F.coalesce(F.replace("pub_id", F.lit("\u00a0"), F.lit("")), F.col("codigo").cast("string"))
    title, texts = F.col("titulo"), {c: html_escape(F.col(c)) for c in ("autores", "instituicao", "resumo")}
    section = concat_skip_nulls(
        F.lit("<section>\n<h3>"), anchor(title, key), F.lit("</h3>"),
        *[concat_skip_nulls(F.lit(f'\n<p class="{c}">'), text, F.lit("</p>")) for c, text in texts.items()],
        F.lit("\n</section>"),
    )
    placed = edited.filter("seq is not null").select(
        "seq", "tema", "codigo", "rnum", anchor(title, key, link=True).alias("link"), section.alias("section")
    )
    order = {"_seq": seq_order(F.col("seq")), "_rnum": F.col("rnum"), "_codigo": F.col("codigo")}
    return sorted_number(placed.withColumns(order), list(order), "ord").select("ord", "seq", "tema", "codigo", "link", "section")


def programme_documents(items: DataFrame) -> DataFrame:
    """Fragments of the ``contents`` and ``body`` documents, with a heading before each theme's first item."""
    first = items.groupBy("seq").agg(F.min(F.struct("ord", "tema")).alias("first"))
    heading = concat_skip_nulls(F.lit("<h2>"), F.col("seq"), F.lit(" "), html_escape(F.col("first.tema")), F.lit("</h2>"))
    # Items have even places, so a heading fits in before its first one.
    headings = first.select((2 * F.col("first.ord") - 1).alias("ord"), F.lit(None).cast("bigint").alias("codigo"), heading.alias("content"))
    both = headings.select(F.explode(F.array(F.lit("contents"), F.lit("body"))).alias("doc"), "*")
    entry = concat_skip_nulls(F.lit("<p>"), F.col("link"), F.lit("</p>"))
    for doc, content in (("contents", entry), ("body", F.col("section"))):
        both = both.unionByName(items.select(F.lit(doc).alias("doc"), (2 * F.col("ord")).alias("ord"), "codigo", content.alias("content")))
    return both


def contributor_differences(mentions: DataFrame, contributors: DataFrame) -> DataFrame:
    """(codigo, name, missing_from): names that only a record's author list or only its metadata has.

    Names are compared without case, accents, repeated white space and edge characters. Null and
    empty names don't count.
    """

    def side(rows: DataFrame, name: str, where: str) -> DataFrame:
        return rows.select("codigo", strip_chars(fold_key(F.col(name)), NAME_EDGE_CHARS).alias("name"), F.lit(where).alias("side"))

    both = side(mentions, "raw", "authors").unionByName(side(contributors, "nome_full", "metadata"))
    found = both.filter("name != ''").groupBy("codigo", "name").agg(F.min("side").alias("side"), F.max("side").alias("other"))
    missing = F.when(F.col("side") == "authors", "metadata").otherwise("authors").alias("missing_from")
    return found.filter(F.col("side") == F.col("other")).select("codigo", "name", missing)
