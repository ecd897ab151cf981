"""Publishing queries and jobs: parts, index, dumps and written documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anais.operators import corrections as K
from anais.operators import institutions as I
from anais.operators import programme as G
from anais.operators import publishing as P
from anais.operators.categories import canonical_value
from anais.operators.names import author_mentions
from anais.plans.common import config_map, config_value, load_current
from anais.plans.records import out_dir
from anais.plans.review import correction_map
from anais.session import materialize
from anais.sources.documents import table_refresh, write_document_parts, write_documents
from anais.sources.tables import read_table


def _part_size(spark: SparkSession, data_dir: str):
    return config_value(spark, data_dir, "part_size").select(F.col("part_size").cast("int")).scalar()


def assign_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.assign_parts(load_current(spark, data_dir), config_map(spark, data_dir, "modalidade"), _part_size(spark, data_dir))


def json_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.json_contributors(read_table(spark, data_dir, "contributors"))


def config_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    r = P.with_prefix(load_current(spark, data_dir).select("codigo", "modalidade_aprovada"), config_map(spark, data_dir, "modalidade"))
    return r.select("codigo", "modalidade_aprovada", "code")


def anchor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.anchor_table(load_current(spark, data_dir))


def contents_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.contents_summary(load_current(spark, data_dir), config_map(spark, data_dir, "modalidade"))


def _author_index(spark: SparkSession, data_dir: str, records: DataFrame) -> DataFrame:
    contributors = read_table(spark, data_dir, "contributors")
    current = records.select("codigo")
    contribs = P.json_contributors(contributors).join(current, "codigo")
    return P.author_index(contribs, contributors.select("codigo", "pub_id"))


def author_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The author index; its document (one paragraph per line, by autor) is written too."""
    idx = _author_index(spark, data_dir, load_current(spark, data_dir)).cache()
    frags = P.ordered_html(idx, "index", [F.col("autor")])
    write_document_parts(frags, out_dir(spark, out, "documents", "index"))
    return idx


def xml_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.xml_dump(load_current(spark, data_dir))


def html_body(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.html_body(load_current(spark, data_dir))


def markdown_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    records = load_current(spark, data_dir)
    parts = P.assign_parts(records, config_map(spark, data_dir, "modalidade"), _part_size(spark, data_dir))
    return P.markdown_fragments(parts, records)


def publish_markdown(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write one Markdown file per part; return (doc, n_records, n_bytes)."""
    path = out_dir(spark, out, "documents", "markdown")
    manifest = write_documents(markdown_dump(spark, data_dir), path, ".md")
    return manifest.select("doc", F.col("n_fragments").alias("n_records"), "n_bytes")


def markdown_edit_check(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Records whose Markdown changes when reviewed author names are put in.

    Both versions are written in full, one file per part, under ``before`` and ``after``.
    """
    path = out_dir(spark, out, "documents", "markdown-edits")
    records = load_current(spark, data_dir)
    corrected = K.apply_corrections(author_mentions(records), correction_map(spark, data_dir))
    edited = K.corrected_records(records, corrected).select("codigo", F.col("autores").alias("corrected"))
    parts = P.assign_parts(records, config_map(spark, data_dir, "modalidade"), _part_size(spark, data_dir))
    both, _ = materialize(
        P.markdown_fragments(
            parts, records.join(edited, "codigo"),
            before=P.markdown_record(escape=True), after=P.markdown_record(authors="corrected", escape=True),
        ),
        "markdown-edits",
    )
    for version in ("before", "after"):
        write_documents(both.withColumn("content", F.col(version)), f"{path}/{version}").unpersist()
    return both.filter("before != after")


def _edited_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = load_current(spark, data_dir)
    names = K.apply_corrections(author_mentions(records), correction_map(spark, data_dir)).select("codigo", "autores")
    reviewed = I.apply_overrides(records, read_table(spark, data_dir, "institution_overrides"))
    places = I.expand_aliases(reviewed, read_table(spark, data_dir, "institution_aliases"))
    typed = G.typed_outline(read_table(spark, data_dir, "outline"))
    filled = G.outline_fill(typed)
    items = G.item_sequence(filled, G.theme_sequence(typed, config_map(spark, data_dir, "sigla_seq")))
    ids = read_table(spark, data_dir, "contributors").groupBy("codigo").agg(F.min("pub_id").alias("pub_id"))
    own = records.select("codigo", "titulo", "resumo", "modalidade_aprovada")
    own = canonical_value(own, "modalidade_aprovada", config_map(spark, data_dir, "modalidade"), "modalidade")
    tables = (names, places.select("codigo", F.col("institution").alias("instituicao")), ids, G.item_places(filled, items))
    for table in tables:
        own = own.join(table, "codigo", "left")
    return own.select(
        "codigo", "titulo", "resumo", "autores", "instituicao", "modalidade", "pub_id", "sigla", "tema", "seq", "rnum"
    )


def edited_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store and return the records as they will be printed: corrected, cleaned and placed in the programme."""
    return table_refresh(_edited_records(spark, data_dir), out_dir(spark, out, "edited", "records"))


def programme_book(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the programme's contents page and body; return its items in order."""
    items, _ = materialize(P.programme_items(_edited_records(spark, data_dir)), "programme-items")
    write_document_parts(P.programme_documents(items), out_dir(spark, out, "documents", "programme"))
    return items


def publish_proceedings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the dump, contents, index and body documents; return the manifest."""
    base = out_dir(spark, out, "documents", "proceedings")
    printed = load_current(spark, data_dir, "titulo", "resumo", "temario", "modalidade_aprovada", "instituicao", "autores").cache()
    # Stored with their numbers, so that the texts are moved for that once and not for each document and the manifest.
    records, _ = materialize(P.numbered(printed), "numbered-records")
    printed.unpersist()
    contents = P.contents_summary(records, config_map(spark, data_dir, "modalidade"))
    contents_frags = P.ordered_html(
        contents.withColumn("_last", F.col("modality").isNull() & F.col("theme").isNull()),
        "contents",
        [F.col("_last"), F.col("modality").asc_nulls_last(), F.col("theme").asc_nulls_first()],
    )
    index_frags = P.ordered_html(_author_index(spark, data_dir, records), "index", [F.col("autor")])
    frags = (
        P.xml_dump(records)
        .unionByName(contents_frags)
        .unionByName(index_frags)
        .unionByName(P.html_body(records))
    )
    return write_document_parts(frags, base)


def contributor_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that stand only in a current record's author list or only in its contributor metadata."""
    records = load_current(spark, data_dir, "autores")
    listed = json_contributors(spark, data_dir).join(records.select("codigo"), "codigo", "left_semi")
    return P.contributor_differences(author_mentions(records), listed)
