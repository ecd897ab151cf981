"""Edited records, the programme's documents, Markdown versions and JSON metadata, on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from anais.operators import publishing as P
from anais.operators.programme import item_places
from anais.operators.sequence import sorted_number
from anais.plans.common import load_current
from anais.plans.publishing import edited_records, markdown_edit_check, programme_book
from anais.sources.documents import document_files_scan, write_documents
from conftest import data_root


def test_json_is_read_element_by_element(spark):
    texts = {
        1: '{"contribs": ["x", {"nome_full": "Jos\\u00e9"}, {"a": 1}, {"nome_full": 5}, {"nome_full": null}, null]}',
        2: '{"contribs": [{"nome_full": "a"}]} trash',
        3: '{"contribs": [{"nome_full": "a"}]}, 1',
        4: '{"contribs": [{"nome_full": "a"}]}}',
        5: '{"contribs": [{"nome_full": "a"}]}], 1',
        6: '{"contribs": [{"nome_fu',
        7: '{"contribs": {"nome_full": "a"}}',
        8: '{"contribs": []}',
        9: '[{"contribs": [{"nome_full": "a"}]}]',
        10: None,
        11: ' {"contribs": [{"nome_full": "b"}]}\n',
        12: "",
    }
    rows = spark.createDataFrame(list(texts.items()), "codigo long, metadata string")
    got = sorted(P.json_contributors(rows).collect(), key=lambda r: r[:2])
    names = ["José" if k == 1 else None for k in range(6)]
    assert [tuple(r) for r in got] == [(1, k + 1, n) for k, n in enumerate(names)] + [(11, 1, "b")]


def test_markdown_of_chosen_texts(spark):
    records = spark.createDataFrame([(4, "A & B", None, "x < y &amp; z")], "codigo long, titulo string, autores string, resumo string")
    plain, chosen = records.select(P.markdown_record(), P.markdown_record(F.upper("titulo"), F.lit("N"), escape=True)).first()
    assert plain == "\n## 4. A & B\n\n\n\nx < y &amp; z"
    assert chosen == "\n## 4. A &amp; B\n\nN\n\nx &lt; y &amp;amp; z"


def test_files_of_dropped_documents_are_not_read(spark, scratch):
    for docs in (["a", "b"], ["b"]):
        write_documents(spark.createDataFrame([(d, 1, d) for d in docs], "doc string, ord long, content string"), scratch)
    assert [tuple(r)[:2] for r in document_files_scan(spark, scratch).collect()] == [("b", "b")]


def test_numbers_over_many_ranges(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("k"), F.lit(1).alias("one")).repartition(4)
    numbered = sorted_number(rows, ["one", "k"], "n")
    assert numbered.count() == 1000 and numbered.filter("n != k + 1").count() == 0


def test_programme_order_headings_and_links(spark):
    schema = "codigo long, titulo string, resumo string, autores string, instituicao string, pub_id string, tema string, seq string, rnum int"
    rows = [
        (1, "T<1>", "r&", "a", None, "P\u00a01", "Ten", "1.10", 1),
        (2, None, None, None, None, None, "Nine", "1.9", 3),
        (3, "t3", None, None, "I", "P3", "Nine", "1.9", 2),
        (4, "out", None, None, None, "P4", None, None, None),
    ]
    items = P.programme_items(spark.createDataFrame(rows, schema))
    found = {r.ord: r for r in items.collect()}
    assert [found[k].codigo for k in (1, 2, 3)] == [3, 2, 1] and len(found) == 3
    assert [found[k].link for k in (1, 2, 3)] == ['<a href="#P3">t3</a>', '<a href="#2"></a>', '<a href="#P1">T&lt;1&gt;</a>']
    assert '<a name="P1">T&lt;1&gt;</a>' in found[3].section and "r&amp;" in found[3].section
    documents = P.programme_documents(items).orderBy("doc", "ord").collect()
    contents = [r.content for r in documents if r.doc == "contents"]
    assert contents[0] == "<h2>1.9 Nine</h2>" and contents[3] == "<h2>1.10 Ten</h2>" and len(contents) == 5
    assert [r.codigo for r in documents if r.doc == "body"] == [None, 3, 2, None, 1]


def test_first_line_of_a_repeated_item_counts(spark):
    filled = spark.createDataFrame([(5, "b", 1), (3, "a", 1)], "line_no long, tema string, codigo long")
    items = spark.createDataFrame([(5, "1.2", "PG", 2, 1), (3, "1.1", "PG", 1, 1)], "line_no long, seq string, sigla string, rnum int, codigo long")
    assert [tuple(r) for r in item_places(filled, items).collect()] == [(1, "PG", "a", "1.1", 1)]


def test_whole_runs_on_stored_tables(spark, scratch):
    for folder in ("sf0.001", "odd"):
        data = f"{data_root()}/{folder}"
        current = load_current(spark, data)
        edited = edited_records(spark, data, f"{scratch}/{folder}/edited")
        assert edited.count() == edited.select("codigo").distinct().count() == current.count()
        book = programme_book(spark, data, f"{scratch}/{folder}/book")
        assert book.count() == book.select("ord").distinct().count() == edited.filter("seq is not null").count() > 0
        changed = markdown_edit_check(spark, data, f"{scratch}/{folder}/edits")
        assert changed.filter("before = after").count() == 0
        before, after = (document_files_scan(spark, f"{scratch}/{folder}/edits/{v}") for v in ("before", "after"))
        differ = before.join(after.withColumnRenamed("content", "new"), "doc").filter("content != new").select("doc")
        assert {r.doc for r in differ.collect()} == {r.doc for r in changed.select("doc").distinct().collect()}
        assert before.count() == after.count() > 0
