"""XML and HTML document fragments: order, escaping, and that the XML parses."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pytest

from anais.operators.publishing import html_body, numbered, xml_dump
from anais.session import materialize

SCHEMA = (
    "codigo bigint, titulo string, resumo string, temario string, modalidade_aprovada string, "
    "e_mail string, instituicao string, cidade string, estado string, pais string, autores string, "
    "exported_at timestamp"
)

# Made-up records with markup characters, quotes, a control character and nulls.
RECORDS = [
    (30, "A < B & C > D", "Intro\n\nMétodos: x<y & \"z\"\nFim", "Tema 1", "Oral", None, "Univ & Co", None, None, None,
     "Ana Lima; Bia Souza", None),
    (7, "Título \u0001 com controle", None, None, None, None, None, None, None, None, None, None),
    (12, "<b>tag</b>", "one line", "T", "Poster", None, "-", None, None, None, "José", None),
]


@pytest.fixture()
def records(spark):
    return spark.createDataFrame(RECORDS, SCHEMA)


def _joined(frags):
    rows = sorted(frags.collect(), key=lambda r: r.ord)
    assert [r.ord for r in rows] == list(range(len(rows)))
    return rows, "".join(r.content for r in rows)


def test_xml_dump_parses_and_keeps_text(records):
    rows, text = _joined(xml_dump(records))
    assert rows[0].content == "<dumps>" and rows[-1].content == "</dumps>"
    assert rows[0].codigo is None and rows[-1].codigo is None
    assert [r.codigo for r in rows[1:-1]] == [7, 12, 30]
    assert all(r.content.startswith("\n\n<article-dump") for r in rows[1:-1])
    root = ET.fromstring(text)
    arts = root.findall("article-dump")
    assert [a.findtext("codigo") for a in arts] == ["7", "12", "30"]
    by_id = {a.findtext("codigo"): a for a in arts}
    assert by_id["30"].findtext("titulo") == "A < B & C > D"
    assert by_id["30"].findtext("resumo") == "Intro\n\nMétodos: x<y & \"z\"\nFim"
    assert by_id["30"].findtext("autores") == "Ana Lima; Bia Souza"
    # A character XML cannot carry is dropped; the rest of the title stays.
    assert by_id["7"].findtext("titulo") == "Título  com controle"
    assert by_id["7"].find("resumo") is None
    assert by_id["12"].findtext("titulo") == "<b>tag</b>"


def test_html_body_escapes_and_breaks_lines(records):
    rows, _ = _joined(html_body(records))
    assert rows[0].content == "<div>" and rows[-1].content == "</div>"
    assert [r.codigo for r in rows[1:-1]] == [7, 12, 30]
    body = {r.codigo: r.content for r in rows[1:-1]}
    for content in body.values():
        for m in re.finditer(r"<(p|section|div|h[1-6])\b", content):
            assert m.start() > 0 and content[m.start() - 1] == "\n"
    assert "A &lt; B &amp; C &gt; D" in body[30]
    assert "&lt;b&gt;tag&lt;/b&gt;" in body[12]
    assert "<b>tag" not in body[12]


def test_stored_numbers_serve_every_document(records):
    stored, _ = materialize(numbered(records), "numbered-records")
    for document in (xml_dump, html_body):
        fragments = document(stored)
        assert "Window" not in fragments._jdf.queryExecution().toString()
        assert sorted(map(tuple, fragments.collect()), key=str) == sorted(map(tuple, document(records).collect()), key=str)
