"""Every XML element as a row, against the standard library's document tree."""

from __future__ import annotations

from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

from subscriber_reports.functions.xml import XmlElements
from subscriber_reports.operators.xml_docs import element_tree
from subscriber_reports.plans.xml_reports import xml_element_tree
from subscriber_reports.sources.tables import read_table


def _elements(content: bytes) -> list[tuple]:
    try:
        dom = expatbuilder.parseString(content, namespaces=False)
    except (ExpatError, LookupError, ValueError):
        return []
    rows: list[tuple] = []

    def add(node, parent, depth, above):
        pos, first = len(rows), node.firstChild
        rows.append((pos, parent, depth, node.nodeName, f"{above}/{node.nodeName}", first.nodeValue if first else None))
        for child in node.childNodes:
            if child.nodeType == child.ELEMENT_NODE:
                add(child, pos, depth + 1, f"{above}/{node.nodeName}")

    if dom.doctype is None:
        add(dom.documentElement, None, 0, "")
    return rows


def test_tree_matches_document_tree(spark, sf_dir):
    expected = {(r.doc_id, *row) for r in read_table(spark, sf_dir, "xml_docs").collect() if r.content
                for row in _elements(bytes(r.content))}
    got = [tuple(r) for r in xml_element_tree(spark, sf_dir).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_deep_documents_and_sql(spark):
    deep = b"<a>" * 3000 + b"x" + b"</a>" * 3000
    docs = spark.createDataFrame([(1, deep), (2, None), (3, b"<a><b>"), (4, b"")], "doc_id long, content binary")
    last = element_tree(docs).orderBy("pos").collect()[-1]
    assert (last.doc_id, last.pos, last.parent_pos, last.depth, last.value) == (1, 2999, 2998, 2999, "x")
    spark.udtf.register("xml_elements", XmlElements)
    docs.createOrReplaceTempView("xml_made_up")
    counts = spark.sql("SELECT doc_id, count(*) AS n FROM xml_made_up, LATERAL xml_elements(content) GROUP BY doc_id")
    assert [tuple(r) for r in counts.collect()] == [(1, 3000)]
    spark.catalog.dropTempView("xml_made_up")
