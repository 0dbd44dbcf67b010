"""XML documents: edge cases of the lookup rules and a brute-force cross-check."""

from __future__ import annotations

from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

import pytest
from pyspark.sql import functions as F

from subscriber_reports.operators.xml_docs import field_values, section_children
from subscriber_reports.plans import xml_reports as xr
from subscriber_reports.sources.tables import read_table

# (document, field k of section s, backtrack) -> expected value
EDGE_CASES = [
    ("<s><k>v</k></s>", False, None),
    ("<r><S><K>v</K></S></r>", False, "v"),
    ("<r><a><s><k>deep</k></s></a><s><k>top</k></s></r>", False, "top"),
    ("<r><a/><b><s><k>v</k></s></b></r>", False, "v"),
    ("<r><a> </a><b><s><k>v</k></s></b></r>", False, None),
    ("<r><a> </a><b><s><k>v</k></s></b></r>", True, "v"),
    ("<r><s/></r>", False, None),
    ("<r><s><a><k>v</k></a></s></r>", False, None),
    ("<r><s><k>1</k><k>2</k></s></r>", False, "1"),
    ("<r><s><k> a&amp;b </k></s></r>", False, " a&b "),
    ("<r><s><k>a<![CDATA[b]]></k></s></r>", False, "a"),
    ("<r><s><k><![CDATA[b]]>a</k></s></r>", False, "b"),
    ("<r><s><k><!--c-->v</k></s></r>", False, "c"),
    ("<r><s><k><i>1</i>2</k></s></r>", False, None),
    ('<r><s><p:k>1</p:k><k id="2">3</k></s></r>', False, "3"),
    ("<r><s><k/><k>2</k></s></r>", False, None),
    ("<r><s><k>v</k></s></r><x", False, None),
    ('<?xml version="1.0" encoding="nope"?><r><s><k>v</k></s></r>', False, None),
    ("<r><s> <!--c--> <k>v</k></s></r>", False, "v"),
    ("<r><s><?k x?><k>v</k></s></r>", False, "v"),
    ('<!DOCTYPE r [<!ENTITY e "v">]><r><s><k>&e;</k></s></r>', False, None),
    ('<?xml version="1.0" encoding="windows-1251"?><r><s><k>аб</k></s></r>', False, "аб"),
]


def _encode(doc: str) -> bytes:
    return doc.encode("cp1251") if "windows-1251" in doc else doc.encode("utf-8")


@pytest.mark.parametrize("doc,backtrack,expected", EDGE_CASES)
def test_field_lookup_rules(spark, doc, backtrack, expected):
    df = spark.createDataFrame([(1, "/x/1.xml", _encode(doc))], "doc_id long, path string, content binary")
    row = field_values(df, "s", ["k"], backtrack=backtrack).collect()[0]
    assert row.k == expected


def test_section_children_positions_count_elements_only(spark):
    # A made-up profile document for the test.
    doc = b"<r><s>  <!--c--> <a>1</a>text<?pi d?><B><i/></B><a/></s></r>"
    df = spark.createDataFrame([(1, "/x/1.xml", doc)], "doc_id long, path string, content binary")
    rows = [tuple(r) for r in section_children(df, "s").orderBy("pos").collect()]
    assert rows == [(1, 0, "a", "1"), (1, 1, "B", None), (1, 2, "a", None)]


def test_skipped_files_and_statuses(spark):
    docs = [(1, "/x/ok.xml", b"<r/>"), (2, "/x/empty.xml", b""), (3, "/x/_hidden.xml", b"<r/>"),
            (4, "/x/.dot.xml", b"<r/>"), (5, "/x/bad.xml", b"<r>"),
            (6, "/x/dt.xml", b'<!DOCTYPE r [<!ENTITY e "v">]><r>&e;</r>'),
            (7, "/x/enc.xml", b'<?xml version="1.0" encoding="x-unknown"?><r/>')]
    df = spark.createDataFrame(docs, "doc_id long, path string, content binary")
    from subscriber_reports.operators.xml_docs import parse_documents
    got = {r.doc_id: r.status for r in parse_documents(df).select("doc_id", "xml.status").collect()}
    assert got == {1: "ok", 2: "skipped", 3: "skipped", 4: "skipped", 5: "malformed", 6: "doctype",
                   7: "bad_encoding"}


def test_field_values_keep_every_document(spark, sf_dir):
    values = xr.xml_field_value(spark, sf_dir)
    assert values.columns == ["doc_id", "ok", "msisdn", "segment", "tariff", "region"]
    assert values.count() == read_table(spark, sf_dir, "xml_docs").count()
    children = xr.xml_section_children(spark, sf_dir)
    first = (children.groupBy("doc_id", F.lower("name").alias("n")).agg(F.min_by("value", "pos").alias("v"))
             .where(F.col("n") == "segment"))
    mismatches = values.join(first, "doc_id").where(~F.col("segment").eqNullSafe(F.col("v")))
    assert mismatches.count() == 0


def test_job_config_fields_take_first_login_pair(spark, sf_dir):
    rows = xr.job_config_fields(spark, sf_dir).collect()
    assert rows, "the landing folder holds configuration documents"
    assert all(r.prodUSER is None or not r.prodUSER.endswith("_sb") for r in rows)


def test_encoding_audit_counts_every_document(spark, sf_dir):
    audit = xr.xml_encoding_audit(spark, sf_dir).collect()
    docs = read_table(spark, sf_dir, "xml_docs")
    assert sum(r.n_docs for r in audit) == docs.count()
    assert {r.status for r in audit} <= {"skipped", "doctype", "bad_encoding", "malformed", "ok"}


def test_profile_register_diff_matches_pandas(spark, sf_dir):
    values = xr.xml_field_value(spark, sf_dir).toPandas()
    subs = read_table(spark, sf_dir, "subscribers").toPandas().sort_values("subscriber_id")
    register = subs.drop_duplicates("msisdn").set_index("msisdn")

    def norm(v):
        return None if v is None or v != v else str(v).strip().upper()

    expected = set()
    for r in values[(values.ok) & values.msisdn.notna()].itertuples():
        key = r.msisdn.strip()
        if key not in register.index:
            expected.add((r.doc_id, "msisdn", None, r.msisdn, None))
            continue
        reg = register.loc[key]
        for field, col in (("segment", "segment"), ("tariff", "tariff_code"), ("region", "home_region")):
            xml_value, reg_value = getattr(r, field), reg[col]
            reg_value = None if reg_value is None or reg_value != reg_value else reg_value
            xml_value = None if xml_value is None or xml_value != xml_value else xml_value
            if norm(xml_value) != norm(reg_value):
                expected.add((r.doc_id, field, int(reg.subscriber_id), xml_value, reg_value))
    got = {tuple(r) for r in xr.xml_profile_register_diff(spark, sf_dir).collect()}
    assert got == expected


def test_encoding_audit_matches_brute_force(spark, sf_dir):
    import re
    from collections import Counter
    counts: Counter = Counter()
    sizes: Counter = Counter()
    for r in read_table(spark, sf_dir, "xml_docs").collect():
        content, name = bytes(r.content), r.path.rsplit("/", 1)[-1]
        m = re.match(rb"\s*<\?xml[^>]*?encoding\s*=\s*[\"']([^\"']*)[\"']", content)
        enc = m.group(1).decode().lower() if m and content else "none"
        if not content or name.startswith(("_", ".")):
            status = "skipped"
        else:
            try:
                dom = expatbuilder.parseString(content, namespaces=False)
                status = "doctype" if dom.doctype is not None else "ok"
            except (LookupError, ValueError):
                status = "bad_encoding"
            except ExpatError:
                status = "malformed"
        counts[(enc, status)] += 1
        sizes[(enc, status)] += len(content)
    got = {(r.declared_encoding, r.status): (r.n_docs, r.total_bytes)
           for r in xr.xml_encoding_audit(spark, sf_dir).collect()}
    assert got == {k: (counts[k], sizes[k]) for k in counts}


@pytest.mark.parametrize(("path", "content", "status", "encoding"), [
    ("/x/a.xml", b"<!-- old: <!DOCTYPE r> --><r/>", "ok", "none"),
    ("/x/a.xml", b"<?note <!DOCTYPE r> ?><r/>", "ok", "none"),
    ("/x/a.xml", b"<!-- <a> --><!DOCTYPE r><r/>", "doctype", "none"),
    ("/x/a.xml", b'\xef\xbb\xbf<?xml version="1.0" encoding="UTF-8"?><r/>', "ok", "utf-8"),
    ("/x/a.xml", '<?xml version="1.0" encoding="UTF-16"?><r/>'.encode("utf-16"), "ok", "utf-16"),
    ("/x/_a.xml", b"<r/>", "skipped", "none"),
])
def test_prologs(path, content, status, encoding):
    from subscriber_reports.functions.xml import describe
    found = describe(content, path, None)
    assert (found["status"], found["declared_encoding"]) == (status, encoding)


def test_hidden_files_are_read_from_tables(spark):
    df = spark.createDataFrame([(1, "/x/_h.xml", b"<r><s><a>1</a></s></r>"), (2, "/x/e.xml", b"")],
                               "doc_id long, path string, content binary")
    assert [(r.doc_id, r.ok, r.a) for r in field_values(df, "s", ["a"]).orderBy("doc_id").collect()] == [
        (1, True, "1"), (2, False, None)]
