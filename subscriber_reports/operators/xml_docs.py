"""Tables of XML documents: section children as rows, fields as columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_reports.functions.xml import XmlElements, field_value, xml_document


def parse_documents(df: DataFrame, content: str = "content", path: str | None = "path",
                    section: str | None = None, backtrack: bool = False) -> DataFrame:
    """Add the struct column ``xml`` (status, encoding, root facts, section children)."""
    return df.withColumn("xml", xml_document(content, path, section, backtrack))


def section_children(df: DataFrame, section: str, content: str = "content", path: str | None = None,
                     keep: Sequence[str] = ("doc_id",), backtrack: bool = False) -> DataFrame:
    """One row per element child of ``section`` in every readable document.

    Malformed, skipped and DOCTYPE documents, and documents whose section is
    missing or empty, give no rows. Files count as hidden by their name only
    when a ``path`` column is given.
    """
    parsed = parse_documents(df.select(*keep, content, *([path] if path else [])),
                             content, path, section, backtrack)
    return (parsed.where(F.col("xml.status") == "ok")
            .select(*keep, F.inline(F.col("xml.section"))))


def field_values(df: DataFrame, section: str, fields: Sequence[str], content: str = "content",
                 path: str | None = None, keep: Sequence[str] = ("doc_id",),
                 backtrack: bool = False) -> DataFrame:
    """One row per document: ``ok``, one column per field of ``section`` and ``section_found``.

    Each field is the first element child whose name equals it ignoring
    case; NULL when the document is not ok, or the section or field is
    missing, or the field's first child is an element or absent.
    """
    parsed = parse_documents(df.select(*keep, content, *([path] if path else [])),
                             content, path, section, backtrack)
    ok = F.col("xml.status") == "ok"
    return parsed.select(*keep, ok.alias("ok"),
                         *[F.when(ok, field_value(F.col("xml.section"), f)).alias(f) for f in fields],
                         F.col("xml.section").isNotNull().alias("section_found"))


def element_tree(df: DataFrame, content: str = "content", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per element of every readable document, at any depth, root included.

    ``pos`` numbers a document's elements by their start tags, ``parent_pos``
    is that of the enclosing element, and ``path`` lists the names down to
    the element. Each document is parsed once, and its rows are handed on as
    they come.
    """
    elements = df.select(*keep, content).lateralJoin(XmlElements(F.col(content).outer()))
    return elements.select(*keep, "pos", "parent_pos", "depth", "name", "path", "value")
