"""XML documents as columns: one Arrow-batched parse per document.

Spark's own XML functions cannot express the lookup rules the CRM exports
and job configurations rely on (the first of repeated fields wins, values
are untrimmed first-child text, a malformed document must not fail the
job), so each document is parsed once by the standard library's expat
parser inside a pandas UDF. The UDF returns a struct with the document's
status and the child elements of one named section; everything after that
(field lookup, case-insensitive matching, first match) is done with
built-in array functions on the JVM side.

Rules:

- The search for a section starts at the root's children, so the root
  itself never matches. Names compare ignoring case; a prefix such as
  ``crm:`` is part of the name (no namespace processing). On each level
  the first matching element among all siblings wins; without a match the
  search descends into the first sibling that has any child node and,
  unless ``backtrack`` is set, never comes back.
- Only element children of the section are listed (``pos`` from 0). Their
  value is the first child node's text: untrimmed text with entities
  resolved, CDATA text, comment text or processing-instruction data;
  NULL when the first child is an element or there is none.
- A document is ``ok`` when it parses as well-formed XML in its declared
  encoding (UTF-8 if none) and has no DOCTYPE; documents with a DOCTYPE
  are refused before parsing, so no entity is ever expanded.
"""

from __future__ import annotations

import re
import sys
import xml.parsers.expat as expat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUSES = ("skipped", "doctype", "bad_encoding", "malformed", "ok")

CHILD = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("name", T.StringType()),
                      T.StructField("value", T.StringType())])
DOCUMENT = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("declared_encoding", T.StringType()),
    T.StructField("root_name", T.StringType()),
    T.StructField("n_children", T.IntegerType()),
    T.StructField("section", T.ArrayType(CHILD)),
])

_DECLARATION = re.compile(rb"^\s*<\?xml[^>]*?encoding\s*=\s*[\"']([^\"']*)[\"']")
# Comments and processing instructions, which may mention anything.
_ASIDE = re.compile(rb"<!--.*?-->|<\?.*?\?>", re.DOTALL)
_FIRST_ELEMENT = re.compile(rb"<[A-Za-z_:\x80-\xff]")

# The UDF below travels to Python workers with its code, so executors
# need not have this package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELEMENT, TEXT, CDATA, COMMENT, PI = "e", "t", "c", "m", "p"


class _Node:
    __slots__ = ("kind", "name", "children", "text")

    def __init__(self, kind: str, name: str | None = None, text: str | None = None):
        self.kind = kind
        self.name = name
        self.children: list[_Node] = []
        self.text = text


class _DoctypeFound(Exception):
    pass


def _as_ascii(content: bytes) -> bytes:
    """The markup readable as ASCII: without a byte-order mark, and UTF-16 turned into UTF-8."""
    if content.startswith((b"\xff\xfe", b"\xfe\xff")):
        return content.decode("utf-16", "replace").encode()
    if content.startswith((b"<\0", b"\0<")):
        return content.decode("utf-16-le" if content[1] == 0 else "utf-16-be", "replace").encode()
    return content.removeprefix(b"\xef\xbb\xbf")


def declared_encoding(content: bytes | None) -> str:
    """Encoding named in the XML declaration, lower-cased, or ``'none'``."""
    if not content:
        return "none"
    m = _DECLARATION.match(_as_ascii(content))
    return m.group(1).decode("ascii", "replace").lower() if m else "none"


def is_skipped(path: str | None, content: bytes | None) -> bool:
    """Zero-byte files and files whose name starts with ``_`` or ``.`` are never read."""
    name = (path or "").rsplit("/", 1)[-1]
    return content is None or len(content) == 0 or name.startswith(("_", "."))


def parse_tree(content: bytes) -> tuple[str, _Node | None]:
    """``(status, root)``; root is the document element when status is ``ok``."""
    markup = _ASIDE.sub(b"", _as_ascii(content))
    first = _FIRST_ELEMENT.search(markup)
    prolog = markup[:first.start()] if first else markup
    if b"<!DOCTYPE" in prolog:
        return "doctype", None
    holder = _Node(ELEMENT, "#document")
    stack = [holder]
    in_cdata = [False]

    def start(name, _attrs):
        node = _Node(ELEMENT, name)
        stack[-1].children.append(node)
        stack.append(node)

    def end(_name):
        stack.pop()

    def chars(data):
        kids = stack[-1].children
        if in_cdata[0]:
            kids[-1].text += data
        elif kids and kids[-1].kind == TEXT:
            kids[-1].text += data
        else:
            kids.append(_Node(TEXT, text=data))

    def cdata_start():
        stack[-1].children.append(_Node(CDATA, text=""))
        in_cdata[0] = True

    def cdata_end():
        in_cdata[0] = False

    def comment(data):
        if len(stack) > 1:
            stack[-1].children.append(_Node(COMMENT, text=data))

    def pi(_target, data):
        if len(stack) > 1:
            stack[-1].children.append(_Node(PI, text=data))

    def doctype(*_args):
        raise _DoctypeFound()

    parser = expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    parser.StartCdataSectionHandler = cdata_start
    parser.EndCdataSectionHandler = cdata_end
    parser.CommentHandler = comment
    parser.ProcessingInstructionHandler = pi
    parser.StartDoctypeDeclHandler = doctype
    try:
        parser.Parse(content, True)
    except _DoctypeFound:
        return "doctype", None
    except (LookupError, ValueError):
        return "bad_encoding", None
    except expat.ExpatError:
        return "malformed", None
    roots = [n for n in holder.children if n.kind == ELEMENT]
    return ("ok", roots[0]) if roots else ("malformed", None)


def find_section(root: _Node, section: str, backtrack: bool = False) -> list[_Node] | None:
    """Child nodes of the named section, or None when it is not found."""
    target = section.lower()
    pending = [root.children]
    while pending:
        nodes = pending.pop()
        if not nodes:
            if backtrack:
                continue
            return None
        for n in nodes:
            if n.kind == ELEMENT and n.name.lower() == target:
                return n.children
        with_children = [n for n in nodes if n.children]
        if not backtrack:
            with_children = with_children[:1]
        pending.extend(n.children for n in reversed(with_children))
        if not with_children and not backtrack:
            return None
    return None


def first_child_value(node: _Node) -> str | None:
    if not node.children or node.children[0].kind == ELEMENT:
        return None
    return node.children[0].text


def describe(content: bytes | None, path: str | None, section: str | None,
             backtrack: bool = False) -> dict:
    """Status, declared encoding, root facts and the section's element children."""
    out = {"status": None, "declared_encoding": declared_encoding(content), "root_name": None,
           "n_children": None, "section": None}
    if is_skipped(path, content):
        out["status"] = "skipped"
        return out
    status, root = parse_tree(bytes(content))
    out["status"] = status
    if root is None:
        return out
    out["root_name"] = root.name
    out["n_children"] = sum(1 for n in root.children if n.kind == ELEMENT)
    if section:
        nodes = find_section(root, section, backtrack)
        if nodes is not None:
            elements = [n for n in nodes if n.kind == ELEMENT]
            out["section"] = [{"pos": i, "name": n.name, "value": first_child_value(n)}
                              for i, n in enumerate(elements)]
    return out


@F.pandas_udf(DOCUMENT)
def _describe_batch(content: pd.Series, path: pd.Series, section: pd.Series,
                    backtrack: pd.Series) -> pd.DataFrame:
    rows = [describe(c, p, s, bool(b)) for c, p, s, b in zip(content, path, section, backtrack)]
    return pd.DataFrame(rows, columns=[f.name for f in DOCUMENT.fields])


def xml_document(content: Column | str, path: Column | str | None = None, section: str | None = None,
                 backtrack: bool = False) -> Column:
    """Struct column: ``status, declared_encoding, root_name, n_children, section``."""
    content_col = F.col(content) if isinstance(content, str) else content
    if path is None:
        path_col = F.lit(None).cast("string")
    else:
        path_col = F.col(path) if isinstance(path, str) else path
    return _describe_batch(content_col, path_col, F.lit(section).cast("string"), F.lit(bool(backtrack)))


def field_value(section: Column, field: str) -> Column:
    """Value of the first element child of ``section`` named ``field``, ignoring case."""
    wanted = field.lower()
    return F.get(F.filter(section, lambda c: F.lower(c["name"]) == F.lit(wanted)), 0)["value"]


@F.udtf(returnType="pos int, parent_pos int, depth int, name string, path string, value string")
class XmlElements:
    """Table function: every element of a readable document, in the order of the start tags.

    ``path`` is made of the names from the root down; ``value`` follows the
    rule for fields above. Documents that are not ok give no rows. Register
    it with ``spark.udtf.register`` to use it in SQL after ``LATERAL``.
    """

    def eval(self, content: bytes | None):
        root = parse_tree(bytes(content))[1] if content else None
        todo = [(root, None, 0, "")] if root is not None else []
        pos = 0
        while todo:
            node, parent, depth, above = todo.pop()
            path = f"{above}/{node.name}"
            yield pos, parent, depth, node.name, path, first_child_value(node)
            todo += [(child, pos, depth + 1, path) for child in reversed(node.children) if child.kind == ELEMENT]
            pos += 1
