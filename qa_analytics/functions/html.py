"""Locate text in fetched HTML, as Arrow UDFs.

Spark SQL has no HTML parser (``xpath`` rejects malformed markup), so each page
is parsed once, inside the task that scanned it, with the standard library's
``html.parser``. The UDFs only locate text; filtering, cleaning and fallbacks
happen afterwards as native Column expressions. Pages and their results take far
more memory as Python objects than in an Arrow batch, so each UDF turns only a few
pages of a batch into objects at a time.

Tree rules follow the common lenient tree builders:

- an end tag closes the most recent open element of that name and everything
  opened after it; an end tag with no open element is ignored, so an unclosed
  ``<p>`` contains the paragraphs after it;
- void elements (``br``, ``img``, ...) never hold children;
- text is all descendant text with entities decoded; script, style and template
  contents and comments add nothing, nor does ``<br>``;
- outside ``pre`` and ``textarea``, a text node of only ASCII white space reads as
  one newline if it holds one, else as one space.
"""

from __future__ import annotations

import ast
import json
import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr basefont bgsound frame keygen".split()
)
_NO_TEXT = frozenset(["script", "style", "template"])
_KEEP_SPACE = frozenset(["pre", "textarea"])
_ASCII_SPACE = " \t\n\r\f\v"

# Tags as nearly all pages write them. Their reading is the same under every rule for lenient markup.
_PLAIN_VALUE = r'"[^"&]*(?:&amp;[^"&]*)*"'
_PLAIN_START = re.compile(rf"<([a-z][a-z0-9]*)((?: [a-z][a-z-]*={_PLAIN_VALUE})*)>")
_PLAIN_ATTRIBUTE = re.compile(r' ([a-z-]+)="([^"]*)"')
_PLAIN_END = re.compile(r"</([a-z][a-z0-9]*)>")
# Elements whose content is not read as markup, or not by every version of the standard library.
_RAW_CONTENT = frozenset("script style title textarea iframe noembed noframes noscript xmp plaintext".split())

#: Pages that a task holds as Python objects at once.
PAGES_AT_ONCE = 200


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def updatepos(self, i, j):
        """Line numbers are not needed."""
        return j

    def parse_starttag(self, i):
        """Plain tags are read by one pattern, which is much faster; all others by the standard library."""
        plain = _PLAIN_START.match(self.rawdata, i)
        if plain is None or plain[1] in _RAW_CONTENT:
            return super().parse_starttag(i)
        attrs = _PLAIN_ATTRIBUTE.findall(plain[2].replace("&amp;", "&")) if plain[2] else []
        self.handle_starttag(plain[1], attrs)
        return plain.end()

    def parse_endtag(self, i):
        plain = None if self.cdata_elem else _PLAIN_END.match(self.rawdata, i)
        if plain is None or plain[1] in _RAW_CONTENT:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def handle_starttag(self, tag, attrs):
        node = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Element(tag, {k: ("" if v is None else v) for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def parse(markup: str) -> Element:
    builder = _TreeBuilder()
    # Marked sections are no part of HTML; browsers read them as comments.
    builder.feed(markup.replace("<![", "<! ["))
    builder.close()
    return builder.root


def text(node: Element) -> str:
    """All descendant text of ``node``, in document order."""
    out: list[str] = []
    left = [(node, False)] if node.tag not in _NO_TEXT else []
    while left:
        item, keep = left.pop()
        if isinstance(item, str):
            blank = not keep and item.strip(_ASCII_SPACE) == ""
            out.append(("\n" if "\n" in item else " ") if blank else item)
        elif item.tag not in _NO_TEXT:
            keep = keep or item.tag in _KEEP_SPACE
            left.extend((child, keep) for child in reversed(item.children))
    return "".join(out)


def iter_elements(node: Element, tag: str):
    """Descendant elements named ``tag`` in document order."""
    stack = [c for c in reversed(node.children) if not isinstance(c, str)]
    while stack:
        n = stack.pop()
        if n.tag == tag:
            yield n
        if n.children:
            stack += [c for c in reversed(n.children) if not isinstance(c, str)]


def find(node: Element | None, tag: str, pred=None) -> Element | None:
    if node is None:
        return None
    for n in iter_elements(node, tag):
        if pred is None or pred(n):
            return n
    return None


def has_class(name: str):
    return lambda n: name in n.classes()


def class_is(value: str):
    return lambda n: " ".join(n.classes()) == value


def _link(cell: Element | None) -> tuple[str | None, str | None]:
    a = find(cell, "a")
    if a is None:
        return None, None
    return a.attrs.get("href"), text(a)


def listing_from_html(markup: str | None) -> dict:
    """Rows of the first ``tbody#au_board_list``: links and texts of the four cells."""
    if markup is None:
        return {"has_table": None, "rows": None}
    doc = parse(markup)
    body = find(doc, "tbody", lambda n: n.attrs.get("id") == "au_board_list")
    if body is None:
        return {"has_table": False, "rows": None}
    rows = []
    for tr in iter_elements(body, "tr"):
        href, title = _link(find(tr, "td", has_class("title")))
        _, field = _link(find(tr, "td", has_class("field")))
        doctor_href, doctor = _link(find(tr, "td", has_class("questioner")))
        time_cell = find(tr, "td", has_class("t_num"))
        rows.append({
            "href": href,
            "qus_title": title,
            "qus_dir": field,
            "doctor_href": doctor_href,
            "qus_doc": doctor,
            "answered_text": None if time_cell is None else text(time_cell),
        })
    return {"has_table": True, "rows": rows}


# Class list of the older answer layout, matched as a whole.
LEGACY_ANSWER_CLASS = "_endContentsText c-heading-answer__content-user"


def detail_from_html(markup: str | None) -> dict:
    """Question text and the paragraphs of both answer layouts of a detail page."""
    if markup is None:
        return {"question": None, "editor": None, "legacy": None}
    doc = parse(markup)
    question = find(doc, "div", has_class("c-heading__content"))
    editor_box = find(doc, "div", has_class("se-main-container"))
    legacy_box = find(doc, "div", class_is(LEGACY_ANSWER_CLASS))
    editor = None
    if editor_box is not None:
        editor = []
        for p in iter_elements(editor_box, "p"):
            span = find(p, "span")
            editor.append(None if span is None else text(span))
    legacy = None if legacy_box is None else [text(p) for p in iter_elements(legacy_box, "p")]
    return {
        "question": None if question is None else text(question),
        "editor": editor,
        "legacy": legacy,
    }


def first_paragraph(markup: str | None) -> str | None:
    """Body of an API response: text of its first ``<p>`` when it is markup, else the body as is."""
    if markup is None:
        return None
    if not markup.lstrip().startswith("<"):
        return markup
    p = find(parse(markup), "p")
    return None if p is None else text(p)


LISTING_ROW = T.StructType([
    T.StructField("href", T.StringType()),
    T.StructField("qus_title", T.StringType()),
    T.StructField("qus_dir", T.StringType()),
    T.StructField("doctor_href", T.StringType()),
    T.StructField("qus_doc", T.StringType()),
    T.StructField("answered_text", T.StringType()),
])

LISTING = T.StructType([
    T.StructField("has_table", T.BooleanType()),
    T.StructField("rows", T.ArrayType(LISTING_ROW)),
])

DETAIL = T.StructType([
    T.StructField("question", T.StringType()),
    T.StructField("editor", T.ArrayType(T.StringType(), True)),
    T.StructField("legacy", T.ArrayType(T.StringType(), True)),
])


LISTING_ARROW, DETAIL_ARROW = to_arrow_type(LISTING), to_arrow_type(DETAIL)


def few_at_once(batches: Iterator[pa.Array]) -> Iterator[list]:
    """The values of all ``batches`` in order, at most ``PAGES_AT_ONCE`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE).to_pylist()


@F.arrow_udf(LISTING)
def extract_listing(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Listing page HTML -> struct<has_table, rows array<struct<...>>>."""
    for pages in few_at_once(bodies):
        yield pa.array([listing_from_html(b) for b in pages], LISTING_ARROW)


@F.arrow_udf(DETAIL)
def extract_detail(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Detail page HTML -> struct<question, editor, legacy>."""
    for pages in few_at_once(bodies):
        yield pa.array([detail_from_html(b) for b in pages], DETAIL_ARROW)


def as_json(payload: str | None) -> str | None:
    """The payload as JSON text.

    JSON passes unchanged. A body written as a Python literal (single quotes,
    ``None``, ``True``) is re-rendered as JSON; apostrophes inside strings stay
    as they are. Anything else is returned unchanged for the JSON parser to
    reject.
    """
    if payload is None:
        return None
    try:
        json.loads(payload)
        return payload
    except ValueError:
        pass
    try:
        value = ast.literal_eval(payload.strip())
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return payload
    if not isinstance(value, (dict, list)):
        return payload
    try:
        return json.dumps(value, ensure_ascii=False)
    except (TypeError, ValueError):
        return payload


@F.arrow_udf(T.StringType())
def unwrap_payload(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """API response body as JSON text: unwrapped from markup, Python literals re-rendered."""
    for pages in few_at_once(bodies):
        yield pa.array([as_json(first_paragraph(b)) for b in pages], pa.string())


# UDFs above must reach Python workers that cannot import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
