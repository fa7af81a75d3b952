"""Locating listing rows, answer paragraphs and API payloads in fetched markup."""

import json
import re

import pyarrow as pa
from pyspark.sql import functions as F

from qa_analytics.functions import html as H


def _listing(rows: str) -> str:
    return f"<html><body><table><tbody id='au_board_list'>{rows}</tbody></table></body></html>"


ROW = (
    "<tr><td class='title'><a href='/qna/detail?d=1'>Title</a></td>"
    "<td class='field'><a>Dir</a></td>"
    "<td class='questioner'><a href='/p?u=D7'>Dr</a></td>"
    "<td class='t_num tc'>3분 전</td><td class='t_num'>other</td></tr>"
)


def test_listing_first_time_cell_wins():
    got = H.listing_from_html(_listing(ROW))
    assert got["has_table"] is True
    assert got["rows"] == [{
        "href": "/qna/detail?d=1", "qus_title": "Title", "qus_dir": "Dir",
        "doctor_href": "/p?u=D7", "qus_doc": "Dr", "answered_text": "3분 전",
    }]


def test_listing_empty_and_missing_table():
    assert H.listing_from_html(_listing("")) == {"has_table": True, "rows": []}
    assert H.listing_from_html("<html><body><p>blocked</p></body></html>") == {"has_table": False, "rows": None}
    assert H.listing_from_html(None) == {"has_table": None, "rows": None}


def test_editor_paragraph_takes_first_span_only():
    page = "<div class='se-main-container'><p><span>a</span><span>b</span></p><p>no span</p></div>"
    assert H.detail_from_html(page)["editor"] == ["a", None]


def test_legacy_paragraph_text_rules():
    legacy = "<div class='_endContentsText c-heading-answer__content-user'>{}</div>"
    assert H.detail_from_html(legacy.format("<p>a<br>b &amp; c</p>"))["legacy"] == ["ab & c"]
    assert H.detail_from_html(legacy.format("<p>a<p>b</p>"))["legacy"] == ["ab", "b"]


def test_legacy_class_must_match_whole_list_in_order():
    swapped = "<div class='c-heading-answer__content-user _endContentsText'><p>x</p></div>"
    assert H.detail_from_html(swapped)["legacy"] is None


def test_question_text_and_missing_question():
    page = "<div class='c-heading__content'> Q <b>bold</b></div>"
    assert H.detail_from_html(page)["question"] == " Q bold"
    assert H.detail_from_html("<div></div>") == {"question": None, "editor": None, "legacy": None}


def test_payload_accepts_python_literal_and_apostrophes():
    assert json.loads(H.as_json("{'a':'x'}")) == {"a": "x"}
    assert json.loads(H.as_json('{"a":"St Mary\'s"}')) == {"a": "St Mary's"}
    assert H.as_json("not json") == "not json"
    assert H.first_paragraph("<html><body><p>{&quot;a&quot;: 1}</p></body></html>") == '{"a": 1}'


def test_udfs_run_on_spark(spark):
    df = spark.createDataFrame([(_listing(ROW + ROW),), (None,)], "body string")
    rows = df.select(H.extract_listing("body").alias("l")).collect()
    assert len(rows[0].l.rows) == 2 and rows[0].l.has_table
    assert rows[1].l.has_table is None


def test_pages_become_objects_a_few_at_a_time():
    pages = ['<div class="c-heading__content">%d</div>' % i for i in range(450)]
    parts = [part.field("question").to_pylist() for part in H.extract_detail.func(iter([pa.array(pages)]))]
    assert [len(part) for part in parts] == [200, 200, 50]
    assert sum(parts, []) == [str(i) for i in range(450)]


def test_plain_tags_read_like_all_others():
    def tree(node):
        return node if isinstance(node, str) else (node.tag, node.attrs, [tree(c) for c in node.children])

    pages = [
        '<div class="a b" id="x">one<br>two &lt; <a href="/d?a=1&amp;b=2&amp;amp;">l</a></div>',
        '<p title="a > b" title="last">a<p class="">b</div></p>c',
        '<textarea><b>x</b></textarea><title><i>y</i></title><img src="a"><p>z</p>',
        '<p data-x="&quot;" lang="ko">a</p><h1 a="1" a="2">b</h1>',
    ]
    for page in pages:
        # Capital letters keep a tag from being plain.
        other = re.sub(r"<(/?)([a-z])", lambda m: f"<{m[1]}{m[2].upper()}", page)
        assert tree(H.parse(page)) == tree(H.parse(other))
    script = H.parse('<script>var q = "</p><p>";</script><style>p{}</style><p>a</p></script>')
    assert [c.tag for c in script.children] == ["script", "style", "p"] and H.text(script) == "a"
