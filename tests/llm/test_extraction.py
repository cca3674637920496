"""Tests that HTML text extraction follows browser layout. All markup defined here is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.extraction import extract_text
from footfall.llm.html_layout import render
from footfall.llm.html_tree import build_tree
from footfall.llm.tables import PAGES
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import LONG_TEXT, read_table_rows, with_conflicting_columns

LAYOUT_CASES = {
    "<h1>A</h1><p>b  <b>c</b>d\n e<p>f<br>g<div>h</div><div>i</div>": "A\n\nb cd e\n\nf\ng\n\nh\ni",
    "a<br><br>b</p>c": "a\n\nb\n\nc",
    "<head><title>t</title><style>p{}</style><body>a<script>'</p>'</script>b": "ab",
    "a<!-- <p>b -->c<!-->d<!DOCTYPE x><?x?>e<!-- open": "acde",
    "1 < 2 &amp; 3 &gt; 2 &copy &#x41;&nbsp;&nbsp;&unknown;": "1 < 2 & 3 > 2 © A  &unknown;",
    "<a title='x > y' href=a/b>link</a><img alt=x><p class=\"open>lost": "link",
    "<p hidden>a<p>b<span style='color:red; DISPLAY: none'>c</span>": "b",
    "<div style=visibility:hidden>a<i style='visibility: visible'>b</i></div>": "b",
    "<i style=opacity:0>a</i><i style=opacity:0.5>b</i><template><p>c</template>": "b",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d": "a\nc",
    "<svg><title/><path hidden/><text>a</text></svg>b": "ab",
    "<pre>\n a  b\n\n  c</pre>d": " a  b\n\n  c\n\nd",
    "x<pre>\na\n</pre>y": "x\n\na\n\ny",
    "<ul><li>a<li>b<ul><li>c</ul><li><p>d<p>e</ul>f": "- a\n- b\n  - c\n- d\n\n  e\n\nf",
    "<ol start=9><li>a<li>b<br>c<li hidden>x<li value=2>d</ol>": "9. a\n10. b\n    c\n2. d",
    "<ul><li><li><ol><li>a</ol></ul>": "- 1. a",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e": "a\n  b\nc\n\n  d\n  e",
    "<table><tr><th>name<th>n<tr><td>漢字<td>12<tr><td>x<td>3": "name | n\n漢字 | 12\nx    | 3",
    "<table><td rowspan=2>a<td colspan=2>b<td>c<tr><td>d<td>e<td>f": "a | b |   | c\n  | d | e | f",
    "<table>x<tfoot><tr><td>z<thead><tr><td>y<caption>c</table>": "x\n\nc\ny\nz",
    "<table><td>a<table><td>b<td>c</table><td><p>d<p>e</table>": "a b | c | d e",
    "<td>a</td></div></table><select><option>b<option>c</select>": "a\nb\nc",
    "<b><p>a</b>b</p>c": "ab\n\nc",
    "<span><div>a</span>b</div>c": "ab\nc",
    "<ol type=a start=26><li>x<li>y</ol><ol type=A><li>z": "z. x\naa. y\n\nA. z",
    "<ol type=I start=1994><li>x<li value=8>y<li value=0>z": "MCMXCIV. x\nVIII. y\n0. z",
    "<ol reversed><li>x<li hidden>-<li>y": "2. x\n1. y",
    "a<b style='display:block'>b</b><i style='display:none;display:inline'>c": "a\nb\nc",
    "<p style='white-space:pre-wrap'>a\n b<i style=white-space:normal>\nc": "a\n b c",
}
STYLED_PAGE = "<p class='one two'>a<p class=one id=own>b<div class=two>c</div>"
# Maps each stylesheet to the letters of STYLED_PAGE that remain visible.
STYLESHEET_CASES = {
    ".one{display:none}": "c",
    "P.two, #own { DISPLAY: none": "c",
    ".ONE{display:none} /* .two{display:none} */": "abc",
    "@import 'x'; #own{display:block} .one{display:none}": "bc",
    ".one{display:none} .two{display:block}": "ac",
    ".two{display:block} .one{display:none}": "c",
    ".one{display:none !important} #own{display:block}": "c",
    "*{visibility:hidden} div{visibility:visible}": "c",
    "@media print{.one{display:none}} div{display:none}": "ab",
    "div{display:none} @media (min-width:9em){div{display:flex}}": "abc",
    "nav .one, .one.three, p[x], p:empty{display:none}": "abc",
    ".two{display:none} body > div.two{display:block} .two::after{display:block}": "bc",
    "body{display:none} .one{opacity:0}": "abc",
}
REPEATED_FRAGMENTS = [
    "<div>x",
    "<b>x",
    "<ul><li>x",
    "<table><td>x",
    "<table><b>x",
    "</i>x",
    "< x",
]
REPEATED_FRAGMENTS += ["&#" + "9" * 40 + "x"]
TAGS = "a b blockquote caption dd div h1 li ol p pre span table tbody td tr ul".split()


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert render(build_tree(html)) == LAYOUT_CASES[html]


@pytest.mark.parametrize("sheet", STYLESHEET_CASES)
def test_stylesheet_removes_only_unambiguously_hidden_text(sheet):
    text = render(build_tree(f"{STYLED_PAGE}<style>{sheet}</style>"))
    assert "".join(text.split()) == STYLESHEET_CASES[sheet]


def test_inline_styles_take_precedence_and_inactive_stylesheets_are_ignored():
    sheet = "b{display:none}"
    assert (
        render(build_tree(f"<style>{sheet}</style><b>a</b><b style=display:inline>b"))
        == "b"
    )
    assert render(build_tree(f"<style media=print>{sheet}</style><b>a")) == "a"
    assert render(build_tree(f"<template><style>{sheet}</style></template><b>a")) == "a"


@pytest.mark.parametrize(
    "unit", ["{", "}", "a,", "[(", "/*/ ", "; ", ".a .b{display:block}"]
)
def test_large_and_malformed_stylesheets_parse_quickly(unit):
    start_time = time.process_time()
    page = f"<style>{unit * 20_000}{{display:block}}</style>" + "<p class=b>x" * 20_000
    assert render(build_tree(page)).count("x") == 20_000
    assert time.process_time() - start_time < 10


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "", "/"]), st.sampled_from(TAGS)), max_size=40
    )
)
def test_tag_soup_renders_each_visible_word_exactly_once(tags):
    text = render(
        build_tree(
            "".join(f"<{slash}{tag}>[{i}]" for i, (slash, tag) in enumerate(tags))
        )
    )
    assert [text.count(f"[{i}]") for i in range(len(tags))] == [1] * len(tags)


@pytest.mark.parametrize("unit", REPEATED_FRAGMENTS)
def test_deeply_nested_and_malformed_pages_render_fully_and_quickly(unit):
    start_time = time.process_time()
    assert render(build_tree("<p><i><object>" + unit * 20_000)).count("x") == 20_000
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    page = (1, "u", "<title> A\n b </title>c")
    rows = [page, page, (2, None, None), (3, "u", f"<pre>{LONG_TEXT}"), (None, "u", "")]
    result_df = extract_text(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES.schema))
    )
    assert collect_sorted_rows(result_df) == [
        *[(1, "u", "A b", "c", 1)] * 2,
        (2, None, None, "", 0),
        (3, "u", None, LONG_TEXT, len(LONG_TEXT)),
        (None, "u", None, "", 0),
    ]
    assert (
        collect_sorted_rows(extract_text(spark.createDataFrame([], PAGES.schema))) == []
    )


def test_query_extracts_menu_article_and_footer_without_scripts_or_css(
    spark, small_dir
):
    actual = queries.page_texts(spark, small_dir).collect()
    pages = read_table_rows(small_dir, "pages", "page_id", "url")
    assert sorted(row[:2] for row in actual) == sorted(pages)
    for row in actual:
        assert row.text.startswith("- ") and "©" in row.text.splitlines()[-1]
        assert "track(" not in row.text and "margin" not in row.text
