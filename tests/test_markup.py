"""Tests for HTML parsing in PageScanner, using synthetic malformed pages."""

import time
import timeit

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ludex.operators.markup import Field, PageScanner

FRAGMENTS = [
    *"<>/='\" &;x",
    "<a",
    "<li>",
    "</a>",
    "<p>",
    "</",
    "<!--",
    "-->",
    "<script>",
    "<table>",
]


def values(html, *field_args):
    ((matches,),) = PageScanner([Field(*field_args)]).scan(html)
    return matches


@pytest.mark.parametrize(
    ("html", "selector", "expected"),
    [
        ("<li><b>Memory:</b> 8 GB<br> <!-- c -->RAM</li>", "li", [" 8 GB", " ", "RAM"]),
        ("<ul><li>a<li>b</ul>c", "li", ["a", "b"]),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul>", "li li", ["b"]),
        ("<div><p>a<p>b<ul></ul>c</div>", "div", ["c"]),
        ("<div><p>a</div>b", "p", ["a"]),
        ("<a>one<a>two</a>three", "a", ["one", "two"]),
        ("<b><p>a</b>b</p>c", "p", ["a", "b"]),
        ("<span><div>a</span>b</div>", "div", ["a", "b"]),
        ("<div>a</p></i>b</div>", "div", ["a", "b"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", "table tr td", ["a", "b", "c"]),
        ("<dl><dt>a<dd>b<dt>c</dl>", "dt", ["a", "c"]),
        ("<h1>a</h2>b", "h1", ["a"]),
        ("<DIV data-x='a > b' CLASS=ad>yes</Div>", "div.ad", ["yes"]),
        (
            "<div class='b\ta'>1</div><div class='ab b'>2</div><div class='A b'>3</div>",
            "div.a.b",
            ["1"],
        ),
        ("<p id=x id=y>1</p><p id=y>2</p>", "#y", ["2"]),
        ("<!-- <p>no</p> --><script>'<p>no</p>'</script><p>yes", "p", ["yes"]),
        ("<title>a <b> &amp; c</title>", "title", ["a <b> & c"]),
        ("<p>1 < 2 &trade; &#x27; &bogus; &amp</p>", "p", ["1 < 2 ™ ' &bogus; &"]),
        ("<p>cut <a href='x>y", "p", ["cut "]),
        ("<p>cut <!-- never closed <p>x", "p", ["cut "]),
        ("<ul><li><strong>2 GB VRAM<li> 8 GB RAM</ul>", "li", []),
        ("<ul><li><b>a<li>b</b>c<li>d</ul>", "li", ["c", "d"]),
        (
            "<div id=developers_list><p><a>One<p>Two</div>",
            "div#developers_list a",
            ["One", "Two"],
        ),
        ("<p><a>one</p></a><p>no", "a", ["one"]),
        ("<p><a class=x>one<p><a>no</a>no", "a.x", ["one"]),
        ("<b><i>a</b>b</i>c", "i", ["a", "b"]),
        ("<b><div>a</b><p>no</div>", "b p", []),
        ("<table><tr><td><b>a<td>b</table>c", "b", ["a"]),
        ('<li><svg class="i"/> 8 GB RAM</li>', "li", [" 8 GB RAM"]),
        ("<svg><g/>a</svg><span/>b", "svg", ["a"]),
        ("<li><span/>no</li>", "li", []),
        ("<p>&#" + "0" * 200 + "65;&#00000000;", "p", ["A\ufffd"]),
    ],
)
def test_own_text(html, selector, expected):
    assert values(html, selector) == expected


def test_all_text_returns_each_node_once_and_does_not_decode_scripts():
    html = "<div>a<div>b</div><script>c &amp; <i></script></div>d"
    assert values(html, "div", "all_text") == ["a", "b", "c &amp; <i>"]


def test_leading_text_returns_first_node_per_element_outside_excluded_block():
    html = "<a><i>x</i>one<br>more</a><a></a><p id=no><a>two</a></p><a>three</a>"
    assert values(html, "a", "leading_text", "p#no") == ["one", "three"]


def test_attributes_decode_only_complete_entities():
    html = "<a href='?a&amp;b&copy=1'></a><a></a><a HREF></a><a href=/x/>"
    assert values(html, "a", "@href") == ["?a&b&copy=1", "", "/x/"]


def test_field_selectors_are_scoped_to_row():
    scanner = PageScanner([Field("div b"), Field("a.row", "@href")], rows="main a.row")
    html = "<a class=row></a><main><div><a class=row href=1><b>no</b></a><a class=row><div><b>yes</b></div></a><b>no"
    assert scanner.scan(html) == [[[], ["1"]], [["yes"], []]]


def test_row_ends_at_closing_tag_despite_unclosed_child_block():
    scanner = PageScanner([Field("div.price")], rows="a.row")
    assert scanner.scan("<a class=row><div></a><div class=price>9,99</div>") == [[[]]]


@pytest.mark.parametrize(
    "field", [Field("div > a"), Field("a[href]"), Field(""), Field("a", "text")]
)
def test_rejects_unsupported_fields(field):
    with pytest.raises(ValueError):
        PageScanner([field])


def test_pathological_html_does_not_raise_or_hang():
    assert values("<p>&#" + "9" * 5000 + ";", "p") == ["\ufffd"]
    assert values("<div><b>" * 50_000 + "</i>" * 50_000 + "<p>deep", "p") == ["deep"]


@pytest.mark.parametrize(
    "parts",
    [
        ("<p><button>", "<div>", ""),
        ("", "<b><div>", "</b>"),
        ("<i><td>", "<u>", "</i>"),
    ],
)
def test_scan_time_scales_linearly_with_page_length(parts):
    def time_scan(count):
        return min(
            timeit.repeat(
                lambda: values(parts[0] + parts[1] * count + parts[2] * count, "p"),
                **timeit_kwargs,
            )
        )

    timeit_kwargs = {"number": 1, "repeat": 3, "timer": time.process_time}
    assert time_scan(16_000) < 64 * time_scan(1000)


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_scan_handles_arbitrary_markup(fragments):
    fields = [
        Field("p"),
        Field("a", "@x"),
        Field("*", "all_text"),
        Field("li", "leading_text"),
    ]
    assert len(PageScanner(fields).scan("".join(fragments))) == 1
    PageScanner(fields, rows="a").scan("".join(fragments))
