"""Page texts as they should be laid out."""

from __future__ import annotations

import time

import pytest

from casewise.llm.html_layout import extract_text, render

PAGES = {
    # paragraphs and headings stand apart, other blocks do not
    "<h1>Title</h1><p>One<p>two  \n words<div>three</div><div>four</div>": "Title\n\nOne\n\ntwo words\n\nthree\nfour",
    # list items left open, numbers, lists inside lists
    "<ul><li>a<li>b<ol><li>x<li>y</ol></ul>": "- a\n- b\n\n  1. x\n  2. y",
    # columns as wide as their widest cell
    "<table><tr><th>name<th>n<tr><td>a<td>100<tr><td>longer<td>2</table>": "name    n\na       100\nlonger  2",
    "<table><tr><td>only</td></tr><tr><td>one column</td></tr></table>": "only\none column",
    # cells below a form, and what stands outside cells
    "<table><tr><form><td>a</td><td>b</td></form></tr><tr><td>longer</td><td>d</td></tr></table>": "a       b\nlonger  d",
    "<table><tr>one<td>a<td>b</tr><tr><b>two</b><td>c<td>d</table>": "one\ntwo\na  b\nc  d",
    # formulas, images and choices
    "<math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></semantics></math>": "x=1",
    "<svg><title/><defs/><desc>no</desc><path d='M0'/><text>a</text><text>b</text></svg>c": "a\nb\nc",
    "<p>Size <select><option>S<option>M<optgroup label=Large><option>L</select> fits": "Size\nS\nM\nLarge\nL\nfits",
    # what is hidden is left out
    "a<script>if (a < b) '</p>'</script><p hidden>b</p><p style='display: none'>c</p><span style=\"visibility:hidden\">d</span><!-- e -->f": "af",
    "<head><title>t</title><style>p{}</style></head><body>shown": "shown",
    # a head left open ends where the body's content starts
    "<html><head><title>x</title><body><p>Hello": "Hello",
    "<head>\n<meta charset=utf-8><title>x</title>\n<div>Hello</div> you": "Hello\nyou",
    "<head><style>p{}</style> Hello <b>you</b>": "Hello you",
    "<head><template><p>x</p></template><link rel=a></head>Hello": "Hello",
    # entities, stray tags, a bare sign
    "</b>1 &lt; 2 &amp; 3</i> < 4": "1 < 2 & 3 < 4",
    "<pre>  kept\n    as is</pre>": "  kept\n    as is",
    "a<br>b<img alt='a picture'>": "a\nba picture",
    "plain text": "plain text",
    "": "",
}


@pytest.mark.parametrize("page", PAGES)
def test_layout(page):
    assert render(page) == PAGES[page]


def test_deep_and_broken_pages_keep_their_text():
    assert render("<div>" * 5000 + "inside" + "</div>" * 5000) == "inside"
    assert render("<table>" * 2000 + "inside").strip() == "inside"
    assert render("text <a href='never closed") .startswith("text")


def test_every_row_gets_its_text(spark):
    rows = [(1, "<p>a", "old"), (1, "<p>a", "old"), (None, None, "old"), (2, "", "old"), (3, "<b>x</b> " * 100_000, "old")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert found.columns == ["page_id", "text"]
    assert sorted((r.page_id or 0, r.text) for r in found.collect()) == [(0, ""), (1, "a"), (1, "a"), (2, ""), (3, " ".join("x" * 100_000))]
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


@pytest.mark.parametrize(("page", "text"), [
    ("a<textarea></textarea><p>&#1;</p>b", "a\n\nb"),
    ("<p title=it's>Hello world</p><p>It's fine</p><p>end</p>", "Hello world\n\nIt's fine\n\nend"),
    ("<!-->Hello<!---> you<!-- x --!>!", "Hello you!"),
    ("<p title='a > b' class=\"c>d\">in</p>", "in"),
    ("1 < 2 </3 <p>x <a href='never ends", "1 < 2 </3\n\nx"),
    ("<div>" * 300 + "<div style='display:none'><div>no</div>no</div>yes" + "</div>" * 300 + "end", "yes\nend"),
    ("<div hidden>" + "<div>" * 300 + "</div>" * 300 + "no</div>yes", "yes"),
])
def test_pages_with_mistakes(page, text):
    assert render(page) == text


@pytest.mark.parametrize("part", ["<a ", "<a b='", '<a b=">" ', "</title ", "<title></title ", "<p", "<!", "<div>", "<li>", "</b>"])
def test_long_broken_pages_take_seconds(part):
    start = time.monotonic()
    render("<p>text</p>" + part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 20
