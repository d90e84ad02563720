"""Tests for HTML-to-text rendering on hand-written pages, many deliberately malformed."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from squadledger.llm.html_text import extract_text, render_page
from tests.helpers import row_multiset, get_physical_plan
from tests.llm.corpora import documents

LAYOUTS = {
    "inline": ("<p> one\n <b>tw</b>o <i> three </i>", "one two three"),
    "blocks": (
        "a<div>b<div>c</div></div><h1>d</h1><p>e<p>f</p>g",
        "a\nb\nc\n\nd\n\ne\n\nf\n\ng",
    ),
    "breaks": ("<br>a<br>b<br/><br>c</br>d<br><p>e", "a\nb\n\nc\nd\n\ne"),
    "references": (
        "&lt;&amp;&copy &#x41;&#00000000066;&nbsp;&nope;",
        "<&© AB\u00a0&nope;",
    ),
    "preformatted": (
        "a<pre>\n if x:\n\n   <b>y</b>\n</pre>b",
        "a\n\n if x:\n\n   y\n\nb",
    ),
    "quotes": ("<blockquote><p>a<p>b</blockquote>c", "    a\n\n    b\n\nc"),
    "definitions": ("<dl><dt>a<dd>b<dt>c", "a\n    b\nc"),
    "lists": (
        "<ol start=9><li>a<ul><li>b<br>c<li>d</ul><li>e<li value=3>f</ol>",
        "9. a\n   - b\n     c\n   - d\n10. e\n3. f",
    ),
    "table": (
        "<table><caption>Scores<tr><th>Club<th>Goals<tbody><tr><td>東京<td>1<tr><td>Rovers<td>12",
        "Scores\nClub    Goals\n東京    1\nRovers  12",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>long cell<td>z<tr><td>b<br>c<td>d<td>y</table>",
        "a  long cell  z\n   b  d       y\n   c",
    ),
    "inner table": (
        "<table>x<tr><td>a<td><table><td>b<tr><td>c</table><td>d",
        "x\na  b  d\n   c",
    ),
    "layout table": (f"<table><td>{'a' * 300}<td>b", f"{'a' * 300}\nb"),
    "unrendered": (
        "<head><style>p{}</style><script>if (a<b) '</p>'</script>a<!-- <p>x -->"
        "<template><p>x</template><noscript><p>x</noscript><![if x]>b",
        "ab",
    ),
    "hidden": (
        "<p hidden>x<p>a<span style='color:red; DISPLAY : none'>x</span>"
        "<i style='visibility:hidden'>x<b style='visibility:visible'>b</b></i><dialog>x</dialog>",
        "ab",
    ),
    "folded": (
        "<details><summary>a</summary>x</details><details open>b</details>",
        "a\nb",
    ),
    "display": (
        "<div style='display:inline'>a</div>b<i style='display:block'>c</i>",
        "ab\nc",
    ),
    "misnested": ("<b>a<p>b</b>c</p></div></span>d</p>e</body>f", "a\n\nbc\n\nd\n\nef"),
    "cut off": ("1 < 2<a href='x", "1 < 2"),
}

TAGS = "p div ul ol li table tr td th tbody caption b a pre h1 dl dd br blockquote button".split()


@pytest.mark.parametrize("name", LAYOUTS)
def test_renders_expected_layout(name):
    html, expected_text = LAYOUTS[name]
    assert render_page(html) == (None, expected_text)


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b><div></b>"]
)
def test_deeply_nested_html_renders_only_visible_text(opening):
    _, text = render_page(f"{opening * 1_000}deep<script>x</script><p hidden>x")
    assert text.strip("- ") == "deep"


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS)), max_size=30)
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    _, text = render_page(
        "".join(f"<{slash}{tag}> w{i} " for i, (slash, tag) in enumerate(tags))
    )
    word_counts = Counter(word for word in text.split() if word.startswith("w"))
    assert word_counts == Counter(f"w{i}" for i in range(len(tags)))


def test_extracts_title_and_text_without_shuffle(spark):
    page = "<title> A &amp;\n<b> </title><p>text"
    long_page = "<p>word" * 30_000
    rows = [
        (1, page),
        (1, page),
        (None, None),
        (2, ""),
        (3, long_page),
        (4, f"&#{'9' * 5_000};"),
    ]
    pages_df = documents(spark, rows, "page_id bigint, html string").withColumn(
        "text", F.lit(0)
    )
    rendered_df = extract_text(pages_df)
    assert "Exchange" not in get_physical_plan(rendered_df)
    assert row_multiset(rendered_df, "page_id", "title", "text") == Counter(
        [
            *[(1, "A & <b>", "text")] * 2,
            (None, None, ""),
            (2, None, ""),
            (3, None, "\n\n".join(["word"] * 30_000)),
            (4, None, "\ufffd"),
        ]
    )
    assert extract_text(pages_df.limit(0)).count() == 0
