"""The HTML helper and the native whitespace normalization on hand-written pages."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sitefit.functions.html import parse_page
from sitefit.functions.parsing import stretches
from sitefit.functions.text import normalize_whitespace
from sitefit.operators.crawl import with_page_parts

# A made-up page mixing removed elements, comments, entities and nested links.
PAGE = """<!DOCTYPE html><html><head><title>T&amp;itle</title>
<script>var s = '<p>x</p>'; document.write('<a href="/research">Research</a>');</script>
<style>p { margin: 0 }</style></head><body>
<nav><nav><a href="/inner">Inner</a></nav><a href="/outer">Outer</a></nav>
<!-- <a href="/old">Old research</a> -->
<p>Fun&ccedil;&atilde;o  dupla<br>linha</p>
<p><a href="a.html?x=1&amp;y=2">  Our <b>Research</b> Group </a></p>
<p><a href="/img"><img src="i.png"></a><a name="no-href">named</a><a href>empty</a></p>
<iframe><a href="/framed">framed</a></iframe>
<footer><a href="/privacy">Privacy</a></footer>
</body></html>"""


def test_removed_elements_and_comments_contribute_nothing():
    parts = parse_page(PAGE)
    hrefs = [link["href"] for link in parts["links"]]
    assert hrefs == ["a.html?x=1&y=2", "/img", ""]
    text = parts["raw_text"]
    for hidden in ("Inner", "Outer", "Old research", "framed", "Privacy", "<p>x</p>", "margin"):
        assert hidden not in text
    assert "T&itle" in text and "Função  dupla" in text


def test_anchor_text_concatenates_nested_nodes():
    links = parse_page(PAGE)["links"]
    assert links[0]["anchor"] == "  Our Research Group "
    assert links[1]["anchor"] == ""
    assert links[2]["anchor"] == "empty"


def test_unclosed_and_stray_end_tags():
    parts = parse_page("<div>a</span>b<nav>c<p>d</nav>e")
    assert parts["raw_text"] == "a b e"


@pytest.mark.parametrize("raw,want", [
    ("a  b\n\n c d", "a\nb\nc d"),
    ("  x\t y   z  ", "x\t y\nz"),
    ("a\x85b c\x1dd", "a\nb\nc\nd"),
    ("", ""),
])
def test_normalize_whitespace_matches_python(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "s string").select(
        normalize_whitespace("s").alias("t")).collect()[0]["t"]
    assert got == want


def test_clean_text_through_spark(spark):
    df = spark.createDataFrame([("https://a.example/", PAGE), ("https://b.example/", None)],
                               "url string, html string")
    rows = with_page_parts(df).select("text", F.size("links").alias("n")).collect()
    assert rows[0]["text"].splitlines()[0] == "T&itle"
    assert rows[0]["n"] == 3
    assert rows[1]["text"] is None


def test_many_pages_are_handed_over_in_stretches():
    # Made-up texts: up to 2 MB are parsed together, and a longer one alone.
    texts = pa.array(["x" * 400_000] * 11 + [None, "", "y" * 5_000_000, "z"])
    found = list(stretches(texts))
    assert found == [(0, 5), (5, 10), (10, 13), (13, 14), (14, 15)]
    assert list(stretches(pa.array([], pa.string()))) == []
