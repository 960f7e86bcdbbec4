"""Main text of pages that the test makes up, and of the pages table with its article tags hidden."""

import re

import pytest
from pyspark.sql import functions as F

from paysplit.llm.main_text import PLAIN_WEIGHTS, extract, learn_weights, main_text

ARTICLE = ["A title &amp; more", "The first paragraph tells in <b>quite</b> a few words what this page is about.", "Short.",
           "The second one\n goes on for\tsome time, with <a href='x'>a link</a> in the middle of the text.", "End."]
TEXT = "\n".join(["A title & more", "The first paragraph tells in quite a few words what this page is about.", "Short.",
                  "The second one goes on for some time, with a link in the middle of the text.", "End."])
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{p}</p>" for p in ARTICLE[1:])
MENU = "<ul>" + "<li><a href='/a'>Menu entry</a></li>" * 6 + "</ul>"
COMMENT = "<div class='comment'><p>I liked this page very much and would read another one like it any day.</p></div>"

LAYOUTS = {
    "article": f"<nav>{MENU}</nav><article>{BODY}</article><footer>About this site and the people who made it</footer>",
    "unknown names": f"<div class='x1'>{MENU}</div><div class='x2'>{BODY}</div><div class='x3'>{MENU}</div>",
    "in the body": f"<div>{MENU}</div>{BODY}<div>{MENU}</div>",
    "form around the page": f"<form id='f'><div id='top-menu'>{MENU}</div><div id='post'>{BODY}</div></form>",
    "reader comments": f"<article>{BODY}<section id='comments'>{COMMENT * 20}</section></article>",
    "comments as articles": f"<article>{BODY}</article><ol class='comment-list'><li><article class='comment-body'>{COMMENT * 20}</article></ol>",
    "notices and adverts inside": "<main class='with-sidebar'>" + BODY.replace("<p>Short.", "<div class='ad-slot'><p>Buy this now, it is cheap</p></div>"
                                  "<aside>By the way</aside><div class='cookieNotice'>We use cookies</div><p>Short.") + "</main>",
    "own header": f"<header><h1>Site name</h1></header><article><header><h1>{ARTICLE[0]}</h1><span>By someone</span></header>"
                  + BODY.split("</h1>")[1] + "<footer>Filed under things</footer></article>",
    "unclosed": f"<nav>{MENU}</nav><article><h1>{ARTICLE[0]}</h1><p>" + "<p>".join(ARTICLE[1:]),
    "scripts": f"<script>if (a < b) document.write('<p>no</p>')</script><style>p > b {{}}</style><div><!-- <p>no</p> -->{BODY}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    page = f"<!DOCTYPE html><html><head><title>Some title</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract(page, PLAIN_WEIGHTS) == TEXT


def test_odd_sources():
    assert [extract(s, PLAIN_WEIGHTS) for s in ("", "<", "<p", "<p>", "</p></p>", "<a 'b>c")] == ["", "<", "<p", "", "", ""]
    assert extract("no tags, a < b &c; &#x41;", PLAIN_WEIGHTS) == "no tags, a < b &c; A"
    assert extract("<b>deep " * 50_000, PLAIN_WEIGHTS) == ("deep " * 50_000).strip()
    assert extract("<b>" * 50_000 + "deep", PLAIN_WEIGHTS) == "deep"
    assert extract("<p>" + "long text " * 300_000, PLAIN_WEIGHTS) == ("long text " * 300_000).strip()


def test_held_out_pages(spark, data_root):
    """Weights learned on one set of pages find the articles of others, whose article tags are made plain."""
    weights = learn_weights(spark.read.parquet(f"{data_root}/sf0.001/pages.parquet"))
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").where("page_id >= 50")
    hidden = pages.withColumn("html", F.regexp_replace("html", "(</?)article", "$1div")).withColumn("text", F.lit("clash"))
    marked = {r.page_id: re.sub("<[^>]*>", " ", r.html.split("<article>")[1].split("</article>")[0]) for r in pages.collect()}
    found = main_text(hidden, weights).collect()
    assert len(found) == len(marked)
    for row in found:
        assert row.n_chars == len(row.text)
        assert re.findall(r"\w+", row.text) == re.findall(r"\w+", re.sub("&(amp|quot);", " ", marked[row.page_id])), row.page_id


def test_null_and_repeated_rows(spark):
    rows = [(None, None, None), (1, "u", f"<article>{BODY}</article>"), (1, "u", f"<article>{BODY}</article>"), (2, None, "")]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, None, "", 0), (1, "u", TEXT, len(TEXT)), (1, "u", TEXT, len(TEXT)), (2, None, "", 0)], key=str)
    assert not main_text(spark.createDataFrame([], "page_id long, url string, html string")).count()
