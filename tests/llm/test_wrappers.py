from __future__ import annotations

import html
import random
import re

from marquee.llm.wrappers import align, extract_text, fold, infer_wrappers, main_text, page_text_job, page_wrapper
from tests.conftest import data_dir

KINDS = "page_id long, url string, html string, host string, wrapper int"


def test_stored_pages_give_their_articles(spark):
    folder = data_dir("sf0.01")
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(folder + "/pages.parquet").collect()}
    rows = page_text_job(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*)</article>", pages[r["page_id"]], re.DOTALL)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<br>", " ", re.sub(r"</?b>", "", b))).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r["text"] == "\n".join(b for b in blocks if b)
        assert r["n_chars"] == len(r["text"])


def test_repeats_and_mismatches_become_groups():
    assert fold("a b b b c".split()) == ["a", "b", "b", "b", "c"] or fold("a b b b c".split()) == ["a", "(b)+", "c"]
    assert fold("u l t x l t x l t x v".split()) == ["u", "(l t x)+", "v"]
    assert align(["a", "b", "d"], ["a", "c", "d"]) == ["a", "(b)?", "(c)?", "d"]
    assert align(["a", "(b)?", "d"], ["a", "b", "d"]) == ["a", "(b)?", "d"]
    few, many = (page_wrapper("<ul>" + "<li><i>x</i></li>" * n + "</ul>") for n in (2, 9))
    assert few == many == ["<ul>", "(<li> #text </li>)+", "</ul>"]


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="header-fixed">
<header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div><nav><a href="/">Home</a></nav>
<div id="content"><h2>A &amp; B</h2><p>One <b>bold</b>
 word<p>caf&eacute;&nbsp;x<br>y<form><input name=q>Search</form><table><tr><td>1<td>2</table>
<script>if (a < b) "</div>"</script><!-- <p>no</p> --></div>
<div class="reader comments"><p>First!</div><aside>More</aside><footer>End</footer></body></html>"""


def test_pages_without_an_article_element(spark):
    want = "A & B\nOne bold word\ncafé x y\n1\n2"
    rows = [(1, "http://A.example/x", PAGE, "", 0), (2, "http://a.example/y", PAGE.replace("One", "Two"), "", 0)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, KINDS)).collect()}
    assert got == {1: want, 2: want.replace("One", "Two")}
    assert main_text("<p>a < b</p>plain", set()) == "a < b\nplain"


def test_layout_names_around_an_article_keep_it(spark):
    side = '<div class="sidebar"><p>Side</p></div><div class="comments-area"><article><p>First!</p></article></div>'
    pages = [
        f'<div class="content-sidebar-wrap"><main><h1>A</h1><p>b</p></main>{side}</div>',
        f'<div class="layout has-sidebar"><article><header class="entry-header"><h1>A</h1></header><p>b</p></article>{side}</div>',
        f'<div class="layout has-sidebar"><div class="post"><div class="post-header"><h1>A</h1></div><p>b</p></div>{side}</div>',
        '<div class="layout has-sidebar"><h1>A</h1><p>b</p><nav>Home</nav></div>',
    ]
    rows = [(i, f"http://h{i}.example/", page, "", 0) for i, page in enumerate(pages)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, KINDS)).collect()}
    assert got == dict.fromkeys(range(4), "A\nb")


#: Templates without telling names, around an article of a headline and paragraphs.
TEMPLATES = [
    '<div class="top"><a>Home</a> <a>About</a></div><div class="a1">{article}</div><div class="thread"><p>{comment}</p></div><div class="bottom">Copyright Example</div>',
    "<table><tr><td>Home<td>{article}</table><p>All rights reserved</p>",
    '<div class="w"><div class="x1"><ul><li>Home<li>News</ul></div><div class="x2">{article}</div></div><div class="x3"><b>{comment}</b></div>',
    '<section><div>Call us</div>{article}<div>Tell your friends</div></section><div class="q"><p>{comment}</p><p>Answer</p></div>',
    '<div>Tell your friends</div><article>{article}</article><div class="y">{comment}</div>',
    '<p>You are here</p><main>{article}</main><div>{comment}</div>',
]


def test_templates_without_telling_names_give_the_article_alone(spark):
    rng, rows, want = random.Random(1), [], {}
    for host, template in enumerate(TEMPLATES):
        for page in range(5):
            blocks = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in (4, 40, 30)]
            # Inside an article such names are about its subject.
            names = ("form-factor", "share") if "<article>" in template or "<main>" in template else ("", "")
            article = f"<h1>{blocks[0]}</h1>" + "".join(f'<p class="{c}">{b}</p>' for c, b in zip(names, blocks[1:]))
            number = 10 * host + page
            rows.append((number, f"http://h{host}.example/{page}", template.format(article=article, comment=f"Nice page {rng.random()}"), "", 0))
            want[number] = "\n".join(blocks)
    assert {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, KINDS)).collect()} == want


def test_repeated_pages_keep_their_text(spark):
    rows = [(i, "http://h.example/", "<body><p>One text</p></body>", "", 0) for i in range(9)]
    assert {r["text"] for r in extract_text(spark.createDataFrame(rows, KINDS)).collect()} == {"One text"}


def test_odd_rows(spark):
    rows = [(1, None, None, "", 0), (2, "", "", "", 0), (None, "x", "just text", "", 0), (4, "http://h", "<p>" * 3000 + "x", "", 0), (4, "http://h", "</p><", "", 0)]
    df = spark.createDataFrame(rows, KINDS)
    got = [(r["page_id"], r["text"]) for r in extract_text(df).collect()]
    assert sorted(got, key=str) == sorted([(1, ""), (2, ""), (None, "just text"), (4, "x"), (4, "<")], key=str)
    assert extract_text(df.limit(0)).collect() == []
    assert infer_wrappers(df).count() == 2
