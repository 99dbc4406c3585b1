"""Main text of pages, top-k search and connected components."""

import random

import numpy as np
from pyspark.sql import functions as F

from dayforge.llm.components import connected_components
from dayforge.llm.topk import threshold_top, top_inner_products
from dayforge.llm.webpages import main_text, page_blocks
from tests.llm import plain


def test_marked_article():
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
    <nav><ul><li>Home</ul></nav><div class="cookie-notice">We use cookies</div><aside>More</aside>
    <article><h1>On  tea &amp; cake</h1><p>First <b>bo</b>ld<br>line.<p>Second&nbsp;one &lt;x&gt;<script>var a = "</p>";</script>
    <div class="ad">Buy</div><form><input><label>Mail</label></form><ul><li>a<li>b</ul><!-- <p>no</p> -->
    <section id="comments"><article><p>Nice!</p></article></section></article><footer>&copy; Site</footer></body></html>"""
    assert page_blocks(page)[0] == "On tea & cake First bold line. Second one <x> a b"
    assert page_blocks(None) == page_blocks("") == ("", [], False)
    assert page_blocks("<article>cut off <b>her")[0] == "cut off her"


def test_an_article_keeps_all_its_parts():
    text = lambda body: page_blocks(f"<article>{body}</article>")[0]
    assert text('<h2 id="related-work">Related work</h2><h2 id="navigation">At sea</h2><p class="social-history">Old ports</p>') == "Related work At sea Old ports"
    assert text('<p class="ad">Buy now<h2>Title</h2><div>Text</div>') == "Title Text"
    assert text("<p title=it's>He said don't go</p><p title='a > b' data-x=\"1 > 0\">on</p><a href=/x/?a=b&c='>here</a>") == "He said don't go on here"
    assert text('<p>One <b>two<ul><li>three</ul><div class="cookie-notice">no</div><div class="ad-slot-1">no</div><div class="comments-list">no</div>') == "One two three"


def test_article_inside_a_form_or_layout_element():
    story = "<article><h1>Tea</h1><p>All about tea.</p><form>Mail</form></article>"
    teaser = '<div class="sidebar"><article>Cake, soon</article></div>'
    text = lambda body: page_blocks(f"<body>{body}</body>")[0]
    assert text(f"<form id='page'><div>Home</div>{story}</form>") == "Tea All about tea."
    assert text(f'<div>Home</div><div class="content-sidebar-wrap">{story}{teaser}</div>') == "Tea All about tea."
    assert text(f'<div class="content-sidebar-wrap"><main>{story}</main></div>{teaser}') == "Tea All about tea."
    assert text(f'<main><h1>News</h1><div class="content-sidebar-wrap">{story}</div></main>') == "News Tea All about tea."
    assert text(f"<main>A longer text of the page itself.{teaser}</main>") == "A longer text of the page itself."
    assert text(f'<section class="comments">{story}</section><div class="related-items">{story}</div>') == ""
    assert page_blocks(f"<p>A longer text that is not marked.</p>{teaser}") == ("", ["A longer text that is not marked.", "Cake, soon"], True)
    assert page_blocks("<form><p>A whole page in a form.</p></form>") == ("", ["A whole page in a form."], True)


def test_self_closed_drawings_hide_no_text():
    assert page_blocks("<article>One <svg/>two <math />three <svg><text>no</text></svg>four</article>")[0] == "One two three four"


def test_unmarked_pages_lose_what_the_host_repeats(spark):
    """Boilerplate without any mark goes, text that only copies of one page share stays."""
    words = "ship sea wind rope sail fish gull sand wave rock".split()
    own = [" ".join(random.Random(i).choices(words, k=40)) for i in range(6)]
    legal = "all rights reserved by the owners of this site since the year it began"
    page = lambda text: f"<body><div>Home</div><div>{text}</div><div>{legal}</div></body>"
    rows = [(i, f"http://a.example/{i}", page(t)) for i, t in enumerate(own)]
    rows += [(10, "http://a.example/copy", page(own[0])), (11, "http://a.example/copy2", page(own[0])), (12, "http://b.example/", page(own[1]))]
    rows += [(13, None, None), (14, "http://a.example/x", "<nav>only</nav>"), (15, "http://a.example/y", f"<article>{legal}</article>")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()}
    assert [found[i] for i in range(6)] == own and found[10] == found[11] == own[0]
    assert found[12] == f"Home {own[1]} {legal}"
    assert found[13] == found[14] == "" and found[15] == legal


def test_a_notice_longer_than_the_articles_is_removed(spark):
    """Pages are told apart by all their text, those with a marked article too."""
    notice = " ".join(f"clause{i}" for i in range(60))
    page = lambda text: f"<body><div>{notice}</div>{text}</body>"
    rows = [(i, f"http://a.example/{i}", page(f"<div>short story number {i}</div>")) for i in range(3)]
    rows += [(10 + i, f"http://b.example/{i}", page(f"<article>marked story {i}</article>")) for i in range(3)]
    rows += [(20, "http://b.example/open", page("<div>an open story</div>"))]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(3)] == [f"short story number {i}" for i in range(3)]
    assert found[10] == "marked story 0" and found[20] == "an open story"


def test_top_inner_products(spark):
    draw = random.Random(4)
    vectors = {i: [draw.randint(-9, 9) / 8 for _ in range(6)] for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 460)}
    odd = [(900, None), (920, [0.5, None, 0.0, 0.0, 0.0, 0.0]), (940, [float("nan")] * 6), (960, [float("inf")] * 6), (980, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    found = top_inner_products(table, F.col("vec_id") % 20 == 0, k=7, vector_block=100, query_block=9)
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in vectors.items()}
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()} == plain.top_products(whole, lambda i: i % 20 == 0, 7)
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_repeated_vectors_count_once(spark):
    draw = random.Random(5)
    vectors = {i: [draw.randint(-9, 9) / 8 for _ in range(6)] for i in range(100)}
    once = spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<float>")
    search = lambda table: sorted(map(tuple, top_inner_products(table, F.col("vec_id") % 20 == 0, k=7, vector_block=30).collect()))
    assert search(once.union(once)) == search(once)
    other = spark.createDataFrame([(3, [9.0] * 6), (20, [-9.0] * 6)], once.schema)
    found = search(once.union(other))
    assert len(found) == 35 == len({(q, v) for q, _, v, _ in found})


def test_threshold_stops_before_reading_everything():
    """One far larger vector settles the best match at the first depth."""
    vectors = np.ones((5000, 3), int)
    vectors[77] = 1000
    found = threshold_top(np.arange(5000), vectors, np.array([-1]), np.array([[1, 1, 1]]), 1)
    assert found.to_numpy().tolist() == [[-1, 77, 3000]]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5000, 5001), (5001, 5000), (7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(found) == 201 + 300 + 2
    assert [len({found[n] for n in group}) for group in (range(201), range(1000, 1300), (5000, 5001))] == [1, 1, 1]
    assert len(set(found.values())) == 3
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
