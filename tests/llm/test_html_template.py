"""Article text of pages, with and without a shared template.  All pages are made up for the tests."""

import pytest

from fitloom.llm import html_template


def _page(i, body):
    return (f'<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style><script>var x="</p>{i}";</script></head><body>'
            f'<header>Site</header><nav><ul><li><a href="/">Home {i}</a></li></ul></nav><div class="ad">Buy {i}</div>{body}'
            f'<section id="comments"><p>reader {i}</p></section><footer>&copy; {i}</footer></body></html>')


@pytest.mark.parametrize(("html", "want"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>a<p>b <i>c</i>d", "a\nb cd"),
    ("<article><h1>A&nbsp;&eacute;</h1><p>x<br>y\n  z</p><form>f</form><aside>g</aside></article><p>out</p>", "A é\nx y z"),
    ("<article><header><h1>Head</h1></header><p><b>open<p>next</article>", "Head\nopen\nnext"),
    ("<p>cut <scr", "cut"), ("<div class='sidebar'><p>s</p></div><p>t</p></div></div>", "t"),
    ("<div class='shadow adapt'>kept</div><!-- <p>no</p> -->", "kept"), ("<p>" + "long " * 50_000 + "</p>", ("long " * 50_000).strip()),
])
def test_single_pages(html, want):
    assert html_template.main_text(html, set()) == want


def test_shared_text_is_template_and_the_rest_fills_slots(spark):
    rows = [(i, f"https://Example.org/{i}", _page(i, f"<div><p>Welcome to our town paper</p><p>Story {i}</p><p>Twice {i % 2}</p></div>"), "c")
            for i in range(12)]
    rows += [(100 + i, f"http://small.example.net/{i}?x", _page(i, "<div><p>Same words</p></div>"), "c") for i in range(3)]
    rows += [(200, None, "<p>alone</p>", "c"), (201, "odd", None, "c"), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    out = html_template.extract_text(pages)
    got = {r.page_id: r.text for r in out.collect()}
    assert out.columns == ["page_id", "url", "text"] and out.count() == len(rows)
    assert all(got[i] == f"Story {i}\nTwice {i % 2}" for i in range(12))
    assert all(got[100 + i] == "Same words" for i in range(3)) and got[200] == "alone" and got[201] == ""
    assert html_template.extract_text(pages.limit(0)).count() == 0


def test_copies_do_not_turn_an_article_into_template(spark):
    body = "<article><p>Our town has a new bridge</p><p>It opens in May</p></article>"
    rows = [(i, f"https://example.org/{i}", _page(i, body)) for i in range(40)]
    rows += [(100 + i, f"https://example.org/b{i}", _page(i, f"<article><p>Read on</p><p>Story {i}</p></article>")) for i in range(2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_template.extract_text(pages).collect()}
    assert all(got[i] == "Our town has a new bridge\nIt opens in May" for i in range(40))
    assert got[100] == "Read on\nStory 0"


@pytest.mark.parametrize(("html", "want"), [
    ('<div class="site no-sidebar"><p>Long story</p></div>', "Long story"),
    ('<div class="has-comments"><p>Story</p><div class="comments-area">c</div><div id="site-footer">f</div></div>', "Story"),
    ('<div id="content"><h1>Bridge</h1><p>The town opens its new bridge in May</p></div><article><p>Read more</p></article>',
     "Bridge\nThe town opens its new bridge in May"),
    ("<main><p>The story of the day</p><article>Next</article></main><p>out</p>", "The story of the day"),
])
def test_article_is_found_by_its_text(html, want):
    assert html_template.main_text(html, set()) == want


def _two_layouts():
    """Made-up pages of one host: 18 of a news layout, 12 of a shop layout, one of them cut off."""
    news = [_page(i, f'<div class="news"><h2>Town news</h2><div><p>Story number {i} of the year</p></div>'
                     f"<div><p>Written by our own staff</p></div></div>") for i in range(18)]
    shop = [_page(i, f'<div class="shop"><div><p>Thing number {i} is for sale</p></div><div><p>Prices include tax</p></div></div>')
            for i in range(100, 112)]
    return [*news, shop[0][:shop[0].index("Prices")], *shop[1:]]


@pytest.mark.parametrize("sent", [0, 1_000_000])
def test_each_layout_of_a_host_has_its_own_template(spark, monkeypatch, sent):
    monkeypatch.setattr(html_template, "SENT", sent)
    html = _two_layouts()
    pages = spark.createDataFrame([(i, f"https://example.org/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_template.extract_text(pages).collect()}
    assert all(got[i] == f"Story number {i} of the year" for i in range(18))
    assert all(got[i] == f"Thing number {i + 82} is for sale" for i in range(18, 30))


def test_template_equals_classes_of_whole_vectors(spark):
    """Classes found from complete vectors of counts, one column per page."""
    html = _two_layouts()
    parsed = [html_template.parse(h) for h in html]
    texts = [[(p, t) for p, beside, t in page.blocks if not beside] for page in parsed]
    vector = {p: tuple(page.paths[p] for page in parsed) for page in parsed for p in page.paths}
    worded = {t: tuple(page.count(t) for page in texts) for page in texts for t in page}
    pages = lambda v: sum(n > 0 for n in v)
    want = {html_template._hash("\n".join(t)) for t, v in worded.items()
            if pages(v) >= 10 and (v in vector.values() or pages(v) >= 0.9 * pages(vector[t[0]]))}
    frame = spark.createDataFrame([("h", str(i), h) for i, h in enumerate(html)], "host string, url string, html string")
    (row,) = html_template.templates(frame).collect()
    assert set(row.template) == want and len(want) == 3


def test_near_copies_keep_their_article(spark):
    body = "<p>Our town has a new bridge, and it opens in May</p><p>It took nine years to build</p>"
    rows = [(i, f"https://example.org/{i}", _page(i, f"<article>{body}<p>No {i}</p></article>")) for i in range(20)]
    got = html_template.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text == f"Our town has a new bridge, and it opens in May\nIt took nine years to build\nNo {r.page_id}" for r in got)
