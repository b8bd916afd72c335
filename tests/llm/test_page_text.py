"""Page text: markup rules, neighbour differencing and odd pages."""

import random

import numpy as np
import pytest

from docketflow.llm import page_text
from docketflow.llm.page_text import common_lines, extract_text, main_lines


def test_article_without_its_surroundings():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>x="</p><p>no";</script></head>
    <body class="menu-open"><nav><ul><li>Menu</ul></nav><div class="cookie-notice"><p>We use cookies</div>
    <article class="post share"><h1>A &amp; B</h1><p><b>One\n  two&nbsp;three.<br>four<p>Five &lt;p&gt; 1 < 2
    <form><p>Sign up</form><aside>See also</aside><!-- <p>hidden --><div>Six<em>teen</em></div>
    <section id="comments"><p>First!</p></section></article><footer>&copy; us</footer></body></html>"""
    assert main_lines(html) == (["A & B", "One two three. four", "Five <p> 1 < 2", "Sixteen"], True)


def test_cut_off_and_odd_pages():
    assert main_lines("<body><article><p>Text &am")[0] == ["Text &am"]
    assert main_lines('<p>Text <a href="x')[0] == ["Text"]
    assert main_lines("plain text")[0] == ["plain text"]
    assert main_lines(None) == main_lines("") == main_lines("<p> </p>") == ([], False)
    assert main_lines('<p title="a>b">x</p></div><p>y')[0] == ["x", "y"]


def test_wrappers_named_like_boilerplate_keep_the_content():
    text = "<p>A long enough story about a town.<p>It has a second part."
    want = ["A long enough story about a town.", "It has a second part."]
    menu = '<div id="menu"><a href="/">Home page of the town</a> <a href="/all">All the stories there are</a></div>'
    for wrapper in ('<form id="aspnetForm">{}</form>', '<div class="has-sidebar">{}</div>',
                    '<form><div class="no-ads"><div class="comments-open"><h1></h1>{}</div></div></form>'):
        for inner in ("<div>{}</div>", "<article>{}</article>", "<main>{}</main>"):
            page = menu + wrapper.format(inner.format(text) + '<div class="sidebar"><p>Short note</div>')
            assert main_lines(page)[0] == want, page
            assert main_lines(f"<main>{wrapper.format(inner.format(text))}</main>")[0] == want
    talk = '<div id="comments"><article><p>{}</article></div>'.format("So much to say. " * 50)
    teaser = '<div class="widget"><article>Read this</article></div>'
    assert main_lines(f"<article>{text}</article>{talk}{teaser}") == (want, True)
    assert main_lines(f"<article>{text}{talk}</article>") == (want, True)
    assert main_lines(f"<div>{text}</div>{talk}") == (want, False)
    assert main_lines(f"<div>{text}</div>{teaser}")[0][:2] == want


@pytest.mark.parametrize("cells", [1 << 22, 6])
def test_common_lines_is_a_longest_common_subsequence(monkeypatch, cells):
    monkeypatch.setattr(page_text, "MAX_CELLS", cells)
    rng = random.Random(4)

    def length(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0] + [0] * len(b) if not b else _next(row, x, b)
        return row[-1]

    def _next(row, x, b):
        new = [0]
        for k, y in enumerate(b):
            new.append(row[k] + 1 if x == y else max(row[k + 1], new[-1]))
        return new

    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in range(2))
        mine, theirs = common_lines(np.array(a, np.int64), np.array(b, np.int64))
        assert [a[k] for k in mine] == [b[k] for k in theirs]
        assert mine == sorted(set(mine)) and theirs == sorted(set(theirs))
        assert len(mine) == length(a, b)


def test_lines_of_the_template_go_and_articles_stay(spark):
    def page(k, own):
        return f"<div>Site name</div><div>Log in here</div>{own}<div>All rights reserved</div>"

    rows = [(k, f"http://a.net/x/{k:02d}", page(k, f"<p>Story {k}<p>More on {k}<p>End {k}")) for k in range(12)]
    rows += [(20, "http://b.net/1", page(20, "<p>Alone")), (21, None, None), (22, None, ""), (23, "", "<p>x")]
    copy = "<p>Copied</p><p>everywhere</p>"
    rows += [(30, "http://c.net/1", copy), (31, "http://c.net/2", copy), (32, "http://c.net/2", copy)]
    marked = "<article><p>Quoted</p><p>Own {}</p></article><p>Same</p>"
    rows += [(k, f"http://d.net/{k}", marked.format(k)) for k in (40, 41)]
    pages = spark.createDataFrame([(*r, 5) for r in rows + rows[:1]], "page_id long, url string, html string, text int")
    got = extract_text(pages).collect()
    assert len(got) == len(rows) + 1
    text = {r.page_id: r.text for r in got}
    for k in range(12):
        assert text[k] == f"Story {k}\nMore on {k}\nEnd {k}"
    assert text[20] == "Site name\nLog in here\nAlone\nAll rights reserved"
    assert text[21] == text[22] == "" and text[23] == "x"
    assert text[30] == text[31] == text[32] == "Copied\neverywhere"
    assert text[40] == "Quoted\nOwn 40"
    assert extract_text(pages.limit(0)).count() == 0


def test_short_articles_in_a_long_template_and_copies_of_articles(spark):
    menu = "".join(f"<div>Entry {k}</div>" for k in range(10))
    rows = [(k, f"http://a.net/{k:02d}", f"{menu}<p>Story {k}<p>More on {k}") for k in range(6)]
    long = "<p>" + "The same story stands on several pages of this host. " * 4
    rows += [(k, f"http://b.net/{k}", f"{menu}{long}<p>Read {k} times") for k in (10, 11, 12)]
    rows += [(13, "http://b.net/13", f"{menu}<p>Another story")]
    text = {r.page_id: r.text for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(6):
        assert text[k] == f"Story {k}\nMore on {k}"
    for k in (10, 11, 12):
        assert text[k] == f"{long[3:].strip()}\nRead {k} times"
    assert text[13] == "Another story"


def test_a_notice_in_every_article_goes(spark):
    long = "A story that stands on this page and on its copy, word for word and from the start to the end. " * 2
    own = ["First", "Second", long, long, "Fifth", "Sixth"]
    rows = [(k, f"http://a.net/{k}", f"<article><p>{text}<p>Page {k}<p>Support us today</article>") for k, text in enumerate(own)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {
        k: f"{text.strip()}\nPage {k}" for k, text in enumerate(own)}


def test_standing_headings_inside_articles_stay(spark):
    rows = [(k, f"http://a.net/{k}", f"<article><p>Dish {k}<h2>Ingredients</h2><p>Take {k} eggs<h2>Method</h2>"
                                     f"<p>Boil them {k} times<p>Support us today</article>", 1, 2) for k in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, shared int, row int")
    got = extract_text(pages).collect()
    assert {r.page_id: r.text for r in got} == {
        k: f"Dish {k}\nIngredients\nTake {k} eggs\nMethod\nBoil them {k} times" for k in range(6)}
    assert {(r.shared, r.row) for r in got} == {(1, 2)}
