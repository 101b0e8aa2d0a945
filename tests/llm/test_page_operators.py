"""Page operators and fingerprints on small made-up rows."""

from __future__ import annotations

import numpy as np

from tidemark.llm import html_extraction as html
from tidemark.llm.url_reputation import judge_urls
from tidemark.llm.winnowing import fingerprinter, likeness, winnow

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]


def test_rules_and_reputation(spark):
    urls = ["http://WWW.Example.com/en/1?x", "http://a.example.com/en/2", "http://b.com", "ftp://bad.org/x#y", "http://good.org", None, "no host", "http://new.org/"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id bigint, url string")
    outcomes = spark.createDataFrame([("bad.org", True)] * 40 + [("good.org", False)] * 60 + [("new.org", None)], "host string, bad boolean")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, outcomes, RULES).collect()}
    assert found == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        1: ("a.example.com", "/en/2", "example.com/en/", "block"),
        2: ("b.com", "", None, "allow"),
        3: ("bad.org", "/x", None, "block"),
        4: ("good.org", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("new.org", "/", None, "allow"),
    }
    assert judge_urls(pages.where("false"), outcomes.where("false"), RULES).count() == 0


def test_winnowing_keeps_the_rightmost_minimum_of_every_window():
    text = "abracadabra, abracadabra! " * 5 + "é🙂z"
    hashes, places = winnow(text, gram=4, window=6)
    every = [winnow(text[k : k + 4], gram=4, window=1)[0][0] for k in range(len(text) - 3)]
    want = sorted({max(k for k in range(s, s + 6) if every[k] == min(every[s : s + 6])) for s in range(len(every) - 5)})
    assert places.tolist() == want and hashes.tolist() == [every[k] for k in want]
    assert len(winnow("")[0]) == 0 and len(winnow("a")[0]) == 1


def test_likeness_of_fingerprints(spark):
    text = "".join(chr(97 + k * k % 23) + str(k) for k in range(400))
    mark = fingerprinter()
    rows = spark.createDataFrame([(text, text), (text, text[:800] + "!" * 300), (text, "other " * 90), (None, "")], "a string, b string")
    same, near, far, none = (r[0] for r in rows.select(likeness(mark("a").hash, mark("b").hash)).collect())
    assert same == 1 and none == 1 and 0.3 < near < 1 and far == 0


def test_main_text(spark):
    """Trees trained on made-up paragraphs keep the article of an unseen layout and nothing around it."""
    rng = np.random.default_rng(4)
    words = "".join(chr(97 + k) for k in rng.integers(0, 26, 4000))
    line = lambda: " ".join(words[k : k + 5] for k in rng.integers(0, 3900, rng.integers(3, 40))) + "."
    docs = spark.createDataFrame([("\n".join(line() for _ in range(rng.integers(1, 9))),) for _ in range(200)], "text string")
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><div class='cookie-notice'><p>We use cookies, as others do.</p></div>"
        "<nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>A &amp; B</h1><p>First  text,<br>more.<script>var x='</p>';</script>"
        "<p>Second &lt;one&gt;.</p></article><div id='comments'><p>Nice text, thanks.</p></div><footer>End</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in html.extract_text(pages, html.fit(docs, pages=300)).collect()}
    assert found == {1: "A & B\nFirst text, more.\nSecond <one>.", 2: "", 3: ""}


def test_a_head_may_lack_its_end_tag():
    head = "<html><head><meta charset='utf-8'><title>T</title><style>p{}</style><script>var x='<p>no</p>';</script>"
    for start in (head + "<body>", head, head + "</head><body>"):
        page = html.Page(start + "<h1>Title</h1><p>First text.</p>")
        assert [text for _, text in page.blocks] == ["Title", "First text."]


def test_form_controls_are_no_text():
    html_text = "<article><p>First.<button class='x'>Share <b>this</b></button></p><button>Like</button><p>Second.</p><button>Open<p>Third.</p></article>"
    assert [text for _, text in html.Page(html_text).blocks][:2] == ["First.", "Second."]
    assert "Third." in html.Page(html_text).blocks[-1][1]
