"""Main text of made-up pages, line alignment, and URL verdicts."""

import random
from functools import cache

import numpy as np
import pytest

from riverbed.llm import pages, queries, urls

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">A</a></li></ul></nav><!-- <p>no</p> --><div class="cookie-banner">Cookies?</div>
<article class="has-sidebar"><h1>Title  &amp;
 more</h1><p><b>One &lt;b&gt;<br>two<p>Three<p class="notice">Beware<p>Four 2 < 3</p><aside>Side</aside><form>Name <input></form>
<div class="user comments"><p>First!</p></div></article><footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_marked_article():
    assert pages.own_text(pages.page_lines(PAGE)) == "Title & more\nOne <b> two\nThree\nFour 2 < 3"


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(9))] for _ in "ab")

        @cache
        def longest(i, j):
            if i == len(a) or j == len(b):
                return 0
            return longest(i + 1, j + 1) + 1 if a[i] == b[j] else max(longest(i + 1, j), longest(i, j + 1))

        mask = pages.shared_lines(np.array(a, int), np.array(b, int))
        rest = iter(b)
        assert mask.sum() == longest(0, 0) and all(x in rest for x, m in zip(a, mask) if m)


def test_unmarked_pages_lose_what_neighbours_share(spark):
    page = "<div>Our site</div><div>{}</div><div>Call us</div>"
    rows = [(i, f"http://h.example/a/{i}", page.format(f"Long text number {i} about something of its own")) for i in range(5)]
    rows += [(10, "http://other.example/", "<p>alone</p>"), (11, None, None), (12, "http://h.example/b", ""), (12, "no address", "<p>x<p>y")]
    frame = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, html string, text string").coalesce(1)
    got = sorted((r["page_id"], r["text"]) for r in pages.extract_pages(frame).collect())
    assert got == [(i, f"Long text number {i} about something of its own") for i in range(5)] + [(10, "alone"), (11, ""), (12, ""), (12, "x\ny")]
    assert pages.extract_pages(frame.limit(0)).count() == 0


def texts(spark, sources):
    rows = [(i, f"http://h.example/{i:03}", "".join(f"<div>{x}</div>" for x in lines)) for i, lines in enumerate(sources)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    return [r["text"].split("\n") for r in pages.extract_pages(frame).orderBy("page_id").collect()]


def test_marked_articles_are_compared_with_their_neighbours_too(spark):
    page = ("<nav>News</nav><h1>Our site</h1><h1>Title {0}</h1><article><h2>News</h2><p>Terms of use<p>Text {1}</article>"
            "<div>Call us</div><div class=ad>Buy {0}</div>")
    rows = [(i, f"http://h.example/{i}", page.format(i // 2, i // 2)) for i in range(6)] + [(9, "http://alone.example/", page.format(9, 9))]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in pages.extract_pages(frame).collect()}
    assert got == {i: f"Title {i // 2}\nNews\nTerms of use\nText {i // 2}" for i in range(6)} | {9: "News\nTerms of use\nText 9"}


@pytest.mark.parametrize("notices", [3, 40])
def test_long_notices_around_a_short_text_go(spark, notices):
    site = [f"Notice {k} that every page of this site repeats at some length" for k in range(notices)]
    assert texts(spark, [[*site, f"Short {i // 2}"] for i in range(8)]) == [[f"Short {i // 2}"] for i in range(8)]


def test_copies_are_compared_with_the_next_differing_page(spark):
    site = ["Our site", "Call us"]
    copied = [f"Line {k} of a copied text" for k in range(30)]
    other = ["Another text", "with two lines"]
    sources = [[*copied, f"Seen {i} times"] for i in range(4)] + [other] + [copied] * 3
    assert texts(spark, [site + x for x in sources]) == sources


def test_partitions_and_blocks_change_no_text(spark):
    site = "<div>Our site</div><div>Notice of the day</div>{}<div>Call us</div>"
    rows = [(i, f"http://{'ab'[i % 2]}.example/{i // 6}/{i:03}",
             site.format(f"<article><p>Marked {i}</article>" if i % 7 == 0 else f"<div>Text {i // 4} of its own</div>" * (1 + i % 3)))
            for i in range(120)]
    frame = spark.createDataFrame(rows * 2, "page_id long, url string, html string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    found = []
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for partitions, block in ((1, 1000), (8, 1000), (50, 1000), (8, 7), (3, 40)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            got = pages.extract_pages(frame.repartition(partitions), block_pages=block, edge_pages=20).collect()
            found.append(sorted(map(tuple, got)))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found[0]) == 240 and all(x == found[0] for x in found)
    assert not any("site" in text or "Notice" in text or "Call" in text for _, _, text in found[0])


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    ("https://WWW.Example.com/en/1?x=/fr/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://m.example.com/en/1#top", "m.example.com", "/en/1", "example.com/en/", "block"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("x://a.net/fr/://b/", "a.net", "/fr/://b/", "net/fr/", "block"),
    ("http://planet/es/", "planet", "/es/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_given_rules(spark, url, host, path, rule, verdict):
    frame = spark.createDataFrame([(1, url, None, "old")], "page_id long, url string, good int, host string")
    r = urls.judge_urls(frame, queries.URL_RULES).first()
    assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict)


def test_bad_branches_are_rejected(spark):
    rows = [(i, f"http://h.example/{'spam' if i % 4 == 0 else ('news', 'blog', 'shop')[i % 3]}/{i}.html",
             None if i % 5 == 0 else int(i % 4 != 0)) for i in range(1200)]
    frame = spark.createDataFrame(rows, "page_id long, url string, good int")
    got = {r["page_id"]: (r["verdict"], r["template"]) for r in urls.judge_urls(frame, []).collect()}
    assert got == {i: ("block", "/spam/*") if i % 4 == 0 else ("allow", "/*/*") for i in range(1200)}
    assert urls.judge_urls(frame.limit(0), []).count() == 0


def test_a_small_bad_branch_is_rejected(spark):
    rows = [(i, f"http://h.example/{'casino' if i < 20 else ('blog', 'news')[i % 2]}/{i}", int(i >= 20)) for i in range(220)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, good int"), []).collect()
    assert {(r["template"], r["verdict"], r["page_id"] < 20) for r in got} == {("/casino/*", "block", True), ("/*/*", "allow", False)}


def test_branches_that_part_deep_in_the_path(spark):
    rows = [(i, f"http://h.example/2024/05/12/news/world/{'casino' if i < 40 else ('city', 'sport')[i % 2]}/{i}/a", int(i >= 40))
            for i in range(200)]
    rows.append((200, "http://h.example/2024", 1))
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, good int"), []).collect()
    assert {r["page_id"]: (r["template"], r["verdict"]) for r in got} == {200: ("/*", "allow")} | {
        i: ("/*/*/*/*/*/casino/*/*", "block") if i < 40 else ("/*/*/*/*/*/*/*/*", "allow") for i in range(200)}
