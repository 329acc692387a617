from strata.llm.url_filter import judge_urls, redirect_links


def test_rules_win_over_aliases(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow"), ("bad.org", "/", "block"), ("good.org", "/", "allow")],
        "host string, path string, verdict string",
    )
    urls = [
        "http://A.Example.NET/en/1?x#y", "http://a.example.net/de/1", "https://notnet/", "http://x.net", None, "no scheme",
        "http://alias.com/1", "http://alias.com/2", "http://both.com/", "http://free.com/?q=://z", "http://bad.org/x",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame(
        [(urls[6], "http://hop.com/"), ("http://hop.com/", "http://www.bad.org/a"), (urls[8], "http://bad.org/b"), (urls[8], "http://good.org/"), (urls[0], "http://www.bad.org/a")],
        "source string, target string",
    )
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, links).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("a.example.net", "/de/1", "net/", "block"),
        2: ("notnet", "/", None, "allow"),
        3: ("x.net", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("alias.com", "/1", None, "allow"),
        7: ("alias.com", "/2", None, "allow"),
        8: ("both.com", "/", None, "allow"),
        9: ("free.com", "/", None, "allow"),
        10: ("bad.org", "/x", "bad.org/", "block"),
    }
    # Without the page that a rule allows, the same chain is blocked.
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules, links.limit(2)).collect()}
    assert got[6] == "block" and got[7] == "allow"
    assert judge_urls(pages.limit(0), rules, links.limit(0)).count() == 0


def test_links_from_pages(spark):
    html = '<head><LINK href="https://main.com/a" rel="canonical"></head>'
    pages = spark.createDataFrame([("http://www.x.com/a/?utm_source=q&b=1#top", html), ("https://y.com/b", None), (None, html)], "url string, html string")
    got = sorted(map(tuple, redirect_links(pages).collect()))
    assert got == [(pages.first().url, "https://main.com/a"), (pages.first().url, "https://x.com/a/?b=1")]


def test_relative_canonical_links(spark):
    page = "http://example.com/a/b/p?q=1"
    links = {
        "/de/p": "http://example.com/de/p", "//other.org/x?y": "http://other.org/x?y", "c": "http://example.com/a/b/c", "../c/./d?e=/../f": "http://example.com/a/c/d?e=/../f",
        "../../../..": "http://example.com/", "?z=2": "http://example.com/a/b/p?z=2", "https://full.org/../k": "https://full.org/../k",
    }
    html = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([(page, html.format(link)) for link in links] + [("no scheme", html.format("/de/p"))], "url string, html string")
    assert {r.target for r in redirect_links(pages).collect()} == {*links.values(), "https://example.com/a/b/p?q=1"}
    bare = spark.createDataFrame([("http://example.com", html.format("de/p"))], "url string, html string")
    rules = spark.createDataFrame([("example.com", "/de/", "block")], "host string, path string, verdict string")
    assert "http://example.com/de/p" in {r.target for r in redirect_links(bare).collect()}
    assert {r.verdict for r in judge_urls(pages.limit(1), rules, redirect_links(pages.limit(1))).collect()} == {"block"}


def test_clashing_columns_and_rules_of_one_length(spark):
    rules = spark.createDataFrame([("a.org", "/", "block"), ("a.org", "/", "allow"), ("b.org", "/x", "allow")], "host string, path string, verdict string")
    names = ("ruled", "alias_verdict", "__node", "node", "page", "host", "component", "fit")
    pages = spark.createDataFrame([(1, "http://a.org/", *"12345678"), (2, "http://b.org/xy", *"12345678"), (3, "http://c.org/" + "long/" * 100_000, *"12345678")], "page_id long, url string, " + ", ".join(f"{n} string" for n in names))
    got = {r.page_id: r for r in judge_urls(pages, rules, redirect_links(pages, html="page")).collect()}
    assert {i: (r.host, r.verdict, r.ruled, r.page, r.node) for i, r in got.items()} == {
        1: ("a.org", "block", "1", "5", "4"), 2: ("b.org", "allow", "1", "5", "4"), 3: ("c.org", "allow", "1", "5", "4")}
