"""Rules, odd addresses, and decisions that travel along redirects and canonical links."""

from listingflow.llm import url_filter


def test_rules_and_aliases(spark):
    link = '<LINK href="%s" rel="canonical">'
    rows = [  # url, html, host, path, rule, verdict
        (None, None, "", "", None, "allow"),
        ("no address", "x", "", "", None, "allow"),
        ("HTTP://A.Example.NET/en/1?x#y", "", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://a.example.net/EN/1", "", "a.example.net", "/EN/1", "net/", "block"),
        ("http://planet/x://b.org/fr/", "", "planet", "/x://b.org/fr/", None, "allow"),
        ("http://example.net", "", "example.net", "", None, "allow"),
        ("http://one.com/a", link % "http://two.com/b", "one.com", "/a", None, "block"),
        ("http://two.com/b#top", '<meta http-equiv="refresh" content="0; url=http://bad.net/c">', "two.com", "/b", None, "block"),
        ("https://three.com/", link % "http://x.org/fr/1" + link % "http://bad.net/d", "three.com", "/", None, "allow"),
        ("https://three.com", "", "three.com", "", None, "allow"),
        ("http://four.com/a", link % "/b", "four.com", "/a", None, "allow"),
        ("http://four.com/a", link % "/b", "four.com", "/a", None, "allow"),
        ("http://five.com/a", link % "//bad.net/x", "five.com", "/a", None, "block"),
        ("http://six.com/d/a", link % "../c.html", "six.com", "/d/a", None, "block"),
        ("http://six.com/c.html", link % "//bad.net/y", "six.com", "/c.html", None, "block"),
    ]
    pages = spark.createDataFrame([(i, r[0], r[1], "kept") for i, r in enumerate(rows)], "page_id int, url string, html string, host string")
    links = url_filter.declared_links(pages)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, links, url_filter.RULES).collect()}
    assert got == {i: r[2:] for i, r in enumerate(rows)}
    assert url_filter.judge(pages.where("false"), links.where("false"), []).count() == 0


def test_link_targets(spark):
    cases = [("http://a.com/x/y?q", "c.html", "a.com/x/c.html"), ("http://a.com/x/y", "./c/../d/?z#k", "a.com/x/d/"), ("http://a.com", "c", "a.com/c"),
             ("http://a.com/x/y", "../../../c", "a.com/c"), ("http://a.com/x/y", "/c/./d", "a.com/c/d"), ("http://a.com/x", "//B.com", "b.com/"),
             ("http://a.com/x/y/", "..", "a.com/x/"), ("http://a.com/x", "https://b.com/c?d", "b.com/c"), ("http://a.com/x", "mailto:me@b.com", None),
             ("http://a.com/x", "#top", None), ("http://a.com/x", "?page=2", None), (None, "c", None)]
    rows = spark.createDataFrame(cases, "url string, link string, expected string")
    found = rows.withColumn("target", url_filter.link_target("url", rows.link)).collect()
    assert [(r.url, r.link, r.target) for r in found] == [(r.url, r.link, r.expected) for r in found]
