"""Rules decide like a plain comparison of every rule with every url."""

import itertools

from motorlens.llm.url_filter import judge_urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
         ("block", "a.com/fr/x/"), ("allow", "b.a.com/"), ("block", "a.com/fr/x/")]


def expected(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:cut].lower(), rest[cut:]
    path = rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [(len(t), v == "block", t, v) for v, t in RULES
            if f".{host}".endswith("." + t.split("/")[0]) and path.startswith(t[t.index("/"):])]
    return host, path, max(fits)[2] if fits else None, max(fits)[3] if fits else "allow"


def test_longest_rule_decides(spark):
    hosts = ["org", "example.org", "www.Example.ORG", "badexample.org", "a.com", "b.a.com", "com", "x.net", "", "org.x"]
    paths = ["", "/", "/es", "/es/", "/es/1", "/en/1", "/en/123", "/en/21", "/fr/x", "/fr/x/y", "/de/?q=/fr/", "?a=://org/", "#/de/", "//es/"]
    urls = [f"{s}{h}{p}" for s, h, p in itertools.product(["http://", "HTTPS://"], hosts, paths)]
    urls += [None, "", "no scheme", "org/", "a\nb://org/x\ny", urls[5]]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert got == {i: expected(u) for i, u in enumerate(urls)}


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
