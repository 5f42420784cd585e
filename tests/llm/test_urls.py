import random

from skylane.llm.urls import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("a.example.net", "/en/x", "block"), ("example.net", "/", "allow"), ("b-c.net", "", "allow"), ("com", "/d", "allow")]


def expected(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([len(rest), *(rest.index(c) for c in "/?#" if c in rest)])
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_same_as_brute_force(spark):
    pick = random.Random(8)
    hosts = ["net", "example.net", "a.example.net", "z.a.example.net", "xexample.net", "EXAMPLE.com", "example.com:80", "b-c.net", "q.b-c.net", "b.net", "example.org", "org", "", "é.net", ".net", "net.", "a..net"]
    paths = ["", "/", "/en", "/en/", "/en/x/1", "/de/1?x=/en/", "/fr/#top", "?q=://a.net/", "#", "/d\ne/"]
    urls = [None, "", "no url", "://", "http://net/", "http://net/"] + ["http" + "://" + pick.choice(hosts) + pick.choice(paths) for _ in range(600)]
    pages = spark.createDataFrame([(k // 2, u, "x", 1) for k, u in enumerate(urls)], "page_id long, url string, key string, stack int")
    for rules in (RULES, RULES[:4]):
        got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
        want = [(k // 2, *expected(u, rules)) for k, u in enumerate(urls)]
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, rules).collect()] == [(1, "a.net", "/", None, "allow")]
    assert judge_urls(pages.limit(0), rules).collect() == []
