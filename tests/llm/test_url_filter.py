"""Address rules and aliases against plain Python on made-up addresses."""

from __future__ import annotations

import random

from hirelake.llm import url_filter

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def plain_parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    return host, rest[end:].split("?")[0].split("#")[0]


def plain_rule(url, rules=RULES):
    host, path = plain_parts(url)
    fits = [(len(h + p), v == "allow", h + p, v) for h, p, v in rules
            if ("." + host).endswith("." + h) and host and path.startswith(p)]
    return max(fits)[2:] if fits else (None, None)


def judged(spark, urls, links, rules=RULES):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    got = url_filter.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string"),
                           spark.createDataFrame(links, "url string, target string"))
    return {r.page_id: r for r in got.collect()}


def test_rules_fit_hosts_and_paths(spark):
    urls = ["http://a.NET/x", "https://b.example.net/en/1?q#f", "http://example.net/de/", "http://notexample.com/de/1",
            "http://x.y.example.com/de/", "http://a.org/fr/1", "http://a.org/en/1", "http://net", "http://net?/en/", "mailto:a",
            None, "", "://", "http://example.com#/de/", "http://é.example.net:80/en/", "x://a.net/b://c.org/fr/",
            "http://" + "a." * 20000 + "net/", "http://a.net/" + "b" * 100000]
    got = judged(spark, urls + urls[:2], [])
    assert len(got) == len(urls) + 2
    for i, url in enumerate(urls + urls[:2]):
        rule, verdict = plain_rule(url)
        assert (got[i].host, got[i].path) == plain_parts(url)
        assert (got[i].rule, got[i].verdict) == (rule, verdict or "allow"), url


def test_longest_rule_wins_and_of_equal_ones_the_allowing(spark):
    rules = [("b.com", "/xy", "block"), ("a.b.com", "/", "allow"), ("com", "/", "block")]
    got = judged(spark, ["http://a.b.com/xy", "http://c.com/"], [], rules)
    assert (got[0].rule, got[0].verdict, got[1].verdict) == ("a.b.com/", "allow", "block")


def test_blocks_spread_over_links_like_plain_search(spark):
    rng = random.Random(2)
    urls = [f"http://{rng.choice('abc')}.example.{rng.choice(['com', 'net', 'org'])}/{rng.choice(['en', 'de', 'fr'])}/{i}"
            for i in range(150)]
    order = rng.sample(range(100), 40)  # a long chain, a hub and random links, some over addresses that are no pages
    links = [(urls[a], urls[b]) for a, b in zip(order, order[1:])] + [(urls[i], "http://hub.example.com/en/") for i in range(100, 125)]
    links += [(rng.choice(urls), rng.choice(urls) + "#top") for _ in range(15)] + [(urls[0], None), (None, urls[1]), (urls[2], urls[2])]
    links += links[:5]
    group = {}
    for u in urls:
        group.setdefault(u, {u})
    for a, b in links:
        if a and b:
            b = b.split("#")[0]
            joined = group.setdefault(a, {a}) | group.setdefault(b, {b})
            for u in joined:
                group[u] = joined
    got = judged(spark, urls, links)
    for i, u in enumerate(urls):
        rule, verdict = plain_rule(u)
        blocked = sorted(x for x in group[u] if plain_rule(x)[1] == "block" and len(group[u]) > 1)
        assert got[i].verdict == (verdict or ("block" if blocked else "allow")), u
        assert got[i].blocked_alias == (blocked[0] if blocked and not rule else None)


def test_links_are_read_from_pages(spark):
    html = {
        '<html><LINK href="/en/1?a=1&amp;b=2" REL=canonical><link rel="stylesheet" href="s.css">': "http://A.com/en/1?a=1&b=2",
        "<meta http-equiv='refresh' content='0; URL=http://b.org/x'>": "http://b.org/x",
        '<link rel="canonical" href="//c.net/">': "http://c.net/",
        '<link rel="canonical" href="other">': "http://A.com/d/other",
        "<p>canonical</p>": None,
    }
    pages = spark.createDataFrame([("http://A.com/d/e?f/g", h) for h in html] + [(None, next(iter(html))), ("http://a.com", None)],
                                  "url string, html string")
    got = sorted(r.target.lower() for r in url_filter.page_links(pages).collect())
    assert got == sorted(t.lower() for t in html.values() if t)


def test_empty_tables(spark):
    assert judged(spark, [], []) == {}
    assert judged(spark, ["http://a.net/"], [], [])[0].verdict == "allow"
