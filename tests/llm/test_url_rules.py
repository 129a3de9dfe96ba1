"""Url rules against trying every rule on every url."""

from __future__ import annotations

import itertools

from pitchlink.llm.url_rules import UNWANTED, UrlRule, host_rule, match_urls

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def brute(url):
    """Host, path and the longest fitting rule."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
    path = rest[: min((rest.index(c) for c in "?#" if c in rest), default=len(rest))]
    fits = [
        rule
        for rule, _ in RULES
        if (host == (h := rule.split("/", 1)[0]) or host.endswith("." + h)) and path.startswith(rule[len(h) :])
    ]
    return host, path, max(fits, key=len, default=None)


def test_site_rules_equal_brute_force(spark):
    hosts = ["net", "a.net", "anet", "Example.NET", "x.example.net", "notexample.net", "example.com", "m.example.com", "a.org", "org", "é.org", ""]
    paths = ["", "/", "/en", "/en/", "/en/x?y=/de/", "/EN/a", "/de/1#fr", "?a=/en/", "#/", "/fr/\nnew", "/x/en/"]
    urls = [f"{s}{h}{p}" for s, h, p in itertools.product(["http://", "https://", "//"], hosts, paths)] + [None, "", "a://b://c.net/"]
    table = spark.createDataFrame([(u, "m") for u in urls], "url string, match string")
    found = match_urls(table, "url", [[host_rule(*rule) for rule in RULES]]).select("url", "match.*").collect()
    for row in found:
        host, path, rule = brute(row["url"])
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule), row["url"]
        assert row["verdict"] == dict(RULES).get(rule, "allow")


def test_patterns_and_tiers(spark):
    urls = spark.createDataFrame([("http://casino-win.example.com/a",), ("http://mycasino.example.com/",), ("http://x.net/casino",), ("http://y.com/ads/1.gif",)], "url string")
    tiers = [[host_rule("net/", "allow")], [*UNWANTED, UrlRule("/ads/*.gif", "block")]]
    assert [r[0] for r in match_urls(urls, "url", tiers).select("match.verdict").collect()] == ["block", "allow", "allow", "block"]
    assert [r[0] for r in match_urls(urls, "url", []).select("match.verdict").collect()] == ["allow"] * 4
    assert match_urls(urls.limit(0), "url", tiers).count() == 0


def test_rules_run_only_where_their_rarest_token_stands(spark):
    plan = match_urls(spark.range(1).selectExpr("'http://a.net/' url"), "url", [[host_rule("net/", "block")]])
    assert "Python" not in plan._jdf.queryExecution().toString() and "Exchange" not in plan._jdf.queryExecution().toString()


def test_long_rule_lists_are_joined(spark):
    """Twenty thousand made-up sites, with a few rules on top that also fit some of them."""
    sites = [UrlRule(f"||site{i}.com/", "block") for i in range(20_000)]
    few = [host_rule("site7.com/en/", "allow"), host_rule("net/", "block"), UrlRule("*shop*", "block")]
    urls = ["http://site7.com/en/a", "http://site7.com/de", "http://www.site19999.com/", "http://a.net/", "http://asite5.com/",
            "http://b.org/myshops", "http://b.org/", None, "http://b.org/"]
    table = spark.createDataFrame([(u, "p") for u in urls], "url string, place string")
    found = match_urls(table, "url", [few, sites])
    assert "Python" not in found._jdf.queryExecution().toString()
    kept = [(r["url"], r["place"], *r["match"]) for r in found.collect()]
    shorter = match_urls(table, "url", [few, [sites[i] for i in (5, 7, 19_999)]])
    expected = [(r["url"], r["place"], *r["match"]) for r in shorter.collect()]
    assert sorted(kept, key=str) == sorted(expected, key=str)
    assert sorted(r[-1] for r in kept) == ["allow"] * 5 + ["block"] * 4
