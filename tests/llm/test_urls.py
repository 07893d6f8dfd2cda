"""URL verdicts: rules by a plain version, the rest by what the trees learn from them."""

from __future__ import annotations

import random

from rollcall.llm.urls import Rule, judge

SCHEMA = "page_id long, url string, host string, score int"
RULES = [Rule("org", "/", blocks=False), Rule("a.org", "/x/", blocks=True), Rule("a.org", "/x/y", blocks=False), Rule("b.com", "/", blocks=True)]


def rows_of(spark, urls):
    return spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(urls)], SCHEMA)


def test_rules_fit_hosts_and_paths(spark):
    urls = ["http://A.Org/x/1?q=/x/y", "https://www.a.org/x/yy#z", "http://aa.org/x/", "http://org", "http://org/", "x://b.com?/a", "x://c.b.com/", "x://B.COM/é://a.org/x/",
            "no scheme org/", "", None, "://", "http://a.org/X/", "http://a.org:80/x/", "http://a.org/x/1"]
    found = {r.id: (r.host, r.path, r.rule) for r in judge(rows_of(spark, urls), "page_id", "url", RULES).collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("a.org", "/x/1", "a.org/x/"), ("www.a.org", "/x/yy", "a.org/x/y"), ("aa.org", "/x/", "org/"), ("org", "", None), ("org", "/", "org/"),
        ("b.com", "", None), ("c.b.com", "/", "b.com/"), ("b.com", "/é://a.org/x/", "b.com/"), ("", "", None), ("", "", None), ("", "", None), ("", "", None),
        ("a.org", "/X/", "org/"), ("a.org:80", "/x/", None), ("a.org", "/x/1", "a.org/x/")]


def test_trees_carry_the_verdict_to_other_hosts(spark):
    rnd = random.Random(5)

    def url(site, bad):  # made-up spam addresses have many digits and parameters
        if bad:
            return f"http://{rnd.randrange(10**6)}.{site}/{rnd.randrange(10**9)}?a={rnd.randrange(99)}&b={rnd.randrange(99)}&c=1"
        return f"http://www.{site}/news/{rnd.choice(['world', 'sport', 'culture'])}/{''.join(rnd.choice('abcdefgh') for _ in range(12))}"

    rows = [(site, bad) for site in ("good.net", "bad.net", "other.net", "third.net") for bad in (site == "bad.net", site in ("bad.net", "other.net")) for _ in range(150)]
    urls = [url(site, bad) for site, bad in rows]
    rules = [Rule("good.net", "/", blocks=False), Rule("bad.net", "/", blocks=True)]
    found = {r.id: (r.rule, r.verdict) for r in judge(rows_of(spark, urls), "page_id", "url", rules).collect()}
    right = [found[i][1] == ("block" if bad else "allow") for i, (_, bad) in enumerate(rows)]
    assert sum(right) / len(right) >= 0.95
    assert {found[i][0] for i, (site, _) in enumerate(rows) if site in ("other.net", "third.net")} == {None}


def test_no_labels_one_label_and_no_rows(spark):
    urls = ["http://x.y/", "http://x.y/", None]
    assert {r.verdict for r in judge(rows_of(spark, urls), "page_id", "url", []).collect()} == {"allow"}
    assert [r.verdict for r in judge(rows_of(spark, urls), "page_id", "url", [Rule("y", "/", blocks=True)]).collect()] == ["block"] * 3
    assert judge(rows_of(spark, urls).limit(0), "page_id", "url", RULES).count() == 0
