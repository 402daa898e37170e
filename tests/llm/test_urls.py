"""Rules against a plain loop, PageRank against plain iteration, and hosts judged by links."""

import re

import pytest

from gridcast.llm.urls import RULES, judge_urls, page_verdicts, spread


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


URLS = [None, "", "no scheme.com/", "http://a.com", "http://A.Com/x?y", "https://www.Example.com/en/1#t", "https://example.com/en/", "http://b.example.com/en/2",
        "http://www.example.com/de", "ftp://x.net/es/1", "http://x.net/es", "http://net/fr/a", "http://x.org/a://b.com/", "http://telecom/1", "x://y://z.com/", "http:///p", "http://É.net/fr/"]


def test_query_equals_plain_rules(spark, tmp_path):
    rows = [(k, u, "<a href='/x'>", 1) for k, u in enumerate(URLS * 3)]
    spark.createDataFrame(rows, "page_id long, url string, html string, rule int").write.parquet(f"{tmp_path}/pages.parquet")
    got = page_verdicts(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule, verdict = plain(URLS[r.page_id % len(URLS)])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")


def test_hosts_that_point_to_blocked_ones_are_blocked(spark):
    link = lambda *hosts: "".join(f'<a HREF = "https://{h}/p">' for h in hosts)
    pages = [("http://bad.org/", ""), ("http://farm.org/1", link("BAD.org")), ("http://good.org/", link("fine.org")), ("http://fine.org/", link("bad.org", "good.org", "good.org", "good.org")),
             ("http://alone.org/", None), (None, None)] + [(f"http://{h}.org/{k}", "") for k in range(5) for h in ("bad", "good", "good")]
    rules = spark.createDataFrame([("block", "bad.org", ""), ("allow", "good.org", ""), ("allow", "good.org", "")], "verdict string, host string, path string")
    out = judge_urls(spark.createDataFrame(pages, "url string, html string"), rules)
    verdicts = {r.host: r.verdict for r in out.collect()}
    assert verdicts == {"bad.org": "block", "farm.org": "block", "good.org": "allow", "fine.org": "allow", "alone.org": "allow", "": "allow"}
    assert judge_urls(spark.createDataFrame([], "url string, html string"), rules).count() == 0


def test_spread_equals_plain_iteration(spark):
    edges = [("allow", "a", "b", 1), ("allow", "a", "c", 3), ("allow", "b", "a", 1), ("allow", "c", "a", 2), ("block", "b", "a", 1)]
    score = start = {"a": 0.3, "b": 0.0, "c": 0.0}
    for _ in range(300):
        score = {"a": start["a"] + 0.85 * (score["b"] + score["c"]), "b": 0.85 * score["a"] / 4, "c": 0.85 * score["a"] * 3 / 4}
    out = spread(spark.createDataFrame(edges, "kind string, src string, dst string, weight int"), spark.createDataFrame([("allow", "a", 2)], "kind string, host string, mass int"), 1e-9)
    assert {r.host: r.score for r in out.collect()} == pytest.approx(score, rel=1e-6)


def test_spread_reaches_the_end_of_a_long_chain(spark):
    edges = spark.range(30).selectExpr("'block' as kind", "string(id) as src", "string(id + 1) as dst", "1 as weight")
    out = spread(edges, spark.createDataFrame([("block", "0", 10_000)], "kind string, host string, mass int"))
    assert {r.host: r.score for r in out.collect()} == pytest.approx({str(k): 1500 * 0.85**k for k in range(31)})
