"""URL rules against a plain Python version, and reputations of made-up hosts."""

import math

import numpy as np
import pytest

from blotter.llm.hosts import SITE_RULES, judge_pages

URLS = [
    None, "", "no scheme", "http://", "HTTP://A.NET/x", "http://a.net", "http://a.net/en/", "http://m.Example.NET/en/1?u=http://b.org/fr/",
    "x://example.com/de", "x://example.com/de/#a", "x://notexample.com/de/1", "x://org/fr/1", "x://fr.org?/fr/", "x://a.b.org/fr/y?z",
    "a\nb://É.org/fr/\nq", "http://user@a.net:80/p", "x://net/", "http:///path/only",
]


def judged(url):
    """Host, path and rule as plain string steps."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", "", None
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end], rest[end:]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [r for r in SITE_RULES
            if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_rules_equal_plain_python(spark):
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(URLS)], "page_id bigint, url string, html string, host string")
    for r in judge_pages(pages).collect():
        assert (r.host, r.path, r.rule) == judged(URLS[r.page_id]), URLS[r.page_id]
        assert r.verdict == (SITE_RULES[r.rule] if r.rule else "allow")
    assert judge_pages(pages.where("false")).count() == 0


def test_hosts_lean_on_their_domain(spark):
    noise, prose = "<p>#### $$$$ %%%% ab</p>", "<p>plain words</p><script>%%%%%%%%</script>"
    rows = [(f"http://h{i}.bad.test/{j}", noise) for i in range(6) for j in range(20)]
    rows += [(f"http://h{i}.good.test/{j}", prose) for i in range(6) for j in range(20)]
    rows += [("http://new.bad.test/", prose), ("http://new.good.test/", noise)] * 2
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id bigint, url string, html string")
    out = {r.host: r for r in judge_pages(pages, {}).collect()}
    assert {h: r.verdict for h, r in out.items() if h.startswith("h")} == {
        f"h{i}.{d}.test": v for i in range(6) for d, v in (("bad", "block"), ("good", "allow"))}
    # Two pages against the habit of the domain leave a host between its own share and the domain's.
    assert 0 < out["new.bad.test"].bad_share < out["h1.bad.test"].bad_share
    assert out["new.good.test"].verdict == "allow"
    assert out["h1.good.test"].bad_share == pytest.approx(0, abs=0.1)


def test_sites_under_a_suffix_of_two_labels_are_apart(spark):
    from blotter.llm.hosts import host_reputation

    rows = [(f"h{i}.{site}.co.uk", 50, bad) for i in range(6) for site, bad in (("good", 0), ("bad", 50))]
    rows += [("new.good.co.uk", 1, 0), ("new.bad.co.uk", 1, 0)]
    found = {r.host: r.bad_share for r in host_reputation(spark.createDataFrame(rows, "host string, n long, bad long")).collect()}
    # Hosts with the same pages differ only by the site they belong to.
    assert len(found) == len(rows) and found["new.bad.co.uk"] > found["new.good.co.uk"]


def test_posterior_equals_integration(spark):
    from pyspark.sql import functions as F

    from blotter.llm.hosts import beta_above

    cases = [(1.0, 1.0), (0.5, 0.5), (3.2, 1.7), (40.0, 25.0), (25.0, 40.0), (900.0, 1000.0), (50_200.0, 50_000.0), (2_000_500.0, 2_000_000.0), (300.0, 2.0)]
    found = spark.createDataFrame(cases, "a double, b double").select("a", "b", beta_above(F.col("a"), F.col("b"), 0.5).alias("p")).collect()
    for r in found:
        # The density over the log odds is smooth, and negligible beyond these ends.
        middle, width = math.log(r.a / r.b), math.sqrt(1 / r.a + 1 / r.b)
        grid = np.linspace(middle - 40 * width, middle + 40 * width, 2_000_001)
        log = r.a * grid - (r.a + r.b) * np.logaddexp(0, grid)
        weight = np.exp(log - log.max())
        assert r.p == pytest.approx(weight[grid > 0].sum() / weight.sum(), abs=2e-4), (r.a, r.b)


def test_labelled_outcomes_decide(spark):
    rows = [(i, f"http://{'10.0.0.1' if i % 2 else '10.0.9.1'}/{i}", "<p>same words</p>") for i in range(80)] + [(99, "http://unknown.test/", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    outcomes = spark.createDataFrame([(i, bool(i % 2)) for i in range(80)] + [(500, True)], "page_id bigint, bad boolean")
    verdicts = {(r.host, r.verdict) for r in judge_pages(pages, {}, outcomes=outcomes).collect()}
    assert verdicts == {("10.0.0.1", "block"), ("10.0.9.1", "allow"), ("unknown.test", "allow")}
    assert {r.verdict for r in judge_pages(pages, {}).collect()} == {"allow"}
