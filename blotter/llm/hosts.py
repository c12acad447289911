"""URL filters: a list of site rules, then the reputation of each host.

Reputation rests on pages whose outcome is known, good or bad. The share of bad pages is estimated
for every host by empirical Bayes: a host with few pages leans on its registered domain, a domain on
its suffix and a suffix on all pages, each as far as the outcomes below it vary little. A host is
blocked only if even the lower bound of that share, a quantile of its beta posterior, is too high.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.stages import stored
from blotter.sources.tables import read_table

#: Verdicts for sites and their subdomains, by host and beginning of the path.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Public suffixes of several labels, under which sites register; all others are taken to have one label.
SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp", "co.kr",
            "co.in", "co.za", "com.br", "com.cn", "com.mx", "com.tr", "com.ar", "com.tw", "com.hk", "com.sg", "co.il")
#: Share of noise marks in a page's visible text above which its outcome is bad.
NOISE_SHARE = 0.05
#: Share of a page's visible text inside links above which its outcome is bad too.
LINK_SHARE = 0.5
#: A host is blocked if its share of bad pages is above MOST_BAD with at least this probability.
MOST_BAD = 0.5
SURE = 0.975
#: Pages that a prior counts for at least, as many as a uniform one, so that a few pages alone never make a host's share certain.
LEAST_PRIOR = 2


def url_host(url: Column) -> Column:
    """What stands between `://` and the next `/`, `?` or `#`, with A-Z in lower case; empty without `://`."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a host or its parent domains and the path's beginning, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, start = rule.partition("/")
        fits = (host == site) | host.endswith("." + site)
        found = F.when(fits & path.startswith(slash + start), F.lit(rule)).otherwise(found)
    return found


def looks_bad(html: Column) -> Column:
    """The outcome of a page that nobody has labelled: bad if noise marks or links make up too much of its visible text."""
    visible = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", "")
    tags = r"(?i)<[^>]*>|&[a-z]+;|\s+"
    text = F.regexp_replace(visible, tags, "")
    marks = F.length(text) - F.length(F.translate(text, "#*$%|!<>", ""))
    unlinked = F.regexp_replace(F.regexp_replace(visible, r"(?is)<a\b.*?</a>", ""), tags, "")
    bad = (marks > NOISE_SHARE * F.length(text)) | (F.length(unlinked) < (1 - LINK_SHARE) * F.length(text))
    return F.coalesce(bad, F.lit(False))


def _log_gamma(x: Column) -> Column:
    """Stirling's series at x + 8, taken back by the eight factors between."""
    y = x + 8
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - F.log(reduce(Column.__mul__, (x + i for i in range(1, 8)), x))


def beta_above(a: Column, b: Column, limit: float) -> Column:
    """The probability that a beta variable of parameters `a` and `b` is above `limit`.

    The continued fraction of the incomplete beta function, from the side where it converges fast. The
    terms that it needs grow with the root of a + b.
    """
    low = F.lit(limit) < (a + 1) / (a + b + 2)
    p, q = F.when(low, a).otherwise(b), F.when(low, b).otherwise(a)
    x = F.when(low, limit).otherwise(1 - limit)

    def step(rest: Column, i: Column) -> Column:
        m = F.floor(i / 2)
        odd = -(p + m) * (p + q + m) / ((p + 2 * m) * (p + 2 * m + 1))
        even = m * (q - m) / ((p + 2 * m - 1) * (p + 2 * m))
        return 1 + x * F.when(i % 2 == 1, odd).otherwise(even) / rest

    terms = F.sequence((40 + 6 * F.sqrt(a + b)).cast("int"), F.lit(1), F.lit(-1))
    scale = F.exp(p * F.log(x) + q * F.log(1 - x) + _log_gamma(p + q) - _log_gamma(p) - _log_gamma(q)) / p
    tail = scale / F.aggregate(terms, F.lit(1.0), step)
    return F.when(low, 1 - tail).otherwise(tail)


def _estimates(children: DataFrame, parent: str | None) -> DataFrame:
    """Outcomes under each `parent`, and the `weight` of its mean as a beta prior for its children.

    The weight comes from the moments of the beta-binomial: children whose shares of bad pages
    vary no more than chance would make them give a large one.
    """
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.sum(F.col("n") * F.col("n")).alias("squares"),
            F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("seen"), F.count("*").alias("children")]
    found = (children.groupBy(parent) if parent else children).agg(*sums)
    mean = (F.col("bad") + 0.5) / (F.col("n") + 1)
    excess = F.col("seen") - F.col("bad") * F.col("bad") / F.col("n")
    free = F.col("n") - F.col("squares") / F.col("n") - (F.col("children") - 1)
    likeness = F.when(free > 0, (excess / (mean * (1 - mean)) - (F.col("children") - 1)) / free).otherwise(F.lit(0.5))
    likeness = F.greatest(F.lit(0.001), F.least(F.lit(1 / (1 + LEAST_PRIOR)), likeness))
    return found.select(*([parent] if parent else []), "n", "bad", (1 / likeness - 1).alias("weight"))


def host_reputation(outcomes: DataFrame, suffixes_known: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """For every host in `outcomes` (host, n pages, bad among them): its `bad_share`, and how probable it is that this is above MOST_BAD, `bad_surely`.

    A registered domain has one label more than the longest of `suffixes_known` that fits, or than the last label.
    An IP address is a domain of its own, without a suffix.
    """
    ending = "|".join([*map(re.escape, suffixes_known), "[^.]*"])

    def part(name: Column, pattern: str, group: int, of_address: Column) -> Column:
        return F.when(name.rlike(r"^[0-9]+(\.[0-9]+){3}\z"), of_address).otherwise(F.regexp_extract(name, pattern, group))

    def suffix_of(name: Column) -> Column:
        return part(name, rf"(?:^|\.)({ending})$", 1, F.lit(""))

    name = F.regexp_replace(F.regexp_replace("host", r"^.*@", ""), r":[0-9]*$", "")
    hosts = stored(outcomes.select("host", "n", "bad", part(name, rf"(?:[^.]*\.)?(?:{ending})$", 0, name).alias("domain"),
                                   suffix_of(name).alias("suffix")), "hosts")
    domains = _estimates(hosts, "domain").withColumn("suffix", suffix_of(F.col("domain")))
    suffixes = _estimates(domains, "suffix")
    everything = _estimates(suffixes, None)

    def lean(level: DataFrame, above: DataFrame, keys: list[str], mean: str, new: str) -> DataFrame:
        joined = level.join(above, keys) if keys else level.crossJoin(above)  # `above` is then a single row
        share = (F.col("bad") + F.col("prior_weight") * F.col(mean)) / (F.col("n") + F.col("prior_weight"))
        return joined.withColumn(new, share)

    top = everything.select(((F.col("bad") + 0.5) / (F.col("n") + 1)).alias("mean0"), F.col("weight").alias("prior_weight"))
    level = lean(suffixes, top, [], "mean0", "mean1").select("suffix", "mean1", F.col("weight").alias("prior_weight"))
    level = lean(domains, level, ["suffix"], "mean1", "mean2").select("domain", "mean2", F.col("weight").alias("prior_weight"))
    known = lean(hosts, level, ["domain"], "mean2", "bad_share")
    share, pages = F.col("bad_share"), F.col("n") + F.col("prior_weight")
    # The posterior's formula names its parameters many times, so they are computed before it.
    posterior = stored(known.select("host", "bad_share", (share * pages).alias("a"), ((1 - share) * pages).alias("b")), "posteriors")
    return posterior.select("host", "bad_share", beta_above(F.col("a"), F.col("b"), MOST_BAD).alias("bad_surely"))


def judge_pages(pages: DataFrame, rules: dict[str, str] = SITE_RULES, suffixes: tuple[str, ...] = SUFFIXES,
                outcomes: DataFrame | None = None) -> DataFrame:
    """Allow or block every row of `pages` (page_id, url, html): by the longest fitting rule, else by its host.

    `outcomes` (page_id, bad) has the labelled pages, each once; without it they come from `looks_bad`. Hosts
    without a labelled page are allowed. Returns page_id, host, path, rule, verdict, and the host's
    `bad_share` and `bad_surely`. A null url, or one without `://`, has an empty host, which is judged like any
    other; pages without html count as good; repeated rows count as often as they occur.
    """
    host, path = url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    read = pages.select("page_id", host, path)
    if outcomes is None:
        seen = pages.select(host, looks_bad(F.col("html")).alias("bad"))
    else:
        seen = read.join(outcomes.where("bad is not null").select("page_id", "bad"), "page_id")
    counts = seen.groupBy("host").agg(F.count("*").alias("n"), F.count_if(F.col("bad")).alias("bad"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.lit("allow")
    for name, verdict in rules.items():
        verdicts = F.when(F.col("rule") == name, verdict).otherwise(verdicts)
    judged = F.when(F.col("rule").isNull() & (F.col("bad_surely") >= SURE), "block").otherwise(verdicts)
    return read.withColumn("rule", rule).join(host_reputation(counts, suffixes), "host", "left").select(
        "page_id", "host", "path", "rule", judged.alias("verdict"), "bad_share", "bad_surely")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the urls of all pages by SITE_RULES and their hosts' reputation."""
    return judge_pages(read_table(spark, folder, "pages"))
