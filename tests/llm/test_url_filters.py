"""URL rules against a plain loop over all rules."""

from __future__ import annotations

import itertools
import random

import pytest

from oratio.llm import url_filters

RULES = [*url_filters.RULES, ("a.example.net", "/en/x", "block"), ("example.net", "", "allow"), ("b.org", "/fr/", "allow"), ("b.org", "/fr/", "block")]


def by_loop(url, rules):
    """The verdict as one would work it out by hand."""
    rest = (url or "").partition("://")[2]
    end = min((i for i in (rest.find(c) for c in "/?#") if i >= 0), default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].partition("?")[0].partition("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


@pytest.fixture(scope="module")
def urls():
    """Made-up addresses, some of them broken."""
    draw = random.Random(1)
    hosts = ["net", "example.net", "a.example.net", "Example.NET", "x.a.example.net", "badexample.net", "b.org", "c.b.org", "org", "example.com", "example.net:80", "", ".net", "ÉX.org"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/en/xy/z", "/de/1", "/fr/2/", "//", "/EN/", "?a=/en/", "#/fr/", "/en/?://net/"]
    made = ["https://" + h + p for h, p in itertools.product(hosts, paths)]
    draw.shuffle(made)
    return [*made, *made[:20], None, "", "net/en/", "://", "a\n://net/\nx", "http://net" + "/y" * 5000, "http://" + "s." * 5000 + "net/"]


def test_verdicts_match_a_loop(spark, urls):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, rule string, digest string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_filters.judge_urls(pages, rules).collect()
    assert len(found) == len(urls)
    assert {r.page_id: tuple(r)[2:] for r in found} == {i: by_loop(u, RULES) for i, u in enumerate(urls)}


def test_without_pages_or_rules(spark, urls):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls[:9])], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0
    assert {(r.rule, r.verdict) for r in url_filters.judge_urls(pages, rules.limit(0), "block").collect()} == {(None, "block")}


def test_all_pages_are_judged(spark, tmp_path, urls):
    spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    found = url_filters.page_verdicts(spark, str(tmp_path))
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {i: by_loop(u, url_filters.RULES) for i, u in enumerate(urls)}
