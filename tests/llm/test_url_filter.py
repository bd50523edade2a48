"""URL rules against a plain search, and the classifier on names it hasn't seen; all URLs are made up."""

from __future__ import annotations

import random
import re

from millwright.llm.url_filter import filter_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "a.example.org/": "block"}
URLS = [
    "http://Example.NET/en/1?x=/de/", "https://a.example.net/en", "http://net/", "http://internet/x", "http://x.net", "http://example.com/DE/",
    "http://example.com/de/#a", "ftp://a.example.org/fr/x", "http://b.org/fr/", "HTTP://B.ORG?fr/", "no-scheme.net/en/", "", None, "://", "://net/",
    "a\nb://Ü.net/\n/x", "http://a//://b", "x" * 100_000 + "://long.net/" + "y" * 100_000,
]


def parts(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


def rule_for(host, path):
    fits = [r for r in RULES if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return max(fits, key=lambda r: (len(r), r.find("/")), default=None)


def made_up_urls(words, n, seed):
    r = random.Random(seed)
    return [f"http://{r.choice(('www.', ''))}{'-'.join(r.sample(words, 2))}.com/{r.randrange(999)}" for _ in range(n)]


def labelled(spark, seed, n):
    bad = made_up_urls(["casino", "jackpot", "pills", "viagra", "poker"], n, seed)
    good = made_up_urls(["garden", "museum", "school", "weather", "bread"], n, seed + 1)
    return spark.createDataFrame([(u, True) for u in bad] + [(u, False) for u in good] + [(None, True), ("http://x/", None)], "url string, blocked boolean")


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate([*URLS, URLS[0]])], "page_id long, url string, host string, score string")
    for labels in (labelled(spark, 1, 50), labelled(spark, 1, 50).limit(0)):
        found = {r.page_id: r for r in filter_urls(pages, labels, RULES).collect()}
        assert len(found) == len(URLS) + 1
        for i, url in enumerate([*URLS, URLS[0]]):
            host, path = parts(url)
            rule = rule_for(host, path)
            assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
            assert found[i].verdict == RULES[rule] if rule else found[i].verdict in ("allow", "block")
            assert rule or host + path or found[i].verdict == "allow"


def test_classifier_judges_new_combinations(spark):
    new = labelled(spark, 50, 200).where("url is not null and blocked is not null")
    judged = filter_urls(new.withColumnRenamed("blocked", "page_id"), labelled(spark, 1, 300), {}).collect()
    right = sum((r.verdict == "block") == r.page_id for r in judged)
    assert right >= 0.97 * len(judged)


def test_no_pages(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string"), labelled(spark, 1, 5), RULES).count() == 0
