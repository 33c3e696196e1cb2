"""URL parts and rules against plain Python, and unwanted sites that the model has not been shown."""

from __future__ import annotations

import random
import re

from countrypanel.llm import urls


def plain(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host):], re.S)[0]


def plain_rule(host, path):
    fits = [(len(r), r, v) for v, r in urls.RULES for s, _, p in [r.partition("/")]
            if (host == s or host.endswith("." + s)) and path.startswith("/" + p)]
    return max(fits)[1:] if fits else None


def test_rules_and_model(spark):
    rng = random.Random(3)
    seen = ["http://A.example.NET/en/1?x=://", "https://net/", "http://example.net/en", "net", None, "", "x://", "http://b.org/fr/é#a",
            "http://org/fr", "http://myorg/fr/x", "ftp://example.com/de/a?b", "http://example.com?x/de/", "a://b://c/d", "http://h/a\nb?c"]
    names = ["river", "garden", "history", "science", "kitchen", "travel", "weather", "music"]
    seen += [f"https://{rng.choice(names)}.example.com/en/{rng.randrange(99)}" for _ in range(300)]
    seen += [f"https://{rng.choice(['casino', 'poker'])}-{rng.choice(['win', 'royal'])}.example.com/en/{rng.randrange(99)}" for _ in range(60)]
    seen += ["https://casinos-winner.example.com/en/7", "https://gardens.example.com/en/3"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(seen)], "page_id long, url string, host string")
    rows = urls.judge(pages).collect()
    for row in rows:
        got, (host, path) = row["judged"], plain(row["url"])
        assert (got.host, got.path) == (host, path), row["url"]
        rule = plain_rule(host, path)
        assert got.rule == (rule[0] if rule else None)
        if rule:
            assert got.verdict == rule[1]
        elif "casino" in host or "poker" in host:
            assert got.verdict == "block", host
        elif not host or host.split(".")[0] in [*names, "gardens"]:
            assert got.verdict == "allow", host
        assert row["host"] == "x"
    assert urls.judge(pages.limit(0)).count() == 0
