"""URL rules against a version that runs every pattern on every address. All URLs are made up for the tests."""

import random

from freightstats.llm.queries import judged_pages
from freightstats.llm.url_rules import Rule, expression, judged, literal_tokens, rule_index
from tests.conftest import dataset

RULES = [
    Rule("||net/"), Rule("||example.net/en/", False), Rule("||bad.org^"), Rule("^casino^"), Rule("/ads/*.gif|"),
    Rule("track"), Rule("|a.b"), Rule("||org/", False, 1), Rule("*?id=7"), Rule("^"),
]
ODD = [None, "", "net/", "http://", "://net/", "HTTP://WWW.Example.NET/en/", "http://example.net/EN/", "http://notnet/", "http://x.net", "http://x.net?a=/", "a://b://x.net/", "http://é.org/\n/casino", "http://a.b" + "/casino" * 3000]


def test_tokens_are_whole_in_every_address_that_fits():
    assert literal_tokens("||example.net/en/") == ["example", "net", "en"]
    assert literal_tokens("/ads/*.gif|") == ["ads", "gif"]
    assert literal_tokens("track") == literal_tokens("tr*ck^") == []
    assert rule_index([Rule("||a.net/"), Rule("x")], {"a": 5, "net": 3}) == {"net": [Rule("||a.net/")], None: [Rule("x")]}


def test_the_index_loses_no_rule(spark):
    draw = random.Random(2)
    parts = ["net", "org", "example", "bad", "casino", "ads", "track", "a", "b", "en", ".gif", "?id=7", "#", "/", "/", ".", ".", "-"]
    urls = ODD + [f"http://{''.join(draw.choices(parts, k=draw.randint(1, 9)))}" for _ in range(400)]
    rows = [(k, u, "clash") for k, u in enumerate(urls)] + [(0, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string").repartition(3)
    for most_rules in (100, 4):
        found = {r.page_id: r for r in judged(pages, RULES, most_rules=most_rules).collect()}
        assert len(found) == len(urls)
        for k, url in enumerate(urls):
            rest = url.partition("://")[2] if url else ""
            size = min((rest + c).index(c) for c in "/?#")
            host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:size])
            path = rest[size:].partition("?")[0].partition("#")[0]
            fitting = [(r.rank, len(r.pattern), r.blocks, r.pattern) for r in RULES if expression(r.pattern).search(host + rest[size:])]
            best = max(fitting, default=(None, 0, False, None))
            assert (found[k].host, found[k].path, found[k].rank, found[k].blocked, found[k].pattern) == (host, path, best[0], best[2], best[3]), url


def test_without_pages_or_rules(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert judged(none, RULES).count() == 0
    page = spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string")
    assert judged(page, []).first()[1:] == ("a.net", "/x", None, None, False)


def test_site_rules_come_before_patterns(spark):
    found = judged_pages(spark, dataset("sf0.01")).collect()
    assert len(found) == spark.read.parquet(dataset("sf0.01") + "/pages.parquet").count()
    for r in found:
        fitting = [
            (len(rule), rule, verdict)
            for rule, verdict in {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}.items()
            if f".{r.host}".endswith(f".{rule.partition('/')[0]}") and r.path.startswith("/" + rule.partition("/")[2])
        ]
        _, rule, verdict = max(fitting, default=(0, None, None))
        assert r.rule == rule and (rule is None or r.verdict == verdict)
    spam = {r.host for r in found if r.rule is None and r.verdict == "block"}
    assert spam and all("-" in host for host in spam)
