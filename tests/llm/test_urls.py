import re
from urllib.parse import quote

import pytest

from tessera.llm.urls import Rule, url_verdicts

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def plain(url):
    """Host, path and longest fitting rule of a URL, step by step."""
    if not url or "://" not in url:
        return "", "", None
    rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    path = slash + path
    fits = [r for r in RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return host, path, max(fits, key=len, default=None)


def check(pages):
    rows = url_verdicts(pages).collect()
    assert sorted(((r.page_id, r.host, r.path, r.rule) for r in rows), key=str) == sorted(((r.page_id, *plain(r.url)) for r in pages.collect()), key=str)
    assert all(r.verdict == RULES[r.rule] for r in rows if r.rule)
    return {r.page_id: r.verdict for r in rows}


def test_pages_agree_with_plain_rules(spark, odd):
    check(spark.read.parquet(f"{odd}/pages.parquet"))


def test_odd_urls(spark):
    urls = [
        None, "", "example.net/en/", "http://", "HTTP://WWW.Example.NET/en/x?a=b/c", "http://net/", "http://net", "http://subnet/x", "a://b://c/d",
        "http://example.com/de", "http://example.com/de/", "http://a.example.com?x=/de/", "http://x.org/fr/#a?b", "http://ex.org/\n/fr", "http://é.org//" + quote("é"),
    ]
    pages = spark.createDataFrame(list(enumerate(urls * 2)), "page_id long, url string").selectExpr("*", "'x' as host", "1 as rule")
    assert check(pages)[0] == "allow"
    assert url_verdicts(pages.where("false")).count() == 0


@pytest.mark.parametrize("bad, verdict", [(38, "block"), (20, "allow")])
def test_templates_judge_the_pages_that_no_rule_names(spark, bad, verdict):
    # Made-up shop: pages under /buy/ with numbers, 40 of them named by rules of their own.
    rules = [Rule("shop.example", f"/buy/{i}", i < 100 + bad) for i in range(100, 140)]
    urls = [f"http://shop.example/buy/{i}" for i in range(100, 240)] + ["http://shop.example/help/1", "http://other.example/buy/1"]
    rows = url_verdicts(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    by_id = {r.page_id: r.verdict for r in rows}
    assert {by_id[i] for i in range(40, 140)} == {verdict}
    assert by_id[140] == by_id[141] == "allow"


@pytest.mark.parametrize("named, clean, named_pages, clean_pages", [("de", "fr", 50, 60), ("de", "fr", 5, 6), ("v1", "v2", 50, 60)])
def test_small_sections_without_a_rule_stay(spark, named, clean, named_pages, clean_pages):
    # Made-up host: nearly all pages are in one section, and a rule blocks one of two small ones.
    sizes = {"en": 10_000, named: named_pages, clean: clean_pages}
    urls = [f"http://big.example/{section}/{i}" for section, n in sizes.items() for i in range(n)]
    rows = url_verdicts(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), [Rule("big.example", f"/{named}/", True)]).collect()
    assert {r.path.split("/")[1] for r in rows if r.verdict == "block"} == {named}
    assert sum(r.verdict == "block" for r in rows) == named_pages


def test_few_named_pages_do_not_judge_a_template(spark):
    # Made-up shop: rules block 20 of 1,000 numbered pages.
    rules = [Rule("shop.example", f"/buy/{i}", True) for i in range(1000, 1020)]
    urls = [f"http://shop.example/buy/{i}" for i in range(1000, 2000)]
    rows = url_verdicts(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert sum(r.verdict == "block" for r in rows) == 20
