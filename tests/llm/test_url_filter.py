"""Test URL classification against brute-force rule matching. All hosts are synthetic test data."""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from creasebook.llm import url_filter
from creasebook.llm.queries import URL_RULES
from tests.llm.corpora import collect_row_counts, table, with_conflicting_columns

RULES = [
    *URL_RULES,
    *URL_RULES[:2],
    *(
        (f"site{n}.test", "/" + "a" * (n % 3), ("allow", "block")[n % 2])
        for n in range(300)
    ),
    *[("Both.test", None, "allow"), ("both.test", "", "block"), (None, "/", "block")],
    *[
        ("é.test", "/ü", "block"),
        ("a.tie.test", "/", "allow"),
        ("tie.test", "/en", "block"),
    ],
]
HOSTS = [
    "example.com",
    "WWW.Example.COM",
    "a.www.example.com",
    "badexample.com",
    "example.com:80",
]
HOSTS += ["com", ".com"]
HOSTS += [
    "",
    "x.net",
    "net.",
    "both.test",
    "é.test",
    "É.test",
    "a.tie.test",
    "x." * 5000 + "com",
]
HOSTS += [f"m.site{n}.test" for n in range(0, 320, 7)]
PATHS = [
    "",
    "/",
    "/en",
    "/en/x?y#z",
    "/EN/",
    "?/en/",
    "#/es/",
    "/es/\n",
    "/aa" * 9000,
    "/üb",
]
URLS = [None, "", "example.com/en/", "://", "a://b://com/", "x?u=http://a.net/fr/"]
URLS += [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]


def match_url_brute_force(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(rule_host + (path_prefix or "")),
            action,
            rule_host.lower() + (path_prefix or ""),
        )
        for rule_host, path_prefix, action in RULES
        if rule_host
        and f".{host}".endswith(f".{rule_host.lower()}")
        and path.startswith(path_prefix or "")
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def make_rules_df(spark, rows):
    return table(spark, rows, host="string", path="string", action="string")


def make_pages_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, page_id="int64", url="string"))


@pytest.mark.parametrize("colliding", [False, True])
def test_classification_matches_brute_force(
    spark, tmp_path, monkeypatch, many_tasks, colliding
):
    if colliding:
        monkeypatch.setattr(url_filter, "digest", lambda rule: F.xxhash64(rule) % 9)
    url_filter.build_index(make_rules_df(spark, RULES), str(tmp_path / "rule index"))
    index = url_filter.RuleIndex.open(spark, str(tmp_path / "rule index"))
    pages = [*enumerate(URLS), (None, URLS[9]), (9, URLS[9])]
    assert len(index.parts) > 1
    assert collect_row_counts(
        url_filter.classify_urls(make_pages_df(spark, pages), index)
    ) == Counter((page_id, *match_url_brute_force(url)) for page_id, url in pages)


def test_handles_empty_rules_and_pages(spark):
    index = url_filter.build_index(make_rules_df(spark, []))
    classified_df = url_filter.classify_urls(
        make_pages_df(spark, [(1, "http://a.test/")]), index, "block"
    )
    assert collect_row_counts(classified_df) == {(1, "a.test", "/", None, "block"): 1}
    assert url_filter.classify_urls(make_pages_df(spark, []), index).isEmpty()


@pytest.mark.parametrize("rule", [("a.test", "en", "block"), ("a.test", "/", None)])
def test_malformed_rule_raises(spark, rule):
    with pytest.raises(Exception, match="malformed URL rule"):
        url_filter.build_index(make_rules_df(spark, [rule]))
