from __future__ import annotations

import random
import re

import pytest

from hemline.errors import InvalidInputError
from hemline.llm.queries import URL_RULES
from hemline.llm.urls import RULE_SCHEMA, filter_urls, classify_urls
from hemline.scaling.frames import create_local_df
from tests.llm.corpus import to_multiset, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"


def brute_force_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_production_rules_classify_known_examples(spark):
    expected = [
        (
            "HTTP://WWW.Example.ORG/es/x?y#z",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("a?b://com/de/://org/\n", "com", "/de/://org/\n", "com/de/", "block"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = create_local_df(
        spark, [(None, row[0]) for row in expected], PAGES_SCHEMA
    )
    assert to_multiset(
        classify_urls(pages_df, create_local_df(spark, URL_RULES, RULE_SCHEMA)).drop(
            "page_id"
        )
    ) == to_multiset(expected)


def test_nested_rules_match_brute_force(spark, any_size):
    rng = random.Random(4)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "ab", "a-", "É", "b"], k=rng.randrange(1, 4)))

    def random_path() -> str:
        return (
            "/" + "".join(rng.choices("/xé\U0010ffff", k=rng.randrange(4)))
            if rng.random() < 0.9
            else ""
        )

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(150)
    ]
    urls = (
        [f"s://{random_host()}{random_path()}" for _ in range(500)]
        + ["s://a.b/x"] * 200
        + ["", "://", "s://." * 3000]
    )
    pages_df = with_conflicting_columns(
        create_local_df(
            spark, [(n % 300, url) for n, url in enumerate(urls)], PAGES_SCHEMA
        )
    )
    ignored_rules = [(None, "a", "/"), ("block", None, "/"), ("block", "", "/")]
    classified_df = classify_urls(
        pages_df, create_local_df(spark, rules + ignored_rules, RULE_SCHEMA)
    )
    expected = [(url, "mine", *brute_force_url_verdict(url, rules)) for url in urls]
    assert to_multiset(
        classified_df.select("url", "site", "host", "path", "rule", "verdict")
    ) == to_multiset(expected)


def test_applies_default_verdict_and_rejects_invalid_rules(spark):
    pages_df = create_local_df(
        spark, [(1, "s://a.net"), (2, "s://b.net/x")], PAGES_SCHEMA
    )
    rules_df = create_local_df(spark, [("allow", "A.net", None)], RULE_SCHEMA)
    assert to_multiset(filter_urls(pages_df, rules_df, default="block")) == to_multiset(
        [(1, "s://a.net")]
    )
    assert to_multiset(filter_urls(pages_df, rules_df.limit(0))) == to_multiset(
        pages_df
    )
    with pytest.raises(InvalidInputError, match="deny"):
        classify_urls(
            pages_df, create_local_df(spark, [("deny", "net", "/")], RULE_SCHEMA)
        )
