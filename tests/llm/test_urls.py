"""Tests for URL rule matching, including a comparison with a brute-force reference."""

import random

from schoolsignal.llm.queries import URL_RULES
from schoolsignal.llm.urls import BLOCK, classify_urls, create_rules_df
from tests.helpers import (
    create_df,
    collect_sorted_values,
    collect_records,
    values,
    without_broadcasts,
)

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"


def test_parses_and_classifies_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/A?b#c": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=a://b.com/de/": ("example.org", "", None, "allow"),
        "http://É.com/de/\U0010ffff\n": (
            "É.com",
            "/de/\U0010ffff\n",
            "com/de/",
            "block",
        ),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "://com/de/"
        + "x" * 100_000: ("com", "/de/" + "x" * 100_000, "com/de/", "block"),
    }
    classified_df = classify_urls(
        create_df(spark, PAGES, enumerate(cases)), create_rules_df(spark, URL_RULES)
    )
    assert collect_sorted_values(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == list(cases.values())


def test_nested_rules_across_many_ranges_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_depth):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_depth))
        )
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(0, max_depth)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(150)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(2000)] + [
        ("a.b", "/ab")
    ] * 1000

    def classify_brute_force(host, path):
        matching_rules = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                verdict,
                rule_host + path_prefix,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        return max(matching_rules, default=(0, 0, BLOCK, None))[2:]

    pages_df = create_df(
        spark, PAGES, enumerate(f"x://{host}{path}" for host, path in url_parts)
    )
    with without_broadcasts(spark):
        classified_df = classify_urls(
            pages_df, create_df(spark, RULES, rules), default=BLOCK
        )
        assert collect_sorted_values(classified_df, "page_id", "verdict", "rule") == [
            classify_brute_force(*parts) for parts in url_parts
        ]


def test_handles_edge_case_rules_duplicate_rows_and_column_name_collisions(spark):
    rules = [
        ("block", "A.Net", None),
        ("allow", "a.net", ""),
        (None, "a.net", "/x"),
        ("block", None, "/"),
        ("block", "b.net", "/x#b"),
    ]
    rows = [(None, "x://a.net/x", "k", "r", "old")] * 2 + [
        (1, "x://b.net/x", None, None, None)
    ]
    pages_df = create_df(
        spark, f"{PAGES}, key string, row string, Verdict string", rows
    )
    classified_df = classify_urls(pages_df, create_df(spark, RULES, rules))
    assert classified_df.columns == [
        "page_id",
        "url",
        "key",
        "row",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert values(classified_df, "page_id", "key", "row", "rule", "verdict") == [
        *[(None, "k", "r", "a.net", "block")] * 2,
        (1, None, None, None, "allow"),
    ]


def test_empty_rules_use_default_verdict_and_empty_pages_return_no_rows(spark):
    pages_df = create_df(spark, PAGES, [(1, "x://a.com/de/")])
    rules_df = create_rules_df(spark, URL_RULES)
    assert values(
        classify_urls(pages_df, create_df(spark, RULES)), "rule", "verdict"
    ) == [(None, "allow")]
    assert collect_records(classify_urls(create_df(spark, PAGES), rules_df)) == []
