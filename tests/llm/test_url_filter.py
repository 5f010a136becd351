"""Tests for URL filtering, checked against brute-force rule matching. All hosts are fictitious."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    preserves_extra_columns,
    get_physical_plan,
    query_table,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_df, collect_records
from tidegauge.llm import queries, queries_sql
from tidegauge.llm.url_filter import find_keys, build_rule_index, apply_url_rules

RULES_SCHEMA = "host string, path string, verdict string"


def evaluate_urls(spark, rules, urls, **options):
    pages = with_extra_columns(
        create_df(spark, enumerate(urls), "page_id long, url string"),
        "host",
        "path",
        "rule",
        "verdict",
    )
    rows = collect_records(
        apply_url_rules(
            pages, build_rule_index(create_df(spark, rules, RULES_SCHEMA)), **options
        ),
        "page_id",
    )
    assert preserves_extra_columns(rows)
    return [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]


def test_handles_typical_and_edge_case_urls(spark):
    long_host = "a." * 100_000 + "net"
    expected = {
        "https://WWW.Example.NET/en/page?x=/de/#top": (
            "www.example.net",
            "/en/page",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net/en": ("example.net", "/en", "net/", "block"),
        "https://example.net?q=/en/": ("example.net", "", None, "allow"),
        "https://planet/": ("planet", "/", None, "allow"),
        "https://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.org/fr/a\nb://example.com/de/": (
            "É.org",
            "/fr/a\nb://example.com/de/",
            "org/fr/",
            "allow",
        ),
        "://.net/": (".net", "/", "net/", "block"),
        f"http://{long_host}/": (long_host, "/", "net/", "block"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        evaluate_urls(spark, queries.URL_RULES, [*expected] * 2)
        == [*expected.values()] * 2
    )


def test_handles_edge_case_rules(spark):
    rules = [
        ("A.test", None, "allow"),
        ("b.test", "/", "allow"),
        ("b.test", "/", "block"),
        ("b.test", "/", "allow"),
    ]
    rules += [
        (None, "/", "block"),
        ("c.test", "/", None),
        ("c.tes", "t/", "block"),
        ("c.test/", "", "block"),
    ]
    actual = evaluate_urls(
        spark,
        rules,
        ["x://a.test", "x://w.a.test/p", "x://b.test/", "x://c.test/"],
        default="review",
    )
    assert [row[2:] for row in actual] == [
        *[("a.test", "allow")] * 2,
        ("b.test/", "block"),
        (None, "review"),
    ]


def test_rule_index_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path(depth):
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(2, depth)))
        return (
            host,
            ("/" + "".join(rng.choices("xé/", k=depth)))[: rng.randint(0, depth)],
        )

    rules = {
        generate_host_and_path(4): rng.choice(["allow", "block"]) for _ in range(200)
    }
    pages = [generate_host_and_path(6) for _ in range(3000)]
    expected = []
    for host, path in pages:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "allow"),
            )
        )
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    assert (
        evaluate_urls(spark, rule_rows, [f"x://{host}{path}" for host, path in pages])
        == expected
    )


def test_find_keys_resolves_hash_collisions():
    entries = pa.record_batch(
        {"digest": [1, 5, 5, 5, 9], "key": ["a", "b", "c", "d", "e"]}
    )
    keys = pa.array(["d", "b", "x", "e", "y", "z", "a"])
    digests = np.array([5, 5, 5, 9, 9, 10, 0])
    assert find_keys(entries, keys, digests).tolist() == [3, 1, -1, 4, -1, -1, -1]


def test_handles_empty_inputs_and_rejects_oversized_rule_lists(spark):
    assert evaluate_urls(spark, [], ["x://a.net/"]) == [("a.net", "/", None, "allow")]
    assert evaluate_urls(spark, queries.URL_RULES, []) == []
    with pytest.raises(ValueError, match="max_bytes"):
        build_rule_index(
            create_df(spark, queries.URL_RULES, RULES_SCHEMA), max_bytes=100
        )


def test_verdicts_match_reference_sql_without_shuffling_or_reading_html(
    spark, sample_tables
):
    verdicts_df = queries.url_verdicts(spark, sample_tables)
    assert "Exchange" not in get_physical_plan(
        verdicts_df
    ) and "html" not in get_physical_plan(verdicts_df)
    assert_same_rows(
        verdicts_df, query_table(sample_tables, "pages", queries_sql.URL_VERDICTS)
    )


def test_bare_hosts_prevents_rule_bypass_via_port_or_userinfo(spark):
    # The username and password are dummy values.
    hosts = [
        "bad.example:8080",
        "me:x@y@BAD.example.:",
        "bad.example.",
        "bad.example@good.example",
        "[::1]:80",
        "",
    ]
    pages = create_df(
        spark,
        enumerate(f"https://{host}/page" for host in hosts),
        "page_id long, url string",
    )
    index = build_rule_index(
        create_df(
            spark,
            [("bad.example", "/", "block")],
            "host string, path string, verdict string",
        )
    )
    assert {
        row["verdict"] for row in collect_records(apply_url_rules(pages, index))
    } == {"allow"}
    actual = [
        (row["host"], row["verdict"])
        for row in collect_records(
            apply_url_rules(pages, index, bare_hosts=True), "page_id"
        )
    ]
    assert actual == [
        *[("bad.example", "block")] * 3,
        ("good.example", "allow"),
        ("[::1]", "allow"),
        ("", "allow"),
    ]
