"""Tests for the URL-to-rule range join against a brute-force check of every rule on every URL."""

import random
import re

from orderflow.llm.jobs import compute_url_verdicts
from orderflow.llm.jobs_sql import URL_VERDICTS_SQL
from orderflow.llm.url_rules import apply_url_rules
from tests.llm.corpus import sort_nulls_first
from tests.support import (
    assert_same_rows,
    data_dir,
    frame,
    collect_sorted,
    get_physical_plan,
    run_sql,
)

PAGE_SCHEMA = "page_id bigint, url string, host string, rule string, key string"
RULE_SCHEMA = "host string, path string, verdict string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://COM/",
    "HTTP://WWW.Example.COM/en/",
    "http://É.example.com/EN/",
    "http://example.com/en",
    "http://notexample.com/en/x",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://.net/es/#a",
    "http://a.net?/fr/",
    "go?to=http://a.net/fr/x?y://b.com/",
    "http://a.net/fr/\nmore",
    f"http://{'a.' * 50_000}www.example.com/en/{'😀' * 100_000}",
]


def test_production_rules_match_reference_sql(spark, tmp_path):
    frame(spark, PAGE_SCHEMA, enumerate(EDGE_CASE_URLS)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    for input_dir in (str(tmp_path), data_dir("sf0.01")):
        assert_same_rows(
            compute_url_verdicts(spark, input_dir), run_sql(input_dir, URL_VERDICTS_SQL)
        )


def test_handles_nested_rules_and_hot_host_without_python_udfs(spark, stored_plans):
    rng = random.Random(2)

    def generate_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(
            rng.choices("a/~😀", k=rng.randint(0, 4))
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ] + [("ab.a", "", "block")]
    pages = [
        *enumerate(generate_host_and_path() for _ in range(1000)),
        *[(None, ("a.ab.a", "/a"))] * 500,
    ]
    edge_case_rules = [
        (None, "/", "block"),
        ("a", "/", None),
        ("a/", "", "block"),
        ("AB.a", None, "allow"),
    ]
    urls_df = frame(
        spark,
        PAGE_SCHEMA,
        [(page_id, f"https://{host}{path}") for page_id, (host, path) in pages],
    )
    verdicts_df = apply_url_rules(
        urls_df, frame(spark, RULE_SCHEMA, rules + edge_case_rules), default="unruled"
    )

    expected = []
    for page_id, (host, path) in pages:
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        expected.append(
            (page_id, host, path, *max(matching_rules, default=(None, "unruled"))[-2:])
        )
    assert collect_sorted(verdicts_df) == sort_nulls_first(expected)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian",
        "".join([*stored_plans, get_physical_plan(verdicts_df)]),
    )


def test_handles_empty_rules_and_empty_pages(spark):
    pages_df = frame(spark, PAGE_SCHEMA, [(1, "http://a.com/")])
    rules_df = frame(spark, RULE_SCHEMA, [("com", "/", "block")])
    assert collect_sorted(apply_url_rules(pages_df, rules_df.limit(0))) == [
        (1, "a.com", "/", None, "allow")
    ]
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
