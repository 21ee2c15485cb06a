"""URL rule matching agrees with a brute-force check of every rule against every URL."""

import random
from collections import Counter

import pyarrow as pa

from tests.llm.corpus import (
    PAGE_SCHEMA,
    assert_matches_sql,
    table,
    with_conflicting_columns,
)
from tests.support import collect_multiset, get_executed_plan
from tillhouse.llm.queries import url_verdicts
from tillhouse.llm.url_filter import filter_allowed_pages, apply_url_rules, rule_table

RULE_SCHEMA = pa.schema(dict.fromkeys(["host", "path", "verdict"], pa.string()))


def find_best_rule(host, path, rules):
    matches = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matches)[2:] if matches else (None, "block")


def test_verdicts_match_reference_sql_without_python_udfs(
    spark, corpus_dir, no_corpus_dir
):
    verdicts_df = url_verdicts(spark, corpus_dir)
    assert_matches_sql(verdicts_df, corpus_dir, "url_verdicts")
    assert not any(
        node in get_executed_plan(verdicts_df)
        for node in ("Python", "Arrow", "NestedLoop")
    )
    assert url_verdicts(spark, no_corpus_dir).isEmpty()


def test_matches_nested_rules_with_skewed_urls_across_range_partitions(spark):
    rng = random.Random(1)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_segments):
        return "".join(
            rng.choices(["/", "/x", "/xy", "/😀"], k=rng.randint(0, max_segments))
        )

    rules = [
        (generate_host(3), generate_path(3), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    pages = [
        (page_id, generate_host(4), generate_path(4)) for page_id in range(1500)
    ] + [(None, "ab.a", "/x/")] * 800
    urls = table(
        PAGE_SCHEMA,
        [(page_id, f"http://{host}{path}?q") for page_id, host, path in pages],
    )
    verdicts_df = apply_url_rules(
        with_conflicting_columns(spark.createDataFrame(urls)),
        spark.createDataFrame(table(RULE_SCHEMA, rules)),
        default="block",
    )
    assert collect_multiset(verdicts_df) == Counter(
        (*page, *find_best_rule(*page[1:], rules)) for page in pages
    )


def test_filter_preserves_columns_and_ignores_incomplete_rules(spark):
    rules = [
        ("Ads.example", None, "block"),
        (None, "/", "block"),
        ("example", "/", None),
    ]
    rows = [
        (1, "http://x.ads.example"),
        (2, "http://example/"),
        (2, "http://example/"),
        (3, None),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(table(PAGE_SCHEMA, rows)))
    allowed_df = filter_allowed_pages(
        pages_df, spark.createDataFrame(table(RULE_SCHEMA, rules))
    )
    assert (allowed_df.columns, collect_multiset(allowed_df)) == (
        pages_df.columns,
        collect_multiset(pages_df.filter("page_id > 1")),
    )


def test_uses_default_verdict_when_rules_are_empty(spark):
    pages_df = spark.createDataFrame(
        table(PAGE_SCHEMA, [(1, "http://a.test/"), (2, None)])
    )
    verdicts_df = apply_url_rules(pages_df, rule_table(spark, []), default="block")
    assert collect_multiset(verdicts_df, "rule", "verdict") == Counter(
        {(None, "block"): 2}
    )
