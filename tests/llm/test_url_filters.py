"""Tests for URL filtering and rule mining. All URLs are synthetic."""

import random
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lossledger.llm.association_rules import match_rules, mine_rules
from lossledger.llm.jobs import SITE_RULES
from lossledger.llm.url_filters import classify_urls, mine_url_rules, with_site_rule
from tests.llm.support import clashing_columns_preserved, table, with_clashing_columns
from tests.support import to_multiset, collect_multiset

LABELLED_SCHEMA = "url string, bad boolean"


def test_longest_matching_site_rule_takes_precedence(spark):
    cases = [
        (
            "https://Shop.Example.COM/en/A?x=/1#y",
            "shop.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, None),
        ("x://net/fr/\nb#c", "net", "/fr/\nb", "net/fr/", "block"),
        ("://É.net:80/es/", "É.net:80", "/es/", None, None),
        ("example.com/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    assert collect_multiset(
        with_site_rule(
            table(spark, [case[:1] for case in cases], "url string"), SITE_RULES
        )
    ) == to_multiset(cases)


def reference_rules(baskets, labels, min_count, min_confidence):
    """Mine rules by brute force over itemsets of any size that occur in at least ``min_count`` bad examples."""
    row_ids_by_token = defaultdict(set)
    bad_ids = {row_id for row_id, is_bad in enumerate(labels) if is_bad}
    candidates = {}
    for row_id, basket in enumerate(baskets):
        for token in basket:
            row_ids_by_token[token].add(row_id)

    def extend_itemset(items, row_ids, remaining_tokens):
        for i, token in enumerate(remaining_tokens):
            matching_ids = row_ids & row_ids_by_token[token]
            if (support := len(matching_ids & bad_ids)) >= min_count:
                if support / len(matching_ids) >= min_confidence:
                    candidates[items | {token}] = support, support / len(matching_ids)
                extend_itemset(items | {token}, matching_ids, remaining_tokens[i + 1 :])

    extend_itemset(frozenset(), set(range(len(labels))), sorted(row_ids_by_token))
    minimal_itemsets = [
        items for items in candidates if not any(other < items for other in candidates)
    ]
    uncovered = list(zip(baskets, labels))
    for items in sorted(
        minimal_itemsets,
        key=lambda items: (-candidates[items][1], -candidates[items][0], sorted(items)),
    ):
        covered_labels = [is_bad for basket, is_bad in uncovered if items <= basket]
        uncovered = [
            (basket, is_bad) for basket, is_bad in uncovered if not items <= basket
        ]
        if sum(covered_labels) >= max(min_count, min_confidence * len(covered_labels)):
            yield sorted(items), *candidates[items]


def collect_mined_rules(spark, baskets, labels, **thresholds):
    rows = zip(range(len(labels)), map(sorted, baskets), labels)
    rules = mine_rules(
        table(spark, rows, "key long, tokens array<string>, bad boolean"), **thresholds
    ).collect()
    return to_multiset(
        (sorted(rule.items), rule.support, rule.confidence) for rule in rules
    )


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(0)
    true_itemsets = ("m", "ab", "uvw", "efgh")
    baskets = [
        set(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(0, 13)))
        for _ in range(6000)
    ]
    labels = [
        any(set(items) <= basket for items in true_itemsets) or rng.random() < 0.05
        for basket in baskets
    ]
    expected = to_multiset(reference_rules(baskets, labels, 45, 0.95))
    assert (
        collect_mined_rules(
            spark, baskets, labels, min_support=0.0075, min_confidence=0.95
        )
        == expected
    )
    assert {"".join(items) for items, _, _ in expected} == set(true_itemsets)


def test_mines_thousands_of_long_urls_within_time_limit(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(700)]
    baskets = [
        {*rng.sample(words, 58), rng.choice("ab"), rng.choice("xyz")}
        for _ in range(4000)
    ]
    labels = [{"a", "x"} <= basket or rng.random() < 0.3 for basket in baskets]
    start_time = time.monotonic()
    actual = collect_mined_rules(spark, baskets, labels)
    assert time.monotonic() - start_time < 60
    assert actual == to_multiset(reference_rules(baskets, labels, 20, 0.9)) and (
        "a",
        "x",
    ) in [items for items, _, _ in actual]


def test_always_cooccurring_tokens_each_get_a_rule(spark):
    labels_by_text = {
        "casino poker": True,
        "free cheap bets": True,
        "free cheap books": False,
        "no bets": False,
    }
    baskets = [set(text.split()) for text in labels_by_text] * 10
    expected = [["casino"], ["poker"], ["bets", "free"], ["bets", "cheap"]]
    assert collect_mined_rules(
        spark, baskets, [*labels_by_text.values()] * 10
    ) == to_multiset((items, 10, 1.0) for items in expected)


@pytest.fixture(scope="module")
def rules(spark):
    path = "/".join(f"part{i}" for i in range(200))
    labels_by_prefix = {
        "free-bets.test/": True,
        "free-books.test/": False,
        "no-bets.test/": False,
        f"farm.test/{path}/": True,
    }
    labelled = [
        (f"https://{prefix}{i}", is_bad)
        for prefix, is_bad in labels_by_prefix.items()
        for i in range(30)
    ]
    edge_cases = [
        (None, True),
        ("https://unknown.test/", None),
        *[("https://once.test/", True)] * 50,
    ]
    return mine_url_rules(table(spark, labelled + edge_cases, LABELLED_SCHEMA))


def test_falls_back_to_mined_rules_when_no_site_rule_matches(spark, rules, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cases = [
        *[("http://BETS.for-free.org/", "block", "host:bets host:free")] * 2,
        ("http://free-bets.com/", "allow", "host:bets host:free"),
        ("http://free.org/bets", "allow", None),
        ("http://once.test/", "allow", None),
        ("http://books.net/es/", "block", None),
        (
            "http://" + "".join(f"n{i}." for i in range(20_000)) + "farm.org",
            "block",
            "host:farm",
        ),
        ("", "allow", None),
        (None, "allow", None),
    ]
    pages_df = with_clashing_columns(
        table(spark, [case[:1] for case in cases], "url string"),
        "host",
        "verdict",
        "confidence",
    )
    classified = classify_urls(pages_df, SITE_RULES, rules).collect()
    assert to_multiset(
        (row.url, row.verdict, row.mined_rule) for row in classified
    ) == to_multiset(cases) and clashing_columns_preserved(classified)


def test_skewed_token_is_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "16"})
    tokens = F.array(F.lit("host:com"), F.format_string("path:%d", "id")).alias(
        "tokens"
    )
    tokens_df = spark.range(20_000, numPartitions=16).select("id", tokens)
    rules_df = table(
        spark,
        [[["host:com"]], [["path:7", "host:com"]], [["path:8", "host:net"]]],
        "items array<string>",
    )
    partition_counts = collect_multiset(
        match_rules(tokens_df, rules_df).select(F.spark_partition_id())
    )
    assert (
        partition_counts.total() == 20_001
        and max(partition_counts.values()) < 20_000 / 3
    )


def test_handles_empty_tables(spark, rules):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    assert classify_urls(empty_df, SITE_RULES, rules).collect() == []
    page_df = table(spark, [["http://free-bets.test/"]], "url string")
    assert (
        classify_urls(page_df, [], mine_url_rules(empty_df)).first().verdict == "allow"
    )
