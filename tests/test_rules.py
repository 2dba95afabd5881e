"""Tests for correction rules and the related listing page audits, with hand-computed expected results."""

import pytest

from lossledger.plans import extraction
from tests.support import (
    RUSSIA,
    at,
    to_multiset,
    item,
    listing,
    collect_multiset,
    write_tables,
)

SPLIT_LINKS = [("head.jpg", "1 and 2,"), ("tail.jpg", "Destroyed")]
DUPLICATE_LINKS = [("x.jpg", "4, SUNK"), ("x.jpg", "4, sunk"), ("x.jpg", "9, damaged")]
PAGES = [
    (
        1,
        "u",
        at(0),
        listing(
            item("T-64", *SPLIT_LINKS, *DUPLICATE_LINKS, ("old.jpg", "5, sunk")),
            total=6,
        ),
    ),
    (2, "u", at(1), listing(item("T-64", *SPLIT_LINKS, DUPLICATE_LINKS[1]), total=3)),
    (3, "u", at(2), None),
]


def rule(rule_id, kind, link, label=None, new_label=None, model="t-64"):
    return rule_id, kind, "Tanks", model, label, link, RUSSIA, new_label


RULES = [
    rule(1, "drop", "head.jpg"),
    rule(2, "drop", "head.jpg", "ignored", model="T-64"),
    rule(3, "patch", "head.jpg", "1 and 2,", "too late"),
    rule(5, "patch", "x.jpg", "4, Sunk", "other"),
    rule(4, "patch", "x.jpg", "4, sunk", "3, sunk"),
    rule(6, "patch", "old.jpg", "5, sunk", "6, sunk"),
    rule(7, "patch", "x.jpg", "9, damaged"),
    rule(8, "hide", "x.jpg"),
    rule(9, "drop", "x.jpg", model=None),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("rules"), listing_pages=PAGES, correction_rules=RULES
    )


def test_drop_overrides_patch_and_patch_applies_to_first_match_per_page(spark, source):
    assert collect_multiset(extraction.apply_corrections(spark, source)) == to_multiset(
        [
            (1, 2, 0, 0, "drop", 1, "1 and 2,", None),
            (1, 2, 0, 2, "patch", 4, "4, SUNK", "3, sunk"),
            (1, 2, 0, 5, "patch", 6, "5, sunk", "6, sunk"),
            (2, 2, 0, 0, "drop", 1, "1 and 2,", None),
            (2, 2, 0, 2, "patch", 4, "4, sunk", "3, sunk"),
        ]
    )


def test_rule_usage(spark, source, archive):
    assert collect_multiset(extraction.rule_usage(spark, source)) == to_multiset(
        [
            (1, "drop", 2, 1, 2, None, 1, "conflict"),
            (2, "drop", 2, 1, 0, 1, 1, "repeated"),
            (3, "patch", 2, 1, 0, None, 2, "conflict"),
            (4, "patch", 3, 1, 2, None, 1, "conflict"),
            (5, "patch", 3, 1, 0, None, 1, "conflict"),
            (6, "patch", 1, 0, 1, None, 0, "stale"),
            (7, "patch", 0, 0, 0, None, 0, "invalid"),
            (8, "hide", 0, 0, 0, None, 0, "invalid"),
            (9, "drop", 0, 0, 0, None, 0, "invalid"),
        ]
    )
    single_rule_source = archive(
        listing_pages=PAGES, correction_rules=[rule(1, "drop", "x.jpg")]
    )
    assert extraction.rule_usage(spark, single_rule_source).collect() == [
        (1, "drop", 4, 1, 4, None, 0, "active")
    ]


def test_suggested_rules_fix_remaining_split_labels(spark, source, archive, tmp_path):
    assert collect_multiset(
        extraction.suggest_corrections(spark, source, output=str(tmp_path))
    ) == to_multiset(
        [
            ("drop", "Tanks", "t-64", RUSSIA, "head.jpg", None, None, 2, at(0), 0),
            (
                "patch",
                "Tanks",
                "t-64",
                RUSSIA,
                "tail.jpg",
                "destroyed",
                "1 and 2, Destroyed",
                2,
                at(0),
                2,
            ),
        ]
    )
    (suggested_rule,) = spark.read.parquet(
        f"{tmp_path}/suggested_rules.parquet"
    ).collect()
    assert suggested_rule.rule_id > 9
    corrected_source = archive(
        listing_pages=PAGES, correction_rules=[*RULES, suggested_rule]
    )
    assert collect_multiset(
        extraction.suggest_corrections(spark, corrected_source), "unmended"
    ) == {(0,): 2}


def test_heading_totals_are_reconciled_with_corrected_unit_counts(spark, source):
    result_df = extraction.reconcile_heading_totals(spark, source)
    expected = [
        (1, "total", 6, 5, -1),
        (1, "destroyed", 6, 1, -5),
        (2, "total", 3, 2, -1),
        (2, "destroyed", 3, 1, -2),
    ]
    assert collect_multiset(result_df) == to_multiset(
        (page_id, block_pos, measure, subject, *counts)
        for page_id, measure, *counts in expected
        for block_pos, subject in enumerate(["Russia", "Tanks"])
    )


def test_audit_reports_missing_duplicate_and_out_of_range_unit_numbers(spark, source):
    expected = [(1, 2, 0, "T-64", 6, 2, 1, 1), (2, 2, 0, "T-64", 3, 1, 0, 1)]
    assert collect_multiset(extraction.unit_number_audit(spark, source)) == to_multiset(
        expected
    )
