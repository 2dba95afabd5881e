"""Tests for the dating audits on one item with seven links, with hand-computed expected results."""

import hashlib
from datetime import date

import pytest

from lossledger.plans import evidence
from tests.support import (
    POST_URL,
    SAMPLE_TABLES,
    at,
    to_multiset,
    item,
    listing,
    collect_multiset,
    write_tables,
)

AMBIGUOUS = "https://one.example/1.jpg"
PLAIN = "https://ONE.example/2.jpg"
LATE = "https://one.example/3.jpg"
UNSTAMPED = "https://two.example/4.jpg"
UNFETCHED = "https://two.example/5.jpg"


def day(month, day_of_month):
    return date(2022, month, day_of_month)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    links = (AMBIGUOUS, UNFETCHED, PLAIN, LATE, UNSTAMPED, POST_URL, "landing-gone")
    headers = {
        AMBIGUOUS: "10 Mar 2022",
        PLAIN: "20 Apr 2022",
        LATE: "15 Jun 2022",
        UNSTAMPED: "1 Jul 2022",
    }
    verified_dates = {
        AMBIGUOUS: day(3, 4),
        LATE: day(6, 5),
        PLAIN: day(4, 21),
        UNFETCHED: day(5, 1),
        UNSTAMPED: None,
    }
    return write_tables(
        tmp_path_factory.mktemp("dating"),
        listing_pages=[
            (
                1,
                "u",
                at(0),
                listing(item("T-64", *((link, "1, sunk") for link in links))),
            )
        ],
        ocr_texts=[
            *[(AMBIGUOUS, 1, at(0), "03.04.2022")] * 2,
            (PLAIN, 2, at(0), "20.04.2022"),
            (LATE, 1, at(0), "05.06.2022"),
            (UNSTAMPED, 1, at(0), "noise"),
        ],
        link_headers=[(url, at(0), value) for url, value in headers.items()],
        post_pages=SAMPLE_TABLES["post_pages"],
        picture_files=[(url, None, value) for url, value in verified_dates.items()],
    )


def test_coverage_section_totals_match_parent_rows(spark, source):
    assert collect_multiset(evidence.dating_coverage(spark, source)) == to_multiset(
        [
            ("kind", "picture", 5, 4, 500 / 6),
            ("kind", "post", 1, 1, 100 / 6),
            ("kind", "total", 6, 5, 100),
            ("method", "recognition", 3, 3, 60),
            ("method", "metadata", 2, 1, 40),
            ("method", "total", 5, 4, 100),
            ("attempt", "1", 2, 2, 200 / 3),
            ("attempt", "2", 1, 1, 100 / 3),
            *(("attempt", attempt, 0, 0, 0) for attempt in "345"),
            ("attempt", "total", 3, 3, 100),
        ]
    )


def test_header_date_suggests_candidate_for_ambiguous_ocr_date(spark, source):
    assert collect_multiset(evidence.ambiguous_dates(spark, source)) == to_multiset(
        [
            (
                AMBIGUOUS,
                "03.04.2022",
                day(4, 3),
                [day(3, 4), day(4, 3)],
                day(3, 10),
                day(3, 4),
            ),
            (
                LATE,
                "05.06.2022",
                day(6, 5),
                [day(5, 6), day(6, 5)],
                day(6, 15),
                day(6, 5),
            ),
        ]
    )


def test_stamp_header_lag_aggregates_negative_zero_and_positive_lags(spark, source):
    assert collect_multiset(evidence.stamp_header_lag(spark, source)) == to_multiset(
        [("one.example", 3, 1, 1, -14 / 3, 0, 10)]
    )


def test_later_cutoff_changes_one_date_and_adds_another(spark, source):
    expected = [
        (LATE, "moved", 1, day(5, 6), 1, day(6, 5)),
        (UNSTAMPED, "gained", 6, None, 6, day(7, 1)),
    ]
    assert collect_multiset(
        evidence.redate_at_new_cutoff(spark, source)
    ) == to_multiset(expected)


def test_larger_spot_check_sample_is_superset_of_smaller(spark, source):
    ocr_results = {
        AMBIGUOUS: (1, "03.04.2022", day(4, 3)),
        PLAIN: (2, "20.04.2022", day(4, 20)),
        LATE: (1, "05.06.2022", day(6, 5)),
    }
    sampled_urls = sorted(
        ocr_results, key=lambda url: hashlib.sha256(f"1:{url}".encode()).hexdigest()
    )
    expected = [
        (url, position, *ocr_results[url])
        for position, url in enumerate(sampled_urls, 1)
    ]
    for size in (2, 100):
        assert collect_multiset(
            evidence.spot_check_sample(spark, source, size=size)
        ) == to_multiset(expected[:size])


def test_spot_check_accuracy_assigns_each_picture_to_one_class(spark, source):
    expected = [
        (1, 2, 0, 1, 1, 0, 0.5),
        (2, 1, 0, 0, 0, 1, 0.0),
        (6, 1, 1, 0, 0, 0, None),
    ]
    assert collect_multiset(evidence.spot_check_accuracy(spark, source)) == to_multiset(
        expected
    )


def test_missing_dates_are_estimated_from_nearest_dated_links(spark, source):
    expected = [
        (1, 2, 0, 1, day(4, 3), day(4, 20), day(4, 11)),
        (1, 2, 0, 6, day(3, 8), None, day(3, 8)),
    ]
    assert collect_multiset(
        evidence.estimate_missing_dates(spark, source)
    ) == to_multiset(expected)


def test_limit_links_returns_first_links_per_kind_in_code_point_order(spark, source):
    expected = [("picture", 1, PLAIN), ("picture", 2, AMBIGUOUS), ("post", 1, POST_URL)]
    assert collect_multiset(evidence.limit_links(spark, source)) == to_multiset(
        expected
    )
