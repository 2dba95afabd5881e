import random

import pytest

from lossledger.plans import analytics, history
from lossledger.plans.sql import statement
from tests.support import (
    RUSSIA,
    at,
    to_multiset,
    item,
    listing,
    collect_multiset,
    run_duckdb_query,
)


def page(*links):
    return listing(
        item("T-1", *((f"{link}.jpg", "1, sunk") for link in links)), total=len(links)
    )


def test_listing_is_replaced_only_by_newer_valid_snapshot(spark, archive, tmp_path):
    def merge_snapshots(*pages):
        rules = [(1, "drop", "Tanks", "T-1", None, "x.jpg", RUSSIA, None)]
        source = archive(listing_pages=pages, correction_rules=rules)
        current_df = history.current_entries(
            spark, source, output=str(tmp_path), instalments=1
        )
        return collect_multiset(current_df, "url", "link_original")

    initial_pages = [(1, "u", at(5), page("a", "b")), (2, "v", at(5), page("c"))]
    assert merge_snapshots(*initial_pages) == to_multiset(
        [("u", "a.jpg"), ("u", "b.jpg"), ("v", "c.jpg")]
    )
    ignored_pages = [
        (4, "u", at(9), None),
        (5, "u", at(9), page("x")),
        (6, "v", at(1), page("late")),
    ]
    expected = to_multiset([("u", "d.jpg"), ("v", "c.jpg")])
    assert merge_snapshots((3, "u", at(5), page("d")), *ignored_pages) == expected
    assert merge_snapshots(*initial_pages) == expected


@pytest.mark.parametrize(
    "job",
    [
        history.snapshot_changes,
        history.entry_history,
        history.headline_trend,
        analytics.losses_by_side,
    ],
)
def test_matches_duckdb_with_timestamp_ties_failed_fetches_and_reappearing_entries(
    spark, archive, job
):
    rng = random.Random(4)
    pages = [
        (
            page_id,
            rng.choice("uuuv"),
            at(rng.randrange(60) / 4),
            page(*rng.choices("abc", k=rng.randrange(4))),
        )
        for page_id in range(200)
    ]
    source = archive(
        listing_pages=[*pages, (200, "u", at(99), None), (201, "w", at(0), "")]
    )
    assert (
        collect_multiset(job(spark, source))
        == run_duckdb_query(statement(job.__name__), source)[1]
    )
