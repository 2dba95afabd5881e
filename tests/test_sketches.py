import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from lossledger.plans import analytics
from tests.support import (
    COUNTRIES,
    at,
    to_multiset,
    make_fact,
    collect_multiset,
    write_tables,
)


def generate_facts():
    rng = random.Random(8)
    for _ in range(60_000):
        link = rng.choice(
            [
                None,
                "",
                f"hot {int(rng.paretovariate(0.7))}",
                *[f"link {rng.randrange(30_000)}"] * 5,
            ]
        )
        yield {
            "impacted_side_id": rng.choice([1, 1, 1, 3, 9, 77, None]),
            "equipment_category": rng.choice([1, 2, None]),
            "source_name": "manual" if rng.random() < 0.0003 else "ledger",
            "source_link_final": link,
            "event_date": rng.choice(
                [None, *[date(2022, 3, 1) + timedelta(rng.randrange(120))] * 9]
            ),
            "loaded_at": at(rng.expovariate(0.002)),
        }


FACTS = list(generate_facts())


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("archive"),
        daily_losses_log=[make_fact(**values) for values in FACTS],
        countries_orgs=COUNTRIES,
        equipment_categories=[(1, "Battle", "Tanks")],
    )


def test_approx_distinct_link_counts_are_within_five_percent(spark, source):
    links_by_group = defaultdict(list)
    for row in FACTS:
        if row["source_link_final"] is not None:
            for period in (
                "all",
                f"{row['event_date']:%Y-%m}" if row["event_date"] else "undated",
            ):
                links_by_group[
                    dict(COUNTRIES).get(row["impacted_side_id"]), period
                ].append(row["source_link_final"])
    estimates = analytics.approx_distinct_evidence(spark, source).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*group, len(links)) for group, links in links_by_group.items()
    )
    for row in estimates:
        assert row.distinct_links == pytest.approx(
            len(set(links_by_group[row.side, row.period])), rel=0.05, abs=2
        )


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, source):
    lags_by_group = defaultdict(list)
    for row in FACTS:
        if row["event_date"]:
            group = row["source_name"], (
                "Tanks" if row["equipment_category"] == 1 else None
            )
            lags_by_group[group].append(
                (row["loaded_at"].date() - row["event_date"]).days
            )
    estimates = analytics.approx_reporting_lag(spark, source).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*group, len(lags)) for group, lags in lags_by_group.items()
    )
    for row in estimates:
        lags = lags_by_group[row.source_name, row.category]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in lags
            assert sum(lag < estimate for lag in lags) <= (quantile + 0.005) * len(lags)
            assert sum(lag <= estimate for lag in lags) >= (quantile - 0.005) * len(
                lags
            )


def test_frequent_links_are_exactly_those_meeting_support_threshold(spark, source):
    counts = Counter(
        row["source_link_final"]
        for row in FACTS
        if row["source_link_final"] is not None
    )
    expected = [
        (link, units, counts.total())
        for link, units in counts.items()
        if units * 500 >= counts.total()
    ]
    assert len(expected) > 5
    assert collect_multiset(
        analytics.approx_frequent_links(spark, source)
    ) == to_multiset(expected)
