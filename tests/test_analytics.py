"""Tests for the loss analytics with non-default options, using fact tables small enough to verify by hand."""

from datetime import date, timedelta

from lossledger.functions.dates import CONFLICT_START
from lossledger.plans import analytics
from tests.support import (
    COUNTRIES,
    RUSSIA,
    UKRAINE,
    at,
    to_multiset,
    make_fact,
    collect_multiset,
)

DIMENSIONS = {
    "countries_orgs": COUNTRIES,
    "equipment_categories": [(1, "Battle", "Tanks")],
    "equipment_types": [
        (1, 1, "B", 3),
        (2, 1, "B", None),
        (3, 1, "A", 77),
        (4, 1, "C", 3),
    ],
}


def test_spike_detection_requires_four_weeks_of_history(spark, archive):
    units_by_offset = {3: 50, 28: 5, 29: 4, 31: 99}
    days = [CONFLICT_START + timedelta(offset) for offset in range(32)]
    rows = [
        make_fact(event_date=day)
        for offset, day in enumerate(days)
        for _ in range(units_by_offset.get(offset, 2))
    ]
    spikes = analytics.loss_spikes(
        spark, archive(**DIMENSIONS, daily_losses_log=rows), threshold=3, as_of=days[30]
    )
    assert spikes.collect() == [(RUSSIA, days[28], 5, 2.0, 0.0, 3.0)]


def test_compares_any_two_sides_and_merges_ids_with_same_name(spark, archive):
    sunday = date(2022, 3, 6)
    monday = date(2022, 3, 7)
    rows = [
        make_fact(impacted_side_id=3, event_date=sunday),
        make_fact(impacted_side_id=9, event_date=sunday, impact_type="CAPTURED"),
        make_fact(impacted_side_id=2, event_date=monday),
        make_fact(impacted_side_id=1, event_date=monday, impact_type="Captured"),
    ]
    source = archive(**DIMENSIONS, daily_losses_log=rows)
    sides = {"side_a": "USSR", "side_b": UKRAINE}
    assert collect_multiset(
        analytics.weekly_loss_ratio(spark, source, **sides)
    ) == to_multiset(
        [
            ("Battle", date(2022, 2, 28), 2, 0, None, None),
            ("Battle", monday, 0, 1, 0.0, 2.0),
        ]
    )
    assert collect_multiset(
        analytics.capture_balance(spark, source, **sides)
    ) == to_multiset([("USSR", "Tanks", 2, 0, -2), (UKRAINE, "Tanks", 1, 1, 0)])


def test_share_denominator_includes_models_outside_top_k(spark, archive):
    source = archive(
        **DIMENSIONS,
        daily_losses_log=[
            make_fact(equipment_type=model) for model in (1, 2, 3, 3, 4, 99)
        ]
    )
    assert analytics.top_models(spark, source, k=1).collect() == [
        (RUSSIA, "Tanks", 1, "A", 2, 0.4, None, None)
    ]
    producers = analytics.producer_shares(spark, source)
    assert collect_multiset(producers, "producer", "share") == to_multiset(
        [("USSR", 2 / 6), ("", 1 / 6), (None, 3 / 6)]
    )


def test_rollup_totals_match_at_every_level(spark, archive):
    outcomes = ["DESTROYED", "Sunk", "burned out", None]
    source = archive(
        countries_orgs=COUNTRIES,
        equipment_categories=[(1, "Battle", "Tanks"), (2, "Battle", "Tanks")],
        equipment_types=[(1, 1, "T-64", None)],
        daily_losses_log=[
            *(make_fact(impact_type=outcome) for outcome in outcomes),
            make_fact(equipment_category=2, equipment_type=99),
        ],
    )
    grand_totals = (5, 2, 1, 0, 0, 0, 2)
    assert collect_multiset(analytics.loss_rollup(spark, source)) == to_multiset(
        [
            (4, RUSSIA, "Battle", "Tanks", "T-64", 4, 1, 1, 0, 0, 0, 2),
            (4, RUSSIA, "Battle", "Tanks", None, 1, 1, 0, 0, 0, 0, 0),
            (3, RUSSIA, "Battle", "Tanks", None, *grand_totals),
            (2, RUSSIA, "Battle", None, None, *grand_totals),
            (1, RUSSIA, None, None, None, *grand_totals),
            (0, None, None, None, None, *grand_totals),
        ]
    )
    assert analytics.loss_rollup(spark, archive()).collect() == [
        (0, *[None] * 4, *[0] * 7)
    ]


def test_daily_series_zero_fills_gaps_and_excludes_invalid_facts(spark, archive):
    start = date(2022, 2, 24)
    dated_facts = [
        make_fact(event_date=start + timedelta(offset))
        for offset in (-1, 0, 0, 3, 7, 8)
    ]
    invalid_facts = [make_fact(), make_fact(impacted_side_id=99, event_date=start)]
    source = archive(
        countries_orgs=COUNTRIES, daily_losses_log=dated_facts + invalid_facts
    )
    units = [2, 0, 0, 1, 0, 0, 0, 1]
    running_totals = [2, 2, 2, 3, 3, 3, 3, 4]
    rolling_means = [2, 2 / 2, 2 / 3, 3 / 4, 3 / 5, 3 / 6, 3 / 7, 2 / 7]
    assert collect_multiset(
        analytics.daily_loss_series(spark, source, as_of=start + timedelta(7))
    ) == to_multiset(
        (RUSSIA, start + timedelta(offset), *metrics)
        for offset, metrics in enumerate(zip(units, running_totals, rolling_means))
    )


def test_monthly_completeness_increases_with_late_arriving_facts(spark, archive):
    may, june, july = (date(2022, month, 1) for month in (5, 6, 7))
    may_facts = [
        make_fact(event_date=date(2022, 5, 31), loaded_at=at(hours))
        for hours in (-1, 0, 719, 720)
    ]
    future_dated_fact = make_fact(impacted_side_id=None, event_date=date(2022, 7, 9))
    source = archive(
        countries_orgs=COUNTRIES,
        daily_losses_log=[*may_facts, future_dated_fact, make_fact()],
    )
    assert collect_multiset(
        analytics.monthly_restatements(spark, source)
    ) == to_multiset(
        [
            (RUSSIA, may, may, 1, 1, 0.25),
            (RUSSIA, may, june, 2, 3, 0.75),
            (RUSSIA, may, july, 1, 4, 1.0),
            (None, july, june, 1, 1, 1.0),
        ]
    )
