"""Tests on two listings over five days, a loss log and two legacy files, with hand-computed expected results."""

import pytest

from lossledger.plans import analytics, history, legacy, load_steps, warehouse
from tests.support import (
    COUNTRIES,
    RUSSIA,
    UKRAINE,
    at,
    to_multiset,
    make_fact,
    item,
    listing,
    collect_multiset,
    write_tables,
)
from tests.test_legacy import HEADER, lines

INITIAL_LINKS = [
    ("a.jpg", "1, destroyed"),
    ("b.jpg", "2, abandoned"),
    ("c.jpg", "3, damaged"),
]
UPDATED_LINKS = [("a.jpg", "1 and 4, destroyed"), ("b.jpg", "2, captured")]
VAN_LISTING = listing(
    item("Van", ("d.jpg", "1, lost")), side="Ukraine", category="Radars"
)
WAREHOUSE_ROWS = {
    "countries_orgs": COUNTRIES,
    "equipment_categories": [(1, "Battle", "Tanks")],
    "equipment_types": [(1, 1, "T-64", None)],
}


def logged(link, outcome, hours=0):
    return make_fact(
        source_link_original=link, impact_type=outcome, loaded_at=at(hours)
    )


def key(link_stem, outcome=""):
    return f"russianfederationtankst64{link_stem}jpg{outcome}"


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("history"),
        **WAREHOUSE_ROWS,
        listing_pages=[
            (1, "east", at(0), listing(item("T-64", *INITIAL_LINKS), total=3)),
            (2, "east", at(24), None),
            (4, "east", at(49), listing(item("T-64", *UPDATED_LINKS), total=5)),
            (
                3,
                "east",
                at(72),
                listing(item("T-64", *UPDATED_LINKS, INITIAL_LINKS[2]), total=4),
            ),
            (5, "east", at(96), "<p>Gone</p>"),
            (6, "west", at(1), listing(item("T-64", INITIAL_LINKS[0])) + VAN_LISTING),
        ],
        daily_losses_log=[
            logged("a.jpg", "Destroyed"),
            *[logged("b.jpg", "Abandoned")] * 2,
            logged("B.jpg", "Captured", 36),
            logged("e.jpg", "Abandoned"),
            logged("e.jpg", "Destroyed", 24),
            logged("e.jpg", "Destroyed", 48),
            logged("f.jpg", "Abandoned"),
            logged("f.jpg", "Captured", 60),
            make_fact(equipment_type=99),
        ],
        legacy_csv_lines=lines(
            {
                "one": [
                    HEADER,
                    *["tanks,t-64,,Russia,Sunk,a.jpg"] * 2,
                    "tanks,t-72,Soviet Union,Russia,Sunk,x.jpg",
                ],
                "two": [
                    HEADER,
                    "tanks,T 72,soviet union,Russia,Captured,x.jpg",
                    "radars,Owl,Italy,Ukraine,Sunk,y.jpg",
                ],
            }
        ),
    )


def test_losses_by_side_uses_latest_valid_snapshot_per_listing(spark, source):
    assert collect_multiset(analytics.losses_by_side(spark, source)) == to_multiset(
        [
            (RUSSIA, "Battle", "Destroyed", 2, 3, 2),
            (RUSSIA, "Battle", "Captured", 1, 1, 1),
            (RUSSIA, "Battle", "Damaged", 1, 1, 1),
            (UKRAINE, "Communication", "1, lost", 1, 1, 1),
        ]
    )


def test_snapshot_changes_skip_failed_fetches(spark, source):
    assert collect_multiset(history.snapshot_changes(spark, source)) == to_multiset(
        [
            (4, key("a"), "east", 1, "changed", ["Destroyed"], ["Destroyed"], 1, 2),
            (4, key("b"), "east", 1, "changed", ["Abandoned"], ["Captured"], 1, 1),
            (4, key("c"), "east", 1, "removed", ["Damaged"], None, 1, None),
            (3, key("c"), "east", 4, "added", None, ["Damaged"], None, 1),
        ]
    )


def test_readded_entry_has_two_non_overlapping_validity_periods(spark, source):
    assert collect_multiset(history.entry_history(spark, source)) == to_multiset(
        [
            (1, key("a", "destroyed"), "east", at(0), None, 3, 2),
            (1, key("b", "abandoned"), "east", at(0), at(49), 1, 1),
            (4, key("b", "captured"), "east", at(49), None, 2, 1),
            (1, key("c", "damaged"), "east", at(0), at(49), 1, 1),
            (3, key("c", "damaged"), "east", at(72), None, 1, 1),
            (6, key("a", "destroyed"), "west", at(1), None, 1, 1),
            (6, "ukraineradarsvandjpg1lost", "west", at(1), None, 1, 1),
        ]
    )


def test_headline_trend_reports_downward_revision(spark, source):
    assert collect_multiset(history.headline_trend(spark, source)) == to_multiset(
        [
            (1, RUSSIA, "east", at(0), 3, None, None),
            (4, RUSSIA, "east", at(49), 5, 2, 2),
            (3, RUSSIA, "east", at(72), 4, -1, 1),
            (6, RUSSIA, "west", at(1), 1, None, None),
            (6, UKRAINE, "west", at(1), 1, None, None),
        ]
    )


def test_logged_keys_are_normalized_and_exclude_orphaned_facts(spark, source):
    assert collect_multiset(warehouse.logged_keys(spark, source)) == to_multiset(
        [
            (key("a", "destroyed"), 1, at(0)),
            (key("b", "abandoned"), 2, at(0)),
            (key("b", "captured"), 1, at(36)),
            (key("e", "abandoned"), 1, at(0)),
            (key("e", "destroyed"), 2, at(24)),
            (key("f", "abandoned"), 1, at(0)),
            (key("f", "captured"), 1, at(60)),
        ]
    )
    expected_by_loss = [
        (key("a"), 1, at(0)),
        (key("b"), 3, at(0)),
        (key("e"), 3, at(0)),
        (key("f"), 2, at(0)),
    ]
    assert collect_multiset(
        load_steps.distinct_logged_keys(spark, source)
    ) == to_multiset(expected_by_loss)


def test_detects_unit_count_mismatches_and_match_key_collisions(spark, source):
    assert warehouse.missed_units(spark, source).collect() == [
        (key("a", "destroyed"), 2, 1, 1)
    ]
    assert warehouse.match_key_collisions(spark, source).collect() == [
        (key("b", "captured"), ["B.jpg", "b.jpg"], 2, 1)
    ]


def test_every_loss_has_a_current_outcome(spark, source):
    assert collect_multiset(history.current_outcomes(spark, source)) == to_multiset(
        [
            (key("a"), at(0), "Destroyed", 1, None, True),
            (key("b"), at(0), "Abandoned", 2, at(36), False),
            (key("b"), at(36), "Captured", 1, None, True),
            (key("e"), at(0), "Abandoned", 1, at(24), False),
            (key("e"), at(24), "Destroyed", 1, at(48), False),
            (key("e"), at(48), "Destroyed", 1, None, True),
            (key("f"), at(0), "Abandoned", 1, at(60), False),
            (key("f"), at(60), "Captured", 1, None, True),
        ]
    )


def test_transitions_are_not_weighted_by_units_and_shares_sum_to_one(spark, source):
    expected = [
        ("Abandoned", "Captured", 2, 2.0, 2 / 3),
        ("Abandoned", "Destroyed", 1, 1.0, 1 / 3),
    ]
    assert collect_multiset(history.outcome_transitions(spark, source)) == to_multiset(
        expected
    )


def test_compare_sources_counts_losses_by_source_overlap(spark, source):
    assert collect_multiset(warehouse.compare_sources(spark, source)) == to_multiset(
        [
            (True, True, True, 1, 2, 1),
            (True, False, True, 1, 0, 3),
            (True, False, False, 2, 0, 0),
            (False, True, False, 2, 3, 0),
            (False, False, True, 2, 0, 5),
        ]
    )


def test_detects_new_dimension_members_and_entries_in_legacy_files(spark, source):
    assert collect_multiset(legacy.new_models_legacy(spark, source)) == to_multiset(
        [
            ("tankst72ussr", "Tanks", "T 72", "USSR", 2, True),
            ("radarsowlitaly", "Radars", "Owl", "Italy", 1, False),
        ]
    )
    assert collect_multiset(load_steps.count_new_members(spark, source)) == to_multiset(
        [
            ("equipment_categories", "radarscommunication", 1),
            ("equipment_types", "tankst72ussr", 2),
            ("equipment_types", "radarsowlitaly", 1),
        ]
    )
    assert collect_multiset(
        load_steps.new_entries_legacy(spark, source)
    ) == to_multiset(
        [
            ("one", 3, "russianfederationtankst72xjpg", "Sunk"),
            ("two", 2, "ukraineradarsowlyjpg", "Sunk"),
        ]
    )


def test_totals_are_restated_except_for_malformed_pages(spark, archive, tmp_path):
    missing_link = ("h.jpg", "1, destroyed")
    source = archive(
        **WAREHOUSE_ROWS,
        listing_pages=[
            (1, "east", at(0), listing(item("T-64", *INITIAL_LINKS, missing_link))),
            (2, "east", at(1), listing(item("T-64", *UPDATED_LINKS))),
            (3, "west", at(0), listing(item("T-64", missing_link))),
            (4, "west", at(1), f"{VAN_LISTING}<ul><li>cut off"),
        ],
        daily_losses_log=[
            *(
                logged(link, "Destroyed")
                for link in ("a.jpg", "h.jpg", "never-listed.jpg")
            ),
            logged("b.jpg", "Abandoned"),
            logged("c.jpg", "damaged"),
            logged("c.jpg", "Damaged"),
            make_fact(impacted_side_id=None),
        ],
    )
    assert collect_multiset(
        warehouse.restate_totals(spark, source, output=str(tmp_path))
    ) == to_multiset(
        [
            (RUSSIA, "Tanks", "Destroyed", 3, 0, 0, 1, 4),
            (RUSSIA, "Tanks", "Abandoned", 1, 0, -1, 0, 0),
            (RUSSIA, "Tanks", "Damaged", 1, -2, 0, 0, -1),
            (RUSSIA, "Tanks", "damaged", 1, 0, 0, 0, 1),
            (None, "Tanks", "Destroyed", 1, 0, 0, 0, 1),
        ]
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/adjustments.parquet"),
        "entry_key",
        "reason",
        "adjustment",
    ) == to_multiset(
        [
            (key("a", "destroyed"), "recounted", 1),
            (key("b", "abandoned"), "superseded", -1),
            (key("c", "damaged"), "withdrawn", -2),
        ]
    )
