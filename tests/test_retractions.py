from pathlib import Path

import pytest

from lossledger.plans.recovery import SimulatedCrash
from lossledger.plans.warehouse import retract_dropped_facts
from lossledger.schemas import FACTS
from lossledger.sources.warehouse import ParquetWarehouse
from lossledger.storage import FileSystem
from tests.support import (
    COUNTRIES,
    RUSSIA,
    at,
    to_multiset,
    make_fact,
    item,
    listing,
    collect_multiset,
    write_table,
)

RETRACTED_FACTS = [
    make_fact(),
    make_fact(),
    make_fact(conflict_id=2, source_name="csv"),
]
RETAINED_FACTS = [
    make_fact(impact_type="Sunk"),
    make_fact(impact_type=None),
    make_fact(equipment_type=None),
    *(
        make_fact(source_link_original=link)
        for link in ("A.JPG", "respelt.jpg", "patched.jpg", "unlisted.jpg", None)
    ),
]
EXPECTED_AUDIT_ROWS = to_multiset(
    (3, "russianfederationtankst1ajpgdestroyed", *row) for row in RETRACTED_FACTS
)


@pytest.fixture
def source(archive):
    def make_links(*names):
        return [(f"{name}.jpg", "1, destroyed") for name in names]

    pages = [listing(item("T-1", *make_links("a", "a", "respelt", "patched")))] * 2
    pages.append(listing(item("T 1", *make_links("respelt"))))
    drop_rules = {5: "a", 3: "a", 6: "respelt", 7: "unlisted"}
    return archive(
        listing_pages=[
            (page_id, "u", at(page_id), page) for page_id, page in enumerate(pages)
        ],
        correction_rules=[
            (
                1,
                "patch",
                "Tanks",
                "t-1",
                "1, destroyed",
                "patched.jpg",
                RUSSIA,
                "2, destroyed",
            )
        ]
        + [
            (rule_id, "drop", "Tanks", "t-1", None, f"{name}.jpg", RUSSIA, None)
            for rule_id, name in drop_rules.items()
        ],
        countries_orgs=COUNTRIES,
        equipment_categories=[(1, "Battle", "Tanks")],
        equipment_types=[(1, 1, "T-1", 3)],
        daily_losses_log=RETRACTED_FACTS + RETAINED_FACTS,
    )


def test_fact_is_retracted_only_if_all_source_entries_are_dropped(spark, source):
    assert collect_multiset(retract_dropped_facts(spark, source)) == EXPECTED_AUDIT_ROWS
    assert collect_multiset(ParquetWarehouse(spark, source).facts) == to_multiset(
        RETRACTED_FACTS + RETAINED_FACTS
    )


@pytest.mark.parametrize(
    ("step", "survived_calls"),
    [("mark_committed", 0), ("move", 0), ("move", 2), ("move", 3)],
)
def test_retraction_recovers_from_crash_without_data_loss_or_duplicates(
    spark, source, monkeypatch, step, survived_calls
):
    warehouse = ParquetWarehouse(spark, source)
    warehouse.recover()
    write_table(
        untouched_file := Path(source, f"{FACTS}.parquet", "untouched.parquet"),
        FACTS,
        RETAINED_FACTS,
    )
    original_method = getattr(FileSystem, step)
    allowed_calls = iter(range(survived_calls))

    def crash_after_allowed_calls(*args):
        if next(allowed_calls, None) is None:
            raise SimulatedCrash(step)
        original_method(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, step, crash_after_allowed_calls)
        retract_dropped_facts(spark, source, warehouse=source)
    committed = step == "move"
    assert collect_multiset(warehouse.facts) == to_multiset(
        RETAINED_FACTS * 2 + RETRACTED_FACTS * (not committed)
    )
    assert (
        not committed
        or collect_multiset(warehouse.read_audit("retracted_facts"))
        == EXPECTED_AUDIT_ROWS
    )

    assert retract_dropped_facts(spark, source, warehouse=source).isEmpty() == committed
    assert collect_multiset(
        spark.read.parquet(f"{source}/{FACTS}.parquet")
    ) == to_multiset(RETAINED_FACTS * 2)
    assert (
        collect_multiset(spark.read.parquet(f"{source}/retracted_facts.parquet"))
        == EXPECTED_AUDIT_ROWS
    )
    assert untouched_file.exists()
