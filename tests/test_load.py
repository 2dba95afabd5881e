from datetime import date
from pathlib import Path

import pytest
from lossledger.plans import load_steps
from lossledger.plans import warehouse as repairs
from lossledger.plans.recovery import (
    SimulatedCrash,
    FaultInjectingWarehouse,
    resume_load,
)
from lossledger.schemas import FACTS, SCHEMAS
from lossledger.sources.warehouse import ParquetWarehouse
from lossledger.storage import FileSystem
from tests.support import (
    COUNTRIES,
    at,
    to_multiset,
    make_fact,
    item,
    listing,
    collect_multiset,
    write_table,
)

WAREHOUSE_ROWS = {
    "countries_orgs": COUNTRIES,
    "equipment_categories": [(1, "Battle", "Tanks"), (2, "Battle", "Tanks")],
    "equipment_types": [(1, 1, "T-64Bv", 3), (2, 2, "t64bv", 9), (3, 1, "T-1", 2)],
    "daily_losses_log": [make_fact()],
}


def counts(spark, output):
    return dict(spark.read.parquet(f"{output}/load_counts.parquet").collect())


def test_surrogate_ids_are_unique_when_new_models_outnumber_hash_buckets(
    spark, archive
):
    page = listing(*(item(f"M-{number}", ("a.jpg", "1")) for number in range(3_000)))
    source = archive(**WAREHOUSE_ROWS, listing_pages=[(1, "u", at(0), page)])
    ids = [row.id for row in load_steps.assign_surrogate_ids(spark, source).collect()]
    assert len(set(ids)) == 3_000
    assert min(ids) > 3


def test_partially_published_append_is_fully_readable_and_completed_on_recovery(
    spark, archive
):
    source = archive(**WAREHOUSE_ROWS)
    ParquetWarehouse(spark, source).recover()
    new_facts_df = spark.createDataFrame(
        [make_fact(source_link_original="new.jpg")] * 100, SCHEMAS[FACTS]
    )
    with pytest.raises(SimulatedCrash):
        FaultInjectingWarehouse(spark, source, FACTS).append(FACTS, new_facts_df)
    restarted_warehouse = ParquetWarehouse(spark, source)
    facts_path = f"{source}/{FACTS}.parquet"
    expected = {("a.jpg",): 1, ("new.jpg",): 100}
    assert (
        0
        < spark.read.parquet(facts_path)
        .filter("source_link_original = 'new.jpg'")
        .count()
        < 100
    )
    assert (
        collect_multiset(restarted_warehouse.facts, "source_link_original") == expected
    )
    restarted_warehouse.recover()
    assert (
        collect_multiset(spark.read.parquet(facts_path), "source_link_original")
        == expected
    )


@pytest.mark.parametrize(
    ("step", "survived_calls"),
    [("mark_committed", 0), ("move", 0), ("move", 1), ("move", 3)],
)
def test_backfill_recovers_from_crash_without_data_loss_or_duplicates(
    spark, archive, monkeypatch, step, survived_calls
):
    unchanged_facts = [
        make_fact(event_date=date(2022, 3, 1)),
        make_fact(source_link_final=None),
        make_fact(source_link_final="b.jpg"),
    ]
    source = archive(
        daily_losses_log=[make_fact(), make_fact(), *unchanged_facts],
        ocr_texts=[("a.jpg", 1, at(0), "2.4.22")],
    )
    ParquetWarehouse(spark, source).recover()
    untouched_file = Path(source, f"{FACTS}.parquet", "un touched.parquet")
    write_table(untouched_file, FACTS, unchanged_facts)
    write_table(untouched_file.with_name("also touched.parquet"), FACTS, [make_fact()])
    original_method = getattr(FileSystem, step)
    allowed_calls = iter(range(survived_calls))

    def crash_after_allowed_calls(*args):
        if next(allowed_calls, None) is None:
            raise SimulatedCrash(step)
        original_method(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, step, crash_after_allowed_calls)
        repairs.backfill_fact_dates(spark, source, warehouse=source)
    assert ParquetWarehouse(spark, source).facts.count() == 9
    retry_df = repairs.backfill_fact_dates(spark, source, warehouse=source)
    assert retry_df.isEmpty() == (step == "move")
    assert collect_multiset(ParquetWarehouse(spark, source).facts) == to_multiset(
        [make_fact(event_date=date(2022, 4, 2))] * 3 + unchanged_facts * 2
    )
    assert untouched_file.exists()


def test_merging_duplicate_models_updates_fact_foreign_keys(spark, archive):
    source = archive(
        **{
            **WAREHOUSE_ROWS,
            "daily_losses_log": [
                make_fact(equipment_type=model_id)
                for model_id in (1, 2, 2, 3, 99, None)
            ],
        }
    )
    merged_df = repairs.merge_duplicate_models(spark, source, warehouse=source)
    assert merged_df.collect() == [(2, "t64bv", 1, "T-64Bv", 2)]
    warehouse = ParquetWarehouse(spark, source)
    assert collect_multiset(warehouse.facts) == to_multiset(
        make_fact(equipment_type=model_id) for model_id in (1, 1, 1, 3, 99, None)
    )
    assert collect_multiset(warehouse.models, "id") == to_multiset([(1,), (3,)])
    assert repairs.merge_duplicate_models(spark, source, warehouse=source).isEmpty()


def test_invalid_rows_are_written_with_failed_check_names(spark, archive, tmp_path):
    invalid_fact = make_fact(
        impacted_side_id=None, equipment_category=2, event_date=date(2021, 1, 1)
    )
    source = archive(
        **{
            **WAREHOUSE_ROWS,
            "daily_losses_log": [make_fact(), invalid_fact, invalid_fact],
        }
    )
    assert (
        repairs.warehouse_integrity(spark, source, output=str(tmp_path)).count() == 11
    )
    violations_df = spark.read.parquet(
        f"{tmp_path}/daily_losses_log_violations.parquet"
    )
    assert collect_multiset(violations_df) == {
        (*invalid_fact, ("fact_side", "fact_category_mismatch", "fact_date")): 2
    }
