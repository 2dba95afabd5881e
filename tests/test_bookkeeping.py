"""Tests for the key index and processed-page tracking. Files that must not be read are deliberately corrupted."""

import os
import re
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest

from lossledger.bookkeeping import key_index
from lossledger.bookkeeping.key_index import KeyIndex
from lossledger.plans.warehouse import backfill_fact_dates
from lossledger.schemas import CATEGORIES, FACTS, MODELS, SCHEMAS
from lossledger.sources.warehouse import ParquetWarehouse
from tests.support import COUNTRIES, at, make_fact, item, listing, write_table

WAREHOUSE_ROWS = {
    "countries_orgs": COUNTRIES,
    "equipment_categories": [(1, "Battle", "Tanks")],
    "equipment_types": [(1, 1, "T-1", 3)],
    "daily_losses_log": [make_fact()],
}


def key(link, model="t1"):
    return f"russianfederationtanks{model}{link}jpgdestroyed"


def page(page_id, *links, **options):
    anchors = ((f"{link}.jpg", "1, destroyed") for link in links)
    return page_id, "u", at(page_id), listing(item("T-1", *anchors), **options)


def found(index, *keys, kind="entry_key"):
    lookup_df = index.warehouse.spark.createDataFrame(
        pa.table({kind: pa.array(keys, pa.string())})
    )
    return sorted(row[0] for row in index.already_logged(lookup_df, kind).collect())


def append(warehouse, *facts):
    return warehouse.append(
        FACTS, warehouse.spark.createDataFrame(facts, SCHEMAS[FACTS]).coalesce(1)
    )


@contextmanager
def corrupted(files):
    """Temporarily overwrite files with zeros, preserving their size and modification time."""
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}
    assert originals

    def overwrite_files(transform):
        for file, (content, mtime_ns) in originals.items():
            file.write_bytes(transform(content))
            os.utime(file, ns=(mtime_ns, mtime_ns))

    overwrite_files(lambda content: bytes(len(content)))
    yield
    overwrite_files(bytes)


def list_fact_files(source):
    return list(Path(source, f"{FACTS}.parquet").glob("*.parquet"))


@pytest.fixture
def warehouse(spark, archive):
    facts = [make_fact(source_link_original=f"{n}.jpg") for n in range(40)] * 2
    edge_cases = [
        make_fact(impact_type=None),
        make_fact(source_link_original=None),
        make_fact(equipment_category=70, equipment_type=90),
    ]
    parquet_warehouse = ParquetWarehouse(
        spark, archive(**WAREHOUSE_ROWS | {FACTS: facts + edge_cases})
    )
    parquet_warehouse.recover()
    return parquet_warehouse


def test_small_lookup_prunes_buckets_and_skips_fact_files(warehouse, monkeypatch):
    monkeypatch.setattr(key_index, "FACTS_PER_BUCKET", 10)
    buckets = {
        row.key: row.bucket for row in KeyIndex(warehouse).catch_up().keys().collect()
    }
    other_bucket_files = [
        file
        for file in Path(warehouse.books).glob("keys-*/*/*/*.parquet")
        if not re.search(
            f"kind=entry_key/bucket=({buckets[key(3)]}|{buckets[key(7)]})/", str(file)
        )
    ]
    assert len(other_bucket_files) > 12
    with corrupted(list_fact_files(warehouse.root)):
        index = KeyIndex(warehouse)
        with corrupted(other_bucket_files):
            assert found(index, key(3), key(7), key(7)) == [key(3), key(7)]
            assert found(index) == []
        assert index.highest_ids() == {CATEGORIES: 70, MODELS: 90}
        assert found(index, key("a"), None) == []
        assert found(index, key("a")[:-9], kind="loss_key") == [key("a")[:-9]]
        monkeypatch.setattr(key_index, "MAX_PROBES", 5)
        assert found(index, *map(key, range(30, 50))) == sorted(map(key, range(30, 40)))


def test_unindexed_files_are_scanned_and_segments_are_compacted(warehouse):
    index = KeyIndex(warehouse).catch_up()
    with corrupted(list_fact_files(warehouse.root)):
        append(
            warehouse,
            make_fact(source_link_original="new.jpg"),
            make_fact(equipment_type=95),
        )
        lagging_index = KeyIndex(warehouse)
        assert found(lagging_index, key(1), key("new"), key("never")) == [
            key(1),
            key("new"),
        ]
        assert lagging_index.highest_ids() == {CATEGORIES: 70, MODELS: 95}
        for link in "xyz":
            index.catch_up(
                append(warehouse, make_fact(source_link_original=f"{link}.jpg"))
            )
        assert [segment.facts for segment in KeyIndex(warehouse).segments] == [83, 5]
        assert found(index, *map(key, [1, "new", *"wxyz"])) == list(
            map(key, [1, "new", *"xyz"])
        )
    assert len(list(Path(warehouse.books).glob("keys-*"))) == 2


@pytest.mark.parametrize(
    ("table", "rows", "expected"),
    [
        (MODELS, [(1, 1, "T-2", 3)], [key(1, "t2")]),
        (FACTS, [make_fact(source_link_original="new.jpg")], [key("new")]),
        (FACTS, [], []),
    ],
    ids=["renamed model", "rewritten log", "emptied log"],
)
def test_stale_index_is_invalidated_and_rebuilt(
    spark, warehouse, table, rows, expected
):
    KeyIndex(warehouse).catch_up()
    warehouse.replace(table, spark.createDataFrame(rows, SCHEMAS[table]))
    lookup_keys = (key(1), key(1, "t2"), key("new"))
    index = KeyIndex(warehouse)
    assert not index.segments and found(index, *lookup_keys) == expected
    index.catch_up()
    reopened_index = KeyIndex(warehouse)
    assert reopened_index.segments and found(reopened_index, *lookup_keys) == expected


def test_rebuilding_valid_or_missing_index_reports_no_errors_and_leaves_one_segment(
    warehouse,
):
    assert KeyIndex(warehouse).rebuild().isEmpty()
    index = KeyIndex(warehouse).catch_up(
        append(warehouse, make_fact(source_link_original="1.jpg"))
    )
    assert len(index.segments) == 2 and index.rebuild().isEmpty()
    assert [segment.facts for segment in KeyIndex(warehouse).segments] == [84]


def test_detects_late_arriving_file_with_old_mtime(warehouse):
    writer_index = KeyIndex(warehouse).catch_up()
    late_file = Path(warehouse.root, f"{FACTS}.parquet", "late.parquet")
    write_table(late_file, FACTS, [make_fact(source_link_original="z.jpg")])
    os.utime(late_file, (1_000, 1_000))
    assert found(KeyIndex(warehouse), key("z")) == [key("z")]
    writer_index.catch_up(append(warehouse, *[make_fact()] * 50))
    with corrupted(list_fact_files(warehouse.root)):
        assert found(KeyIndex(warehouse), key("z")) == [key("z")]
