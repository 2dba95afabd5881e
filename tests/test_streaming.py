import itertools
import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from lossledger.cli import find_module_jobs
from lossledger.plans import streams
from lossledger.plans.sql import statement
from lossledger.schemas import SCHEMAS
from lossledger.sources.batch_table import BatchTable
from lossledger.sources.warehouse import ParquetWarehouse
from lossledger.streaming import jobs
from lossledger.streaming.inbox import Inbox
from tests.support import (
    COUNTRIES,
    RUSSIA,
    SAMPLE_TABLES,
    at,
    to_multiset,
    make_fact,
    item,
    listing,
    collect_multiset,
    run_duckdb_query,
    write_table,
)


@pytest.fixture
def arrive(tmp_path):
    """Return a function that writes rows to the inbox and returns the job options for reading them."""
    file_ids = itertools.count()

    def write_to_inbox(**tables):
        for table, rows in tables.items():
            write_table(
                tmp_path / "inbox" / table / f"{next(file_ids)}.parquet", table, rows
            )
        return {"inbox": str(tmp_path / "inbox"), "output": str(tmp_path / "output")}

    return write_to_inbox


@pytest.fixture
def crash(monkeypatch):
    """Return a function that runs a job and fails it after a batch is written but before the checkpoint commit."""

    def run_with_failure(job, *args, **options):
        original_write = BatchTable.write

        def write_then_fail(*write_args):
            original_write(*write_args)
            raise RuntimeError("planned crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="planned crash"
        ):
            patch.setattr(BatchTable, "write", write_then_fail)
            job(*args, **options)

    return run_with_failure


def test_picture_date_handles_out_of_order_evidence(spark, archive, arrive):
    source = archive()

    def process_batch(**tables):
        (row,) = streams.stream_date_pictures(
            spark, source, **arrive(**tables)
        ).collect()
        return row.attempt, row.event_date.day

    assert process_batch(link_headers=[("a", at(0), "6 Apr 2022")]) == (6, 6)
    assert process_batch(
        ocr_texts=[("a", 3, at(9), "3.4.22"), ("a", 1, at(5), "1.4.22")]
    ) == (1, 1)
    assert process_batch(ocr_texts=[("a", 1, at(6), None)]) == (3, 3)
    assert process_batch(ocr_texts=[("a", 1, at(-2_000), "9.4.22")]) == (3, 3)


def test_ocr_calls_are_deduplicated_across_batches_and_crashes(
    spark, archive, arrive, crash
):
    source = archive()
    ocr_call = ("a", 1, at(0), "1.4.22")
    crash(
        streams.stream_ocr_health,
        spark,
        source,
        **arrive(ocr_texts=[ocr_call, ocr_call]),
    )
    health_df = streams.stream_ocr_health(
        spark, source, **arrive(ocr_texts=[ocr_call, ("b", 1, at(1), None)])
    )
    assert health_df.collect() == [(date(2022, 6, 1), 1, 2, 1, 1, 0.5)]


@pytest.mark.parametrize("job", find_module_jobs(streams).values())
def test_empty_inbox_returns_empty_table(spark, archive, arrive, job):
    source = archive()
    result_df = job(spark, source, **arrive())
    assert (result_df.columns, collect_multiset(result_df)) == run_duckdb_query(
        statement(job.__name__), source
    )


def test_ocr_health_reads_files_with_old_mtime_and_uses_no_state_store(
    spark, archive, arrive, tmp_path
):
    source = archive()
    streams.stream_ocr_health(
        spark,
        source,
        **arrive(ocr_texts=[("a", 1, at(0), None), ("a", 1, at(24), None)]),
    )
    streams.stream_ocr_health(spark, source, **arrive(ocr_texts=[]))
    options = arrive(ocr_texts=[("b", 1, at(1), "1.4.22")])
    os.utime(tmp_path / "inbox" / "ocr_texts" / "2.parquet", (0, 0))
    # Day partitions that the batch does not affect are not re-read, so this corrupt file is never opened.
    (
        tmp_path / "output" / "ocr_calls" / "day=2022-06-02" / "damaged.parquet"
    ).write_text("not Parquet")
    health_df = streams.stream_ocr_health(spark, source, **options)
    assert collect_multiset(health_df, "day", "calls") == to_multiset(
        [(date(2022, 6, 1), 2), (date(2022, 6, 2), 1)]
    )
    assert not (tmp_path / "output" / "ocr_health.checkpoint" / "state").exists()


def test_upsert_handles_null_grouping_keys(spark, archive, arrive):
    source = archive(countries_orgs=COUNTRIES)
    day = date(2022, 6, 1)
    null_key_fact = make_fact(impacted_side_id=None, impact_type=None)
    on_time_options = arrive(
        daily_losses_log=[null_key_fact, make_fact(event_date=day, loaded_at=at(191))]
    )
    streams.stream_daily_losses(spark, source, **on_time_options)
    late_options = arrive(
        daily_losses_log=[null_key_fact, make_fact(event_date=day, loaded_at=at(192))]
    )
    assert collect_multiset(
        streams.stream_daily_losses(spark, source, **late_options)
    ) == to_multiset(
        [(None, None, None, 2, 0, at(0)), (RUSSIA, day, "Destroyed", 2, 1, at(192))]
    )


def test_replay_is_idempotent(spark, archive, tmp_path):
    source = archive(daily_losses_log=[make_fact()] * 5)
    for _ in range(2):
        assert (
            streams.stream_daily_losses(
                spark, source, output=str(tmp_path), instalments=2
            )
            .first()
            .units
            == 5
        )
    with pytest.raises(ValueError, match="another number of instalments"):
        streams.stream_daily_losses(spark, source, output=str(tmp_path), instalments=3)


def test_running_query_keeps_latest_total_when_older_page_arrives(spark, arrive):
    options = arrive()
    job = jobs.current_totals(Inbox(spark, options["inbox"]), options["output"])
    arrive(listing_pages=[(1, "u", at(5), listing(total=7)), (2, "u", at(6), None)])
    query = job.start(processingTime="200 milliseconds")
    try:
        query.processAllAvailable()
        late_df = spark.createDataFrame(
            [(3, "u", at(1), listing(total=9))], SCHEMAS["listing_pages"]
        )
        Inbox(spark, options["inbox"]).deliver("listing_pages", "late", late_df)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.table.read().collect() == [("u", RUSSIA, 1, at(5), 7, 9, 2)]


def test_retried_page_batch_does_not_duplicate_entries(spark, archive, arrive, crash):
    source = archive()
    options = arrive(
        listing_pages=[*SAMPLE_TABLES["listing_pages"], (2, "u", at(0), None)]
    )
    crash(streams.stream_extract_entries, spark, source, **options)
    assert streams.stream_extract_entries(spark, source, **options).count() == 4
    assert collect_multiset(
        BatchTable(spark, f"{options['output']}/quarantine").read(), "page_id"
    ) == {(2,): 1}


def test_streaming_load_uses_first_loadable_page(spark, archive, arrive, crash):
    def make_page(page_id, label, flag):
        return (
            page_id,
            "u",
            at(-page_id),
            listing(item("T-1", ("a.jpg", label), flag=flag)),
        )

    source = archive(countries_orgs=COUNTRIES)
    pages = [
        make_page(1, "1, sunk", "Italy"),
        make_page(2, "1 and 2, sunk", "Russia"),
        make_page(3, "1, 2 and 3, sunk", "Russia"),
    ]
    options = {"warehouse": source, **arrive(listing_pages=pages)}
    crash(streams.stream_incremental_load, spark, source, **options)
    assert [
        row[1:]
        for row in streams.stream_incremental_load(spark, source, **options).collect()
    ] == [(2, 2, None)]
    assert streams.stream_incremental_load(spark, source, **options).isEmpty()
    assert streams.stream_incremental_load(
        spark, source, warehouse=source, **arrive(listing_pages=pages)
    ).isEmpty()
    assert ParquetWarehouse(spark, source).facts.count() == 2


def test_compaction_keeps_latest_rows_per_key(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), ["key"], compact_every=2)
    expected = {}
    for batch_id in [0, 1, 2, 2, 3, 4, 5]:
        changes = {key: [(key, batch_id)] * 2 for key in (batch_id % 4, None)}
        table.write(
            spark.createDataFrame(sum(changes.values(), []), "key int, value int"),
            batch_id,
        )
        expected |= changes
    (tmp_path / "000000000006-changes-0000").mkdir()
    assert collect_multiset(table.read()) == to_multiset(sum(expected.values(), []))
    assert table.next_batch() == 6
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) <= 2
