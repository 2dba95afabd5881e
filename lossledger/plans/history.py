"""Jobs that track changes to listings and outcomes over time."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from lossledger.operators import history, pages
from lossledger.operators.analytics import with_share
from lossledger.operators.entries import resolve_entries
from lossledger.operators.skew import spread
from lossledger.plans.extraction import read_archived_links, read_archived_targets
from lossledger.sources.archive import Archive
from lossledger.sources.batch_table import BatchTable
from lossledger.sources.warehouse import ParquetWarehouse
from lossledger.storage import Output, stage


def newest_links(archive: Archive) -> DataFrame:
    """Return the entries in each listing's latest usable snapshot, with unresolved links."""
    return history.get_latest_usable_links(
        archive.listing_pages(), archive.table("correction_rules")
    )


def current_entries(
    spark: SparkSession, source: str, *, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Upsert each listing's latest snapshot into ``current_entries`` and return the table.

    Pages are merged in arrival order in ``instalments`` batches, each committed separately so that an
    interrupted run keeps its progress. A listing's rows are replaced together, and only by a newer,
    non-empty snapshot. Pages no newer than the stored snapshot are filtered out before parsing.
    """
    archive = Archive(spark, source)
    table = BatchTable(
        spark,
        posixpath.join(Output(spark, output).root, "current_entries"),
        keys=["url"],
    )
    targets = stage(read_archived_targets(archive), "landing-targets")
    for batch_id, batch_pages in enumerate(
        archive.instalments("listing_pages", instalments), table.next_batch()
    ):
        incoming_pages = spread(batch_pages, "page_id")
        new_pages = (
            history.filter_new_pages(incoming_pages, table.read())
            if batch_id
            else incoming_pages
        )
        links = history.get_latest_usable_links(
            new_pages, archive.table("correction_rules")
        )
        table.write(resolve_entries(links, targets), batch_id)
    return table.read()


def snapshot_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the losses added, removed or changed between consecutive snapshots."""
    return history.diff_snapshots(*_load_entries_and_snapshots(Archive(spark, source)))


def entry_history(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Compute the validity intervals of each entry in each listing. Writes ``entry_history``."""
    events = stage(
        history.entry_events(*_load_entries_and_snapshots(Archive(spark, source))),
        "entry-events",
    )
    return Output(spark, output).table("entry_history", history.entry_history(events))


def headline_trend(spark: SparkSession, source: str) -> DataFrame:
    """Track each listing's reported total per side across snapshots."""
    return history.headline_trend(
        stage(pages.headlines(Archive(spark, source).listing_pages()), "headlines")
    )


def current_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Identify which outcomes in the fact table are current and which were superseded by a later load."""
    return history.with_superseded_time(_load_logged_outcomes(spark, source))


def outcome_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count transitions between outcomes in the fact table and measure how long they took."""
    transitions = stage(
        history.outcome_transitions(_load_logged_outcomes(spark, source)), "transitions"
    )
    return with_share(transitions, ["from_outcome"], "transitions")


def _load_entries_and_snapshots(archive: Archive) -> tuple[DataFrame, DataFrame]:
    entries = stage(
        read_archived_links(archive).drop("equipment_type", "action_label", "producer"),
        "entries",
    )
    return entries, stage(history.build_snapshot_sequence(entries), "snapshots")


def _load_logged_outcomes(spark: SparkSession, source: str) -> DataFrame:
    return stage(history.logged_outcomes(ParquetWarehouse(spark, source)), "outcomes")
