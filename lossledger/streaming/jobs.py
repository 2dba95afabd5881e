"""The streaming jobs.

Evidence can arrive months late and must still be counted, so no job sets a watermark. Instead, state
is limited to a few values per key rather than full rows. Every sink is idempotent, so restarting
a job from its checkpoint neither loses nor duplicates rows.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lossledger.functions.dates import DateWindow
from lossledger.loading import load_entries
from lossledger.operators import analytics, dating, entries, history, pages
from lossledger.operators.reconcile import Provenance
from lossledger.operators.skew import get_shuffle_partitions, spread
from lossledger.sources.archive import Archive
from lossledger.sources.batch_table import BatchTable
from lossledger.sources.warehouse import Warehouse
from lossledger.storage import Scratch, stage
from lossledger.streaming.inbox import Inbox


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and output table.

    The number of state partitions is fixed permanently on the first start. It is ``state_partitions``
    if set, otherwise the session's shuffle partition count.
    """

    rows: DataFrame
    handle_batch: Callable[[DataFrame, int], None]
    table: BatchTable
    state_partitions: int | None = None

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query in the background from its checkpoint, e.g. with ``processingTime="1 minute"``."""
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(self.handle_batch)
            .trigger(**trigger)
        )
        conf = self.rows.sparkSession.conf
        original_partitions = get_shuffle_partitions(self.rows)
        # The query copies the session config on start, so the original value can be restored immediately.
        conf.set(
            "spark.sql.shuffle.partitions", self.state_partitions or original_partitions
        )
        try:
            return writer.option(
                "checkpointLocation", f"{self.table.root}.checkpoint"
            ).start()
        finally:
            conf.set("spark.sql.shuffle.partitions", original_partitions)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()


def extract_entries(inbox: Inbox, archive: Archive, output: str) -> StreamJob:
    """Append each incoming page's entries to ``entries`` and its parse errors to ``quarantine``."""
    targets_df = _load_landing_targets(archive)

    def parse_pages(batch_df: DataFrame) -> DataFrame:
        parsed_df = entries.correct(
            pages.extract_links_and_errors(batch_df), archive.table("correction_rules")
        )
        return entries.resolve_entries(parsed_df, targets_df)

    pages_df = inbox.stream("listing_pages")
    is_entry = F.isnotnull("link_pos")
    table = _open_batch_table(
        inbox,
        output,
        "entries",
        schema=parse_pages(pages_df).select(*entries.ENTRY_COLUMNS).schema,
    )
    quarantine = _open_batch_table(inbox, output, "quarantine")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(batch_df.sparkSession, "batch") as scratch:
            staged_df = scratch.stage(
                parse_pages(spread(batch_df, "page_id")), "parsed"
            )
            errors_df = staged_df.filter(~is_entry).select(
                "page_id", "url", "fetched_at", "block_pos", pages.parse_error_reason()
            )
            quarantine.write(errors_df, batch_id)
            table.write(
                staged_df.filter(is_entry).select(*entries.ENTRY_COLUMNS), batch_id
            )

    return StreamJob(pages_df, append_batch, table)


def load_warehouse(
    inbox: Inbox,
    archive: Archive,
    warehouse: Warehouse,
    output: str,
    window: DateWindow,
    post_host: str = dating.DEFAULT_POST_HOST,
    provenance: Callable[[], Provenance] = Provenance,
) -> StreamJob:
    """Load each micro-batch of pages into the warehouse. The job's output table is ``rejected_entries``.

    Each key is loaded from the first page, in arrival order, with a storable entry for it, so batch boundaries
    do not affect the result. The log itself records what is already loaded, so replaying a batch adds no rows.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_rejects(name: str, rejected_df: DataFrame) -> None:
            _open_batch_table(inbox, output, name).write(rejected_df, batch_id)

        links_df = entries.extract_corrected_links(
            spread(batch_df, "page_id"), archive.table("correction_rules")
        )
        inputs = links_df, archive.table("landing_pages"), archive.evidence()
        load_entries(
            *inputs,
            warehouse,
            write_rejects,
            provenance(),
            window,
            post_host,
            in_arrival_order=True,
        )

    return StreamJob(
        inbox.stream("listing_pages"),
        load_batch,
        _open_batch_table(inbox, output, "rejected_entries"),
    )


def date_pictures(inbox: Inbox, output: str, window: DateWindow) -> StreamJob:
    """Upsert each picture's best date into ``picture_dates``. State holds one fetch per attempt."""
    dates_df = dating.date_pictures(
        inbox.stream("ocr_texts"), inbox.stream("link_headers"), window
    )
    return _build_upsert_job(dates_df, inbox, output, "picture_dates", ["url"])


def daily_losses(inbox: Inbox, countries: DataFrame, output: str) -> StreamJob:
    """Upsert unit counts per side, day and outcome into ``daily_losses``."""
    counts_df = analytics.daily_losses(inbox.stream("daily_losses_log"), countries)
    return _build_upsert_job(
        counts_df, inbox, output, "daily_losses", ["side", "event_date", "impact_type"]
    )


def current_totals(inbox: Inbox, output: str) -> StreamJob:
    """Upsert each listing's latest and maximum reported total per side into ``current_totals``."""
    totals_df = history.current_totals(pages.headlines(inbox.stream("listing_pages")))
    return _build_upsert_job(
        totals_df, inbox, output, "current_totals", ["url", "country"]
    )


def ocr_health(inbox: Inbox, output: str, window: DateWindow) -> StreamJob:
    """Upsert OCR call, failure and hit counts per day and attempt into ``ocr_health``.

    A call can be redelivered at any time, so deduplicating in the stream would need unbounded state. Instead, calls
    are appended to ``ocr_calls``, partitioned by day and without their text, and each micro-batch re-aggregates the
    partitions it touches. The aggregation deduplicates calls, so appending a batch twice is also safe.
    """
    calls_path = posixpath.join(output, "ocr_calls")
    calls_df = dating.picture_dates(inbox.stream("ocr_texts"), window).select(
        "url",
        "attempt",
        "fetched_at",
        F.isnull("text").alias("failed"),
        F.isnotnull("event_date").alias("dated"),
        F.to_date("fetched_at").cast("string").alias("day"),
    )

    def compute_metrics(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy(F.to_date("fetched_at").alias("day"), "attempt")
            .agg(
                F.count("*").alias("calls"),
                F.count_if("failed").alias("failed"),
                F.count_if("dated").alias("dated"),
                (F.count_if("dated") / F.count("*")).alias("hit_rate"),
            )
        )

    table = _open_batch_table(
        inbox,
        output,
        "ocr_health",
        ["day", "attempt"],
        compute_metrics(calls_df).schema,
    )

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        rebalanced_df = batch_df.hint("rebalance", "day").observe(
            observation, F.collect_set("day").alias("days")
        )
        rebalanced_df.write.mode("append").partitionBy("day").parquet(calls_path)
        partition_paths = (
            posixpath.join(calls_path, f"day={day}") for day in observation.get["days"]
        )
        table.write(
            compute_metrics(
                batch_df.sparkSession.read.schema(calls_df.drop("day").schema).parquet(
                    *partition_paths
                )
            ),
            batch_id,
        )

    return StreamJob(calls_df, update_metrics, table)


def _load_landing_targets(archive: Archive) -> DataFrame:
    """Parse and stage the landing pages once, at job setup."""
    return stage(
        entries.landing_targets(archive.table("landing_pages")), "landing-targets"
    )


def _open_batch_table(
    inbox: Inbox,
    output: str,
    name: str,
    keys: Sequence[str] = (),
    schema: StructType | None = None,
) -> BatchTable:
    return BatchTable(inbox.spark, posixpath.join(output, name), keys, schema)


def _build_upsert_job(
    updates_df: DataFrame, inbox: Inbox, output: str, name: str, keys: Sequence[str]
) -> StreamJob:
    table = _open_batch_table(inbox, output, name, keys, updates_df.schema)
    return StreamJob(updates_df, table.write, table)
