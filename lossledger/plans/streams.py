"""Run the streaming jobs until all available data is processed, and return their output tables.

With ``inbox``, a job processes the files that have arrived in that folder since its last run; schedule it as
often as needed, with the same ``output``. Without ``inbox``, it replays the history under ``source`` in
``instalments`` batches, stopping after each and resuming from its checkpoint. To resume a replay, pass the
same ``output`` and ``instalments``.

Stateful jobs split their state across ``state_partitions`` partitions, which defaults to the session's shuffle
partition count. This number cannot be changed after the first run.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.functions.dates import DEFAULT_AS_OF, DateWindow
from lossledger.loading import read_loaded_facts
from lossledger.operators.dating import DEFAULT_POST_HOST
from lossledger.operators.reconcile import Provenance
from lossledger.operators.star import entry_key
from lossledger.schemas import FACTS
from lossledger.sources.archive import Archive
from lossledger.sources.batch_table import BatchTable
from lossledger.sources.warehouse import ParquetWarehouse, open_warehouse
from lossledger.storage import Output, run_concurrently
from lossledger.streaming import jobs
from lossledger.streaming.inbox import Inbox
from lossledger.streaming.jobs import StreamJob

DEFAULT_REPLAY_BATCHES = 3


def stream_extract_entries(
    spark: SparkSession,
    source: str,
    *,
    inbox: str | None = None,
    output: str | None = None,
    instalments: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Extract entries from listing pages as they arrive, writing to ``entries`` and ``quarantine``."""
    archive = Archive(spark, source)
    job = partial(jobs.extract_entries, archive=archive)
    return _run_stream_job(
        job, archive, ["listing_pages"], inbox, output, instalments
    ).read()


def stream_incremental_load(
    spark: SparkSession,
    source: str,
    *,
    inbox: str | None = None,
    warehouse: str | None = None,
    output: str | None = None,
    instalments: int = DEFAULT_REPLAY_BATCHES,
    as_of: date = DEFAULT_AS_OF,
    post_host: str = DEFAULT_POST_HOST,
    conflict_id: int = Provenance.conflict_id,
    source_name: str = Provenance.source_name,
) -> DataFrame:
    """Load listing pages into the warehouse as they arrive and return this run's facts aggregated by entry key."""
    archive = Archive(spark, source)
    target = open_warehouse(spark, source, warehouse, many_loads=True)
    provenances: list[Provenance] = []

    def create_provenance() -> Provenance:
        provenances.append(Provenance(conflict_id, source_name))
        return provenances[-1]

    job = partial(
        jobs.load_warehouse,
        archive=archive,
        warehouse=target,
        window=DateWindow(as_of),
        post_host=post_host,
        provenance=create_provenance,
    )
    _run_stream_job(job, archive, ["listing_pages"], inbox, output, instalments)
    return (
        read_loaded_facts(target, *provenances)
        .groupBy(entry_key().alias("entry_key"))
        .agg(
            F.count("*").alias("units"),
            F.count_if(F.isnull("event_date")).alias("undated"),
            F.min("event_date").alias("first_date"),
        )
    )


def stream_date_pictures(
    spark: SparkSession,
    source: str,
    *,
    inbox: str | None = None,
    output: str | None = None,
    instalments: int = DEFAULT_REPLAY_BATCHES,
    state_partitions: int | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Maintain each image's best date in ``picture_dates``. OCR texts and HTTP headers may arrive in any order."""
    job = partial(jobs.date_pictures, window=DateWindow(as_of))
    input_tables = ["ocr_texts", "link_headers"]
    return _run_stream_job(
        job,
        Archive(spark, source),
        input_tables,
        inbox,
        output,
        instalments,
        state_partitions,
    ).read()


def stream_daily_losses(
    spark: SparkSession,
    source: str,
    *,
    inbox: str | None = None,
    output: str | None = None,
    instalments: int = DEFAULT_REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain counts per side, day and outcome in ``daily_losses``, updating past days when late data arrives."""
    job = partial(
        jobs.daily_losses, countries=ParquetWarehouse(spark, source).countries
    )
    return _run_stream_job(
        job,
        Archive(spark, source),
        [FACTS],
        inbox,
        output,
        instalments,
        state_partitions,
    ).read()


def stream_current_totals(
    spark: SparkSession,
    source: str,
    *,
    inbox: str | None = None,
    output: str | None = None,
    instalments: int = DEFAULT_REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain each listing's latest reported total per side in ``current_totals``."""
    archive = Archive(spark, source)
    table = _run_stream_job(
        jobs.current_totals,
        archive,
        ["listing_pages"],
        inbox,
        output,
        instalments,
        state_partitions,
    )
    return table.read()


def stream_ocr_health(
    spark: SparkSession,
    source: str,
    *,
    inbox: str | None = None,
    output: str | None = None,
    instalments: int = DEFAULT_REPLAY_BATCHES,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Maintain daily OCR metrics in ``ocr_health``: calls, failures and hit rate."""
    job = partial(jobs.ocr_health, window=DateWindow(as_of))
    return _run_stream_job(
        job, Archive(spark, source), ["ocr_texts"], inbox, output, instalments
    ).read()


def _run_stream_job(
    job_factory: Callable[..., StreamJob],
    archive: Archive,
    tables: Sequence[str],
    inbox: str | None,
    output: str | None,
    instalments: int,
    state_partitions: int | None = None,
) -> BatchTable:
    output_root = Output(archive.spark, output).root
    stream_inbox = Inbox(archive.spark, inbox or posixpath.join(output_root, "inbox"))
    job = replace(
        job_factory(stream_inbox, output=output_root), state_partitions=state_partitions
    )
    if inbox:
        job.catch_up()
    else:
        _replay_archive(job, stream_inbox, archive, tables, instalments)
    return job.table


def _replay_archive(
    job: StreamJob,
    inbox: Inbox,
    archive: Archive,
    tables: Sequence[str],
    instalments: int,
) -> None:
    batch_names = [
        f"replay-{batch_number}-of-{instalments}"
        for batch_number in range(1, instalments + 1)
    ]
    if any(
        name.startswith("replay-") and name not in batch_names
        for name in inbox.deliveries(tables[0])
    ):
        raise ValueError(
            "this output was replayed in another number of instalments; its rows would count twice"
        )
    for name, *batches in zip(
        batch_names, *(archive.instalments(table, instalments) for table in tables)
    ):
        run_concurrently(
            archive.spark,
            *(
                partial(inbox.deliver, table, name, batch)
                for table, batch in zip(tables, batches)
            ),
        )
        job.catch_up()
