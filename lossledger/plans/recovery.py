"""A fault-injection job that uses a copy of the real data to show that a crashed load is safe to rerun."""

from __future__ import annotations

import posixpath
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossledger.functions.dates import DEFAULT_AS_OF, DateWindow
from lossledger.loading import load_entries
from lossledger.operators.reconcile import Provenance
from lossledger.plans.extraction import read_archived_links
from lossledger.schemas import CATEGORIES, FACTS, MODELS, WAREHOUSE_TABLES
from lossledger.sources.archive import Archive
from lossledger.sources.warehouse import ParquetWarehouse
from lossledger.storage import Output, stage, run_concurrently


class SimulatedCrash(Exception):
    """Raised to simulate a writer crash during a load."""


class FaultInjectingWarehouse(ParquetWarehouse):
    """A warehouse that raises ``SimulatedCrash`` after appending to the ``stop_at`` table.

    For the fact table it simulates the worst case, a partial write: an entry's units are spread
    across several files, and only one of those files has been moved into the table.
    """

    moves_at_once = 1

    def __init__(self, spark: SparkSession, root: str, stop_at: str) -> None:
        super().__init__(spark, root)
        self.stop_at = stop_at

    def append(self, table: str, rows: DataFrame) -> int:
        if table != self.stop_at:
            return super().append(table, rows)
        num_partitions = max(2, self.spark.sparkContext.defaultParallelism)
        super().append(
            table, rows.repartition(num_partitions) if table == FACTS else rows
        )
        raise SimulatedCrash(table)

    def _move_in(self, file: str, target: str) -> None:
        super()._move_in(file, target)
        if posixpath.basename(target).startswith(FACTS):
            raise SimulatedCrash(FACTS)


def resume_load(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Crash a load after the categories, after the models and partway through the facts, restarting it each time.

    Each restart relies only on its input and the warehouse contents. Returns, per table, the initial row
    count, the rows added by these runs, the resulting count, and the rows added by one more run (expected: zero).
    The warehouse copy is published as ``warehouse``.
    """
    archive = Archive(spark, source)
    job_output = Output(spark, output)
    source_warehouse = ParquetWarehouse(spark, source)
    copy_path = job_output.folder(
        "warehouse",
        lambda path: ParquetWarehouse(spark, path).fill_from(source_warehouse),
    )
    warehouse_copy = ParquetWarehouse(spark, copy_path)
    links = stage(read_archived_links(archive), "links")
    landing_pages = archive.table("landing_pages")

    def run_load(target: ParquetWarehouse) -> None:
        load_entries(
            links,
            landing_pages,
            archive.evidence(),
            target,
            job_output.table,
            Provenance(),
            DateWindow(as_of),
        )

    def count_rows() -> list[int]:
        return run_concurrently(
            spark, *(warehouse_copy.read(table).count for table in WAREHOUSE_TABLES)
        )

    counts_before = count_rows()
    for table in (CATEGORIES, MODELS, FACTS):
        with suppress(SimulatedCrash):
            run_load(FaultInjectingWarehouse(spark, warehouse_copy.root, table))
    run_load(ParquetWarehouse(spark, warehouse_copy.root))
    counts_after = count_rows()
    run_load(ParquetWarehouse(spark, warehouse_copy.root))
    summary_rows = [
        (table, before, after - before, after, after_rerun - after)
        for table, before, after, after_rerun in zip(
            WAREHOUSE_TABLES, counts_before, counts_after, count_rows()
        )
    ]
    return spark.createDataFrame(
        summary_rows,
        "table_name string, rows_before bigint, rows_added bigint, rows_after bigint, rows_added_again bigint",
    )
