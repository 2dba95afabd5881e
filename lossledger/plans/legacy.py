"""Jobs that process the legacy scraper's CSV files.

When ``folder`` is given, a job reads the CSV files in that folder instead of the ``legacy_csv_lines`` table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossledger.functions.dates import CONFLICT_START
from lossledger.loading import (
    publish_legacy_file_accounts,
    read_loaded_facts,
    load_legacy_lines,
)
from lossledger.operators import legacy, reconcile
from lossledger.operators.reconcile import Provenance
from lossledger.plans.loads import LOADED_FACT_COLUMNS, report_counts
from lossledger.sources.archive import Archive
from lossledger.sources.files import read_csv_lines
from lossledger.sources.warehouse import ParquetWarehouse, open_warehouse
from lossledger.storage import Output, stage


def scanned_lines(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Return every CSV data line with its parse status and values."""
    return legacy.parse_lines(_read_legacy_lines(spark, source, folder))


def legacy_records(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Return the valid legacy records, using the same column names as page entries."""
    return legacy.usable(legacy.normalise_lines(scanned_lines(spark, source, folder)))


def incremental_load_csv(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    warehouse: str | None = None,
    output: str | None = None,
    event_date: date = CONFLICT_START,
    conflict_id: int = Provenance.conflict_id,
    source_name: str = Provenance.source_name,
) -> DataFrame:
    """Add new dimension members and append new legacy records to the fact table with a placeholder date.

    Returns the appended facts. Publishes ``load_counts``, ``file_accounts``, and the quarantine tables
    ``rejected_files``, ``rejected_lines``, ``rejected_models`` and ``rejected_records``. The load is idempotent:
    a rerun adds only the rows that are still missing.
    """
    target = open_warehouse(spark, source, warehouse)
    job_output = Output(spark, output)
    provenance = Provenance(conflict_id, source_name)
    lines = _read_legacy_lines(spark, source, folder)
    report_counts(
        job_output,
        load_legacy_lines(lines, target, job_output.table, provenance, event_date),
    )
    return read_loaded_facts(target, provenance).select(*LOADED_FACT_COLUMNS)


def reconcile_legacy_files(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    warehouse: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Summarise how a load would handle the records of each file, including empty files.

    A record is ``unreadable``, ``rejected``, already ``logged``, ``repeated`` from a file whose name sorts earlier, or
    otherwise ``appended``. Publishes ``file_accounts`` and does not modify the warehouse.
    """
    source_warehouse = ParquetWarehouse(spark, warehouse or source)
    job_output = Output(spark, output)
    return publish_legacy_file_accounts(
        _read_legacy_lines(spark, source, folder), source_warehouse, job_output.table
    ).drop("problem")


def scan_entries_csv(
    spark: SparkSession,
    source: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse each line using its own file's header and assign it a status. Publishes ``rejected_lines``."""
    parsed_lines = stage(scanned_lines(spark, source, folder), "scanned-lines")
    Output(spark, output).table(
        "rejected_lines", legacy.get_invalid_lines(parsed_lines)
    )
    return parsed_lines.drop("line")


def adapt_legacy_entries(
    spark: SparkSession, source: str, *, folder: str | None = None
) -> DataFrame:
    """Return the valid records, normalised to the warehouse's naming conventions."""
    records = legacy_records(spark, source, folder).drop("link_final")
    return records.withColumnsRenamed(
        {"action": "impact_type", "link_original": "link"}
    )


def new_categories_legacy(
    spark: SparkSession, source: str, *, folder: str | None = None
) -> DataFrame:
    """List the categories that a legacy load would add, with their record counts."""
    existing_categories = ParquetWarehouse(spark, source).categories
    return reconcile.new_categories(
        legacy_records(spark, source, folder),
        existing_categories,
        reconcile.by_loose_name_and_bucket,
    )


def new_models_legacy(
    spark: SparkSession, source: str, *, folder: str | None = None
) -> DataFrame:
    """List the models that a legacy load would add or reject, with their record counts."""
    new_models = reconcile.new_models(
        legacy_records(spark, source, folder), ParquetWarehouse(spark, source)
    )
    return new_models.select(
        "model_key", "category", "model", "producer", "records", "accepted"
    )


def _read_legacy_lines(
    spark: SparkSession, source: str, folder: str | None
) -> DataFrame:
    return (
        read_csv_lines(spark, folder)
        if folder
        else Archive(spark, source).legacy_lines()
    )
