"""Jobs that denormalise, audit and repair the warehouse tables."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.bookkeeping.page_record import keys_unchanged
from lossledger.functions.dates import DEFAULT_AS_OF, DateWindow
from lossledger.operators import dating, retractions, star, warehouse_audit
from lossledger.operators.dating import DEFAULT_POST_HOST
from lossledger.operators.entries import correct
from lossledger.operators.pages import extract_links_and_errors, extract_listed_links
from lossledger.operators.skew import lookup
from lossledger.plans.extraction import read_archived_links
from lossledger.plans.history import newest_links
from lossledger.plans.legacy import legacy_records
from lossledger.schemas import FACTS, MODELS
from lossledger.sources.archive import Archive
from lossledger.sources.warehouse import ParquetWarehouse, open_warehouse
from lossledger.storage import Output, Scratch, stage, run_concurrently


def models_decoded(spark: SparkSession, source: str) -> DataFrame:
    """Return the model dimension with category and producer ids resolved to names."""
    models = star.denormalise_models(ParquetWarehouse(spark, source)).select(
        "id", "category", "model", "producer"
    )
    return models.toDF(
        "id", "category_l2_eng_encoded", "series_number", "country_of_origin_name"
    )


def facts_decoded(spark: SparkSession, source: str) -> DataFrame:
    """Return the fact table with side, category and model ids resolved to names."""
    return star.denormalise_facts(ParquetWarehouse(spark, source)).select(
        F.col("country").alias("country_name"),
        F.col("category").alias("c_eng_name"),
        F.col("model").alias("series_number"),
        "source_link_original",
        "impact_type",
        "event_date",
    )


def logged_keys(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the fact table to one row per entry key, with its unit count and first load time."""
    return star.get_logged_keys(ParquetWarehouse(spark, source))


def warehouse_integrity(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count the violations of each integrity check. Publishes the failing rows as ``<table>_violations``."""
    job_output = Output(spark, output)
    audits = warehouse_audit.audit_integrity(
        ParquetWarehouse(spark, source), DateWindow(as_of)
    )
    write_tasks = [
        partial(job_output.table, f"{table}_violations", audit.offenders)
        for table, audit in audits.items()
    ]
    violations = run_concurrently(spark, *write_tasks)
    return reduce(
        DataFrame.union,
        (audit.summary(df) for audit, df in zip(audits.values(), violations)),
    )


def missed_units(spark: SparkSession, source: str) -> DataFrame:
    """Find loaded entries whose unit count has since changed on the pages. Loads do not detect these changes."""
    return warehouse_audit.find_unit_count_mismatches(
        newest_links(Archive(spark, source)), ParquetWarehouse(spark, source)
    )


def restate_totals(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Adjust the fact table's totals for entries that the listings have since removed, changed or recounted.

    The append-only fact table is not modified. Publishes ``adjustments`` and ``restated_totals``.
    """
    archive = Archive(spark, source)
    source_warehouse = ParquetWarehouse(spark, source)
    job_output = Output(spark, output)
    parsed = correct(
        extract_links_and_errors(archive.listing_pages()),
        archive.table("correction_rules"),
    )
    with Scratch(spark, "restate") as scratch:
        parsed, is_entry = scratch.stage(parsed, "parsed"), F.isnotnull("link_pos")
        snapshots = parsed.groupBy("url", "fetched_at", "page_id").agg(
            F.bool_or(is_entry).alias("usable"), F.bool_or(~is_entry).alias("broken")
        )
        latest_expr = F.max(F.struct("fetched_at", "page_id", "broken")).alias("newest")
        latest_snapshots = (
            snapshots.filter("usable")
            .groupBy("url")
            .agg(latest_expr)
            .select("url", "newest.page_id", "newest.broken")
        )
        adjustments = warehouse_audit.adjustments(
            parsed.filter(is_entry),
            scratch.stage(latest_snapshots, "current"),
            source_warehouse,
        )
        adjustments = job_output.table("adjustments", adjustments)
    return job_output.table(
        "restated_totals",
        warehouse_audit.restated_totals(adjustments, source_warehouse),
    )


def match_key_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find entry keys shared by distinct links, where a new loss could be mistaken for one already loaded."""
    return warehouse_audit.find_match_key_collisions(
        read_archived_links(Archive(spark, source)), ParquetWarehouse(spark, source)
    )


def compare_sources(spark: SparkSession, source: str) -> DataFrame:
    """Count the losses present in each combination of sources: pages, legacy files and the fact table."""
    entries = read_archived_links(Archive(spark, source))
    return warehouse_audit.compare_sources(
        entries, legacy_records(spark, source), ParquetWarehouse(spark, source)
    )


def backfill_fact_dates(
    spark: SparkSession,
    source: str,
    *,
    warehouse: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    post_host: str = DEFAULT_POST_HOST,
) -> DataFrame:
    """Backfill null event dates from evidence stored since the facts were loaded. Return the links that supplied a date.

    Only fact table files that contain an updated row are rewritten.
    """
    target = open_warehouse(spark, source, warehouse)
    undated_links = stage(warehouse_audit.undated_links(target.facts), "undated-links")
    evidence = (
        Archive(spark, source)
        .evidence()
        .narrowed_to(undated_links, undated_links.count())
    )
    link_dates = dating.date_evidence(evidence, DateWindow(as_of), post_host)
    date_updates = undated_links.join(
        link_dates.filter(F.isnotnull("event_date")), "link_final"
    ).select(
        F.col("link_final").alias("source_link_final"),
        "event_date",
        F.col("facts").alias("facts_updated"),
    )
    date_updates = stage(date_updates, "found-dates")
    with keys_unchanged(target):
        target.update(
            FACTS,
            affected=lambda facts: lookup(
                facts.filter(F.isnull("event_date")),
                date_updates,
                "source_link_final",
                "left_semi",
            ),
            changed=lambda facts: warehouse_audit.backfill_dates(facts, date_updates),
        )
    return date_updates


def merge_duplicate_models(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Deduplicate spelling variants of each model, keeping the oldest dimension row. Return the merged duplicates.

    Facts are remapped before the duplicates are deleted, so a failure between the two leaves no dangling foreign keys.
    """
    target = open_warehouse(spark, source, warehouse)
    duplicates = stage(warehouse_audit.duplicate_models(target), "duplicate-models")
    if not duplicates.isEmpty():
        target.update(
            FACTS,
            affected=lambda facts: facts.join(
                duplicates, F.col("equipment_type") == F.col("id"), "left_semi"
            ),
            changed=lambda facts: warehouse_audit.remap_duplicate_models(
                facts, duplicates
            ),
        )
        target.replace(MODELS, target.models.join(duplicates, "id", "left_anti"))
    return duplicates


def retract_dropped_facts(
    spark: SparkSession, source: str, *, warehouse: str | None = None
) -> DataFrame:
    """Remove and return the facts whose entries have since been marked as page errors by drop rules.

    The rows move to the warehouse's ``retracted_facts`` table with their ``rule_id`` and ``entry_key``. Both tables
    are updated in one atomic commit, so a failure cannot lose or duplicate facts, and a rerun is a no-op.
    """
    archive = Archive(spark, source)
    target = open_warehouse(spark, source, warehouse)
    dropped = retractions.dropped_entries(
        extract_listed_links(archive.listing_pages()), archive.table("correction_rules")
    )
    retracted = stage(
        retractions.retracted_facts(stage(dropped, "dropped-entries"), target),
        "retracted-facts",
    )
    target.update(
        FACTS,
        affected=partial(retractions.among, retracted=retracted, how="left_semi"),
        changed=partial(retractions.among, retracted=retracted, how="left_anti"),
        retracted_facts=retracted,
    )
    return retracted
