"""Jobs that ingest, parse and validate listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.operators import entries, page_audit, pages, rule_audit
from lossledger.operators.entries import ENTRY_COLUMNS
from lossledger.operators.pages import ITEM_POSITION, LINK_POSITION
from lossledger.sources.archive import Archive
from lossledger.sources.files import read_page_files
from lossledger.storage import Output, stage


def read_archived_links(archive: Archive) -> DataFrame:
    """Return the archive's entries with unresolved links, for jobs that do not need landing pages."""
    return entries.extract_corrected_links(
        archive.listing_pages(), archive.table("correction_rules")
    )


def read_archived_targets(archive: Archive) -> DataFrame:
    """Return the target URL of each archived landing page."""
    return entries.landing_targets(archive.table("landing_pages"))


def read_archived_entries(archive: Archive) -> DataFrame:
    """Return the entries from all archived pages, with each page's ``url`` and ``fetched_at``."""
    return entries.resolve_entries(
        read_archived_links(archive), read_archived_targets(archive)
    )


def read_archived_citations(archive: Archive) -> DataFrame:
    """Return each ``link_original`` with its ``link_final`` and its ``entries`` and ``units`` counts."""
    by_link = read_archived_links(archive).groupBy("link_original")
    link_counts = by_link.agg(
        F.count("*").alias("entries"), F.sum("unit_count").alias("units")
    )
    return entries.resolve_links(link_counts, read_archived_targets(archive))


def ingest_pages(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Load a directory of ``<page_id>.html`` files into a table and return each page's size and checksum.

    Writes ``page_files``. Sizes and checksums are computed from the stored pages, so they can be
    verified against the source files.
    """
    stored_pages = Output(spark, output).table(
        "page_files", read_page_files(spark, source)
    )
    return stored_pages.select(
        "page_id",
        F.octet_length("html").cast("bigint").alias("n_bytes"),
        F.length("html").cast("bigint").alias("n_chars"),
        F.sha2("html", 256).alias("sha256"),
    )


def extract_entries(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Parse all stored listing pages into classified, corrected entries with resolved links.

    Writes ``entries``, and ``quarantine`` for missing pages and malformed blocks.
    """
    archive = Archive(spark, source)
    job_output = Output(spark, output)
    parsed = entries.correct(
        pages.extract_links_and_errors(archive.listing_pages()),
        archive.table("correction_rules"),
    )
    resolved = entries.resolve_entries(parsed, read_archived_targets(archive)).select(
        *ENTRY_COLUMNS
    )
    with job_output.table_of_some("entries", resolved, F.isnotnull("link_pos")) as (
        stored_entries,
        parse_errors,
    ):
        fetch_metadata = archive.table("listing_pages").drop("html")
        error_reasons = parse_errors.select(
            "page_id", "block_pos", pages.parse_error_reason()
        )
        job_output.table("quarantine", fetch_metadata.join(error_reasons, "page_id"))
    return stored_entries


def page_blocks(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's headings and lists in document order, flagging nested and unclosed blocks."""
    return pages.extract_page_blocks(
        Archive(spark, source).listing_pages().select("page_id", "html")
    )


def loss_lists(spark: SparkSession, source: str) -> DataFrame:
    """Extract the loss lists with their side, category and equipment type."""
    lists = pages.extract_loss_lists(Archive(spark, source).listing_pages())
    return lists.select("page_id", "block_pos", "country", "category", "equipment_type")


def list_items(spark: SparkSession, source: str) -> DataFrame:
    """Extract the model and producer of each loss list item."""
    items = pages.extract_list_items(
        pages.extract_loss_lists(Archive(spark, source).listing_pages())
    )
    return items.select(*ITEM_POSITION, "model", "producer")


def evidence_links(spark: SparkSession, source: str) -> DataFrame:
    """Extract each item's links with their label, outcome and unit count, before corrections."""
    links = pages.extract_listed_links(Archive(spark, source).listing_pages())
    return links.select(
        *LINK_POSITION, "action_label", "action", "unit_count", "link_original"
    )


def resolve_links(spark: SparkSession, source: str) -> DataFrame:
    """Classify each distinct listed link and resolve it to its target image or post."""
    archive = Archive(spark, source)
    links = (
        pages.extract_listed_links(archive.listing_pages())
        .select("link_original")
        .distinct()
    )
    return entries.resolve_links(links, read_archived_targets(archive))


def apply_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Return each entry that a correction rule drops or relabels, with the rule that was applied."""
    archive = Archive(spark, source)
    corrections = entries.get_applied_corrections(
        pages.extract_listed_links(archive.listing_pages()),
        archive.table("correction_rules"),
    )
    return corrections.select(
        *LINK_POSITION,
        "effect",
        "rule_id",
        F.col("action_label").alias("old_label"),
        "new_label",
    )


def rule_usage(spark: SparkSession, source: str) -> DataFrame:
    """Count the entries that each correction rule matches, to find stale, duplicate and conflicting rules."""
    archive = Archive(spark, source)
    return rule_audit.rule_usage(
        pages.extract_listed_links(archive.listing_pages()),
        archive.table("correction_rules"),
    )


def suggest_corrections(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Find labels split across two links by a markup error, and generate correction rules for them.

    Writes the rules that are still needed to ``suggested_rules``, ready to append to ``correction_rules``.
    """
    archive = Archive(spark, source)
    rules = archive.table("correction_rules")
    suggestions = stage(
        rule_audit.suggest_corrections(
            pages.extract_listed_links(archive.listing_pages()), rules
        ),
        "suggestions",
    )
    Output(spark, output).table(
        "suggested_rules", rule_audit.draft_rules(suggestions, rules)
    )
    return suggestions


def heading_totals(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Extract the totals reported in page headings. Writes ``heading_totals``."""
    totals = pages.heading_totals(
        Archive(spark, source).listing_pages().select("page_id", "html")
    )
    return Output(spark, output).table("heading_totals", totals)


def page_health(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Assign each page a health status to detect failed fetches and markup changes before loading.

    Writes ``page_health`` and the quarantine table ``unhealthy_pages``.
    """
    job_output = Output(spark, output)
    health = job_output.table(
        "page_health", page_audit.page_health(Archive(spark, source).listing_pages())
    )
    job_output.table("unhealthy_pages", health.filter(F.col("status") != "ok"))
    return health


def reconcile_heading_totals(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each heading total with the unit count extracted under that heading."""
    archive = Archive(spark, source)
    return page_audit.reconcile_heading_totals(
        archive.listing_pages(), archive.table("correction_rules")
    )


def unit_number_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find items whose unit numbers do not run from 1 to the item's count and may need correction rules."""
    return page_audit.audit_unit_numbers(Archive(spark, source).listing_pages())
