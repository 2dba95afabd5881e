"""Jobs that extract evidence dates from the fetch logs, audit those dates and write the loss report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lossledger.functions.dates import DEFAULT_AS_OF, DateWindow
from lossledger.operators import dating, dating_audit
from lossledger.operators.dating import DEFAULT_POST_HOST, EvidenceLogs
from lossledger.operators.entries import ENTRY_COLUMNS, resolve_entries
from lossledger.operators.report import READABLE_HEADERS, readable_records, report_rows
from lossledger.operators.skew import lookup, get_shuffle_partitions
from lossledger.plans.extraction import (
    read_archived_citations,
    read_archived_entries,
    read_archived_targets,
)
from lossledger.plans.history import newest_links
from lossledger.sources.archive import Archive
from lossledger.sources.files import (
    read_sheets,
    sheet_file_name,
    write_reports,
    write_sheets,
)
from lossledger.storage import Output, stage

_FETCH_KEY_COLUMNS = ("url", "attempt", "fetched_at")


def publish_report(
    entries: DataFrame,
    evidence: EvidenceLogs,
    job_output: Output,
    window: DateWindow,
    post_host: str,
) -> DataFrame:
    """Join entries to their evidence dates, write ``reports`` and return the report rows."""
    link_dates = dating.date_evidence(evidence, window, post_host)
    dated_entries = stage(
        dating.attach_dates(entries.select(*ENTRY_COLUMNS), link_dates), "dated-entries"
    )
    # Write cost depends on file count rather than data size, so Spark must not coalesce these partitions.
    report = report_rows(
        dated_entries.repartition(get_shuffle_partitions(dated_entries), "page_id")
    )
    job_output.folder("reports", partial(write_reports, report))
    return report


def loss_report(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    post_host: str = DEFAULT_POST_HOST,
) -> DataFrame:
    """Build a report for each page with one dated row per lost unit, ordered by category and model.

    Writes ``reports``, with one semicolon-delimited file per page.
    """
    archive = Archive(spark, source)
    job_output = Output(spark, output)
    return publish_report(
        read_archived_entries(archive),
        archive.evidence(),
        job_output,
        DateWindow(as_of),
        post_host,
    )


def publish_reports(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    post_host: str = DEFAULT_POST_HOST,
    headers: Sequence[str] = tuple(READABLE_HEADERS.values()),
) -> DataFrame:
    """Export each listing's latest snapshot as one spreadsheet-compatible file under ``sheets``.

    Returns the records read back from those files; record 0 contains the ``headers``.
    """
    archive = Archive(spark, source)
    links = newest_links(archive)
    listings = stage(links.select("url", "page_id").distinct(), "listings")
    link_dates = dating.date_evidence(archive.evidence(), DateWindow(as_of), post_host)
    report = report_rows(
        dating.attach_dates(
            resolve_entries(links, read_archived_targets(archive)), link_dates
        )
    )
    folder = Output(spark, output).folder(
        "sheets", partial(write_sheets, readable_records(report, listings, headers))
    )
    file_names = listings.select("url", sheet_file_name("url").alias("listing"))
    return lookup(
        read_sheets(spark, folder, len(headers)), file_names, "listing"
    ).select("url", "record_no", "fields")


def date_links(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    post_host: str = DEFAULT_POST_HOST,
) -> DataFrame:
    """Resolve the date of each distinct image or post cited by an entry. Writes ``link_dates``."""
    return Output(spark, output).table(
        "link_dates", _date_cited_links(Archive(spark, source), as_of, post_host)
    )


def dating_coverage(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    post_host: str = DEFAULT_POST_HOST,
) -> DataFrame:
    """Count cited links by link type, date extraction method and OCR attempt."""
    return dating_audit.dating_coverage(
        _date_cited_links(Archive(spark, source), as_of, post_host)
    )


def picture_dates(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Extract and parse the first numeric date in each OCR text."""
    parsed_dates = dating.picture_dates(
        Archive(spark, source).ocr_texts(), DateWindow(as_of)
    )
    return parsed_dates.select(*_FETCH_KEY_COLUMNS, "token", "event_date").distinct()


def header_dates(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Parse and validate the date in each Last-Modified header."""
    parsed_dates = dating.parse_header_dates(
        Archive(spark, source).table("link_headers"), DateWindow(as_of)
    )
    return parsed_dates.drop("last_modified").distinct()


def post_dates(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    post_host: str = DEFAULT_POST_HOST,
) -> DataFrame:
    """Parse and validate the post's own timestamp in each rendered post page."""
    parsed_dates = dating.parse_post_dates(
        Archive(spark, source).table("post_pages"), DateWindow(as_of), post_host
    )
    return parsed_dates.select(
        *_FETCH_KEY_COLUMNS, "stamp_text", "event_date"
    ).distinct()


def date_pictures(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Resolve each image's date from its first successful OCR attempt, falling back to Last-Modified."""
    return dating.date_pictures(
        *Archive(spark, source).picture_logs(), DateWindow(as_of)
    )


def date_posts(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    post_host: str = DEFAULT_POST_HOST,
) -> DataFrame:
    """Resolve each post's date from its first rendered page with a valid timestamp."""
    return dating.date_posts(
        Archive(spark, source).table("post_pages"), DateWindow(as_of), post_host
    )


def ambiguous_dates(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find OCR date stamps with multiple valid parses, and the candidate that best matches Last-Modified."""
    window = DateWindow(as_of)
    joined_dates = dating_audit.join_stamp_and_header_dates(
        *Archive(spark, source).picture_logs(), window
    )
    return dating_audit.find_ambiguous_dates(joined_dates, window)


def stamp_header_lag(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure how far Last-Modified lags the OCR date per image host, to assess it as a fallback."""
    joined_dates = dating_audit.join_stamp_and_header_dates(
        *Archive(spark, source).picture_logs(), DateWindow(as_of)
    )
    return dating_audit.stamp_header_lag(joined_dates)


def redate_at_new_cutoff(
    spark: SparkSession,
    source: str,
    *,
    old_as_of: date = date(2022, 5, 25),
    new_as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Find images whose date is added or changed when the cutoff moves from ``old_as_of`` to ``new_as_of``."""
    return dating_audit.diff_dates_between_windows(
        *Archive(spark, source).picture_logs(),
        DateWindow(old_as_of),
        DateWindow(new_as_of),
    )


def evidence_backlog(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    post_host: str = DEFAULT_POST_HOST,
) -> DataFrame:
    """List the links that collectors should fetch next to improve date coverage. Writes ``backlog``."""
    archive = Archive(spark, source)
    evidence = archive.evidence()
    link_dates = dating.date_evidence(evidence, DateWindow(as_of), post_host)
    backlog = dating_audit.build_evidence_backlog(
        read_archived_citations(archive), link_dates, evidence
    )
    return Output(spark, output).table("backlog", backlog)


def limit_links(spark: SparkSession, source: str, *, k: int = 2) -> DataFrame:
    """Select ``k`` images and ``k`` posts deterministically for a trial run of date extraction."""
    return dating_audit.limit_links(read_archived_citations(Archive(spark, source)), k)


def spot_check_sample(
    spark: SparkSession,
    source: str,
    *,
    size: int = 100,
    seed: str = "1",
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Draw a reproducible sample of OCR dates for manual review."""
    return dating_audit.spot_check_sample(
        date_pictures(spark, source, as_of=as_of), size, seed
    )


def spot_check_accuracy(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure the accuracy of each OCR attempt against manually labelled dates."""
    ground_truth = Archive(spark, source).table("picture_files")
    return dating_audit.spot_check_accuracy(
        ground_truth, date_pictures(spark, source, as_of=as_of)
    )


def estimate_missing_dates(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    post_host: str = DEFAULT_POST_HOST,
) -> DataFrame:
    """Impute missing entry dates in the latest listing snapshots from neighbouring entries.

    This relies on each list item's losses appearing roughly in order of discovery.
    """
    archive = Archive(spark, source)
    link_dates = dating.date_evidence(archive.evidence(), DateWindow(as_of), post_host)
    entries = resolve_entries(newest_links(archive), read_archived_targets(archive))
    return dating_audit.estimate_missing_dates(dating.attach_dates(entries, link_dates))


def _date_cited_links(archive: Archive, as_of: date, post_host: str) -> DataFrame:
    link_dates = dating.date_evidence(archive.evidence(), DateWindow(as_of), post_host)
    return dating.attach_dates(
        dating.distinct_links(read_archived_citations(archive)), link_dates
    )
