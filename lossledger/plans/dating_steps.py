"""Diagnostic jobs that run individual date extraction and reporting steps over the full archive."""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.functions import dates
from lossledger.functions.dates import DEFAULT_AS_OF, DateWindow
from lossledger.functions.text import remove_whitespace
from lossledger.operators import dating, report
from lossledger.operators.analytics import count_units
from lossledger.operators.dating import DEFAULT_POST_HOST
from lossledger.operators.pages import LINK_POSITION
from lossledger.plans.evidence import loss_report
from lossledger.plans.extraction import (
    read_archived_citations,
    read_archived_entries,
    read_archived_links,
)
from lossledger.sources.archive import Archive
from lossledger.sources.files import read_reports
from lossledger.sources.warehouse import ParquetWarehouse
from lossledger.storage import Output


def post_timestamps(
    spark: SparkSession, source: str, *, post_host: str = DEFAULT_POST_HOST
) -> DataFrame:
    """Extract the raw timestamp text from each rendered post page, whether or not it parses as a date."""
    return (
        dating.extract_post_timestamps(
            Archive(spark, source).table("post_pages"), post_host
        )
        .drop("html")
        .distinct()
    )


def resolve_ambiguous_dates(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each distinct date token with its valid candidate dates in priority order."""
    token = dates.extract_stamp_token(remove_whitespace("text")).alias("token")
    return (
        Archive(spark, source)
        .ocr_texts()
        .groupBy(token)
        .agg(F.count("*").alias("texts"))
        .withColumn(
            "readings",
            F.coalesce(
                dates.parse_stamp_candidates("token", DateWindow(as_of)), F.array()
            ),
        )
        .withColumn("event_date", F.get("readings", 0))
    )


def validate_dates(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag whether each event date in the fact table falls within the valid date window."""
    is_valid = F.coalesce(DateWindow(as_of).contains(F.col("event_date")), F.lit(False))
    return count_units(ParquetWarehouse(spark, source).facts, "event_date").withColumn(
        "valid", is_valid
    )


def distinct_links(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct image and post links cited by entries, all of which need a date."""
    return dating.distinct_links(read_archived_citations(Archive(spark, source)))


def union_link_dates(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    post_host: str = DEFAULT_POST_HOST,
) -> DataFrame:
    """Union the dates of all fetched images and posts, including those that no entry cites."""
    return dating.date_evidence(
        Archive(spark, source).evidence(), DateWindow(as_of), post_host
    )


def attach_dates(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    post_host: str = DEFAULT_POST_HOST,
) -> DataFrame:
    """Join each entry to its evidence date and the method used to extract that date."""
    entries = read_archived_entries(Archive(spark, source)).select(
        *LINK_POSITION, "link_final"
    )
    return dating.attach_dates(
        entries, union_link_dates(spark, source, as_of=as_of, post_host=post_host)
    )


def expand_units(spark: SparkSession, source: str) -> DataFrame:
    """Explode entries into one row per lost unit."""
    return report.expand_units(read_archived_links(Archive(spark, source))).select(
        *LINK_POSITION, "unit", "unit_count"
    )


def order_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each entry's starting row number in its page's report."""
    return report.order_entries(read_archived_links(Archive(spark, source))).select(
        *LINK_POSITION, "first_row"
    )


def write_report_csv(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    post_host: str = DEFAULT_POST_HOST,
) -> DataFrame:
    """Write the loss reports as CSV and return the rows read back from the files."""
    output = Output(spark, output).root
    loss_report(spark, source, output=output, as_of=as_of, post_host=post_host)
    return read_reports(spark, posixpath.join(output, "reports"))
