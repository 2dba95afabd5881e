"""Extract date evidence from the fetch logs: OCR text, HTTP headers and rendered posts.

Each fetch is parsed to a date before the shuffle, and one aggregation with a fixed-size buffer then
selects each link's best attempt. A link fetched a billion times therefore shuffles only one row
per input partition, and the same aggregation runs unchanged on streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.functions import classify, dates, html, listing
from lossledger.functions.columns import bind_once, reusable
from lossledger.functions.dates import DateWindow
from lossledger.functions.text import trim, remove_whitespace
from lossledger.operators.skew import JoinFn, lookup

OCR_ATTEMPTS = 5
HEADER_ATTEMPT = OCR_ATTEMPTS + 1
POST_ATTEMPTS = 3
DEFAULT_POST_HOST = "twitter.example"
# Links are broadcast as 8-byte hashes.
MAX_BROADCAST_LINKS = 1_000_000

DATE_FIELDS = ("date_source", "attempt", "recognized_text", "event_date")


@dataclass(frozen=True)
class EvidenceLogs:
    """The three fetch logs used to date links."""

    ocr_texts: DataFrame
    link_headers: DataFrame
    post_pages: DataFrame

    def narrowed_to(self, rows: DataFrame, row_count: int) -> EvidenceLogs:
        """Filter the logs to the ``link_final`` values in ``rows``, if they are few enough to broadcast.

        Above the broadcast limit the logs are left unfiltered: parsing every fetch to a date is
        cheaper than shuffling raw text and HTML.
        """
        logs = (self.ocr_texts, self.link_headers, self.post_pages)
        return EvidenceLogs(
            *(
                filter_to_cited_links(log, rows.select("link_final"), row_count)
                for log in logs
            )
        )


def filter_to_cited_links(
    fetches: DataFrame, links: DataFrame, link_count: int
) -> DataFrame:
    """Keep fetches whose ``url`` is in the single-column ``links``; a no-op above the broadcast limit."""
    if link_count > MAX_BROADCAST_LINKS:
        return fetches
    link_hashes = F.broadcast(links.select(F.xxhash64(*links.columns).alias("cited")))
    return fetches.join(link_hashes, F.xxhash64("url") == F.col("cited"), "left_semi")


def distinct_links(entries: DataFrame) -> DataFrame:
    """Return the distinct non-null ``link_final`` values."""
    return (
        entries.select("link_final").filter(F.col("link_final").isNotNull()).distinct()
    )


def picture_dates(ocr_texts: DataFrame, window: DateWindow) -> DataFrame:
    """Add the first date-like ``token`` in each OCR text and the ``event_date`` parsed from it."""
    return (
        ocr_texts.withColumn("recognized_text", remove_whitespace("text"))
        .withColumn("token", dates.extract_stamp_token("recognized_text"))
        .withColumn("event_date", dates.parse_stamp_date("token", window))
    )


def parse_header_dates(link_headers: DataFrame, window: DateWindow) -> DataFrame:
    """Add the parsed ``header_date``, a ``valid`` flag, and ``event_date`` (null unless valid)."""
    header_date = F.col("header_date")
    is_valid = F.coalesce(window.contains(header_date), F.lit(False))
    return link_headers.withColumn(
        "header_date", dates.header_date("last_modified")
    ).withColumns({"valid": is_valid, "event_date": F.when(is_valid, header_date)})


def extract_post_timestamps(
    post_pages: DataFrame, host: str = DEFAULT_POST_HOST
) -> DataFrame:
    """Add ``stamp_text``: the text of the first span in the post's first self-link, or ``''`` if missing.

    Quoted posts use the same timestamp markup, but link to other paths.
    """
    return post_pages.withColumn("stamp_text", _extract_post_timestamp(host))


def parse_post_dates(
    post_pages: DataFrame, window: DateWindow, host: str = DEFAULT_POST_HOST
) -> DataFrame:
    """Add ``stamp_text`` and ``event_date`` (null unless valid) to each rendered post."""
    timestamps = extract_post_timestamps(post_pages, host)
    return timestamps.withColumn(
        "event_date", window.keep(dates.parse_post_date("stamp_text"))
    )


def union_picture_attempts(ocr_texts: DataFrame, link_headers: DataFrame) -> DataFrame:
    """Union the OCR and header logs, treating the header fetch as the last attempt.

    Out-of-range OCR attempt numbers become null: the picture is kept, but those rows cannot date it.
    """
    attempt = F.when(F.col("attempt").between(1, OCR_ATTEMPTS), F.col("attempt")).alias(
        "attempt"
    )
    ocr_attempts = ocr_texts.select(
        "url", attempt, "fetched_at", remove_whitespace("text").alias("recognized_text")
    )
    return ocr_attempts.union(
        link_headers.select("url", F.lit(HEADER_ATTEMPT), "fetched_at", "last_modified")
    )


@reusable
def attempt_date(window: DateWindow) -> Column:
    """Parse the date from a row of :func:`union_picture_attempts`; null if there is no valid date."""
    header_date = window.keep(dates.header_date("recognized_text"))
    stamp_date = dates.parse_stamp_date(
        dates.extract_stamp_token("recognized_text"), window
    )
    return F.when(F.col("attempt") == HEADER_ATTEMPT, header_date).otherwise(stamp_date)


@reusable
def winning_attempt(last: int, day: str = "event_date") -> Column:
    """Aggregate a link's fetches to the struct ``(attempt, recognized_text, event_date)``.

    Only the latest fetch of each attempt is used, even if it failed. Selects the lowest-numbered
    attempt with a date, falling back to attempt ``last`` and its text if none has one.
    """
    fetch = F.struct("fetched_at", "recognized_text", F.col(day).alias("event_date"))

    def build_candidate(attempt: int) -> Column:
        latest_fetch = F.max(F.when(F.col("attempt") == attempt, fetch))
        fields = (
            latest_fetch[name].alias(name) for name in ("recognized_text", "event_date")
        )
        result = F.struct(F.lit(attempt).alias("attempt"), *fields)
        return (
            result
            if attempt == last
            else F.when(latest_fetch["event_date"].isNotNull(), result)
        )

    return F.coalesce(*map(build_candidate, range(1, last + 1)))


def date_pictures(
    ocr_texts: DataFrame, link_headers: DataFrame, window: DateWindow
) -> DataFrame:
    """Return one row per picture, dated by its first valid OCR date stamp or else by its header."""
    attempts = union_picture_attempts(ocr_texts, link_headers).withColumn(
        "event_date", attempt_date(window)
    )
    source = F.when(F.col("attempt") == HEADER_ATTEMPT, "metadata").otherwise("picture")
    return (
        _select_best_attempt(attempts, HEADER_ATTEMPT)
        .withColumn("date_source", source)
        .select("url", *DATE_FIELDS)
    )


def date_posts(
    post_pages: DataFrame, window: DateWindow, host: str = DEFAULT_POST_HOST
) -> DataFrame:
    """Return one row per post, dated by the first attempt with a valid timestamp."""
    attempts = parse_post_dates(post_pages, window, host).withColumnRenamed(
        "stamp_text", "recognized_text"
    )
    return _select_best_attempt(attempts, POST_ATTEMPTS)


def date_evidence(
    evidence: EvidenceLogs, window: DateWindow, host: str = DEFAULT_POST_HOST
) -> DataFrame:
    """Return one row per ``link_final``, dated from the picture or post logs according to its type."""
    is_post = classify.is_post_url("url")
    pictures = date_pictures(
        evidence.ocr_texts.filter(~is_post),
        evidence.link_headers.filter(~is_post),
        window,
    )
    posts = date_posts(evidence.post_pages.filter(is_post), window, host).withColumn(
        "date_source", F.lit("post")
    )
    return pictures.unionByName(posts).withColumnRenamed("url", "link_final")


def attach_dates(
    rows: DataFrame, link_dates: DataFrame, join: JoinFn = lookup
) -> DataFrame:
    """Join the date fields onto ``rows`` by ``link_final``.

    A link that was never fetched is treated as failing its last attempt. Rows without a link get nulls.
    """
    is_post = classify.is_post_url("link_final")
    return join(rows, link_dates, "link_final").select(
        *rows.columns,
        F.coalesce(
            "date_source", F.when(is_post, "post").when(~is_post, "metadata")
        ).alias("date_source"),
        F.coalesce(
            "attempt", F.when(is_post, POST_ATTEMPTS).when(~is_post, HEADER_ATTEMPT)
        ).alias("attempt"),
        "recognized_text",
        "event_date",
    )


@reusable
def _extract_post_timestamp(host: str) -> Column:
    def find_anchor(path: Column) -> Column:
        anchors = listing.anchors("html")
        return F.get(
            F.filter(
                anchors, lambda anchor: html.get_attribute(anchor, "href") == path
            ),
            0,
        )

    self_link = bind_once(
        F.regexp_replace("url", rf"^https?://\Q{host}\E(?![^/?#])", ""), find_anchor
    )
    return F.coalesce(
        trim(html.text(html.find_first_element(self_link, "span"))), F.lit("")
    )


def _select_best_attempt(attempts: DataFrame, last: int) -> DataFrame:
    """Select the best attempt per URL, nulling ineligible text (e.g. OCR noise) before the shuffle."""
    is_eligible = F.col("event_date").isNotNull() | (F.col("attempt") == last)
    return (
        attempts.withColumn(
            "recognized_text", F.when(is_eligible, F.col("recognized_text"))
        )
        .groupBy("url")
        .agg(winning_attempt(last).alias("winner"))
        .select("url", "winner.*")
    )
