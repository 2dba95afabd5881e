"""Data quality audits for date extraction: coverage, ambiguous dates, spot checks and the backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossledger.functions import classify, dates
from lossledger.functions.columns import filter_here
from lossledger.functions.dates import DateWindow
from lossledger.operators import dating
from lossledger.operators.dating import (
    HEADER_ATTEMPT,
    OCR_ATTEMPTS,
    POST_ATTEMPTS,
    EvidenceLogs,
)
from lossledger.operators.pages import ITEM_POSITION, LINK_POSITION
from lossledger.operators.skew import top_k_per_group


def dating_coverage(link_dates: DataFrame) -> DataFrame:
    """Count links by kind, pictures by method and OCR-dated pictures by attempt, with section totals.

    All report rows come from one global aggregation, so rows with zero links are included.
    """
    source = F.col("date_source")
    is_picture = source != "post"
    is_ocr_dated = source == "picture"
    attempt_conditions = {
        str(n): is_ocr_dated & (F.col("attempt") == n)
        for n in range(1, OCR_ATTEMPTS + 1)
    }
    sections = {
        "kind": {"picture": is_picture, "post": ~is_picture, "total": F.lit(True)},
        "method": {
            "recognition": is_ocr_dated,
            "metadata": source == "metadata",
            "total": is_picture,
        },
        "attempt": {**attempt_conditions, "total": is_ocr_dated},
    }
    report_rows = [
        F.struct(
            F.lit(section).alias("section"),
            F.lit(item).alias("item"),
            F.count_if(condition).alias("links"),
            F.count_if(condition & F.col("event_date").isNotNull()).alias("dated"),
            F.try_divide(
                100 * F.count_if(condition), F.count_if(conditions["total"])
            ).alias("percentage"),
        )
        for section, conditions in sections.items()
        for item, condition in conditions.items()
    ]
    return link_dates.agg(F.array(*report_rows).alias("lines")).select(
        F.inline_outer("lines")
    )


def join_stamp_and_header_dates(
    ocr_texts: DataFrame, link_headers: DataFrame, window: DateWindow
) -> DataFrame:
    """Return the OCR-dated pictures, each with the ``header_date`` from its latest header fetch."""
    header_fetched_at = F.when(F.col("attempt") == HEADER_ATTEMPT, F.col("fetched_at"))
    return (
        dating.union_picture_attempts(ocr_texts, link_headers)
        .withColumn("event_date", dating.attempt_date(window))
        .groupBy("url")
        .agg(
            dating.winning_attempt(HEADER_ATTEMPT).alias("winner"),
            F.max_by("event_date", header_fetched_at).alias("header_date"),
        )
        .select("url", "winner.*", "header_date")
        .filter(F.col("attempt") != HEADER_ATTEMPT)
    )


def find_ambiguous_dates(stamp_dates: DataFrame, window: DateWindow) -> DataFrame:
    """Return the rows of :func:`join_stamp_and_header_dates` whose stamp parses to multiple valid dates.

    A photo predates its upload, so the latest candidate on or before the header date is suggested.
    """
    candidates_before_upload = F.filter(
        "candidates", lambda candidate: candidate <= F.col("header_date")
    )
    return (
        stamp_dates.withColumn("token", dates.extract_stamp_token("recognized_text"))
        .withColumn(
            "candidates",
            F.sort_array(
                F.array_distinct(dates.parse_stamp_candidates("token", window))
            ),
        )
        .transform(filter_here, F.size("candidates") > 1)
        .select("url", "token", "event_date", "candidates", "header_date")
        .withColumn(
            "suggested_date",
            F.coalesce(F.array_max(candidates_before_upload), "event_date"),
        )
    )


def stamp_header_lag(stamp_dates: DataFrame) -> DataFrame:
    """Summarise the lag in days from stamp date to header date per image host.

    Expects the output of :func:`join_stamp_and_header_dates`. Percentiles are exact and are
    computed from a histogram whose size is bounded by the date window.
    """
    lag, pictures = F.col("lag"), F.col("pictures")
    histogram = (
        stamp_dates.filter(F.col("header_date").isNotNull())
        .groupBy(
            F.lower(F.regexp_extract("url", "://([^/]*)", 1)).alias("host"),
            F.datediff("header_date", "event_date").alias("lag"),
        )
        .agg(F.count("*").alias("pictures"))
    )
    by_host = Window.partitionBy("host")

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("total") * percent, lag))

    return (
        histogram.withColumns(
            {
                "up_to": F.sum(pictures).over(by_host.orderBy(lag)),
                "total": F.sum(pictures).over(by_host),
            }
        )
        .groupBy("host")
        .agg(
            F.sum(pictures).alias("pictures"),
            F.sum(F.when(lag == 0, pictures).otherwise(0)).alias("same_day"),
            F.sum(F.when(lag < 0, pictures).otherwise(0)).alias("negative"),
            (F.sum(lag * pictures) / F.sum(pictures)).alias("mean_lag"),
            percentile(50).alias("median_lag"),
            percentile(90).alias("p90_lag"),
        )
    )


def diff_dates_between_windows(
    ocr_texts: DataFrame,
    link_headers: DataFrame,
    old_window: DateWindow,
    new_window: DateWindow,
) -> DataFrame:
    """Return the pictures whose date differs between two date windows, scanning the logs once."""
    old_date = F.col("old.event_date")
    new_date = F.col("new.event_date")
    return (
        dating.union_picture_attempts(ocr_texts, link_headers)
        .withColumns(
            {
                "in_old": dating.attempt_date(old_window),
                "in_new": dating.attempt_date(new_window),
            }
        )
        .withColumn("recognized_text", F.lit(None).cast("string"))
        .groupBy("url")
        .agg(
            dating.winning_attempt(HEADER_ATTEMPT, "in_old").alias("old"),
            dating.winning_attempt(HEADER_ATTEMPT, "in_new").alias("new"),
        )
        .filter(~old_date.eqNullSafe(new_date))
        .select(
            "url",
            F.when(old_date.isNull(), "gained").otherwise("moved").alias("change_type"),
            F.col("old.attempt").alias("old_attempt"),
            old_date.alias("old_date"),
            F.col("new.attempt").alias("new_attempt"),
            new_date.alias("new_date"),
        )
    )


def build_evidence_backlog(
    citations: DataFrame, link_dates: DataFrame, evidence: EvidenceLogs
) -> DataFrame:
    """Return the next ``task`` for each URL cited by undated entries.

    ``citations`` has each ``link_original`` with its ``link_final``, ``entries`` and ``units``.
    """
    is_unresolved = F.col("unresolved")
    is_post = classify.is_post_url("url")
    cited_urls = citations.groupBy(
        F.coalesce("link_final", "link_original").alias("url"),
        F.col("link_final").isNull().alias("unresolved"),
    ).agg(F.sum("entries").alias("entries"), F.sum("units").alias("units"))

    picture_attempts = dating.union_picture_attempts(
        evidence.ocr_texts, evidence.link_headers
    ).filter(~is_post)
    post_attempts = evidence.post_pages.filter(
        is_post & F.col("attempt").between(1, POST_ATTEMPTS)
    )
    attempt_bitmasks = (
        picture_attempts.select("url", "attempt")
        .union(post_attempts.select("url", "attempt"))
        .groupBy("url")
        .agg(F.bit_or(F.expr("shiftleft(1, attempt)")).alias("made"))
    )
    all_attempts = F.sequence(
        F.lit(1), F.when(is_post, POST_ATTEMPTS).otherwise(HEADER_ATTEMPT)
    )
    next_attempt = F.array_min(
        F.filter(all_attempts, lambda n: F.getbit(F.coalesce("made", F.lit(0)), n) == 0)
    )
    task = (
        F.when(is_unresolved, "landing")
        .when(F.col("next_attempt").isNull(), "manual")
        .when(is_post, "post")
        .when(F.col("next_attempt") == HEADER_ATTEMPT, "header")
        .otherwise("ocr")
    )
    return (
        cited_urls.join(
            link_dates.select(F.col("link_final").alias("url"), "event_date"),
            "url",
            "left",
        )
        .filter(is_unresolved | F.col("event_date").isNull())
        .join(attempt_bitmasks, "url", "left")
        .withColumn("next_attempt", F.when(~is_unresolved, next_attempt))
        .select(task.alias("task"), "url", "next_attempt", "entries", "units")
    )


def limit_links(entries: DataFrame, k: int) -> DataFrame:
    """Return the first ``k`` distinct final links per ``kind``, in deterministic order, for a trial run."""
    kind = F.when(classify.is_post_url("link_final"), "post").otherwise("picture")
    links = dating.distinct_links(entries).withColumn("kind", kind)
    return top_k_per_group(links, ["kind"], ["link_final"], k).select(
        "kind", "position", "link_final"
    )


def spot_check_sample(picture_dates: DataFrame, size: int, seed: str) -> DataFrame:
    """Return a reproducible random sample of OCR-dated pictures; a larger ``size`` yields a superset."""
    ocr_dated = picture_dates.filter(F.col("date_source") == "picture")
    hashed = ocr_dated.withColumn(
        "lot", F.sha2(F.concat(F.lit(f"{seed}:"), "url"), 256)
    )
    sample = top_k_per_group(hashed, ["date_source"], ["lot"], size)
    return sample.select("url", "position", "attempt", "recognized_text", "event_date")


def verdict_counts() -> list[Column]:
    """Return aggregate expressions that compare ``event_date`` with the manually verified ``checked_date``."""
    actual = F.col("event_date")
    expected = F.col("checked_date")
    is_swapped = (
        (F.year(actual) == F.year(expected))
        & (F.month(actual) == F.day(expected))
        & (F.day(actual) == F.month(expected))
    )
    verdict = (
        F.when(actual.isNull(), "undated")
        .when(actual == expected, "correct")
        .when(is_swapped, "swapped")
    )
    verdict = verdict.otherwise("wrong")
    return [
        F.count("*").alias("checked"),
        *(
            F.count_if(verdict == name).alias(name)
            for name in ("undated", "correct", "swapped", "wrong")
        ),
        F.try_divide(F.count_if(verdict == "correct"), F.count(actual)).alias(
            "accuracy"
        ),
    ]


def spot_check_accuracy(
    picture_files: DataFrame, picture_dates: DataFrame
) -> DataFrame:
    """Compute accuracy against the manually verified dates, grouped by the selected attempt."""
    return (
        picture_files.filter(F.col("checked_date").isNotNull())
        .join(picture_dates, "url", "left")
        .groupBy(F.coalesce("attempt", F.lit(HEADER_ATTEMPT)).alias("attempt"))
        .agg(*verdict_counts())
    )


def estimate_missing_dates(dated_entries: DataFrame) -> DataFrame:
    """Impute each missing date as the midpoint of the nearest dated entries in the same item."""

    def nearest_date(ordering: Column) -> Column:
        window_spec = (
            Window.partitionBy(*ITEM_POSITION)
            .orderBy(ordering)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.last("event_date", ignorenulls=True).over(window_spec)

    min_date = F.least("previous_date", "next_date")
    max_date = F.greatest("previous_date", "next_date")
    return (
        dated_entries.withColumn("previous_date", nearest_date(F.asc("link_pos")))
        .withColumn("next_date", nearest_date(F.desc("link_pos")))
        .filter(F.col("event_date").isNull())
        .select(*LINK_POSITION, "previous_date", "next_date")
        .withColumn(
            "estimated_date",
            F.date_add(
                min_date, F.floor(F.datediff(max_date, min_date) / 2).cast("int")
            ),
        )
    )
