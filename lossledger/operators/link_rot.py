"""Detect link rot: evidence URLs that were once fetched successfully and now fail."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.operators.dating import extract_post_timestamps
from lossledger.operators.entries import extract_landing_images
from lossledger.operators.images import measure_pictures
from lossledger.operators.skew import broadcast_or_salt, lookup


def fetch_outcomes(
    landing_pages: DataFrame,
    post_pages: DataFrame,
    ocr_texts: DataFrame,
    placeholder_url: str,
    post_host: str,
) -> DataFrame:
    """Return the ``picture_url`` and whether any attempt ``worked``, per ``kind``, ``url`` and ``fetched_at``.

    A landing page that shows the host's removed-image placeholder (``placeholder_url``) counts as a failure.
    """

    def select_attempts(
        kind: str, fetch_log: DataFrame, succeeded: Column, picture_url: Column
    ) -> DataFrame:
        columns = (
            F.lit(kind),
            "url",
            "fetched_at",
            succeeded.eqNullSafe(True),
            picture_url.cast("string"),
        )
        return fetch_log.select(*columns).toDF(
            "kind", "url", "fetched_at", "worked", "picture_url"
        )

    image_url = F.col("main_image")
    attempt_dfs = (
        select_attempts(
            "landing",
            extract_landing_images(landing_pages),
            ~image_url.isin("", placeholder_url),
            image_url,
        ),
        select_attempts(
            "post",
            extract_post_timestamps(post_pages, post_host),
            F.col("stamp_text") != "",
            F.lit(None),
        ),
        select_attempts("picture", ocr_texts, F.isnotnull("text"), F.col("url")),
    )
    by_fetch = reduce(DataFrame.union, attempt_dfs).groupBy("kind", "url", "fetched_at")
    return by_fetch.agg(
        F.max("worked").alias("worked"), F.max("picture_url").alias("picture_url")
    )


def find_dead_links(
    fetches: DataFrame, pictures: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the URLs that have failed since their last successful fetch, with the impact of each.

    ``archived`` indicates whether a readable copy of the image is stored, and ``units`` counts the facts
    that cite the URL. ``fetches`` is read several times, so it should be staged.
    """
    key_cols = ["kind", "url"]
    latest_fetch = F.max(
        F.struct(F.col("fetched_at").alias("last_good_at"), "picture_url")
    )
    last_success = (
        fetches.filter("worked").groupBy(*key_cols).agg(latest_fetch.alias("good"))
    )
    dead_links = (
        broadcast_or_salt(
            fetches.filter(~F.col("worked")), last_success, key_cols, "inner"
        )
        .filter(F.col("fetched_at") > F.col("good.last_good_at"))
        .groupBy(*key_cols, "good")
        .agg(F.min("fetched_at").alias("failing_since"), F.count("*").alias("failures"))
        .select(
            *key_cols,
            "good.last_good_at",
            "failing_since",
            "failures",
            "good.picture_url",
        )
    )
    archived_urls = (
        measure_pictures(pictures)
        .select("url", F.lit(True))
        .toDF("picture_url", "archived")
    )
    cited_urls = facts.select(
        F.explode(
            F.array_distinct(F.array("source_link_original", "source_link_final"))
        ).alias("url")
    )
    unit_counts = cited_urls.groupBy("url").agg(F.count("*").alias("units"))
    return (
        lookup(dead_links, archived_urls, "picture_url")
        .join(unit_counts, "url", "left")
        .fillna({"archived": False, "units": 0})
        .select(*dead_links.columns, "archived", "units")
    )
