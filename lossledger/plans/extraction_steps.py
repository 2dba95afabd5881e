"""Diagnostic jobs that run one extraction step over the full archive and return its input and output.

Use them to debug how an entry was parsed or to assess the impact of a rule change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.functions import classify, listing
from lossledger.operators import entries, pages
from lossledger.operators.pages import ITEM_POSITION, LINK_POSITION
from lossledger.sources.archive import Archive


def filter_loss_lists(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each ``<ul>`` block is classified as a loss list."""
    block = F.col("block")
    return (
        pages.extract_block_markup(Archive(spark, source).listing_pages())
        .filter(listing.extract_block_tag(block) == "ul")
        .select(
            "page_id", "block_pos", listing.is_loss_list(block).alias("is_loss_list")
        )
    )


def assign_country(spark: SparkSession, source: str) -> DataFrame:
    """Return each loss list's side and the position of its source heading."""
    return _read_loss_lists(spark, source).select(
        "page_id", "block_pos", "owner_pos", "country"
    )


def assign_category(spark: SparkSession, source: str) -> DataFrame:
    """Return each loss list's category and the position of its source heading."""
    return _read_loss_lists(spark, source).select(
        "page_id", "block_pos", "category_pos", "category"
    )


def classify_equipment_type(spark: SparkSession, source: str) -> DataFrame:
    """Return each category's equipment type and list count."""
    return (
        _read_loss_lists(spark, source)
        .groupBy("category", "equipment_type")
        .agg(F.count("*").alias("lists"))
    )


def classify_producer(spark: SparkSession, source: str) -> DataFrame:
    """Return each country flag's producer and item count."""
    items = pages.extract_list_items(_read_loss_lists(spark, source))
    return items.groupBy("flag", "producer").agg(F.count("*").alias("items"))


def model_names(spark: SparkSession, source: str) -> DataFrame:
    """Return each item's text and the model name extracted from it."""
    return pages.extract_list_items(_read_loss_lists(spark, source)).select(
        *ITEM_POSITION, "item_text", "model"
    )


def clean_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the normalised label for each link text."""
    return _count_links(spark, source, "link_text", "action_label")


def classify_action(spark: SparkSession, source: str) -> DataFrame:
    """Return the outcome for each label; labels that match no rule pass through unchanged."""
    return _count_links(spark, source, "action_label", "action")


def count_units(spark: SparkSession, source: str) -> DataFrame:
    """Return the unit count parsed from each label."""
    return _count_links(spark, source, "action_label", "unit_count")


def route_links(spark: SparkSession, source: str) -> DataFrame:
    """Count the occurrences of each link and classify it as a post, image or landing page."""
    return _count_links(spark, source, "link_original").withColumn(
        "route", classify.route("link_original")
    )


def landing_images(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main image from each landing page fetch, including historical fetches."""
    return entries.extract_landing_images(
        Archive(spark, source).table("landing_pages")
    ).distinct()


def drop_known_errors(spark: SparkSession, source: str) -> DataFrame:
    """Return the links that remain after applying the drop rules."""
    return _apply_link_correction(Archive(spark, source), entries.drop_known_errors)


def patch_known_errors(spark: SparkSession, source: str) -> DataFrame:
    """Return all links with the patch rules applied to their labels."""
    return _apply_link_correction(Archive(spark, source), entries.patch_known_errors)


def _read_loss_lists(spark: SparkSession, source: str) -> DataFrame:
    return pages.extract_loss_lists(Archive(spark, source).listing_pages())


def _count_links(spark: SparkSession, source: str, *group_cols: str) -> DataFrame:
    links = pages.extract_evidence_links(
        pages.extract_list_items(
            pages.extract_loss_lists(Archive(spark, source).listing_pages())
        )
    )
    return links.groupBy(*group_cols).agg(F.count("*").alias("links"))


def _apply_link_correction(
    archive: Archive, apply_rules: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    corrected = apply_rules(
        pages.extract_listed_links(archive.listing_pages()),
        archive.table("correction_rules"),
    )
    return corrected.select(*LINK_POSITION, "link_original", "action_label")
