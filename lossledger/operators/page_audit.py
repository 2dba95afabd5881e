"""Data quality checks for listing pages: markup parsing and count reconciliation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.functions import classify, html, listing
from lossledger.functions.columns import filter_here
from lossledger.operators.entries import drop_known_errors
from lossledger.operators.pages import (
    ITEM_POSITION,
    heading_totals,
    extract_list_items,
    extract_listed_links,
    extract_loss_lists,
    with_loss_lists,
)


def page_health(pages: DataFrame) -> DataFrame:
    """Return one row per page with its ``status`` and counts of parsed and unrecognised elements.

    The status is ``missing``, ``broken``, ``empty`` or ``ok``. Runs in a single pass without a shuffle.
    """
    items = F.flatten(
        F.transform("lists", lambda loss_list: listing.items(loss_list["list_markup"]))
    )
    anchors = F.flatten(F.transform(items, listing.anchors))
    actions = F.transform(
        F.transform(anchors, lambda anchor: listing.clean_label(html.text(anchor))),
        classify.action,
    )
    counts = {
        "blocks": _count_matching("blocks"),
        "broken_blocks": _count_matching("blocks", listing.is_broken),
        "lists": _count_matching("lists"),
        "lists_without_country": _count_matching(
            "lists", lambda loss_list: loss_list["country"] == ""
        ),
        "lists_without_category": _count_matching(
            "lists", lambda loss_list: loss_list["category"] == ""
        ),
        "links": _count_matching("actions"),
        "unknown_actions": _count_matching(
            "actions", lambda action: ~action.isin(*classify.OUTCOMES)
        ),
    }
    status = (
        F.when(F.col("missing"), "missing")
        .when(F.col("broken_blocks") > 0, "broken")
        .when(F.col("links") == 0, "empty")
        .otherwise("ok")
    )
    return (
        with_loss_lists(pages)
        .withColumn("actions", actions)
        .withColumns({"missing": F.col("blocks").isNull(), **counts})
        .select("page_id", "url", status.alias("status"), *counts)
    )


def reconcile_heading_totals(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Compare each total ``stated`` in a heading with the units ``counted`` in the lists under it.

    Headings and lists are joined by position because their names are normalised differently.
    """
    heading_positions = F.array_distinct(
        F.array_compact(F.array("owner_pos", "category_pos"))
    )
    # A null outcome represents the heading's overall total, so it cannot collide with a real label.
    unit_counts = (
        drop_known_errors(extract_listed_links(pages), rules)
        .select(
            "page_id",
            F.explode(heading_positions).alias("block_pos"),
            "action",
            "unit_count",
        )
        .withColumn("outcome", F.explode(F.array(F.lower("action"), F.lit(None))))
        .groupBy("page_id", "block_pos", F.struct("outcome").alias("scope"))
        .agg(F.sum("unit_count").alias("counted"))
    )
    outcome = F.when(F.col("measure") != "total", F.lower("measure")).alias("outcome")
    return (
        heading_totals(pages)
        .withColumn("scope", F.struct(outcome))
        .join(unit_counts, ["page_id", "block_pos", "scope"], "left")
        .fillna({"counted": 0})
        .select(
            "page_id",
            "block_pos",
            "measure",
            "subject",
            F.col("n").alias("stated"),
            "counted",
        )
        .withColumn("difference", F.col("counted") - F.col("stated"))
    )


def audit_unit_numbers(pages: DataFrame) -> DataFrame:
    """Return items whose labels have missing, duplicate or out-of-range unit numbers (1 to the stated count)."""
    stated = F.col("stated")
    numbers = F.col("numbers")
    numbers_per_link = F.transform(
        listing.anchors("item_markup"),
        lambda anchor: listing.parse_unit_numbers(
            listing.clean_label(html.text(anchor))
        ),
    )
    in_range_count = _count_matching(
        F.array_distinct(numbers), lambda number: number.between(1, stated)
    )
    duplicates = F.filter(
        numbers, lambda number, index: number == F.get(numbers, index - 1)
    )
    error_counts = {
        "missing": stated - in_range_count,
        "repeated": _count_matching(F.array_distinct(duplicates)),
        "excess": _count_matching(F.array_distinct(numbers)) - in_range_count,
    }
    return (
        extract_list_items(extract_loss_lists(pages))
        .withColumns(
            {
                "stated": listing.parse_unit_count("item_text"),
                "numbers": F.sort_array(F.flatten(numbers_per_link)),
            }
        )
        .withColumns(error_counts)
        .select(*ITEM_POSITION, "model", "stated", *error_counts)
        .transform(filter_here, stated.isNotNull() & (F.greatest(*error_counts) > 0))
    )


def _count_matching(
    values: Column | str, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Count the array elements that satisfy the optional predicate. Returns 0 for a null array."""
    matches = F.filter(values, predicate) if predicate else values
    return F.coalesce(F.array_size(matches), F.lit(0)).cast("bigint")
