"""Warehouse integrity checks, reconciliation against source data, and repairs."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.functions.classify import OUTCOMES
from lossledger.functions.columns import filter_here
from lossledger.functions.dates import DateWindow
from lossledger.operators.skew import broadcast_or_salt, lookup
from lossledger.operators.star import (
    StarSchema,
    entry_key,
    get_keyed_facts,
    get_logged_keys,
    loss_key,
    denormalise_facts,
    denormalise_models,
    with_category,
    with_side,
)
from lossledger.schemas import CATEGORIES, COUNTRIES, FACTS, MODELS

_TOTAL_GROUP_COLUMNS = ("side", "category", "impact_type")


@dataclass(frozen=True)
class TableAudit:
    """An audited table, its check names, and the failing rows (``offenders``) with their ``failed_checks``."""

    table: DataFrame
    checks: tuple[str, ...]
    offenders: DataFrame

    @classmethod
    def of(
        cls, table: DataFrame, joined: DataFrame, checks: Mapping[str, Column]
    ) -> TableAudit:
        failed_checks = F.array_compact(
            F.array(*(F.when(condition, name) for name, condition in checks.items()))
        )
        invalid_rows = joined.filter(reduce(operator.or_, checks.values()))
        return cls(
            table,
            tuple(checks),
            invalid_rows.select(*table.columns, failed_checks.alias("failed_checks")),
        )

    def summary(self, stored_invalid_rows: DataFrame) -> DataFrame:
        """Count violations per check from the persisted failing rows, including checks with no violations."""
        check_counts = [
            F.struct(
                F.lit(name).alias("check_name"),
                F.count_if(F.array_contains("failed_checks", name)).alias("violations"),
            )
            for name in self.checks
        ]
        violations = stored_invalid_rows.agg(
            F.array(*check_counts).alias("lines")
        ).select(F.inline_outer("lines"))
        return violations.withColumn("checked", self.table.agg(F.count("*")).scalar())


def audit_integrity(star: StarSchema, window: DateWindow) -> dict[str, TableAudit]:
    """Check each table for orphaned foreign keys, inconsistencies, invalid values and duplicate names."""
    countries = star.countries
    categories = star.categories
    models = star.models
    facts = star.facts
    model_categories = models.select(
        F.col("id").alias("equipment_type"), "category_type_id", F.lit(1).alias("model")
    )
    joined_facts = (
        facts.transform(_with_foreign_key_marker, "impacted_side_id", countries, "side")
        .transform(
            _with_foreign_key_marker, "equipment_category", categories, "category"
        )
        .transform(broadcast_or_salt, model_categories, "equipment_type")
    )
    fact_checks = {
        "fact_side": F.isnull("side"),
        "fact_category": F.isnull("category"),
        "fact_model": F.isnull("model"),
        "fact_category_mismatch": F.col("equipment_category")
        != F.col("category_type_id"),
        "fact_link": F.isnull("source_link_original"),
        "fact_outcome": F.isnull("impact_type") | ~F.col("impact_type").isin(*OUTCOMES),
        "fact_date": ~window.contains(F.col("event_date")),
    }
    joined_models = _with_foreign_key_marker(
        models, "category_type_id", categories, "category"
    )
    joined_models = _with_foreign_key_marker(
        joined_models, "country_of_origin_id", countries, "producer"
    )
    model_checks = {
        "model_category": F.isnull("category"),
        "model_producer": F.isnotnull("country_of_origin_id") & F.isnull("producer"),
    }
    return {
        FACTS: TableAudit.of(facts, joined_facts, fact_checks),
        MODELS: TableAudit.of(models, joined_models, model_checks),
        COUNTRIES: _audit_duplicate_names(countries, "full_name", "country_name"),
        CATEGORIES: _audit_duplicate_names(categories, "c_eng_name", "category_name"),
    }


def page_units(current_entries: DataFrame) -> DataFrame:
    """Return the maximum per-page unit count for each ``entry_key``."""
    return (
        current_entries.groupBy(entry_key().alias("entry_key"), "page_id")
        .agg(F.sum("unit_count").alias("on_page"))
        .groupBy("entry_key")
        .agg(F.max("on_page").alias("page_units"))
    )


def adjustments(
    entries: DataFrame, current_pages: DataFrame, star: StarSchema
) -> DataFrame:
    """Return unit adjustments for loaded entries that were later ``withdrawn``, ``superseded`` or ``recounted``.

    ``current_pages`` holds each listing's current ``page_id`` and a ``broken`` flag. An entry may be missing
    only because the page is broken, so every entry that ever appeared in such a listing is excluded. Each
    ``adjustment`` is attributed to the minimum (side, category, outcome) among the key's facts.
    """
    current_entries = lookup(entries, current_pages, "page_id", "left_semi")
    historical_keys = entries.select(
        "url", entry_key().alias("entry_key"), loss_key().alias("loss_key")
    ).distinct()
    listed_losses = current_entries.select(
        loss_key().alias("loss_key"), F.lit(True).alias("listed")
    ).distinct()
    eligible_keys = (
        broadcast_or_salt(
            broadcast_or_salt(historical_keys, current_pages, "url"),
            listed_losses,
            "loss_key",
        )
        .groupBy("entry_key")
        .agg(F.bool_or("broken").alias("broken"), F.bool_or("listed").alias("listed"))
        .filter(~F.col("broken"))
    )
    fact_counts = denormalise_facts(star).groupBy(entry_key().alias("entry_key"))
    fact_counts = fact_counts.agg(
        F.count("*").alias("units"),
        F.min(F.struct(*_TOTAL_GROUP_COLUMNS)).alias("group"),
    )
    reason = (
        F.when(F.col("page_units") > 0, "recounted")
        .when(F.col("listed"), "superseded")
        .otherwise("withdrawn")
    )
    adjustment = F.coalesce("page_units", F.lit(0)) - F.col("units")
    return (
        eligible_keys.join(page_units(current_entries), "entry_key", "left")
        .join(fact_counts, "entry_key")
        .filter(adjustment != 0)
        .select(
            "entry_key",
            "group.*",
            reason.alias("reason"),
            adjustment.alias("adjustment"),
        )
    )


def restated_totals(entry_adjustments: DataFrame, star: StarSchema) -> DataFrame:
    """Sum ``logged`` units, :func:`adjustments` by reason, and their total per side, category and outcome."""
    reasons = ("logged", "withdrawn", "superseded", "recounted")
    counts = star.facts.groupBy(
        "impacted_side_id", "equipment_category", "impact_type"
    ).count()
    logged_counts = with_category(with_side(counts, star.countries), star.categories)
    line_items = entry_adjustments.select(*_TOTAL_GROUP_COLUMNS, "reason", "adjustment")
    line_items = line_items.union(
        logged_counts.select(*_TOTAL_GROUP_COLUMNS, F.lit("logged"), "count")
    )
    sums = (
        F.sum(F.when(F.col("reason") == name, F.col("adjustment")).otherwise(0)).alias(
            name
        )
        for name in reasons
    )
    return line_items.groupBy(*_TOTAL_GROUP_COLUMNS).agg(
        *sums, F.sum("adjustment").alias("restated")
    )


def find_unit_count_mismatches(
    current_entries: DataFrame, star: StarSchema
) -> DataFrame:
    """Return entries whose unit count on the current pages differs from the fact table."""
    return (
        page_units(current_entries)
        .join(
            get_logged_keys(star).select(
                "entry_key", F.col("units").alias("logged_units")
            ),
            "entry_key",
        )
        .withColumn("difference", F.col("page_units") - F.col("logged_units"))
        .filter(F.col("difference") != 0)
    )


def find_match_key_collisions(entries: DataFrame, star: StarSchema) -> DataFrame:
    """Return entry keys shared by multiple distinct links.

    Links are deduplicated first, so each key's collected list holds only variants of the same URL.
    """
    return (
        entries.select(
            entry_key().alias("entry_key"),
            "link_original",
            F.lit(False).alias("logged"),
        )
        .union(
            get_keyed_facts(star, "entry_key").select(
                "entry_key", "source_link_original", F.lit(True)
            )
        )
        .groupBy("entry_key", "link_original")
        .agg(F.bool_or("logged").alias("logged"))
        .groupBy("entry_key")
        .agg(
            F.sort_array(F.collect_list("link_original")).alias("links"),
            F.count("*").alias("n_links"),
            F.count_if(~F.col("logged")).alias("unlogged_links"),
        )
        .filter(F.col("n_links") > 1)
    )


def compare_sources(
    entries: DataFrame, legacy_records: DataFrame, star: StarSchema
) -> DataFrame:
    """Count losses by the combination of sources that contain them: pages, legacy files and fact table."""
    sources = {
        "pages": entries.select(loss_key()),
        "legacy": legacy_records.select(loss_key()),
        "log": get_keyed_facts(star, "loss_key").select("loss_key"),
    }
    tagged_keys = [
        keys.toDF("loss_key").withColumn("source", F.lit(name))
        for name, keys in sources.items()
    ]
    return (
        filter_here(reduce(DataFrame.union, tagged_keys), F.isnotnull("loss_key"))
        .groupBy("loss_key")
        .agg(*(F.count_if(F.col("source") == name).alias(name) for name in sources))
        .groupBy(*((F.col(name) > 0).alias(f"in_{name}") for name in sources))
        .agg(
            F.count("*").alias("losses"),
            F.sum("legacy").alias("legacy_records"),
            F.sum("log").alias("logged_units"),
        )
    )


def undated_links(facts: DataFrame) -> DataFrame:
    """Count undated ``facts`` per resolved link (``link_final``)."""
    undated = facts.filter(F.isnull("event_date") & F.isnotnull("source_link_final"))
    return undated.groupBy(F.col("source_link_final").alias("link_final")).agg(
        F.count("*").alias("facts")
    )


def backfill_dates(facts: DataFrame, link_dates: DataFrame) -> DataFrame:
    """Backfill null ``event_date`` values from ``link_dates``. Facts that already have a date skip the join."""
    undated = facts.filter(F.isnull("event_date")).drop("event_date")
    backfilled = broadcast_or_salt(
        undated,
        link_dates.select("source_link_final", "event_date"),
        "source_link_final",
    )
    return facts.filter(F.isnotnull("event_date")).unionByName(backfilled)


def duplicate_models(star: StarSchema) -> DataFrame:
    """Return duplicate models, each with its surviving record: the lowest id with the same ``model_key``."""
    models = denormalise_models(star)
    survivors = models.groupBy("model_key").agg(
        F.min("id").alias("survivor_id"), F.min_by("model", "id").alias("survivor_name")
    )
    fact_counts = star.facts.groupBy(F.col("equipment_type").alias("id")).agg(
        F.count("*").alias("facts_moved")
    )
    return (
        lookup(models, survivors, "model_key", "inner")
        .filter(F.col("id") != F.col("survivor_id"))
        .join(fact_counts, "id", "left")
        .fillna({"facts_moved": 0})
        .select(
            "id",
            F.col("model").alias("series_number"),
            "survivor_id",
            "survivor_name",
            "facts_moved",
        )
    )


def remap_duplicate_models(facts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Replace each model id from :func:`duplicate_models` with its ``survivor_id`` in the fact table."""
    id_mapping = duplicates.select(F.col("id").alias("equipment_type"), "survivor_id")
    return (
        broadcast_or_salt(facts, id_mapping, "equipment_type")
        .withColumn("equipment_type", F.coalesce("survivor_id", "equipment_type"))
        .select(*facts.columns)
    )


def _with_foreign_key_marker(
    rows: DataFrame, foreign_key: str, dimension: DataFrame, marker: str
) -> DataFrame:
    """Add a ``marker`` column that is null when the foreign key has no matching id in the dimension."""
    return broadcast_or_salt(
        rows, dimension.select("id", F.lit(1)).toDF(foreign_key, marker), foreign_key
    )


def _audit_duplicate_names(
    dimension: DataFrame, name_col: str, check_name: str
) -> TableAudit:
    min_ids = dimension.groupBy(name_col).agg(F.min("id").alias("oldest_id"))
    return TableAudit.of(
        dimension,
        lookup(dimension, min_ids, name_col),
        {check_name: F.col("id") > F.col("oldest_id")},
    )
