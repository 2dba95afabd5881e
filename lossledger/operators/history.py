"""Current state and change history of listings and outcomes.

The data is skewed: one listing may hold a third of all snapshots, so no listing is sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.operators.entries import extract_corrected_links
from lossledger.operators.skew import broadcast_or_salt, lookup, with_lag_and_lead
from lossledger.operators.star import StarSchema, entry_key, get_keyed_facts, loss_key
from lossledger.storage import stage

SECONDS_PER_DAY = 86_400


def get_latest_snapshots(rows: DataFrame) -> DataFrame:
    """Return the ``fetched_at`` and ``page_id`` of the latest snapshot for each ``url``."""
    return (
        rows.groupBy("url")
        .agg(F.max(F.struct("fetched_at", "page_id")).alias("newest"))
        .select("url", "newest.*")
    )


def get_latest_usable_links(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the corrected links from each listing's latest non-empty snapshot.

    Parsing is expensive, so only each listing's latest page is parsed at first. Older pages are
    parsed as a fallback only for listings whose latest fetch failed or was empty.
    """
    latest_links = stage(
        extract_corrected_links(
            _filter_by_page_id(pages, get_latest_snapshots(pages)), rules
        ),
        "newest-links",
    )
    fallback_pages = broadcast_or_salt(
        pages, latest_links.select("url").distinct(), "url", "left_anti"
    )
    fallback_links = stage(
        extract_corrected_links(_filter_by_page_id(pages, fallback_pages), rules),
        "older-links",
    )
    return latest_links.unionByName(
        _filter_by_page_id(fallback_links, get_latest_snapshots(fallback_links))
    )


def filter_new_pages(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep pages newer than their listing's high-water mark in ``stored``, or whose listing is new."""
    high_water_marks = get_latest_snapshots(stored).select(
        "url", F.struct("fetched_at", "page_id").alias("held")
    )
    is_newer = F.col("held").isNull() | (
        F.struct("fetched_at", "page_id") > F.col("held")
    )
    new_pages = broadcast_or_salt(pages, high_water_marks, "url").filter(is_newer)
    return _filter_by_page_id(pages, stage(new_pages.select("page_id"), "newer-pages"))


def build_snapshot_sequence(entries: DataFrame) -> DataFrame:
    """Return each non-empty snapshot with its ``ordinal`` and its listing's previous and next snapshots."""
    snapshots = entries.select("url", "fetched_at", "page_id").distinct()
    return with_lag_and_lead(snapshots, ["url"], "fetched_at", ["page_id"])


def diff_snapshots(entries: DataFrame, sequence: DataFrame) -> DataFrame:
    """Return the losses ``added``, ``removed`` or ``changed`` between consecutive snapshots."""
    state = F.struct(
        F.sort_array(F.collect_set("action")).alias("actions"),
        F.sum("unit_count").alias("units"),
    )
    states = entries.groupBy("page_id", loss_key().alias("loss_key")).agg(
        state.alias("state")
    )
    old, new = F.col("old"), F.col("new")
    return (
        _pair_consecutive_states(states, "loss_key", sequence)
        .filter(~old.eqNullSafe(new))
        .join(sequence.filter(F.col("previous").isNotNull()), ["url", "ordinal"])
        .select(
            "page_id",
            "loss_key",
            "url",
            F.col("previous.page_id").alias("previous_page_id"),
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            old["actions"].alias("old_actions"),
            new["actions"].alias("new_actions"),
            old["units"].alias("old_units"),
            new["units"].alias("new_units"),
        )
    )


def entry_events(entries: DataFrame, sequence: DataFrame) -> DataFrame:
    """Return an event each time an entry key is added to or removed from a listing.

    Removal events carry the last known ``units``. A key still in the latest snapshot gets a
    synthetic closing event at the next ordinal, with a null ``page_id``.
    """
    states = entries.groupBy("page_id", entry_key().alias("entry_key")).agg(
        F.struct(
            F.sum("unit_count").alias("units"), F.max("fetched_at").alias("seen_at")
        ).alias("state")
    )
    return (
        _pair_consecutive_states(states, "entry_key", sequence)
        .filter(F.col("old").isNull() | F.col("new").isNull())
        .join(sequence, ["url", "ordinal"], "left")
        .withColumn("at", F.coalesce("fetched_at", "old.seen_at"))
        .select(
            "url",
            "entry_key",
            "at",
            F.col("ordinal").alias("snapshot"),
            "page_id",
            "old.units",
        )
    )


def entry_history(events: DataFrame) -> DataFrame:
    """Build one row per validity interval by pairing each addition in :func:`entry_events` with the next event."""
    return (
        with_lag_and_lead(
            events, ["url", "entry_key"], "at", ["snapshot"], carry=["page_id", "units"]
        )
        .filter(F.col("units").isNull())
        .select(
            F.col("page_id").alias("first_page_id"),
            "entry_key",
            "url",
            F.col("at").alias("valid_from"),
            F.when(F.col("next.page_id").isNotNull(), F.col("next.at")).alias(
                "valid_to"
            ),
            (F.col("next.snapshot") - F.col("snapshot")).alias("snapshots"),
            "next.units",
        )
    )


def headline_trend(headlines: DataFrame) -> DataFrame:
    """Return each stated total with the ``increase`` and ``days`` since the previous one, per listing and country."""
    return with_lag_and_lead(
        headlines, ["url", "country"], "fetched_at", ["page_id"], carry=["stated"]
    ).select(
        "page_id",
        "country",
        "url",
        "fetched_at",
        "stated",
        (F.col("stated") - F.col("previous.stated")).alias("increase"),
        F.datediff(F.to_date("fetched_at"), F.to_date("previous.fetched_at")).alias(
            "days"
        ),
    )


def current_totals(headlines: DataFrame) -> DataFrame:
    """Return the latest stated total, peak total and snapshot count per listing and country."""
    return (
        headlines.groupBy("url", "country")
        .agg(
            F.max(F.struct("fetched_at", "page_id", "stated")).alias("newest"),
            F.max("stated").alias("peak_stated"),
            F.count("*").alias("snapshots"),
        )
        .select(
            "url",
            "country",
            "newest.page_id",
            "newest.fetched_at",
            "newest.stated",
            "peak_stated",
            "snapshots",
        )
    )


def logged_outcomes(star: StarSchema) -> DataFrame:
    """Count ``units`` in the fact table per loss, load time and outcome."""
    return (
        get_keyed_facts(star, "loss_key")
        .filter(F.col("impact_type").isNotNull())
        .groupBy("loss_key", "loaded_at", "impact_type")
        .agg(F.count("*").alias("units"))
    )


def with_superseded_time(outcomes: DataFrame) -> DataFrame:
    """Add ``superseded_at`` (the same loss's next load time) and ``is_current`` to :func:`logged_outcomes` rows."""
    loads = with_lag_and_lead(
        outcomes.select("loss_key", "loaded_at").distinct(), ["loss_key"], "loaded_at"
    )
    superseded_loads = loads.filter(F.col("next").isNotNull()).select(
        "loss_key", "loaded_at", F.col("next.loaded_at").alias("superseded_at")
    )
    return lookup(outcomes, superseded_loads, ["loss_key", "loaded_at"]).withColumn(
        "is_current", F.col("superseded_at").isNull()
    )


def outcome_transitions(outcomes: DataFrame) -> DataFrame:
    """Return the count and mean elapsed days of each outcome transition in :func:`logged_outcomes`."""
    from_outcomes = with_superseded_time(outcomes).withColumnRenamed(
        "impact_type", "from_outcome"
    )
    to_outcomes = outcomes.select(
        "loss_key",
        F.col("loaded_at").alias("superseded_at"),
        F.col("impact_type").alias("to_outcome"),
    )
    elapsed_seconds = (F.col("superseded_at") - F.col("loaded_at")).cast(
        "decimal(20, 6)"
    )
    return (
        from_outcomes.join(to_outcomes, ["loss_key", "superseded_at"])
        .filter(F.col("from_outcome") != F.col("to_outcome"))
        .groupBy("from_outcome", "to_outcome")
        .agg(
            F.count("*").alias("transitions"),
            (
                F.sum(elapsed_seconds).cast("double") / F.count("*") / SECONDS_PER_DAY
            ).alias("mean_days"),
        )
    )


def _filter_by_page_id(rows: DataFrame, selected_pages: DataFrame) -> DataFrame:
    """Semi-join on ``page_id`` so that HTML is never shuffled by listing URL, which may be a hot key."""
    return rows.join(selected_pages.select("page_id"), "page_id", "left_semi")


def _pair_consecutive_states(
    states: DataFrame, key: str, sequence: DataFrame
) -> DataFrame:
    """Return the previous (``old``) and current (``new``) snapshot state per listing, ordinal and key.

    Each state is exploded to its own ordinal and the next, so a single aggregation pairs them all.
    """
    offset, state = F.col("step"), F.col("state")
    return (
        states.join(sequence.select("page_id", "url", "ordinal"), "page_id")
        .withColumn("step", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy("url", (F.col("ordinal") + offset).alias("ordinal"), key)
        .agg(
            F.max(F.when(offset == 1, state)).alias("old"),
            F.max(F.when(offset == 0, state)).alias("new"),
        )
    )
