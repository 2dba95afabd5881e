"""Reconcile incoming records with the warehouse: new dimension rows, surrogate ids, new losses and rejects.

A record is a page entry or an adapted legacy line. Both have ``equipment_type``, ``category``,
``model``, ``producer``, ``country``, ``action`` and ``link_original``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossledger.functions import classify
from lossledger.functions.columns import filter_here
from lossledger.functions.text import build_match_key
from lossledger.operators.skew import (
    HASH_BUCKETS,
    JoinFn,
    broadcast_or_salt,
    hash_bucket,
    lookup,
    bloom_prefilter,
)
from lossledger.operators.star import StarSchema, model_key, denormalise_models
from lossledger.storage import Scratch

SNAPSHOT_ORDER = ("fetched_at", "page_id")

CategoryKeyFn = Callable[[Column, Column], Column]


def by_exact_name(name: Column, bucket: Column) -> Column:
    """Return the category join key for page entries: the exact name, ignoring the bucket."""
    return name


def by_loose_name_and_bucket(name: Column, bucket: Column) -> Column:
    """Return the category join key for legacy records: the normalised name and bucket."""
    return build_match_key(name, bucket)


@dataclass(frozen=True)
class Provenance:
    """Metadata written to every fact in a load. ``loaded_at`` is in UTC."""

    conflict_id: int = 1
    source_name: str = "ledger"
    loaded_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    def load_time(self) -> Column:
        return F.lit(self.loaded_at.isoformat()).cast("timestamp_ntz")


def distinct_categories(records: DataFrame) -> DataFrame:
    """Count ``records`` per distinct category spelling and bucket."""
    non_null = filter_here(records, F.isnotnull("category"))
    return non_null.groupBy("category", "equipment_type").agg(
        F.count("*").alias("records")
    )


def distinct_models(records: DataFrame) -> DataFrame:
    """Count ``records`` per distinct spelling of category, model and producer."""
    non_null = filter_here(records, F.isnotnull("category") & F.isnotnull("model"))
    return non_null.groupBy("category", "model", "producer").agg(
        F.count("*").alias("records")
    )


def new_categories(
    records: DataFrame, categories: DataFrame, key: CategoryKeyFn
) -> DataFrame:
    """Return categories missing from the warehouse, deduplicated by key to the spelling that sorts first."""
    spellings = distinct_categories(records).toDF("c_eng_name", "c_type", "records")
    keyed = spellings.withColumn(
        "category_key", key(F.col("c_eng_name"), F.col("c_type"))
    )
    deduplicated = _canonical_spellings(keyed, "category_key", ("c_eng_name", "c_type"))
    return deduplicated.join(
        _category_ids(categories, key), "category_key", "left_anti"
    )


def new_models(records: DataFrame, star: StarSchema) -> DataFrame:
    """Return models missing from the warehouse, deduplicated by key to the spelling that sorts first.

    A model is ``accepted`` if its producer is unknown (``''``) or a stored country. Countries are
    curated by hand, so loads never insert them.
    """
    keyed = distinct_models(records).withColumn("model_key", model_key())
    deduplicated = _canonical_spellings(
        keyed, "model_key", ("category", "model", "producer")
    )
    missing = deduplicated.join(
        denormalise_models(star).select("model_key"), "model_key", "left_anti"
    )
    producers = _country_ids(star.countries).toDF("producer", "country_of_origin_id")
    is_accepted = F.isnotnull("country_of_origin_id") | (F.col("producer") == "")
    return lookup(
        missing, producers.filter(F.col("producer") != ""), "producer"
    ).withColumn("accepted", is_accepted)


def with_surrogate_ids(new_rows: DataFrame, key: str, max_id: int) -> DataFrame:
    """Assign each new row a unique surrogate ``id`` greater than ``max_id``.

    Each hash bucket uses its own offset modulo ``HASH_BUCKETS``, which avoids a single-partition
    window and keeps ids deterministic on retry. Like a cached database sequence, this leaves gaps.
    """
    row_index = (
        F.row_number()
        .over(Window.partitionBy(hash_bucket(key)).orderBy(key))
        .cast("bigint")
        - 1
    )
    return new_rows.withColumn(
        "id", row_index * HASH_BUCKETS + hash_bucket(key) + 1 + max_id
    )


def with_category_id(
    rows: DataFrame, categories: DataFrame, key: CategoryKeyFn, join: JoinFn = lookup
) -> DataFrame:
    """Add the lowest ``category_id`` matching the row's category key, and its ``stored_category`` spelling."""
    keyed = rows.withColumn(
        "category_key", key(F.col("category"), classify.equipment_type("category"))
    )
    return join(keyed, _category_ids(categories, key), "category_key").drop(
        "category_key"
    )


def with_side_id(
    records: DataFrame, countries: DataFrame, join: JoinFn = lookup
) -> DataFrame:
    """Add the lowest ``side_id`` whose name exactly matches the record's country, or null if none does."""
    return join(records, _country_ids(countries).toDF("country", "side_id"), "country")


def with_foreign_keys(
    records: DataFrame, star: StarSchema, key: CategoryKeyFn, join: JoinFn = lookup
) -> DataFrame:
    """Add ``side_id``, ``category_id``, ``model_id`` and the spellings ``stored_category`` and ``stored_model``.

    Each dimension is first deduplicated to its lowest id per key, so the joins cannot fan out.
    """
    models = (
        denormalise_models(star)
        .groupBy("model_key")
        .agg(
            F.min("id").alias("model_id"), F.min_by("model", "id").alias("stored_model")
        )
    )
    enriched = with_category_id(
        with_side_id(records, star.countries, join), star.categories, key, join
    )
    return join(enriched.withColumn("model_key", model_key()), models, "model_key")


def build_new_category_rows(
    records: DataFrame, star: StarSchema, key: CategoryKeyFn, max_id: int
) -> DataFrame:
    """Build dimension rows, with surrogate ids, for the new categories in ``records``."""
    return with_surrogate_ids(
        new_categories(records, star.categories, key), "category_key", max_id
    )


def model_members(
    models: DataFrame, star: StarSchema, key: CategoryKeyFn, max_id: int
) -> DataFrame:
    """Build dimension rows for the accepted :func:`new_models`. Their categories must already be stored."""
    dimension_rows = with_category_id(
        models.filter("accepted"), star.categories, key
    ).withColumnsRenamed({"category_id": "category_type_id", "model": "series_number"})
    return with_surrogate_ids(dimension_rows, "model_key", max_id)


def first_sightings(
    records: DataFrame,
    key: str,
    known: DataFrame | None,
    order_by: Sequence[str],
    scratch: Scratch | None = None,
) -> DataFrame:
    """For each key not in ``known``, return its records from the first page or file that contains it.

    ``order_by`` sorts the pages or files, and its last column identifies them. Records that share
    a key within that source are all kept, since they are separate units.

    With ``scratch``, the selected keys are staged and used as a Bloom filter to avoid shuffling most other records.
    """
    source_column = order_by[-1]
    first_sources = records.groupBy(key).agg(
        F.min(F.struct(*order_by))[source_column].alias(source_column)
    )
    if known is not None:
        first_sources = first_sources.join(known, key, "left_anti")
    if scratch:
        first_sources = scratch.stage(first_sources, "first-sightings")
        records = bloom_prefilter(records, first_sources, [key, source_column])
    return lookup(records, first_sources, [key, source_column], "left_semi")


def filter_new_entries(
    entries: DataFrame, logged_keys: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Return entries whose ``entry_key`` is not in ``logged_keys``, each from its earliest snapshot."""
    return first_sightings(entries, "entry_key", logged_keys, SNAPSHOT_ORDER, scratch)


def entry_reject_reason(has_model: Column) -> Column:
    """Return the reason an entry is rejected, or null if it is valid. Requires a ``side_id`` column."""
    return F.when(F.col("side_id").isNull(), "unknown_country").when(
        ~has_model, "unknown_producer"
    )


def preview_rejects(
    entries: DataFrame, models: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the entries that a load would reject, given its :func:`new_models`, with the ``reason``."""
    rejected_models = models.filter(~F.col("accepted")).select("model_key", "accepted")
    joined = lookup(
        with_side_id(entries, countries).withColumn("model_key", model_key()),
        rejected_models,
        "model_key",
    )
    reason = entry_reject_reason(has_model=F.col("accepted").isNull())
    return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def with_load_state(
    entries: DataFrame, logged_keys: DataFrame, models: DataFrame, star: StarSchema
) -> DataFrame:
    """Add each entry's ``state``: ``loaded``, ``blocked`` or ``waiting``.

    An entry is loaded if its ``entry_key`` is in ``logged_keys``, its category is stored and its model is not one of
    the new ``models``. Otherwise it is blocked if a load would reject it, and waiting if not.
    """
    lookup_tables = {
        "entry_key": logged_keys.withColumn("is_logged", F.lit(True)),
        "model_key": models.select("model_key", "accepted"),
        "country": _country_ids(star.countries).toDF("country", "side_id"),
        "category": _category_ids(star.categories, by_exact_name).withColumnRenamed(
            "category_key", "category"
        ),
    }
    enriched = entries.withColumn("model_key", model_key())
    for join_key, table in lookup_tables.items():
        enriched = broadcast_or_salt(enriched, table, join_key)
    is_loaded = (
        F.isnotnull("is_logged") & F.isnotnull("category_id") & F.isnull("accepted")
    )
    is_rejected = F.isnotnull(
        entry_reject_reason(has_model=F.coalesce("accepted", F.lit(True)))
    )
    state = (
        F.when(is_loaded, "loaded").when(is_rejected, "blocked").otherwise("waiting")
    )
    return enriched.select(*entries.columns, state.alias("state"))


def with_page_status(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each page's ``status`` and its entry counts, in total and per ``state``.

    ``loaded_before`` counts a page's loaded entries that are not in ``entries``. The status is the first of
    ``waiting``, ``blocked`` and ``loaded`` with a non-zero count, or ``empty`` if the page has no entries.
    """
    states = ("loaded", "blocked", "waiting")
    counts = entries.groupBy("page_id").agg(
        *(F.count_if(F.col("state") == name).alias(name) for name in states)
    )
    page_counts = pages.join(counts, "page_id", "left").fillna(
        0, ["loaded_before", *states]
    )
    status = F.coalesce(
        *(F.when(F.col(name) > 0, name) for name in reversed(states)), F.lit("empty")
    )
    return page_counts.withColumn(
        "loaded", F.col("loaded") + F.col("loaded_before")
    ).select(
        *pages.drop("loaded_before").columns,
        status.alias("status"),
        sum(map(F.col, states)).alias("entries"),
        *states,
    )


def project_facts(units: DataFrame, provenance: Provenance) -> DataFrame:
    """Project units with resolved foreign keys and event dates onto the fact table schema."""
    return units.select(
        F.lit(provenance.conflict_id).cast("bigint").alias("conflict_id"),
        F.col("side_id").alias("impacted_side_id"),
        F.col("action").alias("impact_type"),
        F.col("category_id").alias("equipment_category"),
        F.col("model_id").alias("equipment_type"),
        F.lit(provenance.source_name).alias("source_name"),
        F.col("link_original").alias("source_link_original"),
        F.col("link_final").alias("source_link_final"),
        "event_date",
        provenance.load_time().alias("loaded_at"),
    )


def _canonical_spellings(
    spellings: DataFrame, key: str, names: Sequence[str]
) -> DataFrame:
    return (
        spellings.groupBy(key)
        .agg(
            F.min(F.struct(*names)).alias("spelling"), F.sum("records").alias("records")
        )
        .select(key, "spelling.*", "records")
    )


def _country_ids(countries: DataFrame) -> DataFrame:
    return countries.groupBy("full_name").agg(F.min("id"))


def _category_ids(categories: DataFrame, key: CategoryKeyFn) -> DataFrame:
    stored_key = key(F.col("c_eng_name"), F.col("c_type")).alias("category_key")
    min_id_aggs = F.min("id").alias("category_id"), F.min_by("c_eng_name", "id").alias(
        "stored_category"
    )
    return categories.groupBy(stored_key).agg(*min_id_aggs)
