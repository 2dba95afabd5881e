"""Query the warehouse's star schema: dimension lookups and the natural keys that identify losses."""

from __future__ import annotations

from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.functions.text import build_match_key
from lossledger.operators.skew import broadcast_or_salt, spread


class StarSchema(Protocol):
    """Three dimension tables and a fact table with one row per lost unit."""

    countries: DataFrame
    categories: DataFrame
    models: DataFrame
    facts: DataFrame


class StarSchemaView(NamedTuple):
    """A :class:`StarSchema` over any four tables, such as a warehouse's dimensions and a subset of its facts."""

    countries: DataFrame
    categories: DataFrame
    models: DataFrame
    facts: DataFrame


def model_key() -> Column:
    """Return the natural key of a model, normalised to ignore spelling differences."""
    return build_match_key("category", "model", "producer")


def loss_key(category: str = "category", model: str = "model") -> Column:
    """Return the natural key of a loss, which stays the same if its outcome changes."""
    return build_match_key("country", category, model, "link_original")


def entry_key(category: str = "category", model: str = "model") -> Column:
    """Return the natural key of an entry: the loss key plus its outcome."""
    return build_match_key("country", category, model, "link_original", "action")


def with_side(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``side``; null for a null or unknown ``impacted_side_id``."""
    side_names = countries.select(
        F.col("id").alias("impacted_side_id"), F.col("full_name").alias("side")
    )
    return facts.join(side_names, "impacted_side_id", "left")


def with_category(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``bucket`` and ``category``; null for a null or unknown ``equipment_category``."""
    category_names = categories.select(
        F.col("id").alias("equipment_category"),
        F.col("c_type").alias("bucket"),
        F.col("c_eng_name").alias("category"),
    )
    return facts.join(category_names, "equipment_category", "left")


def with_model(facts: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``model``; null for a null or unknown ``equipment_type``."""
    model_names = models.select(
        F.col("id").alias("equipment_type"), F.col("series_number").alias("model")
    )
    return broadcast_or_salt(facts, model_names, "equipment_type")


def with_producer(models: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``producer``: ``''`` for a null id, as on the pages, but null for an unknown id."""
    producer_names = countries.select(
        F.col("id").alias("country_of_origin_id"), F.col("full_name").alias("producer")
    )
    return models.join(producer_names, "country_of_origin_id", "left").withColumn(
        "producer",
        F.when(F.col("country_of_origin_id").isNull(), "").otherwise(F.col("producer")),
    )


def denormalise_models(star: StarSchema) -> DataFrame:
    """Return every stored model's ``id``, ``category``, ``model``, ``producer`` and ``model_key``."""
    models = star.models.withColumnsRenamed(
        {"category_type_id": "equipment_category", "series_number": "model"}
    )
    enriched = with_producer(with_category(models, star.categories), star.countries)
    return enriched.select(
        "id", "category", "model", "producer", model_key().alias("model_key")
    )


def denormalise_facts(star: StarSchema) -> DataFrame:
    """Join the facts to their dimensions and add the columns that entries use to describe a loss."""
    enriched = with_model(
        with_category(with_side(star.facts, star.countries), star.categories),
        star.models,
    )
    return enriched.withColumns(
        {
            "country": F.col("side"),
            "link_original": F.col("source_link_original"),
            "action": F.col("impact_type"),
        }
    )


def get_keyed_facts(star: StarSchema, key: str) -> DataFrame:
    """Add ``key`` (``loss_key`` or ``entry_key``) to the facts, dropping those that lack any part of it.

    A key is the concatenation of its normalised parts, so each name is normalised once, in its dimension.
    """
    key_columns = {
        "loss_key": ["source_link_original"],
        "entry_key": ["source_link_original", "impact_type"],
    }[key]
    dimensions = {
        "full_name": ("impacted_side_id", star.countries),
        "c_eng_name": ("equipment_category", star.categories),
        "series_number": ("equipment_type", star.models),
    }
    facts = spread(star.facts).dropna(subset=key_columns)
    for name, (foreign_key, dimension) in dimensions.items():
        match_keys = (
            dimension.filter(F.isnotnull(name))
            .select("id", build_match_key(name))
            .toDF(foreign_key, name)
        )
        facts = broadcast_or_salt(facts, match_keys, foreign_key, "inner")
    # concat_ws is never null, so Spark does not compute the key a second time for a null check.
    return facts.withColumn(
        key, F.concat_ws("", *dimensions, build_match_key(*key_columns))
    ).drop(*dimensions)


def get_logged_keys(star: StarSchema, key: str = "entry_key") -> DataFrame:
    """Return one row per key in the fact table, with its ``units`` count and ``first_loaded_at`` time."""
    return (
        get_keyed_facts(star, key)
        .groupBy(key)
        .agg(F.count("*").alias("units"), F.min("loaded_at").alias("first_loaded_at"))
    )
