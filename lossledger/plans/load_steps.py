"""Individual warehouse load steps, exposed for inspection. Steps that write use a copy of the warehouse."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.bookkeeping.key_index import KeyIndex
from lossledger.functions.classify import normalize_country
from lossledger.functions.dates import DEFAULT_AS_OF
from lossledger.functions.text import title_case
from lossledger.loading import add_categories, add_models
from lossledger.operators import dating, legacy, reconcile, star
from lossledger.operators.dating import DEFAULT_POST_HOST
from lossledger.operators.pages import LINK_POSITION
from lossledger.operators.reconcile import Provenance, by_exact_name
from lossledger.operators.report import expand_units
from lossledger.plans import loads
from lossledger.plans.dating_steps import union_link_dates
from lossledger.plans.extraction import read_archived_entries, read_archived_links
from lossledger.plans.legacy import legacy_records, scanned_lines
from lossledger.schemas import CATEGORIES, MODELS, WAREHOUSE_TABLES
from lossledger.sources.archive import Archive
from lossledger.sources.warehouse import ParquetWarehouse, open_warehouse
from lossledger.storage import Output, stage

_FOREIGN_KEYS = ("side_id", "category_id", "model_id")


def scan_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Count the non-null and null values in each column of the four warehouse tables."""
    warehouse = ParquetWarehouse(spark, source)

    def profile_table(table: str) -> DataFrame:
        df = warehouse.read(table)
        column_stats = [
            F.struct(
                F.lit(table), F.lit(name), F.count(name), F.count_if(F.isnull(name))
            )
            for name in df.columns
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline_outer("columns")
        )

    return reduce(DataFrame.union, map(profile_table, WAREHOUSE_TABLES)).toDF(
        "table_name", "column_name", "filled", "nulls"
    )


def title_case_names(spark: SparkSession, source: str) -> DataFrame:
    """Return each category, model and producer name in the legacy files with its title-cased form."""
    return _count_legacy_names(
        spark, source, "category", "model", "producer"
    ).withColumn("titled", title_case("name"))


def canonical_countries(spark: SparkSession, source: str) -> DataFrame:
    """Return each side in the legacy files with the normalised country name used for lookups."""
    return _count_legacy_names(spark, source, "country").withColumn(
        "country", normalize_country(F.col("name"))
    )


def match_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the join keys used to match each entry's model, loss and outcome."""
    keys = {
        "model_key": star.model_key(),
        "loss_key": star.loss_key(),
        "entry_key": star.entry_key(),
    }
    return (
        read_archived_links(Archive(spark, source))
        .withColumns(keys)
        .select(*LINK_POSITION, *keys)
    )


def distinct_categories(spark: SparkSession, source: str) -> DataFrame:
    """Count the page entries for each distinct spelling of a category."""
    return reconcile.distinct_categories(read_archived_links(Archive(spark, source)))


def distinct_models(spark: SparkSession, source: str) -> DataFrame:
    """Count the page entries for each distinct spelling of a model."""
    return reconcile.distinct_models(read_archived_links(Archive(spark, source)))


def distinct_logged_keys(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the fact table to one row per loss key, ignoring outcome. This is the legacy load's index."""
    return star.get_logged_keys(ParquetWarehouse(spark, source), "loss_key")


def count_new_members(spark: SparkSession, source: str) -> DataFrame:
    """Count the legacy records for each category and model missing from the warehouse."""
    records = stage(legacy_records(spark, source), "records")
    warehouse = ParquetWarehouse(spark, source)
    categories = reconcile.new_categories(
        records, warehouse.categories, reconcile.by_loose_name_and_bucket
    )
    members = categories.select(F.lit(CATEGORIES), "category_key", "records").union(
        reconcile.new_models(records, warehouse).select(
            F.lit(MODELS), "model_key", "records"
        )
    )
    return members.toDF("table_name", "member_key", "records")


def new_entries_legacy(spark: SparkSession, source: str) -> DataFrame:
    """List the legacy records whose loss is not yet loaded with any outcome, each from the first file containing it."""
    records = stage(
        legacy_records(spark, source).withColumn("loss_key", star.loss_key()), "records"
    )
    new_records = legacy.filter_new_records(
        records,
        KeyIndex(ParquetWarehouse(spark, source)).already_logged(records, "loss_key"),
    )
    return new_records.select(
        "file_name", "line_no", "loss_key", F.col("action").alias("impact_type")
    )


def assign_surrogate_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the surrogate key that the next load would assign to each new model."""
    return _build_model_members(spark, source).select(
        "model_key", "series_number", "id"
    )


def model_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return each new model's category and producer foreign keys. The category key is null for a new category."""
    return _build_model_members(spark, source).select(
        "model_key", "category_type_id", "country_of_origin_id"
    )


def fact_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return each entry's side, category and model foreign keys, where those dimension members exist."""
    return _resolve_entry_foreign_keys(spark, source).select(
        *LINK_POSITION, *_FOREIGN_KEYS
    )


def project_facts(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    post_host: str = DEFAULT_POST_HOST,
) -> DataFrame:
    """Return one fact row per unit for all entries whose foreign keys resolve, including those already loaded."""
    resolved_entries = _resolve_entry_foreign_keys(spark, source).dropna(
        subset=_FOREIGN_KEYS
    )
    dated_entries = dating.attach_dates(
        resolved_entries,
        union_link_dates(spark, source, as_of=as_of, post_host=post_host),
    )
    return reconcile.project_facts(expand_units(dated_entries), Provenance()).drop(
        "loaded_at"
    )


def append_categories(spark: SparkSession, source: str) -> DataFrame:
    """Append new categories to a copy of the warehouse and return the resulting dimension."""
    warehouse_copy = open_warehouse(spark, source)
    add_categories(read_archived_links(Archive(spark, source)), warehouse_copy)
    return warehouse_copy.categories.drop("id")


def append_models(spark: SparkSession, source: str) -> DataFrame:
    """Append new models to a copy of the warehouse and return the denormalised dimension."""
    warehouse_copy = open_warehouse(spark, source)
    add_models(read_archived_links(Archive(spark, source)), warehouse_copy)
    return star.denormalise_models(warehouse_copy).select(
        "category", "model", "producer"
    )


def append_facts(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Append new facts to a copy of the warehouse and return the full denormalised fact table."""
    warehouse_copy = open_warehouse(spark, source)
    loads.load_archive(
        Archive(spark, source), warehouse_copy, Output(spark), Provenance(), as_of
    )
    return star.denormalise_facts(warehouse_copy).select(*loads.LOADED_FACT_COLUMNS)


def load_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of rows that the next load would add to each table."""
    archive = Archive(spark, source)
    warehouse_copy = open_warehouse(spark, source)
    return loads.load_archive(archive, warehouse_copy, Output(spark), Provenance())


def _count_legacy_names(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    names = scanned_lines(spark, source).select(
        F.explode(F.array_compact(F.array(*columns))).alias("name")
    )
    return names.groupBy("name").agg(F.count("*").alias("uses"))


def _build_model_members(spark: SparkSession, source: str) -> DataFrame:
    warehouse = ParquetWarehouse(spark, source)
    new_models = reconcile.new_models(
        read_archived_links(Archive(spark, source)), warehouse
    )
    return reconcile.model_members(
        new_models, warehouse, by_exact_name, warehouse.highest_ids()[MODELS]
    )


def _resolve_entry_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    entries = read_archived_entries(Archive(spark, source))
    return reconcile.with_foreign_keys(
        entries, ParquetWarehouse(spark, source), by_exact_name
    )
