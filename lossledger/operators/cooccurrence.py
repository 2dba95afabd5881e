"""Exact counts of models that co-occur on evidence links, without generating every pair for high-fan-out links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.operators.skew import broadcast_or_salt, lookup, top_k_per_group
from lossledger.operators.tiles import split_into_tiles, pairs_within_groups
from lossledger.storage import stage


def find_cooccurring_models(facts: DataFrame, min_links: int) -> DataFrame:
    """Return pairs of models that co-occur on at least ``min_links`` links, with their Jaccard index.

    A placeholder link shared by thousands of models would generate every pair of them. To avoid this,
    each model defers its ``min_links - 1`` highest-fan-out links: a qualifying pair still shares at least
    one link that neither model deferred. Only those candidate pairs are generated, and the deferred links
    are then checked for each. This is the prefix filter from set similarity joins, and the result is exact.
    """
    if min_links < 1:
        raise ValueError("min_links must be at least 1")
    link_models = facts.select("source_link_final", "equipment_type").toDF(
        "link", "model"
    )
    link_models = stage(link_models.dropna().distinct(), "shown")
    models_per_link = (
        link_models.groupBy("link")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    shared_links = stage(
        broadcast_or_salt(link_models, models_per_link, "link", "inner"), "shared"
    )
    deferred_links = stage(
        top_k_per_group(
            shared_links, ["model"], [F.desc("crowd"), "link"], min_links - 1
        ),
        "aside",
    )

    prefix_tiles = split_into_tiles(
        shared_links.join(deferred_links, ["link", "model"], "left_anti"),
        "link",
        "model",
    )
    candidates = (
        pairs_within_groups(prefix_tiles)
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared_links"))
    )
    pairs = (
        candidates.unionByName(
            _find_deferred_cooccurrences(
                candidates, deferred_links, shared_links
            ).withColumn("shared_links", F.lit(1))
        )
        .groupBy(F.col("a").alias("model_a"), F.col("b").alias("model_b"))
        .agg(F.sum("shared_links").alias("shared_links"))
        .filter(F.col("shared_links") >= min_links)
    )
    return _with_jaccard(pairs, link_models)


def _find_deferred_cooccurrences(
    candidates: DataFrame, deferred_links: DataFrame, shared_links: DataFrame
) -> DataFrame:
    """Return one ``(a, b)`` row for each link that a candidate pair shares and that either model deferred."""
    deferred_by_model = deferred_links.groupBy("model").agg(F.collect_list("link"))
    with_first = lookup(
        candidates, deferred_by_model.toDF("a", "aside_a"), "a", "inner"
    )
    with_both = lookup(with_first, deferred_by_model.toDF("b", "aside_b"), "b", "inner")
    link_models = shared_links.select("link", "model")
    return (
        with_both.select(
            "a", "b", F.explode(F.array_union("aside_a", "aside_b")).alias("link")
        )
        .join(link_models.toDF("link", "a"), ["link", "a"], "left_semi")
        .join(link_models.toDF("link", "b"), ["link", "b"], "left_semi")
        .select("a", "b")
    )


def _with_jaccard(pairs: DataFrame, link_models: DataFrame) -> DataFrame:
    links_per_model = link_models.groupBy("model").count()
    with_first = lookup(pairs, links_per_model.toDF("model_a", "links_a"), "model_a")
    with_both = lookup(
        with_first, links_per_model.toDF("model_b", "links_b"), "model_b"
    )
    jaccard = F.col("shared_links") / (
        F.col("links_a") + F.col("links_b") - F.col("shared_links")
    )
    return with_both.select(
        "model_a",
        "model_b",
        "shared_links",
        "links_a",
        "links_b",
        jaccard.alias("jaccard"),
    )
