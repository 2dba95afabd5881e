"""Fixed-memory sketches of the fact table, for queries that would otherwise shuffle every link."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.operators.analytics import count_units
from lossledger.operators.star import StarSchema, with_category, with_side

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def evidence_sketches(star: StarSchema) -> DataFrame:
    """Count the ``units`` with evidence and build a mergeable HLL ``sketch`` of their links, per side and month."""
    period = F.coalesce(F.date_format("event_date", "yyyy-MM"), F.lit("undated")).alias(
        "period"
    )
    by_side_id = (
        star.facts.filter(F.col("source_link_final").isNotNull())
        .groupBy("impacted_side_id", period)
        .agg(
            F.count("*").alias("units"),
            F.hll_sketch_agg(F.xxhash64("source_link_final"), SKETCH_PRECISION).alias(
                "sketch"
            ),
        )
    )
    return merge_sketches(with_side(by_side_id, star.countries))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches that have the same side and period."""
    return sketches.groupBy("side", "period").agg(
        F.sum("units").alias("units"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_evidence(sketches: DataFrame) -> DataFrame:
    """Estimate ``distinct_links`` per side and period, including a merged ``all`` period."""
    overall = merge_sketches(sketches.withColumn("period", F.lit("all")))
    return sketches.unionByName(overall).select(
        "side",
        "period",
        "units",
        F.least(F.hll_sketch_estimate("sketch"), "units").alias("distinct_links"),
    )


def estimate_reporting_lag(star: StarSchema) -> DataFrame:
    """Estimate percentiles of the days from ``event_date`` to ``loaded_at``, per source and category."""
    percentiles = (50, 90, 99)
    lag_days = F.datediff(F.to_date("loaded_at"), "event_date")
    return (
        with_category(
            star.facts.filter(F.col("event_date").isNotNull()), star.categories
        )
        .groupBy("source_name", "category")
        .agg(
            F.count("*").alias("units"),
            F.percentile_approx(
                lag_days, [percent / 100 for percent in percentiles], RANK_ACCURACY
            ).alias("lags"),
        )
        .withColumns(
            {
                f"p{percent}": F.col("lags")[index]
                for index, percent in enumerate(percentiles)
            }
        )
        .drop("lags")
    )


def find_frequent_links(facts: DataFrame, min_share: float) -> DataFrame:
    """Return the links cited by at least ``min_share`` of the facts that have a link.

    A frequent-items pass yields at most ``2 / min_share`` candidates, with no false negatives.
    A second pass counts the candidates exactly and puts all other links in one group for the total.
    """
    links = facts.select(F.col("source_link_final").alias("link")).dropna()
    candidates = links.stat.freqItems(["link"], min_share / 2).select(
        F.explode("link_freqItems").alias("candidate")
    )
    is_frequent = F.col("units") >= F.col("total_units") * F.lit(
        Decimal(str(min_share))
    )
    return (
        count_units(
            links.join(
                F.broadcast(candidates), F.col("link") == F.col("candidate"), "left"
            ),
            "candidate",
        )
        .agg(
            F.sum("units").alias("total_units"),
            F.collect_list(F.struct("candidate", "units")).alias("counts"),
        )
        .select(F.inline("counts").alias("source_link_final", "units"), "total_units")
        .filter(F.isnotnull("source_link_final") & is_frequent)
    )
