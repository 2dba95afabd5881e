"""Analytics jobs over the equipment loss data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossledger.functions.classify import SIDES
from lossledger.functions.dates import DEFAULT_AS_OF, DateWindow
from lossledger.operators import analytics, cooccurrence, sketches
from lossledger.plans.history import newest_links
from lossledger.sources.archive import Archive
from lossledger.sources.warehouse import ParquetWarehouse
from lossledger.storage import Output, stage


def losses_by_side(spark: SparkSession, source: str) -> DataFrame:
    """Count lost units by side, equipment type and outcome in the latest listing snapshots."""
    return analytics.losses_by_side(newest_links(Archive(spark, source)))


def loss_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up the fact table by side, equipment type, category and model, with subtotals and outcomes."""
    return analytics.loss_rollup(ParquetWarehouse(spark, source))


def daily_loss_series(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute daily losses per side, with a running total and a seven-day moving average."""
    return analytics.daily_loss_series(
        ParquetWarehouse(spark, source), DateWindow(as_of)
    )


def loss_spikes(
    spark: SparkSession,
    source: str,
    *,
    threshold: float = 4.0,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Flag days on which a side's losses spike above its trailing four-week baseline."""
    return analytics.loss_spikes(
        daily_loss_series(spark, source, as_of=as_of), threshold
    )


def weekly_loss_ratio(
    spark: SparkSession,
    source: str,
    *,
    side_a: str = SIDES[0],
    side_b: str = SIDES[1],
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute the weekly loss ratio between two sides for each equipment type."""
    return analytics.weekly_loss_ratio(
        ParquetWarehouse(spark, source), side_a, side_b, DateWindow(as_of)
    )


def top_models(spark: SparkSession, source: str, *, k: int = 5) -> DataFrame:
    """Return the top ``k`` models by losses for each side and category."""
    return analytics.top_models(
        stage(analytics.model_losses(ParquetWarehouse(spark, source)), "model-losses"),
        k,
    )


def producer_shares(spark: SparkSession, source: str) -> DataFrame:
    """Compute each producer country's share of monthly losses per side."""
    return analytics.producer_shares(ParquetWarehouse(spark, source))


def capture_balance(
    spark: SparkSession, source: str, *, side_a: str = SIDES[0], side_b: str = SIDES[1]
) -> DataFrame:
    """Compare each side's losses per category with the units it captured from the other side."""
    return analytics.capture_balance(ParquetWarehouse(spark, source), side_a, side_b)


def monthly_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Track how late-arriving evidence increased monthly counts, to gauge the completeness of recent months."""
    return analytics.monthly_restatements(ParquetWarehouse(spark, source))


def shared_evidence(
    spark: SparkSession, source: str, *, min_links: int = 2
) -> DataFrame:
    """Find pairs of models that co-occur in at least ``min_links`` evidence links."""
    return cooccurrence.find_cooccurring_models(
        ParquetWarehouse(spark, source).facts, min_links
    )


def approx_distinct_evidence(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Estimate the distinct evidence count per side, by month and overall.

    Writes ``evidence_sketches``, which can be merged for any set of months without rescanning the fact table.
    """
    monthly_sketches = sketches.evidence_sketches(ParquetWarehouse(spark, source))
    return sketches.estimate_distinct_evidence(
        Output(spark, output).table("evidence_sketches", monthly_sketches)
    )


def approx_reporting_lag(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of the lag between a loss and its ingestion, per source and category."""
    return sketches.estimate_reporting_lag(ParquetWarehouse(spark, source))


def approx_frequent_links(
    spark: SparkSession, source: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find links cited by an unusually large share of losses, such as collages and placeholders."""
    return sketches.find_frequent_links(
        ParquetWarehouse(spark, source).facts, min_share
    )
