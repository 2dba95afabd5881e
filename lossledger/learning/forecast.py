"""Forecast daily losses from rolling statistics, with prediction intervals based on backtest errors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from lossledger.functions.dates import date_literal

HORIZON_DAYS = 14
BASELINE_DAYS = 28
# The prediction interval spans these quantiles of the forecast errors over the BACKTEST_DAYS up to the cutoff.
INTERVAL_QUANTILES = (0.1, 0.9)
BACKTEST_DAYS = 112


def forecast_losses(series_df: DataFrame, cutoff: date) -> DataFrame:
    """Return ``forecast``, ``low``, ``high``, ``actual`` and ``baseline`` per side and day after ``cutoff``.

    Daily counts are modelled as a drifting level plus spikes. The forecast is a weighted average of the
    four-week mean (also the baseline) and the two- and four-week medians, which track drift and are robust to spikes.
    """
    cutoff_date = date_literal(cutoff)
    units = F.col("units")
    days_ahead = F.datediff("day", cutoff_date)
    baseline = F.avg(units).over(_rolling_window(1 - BASELINE_DAYS, 0))
    medians = [
        F.percentile(units, 0.5).over(_rolling_window(1 - days, 0))
        for days in (HORIZON_DAYS, BASELINE_DAYS)
    ]
    history_df = series_df.filter(days_ahead <= 0).select(
        "side",
        "day",
        baseline.alias("baseline"),
        (baseline / 2 + medians[0] / 4 + medians[1] / 4).alias("level"),
        F.collect_list(units).over(_rolling_window(1, HORIZON_DAYS)).alias("outcomes"),
    )
    error = F.col("outcome") - F.col("level")
    fitted_df = (
        history_df.filter(days_ahead > -BACKTEST_DAYS)
        .withColumn("outcome", F.explode_outer("outcomes"))
        .groupBy("side")
        .agg(
            F.max_by("level", "day").alias("forecast"),
            F.max_by("baseline", "day").alias("baseline"),
            F.least(F.percentile(error, INTERVAL_QUANTILES[0]), F.lit(0.0)).alias(
                "below"
            ),
            F.greatest(F.percentile(error, INTERVAL_QUANTILES[1]), F.lit(0.0)).alias(
                "above"
            ),
        )
    )
    horizon_df = series_df.filter(days_ahead.between(1, HORIZON_DAYS))
    return horizon_df.join(fitted_df, "side").select(
        "side",
        "day",
        "forecast",
        F.greatest(F.col("forecast") + F.col("below"), F.lit(0.0)).alias("low"),
        (F.col("forecast") + F.col("above")).alias("high"),
        units.alias("actual"),
        "baseline",
    )


def forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Compute the forecast and baseline mean absolute errors and the prediction interval coverage per side."""

    def mean_absolute_error(estimate_col: str) -> Column:
        return F.avg(F.abs(F.col(estimate_col) - F.col("actual"))).alias(
            f"{estimate_col}_error"
        )

    in_interval = F.col("actual").between(F.col("low"), F.col("high")).cast("int")
    return forecasts_df.groupBy("side").agg(
        mean_absolute_error("forecast"),
        mean_absolute_error("baseline"),
        F.avg(in_interval).alias("coverage"),
    )


def _rolling_window(start: int, end: int) -> WindowSpec:
    return Window.partitionBy("side").orderBy("day").rowsBetween(start, end)
