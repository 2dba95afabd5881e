"""Aggregate losses by side, equipment and time.

Facts are aggregated by foreign key before dimension names are added, so only counts are shuffled and joined.
Window functions run over those counts, with one row per day, week or month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossledger.functions.classify import OUTCOMES
from lossledger.functions.columns import bind_once
from lossledger.functions.dates import DateWindow, date_literal
from lossledger.operators.skew import lookup, top_k_per_group
from lossledger.operators.star import (
    StarSchema,
    with_category,
    with_model,
    with_producer,
    with_side,
)

SPIKE_BASELINE_DAYS = 28
LATE_THRESHOLD_DAYS = 7


def count_units(facts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the facts in each group as ``units``."""
    return facts.groupBy(*group_cols).agg(F.count("*").alias("units"))


def with_share(rows: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Add ``share``, the row's fraction of its group total. Null keys are grouped like any other value."""
    keyed = rows.withColumn("_group", F.struct(*group_cols))
    totals = keyed.groupBy("_group").agg(F.sum(value_col).alias("_total"))
    return lookup(keyed, totals, "_group").select(
        *rows.columns, (F.col(value_col) / F.col("_total")).alias("share")
    )


def losses_by_side(entries: DataFrame) -> DataFrame:
    """Count entries, units and listings per side, bucket and outcome, directly from page entries."""
    return entries.groupBy("country", "equipment_type", "action").agg(
        F.count("*").alias("entries"),
        F.sum("unit_count").alias("units"),
        F.count_distinct("url").alias("listings"),
    )


def loss_rollup(star: StarSchema) -> DataFrame:
    """Roll up total and per-outcome units by side, bucket, category and model, with subtotals.

    ``level`` is the number of columns a row is grouped by, which distinguishes a subtotal from a null name.
    """
    group_cols = ("side", "bucket", "category", "model")
    outcomes = [outcome.lower() for outcome in OUTCOMES]
    impact_type = F.lower("impact_type")
    outcome = (
        F.when(impact_type.isin(outcomes), impact_type)
        .otherwise("other")
        .alias("outcome")
    )
    counts = count_units(
        star.facts, "impacted_side_id", "equipment_category", "equipment_type", outcome
    )
    measures = [*outcomes, "other"]
    # Spark returns no grand total for empty input, so add a zero-unit row and filter out the groups it creates.
    zero_row = counts.sparkSession.range(1, numPartitions=1).toDF("units")
    return (
        _with_dimension_names(counts, star)
        .unionByName(zero_row, allowMissingColumns=True)
        .rollup(*group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("units").alias("units"),
            *(
                _sum_units_where(F.col("outcome") == measure).alias(measure)
                for measure in measures
            ),
        )
        .filter((F.col("units") > 0) | (F.col("level") == 0))
        .select("level", *group_cols, "units", *measures)
    )


def daily_loss_series(star: StarSchema, window: DateWindow) -> DataFrame:
    """Return each side's units for every day in the window, with a running total and a 7-day rolling mean."""
    facts = star.facts.filter(window.contains(F.col("event_date")))
    counts = with_side(
        count_units(facts, "impacted_side_id", "event_date"), star.countries
    )
    # The date window bounds the number of days, so each side's counts fit in a single map.
    daily_count_maps = (
        _sum_units(counts.filter(F.col("side").isNotNull()), "side", "event_date")
        .groupBy("side")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("event_date", "units"))).alias(
                "calendar"
            )
        )
    )
    daily_window = Window.partitionBy("side").orderBy("day")
    return (
        daily_count_maps.withColumn(
            "day",
            F.explode(
                F.sequence(date_literal(window.start), date_literal(window.as_of))
            ),
        )
        .select(
            "side",
            "day",
            F.coalesce(F.try_element_at("calendar", "day"), F.lit(0)).alias("units"),
        )
        .withColumn("cumulative_units", F.sum("units").over(daily_window))
        .withColumn("mean_7d", F.avg("units").over(daily_window.rowsBetween(-6, 0)))
    )


def loss_spikes(series: DataFrame, threshold: float) -> DataFrame:
    """Return the days in a daily series that score at least ``threshold`` above the previous four weeks' median.

    ``score`` is measured in median absolute deviations, so one spike does not mask the next.
    """
    baseline_window = (
        Window.partitionBy("side").orderBy("day").rowsBetween(-SPIKE_BASELINE_DAYS, -1)
    )
    baseline = F.col("baseline")
    return (
        series.withColumn("recent", F.collect_list("units").over(baseline_window))
        .filter(F.size("recent") == SPIKE_BASELINE_DAYS)
        .withColumn("baseline", _median(F.col("recent")))
        .withColumn(
            "spread",
            _median(F.transform("recent", lambda units: F.abs(units - baseline))),
        )
        .withColumn(
            "score", (F.col("units") - baseline) / F.greatest("spread", F.lit(1.0))
        )
        .filter(F.col("score") >= threshold)
        .select("side", "day", "units", "baseline", "spread", "score")
    )


def weekly_loss_ratio(
    star: StarSchema, side_a: str, side_b: str, window: DateWindow
) -> DataFrame:
    """Return two sides' units per bucket and week, with their weekly and cumulative ratios."""
    facts = star.facts.filter(window.contains(F.col("event_date")))
    counts = count_units(
        facts,
        "impacted_side_id",
        "equipment_category",
        F.trunc("event_date", "week").alias("week"),
    )
    cumulative_window = Window.partitionBy("bucket").orderBy("week")
    return (
        with_category(with_side(counts, star.countries), star.categories)
        .filter(F.col("side").isin(side_a, side_b))
        .groupBy("bucket", "week")
        .agg(
            _sum_units_where(F.col("side") == side_a).alias("units_a"),
            _sum_units_where(F.col("side") == side_b).alias("units_b"),
        )
        .withColumn("ratio", F.try_divide("units_a", "units_b"))
        .withColumn(
            "cumulative_ratio",
            F.try_divide(
                F.sum("units_a").over(cumulative_window),
                F.sum("units_b").over(cumulative_window),
            ),
        )
    )


def model_losses(star: StarSchema) -> DataFrame:
    """Return units and the first and last loss dates per non-null side, category and model."""
    group_cols = ["side", "category", "model"]
    counts = star.facts.groupBy(
        "impacted_side_id", "equipment_category", "equipment_type"
    ).agg(
        F.count("*").alias("units"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    return (
        _with_dimension_names(counts, star)
        .dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("units").alias("units"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def top_models(losses: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows of :func:`model_losses` by units per side and category, with their share."""
    group_cols = ["side", "category"]
    ranked = top_k_per_group(
        with_share(losses, group_cols, "units"),
        group_cols,
        [F.desc("units"), "model"],
        k,
    )
    return ranked.select(
        *group_cols, "position", "model", "units", "share", "first_date", "last_date"
    )


def producer_shares(star: StarSchema) -> DataFrame:
    """Return each producing country's units and share of losses per side and month."""
    month = F.trunc("event_date", "month").alias("month")
    counts = count_units(star.facts, "impacted_side_id", "equipment_type", month)
    producers = with_producer(star.models, star.countries).select(
        F.col("id").alias("equipment_type"), "producer"
    )
    enriched = with_side(counts, star.countries).join(
        producers, "equipment_type", "left"
    )
    return _sum_units(enriched, "side", "month", "producer").withColumn(
        "share",
        F.col("units") / F.sum("units").over(Window.partitionBy("side", "month")),
    )


def capture_balance(star: StarSchema, side_a: str, side_b: str) -> DataFrame:
    """Return the units ``lost``, the units ``gained`` by capture and the ``net`` change per side and category."""
    is_captured = (F.lower("impact_type") == "captured").alias("captured")
    counts = count_units(
        star.facts, "impacted_side_id", "equipment_category", is_captured
    )

    def build_balance(side: str, opponent: str) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            _sum_units_where(F.col("side") == side).alias("lost"),
            _sum_units_where((F.col("side") == opponent) & F.col("captured")).alias(
                "gained"
            ),
        )

    return (
        with_category(with_side(counts, star.countries), star.categories)
        .filter(F.col("side").isin(side_a, side_b))
        .groupBy("category")
        .agg(
            F.array(build_balance(side_a, side_b), build_balance(side_b, side_a)).alias(
                "sides"
            )
        )
        .select("category", F.inline_outer("sides"))
        .select(
            "side",
            "category",
            "lost",
            "gained",
            (F.col("gained") - F.col("lost")).alias("net"),
        )
    )


def monthly_restatements(star: StarSchema) -> DataFrame:
    """Return each side's cumulative units per event month as of each load month, and their fraction of the current total."""
    counts = count_units(
        star.facts.filter(F.col("event_date").isNotNull()),
        "impacted_side_id",
        F.trunc("event_date", "month").alias("event_month"),
        F.trunc(F.to_date("loaded_at"), "month").alias("load_month"),
    )
    month_window = Window.partitionBy("side", "event_month")
    return (
        _sum_units(
            with_side(counts, star.countries), "side", "event_month", "load_month"
        )
        .withColumnRenamed("units", "units_added")
        .withColumn(
            "units_known", F.sum("units_added").over(month_window.orderBy("load_month"))
        )
        .withColumn(
            "completeness",
            F.col("units_known") / F.sum("units_added").over(month_window),
        )
    )


def daily_losses(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Count total and late-arriving units per side, day and outcome. ``facts`` may be a streaming DataFrame."""
    is_late = F.datediff(F.to_date("loaded_at"), "event_date") > LATE_THRESHOLD_DAYS
    return (
        with_side(facts, countries)
        .groupBy("side", "event_date", "impact_type")
        .agg(
            F.count("*").alias("units"),
            F.count_if(is_late).alias("late_units"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def _with_dimension_names(counts: DataFrame, star: StarSchema) -> DataFrame:
    return with_model(
        with_category(with_side(counts, star.countries), star.categories), star.models
    )


def _sum_units(counts: DataFrame, *group_cols: str) -> DataFrame:
    return counts.groupBy(*group_cols).agg(F.sum("units").alias("units"))


def _sum_units_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("units")).otherwise(0))


def _median(values: Column) -> Column:
    """Return the median of an array of ``SPIKE_BASELINE_DAYS`` values, as the mean of the two middle ones."""
    middle = SPIKE_BASELINE_DAYS // 2
    return bind_once(
        F.sort_array(values),
        lambda ordered: (F.get(ordered, middle - 1) + F.get(ordered, middle)) / 2,
    )
