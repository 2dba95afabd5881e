"""Jobs that train a model, publish it with its accuracy metrics, and return its predictions."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossledger.functions.dates import DEFAULT_AS_OF, DateWindow
from lossledger.functions.text import build_match_key
from lossledger.learning import attempts, forecast, stamp_reader, texts
from lossledger.learning.classifier import (
    Classifier,
    StageFactory,
    build_accuracy_report,
    cross_fit,
)
from lossledger.learning.texts import NUM_HASH_FEATURES
from lossledger.operators.pages import extract_listed_links
from lossledger.plans.analytics import daily_loss_series
from lossledger.plans.evidence import date_pictures
from lossledger.plans.extraction import read_archived_links
from lossledger.sources.archive import Archive
from lossledger.storage import Output, stage, run_concurrently


def predict_category(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    seed: int = 1,
    features: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Predict an equipment model's category from its name, to fill missing headings and flag miscategorised models.

    All predictions are out-of-fold. Publishes ``category_model`` and ``category_accuracy``.
    """
    archive = Archive(spark, source)
    job_output = Output(spark, output)
    predictions = _classify_names(
        archive, build_match_key("category"), job_output, "category", seed, features
    )
    return predictions.toDF("model", "category_key", "predicted_key", "confidence")


def predict_producer(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    seed: int = 1,
    features: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Predict an equipment model's producer from its name, for cases where the flag does not identify one.

    All predictions are out-of-fold. Publishes ``producer_model`` and ``producer_accuracy``.
    """
    archive = Archive(spark, source)
    job_output = Output(spark, output)
    predictions = _classify_names(
        archive, F.col("producer"), job_output, "producer", seed, features
    )
    return predictions.toDF("model", "producer", "predicted_producer", "confidence")


def predict_outcome(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    features: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Train a classifier on the labels that the rules recognise, to predict outcomes for misspelled labels.

    Publishes ``outcome_model``.
    """
    examples = stage(
        texts.build_label_examples(
            extract_listed_links(Archive(spark, source).listing_pages())
        ),
        "labels",
    )
    classifier = Classifier.fit(examples, partial(texts.text_stages, features))
    Output(spark, output).folder("outcome_model", classifier.save)
    predictions = classifier.predict(examples).select(
        "action_label", "target", "predicted", "confidence"
    )
    return predictions.toDF(
        "action_label", "outcome", "predicted_outcome", "confidence"
    )


def predict_winning_attempt(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    seed: int = 1,
    tree_depth: int = 6,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict from an image's pixels which OCR attempt yields a date, so that OCR can start with that attempt.

    All predictions are out-of-fold. Publishes ``attempt_model`` and ``attempt_accuracy``.
    """
    archive = Archive(spark, source)
    picture_dates = date_pictures(spark, source, as_of=as_of)
    examples = attempts.build_attempt_examples(
        archive.picture_files(), picture_dates, archive.table("ocr_texts"), seed
    )
    predictions = _train_and_predict(
        examples,
        partial(attempts.attempt_stages, tree_depth, seed),
        Output(spark, output),
        "attempt",
    )
    return predictions.select(
        "url",
        F.col("target").cast("int").alias("attempt"),
        F.col("predicted").cast("int").alias("predicted_attempt"),
    )


def learn_stamp_reader(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    seed: int = 1,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Learn the date stamp font from manually labelled images and predict a date for every image.

    All predictions are out-of-fold. Publishes ``stamp_reader`` and ``stamp_accuracy``.
    """
    job_output = Output(spark, output)
    examples = stage(
        stamp_reader.build_stamp_examples(Archive(spark, source).picture_files(), seed),
        "stamps",
    )
    votes = stage(stamp_reader.count_votes(examples), "votes")
    oof_predictions = stamp_reader.predict_out_of_fold(
        examples, votes, DateWindow(as_of)
    )
    predictions, _ = run_concurrently(
        spark,
        partial(
            stage,
            oof_predictions.select("url", "checked_date", "predicted_date"),
            "predictions",
        ),
        partial(job_output.table, "stamp_reader", stamp_reader.fit_font(votes)),
    )
    job_output.table(
        "stamp_accuracy",
        build_accuracy_report(predictions, "checked_date", "predicted_date"),
    )
    return predictions


def forecast_daily_losses(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    cutoff: date = date(2022, 11, 30),
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Forecast each side's losses for the two weeks after ``cutoff`` and return them alongside the actuals.

    Publishes ``forecast`` and ``forecast_errors``.
    """
    job_output = Output(spark, output)
    series = daily_loss_series(
        spark, source, as_of=max(as_of, cutoff + timedelta(forecast.HORIZON_DAYS))
    )
    forecasts = job_output.table("forecast", forecast.forecast_losses(series, cutoff))
    job_output.table("forecast_errors", forecast.forecast_errors(forecasts))
    return forecasts


def _classify_names(
    archive: Archive,
    label: Column,
    job_output: Output,
    name: str,
    seed: int,
    features: int,
) -> DataFrame:
    examples = texts.build_name_examples(read_archived_links(archive), label, seed)
    predictions = _train_and_predict(
        examples, partial(texts.text_stages, features), job_output, name
    )
    return predictions.select("model", "target", "predicted", "confidence")


def _train_and_predict(
    examples: DataFrame, stage_factory: StageFactory, job_output: Output, name: str
) -> DataFrame:
    final_model, oof_predictions = cross_fit(stage(examples, "examples"), stage_factory)
    predictions, _ = run_concurrently(
        job_output.spark,
        partial(stage, oof_predictions.drop("grams", "features"), "predictions"),
        partial(job_output.folder, f"{name}_model", final_model.save),
    )
    job_output.table(f"{name}_accuracy", build_accuracy_report(predictions))
    return predictions
