"""Predict which OCR attempt will extract an image's date, based on its stamp features."""

from __future__ import annotations

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.imaging.stamps import extract_stamp_features
from lossledger.learning.classifier import Classifier, assign_fold
from lossledger.operators.images import measure_pictures


def attempt_stages(depth: int, seed: int) -> list[Estimator | Transformer]:
    """Build a decision tree stage with one bin per channel value, since legibility depends on exact thresholds."""
    return [
        DecisionTreeClassifier(
            maxDepth=depth, maxBins=256, minInstancesPerNode=2, seed=seed
        )
    ]


def extract_image_features(pictures_df: DataFrame) -> DataFrame:
    """Compute the ``features`` vector and ``digest`` of each decodable image."""
    features_df = measure_pictures(
        pictures_df,
        lambda picture: [extract_stamp_features(picture)],
        ["features array<double>"],
    )
    return features_df.withColumn("features", array_to_vector(F.col("features")))


def build_attempt_examples(
    pictures_df: DataFrame,
    picture_dates_df: DataFrame,
    ocr_texts_df: DataFrame,
    seed: int,
) -> DataFrame:
    """Label each decodable image with its successful OCR attempt as ``target``, or null if it has none.

    Duplicate images are assigned to the same fold.
    """
    ocr_dates_df = picture_dates_df.join(
        ocr_texts_df.select("url").distinct(), "url", "left_semi"
    )
    return (
        extract_image_features(pictures_df)
        .join(
            ocr_dates_df.select("url", F.col("attempt").cast("string").alias("target")),
            "url",
            "left",
        )
        .select("url", "target", "features", assign_fold("digest", seed))
    )


def predict_attempts(classifier: Classifier, pictures_df: DataFrame) -> DataFrame:
    """Score new images with a saved classifier, returning ``url`` and ``predicted_attempt``."""
    scored_df = classifier.predict(extract_image_features(pictures_df))
    return scored_df.select(
        "url", F.col("predicted").cast("int").alias("predicted_attempt")
    )
