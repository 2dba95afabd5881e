"""Classify short texts, such as model names and labels, using character n-grams.

N-grams are robust to typos, and naive Bayes trains on them in a single aggregation pass.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.functions.classify import OUTCOMES
from lossledger.functions.columns import bind_once, filter_here
from lossledger.functions.text import build_match_key
from lossledger.learning.classifier import Classifier, assign_fold

NGRAM_SIZES = (2, 3, 4)
NUM_HASH_FEATURES = 1 << 14
SMOOTHING = 0.1


def text_stages(features: int = NUM_HASH_FEATURES) -> list[Estimator | Transformer]:
    """Build the stages that map ``grams`` to a prediction. The model stores one weight per label and feature."""
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=features, binary=True
    )
    return [hashing_tf, NaiveBayes(smoothing=SMOOTHING)]


def grams(text: Column | str) -> Column:
    """Return the character n-grams of the lower-cased text, treating digits and punctuation as word separators."""

    def extract_ngrams(normalised_text: Column) -> Column:
        patterns = (f"(?=(.{{{length}}}))" for length in NGRAM_SIZES)
        return F.concat(
            *(
                F.regexp_extract_all(normalised_text, F.lit(pattern), 1)
                for pattern in patterns
            )
        )

    padded = F.concat(F.lit(" "), F.lower(F.upper(text)), F.lit(" "))
    return bind_once(F.regexp_replace(padded, r"\P{L}+", " "), extract_ngrams).alias(
        "grams"
    )


def build_name_examples(entries_df: DataFrame, label: Column, seed: int) -> DataFrame:
    """Return each model name with its most frequent non-empty label as ``target``, or null if it has none.

    Names with the same normalised match key are assigned to the same fold.
    """
    ranked_label = F.when(
        F.col("target") != "", F.struct((-F.col("count")).alias("rank"), "target")
    )
    return (
        entries_df.groupBy("model", label.alias("target"))
        .count()
        .groupBy("model")
        .agg(F.min(ranked_label)["target"].alias("target"))
        .transform(filter_here, F.col("model") != "")
        .select(
            "model",
            "target",
            grams("model"),
            assign_fold(build_match_key("model"), seed),
        )
    )


def build_label_examples(links_df: DataFrame) -> DataFrame:
    """Return each distinct label containing a letter, with its outcome as ``target`` if a keyword rule matched."""
    return (
        links_df.select(
            "action_label",
            F.when(F.col("action").isin(*OUTCOMES), F.col("action")).alias("target"),
        )
        .distinct()
        .transform(filter_here, F.col("action_label").rlike(r"\p{L}"))
        .withColumn("grams", grams("action_label"))
    )


def classify_texts(classifier: Classifier, rows: DataFrame, text_col: str) -> DataFrame:
    """Score new names or labels with a saved classifier, adding ``predicted`` and ``confidence``."""
    return classifier.predict(rows.withColumn("grams", grams(text_col))).drop("grams")
