"""Fit, save and apply MLlib classifiers with string labels, and generate out-of-fold predictions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.operators.skew import hash_bucket
from lossledger.storage import run_concurrently

NUM_FOLDS = 5

# Builds the pipeline stages that map input columns to MLlib predictions.
StageFactory = Callable[[], list[Estimator | Transformer]]


@dataclass(frozen=True)
class Classifier:
    """Wrapper around a fitted pipeline, which is ``None`` if there were no labelled training examples."""

    pipeline: PipelineModel | None

    @classmethod
    def fit(cls, examples_df: DataFrame, stage_factory: StageFactory) -> Classifier:
        """Fit a classifier on the examples with a non-null ``target``."""
        labelled_df = examples_df.filter(F.col("target").isNotNull())
        indexer = StringIndexer(
            inputCol="target", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(labelled_df)
        labels = indexer.labelsArray[0]
        if not labels:
            return cls(None)
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=list(labels)
        )
        return cls(
            Pipeline(stages=[*stage_factory(), label_decoder]).fit(
                indexer.transform(labelled_df)
            )
        )

    @classmethod
    def load(cls, path: str) -> Classifier:
        pipeline = PipelineModel.load(path)
        return cls(pipeline if pipeline.stages else None)

    def save(self, path: str) -> None:
        (self.pipeline or PipelineModel([])).save(path)

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add the ``predicted`` label and its probability as ``confidence``."""
        if self.pipeline is None:
            null_col = F.lit(None)
            return examples_df.withColumns(
                {
                    "predicted": null_col.cast("string"),
                    "confidence": null_col.cast("double"),
                }
            )
        confidence = F.array_max(vector_to_array(F.col("probability")))
        return self.pipeline.transform(examples_df).select(
            *examples_df.columns, "predicted", confidence.alias("confidence")
        )


def assign_fold(group_key: Column | str, seed: int) -> Column:
    """Assign a fold by hashing the group key. Keeping each group in one fold prevents data leakage."""
    return (
        hash_bucket(group_key, F.lit(seed), buckets=NUM_FOLDS).cast("int").alias("fold")
    )


def cross_fit(
    examples_df: DataFrame, stage_factory: StageFactory
) -> tuple[Classifier, DataFrame]:
    """Return a classifier fitted on all examples, and an out-of-fold prediction for each example.

    The input is scanned once per fit, so it should be materialised first.
    """
    fold = F.col("fold")
    training_dfs = [
        examples_df,
        *(examples_df.filter(fold != fold_id) for fold_id in range(NUM_FOLDS)),
    ]
    final_model, *fold_models = run_concurrently(
        examples_df.sparkSession,
        *(
            partial(Classifier.fit, train_df, stage_factory)
            for train_df in training_dfs
        ),
    )
    prediction_dfs = (
        model.predict(examples_df.filter(fold == fold_id))
        for fold_id, model in enumerate(fold_models)
    )
    return final_model, reduce(DataFrame.union, prediction_dfs)


def build_accuracy_report(
    predictions_df: DataFrame,
    target_col: str = "target",
    prediction_col: str = "predicted",
) -> DataFrame:
    """Return one row with the labelled example count, accuracy and majority-class baseline."""
    return (
        predictions_df.filter(F.col(target_col).isNotNull())
        .groupBy(target_col)
        .agg(
            F.count("*").alias("examples"),
            F.count_if(F.col(target_col) == F.col(prediction_col)).alias("right"),
        )
        .agg(
            F.coalesce(F.sum("examples"), F.lit(0)).alias("labelled"),
            (F.sum("right") / F.sum("examples")).alias("accuracy"),
            (F.max("examples") / F.sum("examples")).alias("commonest_label_share"),
        )
    )
