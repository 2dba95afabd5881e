"""Document quality filtering with two fixed base rules and an isolation forest over heuristic text statistics."""

from __future__ import annotations

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.llm.batches import (
    WHITESPACE,
    compute_byte_class_masks,
    mark_repeated_ngrams,
    map_texts,
    offsets_to_parent_indices,
    split_words,
)
from lossledger.llm.isolation_forest import (
    IsolationForest,
    compute_anomaly_scores,
    fit_forest,
)
from lossledger.llm.rows import normalize_binary_labels, stash_columns, restore_columns
from lossledger.operators.skew import lookup
from lossledger.storage import Scratch

MIN_WORDS = 10
REPEAT_WINDOW, MAX_REPEAT_PERCENT = 5, 20
MAX_BROADCAST_IDS = 1_000_000
_SOFT_CLIP_KNEE = 0.8
_THRESHOLD_STEPS = 1000

# Byte values counted by each statistic. A code point is counted once, by its UTF-8 leading byte.
_COUNTED_BYTES = {
    "word_chars": bytes(
        code for code in range(256) if code not in WHITESPACE and code >> 6 != 0b10
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_IS_COUNTED = np.array(
    [[code in byte_set for byte_set in _COUNTED_BYTES.values()] for code in range(256)],
    np.int64,
)
_IS_LETTER = np.array(
    [code > 127 or chr(code).isalpha() for code in range(256)], np.uint8
)
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_letterless_words",
)
_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)


class QualityRules(NamedTuple):
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest | None
    threshold: float


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over the full ``text``. All are 0 for null or empty text.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts words in a 5-gram that
    occurs more than once in the text. Other columns are preserved, but those with an output name are overwritten.
    """
    counts_df = stash_columns(
        docs, counts=map_texts(_compute_text_statistics, _STATISTICS_SCHEMA)
    )
    return restore_columns(
        counts_df, **{name: F.col("counts")[name] for name in STATISTICS}
    )


def fit_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    max_good_rejected: float = 0.01,
    max_training_rows: int = 25_600,
    trees: int = 100,
    rows_per_tree: int = 256,
    depth: int = 10,
    seed: int = 0,
) -> QualityRules:
    """Fit the forest and its threshold from the output of :func:`add_text_statistics` and ``quality`` labels.

    The forest is trained on at most ``max_training_rows`` good rows, sampled by hash. The threshold is
    calibrated on all labelled rows that pass the base rules: it minimizes misclassifications while rejecting
    at most the fraction ``max_good_rejected`` of good rows, and ties resolve to the median candidate. Null
    labels and ids are ignored. Unless both good and bad rows are present, the forest rejects nothing.
    """
    stats_df = statistics.select("doc_id", *STATISTICS)
    with Scratch(statistics.sparkSession, "quality") as scratch:
        labelled_df = lookup(
            stats_df, normalize_binary_labels(labels, "quality"), "doc_id", "inner"
        )
        labelled_df = scratch.stage(labelled_df, "labelled").filter(
            ~_fails_base_rules()
        )
        good_df = labelled_df.filter(F.col("label") == 1).orderBy(
            F.xxhash64("doc_id", F.lit(seed)), *STATISTICS
        )
        sample = good_df.limit(max_training_rows).toArrow()
        if not len(sample):
            return QualityRules(None, math.inf)
        forest = fit_forest(
            _compute_ratio_features(sample.to_struct_array().combine_chunks()),
            trees,
            rows_per_tree,
            depth,
            seed,
        )
        score_bin = F.floor(_anomaly_score_column(forest) * _THRESHOLD_STEPS)
        histogram = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
        for label, bin_index, count in (
            labelled_df.select("label", score_bin.alias("step"))
            .groupBy("label", "step")
            .count()
            .collect()
        ):
            histogram[label, bin_index] = count
    return QualityRules(forest, _calibrate_threshold(histogram, max_good_rejected))


def fit_on_documents(
    docs: DataFrame, labels: DataFrame, **options: float
) -> QualityRules:
    """Compute text statistics for ``docs`` and pass them to :func:`fit_quality_rules`.

    If the labelled ids fit in a broadcast, only labelled documents are processed. Otherwise statistics are
    computed for all documents, which is cheaper than shuffling their text. The result is the same either way.
    """
    texts = docs.select("doc_id", "text")
    labelled_ids = labels.select("doc_id")
    if labelled_ids.count() <= MAX_BROADCAST_IDS:
        texts = texts.join(F.broadcast(labelled_ids), "doc_id", "left_semi")
    return fit_quality_rules(add_text_statistics(texts), labels, **options)


def apply_quality_rules(statistics: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``base_failed``, ``anomaly`` (0 to 1) and ``kept`` to the output of :func:`add_text_statistics`.

    A text fails the base rules if it has fewer than ten words (including null or empty text) or if over
    20% of its words are in repeated n-grams. Any other text is kept unless the forest rejects it. The result
    depends only on the text, so duplicate rows get the same result. Empty input yields empty output. Other
    columns are preserved, but those with an output name are overwritten.
    """
    scored_df = statistics.withColumns(
        {
            "base_failed": _fails_base_rules(),
            "anomaly": _anomaly_score_column(rules.forest),
        }
    )
    return scored_df.withColumn("kept", _passes_quality_rules(rules))


def drop_low_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Filter to the rows :func:`apply_quality_rules` would keep, in one pass with no shuffle or column changes."""

    def compute_metrics(texts: pa.Array) -> pa.Array:
        counts = _compute_text_statistics(texts)
        return pa.StructArray.from_arrays(
            [*counts.flatten(), _score_batch(rules.forest, counts)],
            [*STATISTICS, "anomaly"],
        )

    metrics_df = stash_columns(
        docs,
        measured=map_texts(compute_metrics, f"{_STATISTICS_SCHEMA}, anomaly double"),
    )
    return restore_columns(
        metrics_df.select("*", "measured.*").filter(_passes_quality_rules(rules))
    )


def _passes_quality_rules(rules: QualityRules) -> Column:
    return ~_fails_base_rules() & (F.col("anomaly") < rules.threshold)


def _fails_base_rules() -> Column:
    num_words = F.col("n_words")
    return (num_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )


def _anomaly_score_column(forest: IsolationForest | None) -> Column:
    def score(counts: pa.Array) -> pa.Array:
        return _score_batch(forest, counts)

    return F.arrow_udf(score, "double")(F.struct(*STATISTICS))


def _score_batch(forest: IsolationForest | None, counts: pa.StructArray) -> pa.Array:
    return pa.array(
        compute_anomaly_scores(forest, _compute_ratio_features(counts))
        if forest
        else np.zeros(len(counts))
    )


def _compute_ratio_features(counts: pa.StructArray) -> np.ndarray:
    """Build the forest's feature matrix. Denominators are smoothed so short texts are not outliers by chance."""
    stats = {name: counts.field(name).to_numpy() for name in STATISTICS}
    num_words = stats["n_words"] + 5
    num_chars = stats["word_chars"] + 25
    num_lines = stats["n_lines"] + 10
    ratios = [
        stats["word_chars"] / (30 * num_words),
        *(
            stats[name] / num_words
            for name in ("n_symbols", "n_letterless_words", "n_repeat_words")
        ),
        *(
            stats[name] / num_chars
            for name in ("n_symbols", "n_capitals", "n_punctuation")
        ),
        stats["n_dup_lines"] / num_lines,
    ]
    return _soft_clip(np.column_stack(ratios))


def _soft_clip(values: np.ndarray) -> np.ndarray:
    """Smoothly compress values above the knee towards 1, preserving their order. Other values are unchanged."""
    excess = np.maximum(values - _SOFT_CLIP_KNEE, 0)
    headroom = 1 - _SOFT_CLIP_KNEE
    return np.minimum(values, _SOFT_CLIP_KNEE) + headroom * excess / (headroom + excess)


def _calibrate_threshold(histogram: np.ndarray, max_good_rejected: float) -> float:
    bad_rejected, good_rejected = histogram[:, ::-1].cumsum(axis=1)[:, ::-1]
    gain = np.where(
        good_rejected <= max_good_rejected * good_rejected[0],
        bad_rejected - good_rejected,
        0,
    )
    best_bins = np.flatnonzero(gain == gain.max())
    return (
        float(best_bins[len(best_bins) // 2] / _THRESHOLD_STEPS)
        if gain.max() > 0
        else math.inf
    )


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    byte_counts = np.zeros((len(texts), 256), np.int64)
    line_counts = np.zeros((len(texts), 2), np.int64)
    for row, text in enumerate(texts.to_pylist()):
        byte_counts[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        lines = list(filter(bytes.strip, text.split(b"\n")))
        line_counts[row] = len(lines), len(lines) - len(set(lines))
    words, offsets = split_words(texts)
    is_repeated = mark_repeated_ngrams(
        words.dictionary_encode().indices.to_numpy(), offsets, REPEAT_WINDOW
    )
    has_no_letters = compute_byte_class_masks(words, _IS_LETTER) == 0
    text_indices = offsets_to_parent_indices(offsets)
    word_counts = [
        np.bincount(text_indices[mask], minlength=len(texts))
        for mask in (is_repeated, has_no_letters)
    ]
    columns = [
        np.diff(offsets),
        *(byte_counts @ _IS_COUNTED).T,
        *line_counts.T,
        *word_counts,
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)
