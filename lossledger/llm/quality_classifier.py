"""Document quality scoring with a k-nearest-neighbours (k-NN) classifier in a latent semantic space.

Each word contributes two terms: its hash bucket and its word shape, which encodes the character
classes it contains and whether it is part of a repeated n-gram. The latent space is a truncated SVD
of the labelled documents' TF-IDF matrix.
"""

from __future__ import annotations

import string
import zlib
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.llm.batches import (
    compute_byte_class_masks,
    mark_repeated_ngrams,
    map_texts,
    offsets_to_parent_indices,
    split_words,
)
from lossledger.llm.rows import normalize_binary_labels

# Characters outside these classes are treated as lowercase letters.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    string.punctuation,
)
_CHARACTER_CLASS_BITS = np.array(
    [
        next(
            (
                2 << i
                for i, chars in enumerate(_CHARACTER_CLASSES)
                if chr(code) in chars
            ),
            1,
        )
        for code in range(256)
    ],
    np.uint8,
)
_REPEATED_BIT = 2 << len(_CHARACTER_CLASSES)
_NUM_WORD_SHAPES = 2 * _REPEATED_BIT
_REPEAT_NGRAM_SIZE = 5
_BLOCK_ROWS = 128
# Compare similarities and scores at this precision to hide floating-point error caused by summation order.
_ROUNDING_DIGITS = 9


class KnnModel(NamedTuple):
    """IDF term weights, the projection into the latent space, and the training unit vectors with their labels."""

    term_weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_knn_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 4096,
    word_buckets: int = 1024,
    dimensions: int = 48,
    seed: int = 0,
) -> KnnModel:
    """Fit the model on at most ``max_training_rows`` documents with a ``quality`` label, sampled by hash.

    That limit and ``word_buckets`` bound the data collected to the driver and broadcast: 19 MB and 2 MB
    by default. Null labels and ids are ignored, and rows are deduplicated by id.
    """
    matched_labels = normalize_binary_labels(labels, "quality").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    ).limit(max_training_rows)
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    counts = map_texts(
        partial(_serialize_term_counts, word_buckets=word_buckets), "binary"
    )
    examples = examples.select("doc_id", "label", counts.alias("counts"))
    table = (
        examples.groupBy("doc_id", "label")
        .agg(F.max("counts").alias("counts"))
        .toArrow()
        .sort_by("doc_id")
    )

    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32).reshape(
        -1, _NUM_WORD_SHAPES + word_buckets
    )
    term_weights = 1 + np.log(
        (1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))
    )
    matrix = _tf_idf(counts, term_weights)
    projection = (
        np.linalg.eigh(matrix.T @ matrix)
        .eigenvectors[:, ::-1][:, : min(dimensions, len(counts))]
        .copy()
    )
    return KnnModel(
        term_weights,
        projection,
        _l2_normalize(matrix @ projection),
        table["label"].to_numpy().astype(float),
    )


def score_quality(docs: DataFrame, model: KnnModel, neighbours: int = 5) -> DataFrame:
    """Add ``score`` (0 to 1), the mean label of the nearest neighbours weighted by cosine similarity.

    Runs an exact brute-force search over the training vectors, in blocks and without a shuffle.
    Neighbours tied with the k-th are included. The score depends only on the full text, so duplicate
    rows get the same score. A text with no similar neighbours, such as a null or empty one, gets the mean
    training label, or 0.5 if the model has no labels. Empty input yields empty output. Other columns are
    preserved, but an existing ``score`` column is overwritten.
    """
    if neighbours < 1:
        raise ValueError("at least one neighbour must vote")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(texts: pa.Array) -> pa.Array:
        blocks = (
            texts[start : start + _BLOCK_ROWS]
            for start in range(0, len(texts), _BLOCK_ROWS)
        )
        return pa.array(
            np.concatenate(
                [
                    _predict_knn_scores(
                        KnnModel(*broadcast_model.value), block, neighbours
                    )
                    for block in blocks
                ]
            )
        )

    return docs.withColumn(
        "score", map_texts(score, "double") if len(model.labels) else F.lit(0.5)
    )


def embed_texts(model: KnnModel, texts: pa.Array) -> np.ndarray:
    """Embed each text as a unit vector in the latent space, or as the zero vector if it has no words."""
    counts = _count_terms(texts, len(model.term_weights) - _NUM_WORD_SHAPES)
    return _l2_normalize(_tf_idf(counts, model.term_weights) @ model.projection)


def _predict_knn_scores(
    model: KnnModel, texts: pa.Array, neighbours: int
) -> np.ndarray:
    similarities = embed_texts(model, texts) @ model.vectors.T
    kth = -min(neighbours, len(model.labels))
    tolerance = 10.0**-_ROUNDING_DIGITS
    min_similarity = np.maximum(
        np.partition(similarities, kth, axis=1)[:, [kth]] - tolerance, tolerance
    )
    row_indices, neighbour_indices = np.nonzero(similarities >= min_similarity)
    weights = similarities[row_indices, neighbour_indices]
    positive_weight, total_weight = (
        np.bincount(row_indices, votes, len(texts))
        for votes in (weights * model.labels[neighbour_indices], weights)
    )
    return np.divide(
        positive_weight,
        total_weight,
        out=np.full(len(texts), model.labels.mean()),
        where=total_weight > 0,
    ).round(_ROUNDING_DIGITS)


def _count_terms(texts: pa.Array, word_buckets: int) -> np.ndarray:
    words, offsets = split_words(texts)
    words = words.dictionary_encode()
    distinct_words = words.dictionary
    word_ids = words.indices.to_numpy()
    buckets = (
        np.fromiter(
            map(zlib.crc32, map(bytes.lower, distinct_words.to_numpy(False))), np.int64
        )
        % word_buckets
    )
    word_shapes = compute_byte_class_masks(distinct_words, _CHARACTER_CLASS_BITS)[
        word_ids
    ] + _REPEATED_BIT * mark_repeated_ngrams(word_ids, offsets, _REPEAT_NGRAM_SIZE)
    num_terms = _NUM_WORD_SHAPES + word_buckets
    row_starts = offsets_to_parent_indices(offsets).astype(np.int64) * num_terms
    flat_indices = np.concatenate(
        [row_starts + word_shapes, row_starts + _NUM_WORD_SHAPES + buckets[word_ids]]
    )
    return np.bincount(flat_indices, minlength=len(texts) * num_terms).reshape(
        -1, num_terms
    )


def _serialize_term_counts(texts: pa.Array, word_buckets: int) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in _count_terms(texts, word_buckets).astype(np.int32)],
        pa.binary(),
    )


def _tf_idf(counts: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
    """Compute TF-IDF, normalizing word-shape and hashed-word features separately so that neither dominates."""
    weighted = np.sqrt(counts) * term_weights
    return np.hstack(
        [
            _l2_normalize(weighted[:, :_NUM_WORD_SHAPES]),
            _l2_normalize(weighted[:, _NUM_WORD_SHAPES:]) / 2,
        ]
    )


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(
        rows, norms, out=np.zeros_like(rows), where=norms > 10.0**-_ROUNDING_DIGITS
    )
