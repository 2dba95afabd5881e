"""Hard negative mining for contrastive training: rows with a different label that score close to a positive."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.llm.rtree import RTree, RangeQueries, bulk_load_tree, search_tree
from lossledger.llm.vector_blocks import (
    BATCH_COMPONENTS,
    BLOCK_COMPONENTS,
    Arrays,
    TopKAccumulator,
    checked_cast_to_long,
    build_block_indexes,
    to_padded_matrix,
    search_blocks,
    clean_vectors,
)
from lossledger.operators.skew import lookup
from lossledger.storage import Scratch


def mine_hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    max_percent: int = 100,
    block_components: int = BLOCK_COMPONENTS,
    batch_components: int = BATCH_COMPONENTS,
) -> DataFrame:
    """Mine (anchor, positive, negative) training triplets.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Both inputs need integer ``vec_id`` and ``label`` columns and an integer-valued ``vector``; extra columns are
    ignored. A row's score is its exact inner product with the anchor. For each anchor, the top ``positives`` rows
    with the same label are selected, excluding the anchor itself. For each positive, the top ``negatives`` rows
    with a different label and a score between ``min_percent`` and ``max_percent`` of the positive's are selected
    and ranked from 1. Ties go to the smaller id. If fewer rows qualify, all are returned. A positive with a score
    below zero has an empty score range and produces no rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the one that sorts highest. Shorter vectors are zero-padded. Empty input returns
    no rows. An error is raised if a returned score overflows 64 bits.
    """
    if (
        min(positives, negatives, block_components, batch_components) < 1
        or not 0 <= min_percent <= max_percent
    ):
        raise ValueError(
            "counts and sizes must be positive, and the percentages in order"
        )
    with Scratch(rows.sparkSession, "hard-negatives") as scratch:
        rows = scratch.stage(clean_vectors(rows, "label"), "rows")
        trees = scratch.stage(
            build_block_indexes(rows, _build_block_index, block_components), "trees"
        )
        search = partial(search_blocks, trees, components=batch_components)

        anchors = scratch.stage(
            clean_vectors(anchors, "label").withColumnRenamed("vec_id", "anchor_id"),
            "anchors",
        )
        pair_cols = ["anchor_id", "positive_id", "positive_score"]
        pairs = search(anchors, ["anchor_id"], _find_positives, positives)[
            "anchor_id", "vec_id", "score"
        ].toDF(*pair_cols)
        pairs = scratch.stage(lookup(pairs, anchors, "anchor_id", "inner"), "pairs")
        triplets = search(
            pairs,
            pair_cols,
            partial(_find_negatives, min_percent, max_percent),
            negatives,
        )
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        checked_cast_to_long("positive_score"),
        checked_cast_to_long("score").alias("negative_score"),
    )


def _build_block_index(block: pa.Table) -> Arrays:
    return bulk_load_tree(
        block["vec_id"].to_numpy(),
        block["label"].to_numpy(),
        to_padded_matrix(block["vector"]),
    )._asdict()


def _find_positives(tree: Arrays, anchors: pa.Table, leaders: TopKAccumulator) -> None:
    unbounded = np.full(len(anchors), math.inf)
    _search(RTree(**tree), anchors, -unbounded, unbounded, True, leaders)


def _find_negatives(
    min_percent: int,
    max_percent: int,
    tree: Arrays,
    pairs: pa.Table,
    leaders: TopKAccumulator,
) -> None:
    scores = np.array(
        [int(score) for score in pairs["positive_score"].to_pylist()], object
    )
    _search(
        RTree(**tree),
        pairs,
        -(-min_percent * scores // 100),
        max_percent * scores // 100,
        False,
        leaders,
    )


def _search(
    tree: RTree,
    queries: pa.Table,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
    same_label: bool,
    leaders: TopKAccumulator,
) -> None:
    vectors = to_padded_matrix(queries["vector"], tree.vectors.shape[1])
    ranges = RangeQueries(
        queries["anchor_id"].to_numpy(),
        queries["label"].to_numpy(),
        vectors,
        min_scores,
        max_scores,
    )
    search_tree(tree, ranges, same_label, leaders)
