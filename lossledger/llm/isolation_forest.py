"""An isolation forest over features in the range [0, 1].

Each tree recursively splits the feature space on a random feature at a random threshold. A point that is
isolated from the training sample after only a few splits is anomalous.

Thresholds are drawn from a node's whole interval, not just between its sample's minimum and maximum. A
feature that is constant across a sample of good documents can therefore still isolate documents that
differ on it, and larger deviations are isolated sooner.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class IsolationForest(NamedTuple):
    """Complete binary trees, one per row. The children of node ``n`` are ``2n`` and ``2n + 1``; the root is 1."""

    features: np.ndarray
    cuts: np.ndarray
    leaf_path_lengths: np.ndarray
    longest_path: float


def fit_forest(
    points: np.ndarray, trees: int, points_per_tree: int, depth: int, seed: int
) -> IsolationForest:
    """Fit each tree on its own random subsample of ``points``, which has one row per point."""
    rng = np.random.default_rng(seed)
    sample_size = min(points_per_tree, len(points))
    fitted_trees = [
        _fit_tree(rng.choice(points, sample_size, replace=False), depth, rng)
        for _ in range(trees)
    ]
    return IsolationForest(
        *map(np.stack, zip(*fitted_trees)),
        longest_path=depth + float(_average_path_length(np.array(sample_size))),
    )


def compute_anomaly_scores(forest: IsolationForest, points: np.ndarray) -> np.ndarray:
    """Score each point from 0 (never separated from the sample) to nearly 1 (isolated by the first split)."""
    num_leaves = forest.cuts.shape[1]
    rows = np.arange(len(points))
    total_path_length = np.zeros(len(points))
    for features, thresholds, path_lengths in zip(
        forest.features, forest.cuts, forest.leaf_path_lengths
    ):
        nodes = np.ones(len(points), np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
        total_path_length += path_lengths[nodes - num_leaves]
    return np.clip(
        1 - total_path_length / (len(forest.cuts) * forest.longest_path), 0, 1
    )


def _fit_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    features = rng.integers(points.shape[1], size=1 << depth, dtype=np.int8)
    thresholds = np.zeros(1 << depth, np.float32)
    low = np.zeros((1, points.shape[1]))
    high = np.ones((1, points.shape[1]))
    nodes = np.ones(len(points), np.intp)
    node_counts = np.array([len(points)])
    path_lengths = np.zeros(1)
    for level in range(depth):
        width = 1 << level
        offsets = np.arange(width)
        split_features = features[width : 2 * width]
        thresholds[width : 2 * width] = values = rng.uniform(
            low[offsets, split_features], high[offsets, split_features]
        )
        low = low.repeat(2, axis=0)
        high = high.repeat(2, axis=0)
        high[2 * offsets, split_features] = low[2 * offsets + 1, split_features] = (
            values
        )
        # A path ends at the first node that contains no training points.
        path_lengths = (path_lengths + (node_counts > 0)).repeat(2)
        nodes = 2 * nodes + (
            points[np.arange(len(points)), features[nodes]] > thresholds[nodes]
        )
        node_counts = np.bincount(nodes - 2 * width, minlength=2 * width)
    return (
        features,
        thresholds,
        (path_lengths + _average_path_length(node_counts)).astype(np.float32),
    )


def _average_path_length(num_samples: np.ndarray) -> np.ndarray:
    """Return the expected number of random splits needed to isolate a point from ``num_samples`` other points."""
    harmonic = np.cumsum(1 / np.arange(1, num_samples.max() + 2))
    return 2 * (harmonic[num_samples] - 1)
