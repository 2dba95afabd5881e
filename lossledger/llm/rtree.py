"""An R-tree over labelled vectors, with Sort-Tile-Recursive (STR) bulk loading and best-first inner product search.

Within a bounding box, each coordinate's product with the query lies between the products at the box's lower and
upper edges. Summing those intervals bounds the score of every vector in the box. A box is pruned if its bounds do
not overlap the query's score range, fall strictly below the k-th best score, or if no label passes the label filter.
"""

from __future__ import annotations

import heapq
import math
from itertools import count
from typing import NamedTuple

import numpy as np

from lossledger.llm.vector_blocks import TopKAccumulator, exact_inner_products, l2_norms

LEAF_ROWS = 64
FAN_OUT = 8
# Safety margin relative to the maximum possible score, well above the floating-point error of a bound.
_ROUNDING_MARGIN = 1e-9


class RTree(NamedTuple):
    """An array-backed R-tree. Rows are in STR order, and nodes are stored level by level from leaves to root.

    ``low`` and ``high`` hold each node's bounding box, and ``label_ranges`` its minimum and maximum label.
    ``members`` is the index range of its children, or of its rows if it is a leaf.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    label_ranges: np.ndarray
    members: np.ndarray
    is_leaf: np.ndarray


class RangeQueries(NamedTuple):
    """A batch of queries, each matching rows other than itself that score from ``least`` to ``most`` inclusive."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray


def bulk_load_tree(
    ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
) -> RTree:
    """Build an R-tree bottom-up, tiling the rows by label and then by their highest-variance dimensions."""
    dims_by_variance = np.argsort(-vectors.std(axis=0), kind="stable")
    order = np.argsort(labels, kind="stable")
    # Align slabs to leaf boundaries to keep leaves full. Split first at the boundaries nearest to each label change.
    label_boundaries = np.flatnonzero(labels[order][1:] != labels[order][:-1]) + 1
    slabs = np.split(
        order, np.unique(np.rint(label_boundaries / leaf_rows).astype(int)) * leaf_rows
    )
    order = np.concatenate(
        [
            _sort_tile_recursive(slab, vectors, dims_by_variance, leaf_rows)
            for slab in slabs
        ]
    )
    ids, labels, vectors = ids[order], labels[order], vectors[order]

    levels = []
    level_offset = 0
    node_capacity = leaf_rows
    low = vectors
    high = vectors
    label_ranges = np.column_stack([labels, labels])
    while not levels or len(low) > 1:
        starts = np.arange(0, len(low), node_capacity)
        members = level_offset + np.column_stack(
            [starts, np.minimum(starts + node_capacity, len(low))]
        )
        level_offset += len(low) if levels else 0
        low = np.minimum.reduceat(low, starts)
        high = np.maximum.reduceat(high, starts)
        label_bounds = np.minimum.reduceat(
            label_ranges[:, 0], starts
        ), np.maximum.reduceat(label_ranges[:, 1], starts)
        label_ranges = np.column_stack(label_bounds)
        node_capacity = FAN_OUT
        levels.append(
            (
                low.astype(float),
                high.astype(float),
                label_ranges,
                members,
                np.full(len(low), not levels),
            )
        )
    return RTree(ids, labels, vectors, *map(np.concatenate, zip(*levels)))


def search_tree(
    tree: RTree, queries: RangeQueries, same_label: bool, top_k: TopKAccumulator
) -> int:
    """Add each query's best same-label or different-label matches to ``top_k``. Return the number of pairs scored.

    All queries share one priority queue. Each entry holds a node and the queries still active for it. The entry
    with the highest upper bound, normalized by query norm, is expanded first.
    """
    query_vectors = queries.vectors.astype(float)
    positive_part = np.maximum(query_vectors, 0)
    negative_part = np.minimum(query_vectors, 0)
    norms = l2_norms(query_vectors)
    min_scores = queries.least.astype(float)
    max_scores = queries.most.astype(float)

    def may_match(
        active: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        label_ranges: np.ndarray,
    ) -> np.ndarray:
        labels, (min_label, max_label) = queries.labels[active, None], label_ranges.T
        label_mask = (
            (min_label <= labels) & (labels <= max_label)
            if same_label
            else (min_label != labels) | (max_label != labels)
        )
        threshold = np.maximum(min_scores[active], top_k.to_beat(active))
        return (
            label_mask
            & (upper >= threshold[:, None])
            & (lower <= max_scores[active, None])
        )

    def scan_leaf(active: np.ndarray, rows: slice) -> None:
        vectors, ids = tree.vectors[rows], tree.ids[rows]
        approx_scores = query_vectors[active] @ vectors.T
        margin = _ROUNDING_MARGIN * np.outer(norms[active], l2_norms(vectors))
        is_candidate = may_match(
            active,
            approx_scores - margin,
            approx_scores + margin,
            tree.labels[rows, None].repeat(2, axis=1),
        )
        query_indices, row_indices = np.nonzero(
            is_candidate & (ids != queries.ids[active, None])
        )
        if len(query_indices):
            scores = exact_inner_products(
                queries.vectors[active], query_indices, vectors, row_indices
            )
            query_indices = active[query_indices]
            in_range = (queries.least[query_indices] <= scores) & (
                scores <= queries.most[query_indices]
            )
            top_k.offer(
                query_indices[in_range], ids[row_indices[in_range]], scores[in_range]
            )

    tie_breaker, num_scored = count(), 0
    queue = [
        (
            0.0,
            next(tie_breaker),
            len(tree.members) - 1,
            np.arange(len(query_vectors)),
            np.full(len(query_vectors), np.inf),
        )
    ]
    while queue:
        _, _, node, active, bounds = heapq.heappop(queue)
        active, members = active[bounds >= top_k.to_beat(active)], slice(
            *tree.members[node]
        )
        if tree.is_leaf[node]:
            scan_leaf(active, members)
            num_scored += len(active) * (members.stop - members.start)
            continue
        low, high = tree.low[members], tree.high[members]
        margin = _ROUNDING_MARGIN * np.outer(
            norms[active], l2_norms(np.maximum(-low, high))
        )
        lower = positive_part[active] @ low.T + negative_part[active] @ high.T - margin
        upper = positive_part[active] @ high.T + negative_part[active] @ low.T + margin
        for child, query_mask in enumerate(
            may_match(active, lower, upper, tree.label_ranges[members]).T
        ):
            if query_mask.any():
                bounds = np.minimum(
                    upper[query_mask, child], max_scores[active[query_mask]]
                )
                priority = (bounds / np.maximum(norms[active[query_mask]], 1)).max()
                heapq.heappush(
                    queue,
                    (
                        -priority,
                        next(tie_breaker),
                        members.start + child,
                        active[query_mask],
                        bounds,
                    ),
                )
    return num_scored


def _sort_tile_recursive(
    rows: np.ndarray, vectors: np.ndarray, dimensions: np.ndarray, leaf_rows: int
) -> np.ndarray:
    """Sort by the first dimension, split into equal leaf-aligned slabs, and recurse on the remaining dimensions."""
    num_leaves = math.ceil(len(rows) / leaf_rows)
    if num_leaves <= 1 or not len(dimensions):
        return rows
    rows = rows[np.argsort(vectors[rows, dimensions[0]], kind="stable")]
    slab_size = leaf_rows * math.ceil(
        num_leaves / math.ceil(num_leaves ** (1 / len(dimensions)))
    )
    slabs = np.split(rows, range(slab_size, len(rows), slab_size))
    return np.concatenate(
        [
            _sort_tile_recursive(slab, vectors, dimensions[1:], leaf_rows)
            for slab in slabs
        ]
    )
