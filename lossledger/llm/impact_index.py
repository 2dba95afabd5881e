"""An impact-ordered index over a block of integer vectors, searched score-at-a-time.

A posting is one component of one vector, and its impact is that component's quantised magnitude. Postings
with the same dimension and signed impact form a segment. A search adds whole segments to its accumulators
in descending impact order, for a batch of queries at once. The segments between two early-termination
checkpoints form a tier, and are added in a single step.

A vector's residual (the part not yet accumulated) can change its score by at most the residual's norm
times the query's norm. A vector is pruned when its upper bound is below the k-th highest lower bound, or
below the k-th best score from earlier blocks. A query terminates once few candidates remain, and those
are rescored exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial
from typing import NamedTuple

import numpy as np

from lossledger.llm.vector_blocks import TopKAccumulator, exact_inner_products, l2_norms

IMPACT_LEVELS = 32
# Fractions of the postings after which early termination is attempted.
_EARLY_TERMINATION_CHECKPOINTS = (0.25, 0.5, 0.7, 0.85, 1)
# Up to this many candidates per requested result, exact rescoring is cheaper than reading more postings.
_RESCORED_PER_RESULT = 16
# Safety margin as a fraction of the maximum possible score, well above the accumulators' rounding error.
_ROUNDING_MARGIN = 1e-9
# Approximate limit on the accumulators (one per vector and query) held in memory at a time.
_MAX_ACCUMULATORS = 1 << 18


class ImpactIndex(NamedTuple):
    """A block of vectors and their posting segments, in descending impact order.

    Segment ``s`` has a dimension, an impact, and the rows ``postings[starts[s] : starts[s + 1]]``. Early termination
    is attempted at each of the ``tier_ends``; ``remainders`` holds each vector's residual norm at that point.
    """

    ids: np.ndarray
    vectors: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    starts: np.ndarray
    postings: np.ndarray
    tier_ends: np.ndarray
    remainders: np.ndarray


def build_index(ids: np.ndarray, vectors: np.ndarray) -> ImpactIndex:
    """Build an impact index from a matrix with one row per vector."""
    residuals = vectors.astype(float)
    step = max(1.0, np.abs(residuals).max() / IMPACT_LEVELS)
    levels = np.rint(residuals / step).astype(np.int64)
    rows, dimensions = np.nonzero(levels)
    levels = levels[rows, dimensions]
    segment_keys = (-np.abs(levels) * vectors.shape[1] + dimensions) * 2 + (levels > 0)
    order = np.argsort(segment_keys, kind="stable")
    rows = rows[order]
    dimensions = dimensions[order]
    impacts = levels[order] * step
    offsets = np.unique(segment_keys[order], return_index=True)[1]
    starts = np.append(offsets, len(rows))
    tier_ends = np.searchsorted(
        offsets, np.multiply(_EARLY_TERMINATION_CHECKPOINTS, len(rows))
    )

    residual_norms = []
    start = 0
    margin = _ROUNDING_MARGIN * l2_norms(residuals)
    for end in starts[tier_ends]:
        residuals[rows[start:end], dimensions[start:end]] -= impacts[start:end]
        residual_norms.append(l2_norms(residuals) + margin)
        start = end
    return ImpactIndex(
        ids,
        vectors,
        dimensions[offsets],
        impacts[offsets],
        starts,
        rows,
        tier_ends,
        np.array(residual_norms),
    )


def search_index(
    index: ImpactIndex,
    queries: np.ndarray,
    query_ids: np.ndarray | None,
    top_k: TopKAccumulator,
) -> int:
    """Add each query's candidates to ``top_k`` and return the number of postings read.

    If ``query_ids`` is given, self-matches are excluded.
    """
    batch_size = _MAX_ACCUMULATORS // len(index.ids) + 1
    postings_read = 0
    get_tier_matrix = cache(partial(_build_tier_matrix, index))
    for start in range(0, len(queries), batch_size):
        active = np.arange(start, min(start + batch_size, len(queries)))
        scores = np.zeros((len(active), len(index.ids)))
        if query_ids is not None:
            scores[query_ids[active, None] == index.ids] = -np.inf
        postings_read += _accumulate_scores(
            index, get_tier_matrix, queries, active, scores, top_k
        )
    return postings_read


def _build_tier_matrix(index: ImpactIndex, tier: int) -> np.ndarray:
    """Build a tier's dense (dimension, vector) impact matrix, so one matrix product scores a batch of queries."""
    start = index.tier_ends[tier - 1] if tier else 0
    end = index.tier_ends[tier]
    sizes = np.diff(index.starts[start : end + 1])
    rows = index.postings[index.starts[start] : index.starts[end]]
    impacts = np.zeros(index.vectors.T.shape)
    impacts[index.dimensions[start:end].repeat(sizes), rows] = index.impacts[
        start:end
    ].repeat(sizes)
    return impacts


def _accumulate_scores(
    index: ImpactIndex,
    get_tier_matrix: Callable[[int], np.ndarray],
    queries: np.ndarray,
    active: np.ndarray,
    scores: np.ndarray,
    top_k: TopKAccumulator,
) -> int:
    """Accumulate scores tier by tier until every query terminates, and return the number of postings read.

    Scores are normalised by the query norm, so a vector's residual norm bounds the error for every query.
    """
    kth = -min(top_k.k, len(index.ids))
    start = 0
    postings_read = 0
    for tier, (end, residual_norms) in enumerate(
        zip(index.tier_ends, index.remainders)
    ):
        batch = queries[active]
        query_norms = np.maximum(l2_norms(batch), 1)
        scores += (batch / query_norms[:, None]) @ get_tier_matrix(tier)
        postings_read = postings_read + len(active) * int(
            index.starts[end] - index.starts[start]
        )
        start = end

        lower_bounds = scores - residual_norms
        lower_bounds.partition(kth)
        thresholds = np.maximum(
            lower_bounds[:, kth], top_k.to_beat(active) / query_norms
        )
        is_candidate = (
            scores + residual_norms
            >= np.maximum(thresholds, np.finfo(float).min)[:, None]
        )
        is_done = (is_candidate.sum(axis=1) <= _RESCORED_PER_RESULT * top_k.k) | (
            end == len(index.impacts)
        )
        if is_done.any():
            query_idx, rows = np.divmod(
                np.flatnonzero(is_candidate & is_done[:, None]), len(index.ids)
            )
            top_k.offer(
                active[query_idx],
                index.ids[rows],
                exact_inner_products(batch, query_idx, index.vectors, rows),
            )
            active = active[~is_done]
            scores = scores[~is_done]
        if not len(active):
            break
    return postings_read
