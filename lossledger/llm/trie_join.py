"""Hamming distance self-join of 64-bit fingerprints using binary tries.

The join traverses pairs of trie nodes. A pair and all its descendants are pruned as soon as the
Hamming distance between the two prefixes exceeds the threshold.

By the pigeonhole principle, two matching fingerprints differ by at most half the threshold in one of
their 32-bit halves. The join therefore builds two tries, one starting with each half, and applies half
the threshold to the first 32 levels. This keeps the number of pairs per node roughly linear in the
trie depth rather than cubic.

The upper levels are traversed with Spark joins, descending further into oversized nodes so that large
clusters of near-duplicates are split too. Tasks then traverse pairs of small subtries down to the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.operators.skew import lookup
from lossledger.storage import Scratch

SUBTRIE_SIZE = 4096
_LEVELS_PER_JOIN = 4
_SUBTRIE_PAIR_BATCH_SIZE = 256
_NODE_PAIR_BATCH_SIZE = 1 << 16


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    subtrie_size: int = SUBTRIE_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all distinct ``fingerprint`` values within ``max_distance``.

    Each task reduces its matching pairs to one star graph per component, which yields the same connected
    components as the full set of pairs. No task loads a subtrie of more than ``subtrie_size`` fingerprints.
    The upper levels are staged in ``scratch``, which must stay open until the edges have been read.
    """
    if not 0 <= max_distance < 64 or subtrie_size < 1:
        raise ValueError("max_distance must be 0 to 63, and subtrie_size positive")
    fingerprint = F.col("fingerprint")
    swapped = F.shiftleft(fingerprint, 32).bitwiseOR(
        F.shiftrightunsigned(fingerprint, 32)
    )
    keys = fingerprints.select(
        F.posexplode(F.array(fingerprint, swapped)).alias("trie", "key")
    )

    root = F.struct(
        _node_at_depth(F.lit(0), 0).alias("node"),
        F.lit(subtrie_size + 1).cast("long").alias("size"),
    )
    tries = fingerprints.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("int").alias("trie")
    )
    pairs = tries.select(root.alias("a"), root.alias("b"))
    is_small = F.col("size") <= subtrie_size
    both_small = F.greatest("a.size", "b.size") <= subtrie_size
    final_keys, final_pairs = [], []
    for depth in range(_LEVELS_PER_JOIN, 65, _LEVELS_PER_JOIN):
        keys = keys.select(
            "trie", "key", _node_at_depth(F.col("key"), depth).alias("node")
        )
        nodes = scratch.stage(
            keys.groupBy("node").agg(F.count("*").alias("size")), f"nodes-{depth}"
        )
        keys = lookup(keys, nodes, "node", "inner")
        pairs = _expand_node_pairs(pairs, nodes, depth, max_distance)
        if nodes.filter(~is_small).isEmpty():
            break
        keys = scratch.stage(keys, f"keys-{depth}")
        pairs = scratch.stage(pairs, f"pairs-{depth}")
        final_keys.append(keys.filter(is_small))
        final_pairs.append(pairs.filter(both_small))
        keys = keys.filter(~is_small)
        pairs = pairs.filter(~both_small)

    keys = reduce(DataFrame.union, final_keys, keys)
    pairs = reduce(DataFrame.union, final_pairs, pairs)
    subtries = keys.groupBy("node").agg(F.sort_array(F.collect_list("key")))
    # Shuffle the smaller subtrie of each pair ("guest") to the larger one ("host").
    by_size = F.when(F.col("a.size") <= F.col("b.size"), F.array("a", "b")).otherwise(
        F.array("b", "a")
    )
    subtrie_pairs = pairs.select(
        by_size[0]["node"].alias("guest"), by_size[1]["node"].alias("host")
    )
    for side in ("guest", "host"):
        subtrie_pairs = lookup(
            subtrie_pairs, subtries.toDF(side, f"{side}_keys"), side, "inner"
        )
    subtrie_pairs = subtrie_pairs.select("host.trie", "guest_keys", "host_keys")
    return subtrie_pairs.mapInArrow(
        partial(_link_subtries, max_distance=max_distance), "a long, b long"
    )


def _node_at_depth(key: Column, depth: int) -> Column:
    """Return the node at ``depth`` on a key's path, as a struct of trie id, bit mask and prefix."""
    mask = F.lit(-1 << (64 - depth) if depth else 0).cast("long")
    return F.struct("trie", mask.alias("mask"), key.bitwiseAND(mask).alias("prefix"))


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Replace the oversized nodes in each pair with their descendants at ``depth``, then prune the pairs."""
    children = nodes.withColumn("trie", F.col("node.trie")).select(
        _node_at_depth(F.col("node.prefix"), depth - _LEVELS_PER_JOIN),
        F.struct("node", "size"),
    )
    for side in ("a", "b"):
        parent = f"{side}_parent"
        pairs = lookup(
            pairs.withColumn(parent, F.col(f"{side}.node")),
            children.toDF(parent, "child"),
            parent,
        )
        pairs = pairs.withColumn(side, F.coalesce("child", side)).drop("child")
    a, b = F.col("a.node"), F.col("b.node")
    diff_bits = (
        a["prefix"].bitwiseXOR(b["prefix"]).bitwiseAND(a["mask"]).bitwiseAND(b["mask"])
    )
    return pairs.filter(
        ((F.col("a_parent") != F.col("b_parent")) | (a["prefix"] <= b["prefix"]))
        & (F.bit_count(diff_bits) <= max_distance)
        & (F.bit_count(F.shiftrightunsigned(diff_bits, 32)) <= max_distance // 2)
    ).select("a", "b")


def _link_subtries(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for trie in (0, 1):
            row_indices = np.flatnonzero(batch["trie"].to_numpy() == trie)
            for start in range(0, len(row_indices), _SUBTRIE_PAIR_BATCH_SIZE):
                chunk = batch.take(
                    row_indices[start : start + _SUBTRIE_PAIR_BATCH_SIZE]
                )
                edges = _build_star_edges(
                    [chunk["guest_keys"], chunk["host_keys"]], max_distance
                )
                edges = (edges << 32 | edges >> 32) if trie else edges
                yield pa.record_batch(list(edges.view(np.int64)), names=["a", "b"])


def _build_star_edges(sides: list[pa.ListArray], max_distance: int) -> np.ndarray:
    """Traverse subtrie pairs and use union-find to link each matched key to the smallest key in its component."""
    values = [side.values.to_numpy().view(np.uint64) for side in sides]
    keys = np.unique(np.concatenate(values))
    bounds = []
    for side, side_keys in zip(sides, values):
        offsets = side.offsets.to_numpy()
        bounds += [side_keys[offsets[:-1]], side_keys[offsets[1:] - 1]]
    parents = np.arange(len(keys))
    for a, b in _iter_matching_leaves(
        keys, np.searchsorted(keys, np.stack(bounds)), max_distance
    ):
        while len(a):
            a = _find_roots(parents, a)
            b = _find_roots(parents, b)
            a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            np.minimum.at(parents, b, a)
    non_roots = np.flatnonzero(parents != np.arange(len(keys)))
    return keys[np.stack([non_roots, _find_roots(parents, non_roots)])]


def _iter_matching_leaves(
    keys: np.ndarray, pairs: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the leaf pairs within the distance thresholds, traversing depth-first to bound memory use.

    A node is represented by its range in the sorted ``keys``. Each column of ``pairs`` holds four indices: the
    first and last of one node, then of the other. Non-branching levels are skipped in a single step.
    """
    stack = [pairs]
    while stack:
        pairs = stack.pop()
        bounds = keys[pairs]
        suffix_a = _fill_lower_bits(bounds[0] ^ bounds[1])
        suffix_b = _fill_lower_bits(bounds[2] ^ bounds[3])
        suffix_mask = suffix_a | suffix_b
        diff_bits = (bounds[0] ^ bounds[2]) & ~suffix_mask
        in_range = (np.bitwise_count(diff_bits) <= max_distance) & (
            np.bitwise_count(diff_bits >> 32) <= max_distance // 2
        )
        is_leaf = in_range & (suffix_mask == 0)
        yield pairs[0, is_leaf], pairs[2, is_leaf]

        # Split the shallower node of each pair. A self-pair produces three child pairs instead of four.
        to_split = in_range & ~is_leaf
        first, last, other_first, other_last = np.where(
            suffix_a >= suffix_b, pairs, pairs[[2, 3, 0, 1]]
        )[:, to_split]
        middle = np.searchsorted(keys, keys[last] & ~(suffix_mask[to_split] >> 1))
        is_self_pair = first == other_first
        other_first = np.where(is_self_pair, middle, other_first)
        left = [first, middle - 1, other_first, other_last]
        right = [middle, last, other_first, other_last]
        children = np.hstack(
            [left, right, np.array([first, middle - 1] * 2)[:, is_self_pair]]
        )
        stack += [
            children[:, i : i + _NODE_PAIR_BATCH_SIZE]
            for i in range(0, children.shape[1], _NODE_PAIR_BATCH_SIZE)
        ]


def _fill_lower_bits(bits: np.ndarray) -> np.ndarray:
    """Set every bit below the highest set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits |= bits >> shift
    return bits


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path halving."""
    while not np.array_equal(node_parents := parents[nodes], nodes):
        parents[nodes] = parents[node_parents]
        nodes = parents[nodes]
    return nodes
