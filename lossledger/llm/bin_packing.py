"""Best-fit-decreasing bin packing over a histogram of item sizes.

Items of the same size are interchangeable, and the best-fit bin for one of them remains the best fit until
it has no room for another. Items are therefore placed in runs, with the same result as placing them one by one.
"""

from __future__ import annotations

from bisect import insort
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

Histogram = Sequence[tuple[int, int]]
_Bin = tuple[int, int]


class Run(NamedTuple):
    """An assignment to ``shard`` of the items of one ``size`` with indices ``first`` to ``last``, inclusive."""

    size: int
    first: int
    last: int
    shard: int


class _AvlNode(NamedTuple):
    """A node in the AVL tree of open bins, keyed by (free space, bin index)."""

    left: _AvlNode | None
    bin: _Bin
    right: _AvlNode | None
    height: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Run]:
    """Pack (size, count) items, largest first, each into the bin with the least free space that fits it.

    Ties go to the bin opened first. An item larger than ``capacity`` gets its own bin.
    """
    runs, tree, num_bins = [], None, 0
    for size, count in sorted(histogram, reverse=True):
        num_placed = 0
        while num_placed < count:
            tree, best_bin = _pop_best_fit(tree, size)
            free_space, shard = best_bin or (capacity, num_bins)
            num_bins += best_bin is None
            run_length = min(count - num_placed, max(1, free_space // size))
            runs.append(Run(size, num_placed, num_placed + run_length - 1, shard))
            num_placed += run_length
            if free_space > run_length * size:
                tree = _insert(tree, (free_space - run_length * size, shard))
    return runs


def find_balanced_capacity(histogram: Histogram, num_bins: int) -> int:
    """Find a near-minimal capacity that fits the items into ``num_bins`` bins, so that loads are roughly equal.

    Items larger than the average load each get their own bin, and the rest share the remaining bins.
    """
    total_size = sum(size * count for size, count in histogram)
    shared_bins = num_bins
    for size, count in sorted(histogram, reverse=True):
        if size * shared_bins <= total_size:
            break
        total_size = total_size - size * count
        shared_bins = shared_bins - count

    def fits(capacity: int) -> bool:
        return all(
            run.shard < num_bins for run in best_fit_decreasing(histogram, capacity)
        )

    lower_bound = max(0, (total_size - 1) // shared_bins)
    step = tolerance = max(1, lower_bound // (10_000 * num_bins))
    while not fits(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if not fits(lower_bound + step):
            lower_bound += step
    return lower_bound + step


def rebalance_bins(runs: Sequence[Run], num_bins: int) -> list[Run]:
    """Move items from the fullest bins to the emptiest until no move narrows the gap between two bins.

    Best fit only bounds the maximum load. With many equal-sized items it leaves the last bins underfilled or empty.
    """
    bin_items = [Counter() for _ in range(num_bins)]
    for size, first, last, shard in runs:
        bin_items[shard][size] += last - first + 1
    loads = sorted(
        (sum(size * count for size, count in items.items()), shard)
        for shard, items in enumerate(bin_items)
    )
    while len(loads) > 1:
        (max_load, fullest), (min_load, emptiest) = loads.pop(), loads[0]
        gap = max_load - min_load
        if movable_sizes := [
            size for size, count in bin_items[fullest].items() if count and size < gap
        ]:
            size = min(movable_sizes, key=lambda size: (abs(gap - 2 * size), size))
            count = min(bin_items[fullest][size], max(1, gap // (2 * size)))
            bin_items[fullest][size] -= count
            bin_items[emptiest][size] += count
            del loads[0]
            insort(loads, (max_load - count * size, fullest))
            insort(loads, (min_load + count * size, emptiest))

    balanced_runs, offsets = [], Counter()
    for shard, items in enumerate(bin_items):
        for size, count in (+items).items():
            balanced_runs.append(
                Run(size, offsets[size], offsets[size] + count - 1, shard)
            )
            offsets[size] += count
    return balanced_runs


def _insert(tree: _AvlNode | None, new_bin: _Bin) -> _AvlNode:
    if tree is None:
        return _make_node(None, new_bin, None)
    if new_bin < tree.bin:
        return _rebalance_tree(_insert(tree.left, new_bin), tree.bin, tree.right)
    return _rebalance_tree(tree.left, tree.bin, _insert(tree.right, new_bin))


def _pop_best_fit(
    tree: _AvlNode | None, size: int
) -> tuple[_AvlNode | None, _Bin | None]:
    """Remove the best-fit bin for ``size``. Return the updated tree and that bin, or ``None`` if no bin fits."""
    if tree is None:
        return None, None
    if tree.bin[0] < size:
        right, best_bin = _pop_best_fit(tree.right, size)
        return _rebalance_tree(tree.left, tree.bin, right), best_bin
    left, best_bin = _pop_best_fit(tree.left, size)
    if best_bin:
        return _rebalance_tree(left, tree.bin, tree.right), best_bin
    right, successor = _pop_best_fit(tree.right, size)
    return (_rebalance_tree(left, successor, right) if successor else left), tree.bin


def _rebalance_tree(
    left: _AvlNode | None, key: _Bin, right: _AvlNode | None
) -> _AvlNode:
    """Join two subtrees whose heights differ by at most two, rotating if they differ by exactly two."""
    if _height(left) > _height(right) + 1:
        outer, child_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, child_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, child_key, inner.left),
            inner.bin,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, child_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), child_key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.bin,
            _make_node(inner.right, child_key, outer),
        )
    return _make_node(left, key, right)


def _make_node(left: _AvlNode | None, key: _Bin, right: _AvlNode | None) -> _AvlNode:
    return _AvlNode(left, key, right, max(_height(left), _height(right)) + 1)


def _height(tree: _AvlNode | None) -> int:
    return tree.height if tree else 0
