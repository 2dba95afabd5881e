import math

import numpy as np
import pytest

from lossledger.llm.hard_negatives import mine_hard_negatives
from lossledger.llm.rtree import RangeQueries, bulk_load_tree, search_tree
from lossledger.llm.vector_blocks import TopKAccumulator
from tests.llm.support import table, with_clashing_columns
from tests.support import to_multiset, collect_multiset

SCHEMA = "vec_id long, label int, vector array<long>"


def reference_triplets(anchors, rows, percent_range=(80, 100)):
    for anchor_id, anchor_label, anchor in anchors:
        scored = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for vec_id, label, vector in rows
        )
        ranked = [
            (-score, vec_id, label == anchor_label)
            for score, vec_id, label in scored
            if vec_id != anchor_id
        ]
        for positive_score, positive_id, _ in [row for row in ranked if row[2]][:5]:
            lower, upper = (percent * positive_score for percent in percent_range)
            negatives = [
                (score, vec_id)
                for score, vec_id, same_label in ranked
                if not same_label and lower <= 100 * score <= upper
            ]
            for rank, (score, vec_id) in enumerate(negatives[:5], 1):
                yield anchor_id, positive_id, rank, vec_id, positive_score, score


@pytest.mark.parametrize(
    ("spread", "width", "block"), [(1, 3, 100), (40, 12, 10**6), (10**8, 5, 4000)]
)
def test_triplets_match_brute_force(spark, spread, width, block):
    rng = np.random.default_rng(spread)
    vectors = np.rint(rng.normal(0, spread, (1500, width))).astype(np.int64)
    vectors[::3], vectors[50] = vectors[0], 0
    labels = rng.choice([0, 0, 0, 1, 2, -7], 1500)
    labels[100] = 99
    rows = list(zip(range(-20, 1480), labels.tolist(), vectors.tolist()))
    anchors_df = table(spark, rows[::25], SCHEMA)
    vectors_df = table(spark, rows, SCHEMA)
    result_df = mine_hard_negatives(
        anchors_df, vectors_df, block_components=block, batch_components=3500
    )
    expected = to_multiset(reference_triplets(rows[::25], rows))
    assert len(expected) > 500 and collect_multiset(result_df) == expected


def test_score_range_bounds_are_inclusive(spark):
    rows = [
        (0, 1, [1]),
        (1, 1, [100]),
        (2, 1, [-5]),
        (3, 1, [0]),
        (4, 2, [0]),
        (5, 2, [-5]),
    ]
    rows += [(10 + i, 2, [score]) for i, score in enumerate([79, 80, 100, 101, 100])]
    result_df = mine_hard_negatives(
        table(spark, rows[:1], SCHEMA), table(spark, rows, SCHEMA)
    )
    assert collect_multiset(result_df) == to_multiset(
        [
            (0, 1, 1, 12, 100, 100),
            (0, 1, 2, 14, 100, 100),
            (0, 1, 3, 11, 100, 80),
            (0, 3, 1, 4, 0, 0),
        ]
    )


def test_handles_invalid_duplicate_and_empty_input(spark):
    valid_rows = [
        (1, 0, [3, 1]),
        (2, 0, [2]),
        (3, 1, []),
        (4, 1, [1, 2, 9]),
        (5, 0, [2**60, 0]),
        (6, 1, [2**60, -1]),
    ]
    bad_rows = [
        valid_rows[0],
        (2, 0, [1]),
        (None, 1, [2]),
        (7, None, [2]),
        (8, 1, None),
        (9, 1, [2, None]),
    ]
    float_rows = [
        (vec_id, label, vector and [x and float(x) for x in vector])
        for vec_id, label, vector in valid_rows + bad_rows
    ]
    vectors_df = table(
        spark,
        [*float_rows, (10, 1, [2, math.nan])],
        SCHEMA.replace("<long>", "<double>"),
    )
    input_df = with_clashing_columns(vectors_df, "score", "rank", "anchor_id", "batch")
    result_df = mine_hard_negatives(
        input_df.filter("vec_id NOT IN (5, 6)"),
        input_df,
        min_percent=0,
        max_percent=150,
    )
    assert collect_multiset(result_df) == to_multiset(
        reference_triplets(valid_rows[:4], valid_rows, (0, 150))
    )
    empty_df = table(spark, [], SCHEMA)
    assert (
        mine_hard_negatives(input_df, empty_df).collect()
        == mine_hard_negatives(empty_df, input_df).collect()
        == []
    )


@pytest.fixture(scope="module")
def tree():
    rng = np.random.default_rng(0)
    return bulk_load_tree(
        np.arange(20_000),
        rng.integers(0, 3, 20_000),
        rng.integers(-999, 999, (20_000, 3)),
    )


def test_nodes_are_fully_packed_with_minimal_bounding_boxes(tree):
    assert sorted(tree.ids) == list(range(20_000)) and tree.is_leaf.sum() == math.ceil(
        20_000 / 64
    )
    for node, (start, end) in enumerate(tree.members):
        low, high = (
            (tree.vectors, tree.vectors)
            if tree.is_leaf[node]
            else (tree.low, tree.high)
        )
        assert (tree.low[node] == low[start:end].min(axis=0)).all()
        assert (tree.high[node] == high[start:end].max(axis=0)).all()


@pytest.mark.parametrize(
    ("least", "most", "share"),
    [(-math.inf, math.inf, 0.02), (1200, 1500, 0.25), (9e9, 9e9, 0)],
)
def test_search_prunes_most_bounding_boxes(tree, least, most, share):
    query = np.array([1, -2, 1])
    top_k = TopKAccumulator(1, 5)
    range_queries = RangeQueries(
        *(np.array([value]) for value in (-1, 0, query, least, most))
    )
    assert search_tree(tree, range_queries, False, top_k) <= share * len(tree.ids)
    scores = tree.vectors @ query
    is_candidate = (tree.labels != 0) & (least <= scores) & (scores <= most)
    expected = sorted(zip(-scores[is_candidate], tree.ids[is_candidate]))[:5]
    assert [
        (-score, vec_id)
        for score, vec_id in zip(top_k.scores[0], top_k.ids[0])
        if score > -math.inf
    ] == expected
