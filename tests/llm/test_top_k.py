import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from lossledger.llm.impact_index import build_index, search_index
from lossledger.llm.top_k import top_k_search
from lossledger.llm.vector_blocks import TopKAccumulator, quantise
from tests.llm.support import table, with_clashing_columns
from tests.support import to_multiset, collect_multiset

SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        others = [row for row in candidates if row[0] != query_id]
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in others
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("spread", [1, 40, 10**8])
def test_search_matches_brute_force(spark, spread):
    rng = np.random.default_rng(spread)
    vectors = np.rint(rng.normal(0, spread, (900, 12))).astype(np.int64)
    vectors[::3], vectors[10] = vectors[0], 0
    vectors[1::30] = -np.abs(vectors[1::30]) * 3
    rows = list(enumerate(vectors.tolist(), -20))
    queries = table(spark, rows[::10], SCHEMA)
    candidates = table(spark, rows, SCHEMA)
    result_df = top_k_search(
        queries, candidates, 5, block_components=500, batch_components=1000
    )
    assert collect_multiset(result_df) == to_multiset(
        reference_top_k(rows[::10], rows, 5)
    )


def test_search_terminates_early_with_exact_results():
    vectors = (
        np.rint(np.random.default_rng(0).laplace(0, 4, (3000, 32)) ** 3)
        .clip(-999, 999)
        .astype(np.int64)
    )
    index = build_index(np.arange(3000), vectors)
    accumulator = TopKAccumulator(20, 5)
    assert (np.diff(np.abs(index.impacts)) <= 0).all()
    assert search_index(index, vectors[:20], None, accumulator) < 0.8 * 20 * len(
        index.postings
    )
    assert (
        accumulator.ids == np.argsort(-vectors[:20] @ vectors.T, kind="stable")[:, :5]
    ).all()


def test_results_from_earlier_blocks_reduce_postings_read():
    vectors = np.rint(np.random.default_rng(0).normal(0, 30, (20, 2000, 16)))
    indexes = [
        build_index(np.arange(2000) + 2000 * block_id, block)
        for block_id, block in enumerate(vectors)
    ]
    accumulator = TopKAccumulator(50, 5)
    postings_read = [
        search_index(index, vectors[0, :50], None, accumulator) for index in indexes
    ]
    assert postings_read[-1] < 0.9 * search_index(
        indexes[-1], vectors[0, :50], None, TopKAccumulator(50, 5)
    )


def test_handles_null_duplicate_ragged_and_empty_inputs(spark):
    valid_rows = [
        (1, [3, 1]),
        (2, [2]),
        (3, []),
        (4, [-1, -1, 9]),
        (5, [1, 5]),
        (8, [2**61 + 1, 1]),
        (9, [2**61, 3]),
    ]
    ignored_rows = [(1, [3, 1]), (5, [0, 9]), (None, [9, 9]), (6, None), (7, [1, None])]
    vectors_df = with_clashing_columns(
        table(spark, valid_rows + ignored_rows, SCHEMA), "score", "batch", "query_id"
    )
    queries = vectors_df.filter("vec_id IS NULL OR vec_id < 8")
    assert collect_multiset(
        top_k_search(queries, vectors_df, 9, block_components=1)
    ) == to_multiset(reference_top_k(valid_rows[:5], valid_rows, 9))
    assert (1, 1, 1, 10) in top_k_search(
        queries, queries, 1, exclude_own=False
    ).collect()
    empty_df = table(spark, [], SCHEMA)
    assert (
        top_k_search(vectors_df, empty_df, 5).collect()
        == top_k_search(empty_df, vectors_df, 5).collect()
        == []
    )


def test_large_vectors_raise_only_when_a_returned_score_overflows(spark):
    embeddings_df = table(
        spark,
        enumerate([[1, 0], [2e7, 0], [0.5, 3e38], [-3e38, 0]]),
        "vec_id long, embedding array<float>",
    )
    vectors_df = embeddings_df.select("vec_id", quantise("embedding").alias("vector"))
    query = vectors_df.filter("vec_id = 0")
    assert collect_multiset(top_k_search(query, vectors_df, 2)) == to_multiset(
        [(0, 1, 1, 2 * 10**7 * 256**2), (0, 2, 2, 128 * 256)]
    )
    with pytest.raises(PySparkException, match="does not fit in 64 bits"):
        top_k_search(query, vectors_df, 3).collect()


def test_quantise_rounds_components_down(spark):
    embeddings_df = table(
        spark,
        [([0.5, -0.001, 0.999, math.nan, -math.inf, 2.0**127, None],)],
        "embedding array<float>",
    )
    assert embeddings_df.select(quantise("embedding")).first()[0] == [
        128,
        -1,
        255,
        None,
        None,
        2**135,
        None,
    ]
