"""Exact top-k inner product search, using an impact-ordered index per block."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from lossledger.llm.impact_index import ImpactIndex, build_index, search_index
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
from lossledger.storage import Scratch


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    block_components: int = BLOCK_COMPONENTS,
    batch_components: int = BATCH_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer-valued ``vector``; other columns are ignored. With
    ``exclude_own``, the candidate with the same id as the query is skipped. Ties are broken by the smaller id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids keep only the
    greatest vector. Shorter vectors are zero-padded. A query with fewer than ``k`` candidates returns all of them,
    or no rows if there are none. Scores are exact for vectors of any magnitude, and an error is raised only if a
    returned score overflows 64 bits.
    """
    if min(k, block_components, batch_components) < 1:
        raise ValueError("k and the sizes must be positive")
    with Scratch(candidates.sparkSession, "top-k") as scratch:
        candidates = scratch.stage(clean_vectors(candidates), "candidates")
        indexes = scratch.stage(
            build_block_indexes(candidates, _build_block_index, block_components),
            "indexes",
        )
        queries = scratch.stage(
            clean_vectors(queries).withColumnRenamed("vec_id", "query_id"), "queries"
        )
        results = search_blocks(
            indexes,
            queries,
            ["query_id"],
            partial(_search_block, exclude_own),
            k,
            batch_components,
        )
    return results.select("query_id", "rank", "vec_id", checked_cast_to_long("score"))


def _build_block_index(block: pa.Table) -> Arrays:
    return build_index(
        block["vec_id"].to_numpy(), to_padded_matrix(block["vector"])
    )._asdict()


def _search_block(
    exclude_own: bool, stored: Arrays, queries: pa.Table, leaders: TopKAccumulator
) -> None:
    index = ImpactIndex(**stored)
    excluded_ids = queries["query_id"].to_numpy() if exclude_own else None
    search_index(
        index,
        to_padded_matrix(queries["vector"], index.vectors.shape[1]),
        excluded_ids,
        leaders,
    )
