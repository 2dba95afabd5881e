"""Exact search over vectors stored in indexed blocks.

Vectors are hash-partitioned into blocks by id, so duplicate vectors are spread evenly. Each block is indexed once
and stored as a single row. Queries are broadcast in batches of bounded size, and each batch scans the stored blocks.
A task keeps a running top-k across its blocks, uses it to prune the search, and emits only those results. Each
vector is therefore shuffled at most twice, regardless of the number of queries.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossledger.functions.columns import filter_here
from lossledger.operators.skew import (
    hash_bucket,
    get_shuffle_partitions,
    top_k_per_group,
)
from lossledger.storage import Scratch, stage, table_path

# Target sizes of a block and of a query batch, in 8-byte vector components.
BLOCK_COMPONENTS = 1 << 18
BATCH_COMPONENTS = 1 << 22
# Scores are exact up to this magnitude and clamped beyond it. The limit is far outside the range of a long.
MAX_SCORE = 10**38 - 1
SCORE_TYPE = "decimal(38, 0)"

_TASKS_PER_CORE = 2
_BLOCK_CODEC = "zstd"
# Below this limit, doubles add and multiply integers exactly, with headroom for rounding error in the bound.
_EXACT_DOUBLE_LIMIT = 2.0**52

Arrays = Mapping[str, np.ndarray]


class TopKAccumulator:
    """Running top ``k`` results for each query, by descending score. Ties are broken by the smaller id."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.zeros((queries, k), np.int64)

    def to_beat(self, queries: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return each query's k-th best score as a double. Strictly lower scores cannot enter the top k."""
        return self.scores[queries, -1].astype(float)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates, given as three parallel arrays, into the top k."""
        if scores.dtype == object:
            self.scores = self.scores.astype(object)
        unique_queries = np.unique(queries)
        queries = np.append(unique_queries.repeat(self.k), queries)
        ids = np.append(self.ids[unique_queries], ids)
        scores = np.append(self.scores[unique_queries], scores)
        order = np.lexsort((ids, -np.unique(scores, return_inverse=True)[1], queries))
        top_indices = order[
            np.searchsorted(queries[order], unique_queries)[:, None] + np.arange(self.k)
        ]
        self.ids[unique_queries], self.scores[unique_queries] = (
            ids[top_indices],
            scores[top_indices],
        )


# Searches one stored block for a table of queries and adds the results to the accumulator.
SearchFn = Callable[[Arrays, pa.Table, TopKAccumulator], None]


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Compute ``floor(scale * x)`` for each component, or null where the result is not finite.

    The results are doubles, which represent them exactly even for the largest float.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(
        scaled,
        lambda x: F.when(F.abs(x) < math.inf, F.rint(x) - (F.rint(x) > x).cast("int")),
    )


def clean_vectors(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop rows with nulls or non-finite components, then deduplicate by ``vec_id``, keeping the greatest row."""
    rows = rows.select(F.col("vec_id").cast("long"), "vector", *extra_cols).dropna(
        subset=["vec_id", *extra_cols]
    )
    valid = filter_here(
        rows, F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    )
    return (
        valid.groupBy("vec_id")
        .agg(F.max(F.struct("vector", *extra_cols)).alias("row"))
        .select("vec_id", "row.*")
    )


def build_block_indexes(
    vectors: DataFrame, build_fn: Callable[[pa.Table], Arrays], components: int
) -> DataFrame:
    """Split staged vectors into blocks of about ``components`` values and return one ``build_fn`` index per row."""

    def index_block(block: pa.Table) -> pa.Table:
        buffer = io.BytesIO()
        np.savez(buffer, **build_fn(block.sort_by("vec_id")))
        return pa.table(
            {"block": [pa.compress(buffer.getvalue(), _BLOCK_CODEC, asbytes=True)]}
        )

    num_blocks = _num_chunks(vectors, components)
    num_tasks = min(
        num_blocks, max(get_shuffle_partitions(vectors), _num_tasks(vectors))
    )
    bucketed = vectors.withColumn("block", hash_bucket("vec_id", buckets=num_blocks))
    # Blocks have equal cost, so assign them round-robin. Hash partitioning would overload some tasks.
    partitioned = bucketed.withColumn(
        "task", (F.col("block") % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")
    return partitioned.groupBy("task", "block").applyInArrow(
        index_block, "block binary"
    )


def search_blocks(
    blocks: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    search: SearchFn,
    k: int,
    components: int,
) -> DataFrame:
    """Return each query's top ``k`` results across all staged blocks as ``keys``, ``rank``, ``vec_id`` and ``score``.

    The staged ``queries`` must have unique ``keys`` and a ``vector``. Each batch holds about ``components`` values,
    including those in its top-k accumulator.
    """
    spark = queries.sparkSession
    num_batches = _num_chunks(queries, components, 2 * k)
    schema = StructType(
        [
            *queries.select(*keys).schema,
            *StructType.fromDDL(f"vec_id long, score {SCORE_TYPE}"),
        ]
    )
    blocks = blocks.coalesce(_num_tasks(blocks))
    with Scratch(spark, "search") as scratch:
        queries_path = table_path(scratch.root, "queries")
        results_path = table_path(scratch.root, "finds")
        queries = queries.withColumn("batch", hash_bucket(*keys, buckets=num_batches))
        if num_batches > 1:
            queries.repartition("batch").write.partitionBy("batch").parquet(
                queries_path
            )
            queries = spark.read.schema(queries.schema).parquet(queries_path)
        for batch_id in range(num_batches):
            batch_bc = spark.sparkContext.broadcast(
                queries.filter(F.col("batch") == batch_id).toArrow().combine_chunks()
            )
            results = blocks.mapInArrow(
                _make_search_fn(batch_bc, keys, search, k), schema
            )
            top_k_per_group(results, keys, [F.desc("score"), "vec_id"], k).write.mode(
                "append"
            ).parquet(results_path)
            batch_bc.destroy()
        return stage(
            spark.read.parquet(results_path).withColumnRenamed("position", "rank"),
            "finds",
        )


def checked_cast_to_long(score_col: str) -> Column:
    """Cast an exact score to a long, raising an error on overflow instead of returning a wrong value."""
    message = F.format_string(
        "the score %s does not fit in 64 bits; use a smaller scale",
        F.col(score_col).cast("string"),
    )
    return F.coalesce(F.col(score_col).try_cast("long"), F.raise_error(message)).alias(
        score_col
    )


def to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as zero-padded rows. Truncating to a block's ``width`` preserves inner products with that block."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros(
        (len(lengths), max(lengths.max(), width or 1)),
        float if components.dtype.kind == "f" else np.int64,
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix[:, :width]


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row."""
    return np.linalg.norm(vectors.astype(float, copy=False), axis=1)


def exact_inner_products(
    queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute the row-wise inner products of ``queries[query_rows]`` and ``vectors[rows]``.

    Uses doubles, falling back to Python integers for products that may be too large to be exact.
    """
    products = np.empty(len(rows))
    chunk_size = BLOCK_COMPONENTS // vectors.shape[1] + 1
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", queries[query_rows[chunk]], vectors[rows[chunk]], dtype=float
        )
    large_pairs = np.flatnonzero(
        l2_norms(queries)[query_rows] * l2_norms(vectors)[rows] >= _EXACT_DOUBLE_LIMIT
    )
    if len(large_pairs):
        products = products.astype(object)
        for pair in large_pairs:
            exact = sum(
                int(a) * int(b)
                for a, b in zip(queries[query_rows[pair]], vectors[rows[pair]])
            )
            products[pair] = max(-MAX_SCORE, min(MAX_SCORE, exact))
    return products


def _make_search_fn(
    batch_bc: Broadcast, keys: Sequence[str], search: SearchFn, k: int
) -> Callable:
    def search_partition(
        block_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queries = batch_bc.value
        top_k = TopKAccumulator(len(queries), k)
        for block_batch in block_batches:
            for block in block_batch["block"] if len(queries) else ():
                npz_bytes = pa.input_stream(block.as_buffer(), _BLOCK_CODEC).read()
                search(dict(np.load(io.BytesIO(npz_bytes))), queries, top_k)
        result_indices = np.nonzero(top_k.scores > -np.inf)
        scores = pa.array(
            [Decimal(int(score)) for score in top_k.scores[result_indices]],
            pa.decimal128(38, 0),
        )
        results = (
            queries.select(keys)
            .take(result_indices[0])
            .append_column("vec_id", [top_k.ids[result_indices]])
        )
        yield from results.append_column("score", scores).to_batches()

    return search_partition


def _num_chunks(vectors: DataFrame, components: int, overhead_per_row: int = 0) -> int:
    """Return the number of chunks needed for each to hold about ``components`` values after padding."""
    num_rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return (
        min(num_rows, num_rows * (max(width or 0, 1) + overhead_per_row) // components)
        + 1
    )


def _num_tasks(rows: DataFrame) -> int:
    return _TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
