"""Document sharding by best-fit decreasing bin packing. Groups are never split across shards."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossledger.llm.bin_packing import (
    Run,
    best_fit_decreasing,
    find_balanced_capacity,
    rebalance_bins,
)
from lossledger.llm.rows import (
    stash_columns,
    duplicate_row_number,
    row_key,
    restore_columns,
)
from lossledger.operators.skew import hash_bucket, salted_lookup
from lossledger.storage import Scratch, stage

RECORD_HEADER_BYTES = 8
_NUMBERING_BUCKETS = 4096
_RANKS_PER_CELL = 256


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: str = "text",
    size_bits: int | None = None,
) -> DataFrame:
    """Return a manifest with each row's ``doc_id``, ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Rows with the same ``group`` value share a shard. Pass either a ``capacity`` in bytes to use as few shards
    as the packing allows, or a number of ``shards`` to balance their sizes. A group that exceeds the capacity
    gets its own shard. ``slot`` is the 0-based position within a shard, in a deterministic pseudo-random order.

    A row's size is its full UTF-8 byte length plus a header. A null text or group is treated as empty,
    and null ids are assigned like any other. Duplicate rows each get their own slot. Groups of equal size
    are ordered by digest. Other columns are ignored, and empty input yields empty output.

    Only the histogram of exact group sizes is collected; ``n`` total bytes give under ``sqrt(2n)`` distinct sizes.
    ``size_bits`` rounds sizes up to that many significant bits; 13 gives under 220,000 and wastes at most 0.025%.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    text_bytes = _to_utf8_bytes("text")
    rows = docs.select(
        "doc_id",
        row_key().alias("key"),
        (F.length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.sha2(_to_utf8_bytes(group), 256)).alias("group"),
    )
    with Scratch(docs.sparkSession, "shards") as scratch:
        rows = scratch.stage(rows, "rows")
        group_size = _round_up(F.sum("size"), size_bits) if size_bits else F.sum("size")
        groups = scratch.stage(
            rows.groupBy("group").agg(
                group_size.alias("size"), F.count("*").alias("rows")
            ),
            "groups",
        )
        histogram = list(
            zip(*groups.groupBy("size").count().toArrow().to_pydict().values())
        )
        runs = best_fit_decreasing(
            histogram, capacity or find_balanced_capacity(histogram, shards)
        )
        runs = rebalance_bins(runs, shards) if shards else runs
        assigned_df = stage(
            salted_lookup(
                rows, _assign_groups_to_shards(groups, runs), "group", groups
            ).drop("group"),
            "placed",
        )
    return _add_bucketed_row_number(assigned_df, "shard", ["key", "doc_id"], "slot")


def write_shards(
    docs: DataFrame, manifest: DataFrame, path: str, rows_per_part: int = 100_000
) -> None:
    """Write ``docs`` to Parquet according to ``manifest``, partitioned as ``shard=N/part=M`` and sorted by ``slot``.

    Each shard is split into parts of consecutive slots so it can be written in parallel. ``path`` must not exist.
    """
    assignments = manifest.select(
        F.struct("key", "doc_id").alias("identity"), "shard", "slot"
    )
    assignments = assignments.withColumn(
        "repeat",
        F.row_number().over(Window.partitionBy("identity").orderBy("shard", "slot")),
    )
    rows = stash_columns(docs, identity=F.struct(row_key().alias("key"), "doc_id"))
    rows = rows.withColumn("repeat", duplicate_row_number(rows)).join(
        assignments, ["identity", "repeat"]
    )
    rows = restore_columns(
        rows,
        shard=F.col("shard"),
        part=F.floor(F.col("slot") / rows_per_part),
        slot=F.col("slot"),
    )
    partitioned_df = rows.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    partitioned_df.write.partitionBy("shard", "part").parquet(path)


def _assign_groups_to_shards(groups: DataFrame, runs: list[Run]) -> DataFrame:
    """Map each ``group`` to a ``shard`` by range-joining its rank among same-size groups to the packing runs."""
    columns = {
        name: pa.array([run[i] for run in runs], pa.int64())
        for i, name in enumerate(Run._fields)
    }
    runs_df = groups.sparkSession.createDataFrame(pa.table(columns))

    def to_rank_bin(rank_col: str) -> Column:
        return F.floor(F.col(rank_col) / _RANKS_PER_CELL)

    runs_df = runs_df.withColumn(
        "cell", F.explode(F.sequence(to_rank_bin("first"), to_rank_bin("last")))
    )
    ranked_df = _add_bucketed_row_number(groups, "size", ["group"], "rank").withColumn(
        "cell", to_rank_bin("rank")
    )
    assigned_df = ranked_df.join(runs_df, ["size", "cell"]).filter(
        F.col("rank").between(F.col("first"), F.col("last"))
    )
    return assigned_df.select("group", F.col("shard").cast("int"))


def _add_bucketed_row_number(
    rows: DataFrame, partition_col: str, order_cols: list[str], output_col: str
) -> DataFrame:
    """Add a 0-based row number per ``partition_col`` value, computed per hash bucket to avoid a single-task window."""
    bucketed_df = rows.withColumn(
        "bucket", hash_bucket(*order_cols, buckets=_NUMBERING_BUCKETS)
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy(partition_col).orderBy("bucket")
    ) - F.col("count")
    offsets = (
        bucketed_df.groupBy(partition_col, "bucket")
        .count()
        .select(partition_col, "bucket", bucket_offset.alias("earlier"))
    )
    row_number = (
        F.col("earlier")
        + F.row_number().over(
            Window.partitionBy(partition_col, "bucket").orderBy(*order_cols)
        )
        - 1
    )
    return bucketed_df.join(offsets, [partition_col, "bucket"]).select(
        *rows.columns, row_number.alias(output_col)
    )


def _round_up(size: Column, bits: int) -> Column:
    unit = F.pow(F.lit(2), F.greatest(F.length(F.bin(size)) - bits, F.lit(0))).cast(
        "long"
    )
    return size + F.pmod(-size, unit)


def _to_utf8_bytes(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")
