"""Skew-tolerant joins, rankings and lag/lead windows for data with hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKETS = 1024
MAX_SALTED_KEYS = 1024
ROWS_PER_SALT = 500
# A single task can safely process this many narrow rows.
ROWS_PER_TASK = 1_000_000
# Maximum Bloom filter size in 64-bit words. With five million keys, the false positive rate is about 5%.
SIEVE_WORDS = 1 << 19

# Signature shared by the joins below: ``join(rows, table, on, how="left")``.
JoinFn = Callable[..., DataFrame]


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``table``, which has few rows per key.

    No broadcast is forced: Spark broadcasts ``table`` if its size is under the session's threshold,
    and otherwise shuffles both sides and lets adaptive query execution (AQE) split skewed partitions.

    AQE can only split a join whose inputs both come directly from a shuffle, and a table that was
    just aggregated on the key would skip that shuffle. Prepending a hash to the join key restores
    it, and also lets the sort compare eight bytes instead of URLs with a common prefix.
    """
    keys = _key_names(on)
    hashed = [df.withColumn("_key_hash", F.xxhash64(*keys)) for df in (rows, table)]
    return hashed[0].join(hashed[1], ["_key_hash", *keys], how).drop("_key_hash")


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    counts: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Run :func:`lookup` with the hottest keys salted, regardless of the session's AQE settings.

    ``counts`` holds each key's row count in a ``rows`` column. If omitted, it takes an extra scan of
    ``rows``, which should therefore be staged. Rows with a hot key are salted by input partition id,
    which is stable across retries, and the matching ``table`` rows are replicated for each salt.
    """
    keys = _key_names(on)
    if counts is None:
        counts = rows.groupBy(*keys).agg(F.count("*").alias("rows"))
    hot_keys = (
        counts.filter(F.col("rows") > ROWS_PER_SALT)
        .orderBy(F.desc("rows"))
        .limit(MAX_SALTED_KEYS)
    )
    salts_needed = F.least(
        F.ceil(F.col("rows") / ROWS_PER_SALT), F.lit(get_shuffle_partitions(rows))
    )
    salt_counts = dict(hot_keys.select(F.xxhash64(*keys), salts_needed).collect())
    if not salt_counts:
        return lookup(rows, table, on, how)
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)).cast("array<long>"), F.lit(list(salt_counts.values()))
    )
    num_salts = F.coalesce(
        F.try_element_at(salt_count_map, F.xxhash64(*keys)), F.lit(1)
    )
    salted_rows = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup(salted_rows, replicated_table, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salt(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on a skewed key, using a broadcast join if possible and a salted join otherwise.

    If the estimated size of ``table`` is within the session's broadcast threshold, no shuffle or key count
    is needed. Above it, :func:`salted_lookup` rescans the keys of ``rows`` and salts the hot ones.
    """
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimated_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold():
        return rows.join(F.broadcast(table), _key_names(on), how)
    return salted_lookup(rows, table, on, how=how)


def choose_join_strategy(row_count: int) -> JoinFn:
    """Choose a join for ``row_count`` staged rows, checking for hot keys only if one could overload a task."""
    return lookup if row_count <= ROWS_PER_TASK else broadcast_or_salt


def bloom_prefilter(
    rows: DataFrame, filter_keys: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Drop most ``rows`` whose key is not in ``filter_keys``, without shuffling them. An exact join must follow.

    Each key sets three bits in one word of a broadcast Bloom filter, so there are no false negatives. The filter
    is capped at ``SIEVE_WORDS`` words; adding more keys only raises the false positive rate.
    """
    key_hash = F.xxhash64(*_key_names(on))
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 48, 56)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = filter_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    A table with enough files or partitions to use the whole cluster is returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism or df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, *keys)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, for a shuffle that must not be coalesced."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_bucket(*columns: Column | str, buckets: Column | int = HASH_BUCKETS) -> Column:
    """Return a deterministic salt from the column values, so a retried task partitions rows identically."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets))


def top_k_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``position``.

    Rows are first ranked within hash buckets of the group, so the final ranking sees at most
    ``k * HASH_BUCKETS`` rows however large the group is.
    """
    bucket_window = Window.partitionBy(*group_by, hash_bucket(*rows.columns)).orderBy(
        *order_by
    )
    group_window = Window.partitionBy(*group_by).orderBy(*order_by)
    for window in (bucket_window, group_window):
        rows = rows.withColumn("position", F.row_number().over(window)).filter(
            F.col("position") <= k
        )
    return rows


def with_lag_and_lead(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tie_breakers: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_number``, ``lag`` and ``lead`` per key in time order, without sending a whole key to one task.

    Adds a 1-based ``ordinal`` and the structs ``previous`` and ``next``, which hold the
    adjacent rows' sort and ``carry`` columns and are null at either end.

    The window is partitioned by key and hour. Hour boundaries are then filled in from one summary
    row per hour, so a window partition holds at most one hour of a key or one row per hour.
    """
    order_by = [time_column, *tie_breakers]
    row_struct = F.struct(*order_by, *carry)
    hourly = rows.withColumn(
        "_hour", F.unix_date(F.to_date(time_column)) * 24 + F.hour(time_column)
    )

    key_window = Window.partitionBy(*keys).orderBy("_hour")
    boundaries = (
        hourly.groupBy(*keys, "_hour")
        .agg(
            F.count("*").alias("rows"),
            F.min(row_struct).alias("first"),
            F.max(row_struct).alias("last"),
        )
        .select(
            *keys,
            "_hour",
            (F.sum("rows").over(key_window) - F.col("rows")).alias("_earlier"),
            F.lag("last").over(key_window).alias("_before"),
            F.lead("first").over(key_window).alias("_after"),
        )
        .filter(F.col("_before").isNotNull() | F.col("_after").isNotNull())
    )

    hour_window = Window.partitionBy(*keys, "_hour").orderBy(*order_by)
    return hourly.join(boundaries, [*keys, "_hour"], "left").select(
        *rows.columns,
        (F.coalesce("_earlier", F.lit(0)) + F.row_number().over(hour_window)).alias(
            "ordinal"
        ),
        F.coalesce(F.lag(row_struct).over(hour_window), "_before").alias("previous"),
        F.coalesce(F.lead(row_struct).over(hour_window), "_after").alias("next"),
    )


def _key_names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
