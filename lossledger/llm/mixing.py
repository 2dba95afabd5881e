"""Mix data sources to target weights using Poisson resampling."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.llm.rows import stash_columns, row_key, restore_columns
from lossledger.operators.skew import salted_lookup, get_shuffle_partitions
from lossledger.storage import stage

# For sources with a sampling rate above this, copies are generated across many tasks in chunks of this size.
COPIES_PER_RUN = 32


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample documents so each ``source`` has its target share of bytes, then shuffle them.

    Each document's copy count is Poisson-distributed, with a mean equal to its source's ``rate`` from
    :func:`compute_sampling_rates`. The draw is a hash of ``seed``, id and text, so the output is deterministic
    across task retries, repartitioning and reruns. Adds ``target_share``, ``rate``, ``copy`` (zero-based)
    and ``shuffle_key``, by which the result is globally sorted.

    A null source is treated as a separate source. Null, empty and very long texts and null ids are sampled
    normally. Duplicate rows get the same draw, and their copies tie in the sort order. Empty input returns
    no rows. Other columns are preserved, but any named like the four added columns are overwritten.
    """
    rates = compute_sampling_rates(docs, weights, exponent=exponent, epochs=epochs)
    rates = rates.select(
        _null_safe_source_key().alias("source"), "rows", "target_share", "rate"
    )
    keyed_docs = stash_columns(
        docs, source=_null_safe_source_key(), draw=F.xxhash64(row_key(), F.lit(seed))
    )

    def build_copy_chunks(source_rates: DataFrame) -> DataFrame:
        sampled = salted_lookup(
            keyed_docs, source_rates, "source", source_rates, "inner"
        )
        sampled = sampled.withColumn(
            "copies",
            F.explode(
                F.array(poisson_quantile(_hash_to_uniform("draw"), F.col("rate")))
            ),
        )
        chunk_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_RUN))
        return sampled.filter(F.col("copies") > 0).withColumn(
            "first", F.explode(chunk_starts)
        )

    num_partitions = get_shuffle_partitions(docs)
    is_high_rate = F.col("rate") > COPIES_PER_RUN
    chunks = build_copy_chunks(rates.filter(~is_high_rate))
    if not rates.filter(is_high_rate).isEmpty():
        chunks = chunks.union(
            build_copy_chunks(rates.filter(is_high_rate)).repartition(
                num_partitions, "draw", "first"
            )
        )

    chunk_end = F.least(F.col("first") + COPIES_PER_RUN, F.col("copies")) - 1
    copies = chunks.withColumn("copy", F.explode(F.sequence("first", chunk_end)))
    added_cols = {name: F.col(name) for name in ("target_share", "rate", "copy")}
    copies = restore_columns(
        copies, **added_cols, shuffle_key=_hash_to_uniform(F.xxhash64("draw", "copy"))
    )
    # The keys are uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
    partition_id = F.least(
        F.floor(F.col("shuffle_key") * num_partitions), F.lit(num_partitions - 1)
    ).cast("int")
    return copies.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key", "doc_id", "copy"
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its ``rows``, ``size``, ``target_share`` and the sampling ``rate`` to reach it.

    A document's size is its UTF-8 byte length plus one for its separator. The mix is ``epochs`` times the
    size of the corpus. Shares are proportional to ``weights``, normalized over the sources present; a source
    without a weight gets a share of zero. If ``weights`` is omitted, shares are proportional to
    ``size ** exponent``: 1 keeps the original proportions and 0 weights all sources equally.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in (exponent, epochs, *(weights or {}).values())
    ):
        raise ValueError("weights, exponent and epochs must be finite and not negative")
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
    source_stats = stage(
        docs.groupBy("source").agg(F.count("*").alias("rows"), size.alias("size")),
        "sources",
    )
    weight = F.pow("size", F.lit(exponent))
    if weights is not None:
        explicit_weights = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = F.coalesce(*explicit_weights, F.lit(0.0))
    # Sum as decimals so the total does not depend on aggregation order.
    total_size, total_weight = source_stats.agg(
        F.sum("size"), F.sum(weight.cast("decimal(38, 15)"))
    ).first()
    share = weight / float(total_weight or 1)
    rate = share * float(epochs * (total_size or 0)) / F.col("size")
    return source_stats.withColumns({"target_share": share, "rate": rate})


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``.

    Terms are computed in log space because the first one underflows for means above 745.
    """

    def make_state(log_term: Column, total: Column, count: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"), total.alias("total"), count.alias("count")
        )

    def add_term(acc: Column, count: Column) -> Column:
        total = acc["total"] + F.exp(acc["log_term"])
        increment = (total <= probability).cast("long")
        return make_state(
            acc["log_term"] + F.log(mean / (count + 1)), total, acc["count"] + increment
        )

    # The tail probability beyond this count is negligible at double precision.
    counts = F.sequence(F.lit(0), F.ceil(mean + 9 * F.sqrt(mean) + 15))
    final_state = F.aggregate(
        counts, make_state(-mean, F.lit(0.0), F.lit(0).cast("long")), add_term
    )
    return F.when(mean > 0, final_state["count"]).otherwise(0)


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct so that nulls compare equal in joins."""
    return F.struct("source")


def _hash_to_uniform(hash_col: Column | str) -> Column:
    return F.shiftrightunsigned(hash_col, 11) / float(1 << 53)
