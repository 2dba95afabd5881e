"""Near-duplicate detection using SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.llm.batches import map_texts
from lossledger.llm.rows import (
    stashed_column,
    stash_columns,
    duplicate_row_number,
    row_key,
    restore_columns,
)
from lossledger.llm.sieve import split_by_bloom_filter
from lossledger.llm.trie_join import SUBTRIE_SIZE, find_near_duplicate_edges
from lossledger.operators.graphs import connected_components
from lossledger.operators.skew import salted_lookup
from lossledger.storage import Scratch, stage

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Return a 64-bit SimHash fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a single
    shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    subtrie_size: int = SUBTRIE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is
    a group. Fingerprints are deduplicated first, so the number of exact duplicates does not matter.

    Null and empty texts share fingerprint 0 and are linked like any other; long texts are not truncated.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null. Other
    columns are ignored, and empty input yields empty output.
    """
    fingerprints = stage(_with_fingerprints(docs, shingle_words), "fingerprints")
    fingerprint_groups = _group_fingerprints(fingerprints, max_distance, subtrie_size)
    groups = fingerprint_groups.groupBy("group").agg(
        F.min("first.doc_id").alias("component_id"), F.count("*").alias("rows")
    )
    component_ids = salted_lookup(
        fingerprint_groups, groups.drop("rows"), "group", groups
    ).select("fingerprint", "component_id")
    return salted_lookup(
        fingerprints, component_ids, "fingerprint", fingerprint_groups
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    subtrie_size: int = SUBTRIE_SIZE,
) -> DataFrame:
    """Deduplicate to exactly one row per group of :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept. Ties, such as between duplicate rows, are broken by row content.
    Text is shuffled only for rows that share a key with a dropped row and for Bloom filter false positives.
    """
    with Scratch(docs.sparkSession, "fingerprints") as scratch:
        fingerprints = scratch.stage(_with_fingerprints(docs, shingle_words), "all")
        groups = _group_fingerprints(fingerprints, max_distance, subtrie_size).groupBy(
            "group"
        )
        representatives = stage(
            groups.agg(F.min("first").alias("first")).select("first.identity"),
            "keepers",
        )
        duplicate_keys = stage(
            fingerprints.select("key").exceptAll(
                representatives.select("identity.key")
            ),
            "surplus",
        )
    maybe_duplicate_df, unique_df = split_by_bloom_filter(
        stash_columns(docs, key=row_key()), duplicate_keys
    )
    identity = F.struct("key", stashed_column("doc_id").alias("doc_id"))
    deduplicated_df = maybe_duplicate_df.withColumn("identity", identity).join(
        representatives, "identity"
    )
    deduplicated_df = deduplicated_df.withColumn(
        "repeat", duplicate_row_number(deduplicated_df)
    ).filter(F.col("repeat") == 1)
    return restore_columns(unique_df).union(restore_columns(deduplicated_df))


def _with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.select(
        "doc_id",
        row_key().alias("key"),
        simhash("text", shingle_words).alias("fingerprint"),
    )


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int, subtrie_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its row count (``rows``), its ``first`` row and its ``group``."""
    sort_key = F.struct(
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        F.struct("key", "doc_id").alias("identity"),
    )
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.count("*").alias("rows"), F.min(sort_key).alias("first")
    )
    with Scratch(fingerprints.sparkSession, "classes") as scratch:
        distinct_df = scratch.stage(distinct_df, "distinct")
        components = connected_components(
            find_near_duplicate_edges(distinct_df, max_distance, scratch, subtrie_size)
        )
        joined_df = distinct_df.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        return stage(
            joined_df.select(
                *distinct_df.columns,
                F.coalesce("component", "fingerprint").alias("group"),
            ),
            "classes",
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bit_counts = np.zeros((len(texts), 64), np.int64)
    shingle_counts = np.zeros((len(texts), 1), np.int64)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
        while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
            bit_counts[row] += bits.sum(axis=0, dtype=np.uint16)
            shingle_counts[row] += len(bits)
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts).view(">i8").astype(np.int64)
    )
