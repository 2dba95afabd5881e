"""Persistent index of the fact log's keys and maximum ids, which lets a load avoid scanning the log.

The index is a short list of segments. Each holds the keys for one range of log positions, partitioned and sorted
by key hash. A new segment is compacted with the most recent segments that are not much larger than it, so the
segment count grows logarithmically with the log size. Facts not covered by a valid segment are read directly from
the log. Results are therefore the same whether the index is complete, stale or missing, and a crash between an
append and the index update is safe.
"""

from __future__ import annotations

import posixpath
from functools import partial, reduce
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.bookkeeping.extents import Extent, survey
from lossledger.functions.text import build_match_key
from lossledger.operators.skew import hash_bucket
from lossledger.operators.star import StarSchemaView, get_keyed_facts
from lossledger.schemas import CATEGORIES, MODELS
from lossledger.sources.warehouse import AFTER_ALL, BEFORE_ALL, Warehouse
from lossledger.storage import (
    FileSystem,
    Output,
    Scratch,
    stage,
    table_path,
    run_concurrently,
    unique_name,
)

FACTS_PER_BUCKET = 2_000_000
# Maximum number of keys to look up by hash. Larger batches are joined against the full index, with the same result.
MAX_PROBES = 10_000

SEGMENTS = "key_segments"
_KEYS_SCHEMA = "hash bigint, key string, kind string, bucket int"
_FOREIGN_KEYS = ("impacted_side_id", "equipment_category", "equipment_type")


class Segment(NamedTuple):
    """A row of the segment manifest. The extent holds the maximum dimension ids referenced by the segment's facts."""

    folder: str
    facts: int
    buckets: int
    digest: int
    extent: Extent


class KeyIndex:
    """Index of the keys in a warehouse's fact log.

    Only the warehouse's single writer may call :meth:`catch_up` or :meth:`rebuild`.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.segments = self._stored_segments()
        self._is_complete = False
        if self.segments:
            full_extent, _, digests = survey(
                warehouse, [segment.extent for segment in self.segments]
            )
            self._drop_stale(digests)
            self._is_complete = (
                bool(self.segments) and full_extent.until <= self._covered_until
            )

    def already_logged(self, staged_df: DataFrame, key: str) -> DataFrame:
        """Return the distinct staged values of ``key`` (``entry_key`` or ``loss_key``) that exist in the log."""
        return self.keys_for(staged_df, key).join(
            staged_df.select(key).distinct(), key, "left_semi"
        )

    def keys_for(self, staged_df: DataFrame, key: str) -> DataFrame:
        """Return logged keys forming a superset of :meth:`already_logged`, avoiding a shuffle of the staged keys."""
        key_dfs = (
            []
            if self._is_complete
            else [get_keyed_facts(self._uncovered(), key).select(key)]
        )
        if self.segments:
            hashes = [
                row[0]
                for row in staged_df.select(F.xxhash64(key))
                .distinct()
                .limit(MAX_PROBES + 1)
                .collect()
            ]
            for segment in self.segments:
                keys_df = self._read(segment).filter(F.col("kind") == key)
                if len(hashes) <= MAX_PROBES:
                    buckets = {key_hash % segment.buckets for key_hash in hashes}
                    keys_df = keys_df.filter(
                        f"{_build_in_predicate('bucket', buckets)} AND {_build_in_predicate('hash', hashes)}"
                    )
                key_dfs.append(keys_df.select(F.col("key").alias(key)))
        return reduce(DataFrame.union, key_dfs).distinct()

    def highest_ids(self) -> dict[str, int]:
        """Compute :meth:`Warehouse.highest_ids` using the dimension tables and segment metadata."""
        if not self.segments:
            return self.warehouse.highest_ids()
        max_ids = self.warehouse.highest_ids(
            self.warehouse.facts_after(self._covered_until)
        )
        for extent in (segment.extent for segment in self.segments):
            max_ids[CATEGORIES] = max(max_ids[CATEGORIES], extent.highest_category)
            max_ids[MODELS] = max(max_ids[MODELS], extent.highest_model)
        return max_ids

    def keys(self) -> DataFrame:
        """Return every indexed ``key`` and its ``kind``, with one row per segment containing the key."""
        empty_df = self.warehouse.spark.read.schema(_KEYS_SCHEMA).parquet()
        return reduce(DataFrame.union, map(self._read, self.segments), empty_df)

    def catch_up(self, appended_count: int = 0) -> KeyIndex:
        """Index the facts not covered by any segment, given the number appended since the index was opened."""
        self._is_complete &= not appended_count
        if self.warehouse.keeps_books and not self._is_complete:
            self._add_segment()
            self._is_complete = True
        return self

    def rebuild(self) -> DataFrame:
        """Reindex the full log to pick up changes that digests cannot detect, such as a fact updated in a database.

        Returns the ``kind``, ``key`` and ``error`` of every key the old index had wrong: a ``missing`` key would have
        been loaded twice, and a ``stale`` key would have been skipped. The old segments remain in place until the
        new one is complete.
        """
        with Scratch(self.warehouse.spark, "rebuild") as scratch:
            old_keys_df = self.keys().select("kind", "key")
            if not self._is_complete:
                old_keys_df = old_keys_df.union(_extract_keys(self._uncovered()))
            old_keys_df = scratch.stage(old_keys_df.distinct(), "believed")
            self.segments, self._is_complete = [], False
            new_keys_df = self.catch_up().keys().select("kind", "key")
            tagged_df = old_keys_df.withColumn("error", F.lit("stale")).union(
                new_keys_df.withColumn("error", F.lit("missing"))
            )
            errors_df = tagged_df.groupBy("kind", "key").agg(
                F.when(F.count("*") == 1, F.min("error")).alias("error")
            )
            return stage(errors_df.dropna(), "index-errors")

    @property
    def _covered_until(self) -> int:
        return self.segments[-1].extent.until if self.segments else BEFORE_ALL

    def _uncovered(self) -> StarSchemaView:
        warehouse = self.warehouse
        return StarSchemaView(
            warehouse.countries,
            warehouse.categories,
            warehouse.models,
            warehouse.facts_after(self._covered_until),
        )

    def _add_segment(self) -> None:
        unindexed_view = self._uncovered()
        retained_segments = list(self.segments)
        max_id_exprs = (
            F.coalesce(F.max(column), F.lit(BEFORE_ALL)) for column in _FOREIGN_KEYS
        )
        fact_count, *max_ids = unindexed_view.facts.agg(
            F.count("*"), *max_id_exprs
        ).first()
        extent = Extent(self._covered_until, AFTER_ALL, *max_ids)
        keys_df = _extract_keys(unindexed_view)
        while retained_segments and retained_segments[-1].facts <= 2 * fact_count:
            last_segment = retained_segments.pop()
            extent = Extent(
                last_segment.extent.after,
                *map(max, last_segment.extent[1:], extent[1:]),
            )
            fact_count = fact_count + last_segment.facts
            keys_df = keys_df.union(self._read(last_segment).select("kind", "key"))

        num_buckets = fact_count // FACTS_PER_BUCKET + 1
        folder = unique_name("keys")
        bucketed_df = (
            keys_df.distinct()
            .withColumn("bucket", hash_bucket("key", buckets=num_buckets))
            .repartition("kind", "bucket")
        )
        hashed_df = bucketed_df.withColumn("hash", F.xxhash64("key"))
        writer = hashed_df.sortWithinPartitions(
            "kind", "bucket", "hash"
        ).write.partitionBy("kind", "bucket")
        books = Output(self.warehouse.spark, self.warehouse.books)
        compute_digests = partial(
            survey,
            self.warehouse,
            [extent, *(segment.extent for segment in self.segments)],
        )
        _, (full_extent, _, (digest, *existing_digests)) = run_concurrently(
            books.spark, partial(books.folder, folder, writer.parquet), compute_digests
        )
        # Clock skew or a reused sequence number can put new facts in an already indexed range.
        # Those facts have not been read yet, so retry if any existing segment is stale.
        if self._drop_stale(existing_digests):
            self._add_segment()
        else:
            self._publish(
                books,
                [
                    *retained_segments,
                    Segment(
                        folder,
                        fact_count,
                        num_buckets,
                        digest,
                        extent._replace(until=full_extent.until),
                    ),
                ],
            )

    def _drop_stale(self, digests: list[int]) -> bool:
        """Drop the first segment whose digest has changed and all later ones. Return whether any were dropped."""
        stale_indices = [
            i for i, segment in enumerate(self.segments) if segment.digest != digests[i]
        ]
        self.segments = self.segments[: min(stale_indices, default=None)]
        return bool(stale_indices)

    def _publish(self, books: Output, segments: list[Segment]) -> None:
        """Replace the segment manifest, then move unreferenced segment directories to ``_replaced``."""
        rows = [
            segment._replace(extent=segment.extent._asdict())._asdict()
            for segment in segments
        ]
        books.table(
            SEGMENTS,
            books.spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1),
        )
        self.segments, fs = segments, FileSystem(books.spark, books.root)
        for name in set(fs.names(books.root)) - {
            segment.folder for segment in segments
        }:
            if name.startswith("keys-"):
                fs.move(
                    posixpath.join(books.root, name),
                    posixpath.join(books.root, "_replaced", name),
                )

    def _stored_segments(self) -> list[Segment]:
        """Load segments from the manifest, oldest first, stopping at the first whose directory is missing."""
        spark = self.warehouse.spark
        books = self.warehouse.books
        existing_names = FileSystem(spark, books).names(books) if books else []
        if table_path("", SEGMENTS) not in existing_names:
            return []
        rows = spark.read.parquet(table_path(books, SEGMENTS)).collect()
        segments = [
            Segment(**row.asDict() | {"extent": Extent(**row.extent.asDict())})
            for row in rows
        ]
        return list(
            takewhile(
                lambda segment: segment.folder in existing_names,
                sorted(segments, key=lambda segment: segment.extent),
            )
        )

    def _read(self, segment: Segment) -> DataFrame:
        path = posixpath.join(self.warehouse.books, segment.folder)
        return self.warehouse.spark.read.schema(_KEYS_SCHEMA).parquet(path)


def _extract_keys(view: StarSchemaView) -> DataFrame:
    """Extract both key kinds in a single pass. The entry key is the loss key followed by the outcome."""
    entry_key = F.concat("loss_key", build_match_key("impact_type"))
    keys_by_kind = F.create_map(
        F.lit("loss_key"), "loss_key", F.lit("entry_key"), entry_key
    )
    return (
        get_keyed_facts(view, "loss_key")
        .select(F.explode(keys_by_kind).alias("kind", "key"))
        .dropna()
    )


def _build_in_predicate(column: str, numbers: set[int] | list[int]) -> str:
    """Build an ``IN`` predicate as a SQL string, because ``isin`` makes a JVM call for every value."""
    return f"{column} IN ({', '.join(map(str, numbers))})" if numbers else "false"
