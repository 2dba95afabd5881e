"""Detect changes to a range of the warehouse without scanning the fact table.

In normal operation the warehouse is append-only: new facts get later log positions and new dimension rows get
higher ids. A range can therefore be described by its high-water marks and a digest of the data up to them. Any
change other than an append changes the digest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.schemas import CATEGORIES, COUNTRIES, FACTS, MODELS
from lossledger.sources.warehouse import BEFORE_ALL, Warehouse


class Extent(NamedTuple):
    """A range of log positions ``(after, until]`` and the maximum id included from each of the three dimensions."""

    after: int
    until: int
    highest_country: int
    highest_category: int
    highest_model: int


_TRACKED_TABLES = (FACTS, COUNTRIES, CATEGORIES, MODELS)


def survey(
    warehouse: Warehouse, extents: Sequence[Extent] = ()
) -> tuple[Extent, int, list[int]]:
    """Return the full warehouse extent, its digest, and the digest of each of ``extents``.

    Lists the parts of the fact log and reads the dimension tables.
    """
    table = F.col("table")
    position = F.col("position")

    def compute_digest(condition: Column) -> Column:
        return F.xxhash64(
            F.sum(F.when(condition, F.col("hash").cast("decimal(19, 0)")))
        )

    def is_in_extent(extent: Extent) -> Column:
        upper_bound = F.coalesce(
            *(
                F.when(table == name, F.lit(bound).cast("long"))
                for name, bound in zip(_TRACKED_TABLES, extent[1:])
            )
        )
        return (position <= upper_bound) & (
            (table != FACTS) | (position > extent.after)
        )

    upper_bounds = (
        F.coalesce(F.max(F.when(table == name, position)), F.lit(BEFORE_ALL))
        for name in _TRACKED_TABLES
    )
    digests = map(compute_digest, (F.lit(True), *map(is_in_extent, extents)))
    upper_bounds, (full_digest, *extent_digests) = (
        _compute_row_hashes(warehouse, extents)
        .agg(F.array(*upper_bounds), F.array(*digests))
        .first()
    )
    return Extent(BEFORE_ALL, *upper_bounds), full_digest, extent_digests


def _compute_row_hashes(warehouse: Warehouse, extents: Sequence[Extent]) -> DataFrame:
    """Return the ``table``, ``position`` and ``hash`` of every dimension row and every part of the fact log."""
    log_parts_df = warehouse.log_parts(
        bound for extent in extents for bound in (extent.after, extent.until)
    )
    hash_dfs = [log_parts_df.select(F.lit(FACTS), "position", "hash")]
    for name in _TRACKED_TABLES[1:]:
        hash_dfs.append(
            warehouse.read(name).select(
                F.lit(name), "id", F.xxhash64(F.to_json(F.struct("*")))
            )
        )
    return reduce(DataFrame.union, hash_dfs).toDF("table", "position", "hash")
