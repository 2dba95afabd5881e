"""Generate pairs from candidate groups without sending a large group to a single task.

Each group is split into tiles of about ``TILE_SIZE`` members, and tasks process pairs of tiles. Callers
first reduce their groups, by hashing or pruning, to those whose pairs are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.operators.skew import (
    broadcast_or_salt,
    hash_bucket,
    salted_lookup,
    get_shuffle_partitions,
)
from lossledger.storage import Scratch, stage

TILE_SIZE = 256


def split_into_tiles(rows: DataFrame, group: str, member: str) -> DataFrame:
    """Split groups into staged ``(group, tile, members)`` rows. Members must be unique within their group."""
    members = rows.select(group, member).toDF("group", "member")
    group_sizes = members.groupBy("group").agg(F.count("*").alias("rows"))
    tile_id = hash_bucket(
        "member", buckets=F.coalesce(F.ceil(F.col("rows") / TILE_SIZE), F.lit(1))
    )
    with Scratch(rows.sparkSession, "tiling") as scratch:
        large_groups = scratch.stage(
            group_sizes.filter(F.col("rows") > TILE_SIZE), "large-groups"
        )
        tiles = salted_lookup(
            members, large_groups, "group", counts=large_groups
        ).groupBy("group", tile_id.alias("tile"))
        return stage(tiles.agg(F.collect_list("member").alias("members")), "tiles")


def pairs_within_groups(tiles: DataFrame) -> DataFrame:
    """Return the member pairs ``a`` < ``b`` within each group, once per group that they share."""
    left = tiles.toDF("group", "own_tile", "members_a").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), "own_tile"))
    )
    left = left.filter((F.col("tile") < F.col("own_tile")) | (F.size("members_a") > 1))
    return _explode_tile_pairs(
        left.join(tiles.toDF("group", "tile", "members_b"), ["group", "tile"])
    ).select("a", "b")


def pairs_between_groups(tiles: DataFrame, group_pairs: DataFrame) -> DataFrame:
    """Expand each row into the member pairs ``a`` < ``b`` across its disjoint ``group_a`` and ``group_b``."""
    left = tiles.select("group", "members").toDF("group_a", "members_a")
    right = tiles.select("group", "members").toDF("group_b", "members_b")
    tile_pairs = broadcast_or_salt(
        broadcast_or_salt(group_pairs, left, "group_a", "inner"),
        right,
        "group_b",
        "inner",
    )
    return _explode_tile_pairs(tile_pairs).select("a", "b", *group_pairs.columns)


def _explode_tile_pairs(tile_pairs: DataFrame) -> DataFrame:
    """Explode tile pairs into member pairs. A fixed partition count stops Spark coalescing by pre-explode size."""
    min_a = F.array_min("members_a")
    min_b = F.array_min("members_b")
    return (
        tile_pairs.repartition(get_shuffle_partitions(tile_pairs), min_a, min_b)
        .withColumn("two_tiles", min_a != min_b)
        .withColumn("one", F.explode("members_a"))
        .withColumn("other", F.explode("members_b"))
        .filter(F.col("two_tiles") | (F.col("one") < F.col("other")))
        .withColumns({"a": F.least("one", "other"), "b": F.greatest("one", "other")})
    )
