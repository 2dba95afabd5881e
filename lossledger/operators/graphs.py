"""Graph algorithms for resolving landing page chains and clustering URLs and model names.

Each iteration is staged in the shared checkpoint directory until the next one completes. The number
of iterations is logarithmic in the length of the longest chain.
"""

from __future__ import annotations

from contextlib import closing
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.functions import classify
from lossledger.functions.columns import filter_here
from lossledger.functions.text import build_match_key
from lossledger.operators.skew import (
    broadcast_or_salt,
    lookup,
    salted_lookup,
    get_shuffle_partitions,
)
from lossledger.storage import RollingCheckpoint, Scratch, stage


def follow_landing_chains(targets: DataFrame) -> DataFrame:
    """Follow each landing page's ``target`` chain and label it ``resolved``, ``dead_end`` or ``cycle``.

    Uses pointer jumping: each iteration extends a path by its target's path, doubling the hops covered.
    If no path terminates in an iteration, all remaining paths lead into cycles.
    """
    status = F.when(F.isnull("target"), "dead_end").when(
        classify.route("target") != "landing", "resolved"
    )
    hops = F.isnotnull("target").cast("bigint")
    initial_paths = stage(
        targets.select("url", "target", hops.alias("hops"), status.alias("status")),
        "walks",
    )
    is_active = F.isnull("status")
    active_paths = initial_paths.filter(is_active)
    direct_paths = initial_paths.filter(~is_active)

    # Most pages link directly to a picture. Include only those reachable from an active path in the loop.
    reachable = stage(
        direct_paths.join(
            active_paths.select(F.col("target").alias("url")).distinct(),
            "url",
            "left_semi",
        ),
        "ends",
    )
    completed_paths: list[DataFrame] = []
    active_count = active_paths.count()
    previous_count = None
    checkpoint = RollingCheckpoint("walks")
    while active_count not in (0, previous_count):
        advanced_paths = checkpoint.stage(
            _jump_pointers(
                active_paths, _union_all([active_paths, reachable, *completed_paths])
            )
        )
        active_paths = advanced_paths.filter(is_active)
        completed_paths.append(stage(advanced_paths.filter(~is_active), "ended"))
        active_count, previous_count = active_paths.count(), active_count

    return _union_all([direct_paths, *completed_paths, active_paths]).select(
        "url",
        F.coalesce("status", F.lit("cycle")).alias("status"),
        F.when(F.col("status") == "resolved", F.col("target")).alias("link_final"),
        F.when(~is_active, F.col("hops").cast("int")).alias("hops"),
    )


def cluster_evidence(landing_images: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the cluster and neighbour count of every URL ever resolved to or from another URL."""
    edges = landing_images.select("url", "main_image").union(
        facts.select("source_link_original", "source_link_final")
    )
    return connected_components(edges).toDF(
        "url", "cluster_url", "cluster_size", "neighbours"
    )


def cluster_model_names(entries: DataFrame, models: DataFrame) -> DataFrame:
    """Cluster model name keys into families connected by single-character, non-digit edits."""
    key = F.col("name_key")
    names = (
        entries.select("model", F.lit(False).alias("stored"))
        .union(models.select("series_number", F.lit(True)))
        .groupBy(build_match_key("model").alias("name_key"))
        .agg(F.bool_or("stored").alias("stored"))
    )
    names = stage(names.withColumn("node", _digest(key)), "names").filter(key != "")
    components = connected_components(_build_typo_edges(names))
    members = names.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    members = stage(members, "families")
    families = members.groupBy("component").agg(
        F.min(key).alias("family"), F.count("*").alias("family_size")
    )
    return salted_lookup(members, families, "component").select(
        "name_key", "family", "family_size", "stored"
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return the ``component``, component ``size`` and ``degree`` of each ``node`` in a two-column edge list.

    A component is identified by its smallest node. Edges with a null endpoint and self-loops are ignored.

    Each iteration merges every node into the highest-degree node among itself and its neighbours, breaking
    ties with a hash reseeded per iteration. Stars contract in one iteration, chains shrink by a constant
    factor, and fully contracted components drop out. High-degree nodes and large components are salted in
    every join, so no node's neighbours are ever collected into a single partition.
    """
    with Scratch(edge_list.sparkSession, "merges") as scratch, closing(
        RollingCheckpoint("edges")
    ) as checkpoint:
        edges, merges = checkpoint.stage(_to_undirected_edges(edge_list)), []
        while not merges or not edges.isEmpty():
            merges.append(
                scratch.stage(
                    _merge_into_neighbours(edges, len(merges)), f"pass-{len(merges)}"
                )
            )
            edges = checkpoint.stage(_contract_edges(edges, merges[-1]))

        roots = merges.pop()
        for merge_step in reversed(merges):
            root_lookup = roots.select(
                F.col("node").alias("into"), F.col("into").alias("root")
            )
            joined = salted_lookup(merge_step, root_lookup, "into")
            roots = joined.select(
                "node", F.coalesce("root", "into").alias("into"), "degree"
            )
        roots = stage(roots, "roots")
    components = roots.groupBy("into").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_lookup(roots, components, "into").select(
        "node", "component", "size", "degree"
    )


def _jump_pointers(paths: DataFrame, known: DataFrame) -> DataFrame:
    """Extend each path by the known path that starts at its current target."""
    successors = known.select("url", "target", "hops", "status").toDF(
        "target", "next_target", "next_hops", "next_status"
    )
    return salted_lookup(paths, successors, "target").select(
        "url",
        F.col("next_target").alias("target"),
        (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
        F.when(F.isnull("next_hops"), "dead_end")
        .otherwise(F.col("next_status"))
        .alias("status"),
    )


def _build_typo_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect all keys one non-digit edit apart, without a pairwise comparison.

    Each key is expanded into wildcard patterns by replacing one non-digit with ``*`` or inserting
    ``*`` at any position. Keys that share a pattern are one edit apart, and each is linked to the
    smallest node among them. Patterns are shuffled as fixed-size digests, regardless of name length.
    """
    key, slot = F.col("name_key"), F.col("slot")

    # Blocking: two keys can match only if they have the same digits and differ in length by at most one.
    blocking_keys = names.select(
        "node",
        F.xxhash64(F.regexp_replace(key, "[^0-9]+", "")).alias("digits"),
        F.explode(F.array(F.length(key), F.length(key) + 1)).alias("length"),
    )
    shared_blocks = (
        blocking_keys.groupBy("digits", "length").count().filter(F.col("count") > 1)
    )
    candidates = names.join(
        lookup(blocking_keys, shared_blocks, ["digits", "length"], "left_semi"),
        "node",
        "left_semi",
    )

    # Even slots insert the wildcard; odd slots substitute it for a character.
    prefix_length = F.shiftright(slot, 1)
    replaced_length = slot.bitwiseAND(1)
    pattern = F.concat(
        F.left(key, prefix_length),
        F.lit("*"),
        F.substr(key, prefix_length + replaced_length + 1),
    )
    node_patterns = (
        candidates.repartition(get_shuffle_partitions(names), "node")
        .withColumn("slot", F.explode(F.sequence(F.lit(0), 2 * F.length(key))))
        .filter(~F.substr(key, prefix_length + 1, replaced_length).between("0", "9"))
        .select(_digest(pattern).alias("pattern"), "node")
    )
    node_patterns = stage(node_patterns, "patterns")
    hubs = node_patterns.groupBy("pattern").agg(
        F.min("node").alias("hub"), F.count("*").alias("keys")
    )
    return broadcast_or_salt(
        node_patterns, hubs.filter(F.col("keys") > 1), "pattern", "inner"
    ).select("node", "hub")


def _to_undirected_edges(edge_list: DataFrame) -> DataFrame:
    edges = filter_here(edge_list.toDF("a", "b"), F.col("a") != F.col("b"))
    return edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its ``degree`` and its merge target ``into``, which may be itself."""
    directed_edges = edges.toDF("node", "neighbour").union(edges.select("b", "a"))
    degrees = (
        directed_edges.groupBy("neighbour")
        .agg(F.count("*").alias("degree"))
        .filter(F.col("degree") > 1)
    )

    def rank_key(node: str, degree: Column) -> Column:
        return F.struct(
            degree.alias("degree"),
            F.xxhash64(node, F.lit(seed)).alias("draw"),
            F.col(node).alias("node"),
        )

    merge_target = F.greatest(
        F.max(rank_key("neighbour", F.coalesce("degree", F.lit(1)))),
        rank_key("node", F.count("*")),
    )
    edges_with_degree = salted_lookup(directed_edges, degrees, "neighbour")
    return edges_with_degree.groupBy("node").agg(
        merge_target["node"].alias("into"), F.count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Map both endpoints to their merge targets, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        node_mapping = merges.toDF(endpoint, f"new_{endpoint}", "rows")
        edges = salted_lookup(edges, node_mapping.drop("rows"), endpoint, node_mapping)
    return _to_undirected_edges(edges.select("new_a", "new_b"))


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
