"""Find exact and near-duplicate archived images, which may indicate double-counted losses."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.operators.analytics import count_units
from lossledger.operators.images import measure_pictures
from lossledger.operators.skew import broadcast_or_salt, lookup
from lossledger.operators.tiles import (
    split_into_tiles,
    pairs_between_groups,
    pairs_within_groups,
)
from lossledger.storage import stage, run_concurrently

# Locality-sensitive hashing (LSH): two images at the maximum distance collide in each band with probability
# at least BAND_HIT_RATE, so the false negative rate across all bands is below 0.03%. Many selective bands
# separate unrelated low-contrast images that would collide under a few lenient ones.
BANDS = 80
BAND_HIT_RATE = 0.1
MAX_BAND_BITS = 256
# Candidates are prefiltered on SKETCH_VALUES channel values, with a false negative rate of at most SKETCH_MISS_RATE.
SKETCH_VALUES = 512
SKETCH_MISS_RATE = 1e-4


def find_exact_duplicates(pictures: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each image that has exact duplicates, with its group and the unit counts for the image and group."""
    unit_counts = count_units(facts, F.col("source_link_final").alias("url"))
    digests = stage(
        measure_pictures(pictures)
        .join(unit_counts, "url", "left")
        .fillna({"units": 0}),
        "digests",
    )
    groups = digests.groupBy("digest").agg(
        F.min("url").alias("first_url"),
        F.count("*").alias("copies"),
        F.sum("units").alias("group_units"),
    )
    duplicates = broadcast_or_salt(
        digests, groups.filter(F.col("copies") > 1), "digest", "inner"
    )
    return duplicates.select("url", "first_url", "copies", "units", "group_units")


def find_similar_pictures(
    pictures: DataFrame, max_distance: float, seed: int = 1
) -> DataFrame:
    """Return pairs of same-size images whose mean absolute channel difference is at most ``max_distance``.

    The exact distance is computed only for pairs that share an LSH band and pass the sketch prefilter.
    Exact duplicates are collapsed to one representative for the search and expanded again in the result.
    """
    signatures = stage(with_signatures(pictures, max_distance, seed), "signatures")
    digest_tiles, distances = run_concurrently(
        pictures.sparkSession,
        lambda: split_into_tiles(signatures, "digest", "url"),
        lambda: stage(
            _with_distances(find_candidate_pairs(signatures, max_distance), signatures),
            "distances",
        ),
    )
    near_pairs = pairs_between_groups(
        digest_tiles, distances.filter(F.col("distance") <= max_distance)
    ).select("a", "b", "distance")
    exact_pairs = pairs_within_groups(digest_tiles).withColumn("distance", F.lit(0.0))
    return near_pairs.unionByName(exact_pairs).withColumnsRenamed(
        {"a": "url_a", "b": "url_b"}
    )


def with_signatures(pictures: DataFrame, max_distance: float, seed: int) -> DataFrame:
    """Return each readable image with its ``shape``, ``pixels``, sampled ``sketch`` and LSH ``bands``.

    Each signature bit records whether a random channel value exceeds a random threshold. Two images at
    distance ``d`` differ on a bit with probability ``d / 255`` regardless of content, which bounds
    the number of bits per band.
    """
    if not 0 <= max_distance < 255:
        raise ValueError("max_distance must be at least 0 and below 255")
    band_bit_limit = (
        math.log(BAND_HIT_RATE, 1 - max_distance / 255) if max_distance else math.inf
    )
    signature_shape = BANDS, int(min(band_bit_limit, MAX_BAND_BITS))
    rng = np.random.default_rng(seed)
    sample_positions = rng.random(signature_shape)
    thresholds = rng.integers(0, 255, signature_shape)
    sketch_positions = rng.random(SKETCH_VALUES)

    def compute_signature(picture: np.ndarray) -> tuple:
        values = picture.reshape(-1)
        bands = np.packbits(
            values[(sample_positions * values.size).astype(int)] > thresholds, axis=1
        )
        sketch = values[(sketch_positions * values.size).astype(int)]
        return (
            str(picture.shape),
            [band.tobytes() for band in bands],
            sketch.tobytes(),
            values.tobytes(),
        )

    signatures = measure_pictures(
        pictures,
        compute_signature,
        ["shape string", "bands array<binary>", "sketch binary", "pixels binary"],
    )
    return signatures.withColumn(
        "bands", F.transform("bands", lambda band, index: F.xxhash64(index, band))
    )


def find_candidate_pairs(signatures: DataFrame, max_distance: float) -> DataFrame:
    """Return URL pairs ``a``, ``b`` of distinct same-shape images that share a band and have similar sketches.

    A sketch is a random sample of an image's channel values, so Bernstein's inequality bounds how far
    the sketch distance can exceed the true distance.
    """
    representatives = signatures.groupBy("digest", "shape", "bands").agg(
        F.min("url").alias("url")
    )
    bands = representatives.select("url", "shape", F.explode("bands").alias("band"))
    buckets = bands.select("url", F.struct("shape", "band").alias("bucket"))
    pairs = pairs_within_groups(split_into_tiles(buckets, "bucket", "url")).distinct()
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            signatures.select("url", "sketch").toDF(side, f"sketch_{side}"),
            side,
            "inner",
        )
    margin = 255 * -math.log(SKETCH_MISS_RATE) / SKETCH_VALUES
    max_sketch_distance = (
        max_distance + math.sqrt(2 * max_distance * margin) + 2 * margin / 3
    )
    return pairs.filter(
        F.arrow_udf(_mean_distances, "double")("sketch_a", "sketch_b")
        <= max_sketch_distance
    ).select("a", "b")


def _with_distances(candidates: DataFrame, signatures: DataFrame) -> DataFrame:
    """Compute the exact ``distance`` of each candidate pair, keyed by the digests ``group_a`` and ``group_b``."""
    pixels_by_url = signatures.select("url", "digest", "pixels")
    with_pixels_a = lookup(
        candidates, pixels_by_url.toDF("a", "group_a", "pixels_a"), "a", "inner"
    )
    with_pixels_ab = lookup(
        with_pixels_a, pixels_by_url.toDF("b", "group_b", "pixels_b"), "b", "inner"
    )
    distance = F.arrow_udf(_mean_distances, "double")("pixels_a", "pixels_b")
    return with_pixels_ab.select("group_a", "group_b", distance.alias("distance"))


def _mean_distances(first: pa.Array, second: pa.Array) -> pa.Array:
    """Compute each pair's mean absolute difference, copying one pair at a time out of the Arrow batch."""

    def mean_abs_diff(a: bytes, b: bytes) -> float:
        return np.abs(
            np.frombuffer(a, np.uint8).astype(np.int16) - np.frombuffer(b, np.uint8)
        ).mean()

    return pa.array(
        [mean_abs_diff(a.as_py(), b.as_py()) for a, b in zip(first, second)],
        pa.float64(),
    )
