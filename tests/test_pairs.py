import itertools
import math
import random
import sys
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossledger.operators import images, picture_copies, tiles
from lossledger.plans import analytics, pictures
from lossledger.sources.archive import Archive
from lossledger.storage import stage
from tests.support import to_multiset, bitmap, make_fact, make_photo, collect_multiset


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    """Reduce the tile size so that small test datasets span multiple tiles."""
    monkeypatch.setattr(tiles, "TILE_SIZE", 4)


def test_exact_duplicates_require_identical_pixels_and_dimensions(spark, archive):
    original = make_photo(1)
    contents = {
        "b": bitmap(original),
        "a": bitmap(original, top_down=True),
        "c": bitmap(original),
        "reshaped": bitmap(original.reshape(50, 16, 3)),
        "lighter": bitmap(original + 1),
        "broken 1": None,
        "broken 2": None,
    }
    source = archive(
        picture_files=[(url, content, None) for url, content in contents.items()],
        daily_losses_log=[
            make_fact(source_link_final=url) for url in ("b", "b", "c", "lighter", None)
        ],
    )
    expected = [("a", "a", 3, 0, 3), ("b", "a", 3, 2, 3), ("c", "a", 3, 1, 3)]
    assert collect_multiset(pictures.reposted_pictures(spark, source)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("max_distance", [0, 4])
def test_similar_pictures_match_brute_force(spark, archive, max_distance):
    photos = {f"copy {n}": make_photo(0) for n in range(11)} | {
        f"lighter copy {n}": make_photo(0) + 2 for n in range(6)
    }
    for seed in range(1, 15):
        patched = make_photo(seed)
        patched[:2, :10] = 255
        photos |= {
            f"{seed} + {brightness}": make_photo(seed) + brightness
            for brightness in (0, 4, 5)
        } | {f"{seed} patched": patched}
    photos["reshaped"] = make_photo(0).reshape(50, 16, 3)
    distances = [
        (a, b, float(np.abs(photos[a].astype(int) - photos[b]).mean()))
        for a, b in itertools.combinations(sorted(photos), 2)
        if photos[a].shape == photos[b].shape
    ]
    source = archive(
        picture_files=[
            ("broken", b"", None),
            *((url, bitmap(photo), None) for url, photo in photos.items()),
        ]
    )
    pairs_df = pictures.similar_pictures(spark, source, max_distance=max_distance)
    assert collect_multiset(pairs_df) == to_multiset(
        pair for pair in distances if pair[2] <= max_distance
    )


@pytest.mark.parametrize("unrelated", [1000, 2000])
def test_candidate_pairs_exclude_unrelated_grey_photos(spark, archive, unrelated):
    photos = {str(seed): make_photo(seed) for seed in range(unrelated)} | {
        "lighter": make_photo(0) + 3
    }
    source = archive(
        picture_files=[(url, bitmap(photo), None) for url, photo in photos.items()]
    )
    signatures_df = stage(
        picture_copies.with_signatures(
            Archive(spark, source).picture_files(), 4, seed=1
        )
    )
    assert picture_copies.find_candidate_pairs(signatures_df, 4).collect() == [
        ("0", "lighter")
    ]
    buckets = (
        signatures_df.select(F.explode("bands"))
        .groupBy("col")
        .count()
        .filter("count > 1")
        .collect()
    )
    assert sum(math.comb(row["count"], 2) for row in buckets) < unrelated


def test_signatures_do_not_accumulate_in_worker_memory(spark):
    def compute_signature(picture):
        return [
            (
                [row.tobytes() for row in picture.reshape(80, -1)],
                sys.getallocatedblocks(),
            )
        ]

    files_df = spark.range(5_000, numPartitions=1).select(
        F.col("id").alias("url"), F.lit(bitmap(make_photo(0)))
    )
    signatures_df = images.map_pictures(
        files_df.toDF("url", "content"),
        compute_signature,
        "bands array<binary>, objects bigint",
    )
    band_count, allocation_growth = signatures_df.agg(
        F.sum(F.size("bands")), F.max("objects") - F.min("objects")
    ).first()
    assert band_count == 400_000
    assert allocation_growth < band_count / 4


@pytest.mark.parametrize("min_links", [1, 2, 4])
def test_model_cooccurrence_matches_brute_force(spark, archive, min_links):
    rng = random.Random(5)
    link_model_pairs = [
        (f"link {n}", rng.randrange(30))
        for n in range(80)
        for _ in range(rng.randrange(1, 5))
    ]
    link_model_pairs += [
        (f"collage {n}", model) for n in range(3) for model in rng.sample(range(30), 20)
    ]
    links_by_model = defaultdict(set)
    for link, model in link_model_pairs:
        links_by_model[model].add(link)
    expected = []
    for a, b in itertools.combinations(sorted(links_by_model), 2):
        intersection_size = len(links_by_model[a] & links_by_model[b])
        union_size = len(links_by_model[a] | links_by_model[b])
        expected.append(
            (
                a,
                b,
                intersection_size,
                len(links_by_model[a]),
                len(links_by_model[b]),
                intersection_size / union_size,
            )
        )
    pairs_with_nulls = [(None, 1), (None, 2), ("x", None)]
    rows = [
        make_fact(source_link_final=link, equipment_type=model)
        for link, model in link_model_pairs + pairs_with_nulls
    ]
    pairs_df = analytics.shared_evidence(
        spark, archive(daily_losses_log=rows * 2), min_links=min_links
    )
    assert collect_multiset(pairs_df) == to_multiset(
        pair for pair in expected if pair[2] >= min_links
    )


def test_link_shared_by_all_models_does_not_cause_pair_explosion(spark, archive):
    rows = [
        make_fact(source_link_final="placeholder", equipment_type=model)
        for model in range(100_000)
    ]
    rows += [
        make_fact(source_link_final="real", equipment_type=model) for model in (1, 2)
    ]
    assert analytics.shared_evidence(
        spark, archive(daily_losses_log=rows)
    ).collect() == [(1, 2, 2, 2, 2, 1.0)]
