import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lossledger.llm.bin_packing import (
    best_fit_decreasing,
    find_balanced_capacity,
    rebalance_bins,
)
from lossledger.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    documents,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import to_multiset, collect_multiset

SIZES = st.lists(st.integers(1, 60), max_size=120)


def reference_best_fit(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [items for items in bins if sum(items) + size <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def get_shard_sizes(manifest):
    """Assert that each shard's slots are contiguous from zero and return the shard sizes in bytes."""
    shards = defaultdict(list)
    for row in manifest:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return [sum(row.size for row in shards[shard]) for shard in range(len(shards))]


@settings(database=None, deadline=None)
@given(SIZES, st.integers(1, 150))
def test_run_length_packing_matches_item_by_item_best_fit(sizes, capacity):
    bins = defaultdict(list)
    for run in best_fit_decreasing(list(Counter(sizes).items()), capacity):
        bins[run.shard] += [run.size] * (run.last - run.first + 1)
    assert bins == dict(enumerate(reference_best_fit(sizes, capacity)))


@settings(database=None, deadline=None)
@given(SIZES, st.integers(1, 12))
def test_balanced_capacity_fits_within_requested_bin_count(sizes, num_bins):
    assert (
        len(
            reference_best_fit(
                sizes, find_balanced_capacity(list(Counter(sizes).items()), num_bins)
            )
        )
        <= num_bins
    )


@settings(database=None, deadline=None)
@given(SIZES, st.integers(1, 12))
def test_rebalanced_bins_are_locally_optimal(sizes, num_bins):
    histogram = list(Counter(sizes).items())
    bins = [[] for _ in range(num_bins)]
    assigned_items = []
    for size, first, last, shard in rebalance_bins(
        best_fit_decreasing(histogram, find_balanced_capacity(histogram, num_bins)),
        num_bins,
    ):
        bins[shard] += [size] * (last - first + 1)
        assigned_items += [(size, index) for index in range(first, last + 1)]
    assert sorted(assigned_items) == sorted(
        (size, index) for size, count in histogram for index in range(count)
    )
    assert all(
        sum(items) - min(items) <= min(map(sum, bins)) for items in bins if items
    )


@pytest.mark.parametrize(("count", "rows_per_shard"), [(100, {4, 5}), (1000, {41, 42})])
def test_equal_size_texts_are_distributed_evenly(spark, count, rows_per_shard):
    manifest = assign_shards(
        documents(spark, [f"{n:04}" for n in range(count)]), shards=24
    ).collect()
    assert (
        len(get_shard_sizes(manifest)) == 24
        and {shard_size // 12 for shard_size in get_shard_sizes(manifest)}
        == rows_per_shard
    )


@pytest.mark.parametrize(
    ("size_bits", "expected"), [(None, [16_384]), (13, [8_193, 8_191])]
)
def test_sizes_are_exact_unless_size_bits_is_set(spark, size_bits, expected):
    docs = documents(spark, ["a" * 8_185, "b" * 8_183])
    assert (
        get_shard_sizes(
            assign_shards(docs, capacity=16_384, size_bits=size_bits).collect()
        )
        == expected
    )


def test_search_tree_stays_balanced_when_bins_are_inserted_in_order():
    runs = best_fit_decreasing([(size, 1) for size in range(50_001, 70_001)], 100_000)
    assert [run.shard for run in runs] == list(range(20_000))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [prose(seed % 700, rng.choice([3, 20, 45])) for seed in range(1200)] + [
        f"{n:04}" for n in range(900)
    ]


def test_fixed_capacity_shards_match_reference_best_fit(spark, texts):
    manifest = assign_shards(documents(spark, texts), capacity=5000).collect()
    group_sizes = [
        (len(text.encode()) + 8) * count for text, count in Counter(texts).items()
    ]
    assert get_shard_sizes(manifest) == list(
        map(sum, reference_best_fit(group_sizes, 5000))
    )
    assert len({(texts[row.doc_id], row.shard) for row in manifest}) == len(group_sizes)


def test_oversized_group_gets_own_shard_and_others_stay_balanced(
    spark, texts, configure
):
    docs = documents(spark, texts + ["copy " * 40] * 1000)
    manifest = assign_shards(docs, shards=24).collect()
    largest_size, *other_sizes = get_shard_sizes(manifest)
    assert (
        largest_size == 208_000
        and len(other_sizes) == 23
        and min(other_sizes) > 0.97 * max(other_sizes)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert collect_multiset(
        assign_shards(docs.repartition(5), shards=24)
    ) == to_multiset(manifest)


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "id in use"),
        *[(40, "twice")] * 2,
    ]
    docs = with_clashing_columns(table(spark, rows), "slot")
    manifest_df = assign_shards(docs, shards=24)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]
    assert collect_multiset(manifest_df, "doc_id", "size", "text_crc32") == to_multiset(
        expected
    )
    assert len(get_shard_sizes(manifest_df.collect())) == len(
        {data for _, data in encoded}
    )

    write_shards(docs, manifest_df, str(tmp_path / "shards"), rows_per_part=1)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_multiset(written_df, "doc_id", "text") == to_multiset(
        rows
    ) and clashing_columns_preserved(written_df.collect())
    assert collect_multiset(written_df, "doc_id", "shard", "slot") == collect_multiset(
        manifest_df, "doc_id", "shard", "slot"
    )


def test_custom_group_column_colocates_rows(spark):
    docs = table(
        spark,
        [(n, "x" * n, n % 3 or None) for n in range(30)],
        "doc_id long, text string, family long",
    )
    assert (
        len(
            {
                (row.doc_id % 3, row.shard)
                for row in assign_shards(docs, shards=8, group="family").collect()
            }
        )
        == 3
    )


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(documents(spark, []), shards=24).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), shards=2, capacity=10)
