import random
import re
from itertools import combinations

import pytest
import xxhash

from lossledger.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from lossledger.llm.trie_join import find_near_duplicate_edges
from lossledger.storage import Scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    documents,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import to_multiset, collect_multiset

MASK = (1 << 64) - 1


def signed(value):
    return value - (value >> 63 << 64)


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_near_pairs(fingerprints, distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & MASK).bit_count() <= distance
    ]


def collect_trie_links(spark, fingerprints, distance, subtrie_size):
    with Scratch(spark, "trie") as scratch:
        return find_near_duplicate_edges(
            table(spark, zip(fingerprints), "fingerprint long"),
            distance,
            scratch,
            subtrie_size,
        ).collect()


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def test_fingerprints_match_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "a b c a b c a b", prose(1), "ab " * 70_000]
    result_df = documents(spark, texts).select("doc_id", simhash())
    assert collect_multiset(result_df) == to_multiset(
        enumerate(map(plain_simhash, texts))
    )


@pytest.mark.parametrize(
    ("distance", "subtrie_size"), [(3, 4096), (3, 60), (0, 300), (6, 300)]
)
def test_trie_join_components_match_all_pairs_comparison(spark, distance, subtrie_size):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [0, MASK, 1 << 63, *(rng.getrandbits(64) for _ in range(250))]
    fingerprints = {
        flip_random_bits(centre, num_bits)
        for centre in centres
        for num_bits in (0, distance, distance + 1, 2)
    }
    fingerprints |= {
        flip_random_bits(centres[-1], rng.randint(1, 7)) for _ in range(400)
    }
    fingerprints = sorted(map(signed, fingerprints))
    edges = collect_trie_links(spark, fingerprints, distance, subtrie_size)
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, reference_near_pairs(fingerprints, distance)
    )


def test_dense_cluster_produces_few_edges(spark):
    edges = collect_trie_links(spark, range(2048), 3, 4096)
    assert (
        len(edges) < 2 * 2048
        and len(connected_components(range(2048), edges)[0]) == 2048
    )


@pytest.fixture(scope="module")
def rows():
    originals = [prose(seed, 1500) for seed in range(6)]
    near_duplicates = [
        f"{text} and {word} more" for text in originals[:4] for word in ("one", "two")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *near_duplicates,
        originals[5].upper().replace("É", "é"),
        *[originals[4]] * 30,
    ]
    return [
        *enumerate(texts, 10),
        (12, "id in use"),
        (None, "no id"),
        (None, originals[0]),
        *[(1, "twice")] * 2,
    ]


def expected_groups(rows):
    fingerprints = [plain_simhash(text) for _, text in rows]
    components = connected_components(
        fingerprints, reference_near_pairs(fingerprints, 3)
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fingerprint in zip(rows, fingerprints)
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_component_id_is_min_doc_id(spark, rows):
    expected = list(expected_groups(rows))
    assert len({fingerprint for _, fingerprint, _ in expected}) > len(
        {component_id for _, _, component_id in expected}
    )
    assert collect_multiset(
        near_duplicate_groups(with_clashing_columns(table(spark, rows), "fingerprint"))
    ) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group(spark, rows):
    deduplicated = drop_near_duplicates(
        with_clashing_columns(table(spark, rows))
    ).collect()
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected_groups(rows))
        if doc_id == component_id
    }
    assert to_multiset((row.doc_id, row.text) for row in deduplicated) == to_multiset(
        expected
    )
    assert clashing_columns_preserved(deduplicated)


def test_handles_skew_when_a_third_of_rows_are_duplicates(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = documents(
        spark, [prose(doc_id if doc_id % 3 else 0, 20) for doc_id in range(6000)]
    )
    expected = [(doc_id, doc_id if doc_id % 3 else 0) for doc_id in range(6000)]
    assert collect_multiset(
        near_duplicate_groups(docs.repartition(6)), "doc_id", "component_id"
    ) == to_multiset(expected)


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
