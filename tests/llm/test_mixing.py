import math
from collections import Counter
from functools import reduce
from itertools import accumulate, count
from struct import pack

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lossledger.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    table,
    with_clashing_columns,
)
from tests.support import to_multiset, collect_multiset

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def docs(spark):
    sources = ["web"] * 3600 + ["books"] * 400 + [None] * 100
    return table(
        spark,
        [(doc_id, "nine byte", source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )


def quantile(probability, mean):
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (p, mean)
        for p in (1e-9, 0.2, 0.5, 0.9, 0.999999)
        for mean in (1e-6, 0.3, 1.0, 7.5, 2000.0)
    ]
    df = table(spark, [*cases, (0.9, 0.0)], "p double, mean double")
    df = df.select("*", poisson_quantile(F.col("p"), F.col("mean")))
    assert collect_multiset(df) == to_multiset(
        [*((*case, quantile(*case)) for case in cases), (0.9, 0.0, 0)]
    )


def test_sampling_rates_use_explicit_weights_or_power_of_source_size(docs):
    explicit_rates_df = compute_sampling_rates(
        docs, {"web": 1, None: 3, "absent": 4}, epochs=2
    )
    expected = [
        ("web", 36000, 0.25, 20500 / 36000),
        ("books", 4000, 0, 0),
        (None, 1000, 0.75, 61.5),
    ]
    assert collect_multiset(explicit_rates_df.drop("rows")) == to_multiset(expected)
    sqrt_shares = collect_multiset(
        compute_sampling_rates(docs), "source", "target_share"
    )
    assert sqrt_shares == to_multiset([("web", 6 / 9), ("books", 2 / 9), (None, 1 / 9)])
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"web": -1})


def test_mix_meets_target_shares_and_is_globally_shuffled(docs):
    rows = mix_sources(docs, {"web": 1, "books": 1, None: 2}, epochs=4).collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"web": 4100, "books": 4100, None: 8200}, rel=0.05
    )
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert Counter(row.source for row in rows[:1000]) == pytest.approx(
        {"web": 250, "books": 250, None: 500}, rel=0.2
    )

    copy_counts = Counter(row.doc_id for row in rows)
    assert {(row.doc_id, row.copy) for row in rows} == {
        (doc_id, copy) for doc_id in copy_counts for copy in range(copy_counts[doc_id])
    }
    mean = 4100 / 3600
    histogram = Counter(copy_counts[doc_id] for doc_id in range(3600))
    for k in range(4):
        assert histogram[k] / 3600 == pytest.approx(
            math.exp(-mean) * mean**k / math.factorial(k), abs=0.025
        )


def test_mix_matches_reference_implementation(spark):
    def xxhash64(*parts):
        return reduce(lambda seed, part: xxh64_intdigest(part, seed), parts, 42)

    rows = [
        (n, "é" * (n % 7), "rare" if n == 5 else [None, "web", "web"][n % 3])
        for n in range(300)
    ]
    weights = {"web": 2, None: 1, "rare": 1}
    sizes = Counter()
    expected = []
    for _, text, source in rows:
        sizes[source] += len(text.encode()) + 1
    for doc_id, text, source in rows:
        row_hash = xxhash64(
            pack("<Q", xxhash64(pack("<q", doc_id), text.encode())), pack("<i", 7)
        )
        rate = weights[source] / 4 * 2 * sizes.total() / sizes[source]
        for copy in range(quantile((row_hash >> 11) / 2**53, rate)):
            expected.append(
                (
                    (xxhash64(pack("<Q", row_hash), pack("<q", copy)) >> 11) / 2**53,
                    doc_id,
                    copy,
                )
            )
    mixed_df = mix_sources(table(spark, rows, SCHEMA), weights, epochs=2, seed=7)
    assert mixed_df.select("shuffle_key", "doc_id", "copy").collect() == sorted(
        expected
    )


def test_sample_depends_on_seed_but_not_partitioning(docs, configure):
    baseline = mix_sources(docs).collect()
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert mix_sources(docs.repartition(5)).collect() == baseline
    assert mix_sources(docs, seed=1).collect() != baseline


def test_samples_edge_case_rows(spark):
    edge_case_rows = [
        (*row, None)
        for row in (*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(50, "twice")] * 2)
    ]
    rows = mix_sources(
        with_clashing_columns(table(spark, edge_case_rows, SCHEMA), "RATE"), epochs=20
    ).collect()
    assert {(row.doc_id, row.text, row.source) for row in rows} == set(edge_case_rows)
    assert set(Counter(row.copy for row in rows if row.doc_id == 50).values()) == {2}
    assert (
        clashing_columns_preserved(rows)
        and "RATE" not in rows[0]
        and rows[0].rate == pytest.approx(20)
    )


def test_empty_input_or_unmatched_weights_return_no_rows(spark, docs):
    assert mix_sources(table(spark, [], SCHEMA)).collect() == []
    assert mix_sources(docs, {"absent": 1}).collect() == []
