import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lossledger.llm.isolation_forest import compute_anomaly_scores, fit_forest
from lossledger.llm.quality_classifier import fit_knn_model, embed_texts, score_quality
from lossledger.llm.quality_rules import (
    drop_low_quality,
    fit_on_documents,
    fit_quality_rules,
    apply_quality_rules,
    add_text_statistics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    documents,
    junk,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import to_multiset, collect_multiset

LABELS_SCHEMA = "doc_id long, quality int"
IS_GOOD = [doc_id % 5 != 0 for doc_id in range(600)]
TEXTS = [
    (prose if is_good else junk)(doc_id, 30 + doc_id % 200)
    for doc_id, is_good in enumerate(IS_GOOD)
]
HOLDOUT_IDS = range(300, 600)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, TEXTS[1]),
    (1, TEXTS[5]),
    *[(20, TEXTS[2])] * 2,
]


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_labels = [(None, 1), (1, None), (2, 7), (3, 1), (5, 1), (9999, 0)]
    return table(
        spark,
        [*((doc_id, int(IS_GOOD[doc_id])) for doc_id in range(300)), *edge_case_labels],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def rules(spark, labels):
    return fit_quality_rules(add_text_statistics(documents(spark, TEXTS)), labels)


@pytest.fixture(scope="module")
def model(spark, labels):
    return fit_knn_model(
        with_clashing_columns(
            table(spark, [*enumerate(TEXTS), (4, TEXTS[4])]), "label"
        ),
        labels,
    )


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize(
    "texts",
    [
        [
            *EDGE_CASE_TEXTS,
            *TEXTS[:40],
            "a\na\r\n \n \na\na ",
            "a a a a a a",
            "a a a a a",
        ],
        [None, ""],
    ],
)
def test_text_statistics_match_reference_implementation(spark, texts):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts * 2)
    ]
    assert collect_multiset(
        add_text_statistics(documents(spark, texts * 2)), *columns
    ) == to_multiset(expected)


def test_base_rules_at_threshold_boundaries(spark, rules):
    def make_filler(num_words):
        return " ".join(f"w{i}" for i in range(num_words))

    texts = [
        make_filler(9),
        make_filler(10),
        f"a b c d e {make_filler(40)} a b c d e",
        f"a b c d e {make_filler(39)} a b c d e",
    ]
    result_df = apply_quality_rules(
        add_text_statistics(documents(spark, texts)), rules
    ).sort("doc_id")
    assert [row.base_failed for row in result_df.collect()] == [
        True,
        False,
        False,
        True,
    ]


def test_anomaly_score_increases_with_distance_from_training_data():
    sample = np.column_stack(
        [np.random.default_rng(0).normal(0.3, 0.02, 500), np.zeros(500)]
    )
    forest = fit_forest(sample, trees=100, points_per_tree=256, depth=8, seed=0)
    scores = compute_anomaly_scores(
        forest, np.array([[0.3, 0], [0.3, 0.001], [0.3, 0.2], [0.3, 0.9], [1, 1]])
    )
    assert list(scores) == sorted(scores) and scores[1] < 0.2 and scores[3] > 0.7


def test_path_lengths_match_recursive_tree_traversal():
    rng = np.random.default_rng(0)
    sample = rng.beta(2, 8, (64, 3))
    points = rng.random((30, 3))
    forest = fit_forest(sample, trees=7, points_per_tree=64, depth=5, seed=0)

    def average_path_length(num_samples):
        return 2 * sum(1 / k for k in range(2, num_samples + 2))

    def path_length(tree, point, node=1, node_samples=sample):
        if not len(node_samples) or node >= 32:
            return average_path_length(len(node_samples))
        feature = forest.features[tree, node]
        split_value = forest.cuts[tree, node]
        is_right = point[feature] > split_value
        return 1 + path_length(
            tree,
            point,
            2 * node + is_right,
            node_samples[(node_samples[:, feature] > split_value) == is_right],
        )

    expected = [
        1
        - np.mean([path_length(tree, point) for tree in range(7)])
        / (5 + average_path_length(64))
        for point in points
    ]
    assert compute_anomaly_scores(forest, points) == pytest.approx(expected, abs=1e-6)


def test_threshold_minimises_misclassifications_within_false_rejection_limit(spark):
    noisy_labels = [
        (doc_id, int(is_good != (doc_id % 17 == 0)))
        for doc_id, is_good in enumerate(IS_GOOD)
    ]
    stats_df = add_text_statistics(documents(spark, TEXTS))
    labels_df = table(spark, noisy_labels, LABELS_SCHEMA)
    rules = fit_quality_rules(stats_df, labels_df, max_good_rejected=0.02)
    rows = (
        apply_quality_rules(stats_df, rules)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
        .collect()
    )
    scores = np.array([row.anomaly for row in rows])
    is_good = np.array([row.quality == 1 for row in rows])
    allowed_thresholds = [
        threshold
        for threshold in (*scores, math.inf)
        if (scores[is_good] >= threshold).mean() <= 0.02
    ]
    min_errors = min(
        ((scores < threshold) != is_good).sum() for threshold in allowed_thresholds
    )
    assert (
        ((scores < rules.threshold) != is_good).sum() == min_errors < (~is_good).sum()
    )


def test_forest_scores_extreme_word_length_as_most_anomalous(spark):
    texts = [
        " ".join(f"{n:w>{length}}" for n in range(200))
        for length in (*range(36, 45), 400)
    ]
    stats_df = add_text_statistics(documents(spark, texts))
    rules = fit_quality_rules(
        stats_df, table(spark, [(doc_id, 1) for doc_id in range(9)], LABELS_SCHEMA)
    )
    *inlier_scores, outlier_score = (
        row.anomaly
        for row in apply_quality_rules(stats_df, rules).sort("doc_id").collect()
    )
    assert outlier_score > max(inlier_scores)


def test_forest_rejects_holdout_junk_and_keeps_prose(spark, rules):
    retained_ids = {
        row.doc_id for row in drop_low_quality(documents(spark, TEXTS), rules).collect()
    }
    assert [
        doc_id for doc_id in HOLDOUT_IDS if (doc_id in retained_ids) != IS_GOOD[doc_id]
    ] == []


def test_fit_on_documents_matches_fit_on_precomputed_statistics(spark, labels, rules):
    fitted_rules = fit_on_documents(
        with_clashing_columns(documents(spark, TEXTS)).repartition(5), labels
    )
    assert fitted_rules.threshold == rules.threshold and all(
        map(np.array_equal, fitted_rules.forest, rules.forest)
    )


def test_rules_filter_edge_case_rows_by_text(spark, rules):
    result = drop_low_quality(
        with_clashing_columns(table(spark, EDGE_CASE_ROWS), "kept", "n_words"), rules
    ).collect()
    assert to_multiset([row.doc_id] for row in result) == to_multiset(
        [[8], [None], [20], [20]]
    )
    assert clashing_columns_preserved(result) and (
        result[0].kept,
        result[0].n_words,
    ) == ("kept", "n_words")
    assert drop_low_quality(documents(spark, []), rules).collect() == []


@pytest.mark.parametrize("known", [[], [(0, 0)], [(1, 1)]])
def test_only_base_rules_apply_when_a_label_class_is_missing(spark, known):
    stats_df = add_text_statistics(documents(spark, [*TEXTS[:2], "short"]))
    rules = fit_quality_rules(stats_df, table(spark, known, LABELS_SCHEMA))
    assert rules.threshold == math.inf
    assert collect_multiset(
        apply_quality_rules(stats_df, rules), "doc_id", "kept"
    ) == to_multiset([(0, True), (1, True), (2, False)])


def test_knn_predicts_holdout_labels(spark, model):
    scores = dict(
        score_quality(documents(spark, TEXTS), model)
        .select("doc_id", "score")
        .collect()
    )
    assert len(model.labels) == 300
    assert (
        np.mean([(scores[doc_id] >= 0.5) == IS_GOOD[doc_id] for doc_id in HOLDOUT_IDS])
        >= 0.98
    )


def test_knn_scores_match_brute_force_search(spark, model):
    relabelled_model = model._replace(labels=np.arange(300) % 2.0)
    texts = TEXTS[300:]
    expected = []
    for vector in embed_texts(
        relabelled_model, pa.array([text.encode() for text in texts])
    ):
        nearest = sorted(
            (
                (float(vector @ other), label)
                for other, label in zip(
                    relabelled_model.vectors, relabelled_model.labels
                )
            )
        )[-7:]
        expected.append(
            sum(cosine * label for cosine, label in nearest)
            / sum(cosine for cosine, _ in nearest)
        )
    scored_df = score_quality(
        documents(spark, texts).coalesce(1), relabelled_model, neighbours=7
    ).sort("doc_id")
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-8
    )


def test_knn_includes_tied_neighbours_and_caps_training_rows(spark, labels):
    duplicates_df = documents(spark, [TEXTS[1]] * 4)
    tied_model = fit_knn_model(
        duplicates_df, table(spark, [(0, 0), (1, 1), (2, 1), (3, 1)], LABELS_SCHEMA)
    )
    assert {
        row.score
        for row in score_quality(duplicates_df, tied_model, neighbours=1).collect()
    } == {0.75}
    assert (
        len(
            fit_knn_model(documents(spark, TEXTS), labels, max_training_rows=20).vectors
        )
        == 20
    )


def test_knn_scores_edge_case_rows(spark, model, labels):
    scored = score_quality(
        with_clashing_columns(table(spark, EDGE_CASE_ROWS), "score"), model
    ).collect()
    assert (
        len(scored) == len(EDGE_CASE_ROWS)
        and clashing_columns_preserved(scored)
        and all(0 <= row.score <= 1 for row in scored)
    )
    assert [row.score for row in scored if not (row.text or "").strip()] == [0.8] * 3
    assert score_quality(documents(spark, []), model).collect() == []
    untrained_model = fit_knn_model(documents(spark, []), labels)
    assert (
        score_quality(documents(spark, ["any text"]), untrained_model).first().score
        == 0.5
    )
    blank_text_model = fit_knn_model(documents(spark, [None, "", " ", ""]), labels)
    assert (
        score_quality(documents(spark, ["any text"]), blank_text_model).first().score
        == 0.75
    )
