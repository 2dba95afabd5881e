import random
from collections import Counter
from datetime import date, timedelta

import pytest

from lossledger.functions.dates import DateWindow
from lossledger.learning import attempts, stamp_reader, texts
from lossledger.learning.classifier import Classifier
from lossledger.plans import learning
from tests.support import (
    COUNTRIES,
    at,
    to_multiset,
    bitmap,
    make_fact,
    item,
    listing,
    make_photo,
    collect_multiset,
)


def accuracy_and_majority_baseline(rows):
    labelled = [(row[1], row[2]) for row in rows if row[1] is not None]
    majority_count = max(Counter(label for label, _ in labelled).values())
    return sum(label == predicted for label, predicted in labelled) / len(
        labelled
    ), majority_count / len(labelled)


@pytest.mark.parametrize(
    ("job", "report", "at_least", "gain"),
    [
        (learning.predict_category, "category_accuracy", 0.75, 0.25),
        (learning.predict_producer, "producer_accuracy", 0.5, 0.25),
        (learning.predict_winning_attempt, "attempt_accuracy", 0.8, 0.2),
        (learning.learn_stamp_reader, "stamp_accuracy", 0.8, 0.5),
    ],
)
def test_held_out_accuracy_on_sample_archive(
    spark, data_dir, tmp_path, job, report, at_least, gain
):
    predictions_df = job(spark, str(data_dir / "sf0.1"), output=str(tmp_path))
    accuracy, baseline = accuracy_and_majority_baseline(predictions_df.collect())
    assert accuracy >= max(at_least, baseline + gain)
    assert spark.read.parquet(f"{tmp_path}/{report}.parquet").first()[
        1:
    ] == pytest.approx((accuracy, baseline))


def test_spelling_variants_do_not_leak_labels(spark, archive, tmp_path):
    link = ("a.jpg", "1")
    page = "".join(
        [
            f"<ul>{item('Q-1 tank', link)}</ul>",
            listing(*(item(f"T-{n} tank", link) for n in range(15))),
            listing(
                *(item(f"R-{n} radar", link) for n in range(15)), category="Radars"
            ),
            listing(
                *(item(name, link) for name in ("Zy-1 Sled", "ZY1 sled", "Zy 1 Sled")),
                category="Sledges",
            ),
        ]
    )
    source = archive(listing_pages=[(1, "u", at(0), page)])
    rows = learning.predict_category(spark, source, output=str(tmp_path)).collect()
    assert {row.predicted_key for row in rows} == {"tanks", "radars"}
    assert [row.predicted_key for row in rows if row.category_key is None] == ["tanks"]
    assert to_multiset(rows) == collect_multiset(
        learning.predict_category(spark, source)
    )

    new_names_df = spark.createDataFrame([("Zy-2 sled",)], "name string")
    saved_model = Classifier.load(f"{tmp_path}/category_model")
    assert (
        texts.classify_texts(saved_model, new_names_df, "name").first().predicted
        == "sledges"
    )


def test_predictions_are_null_without_training_labels(spark, archive, tmp_path):
    source = archive(
        listing_pages=[
            (1, "u", at(0), listing(item("T-1", ("a.jpg", "1"), flag="none")))
        ]
    )
    assert learning.predict_producer(spark, source, output=str(tmp_path)).collect() == [
        ("T-1", None, None, None)
    ]
    assert Classifier.load(f"{tmp_path}/producer_model").pipeline is None


def test_outcome_model_is_accurate_and_robust_to_typos(spark, data_dir, tmp_path):
    rows = learning.predict_outcome(
        spark, str(data_dir / "sf0.01"), output=str(tmp_path)
    ).collect()
    assert accuracy_and_majority_baseline(rows)[0] >= 0.9
    # Synthetic labels with deliberate typos.
    typo_cases = {
        "3, destroied": "Destroyed",
        "3, DESTROIED": "Destroyed",
        "1 and 2, burnd": "Destroyed",
        "9, capptured": "Captured",
        "4, abandned": "Abandoned",
        "damagd": "Damaged",
        "12, scutled": "Sunk",
    }
    labels_df = spark.createDataFrame(
        [(label,) for label in typo_cases], "label string"
    )
    scored_df = texts.classify_texts(
        Classifier.load(f"{tmp_path}/outcome_model"), labels_df, "label"
    )
    assert dict(scored_df.select("label", "predicted").collect()) == typo_cases


def test_saved_picture_models_score_new_pictures(spark, archive, tmp_path):
    stamp_colours = {1: (0, 0, 0), 2: (255, 255, 255)}
    days = [date(2022, 3, 1) + timedelta(7 * n) for n in range(40)]
    files = [
        (
            str(n),
            bitmap(make_photo(n, f"{day:%d.%m.%Y}", stamp_colours[1 + n % 2])),
            day,
        )
        for n, day in enumerate(days)
    ]
    source = archive(
        picture_files=[
            *files,
            ("dot", bitmap(make_photo(0)[:1, :1]), None),
            ("broken", None, days[0]),
        ],
        ocr_texts=[(str(n), 1 + n % 2, at(0), "1.4.22") for n in range(40)],
    )
    predictions_df = learning.predict_winning_attempt(
        spark, source, output=str(tmp_path)
    )
    assert ("dot", None) in collect_multiset(predictions_df, "url", "attempt")
    stamp_dates_df = learning.learn_stamp_reader(spark, source, output=str(tmp_path))
    assert collect_multiset(stamp_dates_df) == to_multiset(
        [("dot", None, None), *((str(n), day, day) for n, day in enumerate(days))]
    )

    photos = {
        "white": make_photo(98, "2022.09.18", stamp_colours[2]),
        "too early": make_photo(99, "01.01.2022"),
    }
    unseen_df = spark.createDataFrame(
        [(url, bitmap(photo)) for url, photo in photos.items()],
        "url string, content binary",
    )
    scored_df = attempts.predict_attempts(
        Classifier.load(f"{tmp_path}/attempt_model"), unseen_df
    )
    assert dict(scored_df.collect()) == {"white": 2, "too early": 1}
    predicted_dates_df = stamp_reader.predict_stamp_dates(
        spark.read.parquet(f"{tmp_path}/stamp_reader.parquet"), unseen_df, DateWindow()
    )
    assert dict(predicted_dates_df.collect()) == {
        "white": date(2022, 9, 18),
        "too early": None,
    }


def test_forecast_is_comparable_to_baseline_without_lookahead_leakage(
    spark, archive, tmp_path
):
    rng, cutoff = random.Random(9), date(2022, 11, 30)
    days = [cutoff + timedelta(offset) for offset in range(-200, 15)]
    rows = [
        make_fact(event_date=day)
        for day in days
        for _ in range(rng.choice([60, *range(5, 25)]))
    ]
    rows.append(make_fact(impacted_side_id=2, event_date=days[-1]))
    source = archive(daily_losses_log=rows, countries_orgs=COUNTRIES)
    forecasts_df = learning.forecast_daily_losses(spark, source, output=str(tmp_path))

    assert collect_multiset(forecasts_df, "day") == {(day,): 2 for day in days[-14:]}
    assert all(
        0 <= row.low <= row.forecast <= row.high for row in forecasts_df.collect()
    )
    for metrics in spark.read.parquet(f"{tmp_path}/forecast_errors.parquet").collect():
        assert metrics.forecast_error <= 1.25 * metrics.baseline_error
        assert metrics.coverage >= 0.6

    source_with_spike = archive(
        daily_losses_log=[*rows, *[make_fact(event_date=days[-14])] * 500],
        countries_orgs=COUNTRIES,
    )
    assert collect_multiset(
        learning.forecast_daily_losses(spark, source_with_spike).drop("actual")
    ) == collect_multiset(forecasts_df.drop("actual"))


@pytest.mark.parametrize("labels", [10, 1000])
def test_feature_count_is_independent_of_label_count(spark, labels):
    training_df = spark.range(labels, numPartitions=1).selectExpr(
        "string(id) AS target", "array(string(id)) AS grams"
    )
    naive_bayes_model = Classifier.fit(training_df, texts.text_stages).pipeline.stages[
        1
    ]
    assert (naive_bayes_model.numClasses, naive_bayes_model.numFeatures) == (
        labels,
        texts.NUM_HASH_FEATURES,
    )
