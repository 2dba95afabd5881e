import pytest
from pyspark.sql import functions as F

from lossledger.llm import sieve


@pytest.mark.parametrize(
    ("max_bitmaps", "most_caught"), [(sieve.MAX_BITMAPS, 22_000), (1, 45_000)]
)
def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch, max_bitmaps, most_caught
):
    monkeypatch.setattr(sieve, "MAX_BITMAPS", max_bitmaps)
    df = spark.range(70_000).withColumn("key", F.xxhash64("id"))
    candidate_ids, unmatched_ids = (
        split_df.toArrow()["id"].to_pylist()
        for split_df in sieve.split_by_bloom_filter(df, df.filter("id < 20000"))
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(70_000))
    assert min(unmatched_ids) >= 20_000 and len(candidate_ids) < most_caught
