"""Collocation mining: finding phrases whose words rarely occur apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossledger.llm.stripes import explode_phrases, build_merged_stripes
from lossledger.operators.skew import broadcast_or_salt, top_k_per_group
from lossledger.storage import Scratch, stage

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
_BUCKETS_PER_DOUBLING = 32


def find_collocations(
    docs: DataFrame,
    *,
    max_words: int = 3,
    min_count: int = 10,
    subsumed_percent: int = 50,
) -> DataFrame:
    """Score every ``phrase`` of 2 to ``max_words`` words that occurs at least ``min_count`` times in a ``lang``.

    Texts are lowercased (A-Z only), split into segments on ``.,;:!?`` and line breaks, and tokenized on spaces
    and tabs. ``count`` is the number of occurrences of a phrase within segments, including overlaps, and
    ``n_words`` is the language's total word count. ``score`` is the minimum of :func:`compute_cohesion` over all
    two-way splits of the phrase, and ``left_count`` and ``right_count`` come from the first split with that score.
    A phrase is dropped as subsumed if a longer phrase containing it has at least ``subsumed_percent`` percent of
    its count, even if the longer phrase is itself dropped.

    A null ``lang`` is treated as ``und``. Null and empty texts contribute no words, long texts are not truncated,
    and rows are not deduplicated. Extra columns are ignored, and empty input returns no rows. ``docs`` is scanned
    ``max_words`` times, and the text column is never shuffled.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("phrases need two words or more, and a positive count")
    texts = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text"
    ).filter(F.col("text") != "")
    with Scratch(docs.sparkSession, "collocations") as scratch:
        unigram_stripes, *ngram_stripes = build_merged_stripes(
            texts, max_words, min_count, scratch
        )
        stripes = reduce(DataFrame.union, ngram_stripes)
        prefixes = stripes.groupBy(_phrase_key("prefix").alias("key")).agg(
            F.sum("total").alias("total"),
            F.max(F.array_max(F.map_values("extensions"))).alias("longer"),
        )
        prefixes = scratch.stage(
            prefixes.filter(F.col("total") >= min_count), "prefixes"
        )
        phrases = _drop_subsumed_phrases(
            explode_phrases(stripes), prefixes, subsumed_percent
        )
        scored = scratch.stage(
            _find_weakest_splits(scratch.stage(phrases, "phrases"), prefixes, scratch),
            "scored",
        )
        lang_totals = scratch.stage(
            unigram_stripes.groupBy("lang").agg(F.sum("total").alias("n_words")),
            "sizes",
        )
        result = broadcast_or_salt(scored, lang_totals, "lang", "inner")
        return stage(
            result[
                "lang",
                "phrase",
                "count",
                "left_count",
                "right_count",
                "n_words",
                "score",
            ],
            "collocations",
        )


def select_top_collocations(collocations: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` phrases per language, with a 1-based ``rank``.

    Rows are ordered by descending score, descending count, then phrase. A score histogram first prunes
    phrases that cannot reach the top ``k``, so only a few rows need sorting.
    """
    bucketed = collocations.withColumn(
        "grade", F.floor(_BUCKETS_PER_DOUBLING * F.log2(F.col("score") + 1))
    )
    rows_above = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("grade"))
    ) - F.col("count")
    top_buckets = (
        bucketed.groupBy("lang", "grade")
        .count()
        .withColumn("above", rows_above)
        .filter(F.col("above") < k)
    )
    thresholds = stage(
        top_buckets.groupBy("lang").agg(F.min("grade").alias("bar")), "bars"
    )
    candidates = broadcast_or_salt(bucketed, thresholds, "lang", "inner").filter(
        F.col("grade") >= F.col("bar")
    )
    top_k = top_k_per_group(
        candidates.drop("grade", "bar"),
        ["lang"],
        [F.desc("score"), F.desc("count"), "phrase"],
        k,
    )
    return top_k.select(
        "lang",
        F.col("position").cast("long").alias("rank"),
        *collocations.drop("lang").columns,
    )


def compute_cohesion(count: Column, left_count: Column, right_count: Column) -> Column:
    """Compute ``floor(SCORE_SCALE * count**2 / (left_count * right_count))``, exact for counts below 10**16."""
    count, left_count, right_count = (
        value.cast("decimal(19, 0)") for value in (count, left_count, right_count)
    )
    return F.call_function("div", count * count * SCORE_SCALE, left_count * right_count)


def _drop_subsumed_phrases(
    phrases: DataFrame, prefixes: DataFrame, subsumed_percent: int
) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least ``subsumed_percent`` percent of their count.

    The most frequent containing phrase is only one word longer, so it is enough to check right extensions
    (recorded in the phrase's stripe) and left extensions.
    """
    suffix = F.substr("phrase", F.instr("phrase", " ") + 1)
    left_exts = phrases.filter(F.col("prefix").contains(" ")).select(
        _phrase_key(suffix), "count"
    )
    max_counts = (
        prefixes["key", "longer"]
        .dropna()
        .union(left_exts)
        .groupBy("key")
        .agg(F.max("longer").alias("longer"))
    )
    is_subsumed = (_phrase_key("phrase") == F.col("key")) & (
        100 * F.col("longer") >= subsumed_percent * F.col("count")
    )
    return phrases.drop("prefix").join(max_counts, is_subsumed, "left_anti")


def _find_weakest_splits(
    phrases: DataFrame, prefixes: DataFrame, scratch: Scratch
) -> DataFrame:
    length = F.size(F.split("phrase", " "))
    split_pos = F.col("cut")
    splits = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
    for count_col, word_offset in (
        ("left_count", split_pos),
        ("right_count", split_pos - length),
    ):
        keyed = splits.withColumn(
            "key",
            _phrase_key(
                F.call_function(
                    "substring_index", F.col("phrase"), F.lit(" "), word_offset
                )
            ),
        )
        totals = prefixes.select("key", F.col("total").alias(count_col))
        splits = scratch.stage(
            broadcast_or_salt(keyed, totals, "key", "inner").drop("key"), count_col
        )
    score = compute_cohesion(F.col("count"), F.col("left_count"), F.col("right_count"))
    weakest_split = F.min(
        F.struct(score.alias("score"), split_pos, "left_count", "right_count")
    ).alias("weakest")
    return (
        splits.groupBy("lang", "phrase", "count")
        .agg(weakest_split)
        .select("lang", "phrase", "count", "weakest.*")
    )


def _phrase_key(phrase: Column | str) -> Column:
    """Build a join key from a phrase and its language. Phrases contain no newlines, so the key is unambiguous."""
    return F.concat_ws("\n", phrase, "lang")
