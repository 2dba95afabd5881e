import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lossledger.llm import stripes
from lossledger.llm.collocations import compute_cohesion, find_collocations
from lossledger.storage import Scratch
from tests.llm.support import EDGE_CASE_TEXTS, prose, table, with_clashing_columns
from tests.support import to_multiset, collect_multiset

SCHEMA = "lang string, text string"


def reference_collocations(rows, max_words, min_count):
    ngram_counts, word_totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            word_totals[lang] += len(words)
            for n in range(1, max_words + 1):
                ngram_counts.update(
                    (lang, words[i : i + n]) for i in range(len(words) - n + 1)
                )
    candidates = {
        key: count
        for key, count in ngram_counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 2 * count >= ngram_counts[lang, words[start:end]]
    }
    for (lang, words), count in candidates.items():
        split_counts = [
            (ngram_counts[lang, words[:split]], ngram_counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        scores = [10**6 * count**2 // (left * right) for left, right in split_counts]
        if (lang, words) not in subsumed:
            yield lang, " ".join(words), count, *split_counts[
                scores.index(min(scores))
            ], word_totals[lang], min(scores)


def make_corpus():
    rng = random.Random(0)
    fragments = [
        "New York",
        "new york City",
        "of the",
        "a a a a",
        "É",
        "x y",
        *"b c d e f g . , ! \r \x0b \t".split(" "),
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *map(prose, range(40)),
        *["ends without a stop", "starts anew"] * 30,
        "...",
        "?",
    ]
    return [(rng.choice(["en", "en", "de", "und", None, ""]), text) for text in texts]


@pytest.mark.parametrize(("max_words", "min_count"), [(3, 10), (2, 1), (4, 3)])
def test_collocations_match_brute_force(spark, max_words, min_count):
    docs_df = with_clashing_columns(
        table(spark, make_corpus(), SCHEMA), "phrase", "count", "prefix", "score"
    )
    result_df = find_collocations(docs_df, max_words=max_words, min_count=min_count)
    assert collect_multiset(result_df) == to_multiset(
        reference_collocations(make_corpus(), max_words, min_count)
    )


def test_results_unchanged_with_small_buffers_saturated_sieve_and_salted_joins(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(stripes, "WORDS_AT_ONCE", 500)
    monkeypatch.setattr(stripes, "CHUNK_BYTES", 1000)
    monkeypatch.setattr(stripes, "MAX_SIEVE_BITS", 1 << 15)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = find_collocations(table(spark, make_corpus(), SCHEMA), min_count=2)
    assert collect_multiset(result_df) == to_multiset(
        reference_collocations(make_corpus(), 3, 2)
    )


def test_drops_phrases_subsumed_by_longer_collocations(spark):
    # "san jose ca" accounts for half of "san jose", which is dropped, but just under half of "jose ca", which is kept.
    rows = [("en", "San Jose CA." * 10 + "san jose;" * 10 + "jose\tca\n" * 11)]
    assert collect_multiset(
        find_collocations(table(spark, rows, SCHEMA))
    ) == to_multiset(
        [
            ("en", "jose ca", 21, 31, 21, 72, 677_419),
            ("en", "san jose ca", 10, 20, 21, 72, 238_095),
        ]
    )


def test_hot_prefix_stripe_is_sharded(spark):
    texts_df = spark.range(6000).select(
        F.lit("en").alias("lang"), F.format_string("the w%d", F.col("id") % 600)
    )
    with Scratch(spark, "test") as scratch:
        _, word_stripes_df = stripes.build_merged_stripes(
            texts_df.toDF("lang", "text"), 2, 10, scratch
        )
        shards = word_stripes_df.filter("prefix = 'the'").collect()
    assert (
        sum(shard.total for shard in shards) == 6000
        and max(shard.total for shard in shards) < 600
    )
    assert Counter(word for shard in shards for word in shard.extensions) == {
        f"w{n}": 1 for n in range(600)
    }


def test_scores_are_exact_beyond_64_bits(spark):
    big = 10**15 + 37
    rows = [
        (big, big, big),
        (big, big, big + 1),
        (big, 9 * big, 7 * big + 3),
        (10, big, big),
    ]
    scored_df = table(spark, rows, "a long, l long, r long").withColumn(
        "score", compute_cohesion(*map(F.col, "alr"))
    )
    assert collect_multiset(scored_df) == to_multiset(
        (a, left, right, 10**6 * a * a // (left * right)) for a, left, right in rows
    )


def test_texts_without_words_return_no_rows(spark):
    assert (
        find_collocations(
            table(spark, [("en", None), (None, ""), ("de", " . ")], SCHEMA)
        ).collect()
        == []
    )
