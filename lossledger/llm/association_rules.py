"""Mine token association rules that identify bad examples, and match them using an inverted index."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.operators.skew import broadcast_or_salt, get_shuffle_partitions
from lossledger.storage import Scratch, stage

_COUNT_DIGITS = 19


def mine_rules(
    examples_df: DataFrame,
    *,
    min_support: float = 0.005,
    min_count: int = 10,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine rules from examples with a unique ``key``, distinct ``tokens`` and a boolean ``bad`` label.

    A rule is a token set of any size. Its ``support`` is the number of bad examples containing all its tokens, and must
    reach both ``min_count`` and the ``min_support`` fraction of all examples. Its ``confidence`` is the fraction of
    matching examples that are bad. ``items`` lists its tokens, rarest first. Examples and tokens are not sampled.

    Supersets of other rules are pruned. A rule is also pruned if it misses the thresholds on the examples for which
    it is the best match: its metrics are inflated by overlap with better rules, and it would misclassify the rest.

    FP-growth runtime grows with the number of frequent itemsets. Two lossless optimisations reduce it: tokens that
    always co-occur are mined as one item, and tokens that already form a rule alone are excluded from larger itemsets.
    """
    with Scratch(examples_df.sparkSession, "mining") as scratch:
        examples_df, counts = scratch.stage_counting(
            examples_df["key", "tokens", "bad"], "examples", rows=F.lit(True)
        )
        min_support_count = max(1, min_count, math.ceil(min_support * counts["rows"]))
        is_strong = (F.col("support") >= min_support_count) & (
            F.col("confidence") >= min_confidence
        )
        tokens_df = scratch.stage(
            _find_frequent_tokens(examples_df, min_support_count), "tokens"
        )
        rules_df = tokens_df.filter(is_strong).select(
            F.array("token").alias("items"), "support", "confidence"
        )

        baskets_df, counts = scratch.stage_counting(
            _build_baskets(examples_df, tokens_df.filter(~is_strong)),
            "baskets",
            n=F.lit(True),
        )
        if counts["n"] >= min_support_count:
            candidates_df = scratch.stage(
                _mine_frequent_itemsets(
                    baskets_df, (min_support_count - 0.5) / counts["n"]
                ),
                "candidates",
            )
            multi_token_rules_df = scratch.stage(
                _add_confidence(candidates_df, examples_df).filter(is_strong), "strong"
            )
            rules_df = scratch.stage(
                rules_df.union(_prune_superset_rules(multi_token_rules_df)), "shortest"
            )

        support = F.count_if("bad")
        best_match_metrics = support.alias("support"), (support / F.count("*")).alias(
            "confidence"
        )
        validated_rules_df = (
            select_best_rules(examples_df, rules_df)
            .groupBy("items")
            .agg(*best_match_metrics)
            .filter(is_strong)
        )
        return stage(
            _expand_equivalent_tokens(
                rules_df.join(validated_rules_df, "items", "left_semi"), tokens_df
            ),
            "rules",
        )


def match_rules(rows: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each distinct row to every rule whose ``items`` are a subset of its ``tokens``, dropping ``tokens``.

    Tokens that appear in no rule are filtered out first. Rules are indexed by their rarest token,
    so a common token does not retrieve every rule containing it. If the rules are too large to broadcast,
    the join is salted to spread rows with common tokens across tasks.
    """
    passthrough_cols = [name for name in rows.columns if name != "tokens"]
    postings_df = rows.select(*passthrough_cols, F.explode("tokens").alias("token"))
    rule_tokens_df = rules_df.select(F.explode("items").alias("token")).distinct()
    rule_postings_df = broadcast_or_salt(
        postings_df, rule_tokens_df, "token", "left_semi"
    )
    probes_df = rule_postings_df.groupBy(*passthrough_cols).agg(
        F.collect_set("token").alias("tokens")
    )
    index_df = rules_df.withColumn("token", F.col("items")[0])
    candidates_df = broadcast_or_salt(
        probes_df.withColumn("token", F.explode("tokens")), index_df, "token", "inner"
    )
    remaining_items = F.slice("items", 2, F.size("items"))
    return candidates_df.filter(
        F.forall(remaining_items, lambda item: F.array_contains("tokens", item))
    ).drop("token", "tokens")


def select_best_rules(rows: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Keep each row's top :func:`match_rules` result, ranked by confidence, then support, then sorted items."""
    rule = F.struct(*rules_df.columns).alias("rule")
    sort_key = F.struct(
        -F.col("confidence"), -F.col("support"), F.sort_array("items"), rule
    )
    passthrough_cols = [name for name in rows.columns if name != "tokens"]
    return (
        match_rules(rows, rules_df)
        .groupBy(*passthrough_cols)
        .agg(F.min(sort_key).alias("best"))
        .select(*passthrough_cols, "best.rule.*")
    )


def _find_frequent_tokens(examples_df: DataFrame, min_support_count: int) -> DataFrame:
    """Group frequent tokens that always co-occur, returning a representative ``token``, ``members`` and metrics."""
    postings_df = examples_df.select("key", "bad", F.explode("tokens").alias("token"))
    count_aggs = F.count("*").alias("holders"), F.count_if("bad").alias("support")
    signatures = (F.bit_xor(F.xxhash64("key", F.lit(seed))) for seed in range(2))
    token_counts_df = postings_df.groupBy("token").agg(
        *count_aggs, F.array(*signatures).alias("signature")
    )
    equivalence_classes = token_counts_df.filter(
        F.col("support") >= min_support_count
    ).groupBy("holders", "support", "signature")
    representatives_df = equivalence_classes.agg(
        F.min("token").alias("token"), F.collect_list("token").alias("members")
    )
    return representatives_df.withColumn(
        "confidence", F.col("support") / F.col("holders")
    )


def _build_baskets(examples_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Build a basket of ``items`` for each bad example that contains at least two of the given tokens.

    Items are tokens prefixed with their zero-padded document frequency, so they sort rarest first.
    They are encoded as strings because FP-growth handles strings much faster than structs.
    """
    postings_df = examples_df.filter("bad").select(
        "key", F.explode("tokens").alias("token")
    )
    frequent_postings_df = broadcast_or_salt(
        postings_df, tokens_df.select("token", "holders"), "token", "inner"
    )
    item = F.concat(F.lpad("holders", _COUNT_DIGITS, "0"), "token")
    return (
        frequent_postings_df.groupBy("key")
        .agg(F.collect_list(item).alias("items"))
        .filter(F.size("items") > 1)
    )


def _mine_frequent_itemsets(baskets_df: DataFrame, min_support: float) -> DataFrame:
    itemsets_df = (
        FPGrowth(minSupport=min_support)
        .fit(_repartition_examples(baskets_df))
        .freqItemsets
    )
    tokens = F.transform(
        F.sort_array("items"), lambda item: F.substr(item, F.lit(_COUNT_DIGITS + 1))
    )
    return itemsets_df.filter(F.size("items") > 1).select(
        tokens.alias("items"), F.col("freq").alias("support")
    )


def _add_confidence(candidates_df: DataFrame, examples_df: DataFrame) -> DataFrame:
    good_examples_df = _repartition_examples(examples_df.filter(~F.col("bad")))
    false_positive_counts_df = (
        match_rules(good_examples_df, candidates_df.select("items"))
        .groupBy("items")
        .count()
    )
    confidence = F.col("support") / (F.col("support") + F.coalesce("count", F.lit(0)))
    return candidates_df.join(false_positive_counts_df, "items", "left").select(
        "items", "support", confidence.alias("confidence")
    )


def _repartition_examples(examples_df: DataFrame) -> DataFrame:
    """Repartition by key, since combining tokens costs far more per byte than Spark assumes when sizing scan tasks."""
    return examples_df.repartition(get_shuffle_partitions(examples_df), "key")


def _prune_superset_rules(rules_df: DataFrame) -> DataFrame:
    subset_matches_df = match_rules(
        rules_df.select(F.col("items").alias("key"), F.col("items").alias("tokens")),
        rules_df,
    )
    supersets_df = subset_matches_df.filter(F.size("items") < F.size("key")).select(
        F.col("key").alias("items")
    )
    return rules_df.join(supersets_df, "items", "left_anti")


def _expand_equivalent_tokens(rules_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of its tokens' equivalence classes."""

    def extend_combinations(acc: Column, members: Column) -> Column:
        return F.flatten(
            F.transform(
                acc,
                lambda prefix: F.transform(
                    members, lambda member: F.array_append(prefix, member)
                ),
            )
        )

    rule_items_df = rules_df.select("*", F.posexplode("items").alias("place", "token"))
    rule_items_df = rule_items_df.join(tokens_df.select("token", "members"), "token")
    rule_classes_df = rule_items_df.groupBy(*rules_df.columns).agg(
        F.sort_array(F.collect_list(F.struct("place", "members"))).alias("of")
    )
    combinations = F.aggregate(
        "of.members",
        F.array(F.array()).cast("array<array<string>>"),
        extend_combinations,
    )
    return rule_classes_df.select(
        F.explode(combinations).alias("items"), "support", "confidence"
    )
