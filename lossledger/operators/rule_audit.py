"""Audit the correction rules: report how existing rules are used and suggest missing ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossledger.operators.entries import (
    RULE_TARGET,
    with_rule_target,
    with_matching_rules,
)
from lossledger.operators.history import get_latest_snapshots
from lossledger.operators.pages import ITEM_POSITION
from lossledger.operators.reconcile import with_surrogate_ids
from lossledger.operators.skew import lookup
from lossledger.schemas import column_types
from lossledger.storage import stage

_RULE_FIELDS = (
    "kind",
    "category",
    "model",
    "country",
    "link_original",
    "action_label",
    "new_label",
)


def rule_usage(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Report each rule's matched and changed link counts, duplicates, conflicts and status.

    Links are pre-aggregated by target and label, and rules by signature. Only the aggregates are
    joined, so a frequently cited link or a heavily duplicated rule cannot cause join fan-out.
    """
    annotated = with_rule_target(with_matching_rules(links, rules)).withColumns(
        {
            "label": F.lower("action_label"),
            "rule_id": F.coalesce("drop_rule", "patch.rule_id"),
        }
    )
    annotated = stage(
        annotated.select(
            "url", "fetched_at", "page_id", *RULE_TARGET, "label", "rule_id"
        ),
        "links",
    )
    signatures = with_rule_target(rules).select(
        "rule_id", "kind", _rule_signature().alias("meaning")
    )
    distinct_rules = signatures.dropna(subset="meaning").groupBy("meaning")
    distinct_rules = distinct_rules.agg(
        F.min("rule_id").alias("oldest"), F.count("*").alias("rules")
    )

    latest_pages = get_latest_snapshots(annotated).select(
        "page_id", F.lit(True).alias("now")
    )
    link_counts = lookup(annotated, latest_pages, "page_id").groupBy(
        F.struct(*RULE_TARGET).alias("target"), "label"
    )
    link_counts = link_counts.agg(
        F.count("*").alias("matched"), F.count("now").alias("matched_now")
    )
    matches = lookup(
        link_counts,
        distinct_rules.withColumn("target", F.col("meaning.target")),
        "target",
        "inner",
    )
    matches = stage(
        matches.filter(
            F.isnull("meaning.label") | (F.col("meaning.label") == F.col("label"))
        ),
        "matches",
    )
    sum_aggs = [
        F.sum(name).alias(name) for name in ("matched", "matched_now", "conflicts")
    ]
    match_stats = _with_conflict_count(matches).groupBy("meaning").agg(*sum_aggs)
    applied_counts = (
        annotated.dropna(subset="rule_id")
        .groupBy("rule_id")
        .agg(F.count("*").alias("applied"))
    )

    duplicate_of = F.when(F.col("oldest") < F.col("rule_id"), F.col("oldest"))
    status = (
        F.when(F.isnull("meaning"), "invalid")
        .when(duplicate_of.isNotNull(), "repeated")
        .when(F.col("conflicts") > 0, "conflict")
        .when(F.col("matched_now") == 0, "stale")
        .otherwise("active")
    )
    return (
        lookup(
            signatures, distinct_rules.join(match_stats, "meaning", "left"), "meaning"
        )
        .join(applied_counts, "rule_id", "left")
        .fillna(0, ["matched", "matched_now", "applied", "conflicts"])
        .withColumns({"duplicate_of": duplicate_of, "status": status})
        .select(
            "rule_id",
            "kind",
            "matched",
            "matched_now",
            "applied",
            "duplicate_of",
            "conflicts",
            "status",
        )
    )


def suggest_corrections(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Suggest rules for labels split across adjacent links, such as ``(1 and 2,`` and ``destroyed)``.

    The first link is dropped and the second is patched with the full label. Each suggestion has its number of
    ``splits``, its ``first_seen`` time, and the number of splits that ``rules`` does not yet fix (``unmended``).
    """
    label = F.col("action_label")
    is_head = label.endswith(",")
    is_tail = label.rlike("^[^0-9]")
    fragments = with_matching_rules(links.filter(is_head | is_tail), rules)
    item_window = Window.partitionBy(*ITEM_POSITION).orderBy("link_pos")
    previous_head = F.lag(
        F.when(is_head, F.struct("link_pos", "link_original", label, "drop_rule"))
    ).over(item_window)
    head = F.col("head")
    splits = fragments.withColumn("head", previous_head).filter(
        is_tail
        & (head["link_pos"] == F.col("link_pos") - 1)
        & (head["link_original"] != F.col("link_original"))
    )

    def build_rule(
        kind: str, link: Column, old_label: Column, new_label: Column, fixed_by: Column
    ) -> Column:
        values = {
            "kind": F.lit(kind),
            "link_original": link,
            "action_label": old_label,
            "new_label": new_label,
        }
        return F.struct(
            *(value.alias(name) for name, value in values.items()),
            fixed_by.isNull().alias("unmended"),
        )

    null_label = F.lit(None).cast("string")
    full_label = F.concat_ws(" ", head["action_label"], label)
    drop_rule = build_rule(
        "drop", head["link_original"], null_label, null_label, head["drop_rule"]
    )
    patch_rule = build_rule(
        "patch", F.col("link_original"), F.lower(label), full_label, F.col("patch")
    )
    item_columns = ("category", F.lower("model").alias("model"), "country")
    return (
        splits.select(
            *item_columns, "fetched_at", F.inline(F.array(drop_rule, patch_rule))
        )
        .groupBy(*_RULE_FIELDS)
        .agg(F.count("*"), F.min("fetched_at"), F.count_if("unmended"))
        .toDF(*_RULE_FIELDS, "splits", "first_seen", "unmended")
    )


def draft_rules(suggestions: DataFrame, rules: DataFrame) -> DataFrame:
    """Convert the suggestions that would fix at least one split into new ``correction_rules`` rows."""
    new_rules = suggestions.filter(F.col("unmended") > 0).withColumn(
        "rule", F.struct(*_RULE_FIELDS)
    )
    rules_with_ids = with_surrogate_ids(
        new_rules, "rule", rules.agg(F.max("rule_id")).first()[0] or 0
    )
    return rules_with_ids.withColumnRenamed("id", "rule_id").select(
        *column_types("correction_rules")
    )


def _rule_signature() -> Column:
    """Return a struct of the fields that determine a rule's effect, or null if the rule is invalid."""
    is_patch = (
        (F.col("kind") == "patch")
        & F.isnotnull("action_label")
        & F.isnotnull("new_label")
    )
    labels = {"label": F.lower("action_label"), "new_label": F.col("new_label")}
    signature = F.struct(
        F.struct(*RULE_TARGET).alias("target"),
        *(F.when(is_patch, value).alias(name) for name, value in labels.items()),
    )
    return F.when(
        ((F.col("kind") == "drop") | is_patch) & F.concat(*RULE_TARGET).isNotNull(),
        signature,
    )


def _with_conflict_count(matches: DataFrame) -> DataFrame:
    """Add the number of rules that match the same target and label but have a different signature.

    A drop rule can match several labels but a patch matches only one, so no conflict is double-counted.
    """
    totals = matches.groupBy("target", "label").agg(F.sum("rules").alias("all_rules"))
    return lookup(matches, totals, ["target", "label"]).withColumn(
        "conflicts", F.col("all_rules") - F.col("rules")
    )
