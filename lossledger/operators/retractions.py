"""Find facts that were loaded before a drop rule marked their entry as a page error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.operators.entries import with_matching_rules
from lossledger.operators.skew import broadcast_or_salt, lookup
from lossledger.operators.star import (
    StarSchema,
    StarSchemaView,
    entry_key,
    get_keyed_facts,
)

_LINK_COLUMN = "source_link_original"
# Facts that match on these columns have the same key and link, so they are retracted together or not at all.
_IDENTITY_COLUMNS = (
    "impacted_side_id",
    "equipment_category",
    "equipment_type",
    "impact_type",
    _LINK_COLUMN,
)


def dropped_entries(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``entry_key`` and exact link whose occurrences are all dropped, with the lowest ``rule_id``.

    A key is kept if any of its spellings matches no drop rule. Only links referenced by a drop rule are aggregated.
    """
    drop_rules = rules.filter(F.col("kind") == "drop")
    candidates = lookup(
        links,
        drop_rules.select("link_original").distinct(),
        "link_original",
        "left_semi",
    )
    by_entry = with_matching_rules(candidates, drop_rules).groupBy(
        entry_key().alias("entry_key"), F.col("link_original").alias(_LINK_COLUMN)
    )
    flagged = by_entry.agg(
        F.min("drop_rule").alias("rule_id"),
        F.bool_and(F.isnotnull("drop_rule")).alias("always"),
    )
    return flagged.filter("always").drop("always")


def retracted_facts(dropped: DataFrame, star: StarSchema) -> DataFrame:
    """Return the facts matching the staged :func:`dropped_entries`, with ``rule_id`` and ``entry_key`` prepended.

    The fact table is filtered by link first, so keys are computed only for the few candidate facts.
    """
    candidates = broadcast_or_salt(
        star.facts, dropped.select(_LINK_COLUMN).distinct(), _LINK_COLUMN, "left_semi"
    )
    keyed = get_keyed_facts(
        StarSchemaView(star.countries, star.categories, star.models, candidates),
        "entry_key",
    )
    return lookup(keyed, dropped, ["entry_key", _LINK_COLUMN], "inner").select(
        "rule_id", "entry_key", *star.facts.columns
    )


def among(facts: DataFrame, retracted: DataFrame, how: str) -> DataFrame:
    """Filter ``facts`` to those in ``retracted`` (``left_semi``) or those not in it (``left_anti``)."""
    return lookup(
        facts, retracted.select(*_IDENTITY_COLUMNS).distinct(), _IDENTITY_COLUMNS, how
    )
