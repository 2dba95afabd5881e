"""Build entries from listed links by applying correction rules and resolving landing pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.functions import classify, html
from lossledger.functions.columns import reusable
from lossledger.operators.pages import LINK_POSITION, extract_listed_links
from lossledger.operators.skew import JoinFn, lookup

# HTML id of the main image element on an image host's landing page.
MAIN_IMAGE_ID = "main-image"

ENTRY_FIELDS = (
    "equipment_type",
    "category",
    "model",
    "action_label",
    "action",
    "unit_count",
    "link_original",
    "link_final",
    "producer",
    "country",
)
ENTRY_COLUMNS = (*LINK_POSITION, *ENTRY_FIELDS)
# Join key for matching correction rules to links.
RULE_TARGET = ("link_original", "category", "country", "lower_model")
_SNAPSHOT_ENTRY_COLUMNS = ("url", "fetched_at", *ENTRY_COLUMNS)


def extract_landing_images(landing_pages: DataFrame) -> DataFrame:
    """Extract ``main_image`` from each landing page fetch; null if the page has none."""
    return landing_pages.select(
        "url", "fetched_at", _extract_main_image("html").alias("main_image")
    )


def landing_targets(landing_pages: DataFrame) -> DataFrame:
    """Return one row per landing page, with the main image of its latest fetch as ``target``.

    If the latest fetch failed, ``target`` is null, since the previous image may no longer exist.
    """
    latest_fetch = F.max(F.struct("fetched_at", "main_image"))
    return (
        extract_landing_images(landing_pages)
        .groupBy("url")
        .agg(latest_fetch["main_image"].alias("target"))
    )


def resolve_links(
    links: DataFrame,
    targets: DataFrame,
    spread_by: str = "link_original",
    join: JoinFn = lookup,
) -> DataFrame:
    """Add ``route`` and ``link_final``, resolving landing links by one hop and keeping others as is.

    Only landing links need a match. Other rows use their ``spread_by`` column as the join key,
    so that a frequently cited picture does not cause partition skew.
    """
    is_landing = F.col("route") == "landing"
    link = F.col("link_original")
    routed = links.withColumn("route", classify.route("link_original"))
    keyed = routed.withColumn(
        "_landing", F.when(is_landing, link).otherwise(F.col(spread_by).cast("string"))
    )
    return (
        join(keyed, targets.withColumnRenamed("url", "_landing"), "_landing")
        .withColumn("link_final", F.when(is_landing, F.col("target")).otherwise(link))
        .drop("_landing", "target")
    )


def drop_known_errors(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Remove every link that matches a drop rule."""
    return (
        with_matching_rules(links, rules)
        .filter(F.isnull("drop_rule"))
        .select(*links.columns)
    )


def patch_known_errors(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Relabel each patch rule's first match on every page, leaving the outcome and unit count unchanged."""
    return correct(links, rules.filter(F.col("kind") == "patch"))


def correct(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply drop and patch rules to the output of :func:`extract_listed_links` in a single join."""
    retained_links = with_matching_rules(links, rules).filter(F.isnull("drop_rule"))
    return retained_links.withColumn(
        "action_label", F.coalesce("patch.new_label", "action_label")
    ).select(*links.columns)


def get_applied_corrections(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the links that the rules drop or relabel, with ``effect``, ``rule_id`` and ``new_label``."""
    annotated_links = with_matching_rules(links, rules).select(
        *links.columns,
        F.when(F.isnotnull("drop_rule"), "drop").otherwise("patch").alias("effect"),
        F.coalesce("drop_rule", "patch.rule_id").alias("rule_id"),
        "patch.new_label",
    )
    return annotated_links.filter(F.isnotnull("rule_id"))


def extract_corrected_links(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Extract corrected entries without ``link_final``, each with its page's ``url`` and ``fetched_at``."""
    output_columns = [name for name in _SNAPSHOT_ENTRY_COLUMNS if name != "link_final"]
    return correct(extract_listed_links(pages), rules).select(*output_columns)


def resolve_entries(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``link_final`` to the output of :func:`extract_corrected_links` using :func:`landing_targets`."""
    return resolve_links(links, targets, spread_by="page_id").select(
        *_SNAPSHOT_ENTRY_COLUMNS
    )


def with_matching_rules(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each link's oldest applicable rule as ``drop_rule`` or ``patch``; drop rules take precedence.

    ``patch`` is a struct of ``rule_id`` and ``new_label``. Rules are first aggregated to one row per
    join key, so duplicate rules cannot fan out the join.
    """
    is_patch = (
        (F.col("kind") == "patch")
        & F.isnotnull("action_label")
        & F.isnotnull("new_label")
    )
    rules_by_label = with_rule_target(rules).groupBy(
        *RULE_TARGET, F.lower("action_label").alias("label")
    )
    oldest_rules = rules_by_label.agg(
        F.min(F.when(F.col("kind") == "drop", F.col("rule_id"))).alias("drop_rule"),
        F.min(F.when(is_patch, F.struct("rule_id", "new_label"))).alias("patch"),
    )
    patches = F.map_from_entries(
        F.collect_list(F.when(F.isnotnull("patch"), F.struct("label", "patch")))
    )
    rules_by_target = oldest_rules.groupBy(*RULE_TARGET).agg(
        F.min("drop_rule").alias("drop_rule"), patches.alias("patches")
    )
    patch = F.when(
        F.isnull("drop_rule") & ~F.col("is_repeat"),
        F.try_element_at("patches", F.lower("action_label")),
    )
    joined = lookup(with_rule_target(links), rules_by_target, RULE_TARGET)
    return joined.select(*links.columns, "drop_rule", patch.alias("patch"))


def with_rule_target(rows: DataFrame) -> DataFrame:
    """Add ``lower_model`` to links or rules to complete the ``RULE_TARGET`` join key."""
    return rows.withColumn("lower_model", F.lower("model"))


@reusable
def _extract_main_image(page: str) -> Column:
    return html.link(html.find_tag_by_id(page, MAIN_IMAGE_ID), "src")
