"""URL classification using hand-written site rules, falling back to token rules mined from labelled URLs."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.llm.association_rules import select_best_rules, mine_rules
from lossledger.llm.rows import (
    stashed_column,
    stash_columns,
    select_before_explode,
    restore_columns,
)
from lossledger.operators.skew import salted_lookup

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """An ``allow`` or ``block`` rule for paths starting with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def with_site_rule(pages: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, plus the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``. Both
    are empty if the URL is null or has no ``://``. Ties between equally long rules go to the first listed.
    """
    if any(rule.verdict not in ("allow", "block") for rule in site_rules):
        raise ValueError("a rule's verdict must be allow or block")
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    parsed = pages.withColumns(
        {"host": _ascii_lower(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def mine_url_rules(labelled: DataFrame, **limits: float) -> DataFrame:
    """Mine token rules that identify bad URLs from rows with a ``url`` and a boolean ``bad`` label.

    Tokens are the words of the host, path and query, e.g. ``host:casino``. URLs are deduplicated and count as
    bad if at least half of their labels are bad; nulls are ignored. See :func:`mine_rules` for the ``limits``.
    """
    valid_labels = labelled.filter(F.isnotnull("url") & F.isnotnull("bad"))
    urls = valid_labels.groupBy("url").agg(
        (2 * F.count_if("bad") >= F.count("*")).alias("bad")
    )
    return mine_rules(
        urls.select(_url_key().alias("key"), _url_tokens().alias("tokens"), "bad"),
        **limits,
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Add the columns of :func:`with_site_rule`, plus the best matching ``mined_rule`` and its ``confidence``.

    If no site rule matches, the ``verdict`` is ``block`` when a mined rule matches and ``allow`` otherwise,
    including for null or empty URLs. Ties are broken as in :func:`select_best_rules`. Long URLs are not
    truncated, duplicate rows get the same verdict, and empty input gives empty output. Existing ``host``, ``path``,
    ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` columns are overwritten; all others are preserved.
    """
    best_rules = select_best_rules(
        select_before_explode(pages, key=_url_key(), tokens=_url_tokens()), mined_rules
    )
    key_counts = pages.groupBy(_url_key().alias("key")).agg(F.count("*").alias("rows"))
    joined = salted_lookup(
        stash_columns(with_site_rule(pages, site_rules), key=_url_key()),
        best_rules,
        "key",
        key_counts,
    )
    verdict = F.coalesce(
        stashed_column("verdict"), F.when(F.isnull("items"), "allow").otherwise("block")
    )
    rule_name = F.array_join(F.sort_array("items"), " ")
    return restore_columns(
        joined, verdict=verdict, mined_rule=rule_name, confidence=F.col("confidence")
    )


def _url_tokens() -> Column:
    def tokenize_part(part_name: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(
            F.array_distinct(words), lambda word: F.concat(F.lit(f"{part_name}:"), word)
        )

    return F.concat(
        tokenize_part("host", 1), tokenize_part("path", 2), tokenize_part("query", 3)
    )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_key() -> Column:
    return F.unhex(F.sha2(F.coalesce("url", F.lit("")), 224))
