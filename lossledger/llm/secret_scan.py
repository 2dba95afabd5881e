"""Credential detection and redaction using only built-in Spark functions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.functions.columns import bind_once
from lossledger.llm.rows import stashed_column, stash_columns, row_key, restore_columns
from lossledger.llm.sieve import split_by_bloom_filter
from lossledger.llm.trigrams import (
    MATCH_ALL,
    search,
    build_trigram_postings,
    build_trigram_query,
)
from lossledger.storage import stage

_SPANS_SCHEMA = "array<struct<start: int, rule: int, end: int, kind: string>>"


class SecretRule(NamedTuple):
    """A regex detection rule. The pattern must not match the empty string.

    Its leftmost non-overlapping matches are reported as secrets, unless capture group ``group`` is
    shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: bearer [A-Za-z0-9._~+/=-]{16,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add ``secrets``, the ``kind``, ``start`` and exclusive ``end`` of each match as 0-based code point offsets.

    Each rule runs only on the candidates that its trigram query returns from the index; a rule with no
    required trigrams runs on every text. Spans are sorted by start and then by rule order, and spans of
    different kinds may overlap.

    Null and empty texts have no secrets, and long texts are not truncated. Each row's result depends only
    on its own text, even with duplicate rows or null or duplicate ids. Empty input yields empty output.
    Other columns are preserved, but an existing ``secrets`` column is overwritten.
    """
    fields = (F.col("spans")[name].alias(name) for name in ("kind", "start", "end"))
    return restore_columns(
        _add_secret_spans(docs, rules), secrets=F.arrays_zip(*fields)
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each contiguous range of ``text`` matched by :func:`find_secrets` with ``mask``.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    text = stashed_column("text")
    spans = F.col("spans")
    redacted = F.when(F.size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(text)
    return restore_columns(_add_secret_spans(docs, rules), text=redacted)


def _add_secret_spans(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError(
            "at least one rule is needed, and each needs a kind of its own"
        )
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    text = stashed_column("text")
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    full_scan_spans, indexed_spans = [], []
    for rule_index, rule in enumerate(rules):
        rule_spans = F.when(
            text.rlike(rule.pattern), _find_rule_spans(text, rule_index, rule)
        ).otherwise(empty_spans)
        if rule.kind in queries:
            indexed_spans.append(
                F.when(F.array_contains("satisfies", rule.kind), rule_spans).otherwise(
                    empty_spans
                )
            )
        else:
            full_scan_spans.append(rule_spans)

    def add_spans(df: DataFrame, spans: list[Column]) -> DataFrame:
        return df.withColumn("spans", F.sort_array(F.concat(empty_spans, *spans))).drop(
            "satisfies"
        )

    keyed_df = stash_columns(docs, key=row_key())
    if not queries:
        return add_spans(keyed_df, full_scan_spans)
    postings = build_trigram_postings(
        docs, set().union(*(query.trigrams() for query in queries.values()))
    )
    candidates = stage(search(postings, queries), "candidates")
    maybe_matched_df, unmatched_df = split_by_bloom_filter(keyed_df, candidates)
    maybe_matched_df = maybe_matched_df.join(candidates, "key", "left")
    return add_spans(unmatched_df, full_scan_spans).unionByName(
        add_spans(maybe_matched_df, full_scan_spans + indexed_spans)
    )


def _find_rule_spans(text: Column, rule_index: int, rule: SecretRule) -> Column:
    """Return the spans matched by a rule. End offsets are the cumulative sum of gap and match lengths."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def build_span(part: Column, end: Column) -> Column:
        span = F.struct(
            end - F.length(part["match"]), F.lit(rule_index), end, F.lit(rule.kind)
        )
        return F.when(F.length(part["secret"]) >= rule.min_length, span)

    def build_spans(parts: Column) -> Column:
        lengths = F.transform(
            parts, lambda part: F.length(part["gap"]) + F.length(part["match"])
        )
        return F.filter(
            F.zip_with(parts, _prefix_scan(lengths, operator.add), build_span),
            lambda span: span.isNotNull(),
        )

    return bind_once(parts, build_spans).cast(_SPANS_SCHEMA)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def build_masked_text(characters: Column, running_max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            gap_text = F.array_join(
                F.slice(characters, prev_end + 1, span["start"] - prev_end), ""
            )
            return F.when(
                (index == 0) | (span["start"] > prev_end),
                F.concat(gap_text, F.lit(mask)),
            )

        suffix = F.substr(text, F.element_at(running_max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_max_ends = _prefix_scan(spans["end"], F.greatest)
    return bind_once(
        F.split(text, ""),
        lambda characters: bind_once(
            running_max_ends, lambda ends: build_masked_text(characters, ends)
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running sum or maximum with a Hillis-Steele scan. Appending one value at a time would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(value, F.get(acc, i - stride))
            ).otherwise(value),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1), values, scan_step
    )
