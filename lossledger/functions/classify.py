"""Keyword rules that classify flags, labels, categories, headings and links.

Each rule table lists ``(keywords, result)`` pairs. The first rule whose keywords all occur in the text is applied.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossledger.functions.columns import bind_once, reusable

Rules = Sequence[tuple[Sequence[str], str]]


class OrderedKeywords(tuple):
    """Keywords that match only if their first occurrences appear in the given order."""


# Maps keywords in a flag image URL to the producing country.
PRODUCER_RULES: Rules = (
    (("soviet", "union"), "USSR"),
    (("russia",), "Russian Federation"),
    (("belarus",), "Belarus"),
    (("italy",), "Italy"),
    (("czech", "republic"), "Czechia"),
    (("israel",), "Israel"),
    (("poland",), "Poland"),
    (("ukraine",), "Ukraine"),
    (("united", "kingdom"), "United Kingdom"),
    (("britain",), "United Kingdom"),
    (("united", "states"), "United States"),
    (("turkey",), "Turkey"),
    (("germany",), "Germany"),
)

# Maps keywords in a link label to the outcome.
ACTION_RULES: Rules = (
    (("destroyed",), "Destroyed"),
    (("burned",), "Destroyed"),
    (("sunk",), "Sunk"),
    (("scuttled",), "Sunk"),
    (OrderedKeywords(("captured", "abandoned")), "Abandoned"),
    (("captured",), "Captured"),
    (("abandoned",), "Abandoned"),
    (("damaged",), "Damaged"),
)
OUTCOMES = tuple(dict.fromkeys(outcome for _, outcome in ACTION_RULES))

# Maps keywords in a category name to the equipment bucket.
BUCKET_RULES: Rules = (
    (("engineer",), "Engineering"),
    (("communication",), "Communication"),
    (("radar",), "Communication"),
    (("jammer",), "Communication"),
    (("logistic",), "Logistics"),
    (("truck",), "Logistics"),
    (("medical",), "Medical"),
)
DEFAULT_BUCKET = "Battle"

# Maps keywords in a heading to the side whose losses are listed under it.
OWNER_RULES: Rules = (
    (("russia", "of which"), "Russian Federation"),
    (("ukraine", "of which"), "Ukraine"),
)
SIDES = tuple(side for _, side in OWNER_RULES)

# Maps country names in the legacy scraper's files to warehouse names. Case-sensitive.
COUNTRY_ALIASES: Rules = (
    (("Soviet Union",), "USSR"),
    (("Russia",), "Russian Federation"),
    (("Czech Republic",), "Czechia"),
)

# A URL containing this substring is a social media post. Case-sensitive.
POST_MARKER = "twitter"
# A URL is considered to have a file extension if a dot occurs within this many trailing characters.
EXTENSION_SUFFIX_LENGTH = 6


def match_first_rule(text: Column, rules: Rules) -> Column:
    """Return the result of the first rule that matches ``text``, or null if none match."""

    def matches_keywords(value: Column, keywords: Sequence[str]) -> Column:
        conditions = [value.contains(keyword) for keyword in keywords]
        if isinstance(keywords, OrderedKeywords):
            conditions += [
                F.instr(value, a) < F.instr(value, b)
                for a, b in zip(keywords, keywords[1:])
            ]
        return reduce(operator.and_, conditions)

    return bind_once(
        text,
        lambda value: F.coalesce(
            *(
                F.when(matches_keywords(value, keywords), result)
                for keywords, result in rules
            )
        ),
    )


@reusable
def producer(flag_address: Column | str) -> Column:
    """Return the producing country for a flag image URL, or ``''`` if unknown."""
    return F.coalesce(
        match_first_rule(F.lower(flag_address), PRODUCER_RULES), F.lit("")
    )


@reusable
def action(label: Column | str) -> Column:
    """Return the outcome for a label, falling back to the label itself if no rule matches."""
    return F.coalesce(match_first_rule(F.lower(label), ACTION_RULES), label)


@reusable
def equipment_type(category: Column | str) -> Column:
    """Return the equipment bucket for a category. The result is null only if the category is null."""
    fallback = F.when(F.isnotnull(category), DEFAULT_BUCKET)
    return F.coalesce(match_first_rule(F.lower(category), BUCKET_RULES), fallback)


def classify_owner(heading: Column | str) -> Column:
    """Return the side named in an owner heading, or null for any other heading."""
    return match_first_rule(F.lower(heading), OWNER_RULES)


def normalize_country(name: Column) -> Column:
    """Map a legacy country name to its warehouse name, leaving other names unchanged."""
    return bind_once(
        name, lambda value: F.coalesce(match_first_rule(value, COUNTRY_ALIASES), value)
    )


def is_post_url(url: Column | str) -> Column:
    """Return whether a URL points to a social media post rather than an image."""
    return F.contains(url, F.lit(POST_MARKER))


def route(url: Column | str) -> Column:
    """Classify a URL as ``post``, ``image`` or ``landing`` (an image host's page that embeds the image)."""
    has_extension = F.right(url, F.lit(EXTENSION_SUFFIX_LENGTH)).contains(".")
    return (
        F.when(is_post_url(url), "post")
        .when(has_extension, "image")
        .otherwise("landing")
    )
