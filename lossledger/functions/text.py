"""Unicode-aware string helpers and the normalised join key for matching names and links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters. Excludes the separator controls 0x1C to 0x1F, which str.isspace() also accepts.
WHITESPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def extract(text: Column | str, pattern: str) -> Column:
    """Extract group 1 of a start-anchored pattern. Return null for no match and ``""`` for an empty match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including line breaks and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def remove_whitespace(text: Column | str) -> Column:
    """Remove all whitespace, such as the spurious spaces that OCR inserts into dates."""
    return F.regexp_replace(text, r"\p{IsWhite_Space}+", "")


def remove_apostrophes(text: Column | str) -> Column:
    """Remove ASCII apostrophes, since the warehouse stores names and labels without them."""
    return F.replace(text, F.lit("'"), F.lit(""))


def title_case(text: Column | str) -> Column:
    """Title-case each run of letters, e.g. ``QX-4BK`` becomes ``Qx-4Bk``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run.
    """
    spaced = F.regexp_replace(text, r"\p{L}+", " $0")
    return F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")


def build_match_key(*parts: Column | str) -> Column:
    """Concatenate values into a join key that ignores case, spaces and punctuation, but not accents.

    The key is null if any part is null, so incomplete records never match.
    """
    return F.regexp_replace(F.concat(*map(F.lower, parts)), r"[^\p{L}\p{N}_]+", "")
