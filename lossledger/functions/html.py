"""Parse the HTML subset used by listings, landing pages and posts with native Spark expressions.

Tag and attribute names are case-insensitive, and values may be single-quoted, double-quoted or unquoted.
Repeated groups use possessive quantifiers, so pages of any length match without backtracking or recursion.
The character classes inside them stay greedy, which Java scans twice as fast.

Every search skips whole tags, comments, scripts and styles, so markup inside an attribute value or a
comment never matches. A search stops at the first of these that is unterminated. Otherwise it would rescan
the same text from every ``<`` inside it, which takes quadratic time on a malformed page.
"""

from __future__ import annotations

from functools import cache
from html import unescape
from html.entities import html5
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossledger.functions.columns import bind_once, reusable
from lossledger.functions.text import extract, trim

_TAG_NAME_END = r"(?=[\s/>])"
_QUOTED_VALUE = "\"[^\"]*\"|'[^']*'"
# Matches the rest of a tag after its name. A '>' inside a quoted value does not close the tag.
_TAG_REST = rf"(?:[^>=]+|=\s*+(?:{_QUOTED_VALUE})?+)*+>"
_PAGE_REST = "(?s:.*+)"
_ANY_ATTRIBUTE = rf"[^\s/>=]+(?:\s*+=\s*+(?:{_QUOTED_VALUE}|[^\s>]*+))?+"
# Matches a comment, script or style after its opening '<'. If unterminated, it extends to the end of the page.
_NON_RENDERED_REST = "!--(?:[^-]+|-(?!->))*+(?:-->)?+|" + "|".join(
    rf"(?i:{name}{_TAG_NAME_END}(?:{_TAG_REST})?+(?:[^<]+|<(?!/{name}\s*+>))*+(?:</{name}\s*+>)?+)"
    for name in ("script", "style")
)
# Matches any markup after its opening '<', or the empty string if the '<' is literal text.
_MARKUP_REST = (
    rf"{_NON_RENDERED_REST}|/?[A-Za-z](?:{_TAG_REST}|{_PAGE_REST})|[!?][^>]*+>?|"
)
# Matches whitespace and non-rendered content.
BLANK_PATTERN = rf"(?:\p{{IsWhite_Space}}+|<(?:{_NON_RENDERED_REST}))*+"

_ENTITY_PATTERN = "^(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|[A-Za-z0-9]++;)"
_ENTITY_BUCKETS = 128
# Legacy entity names that are valid without a semicolon, longest first.
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if name[-1] != ";"), key=len, reverse=True)
)
# HTML interprets numeric references to C1 control characters as Windows-1252.
_C1_CONTROLS = "".join(map(chr, range(128, 160)))
_WINDOWS_1252_CHARACTERS = "".join(
    unescape(f"&#{ord(control)};") for control in _C1_CONTROLS
)


def tag_prefix_pattern(names: str) -> str:
    """Build a regex matching a start tag up to the end of its name, for any of the ``|``-separated names."""
    return rf"<(?i:{names}){_TAG_NAME_END}"


def start_tag(names: str) -> str:
    """Build a regex matching a complete start tag for any of the ``|``-separated names."""
    return tag_prefix_pattern(names) + _TAG_REST


def end_tag_pattern(names: str) -> str:
    """Build a regex matching an end tag for any of the ``|``-separated names."""
    return rf"</(?i:{names})\s*+>"


def markup_until_pattern(stop_pattern: str) -> str:
    """Build a regex matching all text and markup before the first actual tag that matches ``stop_pattern``."""
    return rf"(?:[^<]+|(?!{stop_pattern})<(?:{_MARKUP_REST}))*+"


def _attribute_prefix_pattern(name: str) -> str:
    """Build a regex matching from the end of a tag name through the first attribute name equal to ``name``."""
    name_pattern = rf"(?i:{name})(?=[\s/>=])"
    return rf"(?:[\s/]++|(?!{name_pattern}){_ANY_ATTRIBUTE})*+{name_pattern}"


def find_all(markup: Column | str, pattern: str, start_pattern: str) -> Column:
    """Return all matches of ``pattern`` that begin at a tag matching ``start_pattern``.

    Capture groups in ``pattern`` are numbered from 2.
    """
    search_pattern = (
        f"{markup_until_pattern(start_pattern)}(?:({pattern})|{_PAGE_REST})"
    )
    return F.array_remove(F.regexp_extract_all(markup, F.lit(search_pattern), 1), "")


def find_first(markup: Column | str, pattern: str, start_pattern: str) -> Column:
    """Return the first match of :func:`find_all`, or ``''`` if there is none."""
    return F.regexp_extract(
        markup, f"^{markup_until_pattern(start_pattern)}({pattern})", 1
    )


def elements(markup: Column | str, name: str, having: str | None = None) -> Column:
    """Return all elements of a non-nesting type, each including its start tag but not its end tag.

    An unclosed element ends where the next one begins. ``having`` names a required attribute.
    """
    attribute_pattern = _attribute_prefix_pattern(having) if having else ""
    content_pattern = markup_until_pattern(rf"</?(?i:{name}){_TAG_NAME_END}")
    return find_all(
        markup,
        start_tag(name) + content_pattern,
        tag_prefix_pattern(name) + attribute_pattern,
    )


def find_first_element(markup: Column | str, name: str) -> Column:
    """Return the first ``name`` element, including nested ``name`` elements at any depth, or ``''`` if there is none."""
    tag_pattern = rf"</?(?i:{name}){_TAG_NAME_END}"

    def track_depth(acc: Column, chunk: Column) -> Column:
        depth = acc[0] + F.when(chunk.startswith("</"), -1).otherwise(1)
        chunk_count = acc[1]
        is_closed = (acc[0] == 0) & (chunk_count > 0)
        return F.when(is_closed, acc).otherwise(
            F.array(depth, chunk_count + (depth > 0).cast("int"))
        )

    def join_until_closed(chunks: Column) -> Column:
        return F.array_join(
            F.slice(chunks, 1, F.aggregate(chunks, F.lit([0, 0]), track_depth)[1]), ""
        )

    remaining_markup = find_first(markup, _PAGE_REST, tag_prefix_pattern(name))
    return bind_once(
        find_all(
            remaining_markup,
            tag_pattern + _TAG_REST + markup_until_pattern(tag_pattern),
            tag_pattern,
        ),
        join_until_closed,
    )


def find_first_tag(markup: Column | str, name: str) -> Column:
    """Return the first ``name`` start tag, or ``''`` if there is none."""
    return find_first(markup, start_tag(name), tag_prefix_pattern(name))


def find_tag_by_id(markup: Column | str, element_id: str) -> Column:
    """Return the first start tag of any name whose id equals ``element_id``, or ``''`` if there is none."""
    escaped_id = rf"\Q{element_id}\E"
    value_pattern = rf"""\s*+=\s*+(?:"{escaped_id}"|'{escaped_id}'|{escaped_id}[\s>])"""
    any_tag_prefix = r"<[A-Za-z][^\s/>]*+"
    return find_first(
        markup,
        any_tag_prefix + _TAG_REST,
        any_tag_prefix + _attribute_prefix_pattern("id") + value_pattern,
    )


def get_attribute(element: Column | str, name: str) -> Column:
    """Return the decoded value of an attribute in an element's start tag, or null if it is absent."""
    value_pattern = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*+))?"""
    return decode_entities(
        extract(
            element, rf"^<[^\s/>]++{_attribute_prefix_pattern(name)}{value_pattern}"
        ),
        in_attribute=True,
    )


@reusable
def link(element: Column | str, name: str) -> Column:
    """Return the trimmed URL from an attribute such as ``href`` or ``src``."""
    return trim(get_attribute(element, name))


@reusable
def text(markup: Column | str) -> Column:
    """Extract visible text by stripping markup, without inserting separators, and then decoding entities."""
    closed_markup_pattern = (
        f"<(?:{_NON_RENDERED_REST}|/?[A-Za-z]{_TAG_REST}|[!?][^>]*+>)"
    )
    return decode_entities(
        F.regexp_replace(
            markup, f"{closed_markup_pattern}|(<(?:/?[A-Za-z]|[!?]){_PAGE_REST})", "$1"
        )
    )


def decode_entities(encoded: Column | str, in_attribute: bool = False) -> Column:
    """Decode named and numeric entities in a single pass, so ``&amp;lt;`` becomes ``&lt;``.

    As in browsers, query parameters in attribute values, such as ``?a=1&copy=2``, are left unchanged.
    """
    legacy_pattern = f"^(?:{_LEGACY_ENTITY_NAMES})" + (
        "(?![A-Za-z0-9=])" if in_attribute else ""
    )

    def decode_chunk(chunk: Column, index: Column) -> Column:
        def replace_entity(entity: Column) -> Column:
            numeric_value = _decode_numeric_entity(entity)
            named_value = _decode_named_entity(entity)
            replacement = F.when(entity.startswith("#"), numeric_value).when(
                entity != "", named_value
            )
            return F.concat(replacement, F.substr(chunk, F.length(entity) + 1))

        candidates = F.array(
            *(
                F.regexp_extract(chunk, pattern, 0)
                for pattern in (_ENTITY_PATTERN, legacy_pattern)
            )
        )
        decoded = F.aggregate(
            candidates,
            F.lit(None).cast("string"),
            lambda acc, candidate: F.coalesce(acc, replace_entity(candidate)),
        )
        return F.when(index == 0, chunk).otherwise(
            F.coalesce(decoded, F.concat(F.lit("&"), chunk))
        )

    return F.array_join(F.transform(F.split(encoded, "&"), decode_chunk), "")


def _decode_named_entity(entity: Column) -> Column:
    """Decode a named entity such as ``amp;`` or ``amp``. Return null for an unknown name."""
    name = F.substring_index(entity, ";", 1)
    bucket = F.get(
        F.split(F.lit(_build_entity_lookup()), "\r"),
        (F.crc32(name) % _ENTITY_BUCKETS).cast("int"),
    )
    lookup_key = F.concat(F.lit(" "), name, F.lit(";"))
    return extract(
        F.call_function("substring_index", bucket, lookup_key, F.lit(-1)), "^([^ ]+)"
    )


@cache
def _build_entity_lookup() -> str:
    """Serialize all HTML named entities as " name;characters" entries, with one line per name hash bucket.

    Spark splits the lines once at planning time. This is much cheaper to plan and send to tasks than a map literal.
    """
    buckets = [""] * _ENTITY_BUCKETS
    for name, characters in html5.items():
        if name.endswith(";"):
            buckets[
                crc32(name[:-1].encode()) % _ENTITY_BUCKETS
            ] += f" {name}{characters}"
    return "\r".join(buckets)


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a numeric entity such as ``#39`` or ``#x27``. Zero, surrogates and values above U+10FFFF become U+FFFD."""
    # Eight significant digits are already out of range, so any further digits can be ignored.
    digits = F.regexp_extract(entity, "(?i)^#x?0*([0-9a-f]{1,8})", 1)
    hex_code = F.when(entity.rlike("^#[0-9]"), F.conv(digits, 10, 16)).otherwise(digits)
    utf32 = F.regexp_replace(
        F.lpad(hex_code, 8, "0"),
        "(?i)^(?:0{8}|0000d[89a-f]..|(?!000|0010).+)",
        "0000fffd",
    )
    return F.translate(
        F.decode(F.unhex(utf32), "UTF-32"), _C1_CONTROLS, _WINDOWS_1252_CHARACTERS
    )
