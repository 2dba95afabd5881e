"""Column expressions for parsing a listing page's blocks, headings, items and labels.

A listing has the following structure, which may repeat for a second side::

    <h3>Side - 9, of which: destroyed: 5, captured: 4</h3>
    <h3>Tanks (4, of which destroyed: 3, captured: 1)</h3>
    <ul><li><img src="flag"> 2 Model: <a href="evidence">(1 and 2, destroyed)</a></li></ul>
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossledger.functions import html
from lossledger.functions.columns import bind_once, reusable
from lossledger.functions.text import extract, title_case, trim, remove_apostrophes

# Matches once per unit number in a label. Matches consume separators, so '1,2,3, sunk' yields only two.
UNIT_NUMBER_PATTERN = r"(^[0-9]*[ ,])|([, ][0-9]*[ ,])"

_BLOCK_START_PATTERN = html.tag_prefix_pattern("h3|ul")
_MATCHING_END_TAG_PATTERN = html.end_tag_pattern(r"\k<tag>")
_BLOCK_PATTERN = (
    html.start_tag("(?<tag>h3|ul)")
    + html.markup_until_pattern(f"{_MATCHING_END_TAG_PATTERN}|{_BLOCK_START_PATTERN}")
    + f"(?:{_MATCHING_END_TAG_PATTERN})?"
)
_LOSS_LIST_START_PATTERN = html.BLANK_PATTERN.join(
    map(html.start_tag, ("ul", "li", "img|span"))
)

_CATEGORY_HEADING_PATTERN = r"^((?:[^\n(]+|\((?![0-9]))*+)\([0-9][^\n]*?of which"
# Matches 'Name - 9, of which: a: 5, b: 4' or 'Name (9, of which a: 5, b: 4)'.
_TOTALS_PATTERN = r"([0-9]{1,18}), of which:?((?: [^\n]*)?)"
_TOTALS_HEADING_PATTERN = rf"^([^\n]*?) (?:- {_TOTALS_PATTERN}|\({_TOTALS_PATTERN}\))\z"
_MEASURE_PATTERN = r"^[^:]*+:\p{IsWhite_Space}*+[0-9]{1,18}\p{IsWhite_Space}*+\z"


@reusable
def blocks(page: Column | str) -> Column:
    """Return the HTML of every visible heading and list, in document order.

    A block ends at its end tag or at the start of the next block, whichever comes first.
    """
    # Append a space so that an unclosed trailing comment, such as '<!-- </ul>', is not mistaken for an end tag.
    return html.find_all(
        F.concat(page, F.lit(" ")), _BLOCK_PATTERN, _BLOCK_START_PATTERN
    )


def extract_block_tag(block: Column) -> Column:
    """Return the block's tag name, ``h3`` or ``ul``."""
    return F.lower(F.substring(block, 2, 2))


def is_broken(block: Column) -> Column:
    """Check whether the block is unclosed: another block or the end of the page precedes its end tag."""
    boundary_tags = F.concat(
        F.substring(block, 2, 2), F.lit("<"), F.substring_index(block, "<", -1)
    )
    return ~boundary_tags.rlike(rf"^(?<tag>..){_MATCHING_END_TAG_PATTERN}\z")


def extract_block_text(block: Column) -> Column:
    """Return the block's trimmed text, or null if the block is unclosed."""
    return F.when(~is_broken(block), trim(html.text(block)))


@reusable
def headings(page_blocks: Column | str) -> Column:
    """Map each properly closed heading to its text, and every other block to null."""
    return F.transform(
        page_blocks,
        lambda block: F.when(
            extract_block_tag(block) == "h3", extract_block_text(block)
        ),
    )


def is_loss_list(block: Column) -> Column:
    """Check whether the block is a closed list whose first item starts with a flag, which excludes menus."""
    return block.rlike("^" + _LOSS_LIST_START_PATTERN) & ~is_broken(block)


def category_name(heading: Column) -> Column:
    """Extract the category from a heading such as ``Tanks (4, of which ...)``, or null if it does not match."""
    return remove_apostrophes(
        title_case(trim(extract(heading, _CATEGORY_HEADING_PATTERN)))
    )


def extract_totals_subject(heading: Column) -> Column:
    """Extract the subject of a totals heading and normalise its list separators."""
    name = F.replace(
        trim(F.regexp_extract(heading, _TOTALS_HEADING_PATTERN, 1)),
        F.lit("(MRAP) "),
        F.lit(""),
    )
    return F.regexp_replace(name, " And |, ", " and ")


def parse_stated_totals(heading: Column) -> Column:
    """Parse a heading's totals into a map from measure to count, or null if it has none.

    The leading count is stored under ``total``. For duplicate measures, the last value is kept.
    """
    measures_text = F.regexp_replace(
        heading, _TOTALS_HEADING_PATTERN, "total:$2$4,$3$5"
    )
    entries = F.transform(
        F.filter(
            F.reverse(F.split(measures_text, ",")),
            lambda part: part.rlike(_MEASURE_PATTERN),
        ),
        lambda part: F.struct(
            trim(F.substring_index(part, ":", 1)).alias("measure"),
            trim(F.substring_index(part, ":", -1)).cast("bigint").alias("n"),
        ),
    )

    def deduplicate_measures(reversed_entries: Column) -> Column:
        return F.filter(
            reversed_entries,
            lambda entry, i: F.array_position(
                reversed_entries["measure"], entry["measure"]
            )
            == i + 1,
        )

    return F.when(
        heading.rlike(_TOTALS_HEADING_PATTERN),
        F.map_from_entries(bind_once(entries, deduplicate_measures)),
    )


@reusable
def items(loss_list: Column | str) -> Column:
    """Return the HTML of each list item."""
    return html.elements(loss_list, "li")


@reusable
def item_text(item: Column | str) -> Column:
    """Return the item's trimmed text, such as ``2 Model: (1 and 2, destroyed)``."""
    return trim(html.text(item))


@reusable
def flag_address(item: Column | str) -> Column:
    """Return the URL of the item's first image, or null if it has none."""
    return html.get_attribute(html.find_first_tag(item, "img"), "src")


@reusable
def model_name(text: Column | str) -> Column:
    """Extract the title-cased model name between an item's leading count and its first colon.

    If there is no colon, the name ends before the item's last character.
    """

    def extract_name(value: Column) -> Column:
        space_pos = F.instr(value, " ")
        colon_pos = F.instr(value, ":")
        end_pos = F.when(colon_pos > 0, colon_pos).otherwise(F.length(value))
        return F.substr(value, space_pos + 1, end_pos - space_pos - 1)

    return remove_apostrophes(title_case(bind_once(text, extract_name)))


def parse_unit_count(text: Column | str) -> Column:
    """Parse the leading count from an item's text, or return null if there is none."""
    return F.regexp_extract(text, r"^[0-9]{1,9}(?![0-9])", 0).try_cast("bigint")


@reusable
def anchors(markup: Column | str) -> Column:
    """Return the HTML of each anchor that has an ``href`` attribute."""
    return html.elements(markup, "a", having="href")


def clean_label(anchor_text: Column | str) -> Column:
    """Strip surrounding spaces and parentheses from anchor text and remove apostrophes."""
    return remove_apostrophes(F.btrim(anchor_text, F.lit(" ()")))


def unit_count(label: Column | str) -> Column:
    """Count the lost units in a label, with a minimum of one."""
    return F.greatest(F.regexp_count(label, F.lit(UNIT_NUMBER_PATTERN)), F.lit(1))


def parse_unit_numbers(label: Column | str) -> Column:
    """Parse the unit numbers that precede a label's outcome, e.g. ``[1, 2]`` for ``1 and 2, sunk``."""
    number_prefix = F.regexp_extract(label, r"^(?:[0-9, ]++|and)*+", 0)
    numbers = F.regexp_extract_all(
        number_prefix, F.lit(r"(?<![0-9])[0-9]{1,9}(?![0-9])"), 0
    )
    return numbers.cast("array<bigint>")
