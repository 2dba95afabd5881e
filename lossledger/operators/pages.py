"""Parse listing pages and explode them into blocks, lists, items and links.

Each page is one row and every transformation is row-local, so markup is never shuffled.
Each step passes the page's other columns through, and Spark prunes those that a job does not use.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.functions import classify, html, listing
from lossledger.functions.columns import bind_once

ITEM_POSITION = ("page_id", "block_pos", "item_pos")
LINK_POSITION = (*ITEM_POSITION, "link_pos")

# A list takes its category from a heading at most this many blocks before it.
MAX_CATEGORY_DISTANCE = 4


def extract_block_markup(pages: DataFrame) -> DataFrame:
    """Return one row per heading or list, with its ``block_pos`` and its markup in ``block``."""
    return pages.select(
        *_page_columns(pages),
        F.posexplode(listing.blocks("html")).alias("block_pos", "block"),
    )


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per heading or list, with ``block_pos``, ``tag``, ``broken`` and ``text``."""
    block = F.col("block")
    return extract_block_markup(pages).select(
        *_page_columns(pages),
        "block_pos",
        listing.extract_block_tag(block).alias("tag"),
        listing.is_broken(block).alias("broken"),
        listing.extract_block_text(block).alias("text"),
    )


def with_loss_lists(pages: DataFrame) -> DataFrame:
    """Add the array columns ``blocks`` and ``lists`` (the loss lists with their parent heading values)."""
    parsed = pages
    for exprs in _outline_array_exprs():
        parsed = parsed.withColumns(exprs)
    return parsed.select(*pages.columns, "blocks", "lists")


def extract_loss_lists(pages: DataFrame) -> DataFrame:
    """Return one row per loss list, with its ``country``, ``category`` and ``equipment_type``.

    ``owner_pos`` and ``category_pos`` are the positions of the source headings, or null if there is none.
    """
    # With a plain inline, Spark would add a non-empty filter on the array and parse each page again.
    lists = with_loss_lists(pages).select(
        *_page_columns(pages), F.inline_outer("lists")
    )
    return lists.filter(F.col("block_pos").isNotNull()).withColumn(
        "equipment_type", classify.equipment_type("category")
    )


def extract_list_items(lists: DataFrame) -> DataFrame:
    """Return one row per loss list item, with its ``item_pos``, ``model`` and ``producer``."""
    return (
        lists.select(
            "*",
            F.posexplode(listing.items("list_markup")).alias("item_pos", "item_markup"),
        )
        .withColumns(
            {
                "item_text": listing.item_text("item_markup"),
                "flag": listing.flag_address("item_markup"),
            }
        )
        .withColumns(
            {
                "model": listing.model_name("item_text"),
                "producer": classify.producer("flag"),
            }
        )
    )


def extract_evidence_links(items: DataFrame) -> DataFrame:
    """Return one row per link in each item, with its position, URL, label, outcome and unit count."""
    return (
        items.select(
            "*",
            F.posexplode(listing.anchors("item_markup")).alias("link_pos", "anchor"),
        )
        .withColumns(
            {
                "link_original": html.link("anchor", "href"),
                "link_text": html.text("anchor"),
            }
        )
        .withColumn("action_label", listing.clean_label("link_text"))
        .withColumns(
            {
                "action": classify.action("action_label"),
                "unit_count": listing.unit_count("action_label"),
            }
        )
    )


def extract_listed_links(pages: DataFrame) -> DataFrame:
    """Return every evidence link as listed on the pages, with the attributes of its item and list.

    ``is_repeat`` is true if an earlier link on the page has the same URL, side and category, and the
    same model and label ignoring case.
    """
    return _explode_links(pages, F.col("links")).filter(F.isnotnull("link_pos"))


def extract_links_and_errors(pages: DataFrame) -> DataFrame:
    """Return the rows of :func:`extract_listed_links` plus one row per parse error, from a single parse.

    An error is a broken block or a missing page. Error rows have a null ``link_pos``, and missing pages
    also have a null ``block_pos``.
    """
    link_type = _with_links(pages).schema["links"].dataType.elementType
    field_names = link_type.names

    def build_error(block: Column, pos: Column) -> Column:
        values = (
            pos if field.name == "block_pos" else F.lit(None).cast(field.dataType)
            for field in link_type
        )
        return F.when(
            listing.is_broken(block),
            F.struct(*(value.alias(name) for value, name in zip(values, field_names))),
        )

    errors = F.filter(
        F.transform("blocks", build_error), lambda error: error.isNotNull()
    )
    rows = _explode_links(
        pages.withColumn("_missing", F.isnull("html")), F.concat("links", errors)
    )
    return rows.filter(F.col("_missing") | F.isnotnull("block_pos")).drop("_missing")


def parse_error_reason() -> Column:
    """Return the ``reason`` column for error rows from :func:`extract_links_and_errors`."""
    return (
        F.when(F.isnull("block_pos"), "missing_html")
        .otherwise("broken_block")
        .alias("reason")
    )


def heading_totals(pages: DataFrame) -> DataFrame:
    """Return one row per total stated in a heading, with ``block_pos``, ``subject``, ``measure`` and ``n``."""
    keep_cols = (*_page_columns(pages), "block_pos")
    heading = F.col("heading")
    headings = listing.headings(listing.blocks("html"))
    return (
        pages.select(
            *_page_columns(pages), F.posexplode(headings).alias("block_pos", "heading")
        )
        .filter(heading.isNotNull())
        .withColumn("subject", listing.extract_totals_subject(heading))
        .select(
            *keep_cols,
            "subject",
            F.explode(listing.parse_stated_totals(heading)).alias("measure", "n"),
        )
    )


def headlines(pages: DataFrame) -> DataFrame:
    """Return one row per page and side, with the first total ``stated`` in a heading for that side."""

    def parse_headline(heading: Column) -> Column:
        stated = F.try_element_at(listing.parse_stated_totals(heading), F.lit("total"))
        return F.struct(
            classify.classify_owner(heading).alias("country"), stated.alias("stated")
        )

    def get_first_headline(side: str) -> Column:
        return F.get(
            F.filter(
                "found", lambda x: (x["country"] == side) & x["stated"].isNotNull()
            ),
            0,
        )

    headings = listing.headings(listing.blocks("html"))
    owner_headings = F.filter(
        headings, lambda heading: classify.classify_owner(heading).isNotNull()
    )
    parsed = pages.withColumn("found", F.transform(owner_headings, parse_headline))
    return parsed.select(
        *_page_columns(pages),
        F.inline(F.array_compact(F.array(*map(get_first_headline, classify.SIDES)))),
    )


def _with_links(pages: DataFrame) -> DataFrame:
    parsed = with_loss_lists(pages)
    for expr in _link_array_exprs():
        parsed = parsed.withColumn("links", expr)
    return parsed


def _explode_links(pages: DataFrame, links: Column) -> DataFrame:
    rows = _with_links(pages).select(*_page_columns(pages), F.inline_outer(links))
    return rows.withColumns(
        {
            "equipment_type": classify.equipment_type("category"),
            "action": classify.action("action_label"),
            "unit_count": listing.unit_count("action_label"),
        }
    )


@cache
def _link_array_exprs() -> tuple[Column, Column]:
    """Build the two expressions that derive a page's ``links`` from ``lists``.

    The first extracts and sorts the links so that duplicates are adjacent. The second flags the duplicates.
    """

    def parse_item(loss_list: Column, item: Column, item_pos: Column) -> Column:
        def parse_anchor(attrs: Column, anchor: Column, link_pos: Column) -> Column:
            return F.struct(
                loss_list["block_pos"].alias("block_pos"),
                item_pos.alias("item_pos"),
                link_pos.alias("link_pos"),
                *(
                    loss_list[name].alias(name)
                    for name in ("owner_pos", "country", "category_pos", "category")
                ),
                attrs[0].alias("model"),
                attrs[1].alias("producer"),
                html.link(anchor, "href").alias("link_original"),
                listing.clean_label(html.text(anchor)).alias("action_label"),
            )

        item_attrs = F.array(
            listing.model_name(listing.item_text(item)),
            bind_once(listing.flag_address(item), classify.producer),
        )
        return bind_once(
            item_attrs,
            lambda attrs: F.transform(
                listing.anchors(item), lambda x, pos: parse_anchor(attrs, x, pos)
            ),
        )

    def parse_list(loss_list: Column) -> Column:
        items = listing.items(loss_list["list_markup"])
        return F.flatten(
            F.transform(items, lambda item, pos: parse_item(loss_list, item, pos))
        )

    def add_dedup_key(link: Column) -> Column:
        case_sensitive_fields = (
            link[name] for name in ("link_original", "country", "category")
        )
        key = F.struct(
            *case_sensitive_fields,
            F.lower(link["model"]),
            F.lower(link["action_label"]),
        )
        return F.struct(key.alias("key"), link.alias("link"))

    def flag_duplicate(keyed_link: Column, index: Column) -> Column:
        return keyed_link["link"].withField(
            "is_repeat", keyed_link["key"].eqNullSafe(F.get("links", index - 1)["key"])
        )

    return F.sort_array(
        F.transform(F.flatten(F.transform("lists", parse_list)), add_dedup_key)
    ), F.transform("links", flag_duplicate)


@cache
def _outline_array_exprs() -> tuple[dict[str, Column], ...]:
    """Build the array expressions that derive ``lists`` from ``html``. Each step indexes into earlier arrays.

    Owner headings split the page into sections, so each block is visited once.
    """
    blocks, headings, categories, section_starts = map(
        F.col, ("blocks", "headings", "categories", "cuts")
    )
    owner_positions = F.array_compact(
        F.transform(
            headings,
            lambda heading, pos: F.when(
                classify.classify_owner(heading).isNotNull(), pos
            ),
        )
    )

    def build_list_struct(pos: Column, owner_pos: Column, country: Column) -> Column:
        lookback_positions = F.sequence(pos - 1, pos - MAX_CATEGORY_DISTANCE)
        category_pos = F.get(
            F.filter(
                lookback_positions, lambda index: F.get(categories, index).isNotNull()
            ),
            0,
        )
        return F.struct(
            pos.alias("block_pos"),
            F.when(owner_pos >= 0, owner_pos).alias("owner_pos"),
            F.coalesce(country, F.lit("")).alias("country"),
            category_pos.alias("category_pos"),
            F.coalesce(F.get(categories, category_pos), F.lit("")).alias("category"),
            F.get(blocks, pos).alias("list_markup"),
        )

    def parse_section(start: Column, index: Column) -> Column:
        stop = F.coalesce(F.get(section_starts, index + 1), F.size(blocks))
        list_positions = F.filter(
            F.sequence(start, stop),
            lambda pos: listing.is_loss_list(F.get(blocks, pos)),
        )
        owner = classify.classify_owner(F.get(headings, start))
        return bind_once(
            owner,
            lambda country: F.transform(
                list_positions, lambda pos: build_list_struct(pos, start, country)
            ),
        )

    return (
        {"blocks": listing.blocks("html")},
        {"headings": listing.headings("blocks")},
        {
            "categories": F.transform(headings, listing.category_name),
            "cuts": F.concat(F.array(F.lit(-1)), owner_positions),
        },
        {"lists": F.flatten(F.transform(section_starts, parse_section))},
    )


def _page_columns(pages: DataFrame) -> list[str]:
    return [name for name in pages.columns if name != "html"]
