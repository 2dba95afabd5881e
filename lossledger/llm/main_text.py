"""Extract the main text of each web page: the content that fills the slots of its host's template.

The template identifies fixed text, repeated records (such as comments and teasers), and the average amount of prose
in each slot. The article is the element that contains most of that prose. Elements that the markup labels as a menu,
footer or advert are also removed; this is the only signal available for hosts with few pages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import pairwise
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.llm.batches import map_texts
from lossledger.llm.page_outline import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    NUM_TOKEN_KINDS,
    START,
    TEXT,
    Block,
    Element,
    PageOutline,
)
from lossledger.llm.page_templates import infer_templates
from lossledger.llm.rows import stashed_column, stash_columns, restore_columns
from lossledger.operators.skew import broadcast_or_salt
from lossledger.storage import Scratch, stage

# Score multipliers for prose inside a repeated record, inside an <article> or <main> element, and inside the
# <article> that contains the page title.
RECORD_WEIGHT = 0.05
DECLARED_ARTICLE_WEIGHT = 10
TITLE_WEIGHT = 1000
# Stop descending into an element once its own paragraphs account for this share of its prose.
MIN_OWN_PROSE_SHARE = 0.1

_SKELETON_SCHEMA = "tokens array<long>, counts array<struct<token: long, count: int, prose: int>>, content long"
_TOKEN_COUNTS_TYPE = pa.struct(
    {"token": pa.int64(), "count": pa.int32(), "prose": pa.int32()}
)
_SKELETON_TYPE = pa.struct(
    {
        "tokens": pa.list_(pa.int64()),
        "counts": pa.list_(_TOKEN_COUNTS_TYPE),
        "content": pa.int64(),
    }
)


class HostTemplate(NamedTuple):
    """A host's ``fixed`` text tokens, the roles that start ``records``, and each role's ``usual_prose`` per page."""

    fixed: frozenset[int]
    records: frozenset[int]
    usual_prose: Mapping[int, float]


def build_host_templates(pages: DataFrame, **thresholds: float) -> DataFrame:
    """Build each host's template from rows with ``url`` and ``html`` columns. See :func:`infer_templates`.

    Pages are deduplicated by text content within each host, so a duplicated article is not mistaken for a template.
    """
    skeletons = pages.select(_extract_host().alias("host"), "html").dropna()
    skeletons = skeletons.select(
        "host", map_texts(_extract_skeletons, _SKELETON_SCHEMA, "html").alias("page")
    )
    deduplicated = skeletons.groupBy("host", "page.content").agg(
        F.min("page").alias("page")
    )
    with Scratch(pages.sparkSession, "skeletons") as scratch:
        return infer_templates(
            scratch.stage(
                deduplicated["host", "page.tokens", "page.counts"], "skeletons"
            ),
            **thresholds,
        )


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article in each row's full ``html``, using :func:`build_host_templates` output.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. The text is empty if the page has no article, or if ``html`` is null or empty. A page without a host or
    a template is processed from its own markup alone, and sections with tied scores are all kept. Duplicate rows
    get the same text. Other columns are preserved, but an existing ``text`` column is overwritten. Empty input
    returns no rows.
    """
    entry = F.struct(
        "class_id", "slot", "position", "token", "pages", "occurrences", "prose"
    )
    templates_by_host = stage(
        templates.groupBy("host").agg(
            F.sort_array(F.collect_list(entry)).alias("template")
        ),
        "by-host",
    )
    joined = broadcast_or_salt(
        stash_columns(pages, host=F.coalesce(_extract_host(), F.lit(""))),
        templates_by_host,
        "host",
    )
    html = F.coalesce(stashed_column("html"), F.lit("")).cast("binary")
    return restore_columns(
        joined,
        text=F.arrow_udf(_extract_article_texts, "string")(html, "host", "template"),
    )


def extract_article_blocks(page: PageOutline, template: HostTemplate) -> list[Block]:
    """Return the blocks of a page's article in document order."""
    blocks = _filter_boilerplate_blocks(page)
    if any(block.token in template.fixed for block in blocks):
        # If the title and most of the prose are fixed, the pages are versions of one article rather than a template.
        full_article = _get_blocks_within(
            _find_article_elements(page, blocks, template._replace(fixed=frozenset())),
            page,
            blocks,
        )
        fixed_blocks = [
            block for block in full_article if block.token in template.fixed
        ]
        if 2 * _prose(fixed_blocks) > _prose(full_article) and any(
            block.element.name == "h1" for block in fixed_blocks
        ):
            return full_article

    def is_content(block: Block, next_block: Block | None) -> bool:
        """Keep non-fixed blocks, and fixed subheadings (such as "Ingredients") that precede non-fixed prose."""
        precedes_content = (
            next_block is not None
            and next_block.prose > 0
            and next_block.token not in template.fixed
        )
        return (
            block.token not in template.fixed
            or precedes_content
            and block.element.name in HEADING_TAGS - {"h1"}
        )

    candidates = _get_blocks_within(
        _find_article_elements(page, blocks, template), page, blocks
    )
    body = [
        block
        for block, next_block in pairwise([*candidates, None])
        if is_content(block, next_block)
    ]
    if not _prose(body):
        return []
    if all(block.element.name != "h1" for block in body):
        preceding = [
            block
            for block in blocks[: blocks.index(body[0])]
            if is_content(block, None)
        ]
        return _find_title_and_lead(page, preceding, body) + body
    return body


def _find_title_and_lead(
    page: PageOutline, preceding: list[Block], body: list[Block]
) -> list[Block]:
    """Return the last title before the body, plus the lead between them if the title's parent also wraps the body."""
    title_indices = [
        i for i, block in enumerate(preceding) if block.element.name == "h1"
    ]
    if not title_indices:
        return []
    title, *lead_blocks = preceding[title_indices[-1] :]
    wrapper = title.element.parent
    has_lead = wrapper.parent and _get_blocks_within([wrapper], page, body)
    return [title, *(block for block in lead_blocks if has_lead and block.prose)]


def _filter_boilerplate_blocks(page: PageOutline) -> list[Block]:
    """Drop blocks inside elements marked as boilerplate, ignoring marks on the article's containers and headings.

    The header or footer of an inset, such as a table's first row or a quotation's source, is kept as content.
    """
    prose = Counter()
    main_counts = Counter()
    content_headers = _find_content_headers(page)
    for block in page.blocks:
        prose[block.element] += (
            block.prose if block.element.name not in HEADING_TAGS else 0
        )
    for element in reversed(page.elements[1:]):
        prose[element.parent] += prose[element]
        main_counts[element] += element.name == "main" or element is page.titled_article
        main_counts[element.parent] += main_counts[element]

    marks = {None: None}
    in_article = {None: False}
    in_inset = {None: False}
    total_prose = prose[page.elements[0]]
    for element in page.elements:
        contains_article = (
            main_counts[element]
            or element.has_title
            and 2 * prose[element] > total_prose
        )
        mark = (
            None
            if contains_article and element.name in CONTAINER_TAGS
            else element.marked
        )
        if (
            element.name == "article"
            and in_article[element.parent] == "article"
            and not contains_article
        ):
            mark = "comment"
        if mark in ("header", "footer") and in_inset[element.parent]:
            mark = None
        if mark == "header" and (
            in_article[element.parent] or element in content_headers
        ):
            mark = "title"
        marks[element] = (
            mark
            if mark and marks[element.parent] in (None, "title")
            else marks[element.parent]
        )
        in_article[element] = (
            element.name
            if element.name in ("article", "main")
            else in_article[element.parent]
        )
        in_inset[element] = element.is_inset or in_inset[element.parent]
    return [
        block
        for block in page.blocks
        if not marks[block.element]
        or marks[block.element] == "title"
        and block.element.name in HEADING_TAGS
    ]


def _find_content_headers(page: PageOutline) -> set[Element]:
    """Return content headers, as opposed to page headers: those directly in a section or right before a paragraph."""
    headers, next_sibling_name = set(), {}
    for element in reversed(page.elements[1:]):
        parent = element.parent
        if (
            element.marked == "header"
            and parent.parent
            and (parent.name == "section" or next_sibling_name.get(parent) == "p")
        ):
            headers.add(element)
        next_sibling_name[parent] = element.name
    return headers


def _find_article_elements(
    page: PageOutline, blocks: list[Block], template: HostTemplate
) -> list[Element]:
    """Find the article by descending from the root while containers of one role hold most of the weighted prose."""
    prose_by_role = Counter()
    variable_prose = Counter()
    for block in blocks:
        prose_by_role[block.element.role] += block.prose
        variable_prose[block.element.role] += block.prose * (
            block.token not in template.fixed
        )

    in_record, boosts = {None: False}, {None: 1}
    for element in page.elements:
        in_record[element] = (
            in_record[element.parent]
            or element.role in template.records
            and element.name != "section"
        )
        tag_boost = (
            DECLARED_ARTICLE_WEIGHT if element.name in ("article", "main") else 1
        )
        boosts[element] = (
            TITLE_WEIGHT
            if element is page.titled_article
            else max(tag_boost, boosts[element.parent])
        )
    weights = Counter()
    non_record_counts = Counter()
    children = defaultdict(list)
    for element, token, _, prose in blocks:
        if prose and token not in template.fixed:
            role = element.role
            expected_prose = max(
                1,
                template.usual_prose.get(role, prose_by_role[role])
                - prose_by_role[role]
                + variable_prose[role],
            )
            factor = RECORD_WEIGHT ** in_record[element] * boosts[element]
            weights[element] += factor * expected_prose * prose / variable_prose[role]
            non_record_counts[element] += (
                not in_record[element] and element.name not in HEADING_TAGS
            )
    for element in reversed(page.elements[1:]):
        weights[element.parent] += weights[element]
        non_record_counts[element.parent] += non_record_counts[element]
        children[element.parent].append(element)

    def has_only_records(part: Element) -> bool:
        return bool(weights[part]) and not (
            non_record_counts[part] or part.name in HEADING_TAGS or part.is_inset
        )

    selected = page.elements[:1]
    while selected[0].name != "article":
        candidates, weight_by_role = [
            child for element in selected for child in children[element]
        ], Counter()
        for child in candidates:
            weight_by_role[child.role] += weights[child] * (
                child.name in CONTAINER_TAGS and not child.is_inset
            )
        role, max_weight = max(
            weight_by_role.items(), key=lambda item: item[1], default=(None, 0)
        )
        total_weight = sum(weights[element] for element in selected)
        paragraph_weight = total_weight - sum(
            weights[child] for child in candidates if child.name != "p"
        )
        if (
            2 * max_weight <= total_weight
            or paragraph_weight >= MIN_OWN_PROSE_SHARE * total_weight
        ):
            break
        best_indices = [
            i
            for i, child in enumerate(candidates)
            if child.role == role and weights[child]
        ]
        best_indices = [
            i for i in best_indices if candidates[i] is page.titled_article
        ] or best_indices
        is_titled_text = selected[0].parent and {"h1", "p"} <= {
            child.name for child in candidates if weights[child]
        }
        # A top-scoring container without its own title may be just one of several parts of the article.
        if not any(candidates[i].has_title for i in best_indices) and (
            is_titled_text or candidates[best_indices[0]].name == "section"
        ):
            parts = (
                candidates
                if is_titled_text
                else [
                    child
                    for child in candidates
                    if child.name == "section" and weights[child]
                ]
            )
            content_parts = [
                part
                for part in parts
                if part.role == role or not has_only_records(part)
            ]
            return selected if content_parts == candidates else content_parts
        selected = candidates[best_indices[0] : best_indices[-1] + 1]
    return selected


def _get_blocks_within(
    elements: list[Element], page: PageOutline, blocks: list[Block]
) -> list[Block]:
    subtree = set(elements)
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)
    subtree_blocks = [block for block in blocks if block.element in subtree]
    return subtree_blocks if _prose(subtree_blocks) else []


def _prose(blocks: Iterable[Block]) -> int:
    return sum(block.prose for block in blocks)


def _build_template(entries: list[dict[str, Any]]) -> HostTemplate:
    """Build a :class:`HostTemplate` from one host's template entries.

    A record is a class that repeats within a page and has at least two slots with prose, such as a name and a comment.
    """
    classes = defaultdict(list)
    for entry in entries:
        if (
            entry["token"] % NUM_TOKEN_KINDS == START
            and entry["occurrences"] > entry["pages"]
        ):
            classes[entry["class_id"], entry["slot"]].append(entry)
    records = (
        tags[0]["token"]
        for tags in classes.values()
        if sum(tag["prose"] > 0 for tag in tags) >= 2
    )
    fixed = (
        entry["token"] for entry in entries if entry["token"] % NUM_TOKEN_KINDS == TEXT
    )
    return HostTemplate(
        frozenset(fixed),
        frozenset(records),
        {entry["token"]: entry["prose"] for entry in entries},
    )


def _extract_skeletons(pages: pa.Array) -> pa.Array:
    skeletons = []
    for html in pages.to_pylist():
        page, prose = PageOutline(html.decode(errors="replace")), Counter()
        for block in page.blocks:
            prose[block.element.role] += block.prose
        counts = [
            (token, count, prose[token])
            for token, count in Counter(page.tokens).items()
        ]
        skeletons.append(
            (
                page.tokens,
                counts,
                sum(block.token for block in _filter_boilerplate_blocks(page))
                % (1 << 63),
            )
        )
    return pa.array(skeletons, _SKELETON_TYPE)


def _extract_article_texts(
    pages: pa.Array, hosts: pa.Array, templates: pa.Array
) -> pa.Array:
    texts, template_cache = [], {}
    for html, host, entries in zip(pages.to_pylist(), hosts.to_pylist(), templates):
        if host not in template_cache:
            template_cache[host] = _build_template(entries.as_py() or [])
        blocks = extract_article_blocks(
            PageOutline(html.decode(errors="replace")), template_cache[host]
        )
        texts.append("\n\n".join(block.text for block in blocks))
    return pa.array(texts, pa.string())


def _extract_host() -> Column:
    return F.nullif(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit(""))
