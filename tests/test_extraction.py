import hashlib
import random
import re
import time
from datetime import date
from html.parser import HTMLParser

from lossledger.plans import evidence, extraction
from lossledger.sources.archive import Archive
from tests.support import (
    POST_URL,
    RUSSIA,
    SAMPLE_TABLES,
    UKRAINE,
    at,
    to_multiset,
    item,
    landing,
    listing,
    collect_multiset,
)

LIST_HTML = f"<ul>{item('A', ('a.jpg', '1, sunk'))}</ul>"


def pages(*documents):
    return [(page_id, "u", at(page_id), html) for page_id, html in enumerate(documents)]


def test_extracts_entries_from_sample_page(spark, archive):
    entries = extraction.extract_entries(spark, archive(**SAMPLE_TABLES))
    columns = (
        "equipment_type",
        "category",
        "model",
        "action",
        "unit_count",
        "producer",
        "country",
    )
    assert collect_multiset(entries, *columns) == to_multiset(
        [
            ("Battle", "Tanks", "T-64Bv", "Destroyed", 1, "USSR", RUSSIA),
            ("Battle", "Tanks", "T-64Bv", "Destroyed", 3, "USSR", RUSSIA),
            ("Battle", "Tanks", "T-90A", "Abandoned", 1, RUSSIA, RUSSIA),
            ("Communication", "Radars", "Xr-1 Owl", "Captured", 1, "", RUSSIA),
        ]
    )


def test_forward_fills_side_without_limit_and_category_for_four_blocks(spark, archive):
    page = f"{LIST_HTML}<h3>UKRAINE, Of Which</h3><h3>crew's (MRAP) cars (2 of which</h3>{LIST_HTML * 5}<h3>Russia</h3>{LIST_HTML}"
    lists = extraction.loss_lists(spark, archive(listing_pages=pages(page)))
    categorised_rows = [(pos, UKRAINE, "CrewS (Mrap) Cars") for pos in (3, 4, 5, 6)]
    assert collect_multiset(lists, "block_pos", "country", "category") == to_multiset(
        [(0, "", ""), *categorised_rows, (7, UKRAINE, ""), (9, UKRAINE, "")]
    )


class ReferenceParser(HTMLParser):
    """Event-driven reference implementation for extracting a page's blocks and links."""

    def __init__(self, page):
        super().__init__()
        self.blocks = []
        self.block = None
        self.item = None
        self.link = None
        self.feed(page)

    def handle_starttag(self, tag, attributes):
        if tag in ("h3", "ul"):
            self.block = {
                "tag": tag,
                "closed": False,
                "text": "",
                "opening": [],
                "items": [],
            }
            self.blocks.append(self.block)
            self.item = self.link = None
        elif self.block and tag != "script":
            self.block["opening"].append(tag)
            if tag == "li":
                self.item, self.link = [], None
                self.block["items"].append(self.item)
            elif tag == "a" and self.item is not None:
                self.link = (
                    [dict(attributes)["href"].strip(), ""]
                    if "href" in dict(attributes)
                    else None
                )
                self.item += [self.link] if self.link else []

    def handle_endtag(self, tag):
        if self.block and tag != "script":
            self.block["opening"].append("end")
        if tag in ("a", "li"):
            self.link = None
        if tag == "li":
            self.item = None
        if self.block and tag == self.block["tag"]:
            self.block["closed"] = True
            self.block = self.item = self.link = None

    def handle_data(self, data):
        if self.block and not self.cdata_elem:
            self.block["text"] += data
            self.block["opening"] += ["text"] if data.strip() else []
            if self.link:
                self.link[1] += data


def test_malformed_html_extraction_matches_reference_parser(spark, archive):
    # Synthetic, deliberately malformed HTML.
    fragments = [
        *["<ul><li><img src=f>", "<UL class='a>b'>\n <LI> <span>", "</ul>", "</UL >"],
        *["<h3>", "<H3 id=x>", "</h3>", "<ul>"],
        *[
            "<li>",
            "</li>",
            "<a href=' x&amp;y '>",
            '<A title="href=no" HREF="z">',
            "<a name=n>",
            "</a>",
            "<abbr>",
        ]
        * 3,
        *[
            "<!-- </ul><h3> -->",
            "<script>'<ul>'</script>",
            "<ulx>",
            "<link>",
            "<b>",
            "</b>",
            "<br/>",
        ],
        *["(1, sunk)", " ", "&nbsp;", "&lt;li&gt;", "it&#39;s", "é 1 < 2 "] * 2,
        *(
            f'<i title="{html}">'
            for html in ("<!--", "<script>", "<ul>", "</ul></h3>", "<li>", "</a></li>")
        ),
        *[
            "<img alt=\"<a href='no'>\">",
            "<ul title='<h3>'><!-- <b> --><li id='<li>'><img alt='<style>'>",
        ]
        * 2,
    ]
    rng = random.Random(3)
    documents = ["".join(rng.choices(fragments, k=120)) for _ in range(600)]
    expected_blocks, expected_links = [], []
    for page_id, html in enumerate(documents):
        for pos, block in enumerate(ReferenceParser(html).blocks):
            text = block["text"].strip() if block["closed"] else None
            expected_blocks.append(
                (page_id, pos, block["tag"], not block["closed"], text)
            )
            if (
                block["closed"]
                and block["tag"] == "ul"
                and block["opening"][:2] in (["li", "img"], ["li", "span"])
            ):
                expected_links += [
                    (
                        page_id,
                        pos,
                        item_pos,
                        link_pos,
                        url,
                        label.strip(" ()").replace("'", ""),
                    )
                    for item_pos, item_links in enumerate(block["items"])
                    for link_pos, (url, label) in enumerate(item_links)
                ]
    source = archive(listing_pages=pages(*documents))
    assert len(expected_links) > 100
    assert collect_multiset(extraction.page_blocks(spark, source)) == to_multiset(
        expected_blocks
    )
    columns = (
        "page_id",
        "block_pos",
        "item_pos",
        "link_pos",
        "link_original",
        "action_label",
    )
    assert collect_multiset(
        extraction.evidence_links(spark, source), *columns
    ) == to_multiset(expected_links)


def test_ignores_markup_in_attribute_values(spark, archive):
    alt_values = [
        "<!-- flag",
        "<script>",
        "<style>",
        "<ul>",
        "</ul>",
        "<h3>",
        "<li>",
        "<a href='x'>",
        "<img src=Italy>",
    ]
    page = listing(item("T-64", ("host", "1, sunk"), (POST_URL, "2, sunk")))
    post = SAMPLE_TABLES["post_pages"][1][-1]

    def inject_alt(html, value):
        return re.sub(r"<[a-z0-9]+", lambda tag: f'{tag[0]} alt="{value}"', html)

    source = archive(
        listing_pages=pages(*(inject_alt(page, value) for value in alt_values)),
        landing_pages=[
            (
                "host",
                at(0),
                inject_alt("<p>" + landing("b.jpg"), "<!-- <img id=main-image src=no>"),
            )
        ],
        post_pages=[
            (POST_URL, 1, at(0), inject_alt(post, "<span>Jan 1, 2022</span></a><!--"))
        ],
    )
    assert collect_multiset(
        extraction.extract_entries(spark, source),
        "block_pos",
        "model",
        "producer",
        "link_final",
    ) == {(2, "T-64", "USSR", link): len(alt_values) for link in ("b.jpg", POST_URL)}
    assert evidence.post_dates(spark, source).first().event_date == date(2022, 3, 8)


def test_ignores_end_tag_in_unclosed_comment_or_script(spark, archive):
    blocks = extraction.page_blocks(
        spark, archive(listing_pages=pages("<ul>a<!-- </ul>", "<h3>a<script></h3>"))
    )
    assert collect_multiset(blocks, "broken", "text") == {(True, None): 2}


def test_rare_and_unknown_entities_decode_about_as_fast_as_common_ones(spark, archive):
    def time_decoding(entity, expected_text):
        source = archive(listing_pages=pages(f"<h3>{entity * 100_000}</h3>"))
        start_time = time.monotonic()
        assert (
            extraction.page_blocks(spark, source).collect()[0].text
            == expected_text * 100_000
        )
        return time.monotonic() - start_time

    baseline_seconds = time_decoding("&amp;", "&")
    assert (
        max(
            time_decoding("&Acy;", "\N{CYRILLIC CAPITAL LETTER A}"),
            time_decoding("&foo;", "&foo;"),
        )
        < 3 * baseline_seconds + 1
    )


def test_large_pages_are_fully_parsed_in_linear_time(spark, archive):
    link = ("a.jpg", "1, sunk")
    many_sections = listing(item("A", link)) * 20_000
    many_items = listing(*[item("A", link)] * 20_000)
    many_links = listing(item("A", *[link] * 50_000))
    start_time = time.monotonic()
    entries = extraction.extract_entries(
        spark, archive(listing_pages=pages(many_sections, many_items, many_links))
    )
    assert dict(entries.groupBy("page_id").count().collect()) == {
        0: 20_000,
        1: 20_000,
        2: 50_000,
    }
    assert time.monotonic() - start_time < 120


def test_megabyte_of_unclosed_tags_parses_quickly_without_affecting_results(
    spark, archive
):
    unclosed_tags = [
        f"<{tag} a " * 170_000 + suffix
        for tag in ("ul", "h3", "li", "a", "img", "span")
        for suffix in ("", 'b=">"')
    ]
    malformed_lists = [
        LIST_HTML.replace("</li>", f"{tags}</li>") for tags in unclosed_tags[4:]
    ]
    terminated_tags = [f"{tags}>" for tags in unclosed_tags]
    timestamp_html = '<a href="/u/status/1234567"><span>Mar 8, 2022</span>'
    source = archive(
        listing_pages=pages(
            *(LIST_HTML + tags for tags in unclosed_tags), *malformed_lists
        ),
        landing_pages=[
            (f"landing-{n}", at(0), tags + landing("b.jpg"))
            for n, tags in enumerate(terminated_tags)
        ]
        + [(f"broken-{n}", at(0), tags) for n, tags in enumerate(unclosed_tags)],
        post_pages=[
            (POST_URL, 1, at(n), f"{tags}>{timestamp_html}{tags}")
            for n, tags in enumerate(unclosed_tags)
        ],
    )
    start_time = time.monotonic()
    assert collect_multiset(
        extraction.extract_entries(spark, source), "model", "action_label"
    ) == {("A", "1, sunk"): 20}
    targets = extraction.read_archived_targets(Archive(spark, source))
    assert collect_multiset(targets, "target") == {("b.jpg",): 12, (None,): 12}
    assert collect_multiset(evidence.post_dates(spark, source), "event_date") == {
        (date(2022, 3, 8),): 12
    }
    assert time.monotonic() - start_time < 60


def test_decodes_link_entities_and_parses_deeply_nested_timestamp(spark, archive):
    page = '<ul><li><img>1 A: <a href="a&period;jpg">&lpar;1&comma; 2&comma; sunk&rpar;</a></li></ul>'
    post = (
        '<a href="/u/status/1234567">'
        + "<span>" * 50
        + "7:41 PM"
        + "</span>" * 49
        + " · Jun 3, 2022</span></a>"
    )
    source = archive(listing_pages=pages(page), post_pages=[(POST_URL, 1, at(0), post)])
    assert extraction.evidence_links(spark, source).collect() == [
        (0, 0, 0, 0, "1, 2, sunk", "Sunk", 2, "a.jpg")
    ]
    assert evidence.post_dates(spark, source).first()[-2:] == (
        "7:41 PM · Jun 3, 2022",
        date(2022, 6, 3),
    )


def test_landing_pages_resolve_one_hop_using_latest_fetch(spark, archive):
    urls = [
        "moved-on",
        "now-failed",
        "mirrored",
        "look-alike",
        "unfetched",
        "direct.jpg",
    ]
    near_match_html = '<img id="main-image-2" src="no"><!-- <i id="main-image" src="no"> --><VIDEO SRC=" v " ID=main-image>'
    source = archive(
        listing_pages=pages(listing(item("A", *((url, "1") for url in urls)))),
        landing_pages=[
            *[("moved-on", at(2), landing("new.jpg"))] * 2,
            ("moved-on", at(1), landing("old.jpg")),
            ("now-failed", at(1), landing("old.jpg")),
            ("now-failed", at(2), None),
            ("mirrored", at(1), landing("moved-on")),
            ("look-alike", at(1), near_match_html),
            ("direct.jpg", at(1), landing("ignored.jpg")),
        ],
    )
    resolved = collect_multiset(
        extraction.resolve_links(spark, source), "link_original", "link_final"
    )
    assert resolved == to_multiset(
        zip(urls, ["new.jpg", None, "moved-on", "v", None, "direct.jpg"])
    )


def test_drop_rules_apply_to_all_matches_and_patch_rules_to_first_match_per_page(
    spark, archive
):
    page = listing(
        item("T-1", *[("gone.jpg", "sunk")] * 2, *[("kept.jpg", "SUNK")] * 2)
    )
    rules = [
        (1, "patch", "Tanks", "t-1", "sunk", "gone.jpg", RUSSIA, "never shown"),
        (2, "drop", "Tanks", "t-1", None, "gone.jpg", RUSSIA, None),
        (3, "drop", "Tanks", "T-1", None, "gone.jpg", RUSSIA, None),
        (4, "drop", "Tanks", None, None, "kept.jpg", RUSSIA, None),
        (5, "patch", "Tanks", "T-1", "sunk", "kept.jpg", RUSSIA, None),
        (6, "patch", "Tanks", "T-1", "sunk", "kept.jpg", RUSSIA, "1 and 2, captured"),
        (7, "patch", "Tanks", "T-1", "Sunk", "kept.jpg", RUSSIA, "outranked"),
        (8, "other", "Tanks", "T-1", "sunk", "kept.jpg", RUSSIA, "ignored"),
    ]
    entries = extraction.extract_entries(
        spark, archive(listing_pages=pages(page, page), correction_rules=rules)
    )
    assert collect_multiset(
        entries, "link_pos", "action_label", "action", "unit_count"
    ) == {
        (2, "1 and 2, captured", "Sunk", 1): 2,
        (3, "SUNK", "Sunk", 1): 2,
    }


def test_invalid_records_are_quarantined_and_rerun_overwrites_output(
    spark, archive, tmp_path
):
    extraction.extract_entries(spark, archive(**SAMPLE_TABLES), output=str(tmp_path))
    source = archive(
        listing_pages=pages(None, f"<ul><li>{LIST_HTML}</li></ul><h3>cut off", "")
    )
    extraction.extract_entries(spark, source, output=str(tmp_path))
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/entries.parquet"), "page_id", "block_pos"
    ) == to_multiset([(1, 1)])
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/quarantine.parquet"),
        "page_id",
        "block_pos",
        "reason",
    ) == to_multiset(
        [(0, None, "missing_html"), (1, 0, "broken_block"), (1, 2, "broken_block")]
    )
    extraction.page_health(spark, source, output=str(tmp_path))
    unhealthy_df = spark.read.parquet(f"{tmp_path}/unhealthy_pages.parquet")
    assert collect_multiset(unhealthy_df, "page_id", "status") == to_multiset(
        [(0, "missing"), (1, "broken"), (2, "empty")]
    )


def test_ingestion_preserves_page_content(spark, tmp_path):
    contents = {
        1: "\N{BYTE ORDER MARK} a\r\nb\n\n",
        2: "жé😀",
        3: "жé😀",
        -4: "<p>long</p>\n" * 200_000,
    }
    for page_id, content in contents.items():
        (tmp_path / f"{page_id}.html").write_bytes(content.encode())
    (tmp_path / "notes.txt").write_text("no page")
    assert collect_multiset(
        extraction.ingest_pages(spark, str(tmp_path))
    ) == to_multiset(
        (
            page_id,
            len(content.encode()),
            len(content),
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for page_id, content in contents.items()
    )
