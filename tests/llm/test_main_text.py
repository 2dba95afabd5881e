"""All sites, articles and reader comments in these tests are synthetic."""

import html
import random
import re
import time
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from lossledger.llm import jobs
from lossledger.llm.main_text import (
    HostTemplate,
    extract_article_blocks,
    extract_main_text,
    build_host_templates,
)
from lossledger.llm.page_outline import END, PageOutline
from lossledger.llm.page_templates import NO_SLOT, iter_token_positions
from tests.llm.support import (
    clashing_columns_preserved,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import to_multiset, collect_multiset

SCHEMA = "url string, html string, expected string"


def make_sentence(rng, num_words):
    return " ".join(prose(rng.random(), num_words).split())


def make_unlabelled_page(host, page_id):
    """Build a page whose sections are identifiable only by position. The ad and comments may be longer than the article."""
    rng = random.Random(f"{host}{page_id}")
    title = make_sentence(rng, 5)
    paragraphs = [
        make_sentence(rng, rng.choice([3, 80])) for _ in range(rng.randint(1, 5))
    ]
    body = [f"<p>{paragraph}" for paragraph in paragraphs]
    body.insert(
        rng.randrange(len(body)), f"<div class=k>{host} needs your support.</div>"
    )
    comments = "".join(
        f"<div class=f><div class=g>{make_sentence(rng, 2)}</div><p>{make_sentence(rng, 70)}</p></div>"
        for _ in range(rng.randint(0, 9))
    )
    offer = "<div class=o>Three months for the price of one.</div>" * (page_id % 3 == 0)
    page = (
        f"<div class=a>Welcome to {host}</div><div class=b><div class=c>{make_sentence(rng, 25)}</div>"
        f"<div class='d n{page_id}'><h1>{title}</h1><div class=i>{''.join(body)}{offer}</div></div>"
        f"<div class=e><h4>Your say</h4>{comments}</div></div><div class=h>Printed {make_sentence(rng, 4)}</div>"
    )
    return f"https://{host}/{page_id}", page, "\n\n".join([title, *paragraphs])


def run_extraction(spark, rows):
    pages_df = with_clashing_columns(
        table(spark, rows, SCHEMA), "text", "host", "template"
    )
    result = extract_main_text(pages_df, build_host_templates(pages_df)).collect()
    assert clashing_columns_preserved(result) and all(
        row.host == "host" for row in result
    )
    return to_multiset((row.url, row.html, row.text) for row in result)


def extract_without_template(page):
    return [
        block.text
        for block in extract_article_blocks(
            PageOutline(page), HostTemplate(frozenset(), frozenset(), {})
        )
    ]


def test_host_template_extracts_articles_that_single_page_extraction_misses(spark):
    rows = [
        make_unlabelled_page(host, page_id)
        for host, num_pages in (("a.test", 60), ("B.test", 15))
        for page_id in range(num_pages)
    ]
    assert all(
        "\n\n".join(extract_without_template(page)) != expected
        for _, page, expected in rows
    )
    assert run_extraction(spark, rows) == to_multiset(rows)


def test_equivalence_classes_group_tokens_by_occurrence_vector_and_nest(spark):
    rows = [make_unlabelled_page("a.test", page_id) for page_id in range(30)]
    outlines = [PageOutline(page) for _, page, _ in rows]
    template = {
        row.token: row
        for row in build_host_templates(table(spark, rows, SCHEMA)).collect()
    }
    by_vector = defaultdict(set)
    by_class = defaultdict(set)
    for token, row in template.items():
        vector = tuple(page.tokens.count(token) for page in outlines)
        assert (row.pages, row.occurrences) == (sum(map(bool, vector)), sum(vector))
        by_vector[vector].add(token)
        by_class[row.class_id].add(token)
    assert sorted(map(sorted, by_vector.values())) == sorted(
        map(sorted, by_class.values())
    )

    blocks = {
        block.text: block
        for page in outlines
        for block in page.blocks
        if block.token in template
    }
    assert set(blocks) == {
        "Welcome to a.test",
        "a.test needs your support.",
        "Three months for the price of one.",
        "Your say",
    }
    comment = next(
        row
        for row in template.values()
        if row.slot == blocks["Your say"].element.role + END
    )
    assert (
        template[blocks["Your say"].token].slot == NO_SLOT
        and len(by_class[comment.class_id]) == 6
    )


def test_interleaved_class_is_split_by_slot():
    class_by_token = {1: 0, 2: 0, 3: 0, 7: 5, 8: 5}
    expected_positions = [
        (1, 0, NO_SLOT),
        (7, 0, 1),
        (2, 1, NO_SLOT),
        (8, 1, 2),
        (3, 2, NO_SLOT),
    ]
    assert (
        list(iter_token_positions([1, 7, 99, 2, 8, 3], class_by_token))
        == expected_positions
    )


def test_preserves_duplicates_revisions_shared_passages_and_subheadings(spark):
    def make_page(host, page_id, *blocks):
        markup = f"<h1>{blocks[0]}</h1>" + "".join(
            f"<p>{block}</p>" for block in blocks[1:]
        )
        return (
            f"http://{host}/{page_id}",
            f"<nav>{page_id}</nav><article>{markup}</article>",
            "\n\n".join(blocks),
        )

    rng = random.Random(0)
    story = make_sentence(rng, 90)
    passage = make_sentence(rng, 60)
    rows = [make_page("copies.test", n, "Title", story) for n in range(9)]
    rows += [
        make_page("versions.test", n, "Title", story, f"Update {n}.") for n in range(9)
    ]
    rows += [
        make_page(
            "quotes.test",
            n,
            f"Title {n}",
            make_sentence(rng, 9),
            *[passage] * (n % 3 > 0),
        )
        for n in range(30)
    ]
    for n in range(5):
        recipe = f"<div><h1>Dish {n}</h1><h2>Method</h2><p>Stir it {n} times, then serve.<h2>See also</h2></div>"
        rows.append(
            (
                f"http://cook.test/{n}",
                recipe,
                f"Dish {n}\n\nMethod\n\nStir it {n} times, then serve.",
            )
        )
    assert run_extraction(spark, rows) == to_multiset(rows)


def test_handles_edge_case_pages_and_host_skew_without_broadcast_joins(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    paragraphs = [f"Paragraph {i}." for i in range(50_000)]
    rows = [
        *(make_unlabelled_page("hot.test", page_id) for page_id in range(600)),
        *[make_unlabelled_page("hot.test", 1)] * 3,
        ("https://hot.test/null", None, ""),
        ("https://hot.test/empty", "", ""),
        ("https://hot.test/long", "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        (None, "<p>No address", "No address"),
        ("no host", "Plain text", "Plain text"),
        (None, None, ""),
    ]
    assert run_extraction(spark, rows) == to_multiset(rows)
    assert run_extraction(spark, []) == Counter()


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>x --><P>a<BR>b</P>",
            ["a b"],
        ),
        (
            "<p> a \n\t<b>b</b>c&nbsp;&amp;lt;&#233;&#x1F600; 1 < 2 &#" + "9" * 5000,
            ["a bc &lt;é😀 1 < 2 �"],
        ),
        (
            "<p><img alt='<!-- > <nav>'>a<p><b>b<br><p>c</b> d</p>e<hr>f",
            ["a", "b", "c d", "e", "f"],
        ),
        (
            "<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        (
            "<header><h1>Site</h1></header><nav>m</nav><aside>s</aside><form>f</form><footer>c</footer>",
            [],
        ),
        (
            "<div id=cookieBar>n</div><p>a<span hidden>h</span><button>b</button><div role=navigation>m</div>",
            ["a"],
        ),
        (
            "<article><header><h1>T</h1><p>By me</header><p>Story<article>Nice!</article></article>",
            ["T", "Story"],
        ),
        (
            "<div><div class=post-header><h1>T</h1><p>By me</div><p>Story</div>",
            ["T", "Story"],
        ),
        (
            "<form><div class='page sidebar-left'><h1>T</h1><p>Story</p><div class=ad>Buy</div></div>",
            ["T", "Story"],
        ),
        (
            "<div class='post has-comments'><p>Story</div><ol class=comment-list><li>A much longer comment",
            ["Story"],
        ),
        (
            "<div>Some unnamed side text</div><main><p>Story <a href=x>with a link</a></main>",
            ["Story with a link"],
        ),
        (
            "<div><a href=a>Home</a> <a href=b>About</a></div><div><p>The story</div>",
            ["The story"],
        ),
        (
            "<a name=top><a href=x>Home<div><h2 id=related-work>Work</h2><p>Story</div>",
            ["Work", "Story"],
        ),
        (
            "<nav>m</nav><article><p><a href=x>Only a link</a></article>",
            ["Only a link"],
        ),
        ("<div class=x>Even</div><div class=y>Tied</div>", ["Even", "Tied"]),
    ],
    ids=lambda value: value[:30] if isinstance(value, str) else "",
)
def test_extracts_single_page_without_template(page, expected):
    assert extract_without_template(page) == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<article><p>*<table><tr class=header><th>a<tr><td>b<tr class=footer><td>c</table>",
            "*abc",
        ),
        (
            "<article><p>*<blockquote><p>a<footer>b</footer></blockquote><footer>x</footer>",
            "*ab",
        ),
        (
            "<table><tr class=header><th>x<tr><td><h1>T</h1><p>*<tr class=footer><td>y</table>",
            "T*",
        ),
        ("<div><p>a<table><tr><th>b<td class=v>*<td>c</table><p>d</div>", "ab*cd"),
        (
            "<div><h1 class=page-header>T</h1><p>*<h2 class=section-header>a</h2><ul><li>b</div>",
            "T*ab",
        ),
        (
            "<div><header><h1>T</h1></header><p>*<section><header><h2>a</h2></header>*</section></div>",
            "T*a*",
        ),
        ("<div><header class=site-header><h1>x</h1></header><p>*</div>", "*"),
        ("<div><header><h1>x</h1></header><h1>T</h1><p>*</div>", "T*"),
        (
            "<div><h1>T</h1><div class=k>a</div><a href=u>x</a><div class=m><p>*</div></div>",
            "Ta*",
        ),
        ("<h1>T</h1><div class=k>x</div><div class=m><p>*</div>", "T*"),
        (
            "<div><h1>T</h1><p>a</p><div class=m><p>*</div><h2>b</h2><p>c</div><div class=k>x</div>",
            "Ta*bc",
        ),
        (
            "<h1>T</h1><section id=k><h2>a</h2>b</section><section id=m>*</section><section id=n>c</section>",
            "Tab*c",
        ),
        (
            "<div><h1>T</h1><p>a</p>b<div class=m><p>*</div><ul><li><a href=u>c</a></ul></div>",
            "Tab*c",
        ),
        (
            "<header><h1>x</h1></header><article><h1>T</h1><p>a</article><article><p>*</article><div>*</div>",
            "Ta",
        ),
        (
            "<div class='page sidebar-right'><article><h1>T</h1><p>a</article></div><div id=comments>*</div>",
            "Ta",
        ),
        (
            "<div class=sidebar><article><h1>x</h1><p>y</article></div><div><h1>T</h1><p>*</div>",
            "T*",
        ),
        (
            "<article class='post comments-open'><h2>T</h2><p>*<div id=respond>x</div></article>",
            "T*",
        ),
        ("<section class=k>x</section><section class=m><h1>T</h1><p>*</section>", "T*"),
        (
            "<article><svg><title/></svg><script src='s' /><p>*<!-- x --!><p>a<iframe src=u/>y</iframe>",
            "*a",
        ),
        (
            "\N{BYTE ORDER MARK}<p>*<b style='Visibility: hidden'>x</b><p style=backface-visibility:hidden>a",
            "*a",
        ),
        (
            "<p>*<ins class=adsbygoogle>x</ins><div id=disqus_thread>y</div><p>a</br>b",
            ["*", "a b"],
        ),
    ],
)
def test_keeps_short_article_blocks_alongside_longest_block(page, expected):
    long_text = " ".join(["word"] * 50)
    assert extract_without_template(page.replace("*", long_text)) == [
        block.replace("*", long_text) for block in expected
    ]


def test_keeps_article_sections_and_drops_unlabelled_comment_section(spark):
    def make_page(page_id):
        rng = random.Random(page_id)
        blocks = title, lead, first, body, last = [
            make_sentence(rng, num_words) for num_words in (4, 9, 12, 200, 7)
        ]
        comments = [
            f"<div><div>{make_sentence(rng, 2)}</div><p>{make_sentence(rng, 40)}</div>"
            for _ in range(page_id % 6)
        ]
        markup = (
            f"<div class=a><h1>{title}</h1><div class=b>{lead}</div><div class=c>Please support us.</div>"
            f"<section class=d><p>{first}</section><section class=e><p>{body}</section><section class=f><p>{last}"
            f"</section><section class=g><h3>Readers on {title}</h3>{''.join(comments)}</section></div>"
        )
        return f"https://parts.test/{page_id}", markup, "\n\n".join(blocks)

    rows = list(map(make_page, range(24)))
    assert run_extraction(spark, rows) == to_multiset(rows)


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<a b='",
        "<!--",
        "<script ",
        "<div>x",
        "<b>",
        "</i>",
        "<b><p>x</b>",
        "&a",
        "<table><th>x",
    ],
)
def test_malformed_html_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    extract_without_template(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_extracts_sample_articles_with_and_without_semantic_markup(spark, data_dir):
    sample_pages = pq.read_table(data_dir / "sf0.1" / "pages.parquet").to_pylist()
    rows = []
    for page in sample_pages:
        fragments = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", " ", fragment)).split())
            for fragment in fragments
        )
        unlabelled_html = re.sub(
            "<(nav|article|footer)>",
            r"<div class=x\1>",
            page["html"].replace('"ad"', "y"),
        )
        unlabelled_html = re.sub("</(nav|article|footer)>", "</div>", unlabelled_html)
        rows.append((page["url"], unlabelled_html, "\n\n".join(filter(None, blocks))))
    result_df = jobs.main_texts(spark, str(data_dir / "sf0.1"))
    assert collect_multiset(result_df, "url", "text") == to_multiset(
        (url, text) for url, _, text in rows
    )
    assert run_extraction(spark, rows) == to_multiset(rows)
