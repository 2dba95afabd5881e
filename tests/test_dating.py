import itertools
import random
from contextlib import suppress
from datetime import date

import pytest
from dateutil.parser import parse

from lossledger.functions import dates
from lossledger.functions.dates import DateWindow
from lossledger.plans import evidence
from tests.support import (
    at,
    to_multiset,
    evaluate_expression,
    item,
    listing,
    collect_multiset,
)

MAY = DateWindow(date(2022, 5, 25))
DECEMBER = DateWindow(date(2022, 12, 31))


def parse_stamp_dates(spark, texts, window):
    return evaluate_expression(
        spark, dates.parse_stamp_date(dates.extract_stamp_token("text"), window), texts
    )


@pytest.mark.parametrize(("window", "column"), [(MAY, 0), (DECEMBER, 1)])
def test_parses_stamp_dates_within_window(spark, window, column):
    cases = {
        "cam7x3/7/2022": ("2022-03-07", "2022-07-03"),
        "03/25/2022": ("2022-03-25", "2022-03-25"),
        "22-03-15": ("2022-03-15", "2022-03-15"),
        "2022-04-03": ("2022-03-04", "2022-03-04"),
        "2022.04/13": ("2022-04-13", "2022-04-13"),
        "23.02.2022": (None, None),
        "24.02.2022": ("2022-02-24", "2022-02-24"),
        "25.05.22": ("2022-05-25", "2022-05-25"),
        "26.05.2022": (None, "2022-05-26"),
        "31.04.2022": (None, None),
        "05.04.2210:15": (None, None),
        "05.04.0022": (None, None),
        "99.99.99x05.04.2022": (None, None),
        "10:05:22": (None, None),
        "10ж05ж22": (None, None),
        "": (None, None),
        None: (None, None),
    }
    actual = parse_stamp_dates(spark, cases, window)
    assert actual == {
        text: expected[column] and date.fromisoformat(expected[column])
        for text, expected in cases.items()
    }


def test_date_field_order_is_configurable(spark):
    ymd_window = DateWindow(orders=dates.FieldOrders(after_full_year=("ymd",)))
    assert parse_stamp_dates(spark, ["2022-04-03"], ymd_window) == {
        "2022-04-03": date(2022, 4, 3)
    }
    assert dates.parse_stamp_date_local("2022-04-03", ymd_window) == date(2022, 4, 3)


def test_field_orders_match_dateutil(spark):
    window = DateWindow(date(2024, 6, 30))

    def parse_with_dateutil(token):
        for day_first, year_first in [
            (True, False),
            (False, True),
            (True, True),
            (False, False),
        ]:
            with suppress(ValueError):
                parsed_date = parse(
                    token, dayfirst=day_first, yearfirst=year_first
                ).date()
                if window.start <= parsed_date <= window.as_of:
                    return parsed_date
        return None

    short_fields = ["01", "02", "07", "12", "13", "22", "23", "24", "29", "31"]
    triples = [
        *itertools.product(short_fields, short_fields, [*short_fields, "2023"]),
        *itertools.product(["2023"], short_fields, short_fields),
    ]
    tokens = ["-".join(fields) for fields in triples]
    assert parse_stamp_dates(spark, tokens, window) == {
        token: parse_with_dateutil(token) for token in tokens
    }


def test_local_parser_matches_column_expression(spark):
    rng = random.Random(2)
    numbers = ["2022", "22", "3", "04", "12", "13", "31", "0", "0022", "123"]
    separators = "..--//:_ж²?"
    texts = {
        "".join(
            rng.choice(numbers) + rng.choice(separators)
            for _ in range(rng.randrange(2, 6))
        )
        for _ in range(5000)
    }
    actual = parse_stamp_dates(spark, texts, DECEMBER)
    assert actual == {
        text: dates.parse_stamp_date_local(text, DECEMBER) for text in texts
    }
    assert sum(parsed_date is not None for parsed_date in actual.values()) > 50


def test_parses_dates_with_month_names(spark):
    headers = {
        "Fri, 03 Jun 2022 23:41:07 -0800": date(2022, 6, 3),
        "FRI, 3 JUN 2022": date(2022, 6, 3),
        "Thu, 01 Jan 1970 00:00:00 GMT": date(1970, 1, 1),
        "31 Apr 2022 or 1 May 2022": None,
        "1 Foo 2022": None,
        "1 Jan 0000": None,
        "junk": None,
        None: None,
    }
    assert evaluate_expression(spark, dates.header_date("text"), headers) == headers
    posts = {
        "7:41 PM · jun 3, 2022": date(2022, 6, 3),
        "Feb 30, 2022": None,
        "2h": None,
    }
    assert evaluate_expression(spark, dates.parse_post_date("text"), posts) == posts


def test_window_rejects_end_before_start():
    with pytest.raises(ValueError, match="lies before"):
        DateWindow(date(2021, 1, 1))


def test_picture_date_uses_first_successful_attempt_from_latest_fetches(spark, archive):
    source = archive(
        ocr_texts=[
            ("lowest", 4, at(0), "04.04.2022"),
            *[("lowest", 2, at(1), " 02. 04.2022\n")] * 2,
            ("withdrawn", 1, at(0), "01.04.2022"),
            ("withdrawn", 1, at(1), None),
            ("odd attempts", 0, at(0), "01.04.2022"),
            ("odd attempts", 6, at(0), "01.04.2022"),
        ],
        link_headers=[
            ("lowest", at(0), "9 Apr 2022"),
            ("withdrawn", at(1), " 9 Apr 2022"),
            ("withdrawn", at(0), "8 Apr 2022"),
            ("header only", at(0), "1 Jan 1970"),
        ],
    )
    assert collect_multiset(evidence.date_pictures(spark, source)) == to_multiset(
        [
            ("lowest", "picture", 2, "02.04.2022", date(2022, 4, 2)),
            ("withdrawn", "metadata", 6, " 9 Apr 2022", date(2022, 4, 9)),
            ("odd attempts", "metadata", 6, None, None),
            ("header only", "metadata", 6, "1 Jan 1970", None),
        ]
    )


def test_post_date_comes_only_from_its_permalink(spark, archive):
    def build_page(*links):
        return "".join(
            f'<a href="{path}">{inner_html}</a>' for path, inner_html in links
        )

    host = "https://twitter.example"
    date_span = "<span>Mar 8, 2022</span>"
    source = archive(
        post_pages=[
            (
                f"{host}/1?a&b",
                1,
                at(0),
                build_page(
                    ("/quoted", "<span>Mar 1, 2022</span>"), ("/1?a&amp;b", date_span)
                ),
            ),
            (f"{host}/2", 3, at(0), build_page(("/2", "no span"), ("/2", date_span))),
            (f"{host}/3", 1, at(0), build_page(("/3", "<span>2h</span>"))),
            (f"{host}/4", 4, at(0), build_page(("/4", date_span))),
            (f"{host}.org/5", 3, at(0), build_page((".org/5", date_span))),
        ]
    )
    assert collect_multiset(evidence.date_posts(spark, source)) == to_multiset(
        [
            (f"{host}/1?a&b", 1, "Mar 8, 2022", date(2022, 3, 8)),
            (f"{host}/2", 3, "", None),
            (f"{host}/3", 3, None, None),
            (f"{host}/4", 3, None, None),
            (f"{host}.org/5", 3, "", None),
        ]
    )


def test_backlog_reports_next_step_for_every_undated_entry(spark, archive):
    links = [
        "no-landing-page",
        "gap.jpg",
        "read.jpg",
        "spent.jpg",
        "twitter/1",
        "dated.jpg",
        "gap.jpg",
    ]
    source = archive(
        listing_pages=[
            (
                1,
                "u",
                at(0),
                listing(item("A", *((link, "1 and 2, sunk") for link in links))),
            )
        ],
        ocr_texts=[
            *(
                (url, attempt, at(0), None)
                for url in ("read.jpg", "spent.jpg")
                for attempt in range(1, 7)
            ),
            *(("gap.jpg", attempt, at(0), "x") for attempt in (1, 3, 34)),
            ("dated.jpg", 1, at(0), "1.4.22"),
        ],
        link_headers=[("spent.jpg", at(0), None)],
        post_pages=[("twitter/1", 1, at(0), None)],
    )
    assert collect_multiset(evidence.evidence_backlog(spark, source)) == to_multiset(
        [
            ("landing", "no-landing-page", None, 1, 2),
            ("ocr", "gap.jpg", 2, 2, 4),
            ("header", "read.jpg", 6, 1, 2),
            ("manual", "spent.jpg", None, 1, 2),
            ("post", "twitter/1", 2, 1, 2),
        ]
    )


def test_coverage_report_includes_all_rows_for_empty_input(spark, archive):
    coverage = evidence.dating_coverage(spark, archive())
    assert collect_multiset(coverage, "links", "dated", "percentage") == {
        (0, 0, None): 12
    }
