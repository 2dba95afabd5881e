import csv as standard_csv
import html as standard_html
import io
import random
from html.entities import html5

from pyspark.sql import functions as F

from lossledger.functions import classify, csv, html, listing, text
from tests.support import evaluate_expression

TEXT_COLUMN = "text"


def check(spark, expression, cases):
    assert evaluate_expression(spark, expression, cases) == cases


def test_title_case_matches_python(spark):
    names = [
        "QX-4BK",
        "152mm msta-b",
        "o'neil  d'arc",
        " lead and trail ",
        "ÉCLAIR ünter",
        "жук-ЩА",
        "ΟΔΟΣ",
        "a_b",
        "",
    ]
    check(
        spark,
        text.title_case(TEXT_COLUMN),
        {**{name: name.title() for name in names}, None: None},
    )


def test_trim_and_remove_whitespace_handle_unicode_whitespace(spark):
    padded = "\N{NO-BREAK SPACE}\t a \N{NO-BREAK SPACE}b\r\n\N{IDEOGRAPHIC SPACE}"
    check(
        spark,
        text.trim(TEXT_COLUMN),
        {padded: "a \N{NO-BREAK SPACE}b", " \n": "", None: None},
    )
    check(
        spark, text.remove_whitespace(TEXT_COLUMN), {padded: "ab", text.WHITESPACE: ""}
    )


def test_match_key_ignores_case_and_punctuation_but_not_accents(spark):
    cases = {
        "T-64 BV": "t64bvx",
        "Légers_2²": "légers_2²x",
        "ЖУК!": "жукx",
        "": "x",
        None: None,
    }
    check(spark, text.build_match_key(TEXT_COLUMN, F.lit("X.")), cases)


def test_entities_are_decoded_exactly_once(spark):
    named_entities = [
        "&amp;lt;",
        "a &lt;b&gt; &quot;&apos;",
        "&eacute;&ndash;&nbsp;",
        "R&D; &; &",
    ]
    numeric_entities = ["&#39;&#8217;&#x1F600;", "&#xD800;&#9999999;"]
    check(
        spark,
        html.decode_entities(TEXT_COLUMN),
        {
            value: standard_html.unescape(value)
            for value in named_entities + numeric_entities
        },
    )
    attribute_cases = {
        "?a=1&copy=2&notes": "?a=1&copy=2&notes",
        "a&period;jpg&amp": "a.jpg&",
        None: None,
    }
    check(spark, html.decode_entities(TEXT_COLUMN, in_attribute=True), attribute_cases)


def test_decodes_all_html5_entities(spark):
    named_entities = [f"a&{name}b" for name in html5] + [
        "&notit;",
        "&unknown;",
        "&#;&#x;",
    ]
    numeric_entities = [f"&#{code};" for code in (0, *range(128, 161), 10**30)] + [
        "&#39 &#x00000000027s &#X92;"
    ]
    check(
        spark,
        html.decode_entities(TEXT_COLUMN),
        {
            value: standard_html.unescape(value)
            for value in named_entities + numeric_entities
        },
    )


def test_text_strips_tags_before_decoding(spark):
    cases = {
        "a<b>b</b><br/>c": "abc",
        "&lt;b&gt;x": "<b>x",
        "1 < 2 > 0": "1 < 2 > 0",
        '<i title="a>b">c': "c",
    }
    check(spark, html.text(TEXT_COLUMN), cases)


def test_text_strips_comments_scripts_and_styles_even_if_unclosed(spark):
    cases = {
        "a<!-- <h3>x</h3> -->b<SCRIPT src=x>'<!--'</Script >c<style>h3{}</style>d": "abcd",
        "a<!-- <script> -->b": "ab",
        "a<script>b<h3>c</h3>": "a",
        "a<!-- b": "a",
        "<scripted>a": "a",
    }
    check(spark, html.text(TEXT_COLUMN), cases)


def test_get_attribute_handles_syntax_variants(spark):
    cases = {
        '<img data-src="no" src="yes">': "yes",
        "<IMG SRC = 'it\"s'/>": 'it"s',
        "<img alt=' src=\"no\"' src=bare/path>": "bare/path",
        '<img src="a&amp;b" src="second">': "a&b",
        '<img hidden src="">': "",
        '<img alt="x"><img src="other">': None,
        "": None,
    }
    check(spark, html.get_attribute(TEXT_COLUMN, "src"), cases)


def test_first_element_includes_nested_elements(spark):
    cases = {
        "<b>x</b><span><span>a</span> b</span><span>c</span>": "a b",
        "<span>open": "open",
        "none": "",
    }
    cases["</span>x<span>a" + "<SPAN>" * 50 + "b" + "</span>" * 50 + "c</span>d"] = (
        "abc"
    )
    check(spark, html.text(html.find_first_element(TEXT_COLUMN, "span")), cases)


def test_parses_outcome_and_unit_count_from_labels(spark):
    cases = {
        "1, destroyed": ("Destroyed", 1),
        "1 and 2, BURNED": ("Destroyed", 2),
        "1, 2, 3 and 4, scuttled": ("Sunk", 4),
        "7, captured and later destroyed": ("Destroyed", 1),
        "7, captured and later abandoned": ("Abandoned", 1),
        "7, abandoned and captured and abandoned": ("Captured", 1),
        "7, damaged and abandoned": ("Abandoned", 1),
        "damaged": ("Damaged", 1),
        "8, Stripped": ("8, Stripped", 1),
        "5, damaged, later captured": ("Captured", 2),
        "4, destroyed by 152 mm shell": ("Destroyed", 2),
        "1,2,3, sunk": ("Sunk", 2),
        "": ("", 1),
    }
    check(
        spark,
        F.struct(classify.action(TEXT_COLUMN), listing.unit_count(TEXT_COLUMN)),
        cases,
    )


def test_classification_uses_first_matching_rule(spark):
    flags = {
        "Union_of_SOVIET_Russia": "USSR",
        "soviet_russia": "Russian Federation",
        "Great_Britain": "United Kingdom",
    }
    check(spark, classify.producer(TEXT_COLUMN), {**flags, "Czech": "", None: ""})
    equipment_types = {
        "Engineers Trucks": "Engineering",
        "Medical Trucks": "Logistics",
        "JAMMERS": "Communication",
    }
    check(
        spark,
        classify.equipment_type(TEXT_COLUMN),
        {**equipment_types, "": "Battle", None: None},
    )
    aliases = {
        "Former Soviet Union": "USSR",
        "russia": "russia",
        "Czech Republic": "Czechia",
        None: None,
    }
    check(spark, classify.normalize_country(F.col(TEXT_COLUMN)), aliases)
    routes = {
        "x/twitter.png": "post",
        "x/Twitter/12345678": "landing",
        "a.12345": "image",
        "a.123456": "landing",
    }
    check(spark, classify.route(TEXT_COLUMN), {**routes, "": "landing"})


def test_extracts_model_names(spark):
    cases = {
        "4 T-64BV: (1, sunk)": "T-64Bv",
        "4  spaced 'out' : x": " Spaced Out ",
        "4 no colon)": "No Colon",
        "nospace:x": "Nospace",
        "late: space": "",
        "": "",
    }
    check(spark, listing.model_name(TEXT_COLUMN), cases)


def test_parses_stated_totals(spark):
    cases = {
        "Side - 9, of which: destroyed: 5, Captured : 4": (
            "Side",
            {"total": 9, "destroyed": 5, "Captured": 4},
        ),
        "A, B And (MRAP) C (2, of which a: 1, b: ?, c: 1: 2, a: 7)": (
            "A and B and C",
            {"total": 2, "a": 7},
        ),
        "A - B - 3, of which": ("A - B", {"total": 3}),
        "A (3, of which total: 4)": ("A", {"total": 4}),
        "A (3, of which a: 1": ("", None),
        "A - 3, Of Which": ("", None),
        "A\n - 3, of which": ("", None),
        f"A - {'9' * 19}, of which": ("", None),
    }
    heading = F.col(TEXT_COLUMN)
    check(
        spark,
        F.struct(
            listing.extract_totals_subject(heading),
            listing.parse_stated_totals(heading),
        ),
        cases,
    )


def test_csv_fields_round_trip_with_stdlib_writer(spark):
    rng = random.Random(1)
    cases = {'a,"never closed': None, 'a,"b""': None, ",": ["", ""], '"",x': ["", "x"]}
    for _ in range(300):
        values = [
            "".join(rng.choices('a é,;"', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        line = io.StringIO()
        quoting = rng.choice([standard_csv.QUOTE_ALL, standard_csv.QUOTE_MINIMAL])
        standard_csv.writer(line, lineterminator="", quoting=quoting).writerow(values)
        cases[line.getvalue()] = values
    check(spark, csv.fields(F.col(TEXT_COLUMN)), cases)
