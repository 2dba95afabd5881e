"""All credentials in these tests are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lossledger.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from lossledger.llm.trigrams import (
    MATCH_ALL,
    search,
    build_trigram_postings,
    build_trigram_query,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    documents,
    table,
    with_clashing_columns,
)
from tests.support import to_multiset, collect_multiset

HEX = "0123456789abcdef" * 2
SAMPLES = {
    "assign": "API_Key' : \"made/up+value",
    "access": "AKIA" + "MADEUP01" * 2,
    "hex": HEX,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "MadeUp" * 6,
    "slack": "xoxb-made-up-for-tests",
    "stripe": "sk_live_" + "MadeUp" * 3,
    "google": "AIza" + "MadeUp_" * 5,
    "jwt": "eyJMadeUpOne.eyJMadeUpTwo.MadeUpThree",
    "bearer": "Authorization: Bearer made.up.for.the.tests",
    "url_password": "://user:madeup@",
}


def reference_scan(text):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def reference_redaction(text):
    masked_positions = {
        i for _, start, end in reference_scan(text) for i in range(start, end)
    }
    parts = (
        char if i not in masked_positions else "#" * (i - 1 not in masked_positions)
        for i, char in enumerate(text or "")
    )
    return text and "".join(parts)


def satisfies(text, query):
    results = (
        part in text.lower() if isinstance(part, str) else satisfies(text, part)
        for part in query.parts
    )
    return all(results) if query.needs_all else any(results)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    fragments = [
        *SAMPLES.values(),
        "token=",
        "Secret: ",
        "passwd",
        "AKIA",
        "abc",
        "😀",
        "é",
        "İ",
        " ",
        " ",
        "\n",
        HEX[:23],
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *SAMPLES.values(),
        *random_texts,
        f"é token={HEX} " * 8000,
        "x" * 500_000 + " " + SAMPLES["access"],
    ]
    return [
        *enumerate(texts),
        (None, SAMPLES["assign"]),
        (3, SAMPLES["github"]),
        *[(-1, "secret=repeated")] * 2,
    ]


def test_span_offsets_are_in_code_points(spark):
    texts = [
        f'😀 token = "{HEX}"',
        "token=token: abcdefg",
        "PASSWORD:12345 passwd:123456",
        "AKIA" + "A" * 15,
    ]
    assert [
        row.secrets
        for row in find_secrets(documents(spark, texts)).sort("doc_id").collect()
    ] == [
        [("assign", 2, 43), ("hex", 11, 43)],
        [],
        [("assign", 15, 28)],
        [],
    ]


def test_trigram_index_has_no_false_negatives(spark, rows):
    scanned_df = find_secrets(with_clashing_columns(table(spark, rows), "secrets"))
    result = scanned_df.collect()
    assert to_multiset((row.doc_id, row.secrets) for row in result) == to_multiset(
        (doc_id, reference_scan(text)) for doc_id, text in rows
    )
    assert {span.kind for row in result for span in row.secrets} == {
        rule.kind for rule in RULES
    }
    assert clashing_columns_preserved(result)
    assert not re.search(
        "Python|Pandas|Arrow",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_redaction_masks_only_matched_spans(spark, rows, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    redacted_df = redact_secrets(table(spark, rows), mask="#")
    assert collect_multiset(redacted_df) == to_multiset(
        (doc_id, reference_redaction(text)) for doc_id, text in rows
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert build_trigram_query("a[bc]d?e.*fgh").trigrams() == {
        "abe",
        "ace",
        "abd",
        "acd",
        "bde",
        "cde",
        "fgh",
    }
    for pattern in ("abc|d", "(abc)*", "ab.c", r"\p{L}abc", "[a[b]]cd", "(?iu)ask"):
        assert build_trigram_query(pattern) == MATCH_ALL


REGEX_COMBINATORS = st.sampled_from(
    ["{}{}", "({}|{})", "({})?{}", "({})+{}", "({}){{2}}{}"]
)
PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "ab", "bca", "[ab]", "[^a]", ".", r"\b"]),
    lambda inner: st.builds(str.format, REGEX_COMBINATORS, inner, inner),
    max_leaves=6,
)


@settings(database=None, deadline=None, max_examples=300)
@given(PATTERNS, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(pattern.replace(r"\b", "()"), alphabet="abcB "))
    assert satisfies(text, build_trigram_query(pattern))


def test_postings_search_filters_candidates(spark):
    queries = {
        "both": build_trigram_query("abc.*xyz"),
        "either": build_trigram_query("abc|xyz"),
    }
    postings_df = build_trigram_postings(
        documents(spark, ["XYZ éabc", "abc", "ab c", None]), ["abc", "xyz"]
    )
    assert collect_multiset(search(postings_df, queries), "satisfies") == to_multiset(
        [[["both", "either"]], [["either"]]]
    )


def test_supports_custom_rules_and_empty_input(spark):
    custom_rules = [SecretRule("pin", r"\d{4}")]
    assert find_secrets(
        documents(spark, ["pin 1234"]), custom_rules
    ).first().secrets == [("pin", 4, 8)]
    assert find_secrets(documents(spark, [])).collect() == []
