import random
import re

import pytest

from lossledger.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NAMES,
    NOTICES,
    LicenseTemplate,
)
from lossledger.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import to_multiset, collect_multiset


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_scan(text, phrases):
    words = tokenize(text)
    spans = [
        (start, start + len(phrase_words), phrase_idx, phrase.label, 1.0)
        for phrase_idx, (phrase, phrase_words) in enumerate(
            (phrase, tokenize(phrase.text)) for phrase in phrases
        )
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    return len(words), sorted(spans)


def test_finds_all_exact_phrase_matches(spark):
    phrases = [
        *BASE_PHRASES,
        *LICENSE_NAMES,
        LicenseTemplate("word", "copyleft"),
        LicenseTemplate("loop", "by by by by"),
    ]
    rng = random.Random(0)
    fragments = [
        *(phrase.text for phrase in phrases),
        "CC",
        "by",
        "Public",
        "license",
        "2",
        "ALL_RIGHTS",
        "reservedé",
        "x",
    ]
    random_texts = [
        rng.choice([" ", "-", ".\n"]).join(rng.choices(fragments, k=rng.randint(1, 12)))
        for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "cc by " * 3000,
        prose(1, 30_000) + " (CC-BY)",
    ]
    rows = [
        *enumerate(texts),
        (None, "cc by"),
        (3, "MIT license"),
        *[(-1, "All rights reserved")] * 2,
    ]
    result_df = scan_licenses(
        with_clashing_columns(table(spark, rows), "n_words", "template"), phrases
    )
    assert collect_multiset(result_df) == to_multiset(
        (doc_id, *reference_scan(text, phrases)) for doc_id, text in rows
    )


def test_fuzzy_matches_edited_notices_but_not_scrambled_ones(spark):
    words = [f"w{i}" for i in range(40)]
    cases = {
        "whole, twice": (words * 2, [(2, 42, 1.0), (42, 82, 1.0)]),
        "words added": (
            [*words[:12], "x", "y", *words[12:28], "z", *words[28:]],
            [(2, 45, 40 / 43)],
        ),
        "words missing": (words[:15] + words[18:], [(2, 39, 37 / 40)]),
        "a word changed": ([*words[:20], "x", *words[21:]], [(2, 42, 39 / 40)]),
        "half of it": (words[:20], []),
        "halves far apart": (words[:20] + ["x"] * 30 + words[20:], []),
        "neighbouring runs swapped": ([words[i ^ 4] for i in range(40)], []),
    }
    docs_df = documents(
        spark, [" ".join(["a", "b", *text, "c"]) for text, _ in cases.values()]
    )
    results = (
        scan_licenses(docs_df, [LicenseTemplate("notice", " ".join(words), 0.7)])
        .sort("doc_id")
        .collect()
    )
    spans = {
        name: [(span.start, span.end, span.score) for span in row.licenses]
        for name, row in zip(cases, results)
    }
    assert spans == {name: expected for name, (_, expected) in cases.items()}


def test_detects_standard_notices_in_comment_blocks(spark):
    texts = [
        f"{prose(1)}\n# " + notice.text.upper().replace(" ", "\n# ", 5)
        for notice in NOTICES
    ]
    for notice, row in zip(
        NOTICES, scan_licenses(documents(spark, texts)).sort("doc_id").collect()
    ):
        assert (120, notice.label, 1.0) in [
            (span.start, span.label, span.score) for span in row.licenses
        ]


def test_detects_notice_after_repeated_prefix(spark):
    notice = next(
        notice
        for notice in NOTICES
        if tokenize(notice.text)[:3] == ["permission", "is", "hereby"]
    )
    texts = [
        "Permission is hereby noted here. " * repeats + notice.text
        for repeats in range(40)
    ]
    for row in scan_licenses(documents(spark, texts), [notice]).collect():
        assert row.licenses == [(5 * row.doc_id, row.n_words, 0, notice.label, 1.0)]


def reference_best_score(words, template):
    """Return the best alignment score of any text span against the template. Words match only within a shared trigram."""
    matches = {
        (pos + step, offset + step)
        for pos in range(len(words) - 2)
        for offset in range(len(template) - 2)
        if words[pos : pos + 3] == template[offset : offset + 3]
        for step in range(3)
    }
    best_score = 0
    for start in range(len(words)):
        row = [0] * (len(template) + 1)
        for pos in range(start, len(words)):
            prev_row, row = row, [0]
            for offset in range(len(template)):
                row.append(
                    max(
                        row[-1],
                        prev_row[offset + 1],
                        prev_row[offset] + ((pos, offset) in matches),
                    )
                )
            best_score = max(best_score, row[-1] / max(len(template), pos + 1 - start))
    return best_score


def test_randomly_edited_notices_match_reference_alignment(spark):
    rng = random.Random(0)
    template = [f"w{i}" for i in range(40)]
    texts = []
    for _ in range(120):
        words = list(template)
        for _ in range(rng.randint(0, 9)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = ["x"] * rng.randint(0, 2)
        texts.append(
            [*template[:3], "y"] * rng.randint(0, 5)
            + words
            + ["y", *template[-3:]] * rng.randint(0, 3)
        )
    result_df = scan_licenses(
        documents(spark, map(" ".join, texts)),
        [LicenseTemplate("notice", " ".join(template), 0.75)],
    )
    expected = [
        [score] * (score >= 0.75)
        for score in (reference_best_score(words, template) for words in texts)
    ]
    assert [
        [span.score for span in row.licenses]
        for row in result_df.sort("doc_id").collect()
    ] == expected
    assert 10 < expected.count([]) < 60


def test_empty_table_returns_no_rows_and_empty_template_raises(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [LicenseTemplate("wordless", "...")])
