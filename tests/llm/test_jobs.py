"""Tests for the jobs and the pipeline on stored tables. Texts and credentials in the small tables are synthetic."""

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lossledger.cli import find_module_jobs, main
from lossledger.llm import jobs
from lossledger.llm.pieces import decode_pieces
from tests.llm.support import (
    clashing_columns_preserved,
    junk,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import to_multiset, collect_multiset

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
SECRET = "token = made-up-value"


def write_source_tables(spark, directory, **tables):
    for name, schema in SCHEMAS.items():
        with_clashing_columns(table(spark, tables.get(name, []), schema)).write.parquet(
            f"{directory}/{name}.parquet"
        )
    return str(directory)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    texts = [
        None,
        f"é {SECRET} xoxb-made-up-token",
        "All rights reserved; CC BY-NC, cc by.",
    ]
    documents = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    pages = [
        (1, "https://A.example.com/en/7?x", "<h1>é&amp;😀</h1><p>b"),
        (2, None, None),
    ]
    return write_source_tables(
        spark,
        tmp_path_factory.mktemp("small"),
        documents=documents,
        pages=pages,
        labels=[(7, None, None)],
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_source_tables(spark, tmp_path_factory.mktemp("empty"))


def test_secret_spans(spark, small):
    empty_hash, span_hash = (
        hashlib.sha256(spans).hexdigest() for spans in (b"", b"assign:2:23")
    )
    assert collect_multiset(jobs.secret_spans(spark, small)) == to_multiset(
        [
            (0, 0, 0, 0, empty_hash, ""),
            (1, 1, 0, 0, span_hash, "assign:2:23,slack:24:42"),
            (2, 0, 0, 0, empty_hash, ""),
        ]
    )


def test_license_labels(spark, small):
    assert collect_multiset(jobs.license_labels(spark, small)) == to_multiset(
        [
            (0, 0, 0, None, None, "", "", 0.0),
            (1, 9, 0, None, None, "", "", 0.0),
            (2, 8, 3, 0, 6, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        ]
    )


def test_url_verdicts(spark, small):
    assert collect_multiset(
        jobs.url_verdicts(spark, small), "page_id", "host", "path", "rule", "verdict"
    ) == to_multiset(
        [
            (1, "a.example.com", "/en/7", "example.com/en/", "block"),
            (2, "", "", None, "allow"),
        ]
    )


def test_mined_rules_block_pages_not_covered_by_site_rules(spark, tmp_path):
    quality_by_host = {"casino-poker.test": 0, "library.test": 1}
    labelled_pages = [
        (n, f"https://{host}/{n}", quality)
        for n, (host, quality) in enumerate([*quality_by_host.items()] * 15)
    ]
    expected_verdicts = {
        "https://poker.org/": "block",
        "https://casino.org/": "block",
        "https://poker.com/": "allow",
    }
    expected_verdicts |= {
        f"https://library.net/es/{n}": "block" for n in range(100, 130)
    } | {"https://library.org/es/": "allow"}
    source = write_source_tables(
        spark,
        tmp_path,
        pages=[(n, url, None) for n, url, _ in labelled_pages]
        + [(-n, url, None) for n, url in enumerate(expected_verdicts, 1)],
        labels=[(n, quality, 0) for n, _, quality in labelled_pages],
    )
    verdicts_df = (
        jobs.url_verdicts(spark, source).filter("page_id < 0").sort(F.desc("page_id"))
    )
    assert [row.verdict for row in verdicts_df.collect()] == list(
        expected_verdicts.values()
    )


def test_source_mix_is_proportional_to_sqrt_of_source_size(spark, data_dir):
    source_sizes = Counter()
    for row in pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist():
        source_sizes[row["source"]] += len(row["text"].encode()) + 1
    mixed_df = jobs.source_mix(spark, str(data_dir / "sf0.01"), epochs=100)
    actual = dict(
        mixed_df.groupBy("source").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    scale = (
        100 * source_sizes.total() / sum(size**0.5 for size in source_sizes.values())
    )
    assert actual == pytest.approx(
        {source: scale * size**0.5 for source, size in source_sizes.items()}, rel=0.15
    )


def test_piece_ids_match_sentencepiece(spark, data_dir):
    tokenizer = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.DEFAULT_TOKENIZER))
    )
    docs = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pydict()
    expected = [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in zip(docs["doc_id"], tokenizer.encode(docs["text"]))
    ]
    assert collect_multiset(
        jobs.piece_ids(spark, str(data_dir / "sf0.01"))
    ) == to_multiset(expected)


def test_missing_tokenizer_dir_raises_clear_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        jobs.read_vocabulary()


def test_main_texts(spark, small):
    expected = [(1, "https://A.example.com/en/7?x", "é&😀\n\nb", 6), (2, None, "", 0)]
    assert collect_multiset(jobs.main_texts(spark, small)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("job", "statement", "name", "sample"),
    [
        (jobs.top_collocations, jobs.TOP_COLLOCATIONS_SQL, "documents", "sf0.01"),
        (jobs.hard_negatives, jobs.HARD_NEGATIVES_SQL, "embeddings", "sf0.1"),
    ],
    ids=["top_collocations", "hard_negatives"],
)
def test_job_matches_reference_sql(spark, data_dir, job, statement, name, sample):
    result_df = job(spark, str(data_dir / sample))
    expected = duckdb.read_parquet(str(data_dir / sample / f"{name}.parquet")).query(
        name, statement
    )
    assert not result_df.isEmpty() and (
        result_df.columns,
        collect_multiset(result_df),
    ) == (expected.columns, to_multiset(expected.fetchall()))


def test_fingerprints_are_formatted_as_16_hex_digits(spark, small):
    rows = jobs.simhash_groups(spark, small).sort("doc_id").collect()
    assert rows[0] == (0, "0" * 16, 0) and all(
        row.fingerprint == f"{int(row.fingerprint, 16):016x}" for row in rows
    )


def test_cli_writes_shards(spark, small, tmp_path):
    main(
        [
            "shard_manifest",
            small,
            "--shards",
            "2",
            "--output",
            str(tmp_path),
            "--show",
            "0",
        ],
        find_module_jobs(jobs),
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard"
    ) == to_multiset([(0, 1), (1, 0), (2, 1)])


@pytest.mark.parametrize("job", [*find_module_jobs(jobs).values(), corpus_pipeline.run])
def test_empty_tables_return_empty_results(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_quality_jobs_agree_with_sample_labels(spark, data_dir):
    source = str(data_dir / "sf0.01")
    labels_df = jobs.read_table(spark, source, "labels")
    scores = jobs.quality_scores(spark, source).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    verdicts = (
        jobs.quality_verdicts(spark, source)
        .filter(~F.col("base_failed"))
        .join(labels_df, "doc_id")
        .collect()
    )
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scores
                    if row.held_out and row.quality == label
                ]
            )
            >= min_recall
        )
        assert (
            np.mean([row.kept == label for row in verdicts if row.quality == label])
            >= min_recall
        )


def test_nearest_vectors_match_brute_force(spark, data_dir):
    arrow_table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    ids = arrow_table["vec_id"].to_numpy()
    vectors = np.floor(256 * np.array(arrow_table["embedding"].to_pylist()))
    expected = []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[query_idx]
        top_k = [idx for idx in np.argsort(-scores, kind="stable") if idx != query_idx][
            :5
        ]
        expected += [
            (ids[query_idx], rank, ids[idx], scores[idx])
            for rank, idx in enumerate(top_k, 1)
        ]
    assert collect_multiset(
        jobs.nearest_vectors(spark, str(data_dir / "sf0.1"))
    ) == to_multiset(expected)
    assert to_multiset(
        duckdb.from_arrow(arrow_table)
        .query("embeddings", jobs.NEAREST_VECTORS_SQL)
        .fetchall()
    ) == to_multiset(expected)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    clean = {
        doc_id: prose(doc_id, 60_000 if doc_id >= 56 else 120) for doc_id in range(60)
    }
    with_secret = {60: f"{prose(60)} {SECRET}"}
    duplicates = {70: clean[1], 71: clean[2].replace(" ", "  ")}
    low_quality = {
        80: None,
        81: "",
        **{doc_id: junk(doc_id) for doc_id in range(82, 98)},
    }
    rows = [
        (n, text, None, [None, "web", "web"][n % 3], None)
        for n, text in (clean | with_secret | duplicates | low_quality).items()
    ]
    labels = [
        (doc_id, int(doc_id in clean), 0) for doc_id in (*range(40), *range(80, 90))
    ]
    source = write_source_tables(
        spark, tmp_path, documents=[*rows, rows[5]], labels=labels
    )

    docs_df = jobs.read_table(spark, source, "documents")
    results = []
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, docs_df, source).write.parquet(str(tmp_path / name))
        input_columns = docs_df.columns
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(docs_df.collect())
        assert clashing_columns_preserved(results[-1]) and (
            docs_df.columns == input_columns or name == corpus_pipeline.STAGES[-1][0]
        )

    filtered, deduplicated, redacted, mixed = (
        Counter((row.doc_id, row.text) for row in stage_rows)
        for stage_rows in results[:4]
    )
    assert filtered == Counter(
        [*(clean | with_secret | duplicates).items(), (5, clean[5])]
    )
    assert deduplicated == Counter((clean | with_secret).items())
    assert redacted == Counter([*clean.items(), (60, f"{prose(60)} [REDACTED]")])
    assert all(row.n_chars == len(row.text) for row in results[2])
    assert set(mixed) < set(redacted) and max(mixed.values()) > 1
    assert max(len(text) for _, text in mixed) > 300_000
    assert (
        collect_multiset(
            decode_pieces(docs_df, jobs.read_vocabulary()), "doc_id", "text"
        )
        == mixed
    )
    assert collect_multiset(corpus_pipeline.run(spark, source)) == to_multiset(
        results[-1]
    )
