import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from lossledger.llm.jobs import DEFAULT_TOKENIZER
from lossledger.llm.pieces import decode_pieces, encode_pieces
from lossledger.llm.viterbi import Segmenter
from lossledger.llm.vocabulary import load_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    documents,
    prose,
    table,
    with_clashing_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_bytes()


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return load_vocabulary(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_proto=model_file)


def encode(vocabulary, texts):
    return (
        Segmenter(vocabulary)
        .encode(pa.array([text.encode() for text in texts], pa.binary()))
        .to_pylist()
    )


def test_bpe_ids_match_sentencepiece(vocabulary, library, data_dir):
    rng = random.Random(0)
    pieces = [
        vocabulary.spellings[token_id].decode() for token_id in vocabulary.sorted_ids
    ]
    texts = (
        pq.read_table(data_dir / "sf0.01" / "documents.parquet")["text"].to_pylist()
        + pieces
    )
    texts += ["".join(rng.choices(pieces, k=4)) for _ in range(20_000)]
    texts += [
        prefix + unit * n
        for prefix in ("", "x")
        for unit in (" ", "a", "-", "=*", "ab")
        for n in range(70)
    ]
    assert encode(vocabulary, texts) == library.encode(texts)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.text(
            st.characters(codec="utf-8", exclude_characters="▁")
            | st.sampled_from(" the\n")
        ),
        min_size=1,
    )
)
def test_arbitrary_unicode_encoding_matches_sentencepiece(vocabulary, library, texts):
    assert encode(vocabulary, texts) == library.encode(texts)


def test_windowed_encoding_of_long_words_matches_sentencepiece(vocabulary, library):
    rng = random.Random(0)
    units = (" ", "a", "-", "=*", "ab", "abc", "the", "ошибка", "_", "x", "████░")
    texts = [
        prefix + unit * rng.randint(4100, 6000)
        for prefix in ("", "qu")
        for unit in units
    ]
    texts += [
        "".join(rng.choices(alphabet, k=40_000))
        for alphabet in ("ACGT", "ab", "etaoins", "-=")
    ]
    texts.append("".join(rng.choice("aelo") * rng.randint(1, 700) for _ in range(60)))
    assert encode(vocabulary, texts) == library.encode(texts)


def test_long_word_needs_far_fewer_search_steps_than_characters(
    vocabulary, library, monkeypatch
):
    steps = []
    original_best_paths = Segmenter._best_paths
    monkeypatch.setattr(
        Segmenter,
        "_best_paths",
        lambda self, words: steps.append(len(words))
        or original_best_paths(self, words),
    )
    assert encode(vocabulary, ["a" * 200_000]) == library.encode(["a" * 200_000])
    assert sum(steps) < 10_000


def test_falls_back_to_full_search_when_windows_mismatch(
    vocabulary, library, monkeypatch
):
    word = "ab" * 2500
    original_best_paths = Segmenter._best_paths
    call_sizes = []

    def mismatched_best_paths(self, words):
        call_sizes.append(len(words))
        paths = original_best_paths(self, words)
        return paths if len(words) >= len(word) or len(call_sizes) == 1 else paths * 0

    monkeypatch.setattr(Segmenter, "_best_paths", mismatched_best_paths)
    assert encode(vocabulary, [word]) == library.encode([word]) and call_sizes[
        -1
    ] >= len(word)


def test_unigram_ids_match_sentencepiece(model_file):
    # Reuse the same pieces with synthetic scores. Multiples of 0.25 sum without floating-point error.
    model = ModelProto.FromString(model_file)
    rng = random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randint(8, 60) / 4
    unigram_model = model.SerializeToString()
    texts = [*(prose(seed) for seed in range(200)), "ꙮꙮ  x\n", ""]
    assert encode(load_vocabulary(unigram_model), texts) == SentencePieceProcessor(
        model_proto=unigram_model
    ).encode(texts)


def test_rejects_model_with_lossy_normalisation(model_file):
    model = ModelProto.FromString(model_file)
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="normalises"):
        load_vocabulary(model.SerializeToString())


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "  lead and trail  ",
        "<s> </s> <unk> <0x41>",
        "▁ marks▁",
        "\ufeffmark",
        "ab" * 2**14,
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(1, "twice")] * 2]
    encoded_df = encode_pieces(
        with_clashing_columns(table(spark, rows), "token_ids"), vocabulary, verify=True
    )
    result = decode_pieces(encoded_df, vocabulary, "decoded").collect()
    assert to_multiset((row.doc_id, row.decoded) for row in result) == to_multiset(
        rows
    ) and clashing_columns_preserved(result)
    for row in result:
        assert row.round_trip
        if row.text is None:
            assert row.token_ids is None
        else:
            assert library.decode(row.token_ids) == row.text
            assert "▁" in row.text or row.token_ids == library.encode(row.text)


def test_decodes_special_and_invalid_token_ids(spark, vocabulary, library):
    hello_ids = library.encode("Hello there")
    valid_sequences = [
        [1, *hello_ids, 2],
        [1, 2],
        [],
        [0, *hello_ids],
        [3 + 0xFF, *hello_ids],
        [3 + ord(" "), *hello_ids],
    ]
    df = table(
        spark,
        enumerate([*valid_sequences, [None, -1, 10**6], None]),
        "number long, token_ids array<int>",
    )
    texts = [row.text for row in decode_pieces(df, vocabulary).sort("number").collect()]
    assert texts == [*(library.decode(ids) for ids in valid_sequences), " ⁇ " * 3, None]


def test_empty_input_and_null_text_round_trip(spark, vocabulary):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
    assert decode_pieces(
        encode_pieces(documents(spark, [None]), vocabulary), vocabulary
    ).collect() == [(0, None, None)]
