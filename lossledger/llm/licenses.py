"""Detect license texts with seed matching and diagonal voting.

Every word k-gram in a document is joined to its occurrences in the license templates. Each match, or
seed, votes for a diagonal: its document position minus its template offset. An exact copy of a template
puts all its votes on one diagonal, and each inserted or deleted word shifts the remaining votes by one.
Nearby diagonals are therefore merged into bands, and each band with enough votes is verified.
"""

from __future__ import annotations

import string
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossledger.llm.batches import map_texts, split_words
from lossledger.llm.license_templates import TEMPLATES, LicenseTemplate
from lossledger.llm.rows import row_key, select_before_explode
from lossledger.operators.skew import lookup
from lossledger.storage import stage

NGRAM_SIZE = 3
# Bounds the broadcast size and keeps k-gram hashes collision-free within 63 bits.
MAX_TEMPLATE_WORDS = 1_000_000
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    max_shift: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``licenses`` (the spans that match a template) for every input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Each span has a ``start`` and an exclusive ``end`` (zero-based word positions), the ``template`` index,
    its ``label``, and a ``score``: the number of in-order matching words divided by the longer of the span
    and the template. Up to ``max_shift`` consecutive words may be inserted or deleted. Overlaps within a band
    are resolved by highest score, then shortest span, then earliest start. Spans are sorted by start, end
    and template.

    Null and empty texts have no words and no spans; long texts are not truncated. Duplicate rows and rows
    with null or duplicate ids each produce an output row. Extra columns are ignored, and empty input
    returns no rows. Only seeds are shuffled, never the document text.
    """
    template_words = [
        template.text.encode().translate(_NORMALIZATION_TABLE).split()
        for template in templates
    ]
    if (
        not template_words
        or not all(template_words)
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need a word each, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    metadata_rows = [
        (
            template_id,
            label,
            len(words),
            float(min_score),
            min(max_shift, int(len(words) * (1 - min_score))),
        )
        for template_id, ((label, _, min_score), words) in enumerate(
            zip(templates, template_words)
        )
    ]
    template_metadata = _create_dataframe(
        docs, metadata_rows, "template", "label", "length", "min_score", "max_shift"
    )

    seeds = stage(_find_seed_matches(docs, template_words), "seeds")
    bands = _group_diagonal_bands(
        seeds.join(F.broadcast(template_metadata), "template")
    )
    candidates = bands.filter(
        F.size("seeds") * F.col("gram") / F.col("length") >= F.col("min_score")
    )
    verify_udf = F.arrow_udf(
        _verify_candidates, "array<struct<start: int, end: int, score: double>>"
    )
    spans = candidates.select(
        "doc",
        "template",
        "label",
        F.inline(verify_udf("seeds", "gram", "length", "min_score")),
    )
    span = F.struct("start", "end", "template", "label", "score")
    spans_by_doc = spans.groupBy("doc").agg(F.collect_list(span).alias("spans"))

    doc_rows = seeds.filter(F.isnull("template")).select("doc", "n_words")
    licenses = F.sort_array(F.coalesce("spans", F.array()))
    return lookup(doc_rows, spans_by_doc, "doc").select(
        "doc.doc_id", "n_words", licenses.alias("licenses")
    )


def _find_seed_matches(docs: DataFrame, template_words: list[list[bytes]]) -> DataFrame:
    """Return every k-gram match between a document and a template, plus one null-template row per document.

    Words in the template vocabulary get ids from 1; all others get 0. A k-gram's hash treats its word
    ids as the digits of one number, so distinct id sequences of the same length never collide.
    """
    vocab = {
        word: word_id
        for word_id, word in enumerate(sorted(set().union(*template_words)), 1)
    }

    def hash_ngram(word_ids: list[int] | list[Column]) -> int | Column:
        return reduce(lambda acc, word_id: acc * (len(vocab) + 1) + word_id, word_ids)

    postings = []
    for template_id, words in enumerate(template_words):
        gram_size, word_ids = min(NGRAM_SIZE, len(words)), [
            vocab[word] for word in words
        ]
        postings += [
            (gram_size, hash_ngram(word_ids[i : i + gram_size]), template_id, i)
            for i in range(len(words) - gram_size + 1)
        ]
    ngram_index = _create_dataframe(
        docs, postings, "gram", "hash", "template", "offset"
    )

    encoded_words = map_texts(
        partial(_encode_words, known=pa.array(list(vocab), pa.large_binary())),
        "array<int>",
    )
    encoded_docs = select_before_explode(
        docs, doc=F.struct("doc_id", row_key().alias("key")), words=encoded_words
    )
    # A zero-length gram never matches; it acts as a sentinel row for the document.
    gram_size, position = F.col("gram"), F.col("position")
    grams = encoded_docs.withColumn(
        "gram", F.explode(F.lit(sorted({0, *(posting[0] for posting in postings)})))
    )
    last_position = F.when(gram_size > 0, F.size("words") - gram_size).otherwise(0)
    grams = grams.withColumn(
        "position",
        F.explode(F.when(last_position >= 0, F.sequence(F.lit(0), last_position))),
    )
    word_ids = [
        F.get("words", position + step).cast("long") for step in range(NGRAM_SIZE)
    ]
    gram_hash = F.coalesce(
        *(
            F.when(gram_size == size, hash_ngram(word_ids[:size]))
            for size in range(1, NGRAM_SIZE + 1)
        )
    )
    grams = grams.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        gram_size,
        position,
        gram_hash.alias("hash"),
    )
    seeds = grams.join(F.broadcast(ngram_index), ["gram", "hash"], "left")
    return seeds.filter(F.isnotnull("template") | (gram_size == 0)).drop("hash")


def _group_diagonal_bands(seeds: DataFrame) -> DataFrame:
    """Group seeds by diagonal, then merge diagonals at most ``max_shift`` apart into bands."""
    group_cols = ["doc", "template", "label", "length", "min_score", "gram"]
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    votes = F.collect_set(F.array("position", "offset")).alias("votes")
    diagonals = seeds.groupBy(*group_cols, "max_shift", diagonal).agg(votes)
    window = Window.partitionBy("doc", "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "max_shift"
    )
    banded = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", F.count_if("apart").over(window)
    )
    return banded.groupBy(*group_cols, "band").agg(
        F.flatten(F.collect_list("votes")).alias("seeds")
    )


def _verify_candidates(
    seeds: pa.Array, grams: pa.Array, lengths: pa.Array, min_scores: pa.Array
) -> pa.Array:
    spans = [
        _select_best_spans(*band)
        for band in zip(
            *(arr.to_pylist() for arr in (seeds, grams, lengths, min_scores))
        )
    ]
    return pa.array(
        spans,
        pa.list_(
            pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()})
        ),
    )


def _select_best_spans(
    seeds: list[list[int]], gram_size: int, length: int, min_score: float
) -> list[tuple[int, int, float]]:
    """Greedily select a band's best non-overlapping spans that reach ``min_score``."""
    matches = {
        (position + step, offset + step)
        for position, offset in seeds
        for step in range(gram_size)
    }
    selected, covered = [], set()
    for start, end, score in sorted(
        _chain_seeds(matches, length, min_score),
        key=lambda span: (-span[2], span[1] - span[0], span[0]),
    ):
        if covered.isdisjoint(range(start, end)):
            covered.update(range(start, end))
            selected.append((start, end, score))
    return selected


def _chain_seeds(
    matches: set[tuple[int, int]], length: int, min_score: float
) -> Iterator[tuple[int, int, float]]:
    """Yield the spans whose longest increasing subsequence of word matches reaches ``min_score``.

    Starting inside a run of consecutive matches never improves the score, so only the start of each run is tried.
    """
    sorted_matches = sorted(matches, key=lambda match: (match[0], -match[1]))
    positions = [position for position, _ in sorted_matches]
    for start in {
        position
        for position, offset in matches
        if (position - 1, offset - 1) not in matches
    }:
        # tails[i] is the lowest template offset at which a chain of i + 1 matches ends.
        tails: list[int] = []
        search_end = start + length / min_score + 1 if min_score else positions[-1] + 1
        for position, offset in sorted_matches[
            bisect_left(positions, start) : bisect_left(positions, search_end)
        ]:
            chain_len = bisect_left(tails, offset)
            if (
                chain_len == len(tails)
                and (score := (chain_len + 1) / max(length, position + 1 - start))
                >= min_score
            ):
                yield start, position + 1, score
            tails[chain_len : chain_len + 1] = [offset]


def _encode_words(texts: pa.Array, known: pa.Array) -> pa.Array:
    words, offsets = split_words(texts, _NORMALIZATION_TABLE)
    word_ids = pc.index_in(words, known).fill_null(-1).to_numpy() + 1
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), word_ids)


def _create_dataframe(
    reference_df: DataFrame, rows: list[tuple], *column_names: str
) -> DataFrame:
    return reference_df.sparkSession.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names)
    )
