"""Phrase counting with the stripes pattern: each prefix maps to the counts of the words that follow it.

Every occurrence of a prefix is counted once in its stripe, under either the next word or ``NO_WORD``. A merged
stripe therefore gives the prefix's frequent extensions, its total count and its most frequent extension.

Prefixes start empty and grow by one word per pass over the texts. A phrase can be frequent only if its subphrases
without the first word and without the last word are both frequent (Apriori pruning), so each pass can collapse
most rare extensions into ``NO_WORD``.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lossledger.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    unflatten_bytes,
    flatten_bytes,
    release_memory,
    split_words,
)
from lossledger.operators.skew import get_shuffle_partitions
from lossledger.storage import Scratch

NO_WORD = ""
# Characters that end a text segment. Phrases never span segments.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
# Number of words a task pre-aggregates into stripes before emitting them.
WORDS_AT_ONCE = 2_000_000
# Cap the Bloom filter of frequent phrases at 16 MB. Saturation only adds false positives; counts stay exact.
MAX_SIEVE_BITS = 1 << 27

_BITS_PER_PHRASE = 32
_BITMAP_BITS = 1 << 15
_SALTS_PER_PARTITION = 8
_SPARK_HASH_SEED = 42
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + SEGMENT_DELIMITERS,
    string.ascii_lowercase.encode() + b" " * (1 + len(SEGMENT_DELIMITERS)),
)
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
# Stripes are shuffled as strings, which take half the bytes of a map. The key is the newline-separated prefix, salt
# and language. Counters are encoded as "of:12 and the:3", where an omitted count means 1.
_STRIPES_SCHEMA = "key string, counters string"


class FrequentPrefixes(NamedTuple):
    """Summary of the frequent phrases of one ``length``, broadcast for each pass.

    ``sieve`` is a single-hash Bloom filter of the phrases. ``hot`` holds the hashes of skewed prefixes and ``parts``
    their salt counts. All other prefixes use ``usual_parts`` salts.
    """

    length: int
    sieve: np.ndarray
    hot: np.ndarray
    parts: np.ndarray
    usual_parts: int = 1

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bits = (hashes & np.uint64(8 * len(self.sieve) - 1)).astype(np.int32)
        return (self.sieve[bits >> 3] >> (bits & 7)) & 1 == 1

    def parts_of(self, hashes: np.ndarray) -> np.ndarray:
        hot_indices = pc.index_in(pa.array(hashes), pa.array(self.hot)).fill_null(
            len(self.hot)
        )
        return np.append(self.parts, self.usual_parts).astype(np.uint64)[
            hot_indices.to_numpy()
        ]


class _TokenBatch(NamedTuple):
    """Dictionary-encoded tokens, each with a ``vocabulary`` index, a language index and an end-of-segment flag."""

    vocabulary: pa.Array
    languages: pa.Array
    ids: np.ndarray
    language_ids: np.ndarray
    is_last: np.ndarray


def build_merged_stripes(
    texts: DataFrame, max_words: int, min_count: int, scratch: Scratch
) -> list[DataFrame]:
    """Build merged stripes for each prefix length from 0 to ``max_words - 1``, given ``lang`` and ``text`` columns.

    Each row has ``lang``, ``prefix``, the ``total`` of its counters, and an ``extensions`` map of the counters that
    reach ``min_count``. A hot prefix is salted by next word across several rows. Every prefix that reaches
    ``min_count`` is included with exact counts.
    """
    spark = texts.sparkSession
    partitions = get_shuffle_partitions(texts)
    texts = texts.select("lang", F.make_valid_utf8("text").cast("binary").alias("text"))
    prefixes = FrequentPrefixes(
        0,
        np.array([255], np.uint8),
        np.empty(0, np.uint64),
        np.empty(0, int),
        partitions,
    )
    levels = []
    for length in range(max_words):
        if levels:
            prefixes = _collect_frequent_prefixes(levels[-1], length, partitions)
        prefixes_bc = spark.sparkContext.broadcast(prefixes)
        merged = _merge_stripes(
            _build_partial_stripes(texts, prefixes_bc).repartition(partitions, "key"),
            min_count,
        )
        levels.append(scratch.stage(merged, f"stripes-{length}"))
        prefixes_bc.destroy()
    return levels


def explode_phrases(stripes: DataFrame) -> DataFrame:
    """Return one row per frequent extension, with ``lang``, ``prefix``, the full ``phrase`` and ``count``."""
    exploded = stripes.select(
        "lang", "prefix", F.explode("extensions").alias("word", "count")
    )
    phrase = F.concat_ws(" ", F.nullif("prefix", F.lit("")), "word")
    return exploded.select("lang", "prefix", phrase.alias("phrase"), "count")


def _merge_stripes(stripes: DataFrame, min_count: int) -> DataFrame:
    """Sum stripes element-wise within their partitions. This needs no further shuffle and can spill to disk."""
    element = F.col("element")
    count = F.when(
        element.contains(":"), F.substring_index(element, ":", -1).cast("long")
    ).otherwise(1)
    elements = stripes.select(
        "key", F.explode_outer(F.split("counters", " ")).alias("element")
    )
    summed = elements.groupBy(
        "key", F.substring_index(element, ":", 1).alias("word")
    ).agg(F.sum(count).alias("count"))
    frequent_word = F.when(
        (F.col("count") >= min_count) & (F.col("word") != NO_WORD), F.col("word")
    )
    collapsed = summed.groupBy("key", frequent_word.alias("word")).agg(
        F.sum("count").alias("count")
    )
    entries = F.collect_list(F.when(F.isnotnull("word"), F.struct("word", "count")))
    merged = collapsed.groupBy("key").agg(
        F.sum("count").alias("total"), F.map_from_entries(entries).alias("extensions")
    )
    key_fields = F.split("key", "\n", 3)
    return merged.select(
        key_fields[2].alias("lang"),
        key_fields[0].alias("prefix"),
        "total",
        "extensions",
    )


def _collect_frequent_prefixes(
    stripes: DataFrame, length: int, partitions: int
) -> FrequentPrefixes:
    """Collect a Bloom filter of the extensions and their hot keys (at most ``_SALTS_PER_PARTITION * partitions``)."""
    phrases = explode_phrases(stripes).select(_phrase_hash().alias("hash"), "count")
    num_phrases, occurrences = phrases.agg(F.count("*"), F.sum("count")).first()
    num_bits = min(
        MAX_SIEVE_BITS,
        max(_BITMAP_BITS, 1 << (_BITS_PER_PHRASE * num_phrases).bit_length()),
    )
    bit_index = F.pmod("hash", F.lit(num_bits))
    bitmaps = phrases.groupBy(F.floor(bit_index / _BITMAP_BITS)).agg(
        F.bitmap_construct_agg(bit_index % _BITMAP_BITS)
    )
    bloom_filter = np.zeros((num_bits // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for bucket, bitmap in bitmaps.collect():
        bloom_filter[bucket] = np.frombuffer(bitmap, np.uint8)

    per_salt = (occurrences or 0) // (_SALTS_PER_PARTITION * partitions) + 1
    hot_keys = (
        phrases.filter(F.col("count") > per_salt)
        .select("hash", F.ceil(F.col("count") / per_salt))
        .collect()
    )
    hashes, salt_counts = np.array(hot_keys, np.int64).reshape(-1, 2).T
    return FrequentPrefixes(
        length, bloom_filter.ravel(), hashes.astype(np.uint64), salt_counts
    )


def _phrase_hash() -> Column:
    """Hash the language, then rotate and XOR in each word's hash. Must match :func:`_combine_hashes`."""

    def combine(acc: Column, word: Column) -> Column:
        return (
            F.shiftleft(acc, 1)
            .bitwiseOR(F.shiftrightunsigned(acc, 63))
            .bitwiseXOR(F.xxhash64(word))
        )

    return F.aggregate(F.split("phrase", " "), F.xxhash64("lang"), combine)


def _combine_hashes(acc: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (acc << 1 | acc >> 63) ^ words


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.array(
        [xxh64_intdigest(value, _SPARK_HASH_SEED) for value in values.to_numpy(False)],
        np.uint64,
    )


def _build_partial_stripes(texts: DataFrame, known: Broadcast) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _iter_token_batches(batches):
            stripes = _count_stripes(tokens, known.value)
            yield from iter_chunks(
                stripes,
                flatten_bytes(stripes["key"])[1]
                + flatten_bytes(stripes["counters"])[1],
                CHUNK_BYTES,
            )
            release_memory()

    return texts.mapInArrow(count_partition, _STRIPES_SCHEMA)


def _iter_token_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_TokenBatch]:
    """Yield batches of about ``WORDS_AT_ONCE`` tokens, never splitting a text across batches."""

    def encode_batch(buffer: list[tuple]) -> _TokenBatch:
        words, is_last, langs, word_counts = zip(*buffer)
        words, langs = (
            pa.concat_arrays(values).dictionary_encode() for values in (words, langs)
        )
        language_ids = langs.indices.to_numpy().repeat(np.concatenate(word_counts))
        dictionaries = (
            encoded.dictionary.cast(pa.binary()) for encoded in (words, langs)
        )
        return _TokenBatch(
            *dictionaries,
            words.indices.to_numpy(),
            language_ids,
            np.concatenate(is_last),
        )

    buffer, num_words = [], 0
    for batch in batches:
        for chunk in iter_chunks(batch, flatten_bytes(batch["text"])[1], CHUNK_BYTES):
            words, is_last, word_counts = _tokenize_texts(chunk["text"])
            buffer.append((words, is_last, chunk["lang"], word_counts))
            num_words += len(words)
            if num_words >= WORDS_AT_ONCE:
                token_batch, buffer, num_words = encode_batch(buffer), [], 0
                yield token_batch
    if num_words:
        yield encode_batch(buffer)


def _tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the words, an end-of-segment flag for each word, and the word count of each text."""
    data, text_starts = flatten_bytes(texts)
    segment_starts = np.union1d(
        text_starts, np.flatnonzero(_IS_SEGMENT_DELIMITER[data])
    )
    words, word_offsets = split_words(
        unflatten_bytes(data, segment_starts), _NORMALIZATION_TABLE
    )
    is_first = np.zeros(len(words) + 1, bool)
    is_first[word_offsets] = True
    return (
        words,
        is_first[1:],
        np.diff(word_offsets[np.searchsorted(segment_starts, text_starts)]),
    )


def _count_stripes(words: _TokenBatch, known: FrequentPrefixes) -> pa.RecordBatch:
    """Build partial stripes for the prefixes that pass the Bloom filter."""
    no_word_id = len(words.vocabulary)
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([NO_WORD], pa.binary())])
    word_hashes = _hash_values(vocabulary)
    ids, is_last = (
        np.pad(values, (0, known.length + 1)) for values in (words.ids, words.is_last)
    )

    # Hash the prefix starting at each position, and track whether it and its next word lie within one segment.
    size = len(words.ids)
    hashes = _hash_values(words.languages)[words.language_ids]
    in_segment = True
    has_next = np.ones(size, bool)
    for step in range(known.length):
        hashes = _combine_hashes(hashes, word_hashes[ids[step : step + size]])
        in_segment = has_next
        has_next = has_next & ~is_last[step : step + size]
    is_candidate = np.append(in_segment & known.may_hold(hashes), not known.length)
    starts = np.flatnonzero(is_candidate[:-1])
    next_words = np.where(
        has_next[starts] & is_candidate[starts + 1],
        ids[starts + known.length],
        no_word_id,
    )
    salts = (word_hashes[next_words] % known.parts_of(hashes[starts])).astype(np.int32)
    del hashes

    stripe_ids = words.language_ids[starts]
    for key_field in (*(ids[starts + step] for step in range(known.length)), salts):
        stripe_ids = (
            pa.array(stripe_ids.astype(np.int64) << 32 | key_field)
            .dictionary_encode()
            .indices.to_numpy()
        )
    representatives = np.zeros(stripe_ids.max(initial=-1) + 1, np.int64)
    representatives[stripe_ids] = np.arange(len(starts))
    elements, counts = np.unique(
        stripe_ids.astype(np.int64) << 32 | next_words, return_counts=True
    )

    prefix_words = [
        vocabulary.take(ids[starts[representatives] + step])
        for step in range(known.length)
    ]
    prefixes = pc.binary_join_element_wise(*prefix_words, b" ") if prefix_words else b""
    langs = words.languages.take(words.language_ids[starts[representatives]])
    keys = pc.binary_join_element_wise(
        prefixes, _format_numbers(salts[representatives]), langs, b"\n"
    )
    word_counts = vocabulary.take(elements & 0xFFFFFFFF), _format_numbers(
        counts, unless=counts == 1
    )
    offsets = np.searchsorted(
        elements, np.arange(len(representatives) + 1) << 32
    ).astype(np.int32)
    counters = pa.ListArray.from_arrays(
        offsets, pc.binary_join_element_wise(*word_counts, b":", null_handling="skip")
    )
    return pa.record_batch(
        [col.view(pa.string()) for col in (keys, pc.binary_join(counters, b" "))],
        ["key", "counters"],
    )


def _format_numbers(numbers: np.ndarray, unless: np.ndarray | None = None) -> pa.Array:
    return pa.array(numbers, mask=unless).cast(pa.string()).view(pa.binary())
