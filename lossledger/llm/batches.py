"""Helpers for processing Arrow batches of text within Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 * CHUNK_BYTES
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
WHITESPACE = b" \t\n\v\f\r"
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit to ``BATCH_BYTES``, unless it is already configured.

    Each task holds several off-heap copies of a batch. A text larger than the limit is still sent unsplit.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS. Reused Python workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF over UTF-8 bytes, returning one value per text. Nulls are passed as empty.

    ``func`` receives whole texts in chunks of about ``chunk_bytes``, which bounds its memory usage.
    """

    def apply(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [
                func(chunk)
                for chunk in iter_chunks(texts, flatten_bytes(texts)[1], chunk_bytes)
            ]
        )
        release_memory()
        return values

    return F.arrow_udf(apply, return_type)(F.coalesce(text, F.lit("")).cast("binary"))


def iter_chunks(
    values: pa.Array, offsets: np.ndarray, chunk_size: int
) -> Iterator[pa.Array]:
    """Yield slices of ``values``, each exceeding ``chunk_size`` by at most the size of its last value."""
    split_indices = np.flatnonzero(np.diff(offsets[:-1] // chunk_size)) + 1
    return (
        values[start:end] for start, end in pairwise([0, *split_indices, len(values)])
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and each value's offset into that buffer."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. This is the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, translation_table: bytes = _WHITESPACE_TO_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """Tokenise texts into a flat array of words, and return it with each text's offset into that array.

    Texts are split on spaces after applying ``translation_table`` with ``bytes.translate``.
    """
    data, offsets = flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_word_byte = data != ord(" ")
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = data[is_word_byte]
    words = unflatten_bytes(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def compute_byte_class_masks(words: pa.Array, byte_classes: np.ndarray) -> np.ndarray:
    """Return the bitwise OR of the ``byte_classes`` flags of each word's bytes."""
    data, offsets = flatten_bytes(words)
    return np.bitwise_or.reduceat(byte_classes[data], offsets[:-1])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent value for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def mark_repeated_ngrams(
    word_ids: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    text_indices = offsets_to_parent_indices(offsets)
    is_covered = np.zeros(len(word_ids), bool)
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + ngram_size <= offsets[1:][text_indices]
    )
    ngrams = np.column_stack(
        [text_indices[starts], *(word_ids[starts + i] for i in range(ngram_size))]
    )
    keys = pa.Array.from_buffers(
        pa.binary(ngrams.itemsize * (ngram_size + 1)),
        len(starts),
        [None, pa.py_buffer(ngrams)],
    )
    ngram_ids = keys.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    for i in range(ngram_size):
        is_covered[repeated_starts + i] = True
    return is_covered
