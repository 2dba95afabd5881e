"""SentencePiece encoding and decoding of a text column. Neither requires a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    unflatten_bytes,
    flatten_bytes,
    release_memory,
)
from lossledger.llm.rows import stashed_column, stash_columns, restore_columns
from lossledger.llm.viterbi import Segmenter
from lossledger.llm.vocabulary import Vocabulary

# Encode in larger chunks, since they contain a higher proportion of repeated words.
_ENCODE_CHUNK_BYTES = 4 * CHUNK_BYTES


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Add ``token_ids``, the SentencePiece encoding of the full ``text`` without BOS and EOS tokens.

    Unlike SentencePiece, which treats its whitespace marker U+2581 as a space, this encodes the marker
    as byte pieces so that every text round-trips. Invalid UTF-8 is replaced with U+FFFD.
    With ``verify``, the ids are decoded in the same task, and ``round_trip`` flags whether they match the text.

    Null text yields null and empty text yields an empty array. Ties between unigram paths go to the longer
    final piece. Duplicate rows get the same encoding, and empty input yields empty output. Other columns are
    preserved, but existing columns with an output name, such as ``token_ids``, are overwritten.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = Vocabulary(*broadcast_vocab.value)
        segmenter = Segmenter(vocab)
        decode = _make_decoder(vocab)
        # Token ids use more memory than their text, so yield per chunk rather than per batch.
        for texts in batches:
            for chunk in iter_chunks(
                texts, flatten_bytes(texts)[1], _ENCODE_CHUNK_BYTES
            ):
                ids = segmenter.encode(chunk)
                decoded = decode(ids) if verify else pa.nulls(len(ids), pa.binary())
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])
            release_memory()

    encoded = F.arrow_udf(encode, "ids array<int>, decoded binary")(
        F.make_valid_utf8("text").cast("binary")
    )
    output_columns = {
        "token_ids": F.when(stashed_column("text").isNotNull(), F.col("coded.ids"))
    }
    if verify:
        output_columns["round_trip"] = F.col("coded.decoded") == F.coalesce(
            stashed_column("text"), F.lit("")
        ).cast("binary")
    return restore_columns(stash_columns(docs, coded=encoded), **output_columns)


def decode_pieces(
    rows: DataFrame, vocabulary: Vocabulary, output: str = "text"
) -> DataFrame:
    """Decode ``token_ids`` into the text column named by ``output``.

    Null yields null and an empty array yields an empty string. Control tokens produce no text, and null or
    out-of-vocabulary ids decode as the unknown token. Byte pieces that are not valid UTF-8 become U+FFFD.
    """
    text = F.make_valid_utf8(
        F.arrow_udf(_make_decoder(vocabulary), "binary")("token_ids").cast("string")
    )
    return rows.withColumn(output, F.when(F.isnotnull("token_ids"), text))


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Return a function that decodes token id lists to bytes, stripping the prefix space added by encoding."""
    piece_bytes = pa.array(vocabulary.spellings, pa.large_binary())
    unknown_id = vocabulary.unknown_id
    has_prefix_space = np.array(
        [vocabulary.adds_space and piece[:1] == b" " for piece in vocabulary.spellings]
    )
    has_prefix_space[[unknown_id, *vocabulary.byte_ids]] = False

    def decode_chunk(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(piece_bytes)), ids, unknown_id)
        data, piece_offsets = flatten_bytes(piece_bytes.take(ids))
        offsets = piece_offsets[
            np.append(0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum())
        ]
        starts = offsets[:-1][np.diff(offsets) > 0]
        space_indices = starts[
            has_prefix_space[ids[np.searchsorted(piece_offsets, starts, "right") - 1]]
        ]
        return unflatten_bytes(
            np.delete(data, space_indices),
            offsets - np.searchsorted(space_indices, offsets),
        ).cast(pa.binary())

    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                decode_chunk(chunk)
                for chunk in iter_chunks(
                    id_lists, id_lists.offsets.to_numpy(), CHUNK_BYTES
                )
            ]
        )

    return decode
