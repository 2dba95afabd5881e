"""Parse a SentencePiece model file into the arrays used for encoding and decoding."""

from __future__ import annotations

import math
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

SPACE_MARKER = "▁"
# Any large odd number works. This one is 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15
_PieceType = ModelProto.SentencePiece


class Vocabulary(NamedTuple):
    """Tokeniser lookup tables, indexed by piece id unless noted. Pieces use plain spaces, not the space marker."""

    spellings: list[bytes]
    lengths: np.ndarray
    scores: np.ndarray
    keys: np.ndarray
    # Hashes of the NORMAL pieces in ascending order, and the corresponding piece ids.
    sorted_keys: np.ndarray
    sorted_ids: np.ndarray
    # The fallback piece id for each byte value, and whether each byte pair occurs within any piece.
    byte_ids: np.ndarray
    joined_bytes: np.ndarray
    # BPE only, indexed by piece id and merge step: the first and last sub-pieces, and the next merge's score.
    first_parts: np.ndarray | None
    last_parts: np.ndarray | None
    merge_scores: np.ndarray | None
    unknown_id: int
    adds_space: bool


def load_vocabulary(model_bytes: bytes) -> Vocabulary:
    """Parse the contents of a unigram or BPE ``.model`` file.

    The model must be lossless: byte fallback enabled, with no normalisation or user-defined pieces.
    """
    model = ModelProto.FromString(model_bytes)
    _require_lossless(model)
    texts = [piece.piece.replace(SPACE_MARKER, " ") for piece in model.pieces]
    piece_types = [piece.type for piece in model.pieces]
    piece_to_id = {
        text: piece_id
        for piece_id, text in enumerate(texts)
        if piece_types[piece_id] == _PieceType.NORMAL
    }
    byte_ids = {
        int(text[1:-1], 16): piece_id
        for piece_id, text in enumerate(texts)
        if piece_types[piece_id] == _PieceType.BYTE
    }
    unknown_id = piece_types.index(_PieceType.UNKNOWN)

    id_to_bytes = {piece_id: text.encode() for text, piece_id in piece_to_id.items()}
    joined_bytes = np.zeros(1 << 16, bool)
    joined_bytes[
        [
            left << 8 | right
            for piece_bytes in id_to_bytes.values()
            for left, right in pairwise(piece_bytes)
        ]
    ] = True
    id_to_bytes |= {piece_id: bytes([value]) for value, piece_id in byte_ids.items()}
    id_to_bytes[unknown_id] = model.trainer_spec.unk_surface.encode()

    normal_ids = np.array(list(piece_to_id.values()), np.int32)
    lengths = np.ones(len(texts), np.int32)
    hashes = np.zeros(len(texts), np.uint64)
    lengths[normal_ids], hashes[normal_ids] = [len(text) for text in piece_to_id], [
        _hash_text(text) for text in piece_to_id
    ]
    sorted_ids = normal_ids[np.argsort(hashes[normal_ids])]
    if len(np.unique(hashes[normal_ids])) < len(normal_ids):
        raise ValueError("two pieces have the same hash")
    scores = np.array([piece.score for piece in model.pieces])
    # SentencePiece's penalty for an out-of-vocabulary character.
    scores[unknown_id] = scores[normal_ids].min() - 10

    is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
    return Vocabulary(
        [id_to_bytes.get(piece_id, b"") for piece_id in range(len(texts))],
        lengths,
        scores,
        hashes,
        hashes[sorted_ids],
        sorted_ids,
        np.array([byte_ids[value] for value in range(256)], np.int32),
        joined_bytes,
        *(
            _build_merge_histories(piece_to_id, scores.tolist())
            if is_bpe
            else (None, None, None)
        ),
        unknown_id,
        model.normalizer_spec.add_dummy_prefix,
    )


def _require_lossless(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    checks = {
        "is neither unigram nor BPE": trainer.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "has no byte fallback": not trainer.byte_fallback,
        "normalises its input": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "marks spaces in an unusual way": trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces,
        "has user-defined or unused pieces": any(
            p.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED) for p in model.pieces
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"the model {' and '.join(errors)}")


def _hash_text(text: str) -> int:
    return reduce(
        lambda acc, character: (acc + ord(character) + 1) * HASH_BASE % (1 << 64),
        text,
        0,
    )


def _build_merge_histories(
    piece_to_id: dict[str, int], scores: list[float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Record the BPE merges that build each piece from its characters. Unreachable pieces get -1 as their first part."""
    if not set("".join(piece_to_id)) <= set(piece_to_id):
        raise ValueError(
            "the model has pieces with characters that are not pieces themselves"
        )
    shape = len(scores), max(map(len, piece_to_id))
    first_parts = np.full(shape, -1, np.int32)
    last_parts = np.full(shape, -1, np.int32)
    merge_scores = np.full(shape, -math.inf, np.float32)
    for text, piece_id in piece_to_id.items():
        parts, history = list(text), []
        while merges := [
            (scores[piece_to_id[a + b]], -i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in piece_to_id
        ]:
            score, neg_index = max(merges)
            history.append((piece_to_id[parts[0]], piece_to_id[parts[-1]], score))
            parts[-neg_index : 2 - neg_index] = [
                parts[-neg_index] + parts[1 - neg_index]
            ]
        if len(parts) == 1:
            history.append((piece_id, piece_id, -math.inf))
            for table, values in zip(
                (first_parts, last_parts, merge_scores), zip(*history)
            ):
                table[piece_id, : len(values)] = values
    return first_parts, last_parts, merge_scores
