"""Vectorised Viterbi segmentation over batches of words.

For a unigram model the best path is the one with the highest total score. A BPE model's scores are
merge ranks, so their sum is meaningless. However, a path is the BPE segmentation if and only if BPE
leaves every pair of adjacent pieces unchanged, so BPE uses the same search with all other transitions masked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lossledger.llm.batches import unflatten_bytes, flatten_bytes
from lossledger.llm.vocabulary import HASH_BASE, Vocabulary

NO_PIECE = -1
_CHARACTERS_PER_BATCH = 1 << 15
_SMALL_BATCH_WORDS = 32
_LONG_WORD_THRESHOLD = 4096
# Divisible by most piece lengths, so windows over a run of one repeated character usually stay aligned.
_WINDOW_STRIDE = 240
_BLOOM_FILTER_BITS = _MEMO_BITS = 20


class Segmenter:
    """Tokenises texts into vocabulary pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.longest = int(vocabulary.lengths.max())
        self.powers = np.array(
            [pow(HASH_BASE, power, 1 << 64) for power in range(self.longest + 1)],
            np.uint64,
        )
        self.scores = np.append(vocabulary.scores, -np.inf)
        self.sieve = np.zeros(1 << _BLOOM_FILTER_BITS, bool)
        self.sieve[_hash_slots(vocabulary.sorted_keys, _BLOOM_FILTER_BITS)] = True
        self.memo = np.full(1 << _MEMO_BITS, -1, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of each text, which must be valid UTF-8. Each distinct word is segmented once.

        A word boundary is any position that no piece can span, e.g. before a space, a digit or a line break.
        """
        data, offsets = flatten_bytes(texts)
        if self.vocabulary.adds_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + np.append(0, non_empty.cumsum())
        boundaries = np.append(_is_utf8_start_byte(data), True)
        boundaries[1:-1] &= ~self.vocabulary.joined_bytes[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(boundaries, offsets)), encoded.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        characters = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_offsets = np.flatnonzero(_is_utf8_start_byte(data))
        starts = np.searchsorted(char_offsets, offsets)
        lengths = np.diff(starts)
        piece_ending_at = np.empty(len(characters), np.int32)
        for length in np.unique(lengths):
            group_starts = starts[:-1][lengths == length]
            batch_size = max(1, _CHARACTERS_PER_BATCH // length)
            if (
                length > _LONG_WORD_THRESHOLD
                and self.vocabulary.merge_scores is not None
            ):
                for start in group_starts:
                    piece_ending_at[start : start + length] = self._stitched_path(
                        characters[start : start + length]
                    )
                continue
            for batch_start in range(0, len(group_starts), batch_size):
                positions = (
                    group_starts[batch_start : batch_start + batch_size]
                    + np.arange(length)[:, None]
                )
                piece_ending_at[positions] = self._best_paths(characters[positions])

        ids = np.full(len(data), NO_PIECE, np.int32)
        ids[char_offsets] = piece_ending_at
        is_unknown = np.repeat(
            piece_ending_at == self.vocabulary.unknown_id,
            np.diff(char_offsets, append=len(data)),
        )
        ids[is_unknown] = self.vocabulary.byte_ids[data[is_unknown]]
        non_empty = np.flatnonzero(ids != NO_PIECE)
        return pa.ListArray.from_arrays(
            np.searchsorted(non_empty, offsets).astype(np.int32), ids[non_empty]
        )

    def _stitched_path(self, word: np.ndarray) -> np.ndarray:
        """Return the BPE path for one long word by segmenting overlapping windows in batches.

        Two paths that share a piece can be joined at that piece, since every transition in the result is
        valid under BPE. If a window shares no piece with the path so far, windowing restarts at one of that
        path's piece boundaries. If that also fails, fall back to searching the whole word.
        """
        overlap = 3 * self.longest
        path = np.empty(len(word), np.int32)
        path_end = 0
        batch_start = 0
        max_windows = len(word)
        while path_end < len(word):
            width = min(_WINDOW_STRIDE + overlap, len(word) - batch_start)
            starts = range(batch_start, len(word) - width + 1, _WINDOW_STRIDE)[
                : min(max_windows, _CHARACTERS_PER_BATCH // width)
            ]
            max_windows = 0
            for start, window in zip(
                starts, self._best_paths(word[np.add.outer(np.arange(width), starts)]).T
            ):
                tail = path[start:path_end]
                matches = (
                    np.flatnonzero((tail == window[: len(tail)]) & (tail != NO_PIECE))
                    if path_end
                    else [0]
                )
                if not len(matches):
                    break
                path[start + matches[0] : start + width] = window[matches[0] :]
                path_end = start + width
                max_windows = max_windows + 2
            if not max_windows:
                return self._best_paths(word[:, None])[:, 0]
            batch_start = (
                path_end
                - overlap
                + np.argmax(path[path_end - overlap : path_end] != NO_PIECE)
                + 1
            )
        return path

    def _best_paths(self, characters: np.ndarray) -> np.ndarray:
        """Return the best-path piece ending at each character, for equal-length words given one per column."""
        length, num_words = characters.shape
        word_indices = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full(
            (length + 1, num_words), self.vocabulary.unknown_id, np.int32
        )
        for start in range(0, length, _CHARACTERS_PER_BATCH):
            lookback = min(start, self.longest)
            lattice = self._lattice(
                characters[start - lookback : start + _CHARACTERS_PER_BATCH]
            )[lookback:]
            if (
                self.vocabulary.merge_scores is not None
                and num_words < _SMALL_BATCH_WORDS
            ):
                self._remember_steps(lattice)
            for end, pieces in enumerate(lattice, start + 1):
                pieces = pieces[-end:]
                piece_starts = slice(end - len(pieces), end)
                path_scores = best_scores[piece_starts] + self.scores[pieces]
                if self.vocabulary.merge_scores is not None:
                    transitions = np.flatnonzero(path_scores > -np.inf)
                    allowed = self._may_follow(
                        backpointers[piece_starts].take(transitions),
                        pieces.take(transitions),
                    )
                    path_scores.put(transitions[~allowed], -np.inf)
                best_rows = path_scores.argmax(axis=0)
                best_scores[end], backpointers[end] = (
                    path_scores[best_rows, word_indices],
                    pieces[best_rows, word_indices],
                )

        path = np.full((length, num_words), NO_PIECE, np.int32)
        ends = np.full(num_words, length)
        while len(word_indices):
            path[ends - 1, word_indices] = pieces = backpointers[ends, word_indices]
            ends -= self.vocabulary.lengths[pieces]
            word_indices = word_indices[ends > 0]
            ends = ends[ends > 0]
        return path

    def _lattice(self, characters: np.ndarray) -> np.ndarray:
        """Return the piece id of each substring, indexed by end position, length (longest first) and word."""
        length, num_words = characters.shape
        max_piece_length = min(length, self.longest)
        lattice = np.full((length, max_piece_length, num_words), NO_PIECE, np.int32)
        hashes = np.zeros((length + 1, num_words), np.uint64)
        for size in range(1, max_piece_length + 1):
            hashes = (hashes[:-1] + characters[size - 1 :] + 1) * self.powers[1]
            lattice[size - 1 :, -size] = self._probe(hashes.ravel(), size).reshape(
                hashes.shape
            )
        char_pieces = lattice[:, -1]
        char_pieces[char_pieces == NO_PIECE] = self.vocabulary.unknown_id
        return lattice

    def _probe(self, hashes: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Look up piece ids by hash and length. A Bloom filter skips the binary search for most misses."""
        sorted_keys = self.vocabulary.sorted_keys
        pieces = np.full(len(hashes), NO_PIECE, np.int32)
        candidates = np.flatnonzero(self.sieve[_hash_slots(hashes, _BLOOM_FILTER_BITS)])
        hashes = hashes[candidates]
        lengths = np.broadcast_to(lengths, len(pieces))[candidates]
        positions = np.searchsorted(sorted_keys[:-1], hashes)
        candidate_ids = self.vocabulary.sorted_ids[positions]
        hits = (sorted_keys[positions] == hashes) & (
            self.vocabulary.lengths[candidate_ids] == lengths
        )
        pieces[candidates] = np.where(hits, candidate_ids, NO_PIECE)
        return pieces

    def _remember_steps(self, lattice: np.ndarray) -> None:
        """Warm the cache for all adjacent pieces in bulk, as a small batch would check only a few pairs per call."""
        edges = np.argwhere(lattice != NO_PIECE)
        for ends, rows, word_indices in np.array_split(
            edges.T, len(edges) // _CHARACTERS_PER_BATCH + 1, axis=1
        ):
            right = lattice[ends, rows, word_indices]
            left = lattice[
                np.maximum(ends - self.vocabulary.lengths[right], 0), :, word_indices
            ]
            is_piece = left != NO_PIECE
            self._may_follow(left[is_piece], right.repeat(is_piece.sum(axis=1)))

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return :meth:`_stay_apart` for each pair, memoised in a fixed-size cache."""
        pair_keys = left.astype(np.int64) * len(self.scores) + right
        slots = _hash_slots(pair_keys.view(np.uint64) * self.powers[1], _MEMO_BITS)
        entries = self.memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            self.memo[slots[misses]] = entries[misses] = pair_keys[
                misses
            ] << 1 | self._stay_apart(left[misses], right[misses])
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE builds both pieces without merging across their boundary. The leftmost merge wins ties."""
        vocab = self.vocabulary
        allowed = (vocab.first_parts[right, 0] >= 0) | (right == vocab.unknown_id)
        pending = np.flatnonzero(
            (vocab.first_parts[left, 0] >= 0) & (vocab.first_parts[right, 0] >= 0)
        )
        left = left[pending] * self.longest
        right = right[pending] * self.longest
        while len(pending):
            left_part = vocab.last_parts.take(left)
            right_part = vocab.first_parts.take(right)
            merged_hash = (
                vocab.keys[left_part] * self.powers[vocab.lengths[right_part]]
                + vocab.keys[right_part]
            )
            boundary_score = self.scores[
                self._probe(
                    merged_hash, vocab.lengths[left_part] + vocab.lengths[right_part]
                )
            ]
            left_score = vocab.merge_scores.take(left)
            right_score = vocab.merge_scores.take(right)
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[pending[merges_across]] = False
            active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            left = (left + (left_score >= right_score))[active]
            right = (right + (left_score < right_score))[active]
            pending = pending[active]
        return allowed


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data >> 6 != 0b10


def _hash_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (64 - bits)).view(np.int64)
