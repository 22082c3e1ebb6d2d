"""Word tokenisation, character n-gram features and sliding windows over texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm.arrays import (
    BYTE_MASKS,
    hash_spans,
    to_lowercase_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    slices,
    take_rows,
    find_true_runs,
    sliding_uint64,
)

NGRAM_SIZES = (3, 4, 5)

# A feature is either an n-gram's raw bytes or a word's hash with this bit set.
WORD_FLAG_BIT = np.uint64(1 << 63)

_FEATURE_BATCH_SIZE = 1 << 18


def feature_specificity(features: np.ndarray) -> np.ndarray:
    """Return 1 for words and the longest n-grams, and less for shorter ones, which can match by chance."""
    return 0.3 ** sum(features <= BYTE_MASKS[size] for size in NGRAM_SIZES[:-1])


def _count_ngrams(lengths: np.ndarray) -> list[np.ndarray]:
    return [np.maximum(lengths + 3 - size, 0) for size in NGRAM_SIZES]


def _write_ngrams(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    out: np.ndarray,
    out_offsets: np.ndarray,
) -> None:
    """Write each word's n-grams to ``out``, starting at its entry in ``out_offsets``."""
    padded_offsets = lengths_to_offsets(lengths + 1)
    padded = np.full(padded_offsets[-1] + 1, 32, np.uint8)
    padded[concat_ranges(padded_offsets[:-1] + 1, lengths)] = data[
        concat_ranges(starts, lengths)
    ]
    windows = sliding_uint64(padded)
    for size, count in zip(NGRAM_SIZES, _count_ngrams(lengths), strict=True):
        out[concat_ranges(out_offsets, count)] = (
            windows[concat_ranges(padded_offsets[:-1], count)] & BYTE_MASKS[size]
        )
        out_offsets = out_offsets + count


class Words(NamedTuple):
    """Tokenised, lower-cased texts. A word is a run of ASCII alphanumeric or non-ASCII characters."""

    sequence: np.ndarray  # dictionary-encoded word ids of all texts, concatenated
    offsets: np.ndarray  # start offset of each text in the sequence
    features: (
        np.ndarray
    )  # per distinct word: its hash, then the n-grams of the space-padded word
    feature_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = to_lowercase_bytes(texts)
        is_word_byte = (
            (data > 127) | (data - np.uint8(97) < 26) | (data - np.uint8(48) < 10)
        )
        starts, lengths = find_true_runs(is_word_byte, offsets)
        encoded = pa.array(hash_spans(data, starts, lengths)).dictionary_encode()
        sequence = encoded.indices.to_numpy()
        hashes = encoded.dictionary.to_numpy()
        representative_idx = np.empty(len(hashes), np.int64)
        representative_idx[sequence] = np.arange(len(sequence))

        text_offsets = np.searchsorted(starts, offsets)
        starts = starts[representative_idx]
        lengths = lengths[representative_idx]
        feature_offsets = lengths_to_offsets(1 + sum(_count_ngrams(lengths)))
        features = np.empty(feature_offsets[-1], np.uint64)
        features[feature_offsets[:-1]] = hashes | WORD_FLAG_BIT
        for start, end in slices(feature_offsets, _FEATURE_BATCH_SIZE):
            batch = slice(start, end)
            _write_ngrams(
                data,
                starts[batch],
                lengths[batch],
                features,
                feature_offsets[batch] + 1,
            )
        return cls(sequence, text_offsets, features, feature_offsets)

    def within(self, vocabulary: np.ndarray) -> Words:
        """Map features to their vocabulary indices, dropping out-of-vocabulary features."""
        vocab_indices = pc.index_in(self.features, value_set=pa.array(vocabulary))
        if not vocab_indices.null_count:
            return self._replace(features=vocab_indices.to_numpy())
        matched_positions = np.flatnonzero(
            vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = np.searchsorted(matched_positions, self.feature_offsets)
        return self._replace(
            features=vocab_indices.drop_null().to_numpy(), feature_offsets=offsets
        )

    def features_of(self, text_index: int) -> np.ndarray:
        """Return the features of a text's distinct words. Features shared by several words repeat."""
        word_ids = np.unique(
            self.sequence[self.offsets[text_index] : self.offsets[text_index + 1]]
        )
        return take_rows(self.features, self.feature_offsets, word_ids)[0]

    def texts_with(self, feature: int) -> np.ndarray:
        """Return the text index of each word occurrence that has ``feature``."""
        feature_positions = np.flatnonzero(self.features == feature)
        word_ids = (
            np.searchsorted(self.feature_offsets, feature_positions, side="right") - 1
        )
        word_positions = np.flatnonzero(np.isin(self.sequence, word_ids))
        return np.searchsorted(self.offsets, word_positions, side="right") - 1


class SlidingWindows(NamedTuple):
    """Overlapping windows that together cover every word of every text."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: (
        np.ndarray
    )  # start offset of each text's windows; a text without words has no windows

    @classmethod
    def over(cls, offsets: np.ndarray, size: int, stride: int) -> SlidingWindows:
        word_counts = np.diff(offsets)
        window_counts = (word_counts > 0) + -(
            -np.maximum(word_counts - size, 0) // stride
        )
        window_offsets = lengths_to_offsets(window_counts)
        text_idx = offsets_to_row_indices(window_offsets)
        lengths = np.minimum(word_counts, size)[text_idx]
        starts = offsets[text_idx] + np.minimum(
            concat_ranges(0, window_counts) * stride, word_counts[text_idx] - lengths
        )
        return cls(starts, lengths, window_offsets)

    def positions(self, window_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word positions and a mask that is False for padding, both shaped (steps, windows)."""
        lengths = self.lengths[window_indices]
        steps = np.arange(lengths.max())[:, None]
        return (
            self.starts[window_indices] + np.minimum(steps, lengths - 1),
            steps < lengths,
        )

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that has words."""
        ends = self.offsets[1:][np.diff(self.offsets) > 0]
        return np.lexsort((scores, offsets_to_row_indices(self.offsets)))[ends - 1]
