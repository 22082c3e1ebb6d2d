"""Shingle sets and prefix-filter signatures. Any two similar sets share at least one signature.

The scheme follows Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are
ordered from rare to frequent and partitioned into groups, each with an arity k. A set's signatures
are all k-token combinations within each group of its prefix. Two sets with no shared signature have
at most k - 1 common tokens per group, so a group of n tokens guarantees that n - k + 1 of them are
missing from the other set (the group's *coverage*). The prefix is extended until its coverage
exceeds the number of tokens that may be missing from a similar set.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, groupby, pairwise
from math import ceil, floor

import numpy as np
import pyarrow as pa

from salesmart.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_true_runs,
    unpack,
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, with offsets.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width``
    words produces a single shingle of all its words, and a text with no words produces none.
    """
    data, offsets = unpack(texts)
    data = data | (data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32)
    starts, lengths = find_true_runs((data != 32) & (data - np.uint8(9) > 4), offsets)
    word_counts = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text to complete short shingles and stop shingles from spanning two texts.
    padded_offsets = lengths_to_offsets(word_counts + width)
    word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_spans(
        data, starts, lengths
    )
    ngram_hashes = word_hashes[:-width]
    for shift in range(1, width):
        ngram_hashes = mix64(
            ngram_hashes * GOLDEN_RATIO_64 + word_hashes[shift : shift - width]
        )

    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    shingles = ngram_hashes[concat_ranges(padded_offsets[:-1], sizes)]
    shingle_offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(shingle_offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[shingle_offsets[:-1][sizes > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[shingle_offsets]


def frequency_level(doc_frequencies: np.ndarray) -> np.ndarray:
    """Return ``floor(log2(n))`` of each document frequency, which is 0 for unique tokens."""
    return (np.frexp(doc_frequencies)[1] - 1).astype(np.uint8)


@dataclass(frozen=True)
class SignatureScheme:
    """Prefix-filter signature scheme for a Jaccard similarity ``threshold``.

    Tokens are indexed individually below the first frequency level in ``class_levels``, in pairs
    from that level, in triples from the second, and so on.
    """

    threshold: Fraction
    class_levels: tuple[int, ...] = (5, 12)

    def may_lack(self, size: int) -> int:
        """Return the maximum number of a set's tokens that can be missing from a similar set."""
        return size - ceil(self.threshold * size)

    def are_similar(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check each pair's Jaccard similarity against the threshold using integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (size_sum - overlap)

    def signatures(
        self, tokens: np.ndarray, levels: np.ndarray, size: int
    ) -> np.ndarray:
        """Return the signatures of a set of ``size`` tokens, given its sorted non-unique tokens.

        The set's unique tokens come first in the prefix. They cannot match and are not indexed.
        """
        required_coverage = self.may_lack(size) + 1 - (size - len(tokens))
        if required_coverage <= 0:
            return tokens[:0]
        order = np.argsort(levels, kind="stable")
        tokens = tokens[order]
        arities = np.searchsorted(self.class_levels, levels[order], side="right") + 1
        if arities[required_coverage - 1] == 1:
            return tokens[:required_coverage]
        # A pair is matched in the band of its larger set, so include every band that could apply.
        bands = range(self._band(size), self._band(floor(size / self.threshold)) + 1)
        band_signatures = [
            _prefix_signatures(tokens, arities, required_coverage, band)
            for band in bands
        ]
        return np.unique(np.concatenate(band_signatures))

    def _band(self, size: int) -> int:
        """Return the size band. Each class splits into ``2 ** band`` groups to cap combinations."""
        return (self.may_lack(size) // 4).bit_length()


def _prefix_signatures(
    tokens: np.ndarray, arities: np.ndarray, required_coverage: int, band: int
) -> np.ndarray:
    """Return the signatures of the shortest prefix that reaches ``required_coverage``."""
    groups = arities << band | (tokens & np.uint64((1 << band) - 1)).astype(np.int64)
    group_order = np.argsort(groups, kind="stable")
    ranks = np.empty(len(tokens), np.int64)
    ranks[group_order] = concat_ranges(1, np.bincount(groups))
    coverage = np.cumsum(ranks >= arities)
    prefix = group_order[group_order <= np.searchsorted(coverage, required_coverage)]

    group_token_pairs = zip(
        groups[prefix].tolist(), tokens[prefix].tolist(), strict=True
    )
    signatures = [
        sum(combination) % (1 << 64)
        for group, entries in groupby(group_token_pairs, key=lambda entry: entry[0])
        for combination in combinations([token for _, token in entries], group >> band)
    ]
    if coverage[-1] < required_coverage:
        # The set is too small to reach the coverage. Two such sets match on single-token prefixes.
        signatures.extend(tokens[:required_coverage].tolist())
    return np.array(signatures, np.uint64)
