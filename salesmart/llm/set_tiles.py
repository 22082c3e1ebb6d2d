"""Verify candidate pairs among the shingle sets of one tile, within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from salesmart.llm.arrays import (
    iter_groups,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    take_rows,
    unpack,
    unpack_lists,
)
from salesmart.llm.components import min_label_per_set, union_pairs
from salesmart.llm.runtime import Batches
from salesmart.llm.signatures import SignatureScheme

# Bit flags for a set's side of its tile. Two sets are compared only if their flags OR to BOTH.
FIRST, SECOND, BOTH = 1, 2, 3


class _Tile:
    """An index over the sets of one tile for computing exact overlaps efficiently.

    Tokens found in more than 1/64 of the sets are stored in per-set bitmaps, so near-duplicates are
    compared 64 tokens at a time. Rarer tokens are stored in an inverted index. Neither structure
    uses more memory than the original tokens.
    """

    def __init__(self, rows: pa.RecordBatch, scheme: SignatureScheme) -> None:
        self._scheme = scheme
        self._sizes = rows["n_shingles"].to_numpy()
        self._sides = rows["side"].to_numpy()
        tokens, offsets = unpack(rows["tokens"], np.int64)
        tokens = pa.array(tokens).dictionary_encode().indices.to_numpy()
        set_indices = offsets_to_row_indices(offsets)
        token_counts = np.bincount(tokens)
        is_common = token_counts > max(len(rows) >> 6, 1)
        is_rare = (token_counts > 1) & ~is_common
        common_mask = is_common[tokens]
        rare_mask = is_rare[tokens]
        self._shared = row_sums(common_mask | rare_mask, offsets)

        bit_indices = (np.cumsum(is_common) - 1)[tokens[common_mask]]
        n_words = (np.count_nonzero(is_common) + 63) >> 6
        bitmaps = np.zeros(len(rows) * n_words, np.uint64)
        np.add.at(
            bitmaps,
            set_indices[common_mask] * n_words + (bit_indices >> 6),
            1 << (bit_indices & 63).astype(np.uint64),
        )
        self._bits = bitmaps.reshape(len(rows), n_words)

        self._rare = tokens[rare_mask], lengths_to_offsets(rare_mask)[offsets]
        self._holders = set_indices[rare_mask][
            np.argsort(tokens[rare_mask])
        ], lengths_to_offsets(token_counts * is_rare)

    def candidates(self, row: int) -> np.ndarray:
        """Return earlier sets on the opposite side whose overlap could reach the threshold."""
        others = np.flatnonzero(self._sides[:row] | self._sides[row] == BOTH)
        max_overlaps = np.minimum(self._shared[others], self._shared[row])
        return others[
            self._scheme.are_similar(
                max_overlaps, self._sizes[others] + self._sizes[row]
            )
        ]

    def similar(self, row: int, others: np.ndarray) -> np.ndarray:
        """Return the sets in ``others`` whose exact similarity to ``row`` meets the threshold."""
        shared_bits = self._bits[others] & self._bits[row]
        overlaps = np.bitwise_count(shared_bits).sum(axis=1, dtype=np.int64)
        tokens, offsets = self._rare
        if len(row_tokens := tokens[offsets[row] : offsets[row + 1]]):
            postings, _ = take_rows(*self._holders, row_tokens)
            overlaps += np.bincount(postings, minlength=len(self._sizes))[others]
        return others[
            self._scheme.are_similar(overlaps, self._sizes[others] + self._sizes[row])
        ]


def _connect_similar_sets(
    rows: pa.RecordBatch, scheme: SignatureScheme
) -> pa.RecordBatch:
    tile = _Tile(rows, scheme)
    labels = rows["component_id"].to_numpy()
    _, first_indices, inverse = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_indices[inverse]
    for row in range(1, len(labels)):
        candidates = tile.candidates(row)
        if len(candidates := candidates[roots[candidates] != roots[row]]):
            matches = tile.similar(row, candidates)
            union_pairs(roots, matches, np.full(len(matches), row))
    min_labels = min_label_per_set(labels, roots)
    return pa.record_batch(
        {"a": labels[labels != min_labels], "b": min_labels[labels != min_labels]}
    )


def connect_tiles(batches: Batches, scheme: SignatureScheme) -> Batches:
    """Return edges between ``component_id`` values that connect all similar sets in each tile."""
    return filter(
        len,
        (_connect_similar_sets(rows, scheme) for rows in iter_groups(batches, "tile")),
    )


def _count_links(rows: pa.RecordBatch, scheme: SignatureScheme) -> pa.RecordBatch:
    tile, (signatures, offsets) = _Tile(rows, scheme), unpack_lists(
        rows["all_signatures"]
    )
    labels = rows["component_id"].to_numpy()
    copies = rows["copies"].to_numpy()
    distinct_signatures, ranks = np.unique(signatures, return_inverse=True)
    is_in_cell = np.isin(distinct_signatures, unpack_lists(rows["signatures"])[0])
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for row in range(1, len(rows)):
        matches = tile.similar(row, tile.candidates(row))
        # A pair can occur in several cells. Count it only in that of its smallest shared signature.
        match_ranks, match_offsets = take_rows(ranks, offsets, matches)
        match_ranks[~np.isin(match_ranks, ranks[offsets[row] : offsets[row + 1]])] = (
            len(distinct_signatures)
        )
        matches = matches[
            is_in_cell[np.minimum.reduceat(match_ranks, match_offsets[:-1])]
        ]
        link_counts[matches] += copies[row]
        link_counts[row] += copies[matches].sum()
        union_pairs(roots, matches, np.full(len(matches), row))
    min_labels = min_label_per_set(labels, roots)
    columns = {
        "set_id": rows["set_id"],
        "links": link_counts,
        "a": labels,
        "b": min_labels,
    }
    return pa.record_batch(columns).filter(link_counts > 0)


def count_in_tiles(batches: Batches, scheme: SignatureScheme) -> Batches:
    """Return each linked set's number of matching rows and minimum component label, per tile."""
    return filter(
        len, (_count_links(rows, scheme) for rows in iter_groups(batches, "tile"))
    )
