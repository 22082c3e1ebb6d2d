"""Fixed-depth suffix sorting, and the anchors (minimizers) used to partition the suffixes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from salesmart.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    hash_spans,
    run_start_mask,
    sliding_uint64,
)

RADIX_BYTES = 8
MAX_ANCHOR_POSITIONS = 128


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share the same anchor."""

    row: np.ndarray  # index of the text containing the run
    start: np.ndarray  # offset of the run's first window in the flat data
    windows: np.ndarray
    lead: (
        np.ndarray
    )  # byte offset from start to the anchor; decreases by one per window
    anchor: np.ndarray  # hash of the anchor's bytes


def count_anchor_positions(window: int) -> int:
    """Return the number of possible anchor start positions in a window, always a power of two."""
    return min(MAX_ANCHOR_POSITIONS, 1 << max(2 * window // 3, 1).bit_length() - 1)


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> AnchorRuns:
    """Select an anchor (a long substring) in every window and return the runs that share one.

    The anchor starts where the hash of the next few bytes is smallest, leftmost on a tie (a
    minimizer: Roberts et al., 2004). This depends only on the window's bytes, so equal windows have
    equal anchors at equal offsets, and adjacent windows usually select the same position.
    """
    n_positions = count_anchor_positions(window)
    anchor_length = window - n_positions + 1
    start_limits = offsets[1:] - window + 1
    if not (start_limits > offsets[:-1]).any():
        return AnchorRuns(*[np.empty(0, np.int64)] * 5)

    hashes = sliding_uint64(data) & BYTE_MASKS[min(anchor_length, 8)]
    hashes *= GOLDEN_RATIO_64
    # Sliding-window minimum by doubling. The low byte tracks the offset to the minimum hash.
    min_hashes = hashes.view("<u4")[1::2] & np.uint32(0xFFFFFF00)
    for step in (1 << power for power in range(n_positions.bit_length() - 1)):
        shifted = min_hashes[step:] + np.uint32(step)
        min_hashes = np.minimum(min_hashes[:-step], shifted, out=shifted)
    leads = min_hashes.astype(np.uint8)

    is_run_start = np.zeros(len(data) + 1, bool)
    np.not_equal(leads[1:] + np.uint8(1), leads[:-1], out=is_run_start[1 : len(leads)])
    is_run_start[offsets] = True
    boundaries = np.flatnonzero(is_run_start)
    rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    window_counts = np.minimum(boundaries[1:], start_limits[rows]) - boundaries[:-1]
    has_windows = window_counts > 0
    starts = boundaries[:-1][has_windows]
    run_leads = leads[starts].astype(np.int64)
    anchors = hash_spans(data, starts + run_leads, np.full(len(starts), anchor_length))
    return AnchorRuns(
        rows[has_windows],
        starts,
        window_counts[has_windows],
        run_leads,
        anchors.view(np.int64),
    )


def _tie_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose group has more than one member."""
    return ~(is_group_start & np.append(is_group_start[1:], True))


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes, each at least ``depth`` bytes long, by bucket and their first ``depth`` bytes.

    This is an MSD radix sort. Each pass reads the next eight bytes as a digit and reorders only the
    groups that the digit splits. Singleton groups are skipped in later passes.
    Returns the sort order and a mask marking the start of each group of equal suffixes.
    """
    digits_at = sliding_uint64(data, ">u8")
    order = np.argsort(buckets, kind="stable")
    is_group_start = run_start_mask(buckets[order])
    tied_indices = np.flatnonzero(_tie_mask(is_group_start))
    for offset in range(0, depth, RADIX_BYTES):
        digits = digits_at[starts[order[tied_indices]] + offset] >> 8 * max(
            offset + RADIX_BYTES - depth, 0
        )
        is_tie_start = is_group_start[tied_indices]
        group_ids = np.cumsum(is_tie_start)
        needs_split = np.zeros(len(tied_indices) + 1, bool)
        needs_split[group_ids[run_start_mask(digits) & ~is_tie_start]] = True
        split_indices = np.flatnonzero(needs_split[group_ids])
        sorted_indices = split_indices[
            np.lexsort((digits[split_indices], group_ids[split_indices]))
        ]
        order[tied_indices[split_indices]] = order[tied_indices[sorted_indices]]
        is_group_start[tied_indices[split_indices]] |= run_start_mask(
            digits[sorted_indices]
        )
        tied_indices = tied_indices[_tie_mask(is_group_start[tied_indices])]
    return order, is_group_start


def repeated_suffix_mask(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first ``depth`` bytes match another in their bucket."""
    order, is_group_start = sort_suffixes(data, starts, buckets, depth)
    repeated = np.empty(len(starts), bool)
    repeated[order] = _tie_mask(is_group_start)
    return repeated
