"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit ids (Zukowski et al., 2006).

Each block holds 256 ids. All numbers are little-endian.

    minimum   4 bytes     reference value subtracted from every id to give its delta
    width     1 byte      bit width of the delta at the chosen percentile
    count     1 byte      number of exceptions (deltas that need more than width bits)
    extra     1 byte      number of bytes that store each exception's high bits
    packed    32 * width  bit-packed low bits of every delta
    patches   count * (1 + extra): each exception's position and high bits
"""

from __future__ import annotations

from math import ceil

import numpy as np

from salesmart.llm.arrays import lengths_to_offsets, concat_ranges

IDS_PER_BLOCK = 256
BIT_WIDTH_PERCENTILE = 95

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("count", "u1"), ("extra", "u1")]
)
_BYTES_PER_BIT = IDS_PER_BLOCK // 8
_LANES = 8


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each row at ``width`` bits per id, interleaved over eight lanes of 32-bit words."""
    groups = values.reshape(len(values), -1, _LANES).transpose(1, 0, 2) & np.uint32(
        (1 << width) - 1
    )
    words = np.zeros((width + 1, len(values), _LANES), "<u4")
    for i, ids in enumerate(groups):
        word, shift = divmod(i * width, 32)
        words[word] |= ids << shift
        if shift + width > 32:
            words[word + 1] |= ids >> 32 - shift
    return (
        words[:width].transpose(1, 0, 2).copy().view(np.uint8).reshape(len(values), -1)
    )


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = (
        packed.view("<u4").reshape(len(packed), width, _LANES).transpose(1, 0, 2).copy()
    )
    groups = np.empty((IDS_PER_BLOCK // _LANES, len(packed), _LANES), "<u4")
    for i in range(len(groups)):
        word, shift = divmod(i * width, 32)
        groups[i] = words[word] >> shift
        if shift + width > 32:
            groups[i] |= words[word + 1] << 32 - shift
    groups &= np.uint32((1 << width) - 1)
    return groups.transpose(1, 0, 2).reshape(len(packed), IDS_PER_BLOCK)


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view whose row i is ``data[i : i + size]``."""
    return np.lib.stride_tricks.sliding_window_view(
        data, size, writeable=data.flags.writeable
    )


def _patch_offsets(
    starts: np.ndarray, headers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and patch byte offset of each exception."""
    width, count, extra = (
        headers[name].astype(np.int64) for name in ("width", "count", "extra")
    )
    block_indices = np.repeat(np.arange(len(headers)), count)
    base_offsets = starts + _HEADER_DTYPE.itemsize + width * _BYTES_PER_BIT
    return block_indices, base_offsets[block_indices] + concat_ranges(0, count) * (
        1 + extra[block_indices]
    )


def encode_blocks(
    ids: np.ndarray, percentile: float = BIT_WIDTH_PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block offsets. A partial block is padded with the last id."""
    if not len(ids):
        return np.empty(0, np.uint8), lengths_to_offsets([])
    blocks = np.pad(ids, (0, -len(ids) % IDS_PER_BLOCK), "edge").reshape(
        -1, IDS_PER_BLOCK
    )
    sorted_ids = np.sort(blocks, axis=1)
    minimum = sorted_ids[:, 0]
    cutoff = sorted_ids[:, max(ceil(IDS_PER_BLOCK * percentile / 100), 1) - 1]
    deltas = blocks - minimum[:, None]
    width = _bit_lengths(cutoff - minimum)
    rows, positions = np.nonzero(deltas > ((1 << width) - 1).astype(np.uint32)[:, None])
    count = np.bincount(rows, minlength=len(blocks))
    extra = (_bit_lengths(sorted_ids[:, -1] - minimum) - width + 7) // 8

    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + width * _BYTES_PER_BIT + count * (1 + extra)
    )
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    headers = np.rec.fromarrays([minimum, width, count, extra], _HEADER_DTYPE)
    _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for bits in np.unique(width[width > 0]).tolist():
        width_mask = width == bits
        packed = _pack_bits(deltas[width_mask], bits)
        _sliding_windows(data, packed.shape[1])[
            starts[width_mask] + _HEADER_DTYPE.itemsize
        ] = packed

    _, patch_starts = _patch_offsets(starts, headers)
    data[patch_starts] = positions
    high_bits = deltas[rows, positions] >> width[rows]
    for byte in range(extra.max()):
        has_byte = extra[rows] > byte
        data[patch_starts[has_byte] + 1 + byte] = high_bits[has_byte] >> 8 * byte & 0xFF
    return data, offsets


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` and return their concatenated ids."""
    blocks = np.zeros((len(starts), IDS_PER_BLOCK), "<u4")
    if not len(starts):
        return blocks.ravel()
    headers = _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts].view(
        _HEADER_DTYPE
    )[:, 0]
    width = headers["width"]
    for bits in np.unique(width[width > 0]).tolist():
        width_mask = width == bits
        packed = _sliding_windows(data, bits * _BYTES_PER_BIT)[
            starts[width_mask] + _HEADER_DTYPE.itemsize
        ]
        blocks[width_mask] = _unpack_bits(packed, bits)

    rows, patch_starts = _patch_offsets(starts, headers)
    high_bits = np.zeros(len(rows), np.uint32)
    for byte in range(headers["extra"].max()):
        has_byte = headers["extra"][rows] > byte
        high_bits[has_byte] |= (
            data[patch_starts[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    blocks[rows, data[patch_starts]] |= high_bits << width[rows]
    blocks += headers["minimum"][:, None]
    return blocks.ravel()
