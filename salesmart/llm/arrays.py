"""Ragged arrays inside a task: one flat NumPy array, and the offsets at which its rows begin."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RaggedArray = tuple[np.ndarray, np.ndarray]

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 10_000

_HASH_BATCH_WORDS = 1 << 16

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# For n from 0 to 8, the mask that keeps the first n bytes of a little-endian word.
BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def unpack(column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> RaggedArray:
    """A binary or string column as flat values of ``dtype`` and row offsets."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    large = column.type in (pa.large_binary(), pa.large_string())
    _, index, data = column.buffers()
    ends = np.frombuffer(
        index, np.int64 if large else np.int32, column.offset + len(column) + 1
    )
    offsets = ends[column.offset :].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The binary column whose rows hold the values between consecutive offsets."""
    index = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(index), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(index) - 1, buffers)


def unpack_lists(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """A list column as flat values and row offsets. A null list is empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The list column whose rows hold the values between consecutive offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths begin when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of all spans, one span after the other."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def take_rows(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> RaggedArray:
    """The chosen rows of a ragged array, in the order and as often as they are named."""
    starts = offsets[rows]
    lengths = offsets[rows + 1] - starts
    return values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


def stable_partition_positions(flags: np.ndarray) -> np.ndarray:
    """Where each entry is found after the flagged ones were moved behind the others."""
    moved = np.cumsum(flags)
    return np.where(
        flags, moved - 1 + np.count_nonzero(~flags), np.arange(len(moved)) - moved
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row's integers or flags; 0 for an empty row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which entries differ from the one before them in any column. The first always does."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the maximal runs of set flags. No run crosses into another row."""
    edge = np.ones(len(flags) + 1, bool)
    np.not_equal(flags[1:], flags[:-1], out=edge[1:-1])
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & flags)
    return starts, np.flatnonzero(edge[1:] & flags) + 1 - starts


def sliding_uint64(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """For each position, the eight bytes from there on as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes. Spans may have any length but zero."""
    following = sliding_uint64(data)
    counts = (lengths + 7) >> 3
    sums = lengths.astype(np.uint64)
    bounds = lengths_to_offsets(counts)
    for first, last in slices(bounds, _HASH_BATCH_WORDS, _HASH_BATCH_WORDS):
        some = slice(first, last)
        offsets = bounds[first : last + 1] - bounds[first]
        place = concat_ranges(0, counts[some])
        words = following[np.repeat(starts[some], counts[some]) + (place << 3)]
        words[offsets[1:] - 1] &= BYTE_MASKS[((lengths[some] - 1) & 7) + 1]
        words += (place + 1).view(np.uint64) * GOLDEN_RATIO_64
        sums[some] += np.add.reduceat(mix64(words), offsets[:-1])
    return mix64(sums)


def decode_utf8_lossy(texts: pa.Array) -> pa.Array:
    """Binary texts as strings. Bytes that are not UTF-8 are replaced."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


def to_lowercase_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes and offsets of the texts in lower case."""
    return unpack(pc.utf8_lower(decode_utf8_lossy(texts)))


def slices(
    offsets: np.ndarray, size: int, max_rows: int = CHUNK_ROWS
) -> Iterator[tuple[int, int]]:
    """Consecutive spans of rows that hold at most ``size`` values, or else a single row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        fitting = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(fitting, first + 1), first + max_rows)
        yield first, last
        first = last


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    size: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of ``column``, or a single row."""
    for batch in batches:
        for first, last in slices(unpack(batch[column])[1], size, max_rows):
            yield batch.slice(first, last - first)


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by an integer key, so that no key spans two of them."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.flatnonzero(run_start_mask(keys))[-1])
        if last_group or (held and held[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """One batch for each value of an integer key by which the batches are sorted."""
    for batch in align_batches_by_key(batches, key):
        heads = np.flatnonzero(run_start_mask(batch[key].to_numpy())).tolist()
        for first, last in pairwise([*heads, len(batch)]):
            yield batch.slice(first, last - first)
