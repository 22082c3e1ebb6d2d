"""Compute corpus-wide shingle frequencies and derive each document's prefix signatures.

Documents are stored in *blocks*. Each block's distinct shingles are packed and shuffled by *shard*
of the hash range, and the frequency levels of the non-unique ones are shuffled back to the block.
A shingle is therefore shuffled once per block however common it is, and nothing is broadcast.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    split_batches,
    iter_groups,
    lengths_to_offsets,
    pack,
    pack_lists,
    row_sums,
    run_start_mask,
    unpack,
)
from salesmart.llm.runtime import (
    Batches,
    Workspace,
    select_id_and_text,
    map_batches,
    ensure_parallelism,
)
from salesmart.llm.signatures import SignatureScheme, frequency_level, shingle_sets

BLOCK_BYTES = 4 << 20
TEXT_BYTES_PER_SHARD = 16 << 20

_BLOCK_SCHEMA = "block long, doc_id long, n_bytes long, text binary"
_SHINGLE_COUNT_SCHEMA = "block long, shard long, keys binary, counts binary"
_FREQUENCY_LEVEL_SCHEMA = "block long, shard long, keys binary, levels binary"
_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, signatures array<long>, tokens binary"
)


def _assign_blocks(batches: Batches) -> Batches:
    """Assign block ids and compress each text, since it is written out and then shuffled."""
    compress = zstandard.ZstdCompressor(level=1).compress
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, chunk in enumerate(
        split_batches(batches, size=BLOCK_BYTES), first_block_id
    ):
        texts = chunk["text"].to_pylist()
        yield pa.record_batch(
            {
                "block": np.full(len(chunk), block_id),
                "doc_id": chunk["doc_id"],
                "n_bytes": list(map(len, texts)),
                "text": list(map(compress, texts)),
            }
        )


def _block_shingle_sets(
    block: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    return shingle_sets(
        pa.array(map(decompress, block["text"].to_pylist()), pa.binary()), width
    )


def _shingle_count_keys(shingles: np.ndarray, shard_bits: int) -> np.ndarray:
    """Truncate hashes to the shard bits plus 32 more. Collisions only overestimate frequency."""
    return (shingles >> 32 - shard_bits).view(np.int64)


def _count_shingles(batches: Batches, width: int, shard_bits: int) -> Batches:
    """Yield the distinct shingles and their in-block document frequencies per block and shard."""
    for block in iter_groups(batches, "block"):
        shingles, _ = _block_shingle_sets(block, width)
        keys, counts = np.unique(
            _shingle_count_keys(shingles, shard_bits), return_counts=True
        )
        shard_starts = np.flatnonzero(run_start_mask(keys >> 32))
        offsets = np.append(shard_starts, len(keys))
        yield pa.record_batch(
            {
                "block": np.full(len(shard_starts), block["block"][0].as_py()),
                "shard": keys[shard_starts] >> 32,
                "keys": pack(keys.astype(np.uint32), offsets),
                "counts": pack(counts.clip(max=0xFFFF).astype(np.uint16), offsets),
            }
        )


def _compute_frequency_levels(shard: pa.Table) -> pa.Table:
    """Sum a shard's counts and return the frequency levels of each block's non-unique shingles."""
    keys, offsets = unpack(shard["keys"], np.uint32)
    counts, _ = unpack(shard["counts"], np.uint16)
    # Sorting keys with their indices packed into the low bits is several times faster than argsort.
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    key_starts = np.flatnonzero(run_start_mask(indexed_keys >> 32))
    totals = np.add.reduceat(counts[order], key_starts, dtype=np.int64)
    levels = np.empty(len(keys), np.uint8)
    levels[order] = np.repeat(
        frequency_level(totals), np.diff(key_starts, append=len(keys))
    )
    shared_indices = np.flatnonzero(levels)
    shared_offsets = np.searchsorted(shared_indices, offsets)
    columns = {
        "keys": pack(keys[shared_indices], shared_offsets),
        "levels": pack(levels[shared_indices], shared_offsets),
    }
    return pa.table(
        {"block": shard["block"], "shard": shard["shard"], **columns}
    ).filter(np.diff(shared_offsets) > 0)


def _lookup_frequency_levels(keys: np.ndarray, level_table: pa.Table) -> np.ndarray:
    low_bits, offsets = unpack(level_table["keys"], np.uint32)
    shared_keys = (
        np.repeat(level_table["shard"].to_numpy() << 32, np.diff(offsets)) | low_bits
    )
    indices = (
        pc.index_in(keys, value_set=pa.array(shared_keys))
        .fill_null(len(shared_keys))
        .to_numpy()
    )
    return np.append(unpack(level_table["levels"])[0], np.uint8(0))[indices]


def _profile_block(
    block: pa.Table,
    level_table: pa.Table,
    width: int,
    shard_bits: int,
    scheme: SignatureScheme,
) -> pa.Table:
    shingles, offsets = _block_shingle_sets(block, width)
    levels = _lookup_frequency_levels(
        _shingle_count_keys(shingles, shard_bits), level_table
    )
    sizes = np.diff(offsets)
    shared_counts = row_sums(levels > 0, offsets)
    digests, tokens, signatures = (
        [default] * len(sizes) for default in (None, None, shingles[:0])
    )
    # Prune by upper bound: the best possible match has exactly this set's non-unique shingles.
    for row in np.flatnonzero(
        (sizes > 0) & scheme.are_similar(shared_counts, sizes + shared_counts)
    ):
        row_slice = slice(offsets[row], offsets[row + 1])
        is_shared = levels[row_slice] > 0
        shared_shingles = shingles[row_slice][is_shared]
        digests[row], tokens[row] = (
            xxhash.xxh3_128_digest(shingles[row_slice]),
            shared_shingles.tobytes(),
        )
        signatures[row] = scheme.signatures(
            shared_shingles, levels[row_slice][is_shared], int(sizes[row])
        )
    flat_signatures = np.concatenate(signatures).view(np.int64)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "signatures": pack_lists(
                flat_signatures, lengths_to_offsets(list(map(len, signatures)))
            ),
            "tokens": pa.array(tokens, pa.binary()),
        }
    )


def build_set_profiles(
    docs: DataFrame, width: int, scheme: SignatureScheme, output_workspace: Workspace
) -> DataFrame:
    """Materialise one row per document with its ``doc_id`` and shingle set size ``n_shingles``.

    Sets that could be similar to another also get a ``digest``, their ``signatures`` and the
    ``tokens`` they share with any other set. For all other sets, ``digest`` is null.
    """
    with Workspace(docs.sparkSession, "shingle-counts") as work:
        blocks = work.store(
            map_batches(
                ensure_parallelism(select_id_and_text(docs)),
                _assign_blocks,
                _BLOCK_SCHEMA,
            )
        )
        total_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
        shard_bits = max(total_bytes // TEXT_BYTES_PER_SHARD, 31).bit_length()
        counts = map_batches(
            blocks,
            partial(_count_shingles, width=width, shard_bits=shard_bits),
            _SHINGLE_COUNT_SCHEMA,
        )
        levels = counts.groupBy("shard").applyInArrow(
            _compute_frequency_levels, _FREQUENCY_LEVEL_SCHEMA
        )

        def build_profiles(block: pa.Table, level_table: pa.Table) -> pa.Table:
            return _profile_block(block, level_table, width, shard_bits, scheme)

        cogrouped = blocks.groupBy("block").cogroup(levels.groupBy("block"))
        return output_workspace.store(
            cogrouped.applyInArrow(build_profiles, _PROFILE_SCHEMA)
        )
