"""Exact deduplication by Grace hashing.

Records are partitioned by content hash until each bucket fits in a task's memory: first by a
shuffle, then recursively into spill files as needed. An open-addressing hash table then finds the
duplicates in each bucket by comparing full content, so hash collisions never cause false matches.
"""

from __future__ import annotations

import hashlib
from bisect import bisect
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import accumulate, chain, count
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import split_batches, pack, unpack
from salesmart.llm.runtime import (
    Batches,
    Workspace,
    select_id_and_text,
    resolve_filesystem,
    map_batches,
    materialise,
    ensure_parallelism,
)
from salesmart.operators.frames import alias_columns
from salesmart.operators.joins import join_dimension

MEMORY_BYTES = 64 << 20
RADIX_BITS = 4

# The map-side combine reads this much text per batch and caches up to as much between batches.
COMBINE_BYTES = 16 << 20
MAX_CACHED_TEXTS = 256

_RECORD_SCHEMA = "doc_id long, row long, leader long, copies long, hash long, text_sha256 binary, content binary"
_DEDUP_RESULT_SCHEMA = "leader long, keep_row long, keep_id long, group_size long"


class ContentHashTable:
    """A linear-probing hash table that assigns each distinct content a sequential index from 0."""

    def __init__(self) -> None:
        self._slots = [-1] * 64
        self._entries: list[tuple[int, bytes]] = []

    def _probe(self, entry: tuple[int, bytes]) -> int:
        """Find the entry's slot or a free one, skipping the low hash bits used for partitioning."""
        mask = len(self._slots) - 1
        slot = entry[0] >> 32 & mask
        while self._slots[slot] >= 0 and self._entries[self._slots[slot]] != entry:
            slot = slot + 1 & mask
        return slot

    def number(self, content_hash: int, content: bytes) -> int:
        """Return the index of ``content``, inserting it if absent."""
        if 2 * len(self._entries) >= len(self._slots):
            self._slots = [-1] * (4 * len(self._slots))
            for index, entry in enumerate(self._entries):
                self._slots[self._probe(entry)] = index
        slot = self._probe((content_hash, content))
        if self._slots[slot] < 0:
            self._slots[slot] = len(self._entries)
            self._entries.append((content_hash, content))
        return self._slots[slot]


def collapse_whitespace(texts: pa.Array) -> pa.Array:
    """Replace each run of ASCII whitespace with a single space."""
    data, offsets = unpack(texts)
    is_whitespace = (data == 32) | (data - np.uint8(9) <= 4)
    is_redundant = np.zeros(len(data) + 1, bool)
    np.logical_and(is_whitespace[1:], is_whitespace[:-1], out=is_redundant[1:-1])
    is_redundant[offsets] = False
    drop_indices = np.flatnonzero(is_redundant)
    collapsed = np.delete(np.where(is_whitespace, np.uint8(32), data), drop_indices)
    return pack(collapsed, offsets - np.searchsorted(drop_indices, offsets))


def _dedup_sort_key(doc_id: int | None, row_id: int) -> tuple[bool, int | None, int]:
    """Order duplicates by ``doc_id``, nulls last, then by row id. The first one is kept."""
    return doc_id is None, doc_id, row_id


class _Record(NamedTuple):
    """An input row. Among duplicates combined in a task, only one holds the content and count."""

    doc_id: int | None
    row: int
    leader: (
        int  # row id of the first combined duplicate; the join key for the dedup result
    )
    copies: int
    hash: int
    text_sha256: bytes
    content: bytes | None


def _to_record_batch(records: list[_Record]) -> pa.RecordBatch:
    types = [pa.int64()] * 5 + [pa.binary()] * 2
    struct_type = pa.struct(zip(_Record._fields, types, strict=True))
    return pa.RecordBatch.from_struct_array(pa.array(records, struct_type))


def _merge_duplicate(
    existing: _Record, doc_id: int | None, row_id: int
) -> tuple[_Record, _Record]:
    """Merge a duplicate row into ``existing``, returning the representative and the duplicate."""
    candidates = existing, existing._replace(doc_id=doc_id, row=row_id)
    representative, duplicate = sorted(
        candidates, key=lambda record: _dedup_sort_key(record.doc_id, record.row)
    )
    return representative._replace(copies=existing.copies + 1), duplicate._replace(
        copies=0, content=None
    )


def combine_duplicates(
    batches: Batches, first_row: int, size: int = COMBINE_BYTES
) -> Batches:
    """Assign row ids and combine duplicate texts map-side, keeping the content on only one row.

    The most frequent texts are cached across batches, so the task emits each of them only once.
    """
    row_ids, representatives = count(first_row), []
    for batch in split_batches(batches, size=size):
        table, duplicates = ContentHashTable(), []
        for record in representatives:
            table.number(record.hash, record.content)
        normalised_chunks = (
            collapse_whitespace(chunk["text"]).to_pylist()
            for chunk in split_batches([batch])
        )
        contents = chain.from_iterable(normalised_chunks)
        for doc_id, content, row_id in zip(
            batch["doc_id"].to_pylist(), contents, row_ids
        ):
            content_hash = xxhash.xxh3_64_intdigest(content) >> 1
            if (index := table.number(content_hash, content)) < len(representatives):
                representatives[index], duplicate = _merge_duplicate(
                    representatives[index], doc_id, row_id
                )
                duplicates.append(duplicate)
            else:
                digest = hashlib.sha256(content).digest()
                representatives.append(
                    _Record(doc_id, row_id, row_id, 1, content_hash, digest, content)
                )
        representatives.sort(key=lambda record: -record.copies)
        cumulative_bytes = list(
            accumulate(
                len(record.content) for record in representatives[:MAX_CACHED_TEXTS]
            )
        )
        num_cached = bisect(cumulative_bytes, size)
        yield _to_record_batch(duplicates + representatives[num_cached:])
        del representatives[num_cached:]
    yield _to_record_batch(representatives)


def _combine_partition(batches: Batches) -> Batches:
    return combine_duplicates(batches, first_row=TaskContext.get().partitionId() << 33)


def _deduplicate_bucket(read_bucket: Callable[[], Batches]) -> Iterator[pa.RecordBatch]:
    """Deduplicate a bucket in two passes: build the hash table, then probe it for each row."""
    table = ContentHashTable()
    min_sort_keys = {}
    group_sizes = {}

    def get_group_ids(batch: pa.RecordBatch) -> list[int]:
        return list(
            map(table.number, batch["hash"].to_pylist(), batch["content"].to_pylist())
        )

    for batch in read_bucket():
        columns = batch.select(["doc_id", "row", "copies"]).to_pydict().values()
        for group_id, doc_id, row_id, copies in zip(
            get_group_ids(batch), *columns, strict=True
        ):
            sort_key = _dedup_sort_key(doc_id, row_id)
            min_sort_keys[group_id] = min(
                min_sort_keys.get(group_id, sort_key), sort_key
            )
            group_sizes[group_id] = group_sizes.get(group_id, 0) + copies
    for batch in read_bucket():
        group_ids = get_group_ids(batch)
        yield pa.record_batch(
            {
                "leader": batch["leader"],
                "keep_row": [min_sort_keys[group_id][2] for group_id in group_ids],
                "keep_id": pa.array(
                    [min_sort_keys[group_id][1] for group_id in group_ids], pa.int64()
                ),
                "group_size": [group_sizes[group_id] for group_id in group_ids],
            }
        )


def _spill_partitions(
    batches: Batches, files: fs.FileSystem, path_prefix: str, depth: int
) -> dict[str, bool]:
    """Spill records by their next hash digit and return whether each file has multiple hashes."""
    writers, hash_samples = {}, {}
    with ExitStack() as stack:
        for batch in batches:
            hashes = batch["hash"].to_numpy()
            digits = hashes >> RADIX_BITS * depth & (1 << RADIX_BITS) - 1
            for digit in np.unique(digits):
                path, mask = f"{path_prefix}-{digit:x}", digits == digit
                if path not in writers:
                    sink = stack.enter_context(
                        files.open_output_stream(path, compression="zstd")
                    )
                    writers[path] = stack.enter_context(
                        pa.ipc.new_stream(sink, batch.schema)
                    )
                writers[path].write_batch(batch.filter(mask))
                hash_samples[path] = np.union1d(
                    hash_samples.get(path, hashes[:0]), hashes[mask]
                )[:2]
    return {path: len(sample) > 1 for path, sample in hash_samples.items()}


def _read_spill(files: fs.FileSystem, path: str) -> Batches:
    with files.open_input_stream(path, compression="zstd") as source:
        yield from pa.ipc.open_stream(source)


def judge_records(
    batches: Batches, folder: str, memory_bytes: int, depth: int = 0
) -> Batches:
    """Resolve duplicates in a record stream, spilling to ``folder`` if it exceeds ``memory_bytes``.

    A spill file with a single hash cannot be partitioned further and does not need to be: the hash
    table stores each distinct content once, and the file is streamed rather than loaded.
    """
    stream = split_batches(batches, "content")
    buffered = []
    buffered_bytes = 0
    for batch in stream:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > memory_bytes:
            break
    else:
        yield from _deduplicate_bucket(lambda: buffered)
        return

    filesystem, spill_dir = resolve_filesystem(folder)
    spill_files = _spill_partitions(
        chain(buffered, stream), filesystem, f"{spill_dir}/{uuid4().hex}", depth
    )
    buffered.clear()
    for path, has_multiple_hashes in spill_files.items():
        if has_multiple_hashes:
            yield from judge_records(
                _read_spill(filesystem, path), folder, memory_bytes, depth + 1
            )
        else:
            yield from _deduplicate_bucket(partial(_read_spill, filesystem, path))
        filesystem.delete_file(path)


def find_exact_duplicates(
    docs: DataFrame, memory_bytes: int = MEMORY_BYTES
) -> DataFrame:
    """Group documents whose ``text`` is identical after collapsing runs of ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's minimum id), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text. Null text is treated as empty. Exactly one
    row per group is kept, even among identical rows; a null id is kept only if the group has no
    non-null id. Other columns are ignored, and empty input returns an empty DataFrame.

    Duplicates are combined before the shuffle, so a heavily skewed group shuffles only one text per
    task. Each task buffers about ``memory_bytes`` of text, or a single text if that is larger.
    """
    with Workspace(docs.sparkSession, "exact-dedup") as work:
        # Materialise the row ids so that task retries cannot change them between stages.
        records = work.store(
            map_batches(
                ensure_parallelism(select_id_and_text(docs)),
                _combine_partition,
                _RECORD_SCHEMA,
            )
        )
        representatives = records.filter("copies > 0").drop("text_sha256")
        dedup_fn = partial(
            judge_records,
            folder=work.folder.subfolder("spill"),
            memory_bytes=memory_bytes,
        )
        dedup_results = map_batches(
            representatives.repartition("hash"), dedup_fn, _DEDUP_RESULT_SCHEMA
        )
        joined = join_dimension(records.drop("content"), dedup_results, "leader")
        output_columns = alias_columns(
            kept=F.col("row") == F.col("keep_row"),
            text_sha256=F.lower(F.hex("text_sha256")),
        )
        return materialise(
            joined.select("doc_id", "keep_id", "group_size", *output_columns),
            "duplicates",
        )
