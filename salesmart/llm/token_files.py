"""Store a corpus as compressed binary token ID files with random access to any token or document.

A corpus folder contains ``shards/*.tokens`` and a Parquet ``manifest`` that lists the shards in
order. Each task attempt writes to unique file names, and only files listed in the manifest, which
Spark commits, belong to the corpus. A lost executor therefore leaves at most an orphaned file.

Shard layout (all values little-endian):

    blocks       see ``patched_blocks``
    block index  8-byte start offset per block, plus the end offset of the last block
    documents    25 bytes each: document ID, ID validity flag, start token offset, token count
    footer       24 bytes: token count, document count, magic bytes
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.arrays import split_batches, pack, slices
from salesmart.llm.patched_blocks import (
    IDS_PER_BLOCK,
    BIT_WIDTH_PERCENTILE,
    decode_blocks,
    encode_blocks,
)
from salesmart.llm.runtime import (
    Batches,
    Workspace,
    select_id_and_text,
    resolve_filesystem,
    map_batches,
    with_global_offset,
    write_and_reload,
)
from salesmart.llm.tokenizing import TokenizerFile, encoder_for

SHARD_TOKENS = 1 << 26
MAGIC_BYTES = b"PFORIDS1"

_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("start", "<i8"), ("n_tokens", "<i8")]
)
_FOOTER_STRUCT = struct.Struct("<qq8s")
_READ_BATCH_TOKENS = 1 << 19

_SHARD_SCHEMA = (
    "file string, part int, start long, n_tokens long, n_documents long, n_bytes long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class ShardWriter:
    """Streaming writer for a single shard. Blocks may span document boundaries."""

    def __init__(
        self, sink: pa.NativeFile, percentile: float = BIT_WIDTH_PERCENTILE
    ) -> None:
        self.n_tokens = self.n_documents = 0
        self._sink, self._percentile = sink, percentile
        self._pending = np.empty(0, "<u4")
        self._index = [np.zeros(1, "<i8")]
        self._documents: list[np.ndarray] = []

    def _write_blocks(self, count: int) -> None:
        data, offsets = encode_blocks(self._pending[:count], self._percentile)
        self._index.append(self._sink.tell() + offsets[1:])
        self._sink.write(data)
        self._pending = self._pending[count:]

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given as a flat array of token IDs and per-document offsets."""
        id_fields = doc_ids.fill_null(0).to_numpy(), doc_ids.is_valid().to_numpy(
            zero_copy_only=False
        )
        span_fields = self.n_tokens + offsets[:-1], np.diff(offsets)
        self._documents.append(
            np.rec.fromarrays([*id_fields, *span_fields], _DOCUMENT_DTYPE)
        )
        self.n_tokens += len(token_ids)
        self.n_documents += len(doc_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        self._write_blocks(len(self._pending) // IDS_PER_BLOCK * IDS_PER_BLOCK)

    def finish(self) -> None:
        """Flush the last block, then write the block index, document index and footer."""
        self._write_blocks(len(self._pending))
        for part in (*self._index, *self._documents):
            self._sink.write(part.tobytes())
        self._sink.write(
            _FOOTER_STRUCT.pack(self.n_tokens, self.n_documents, MAGIC_BYTES)
        )


class ShardReader:
    """Random-access shard reader that decodes only the blocks covering the requested range."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        footer_start = source.size() - _FOOTER_STRUCT.size
        footer = source.read_at(_FOOTER_STRUCT.size, max(footer_start, 0))
        if footer_start < 0 or not footer.endswith(MAGIC_BYTES):
            raise ValueError("Not a complete shard of token ids")
        self.n_tokens, n_documents, _ = _FOOTER_STRUCT.unpack(footer)
        docs_size = n_documents * _DOCUMENT_DTYPE.itemsize
        index_size = 8 * (-(-self.n_tokens // IDS_PER_BLOCK) + 1)
        self.documents = np.frombuffer(
            source.read_at(docs_size, footer_start - docs_size), _DOCUMENT_DTYPE
        )
        self._index = np.frombuffer(
            source.read_at(index_size, footer_start - docs_size - index_size), "<i8"
        )

    def read(self, start: int, count: int) -> np.ndarray:
        """Return ``count`` token IDs starting at offset ``start`` within this shard."""
        if not 0 <= start <= start + count <= self.n_tokens:
            raise IndexError(f"The shard holds {self.n_tokens} ids")
        first_block, n_skipped = divmod(start, IDS_PER_BLOCK)
        offsets = self._index[first_block : -(-(start + count) // IDS_PER_BLOCK) + 1]
        data = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets[:-1] - offsets[0])[
            n_skipped : n_skipped + count
        ]


def _write_shards(
    batches: Batches,
    file: Broadcast,
    folder: str,
    end_id: int,
    percentile: float,
    limit: int,
) -> Batches:
    encoder = encoder_for(file.value)
    tokens_written = 0
    fs, shard_dir = resolve_filesystem(folder)
    chunks = split_batches(batches, size=min(limit, 2 << 20))
    for first_chunk in chunks:
        file_name = f"{uuid4().hex}.tokens"
        with fs.open_output_stream(f"{shard_dir}/{file_name}") as sink:
            writer = ShardWriter(sink, percentile)
            for chunk in chain([first_chunk], chunks):
                writer.add(chunk["doc_id"], *encoder.encode(chunk["text"], end_id))
                if (
                    writer.n_tokens + _DOCUMENT_DTYPE.itemsize * writer.n_documents
                    >= limit
                ):
                    break
            writer.finish()
            n_bytes = sink.tell()
        yield pa.record_batch(
            {
                "file": [file_name],
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "start": [tokens_written],
                "n_tokens": [writer.n_tokens],
                "n_documents": [writer.n_documents],
                "n_bytes": [n_bytes],
            }
        )
        tokens_written += writer.n_tokens


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    end_id: int,
    percentile: float = BIT_WIDTH_PERCENTILE,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write each text's token IDs, followed by ``end_id``, in ascending ``doc_id`` order.

    ``folder`` must be accessible to all executors and must not already contain a corpus. Returns
    the manifest, with each shard's ``file``, ``start``, ``n_tokens``, ``n_documents`` and
    ``n_bytes``. Shards roll over at roughly ``shard_tokens``; documents never span shards.

    A null text is treated as empty and produces only ``end_id``. Every row is written: null
    ``doc_id`` values sort last, and duplicates are ordered deterministically by a hash of the text.
    Other columns are ignored. Empty input produces a corpus with no shards.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100")
    fs, path = resolve_filesystem(folder)
    if fs.get_file_info(f"{path}/manifest").type != pa.fs.FileType.NotFound:
        raise FileExistsError(f"{folder} already holds a corpus")
    fs.create_dir(f"{path}/shards")

    sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
    texts_df = select_id_and_text(docs).withColumn("tie", F.xxhash64("text"))
    write_partition = partial(
        _write_shards,
        file=docs.sparkSession.sparkContext.broadcast(tokenizer),
        folder=f"{folder}/shards",
        end_id=end_id,
        percentile=percentile,
        limit=shard_tokens,
    )
    with Workspace(docs.sparkSession, "token-files") as workspace:
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards_df = workspace.store(
            map_batches(sorted_df, write_partition, _SHARD_SCHEMA)
        )
        return write_and_reload(
            with_global_offset(shards_df, "n_tokens"), f"{folder}/manifest"
        )


def _read_documents(reader: ShardReader, shard_offset: int) -> Iterator[pa.RecordBatch]:
    offsets = np.append(reader.documents["start"], reader.n_tokens)
    for doc_start, doc_end in slices(offsets, _READ_BATCH_TOKENS):
        documents = reader.documents[doc_start:doc_end]
        token_start = int(offsets[doc_start])
        token_ids = reader.read(token_start, int(offsets[doc_end]) - token_start)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": shard_offset + documents["start"],
                "n_tokens": documents["n_tokens"].copy(),
                "ids": pack(token_ids, offsets[doc_start : doc_end + 1] - token_start),
            }
        )


def _read_shards(batches: Batches, folder: str) -> Batches:
    fs, shard_dir = resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{shard_dir}/{entry['file']}") as source:
            yield from _read_documents(ShardReader(source), entry["start"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read and decode all documents from a corpus's shards.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and
    ``ids`` (packed little-endian uint32 values).
    """
    manifest_df = spark.read.schema("file string, start long").parquet(
        f"{folder}/manifest"
    )
    partitioned_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "start"
    )
    return map_batches(
        partitioned_df,
        partial(_read_shards, folder=f"{folder}/shards"),
        _DOCUMENT_SCHEMA,
    )
