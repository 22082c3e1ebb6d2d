"""Sequence packing: concatenate all document tokens and split them into fixed-length sequences.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums
of the partition token counts convert these to offsets in one global token stream, which the second
pass splits at multiples of the sequence length. Neither pass shuffles tokens, and only the last
sequence can need padding.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    pack,
    pack_lists,
    concat_ranges,
    unpack,
)
from salesmart.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    materialise,
    with_global_offset,
)
from salesmart.llm.tokenizing import TokenizerFile, encoder_for

SEQUENCE_LENGTH = 2048

_ENCODED_SCHEMA = "doc_id long, part int, start long, doc_tokens long, ids binary"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
_BOUNDARY_COLUMNS = ["offset", "length", "doc_id", "start"]
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, input_ids array<int>, "
    "boundaries array<struct<offset long, length long, doc_id long, start long>>"
)


def _encode_partition(
    batches: Batches, file: Broadcast, end_id: int, dtype: np.dtype
) -> Batches:
    encoder, token_offset = encoder_for(file.value), 0
    for chunk in split_batches(batches):
        ids, offsets = encoder.encode(chunk["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "part": np.full(len(chunk), TaskContext.get().partitionId(), np.int32),
                "start": token_offset + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": pack(ids.astype(dtype), offsets),
            }
        )
        token_offset += len(ids)


def _split_documents(batches: Batches, length: int, dtype: np.dtype) -> Batches:
    for chunk in split_batches(batches, "ids"):
        ids, offsets = unpack(chunk["ids"], dtype)
        doc_starts = chunk["start"].to_numpy()
        doc_lengths = np.diff(offsets)
        piece_counts = (
            (doc_starts + doc_lengths - 1) // length - doc_starts // length + 1
        )
        rows = np.repeat(np.arange(len(chunk)), piece_counts)
        sequence_ids = concat_ranges(doc_starts // length, piece_counts)
        global_starts = np.maximum(sequence_ids * length, doc_starts[rows])
        starts_in_doc = global_starts - doc_starts[rows]
        piece_offsets = np.append(offsets[rows] + starts_in_doc, len(ids))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "start": starts_in_doc,
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_lengths[rows],
                "sequence_id": sequence_ids,
                "offset": global_starts % length,
                "ids": pack(ids.astype("<u4"), piece_offsets),
            }
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the tokens into sequences of ``length``.

    Returns one row per document piece: ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (token offset in the sequence) and
    ``ids`` (little-endian uint32). Documents are packed in partition order, so sort or shuffle them
    first if order matters. The order is materialised, so it is stable across task retries.

    A null text is treated as empty and produces only ``end_id``. Rows with null or duplicate ids
    are still packed. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if length < 1:
        raise ValueError("A sequence needs room for a token")
    max_token_id = max(end_id, *tokenizer.load()[0].get_vocab().values())
    dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    encode = partial(
        _encode_partition, file=broadcast_tokenizer, end_id=end_id, dtype=dtype
    )
    encoded = materialise(
        map_batches(select_id_and_text(docs), encode, _ENCODED_SCHEMA), "encoded"
    )
    with_offsets = with_global_offset(encoded, "doc_tokens")
    return map_batches(
        with_offsets,
        partial(_split_documents, length=length, dtype=dtype),
        _PIECE_SCHEMA,
    )


def padded_length(num_tokens: int, length: int) -> int:
    """Return the length after padding: ``num_tokens`` if it is a power of two, else ``length``."""
    return num_tokens if num_tokens.bit_count() == 1 else length


def _build_padded_sequences(batches: Batches, length: int, pad_id: int) -> Batches:
    for batch in filter(len, batches):
        pieces = batch["pieces"].flatten()
        list_offsets = lengths_to_offsets(batch["pieces"].value_lengths().to_numpy())
        ids, offsets = unpack(pieces.field("ids"), np.dtype("<i4"))
        sizes = np.diff(offsets[list_offsets])
        padded_sizes = np.array(
            [padded_length(size, length) for size in sizes.tolist()]
        )
        padded_ids = np.insert(
            ids, np.repeat(offsets[list_offsets[1:]], padded_sizes - sizes), pad_id
        )
        boundaries = pa.StructArray.from_arrays(
            list(map(pieces.field, _BOUNDARY_COLUMNS)), _BOUNDARY_COLUMNS
        )
        yield pa.record_batch(
            {
                "sequence_id": batch["sequence_id"],
                "n_tokens": sizes,
                "input_ids": pack_lists(padded_ids, lengths_to_offsets(padded_sizes)),
                "boundaries": pack_lists(boundaries, list_offsets),
            }
        )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Group the output of ``pack_documents`` into one row per training sequence.

    Returns ``sequence_id``, ``n_tokens``, ``input_ids`` padded to ``padded_length``, and the
    ordered piece ``boundaries``, from which attention masks and position ids can be derived.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct(*_BOUNDARY_COLUMNS, "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    build_sequences = partial(_build_padded_sequences, length=length, pad_id=pad_id)
    return map_batches(sequences, build_sequences, _SEQUENCE_SCHEMA)
