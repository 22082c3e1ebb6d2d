"""Find and remove repeated substrings with a depth-limited radix sort of suffixes.

A *window* is a suffix truncated to the minimum match length. An MSD radix sort puts equal windows
in the same group, so the groups with two or more members are exactly the repeats.

The leading digit of the sort is the window's anchor (a minimizer), which is the shuffle key.
Adjacent windows usually share an anchor, so they are shuffled together as one *piece* of text.

1. Shuffle only the anchors. A window with a unique anchor cannot repeat and is filtered out.
2. Extract the remaining windows as pieces. Split oversized buckets on additional digits.
3. Sort each bucket's windows by their bytes. Hashes only partition; matches are byte-exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_true_runs,
    unpack,
    unpack_lists,
    align_batches_by_key,
)
from salesmart.llm.runtime import (
    Batches,
    Workspace,
    select_id_and_text,
    map_batches,
    materialise,
    ensure_parallelism,
    text_bytes,
)
from salesmart.llm.suffix_sort import (
    MAX_ANCHOR_POSITIONS,
    count_anchor_positions,
    find_anchor_runs,
    repeated_suffix_mask,
)
from salesmart.operators.frames import alias_columns, union_all
from salesmart.operators.joins import join_null_safe, join_dimension, with_match_flag

WINDOW_BYTES = 200
MAX_BUCKET_PIECES = 2000

_SCAN_BYTES = 1 << 18
_PIECES_PER_BATCH = 1 << 15
_SPLIT_STEPS = (16, 1)

_ANCHOR_SCHEMA = "anchor long, row long, repeated boolean, witness boolean"
_PIECE_SCHEMA = (
    "doc_id long, row long, start long, windows long, lead long, bucket long, bytes binary, "
    "repeated boolean"
)
_WINDOW_RANGE_SCHEMA = "doc_id long, row long, start long, windows long"
_WINDOW_RANGE_COLUMNS = ["doc_id", "row", "start", "windows"]


def _with_row_key(texts: DataFrame) -> DataFrame:
    """Add a ``row`` hash key to distinguish different texts with a duplicate or null ``doc_id``."""
    return texts.withColumn("row", F.xxhash64("doc_id", "text"))


def _deduplicate_anchors(
    anchors: np.ndarray, row_keys: np.ndarray, repeated: np.ndarray
) -> list[np.ndarray]:
    """Sort by anchor, flag repeated anchors, and keep one entry per anchor and row key."""
    order = np.argsort(anchors, kind="stable")
    anchors = anchors[order]
    row_keys = row_keys[order]
    is_duplicate = ~run_start_mask(anchors)
    repeated = repeated[order] | is_duplicate | np.append(is_duplicate[1:], False)
    is_first = run_start_mask(anchors, row_keys)
    return [anchors[is_first], row_keys[is_first], repeated[is_first]]


def _extract_anchors(batches: Batches, window: int) -> Batches:
    """Yield each text's anchors.

    ``witness`` flags one representative per anchor and batch, used to match across batches.
    """
    for batch in filter(len, batches):
        parts = []
        for chunk in split_batches([batch], size=_SCAN_BYTES):
            runs = find_anchor_runs(*unpack(chunk["text"]), window)
            row_keys = chunk["row"].to_numpy()[runs.row]
            parts.append(
                _deduplicate_anchors(
                    runs.anchor, row_keys, np.zeros(len(row_keys), bool)
                )
            )
        anchors, row_keys, repeated = _deduplicate_anchors(
            *map(np.concatenate, zip(*parts, strict=True))
        )
        yield pa.record_batch(
            {
                "anchor": anchors,
                "row": row_keys,
                "repeated": repeated,
                "witness": run_start_mask(anchors),
            }
        )


def _find_shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return, for each ``row``, the ``anchors`` that occur more than once in the corpus."""
    anchors = map_batches(
        ensure_parallelism(texts),
        partial(_extract_anchors, window=window),
        _ANCHOR_SCHEMA,
    )
    # Only batch representatives need to be counted together. The other entries are already
    # flagged as repeated, so salt them with their row key to avoid skew.
    anchor_window = Window.partitionBy(
        "anchor", F.when(~F.col("witness"), F.col("row"))
    )
    flagged = anchors.withColumn(
        "shared", F.col("repeated") | (F.count("*").over(anchor_window) > 1)
    )
    return (
        flagged.filter("shared")
        .groupBy("row")
        .agg(F.collect_set("anchor").alias("anchors"))
    )


def _deduplicate_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Flag identical pieces as repeated and null out ``bytes`` in all but the first copy.

    The first copy keeps its bytes so that it can still be compared with other pieces.
    """
    codes = pieces["bytes"].dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    indices = np.arange(len(codes))
    columns = dict(zip(pieces.schema.names, pieces.columns, strict=True))
    columns["bytes"] = pieces["bytes"].take(
        pa.array(indices, mask=first_indices[codes] != indices)
    )
    columns["repeated"] = pa.array(counts[codes] > 1)
    return pa.record_batch(columns)


def _extract_pieces(batches: Batches, window: int) -> Batches:
    """Yield the text covered by each run of windows whose anchor is not unique."""
    for chunk in split_batches(batches):
        data, offsets = unpack(chunk["text"])
        runs, text = find_anchor_runs(data, offsets, window), data.tobytes()
        shared_runs = np.flatnonzero(
            np.isin(runs.anchor, unpack_lists(chunk["anchors"])[0])
        )
        for batch_start in range(0, len(shared_runs), _PIECES_PER_BATCH):
            batch_runs = shared_runs[batch_start : batch_start + _PIECES_PER_BATCH]
            rows, starts, window_counts, leads, anchors = (
                column[batch_runs] for column in runs
            )
            spans = zip(
                starts.tolist(),
                (starts + window_counts + window - 1).tolist(),
                strict=True,
            )
            pieces = {
                "doc_id": chunk["doc_id"].take(rows),
                "row": chunk["row"].take(rows),
                "start": starts - offsets[rows],
                "windows": window_counts,
                "lead": leads,
                "bucket": anchors,
                "bytes": pa.array(
                    [text[start:end] for start, end in spans], pa.binary()
                ),
            }
            yield _deduplicate_pieces(pa.record_batch(pieces))


def _split_pieces(pieces: DataFrame, window: int, step: int) -> DataFrame:
    """Rebucket on the next radix digit by splitting pieces into bins of ``step`` windows.

    Windows are binned by ``lead``, their offset to the anchor. The windows in a bin share all but
    ``step - 1`` of their bytes, which are hashed into the new bucket key. With a step of one, each
    bucket holds a single distinct window.
    """
    lead, bin_start = F.col("lead"), F.col("floor")
    last_lead = lead - F.col("windows") + 1
    bin_starts = F.sequence(last_lead - last_lead % step, lead, F.lit(step))
    new_lead = F.least(lead, bin_start + step - 1)
    window_count = new_lead - F.greatest(last_lead, bin_start) + 1
    common_bytes = F.col("bytes").substr(lead - bin_start + 1, F.lit(window - step + 1))
    piece_columns = alias_columns(
        start=F.col("start") + lead - new_lead,
        windows=window_count,
        lead=new_lead,
        bucket=F.xxhash64("bucket", bin_start, common_bytes),
        bytes=F.col("bytes").substr(lead - new_lead + 1, window_count + window - 1),
    )
    exploded = pieces.withColumn("floor", F.explode(bin_starts)).select(
        "doc_id", "row", *piece_columns
    )
    return map_batches(
        exploded, lambda batches: map(_deduplicate_pieces, batches), _PIECE_SCHEMA
    )


def _bucket_pieces(
    pieces: DataFrame, window: int, max_pieces: int, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Split oversized buckets and return the known repeated pieces and the pieces left to sort."""
    repeated_dfs = [pieces.filter("repeated")]
    ready_dfs = []
    pending = pieces.filter(F.col("bytes").isNotNull())
    for step in (
        step for step in _SPLIT_STEPS if step < count_anchor_positions(window)
    ):
        bucket_sizes = pending.groupBy("bucket").agg(
            F.count_distinct(F.xxhash64("bytes")).alias("size")
        )
        oversized = work.store(
            bucket_sizes.filter(F.col("size") > max_pieces).hint("rebalance")
        )
        if oversized.isEmpty():
            break
        flagged = with_match_flag(pending, oversized, "bucket", "crowded")
        ready_dfs.append(flagged.filter("NOT crowded").drop("crowded"))
        pieces = work.store(_split_pieces(flagged.filter("crowded"), window, step))
        repeated_dfs.append(pieces.filter("repeated"))
        pending = pieces.filter(F.col("bytes").isNotNull())
    return union_all(repeated_dfs), union_all([*ready_dfs, pending]).drop("repeated")


def _find_repeated_windows(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the ranges of repeated windows. ``pieces`` must contain complete buckets."""
    data, offsets = unpack(pieces["bytes"])
    window_counts = pieces["windows"].to_numpy()
    bucket_ids = np.cumsum(run_start_mask(pieces["bucket"].to_numpy()))
    bucket_and_lead = concat_ranges(
        bucket_ids * MAX_ANCHOR_POSITIONS - pieces["lead"].to_numpy(), window_counts
    )
    repeated = repeated_suffix_mask(
        data, concat_ranges(offsets[:-1], window_counts), bucket_and_lead, window
    )
    window_offsets = lengths_to_offsets(window_counts)
    starts, lengths = find_true_runs(repeated, window_offsets)
    piece_indices = np.searchsorted(window_offsets, starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(piece_indices),
            "row": pieces["row"].take(piece_indices),
            "start": pieces["start"].to_numpy()[piece_indices]
            + starts
            - window_offsets[piece_indices],
            "windows": lengths,
        }
    )


def _find_repeats_in_buckets(batches: Batches, window: int) -> Batches:
    """Yield repeated window ranges from pieces ordered by bucket, deduplicating before sorting."""
    duplicate_ranges: list[pa.RecordBatch] = []

    def iter_distinct_pieces() -> Iterator[pa.RecordBatch]:
        for pieces in map(
            _deduplicate_pieces, split_batches(batches, "bytes", 1 << 20)
        ):
            duplicate_ranges.append(
                pieces.select(_WINDOW_RANGE_COLUMNS).filter(pieces["repeated"])
            )
            yield pieces.filter(pieces["bytes"].is_valid())

    for buckets in align_batches_by_key(iter_distinct_pieces(), "bucket"):
        yield _find_repeated_windows(buckets, window)
        yield from duplicate_ranges
        duplicate_ranges.clear()


def _merge_window_ranges(window_ranges: DataFrame, window: int) -> DataFrame:
    """Merge each text's repeated window ranges into maximal byte ``spans``."""
    end = F.col("start") + F.col("windows") + window - 1
    intervals = window_ranges.groupBy("doc_id", "row", "start").agg(
        F.max(end).alias("end")
    )
    doc_window = Window.partitionBy("doc_id", "row").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "row", "span")
        .agg(*alias_columns(start=F.min("start"), end=F.max("end")))
        .groupBy("doc_id", "row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _find_spans(docs: DataFrame, window: int, max_bucket_pieces: int) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one byte")
    texts = _with_row_key(select_id_and_text(docs))
    with Workspace(docs.sparkSession, "repeats") as work:
        candidates = join_dimension(
            texts, work.store(_find_shared_anchors(texts, window)), "row"
        )
        pieces = work.store(
            map_batches(
                candidates, partial(_extract_pieces, window=window), _PIECE_SCHEMA
            )
        )
        repeated_pieces, pending_pieces = _bucket_pieces(
            pieces, window, max_bucket_pieces, work
        )
        buckets = pending_pieces.repartition("bucket").sortWithinPartitions("bucket")
        matches = map_batches(
            buckets,
            partial(_find_repeats_in_buckets, window=window),
            _WINDOW_RANGE_SCHEMA,
        )
        window_ranges = matches.unionByName(
            repeated_pieces.select(*_WINDOW_RANGE_COLUMNS)
        )
        return materialise(
            _merge_window_ranges(window_ranges, window), "repeated-spans"
        )


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    joined = join_null_safe(_with_row_key(texts), spans, ["doc_id", "row"], "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _align_to_char_boundary(position: Column, step: int) -> Column:
    """Return the nearest UTF-8 boundary at or after (``step=1``) or before (-1) ``position``."""
    boundary = position + 3 * step
    for distance in (2, 1, 0):
        candidate = position + distance * step
        is_continuation_byte = (
            F.col("text").substr(candidate + 1, F.lit(1)).between(b"\x80", b"\xbf")
        )
        boundary = F.when(is_continuation_byte, boundary).otherwise(candidate)
    return boundary


def _text_outside_spans(whole_characters: bool) -> Column:
    """Concatenate the bytes of ``text`` that fall outside its ``spans``."""

    def slice_text(start: Column, end: Column) -> Column:
        if whole_characters:
            start = _align_to_char_boundary(start, 1)
            end = _align_to_char_boundary(end, -1)
        return F.col("text").substr(start + 1, end - start).cast("string")

    starts = F.array_prepend(F.col("spans.end"), F.lit(0).cast("long"))
    ends = F.array_append(F.col("spans.start"), F.length("text").cast("long"))
    return F.array_join(F.zip_with(starts, ends, slice_text), "")


def repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    max_bucket_pieces: int = MAX_BUCKET_PIECES,
) -> DataFrame:
    """Find every byte of ``text`` covered by a ``window``-byte substring that occurs elsewhere.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``spans`` (the maximal runs of such
    bytes, each with ``start`` and exclusive ``end``) and ``remainder`` (all other bytes,
    concatenated). Every occurrence counts, including overlapping ones and those within a single
    text. Matches never cross document boundaries.

    Null text is treated as empty, and a text shorter than the window has no spans. Each row is a
    separate document regardless of its id, so duplicate rows match each other. Other columns are
    ignored, and empty input produces empty output. Buckets with more than ``max_bucket_pieces``
    pieces are split, which does not affect the result.
    """
    with_spans = _with_spans(
        select_id_and_text(docs), _find_spans(docs, window, max_bucket_pieces)
    )
    return with_spans.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        _text_outside_spans(whole_characters=False).cast("binary").alias("remainder"),
    )


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    max_bucket_pieces: int = MAX_BUCKET_PIECES,
) -> DataFrame:
    """Remove ``repeated_spans`` from each document's ``text``, preserving all other columns.

    Partially covered characters are removed entirely, and documents that lose all their text are
    dropped. Texts without repeats, including null and empty ones, are unchanged.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), text_bytes(), F.struct("*").alias("doc")
    )
    # Avoid shuffling the text twice: the struct keeps only a placeholder that preserves nulls.
    placeholder = F.when(F.col("doc.text").isNotNull(), F.lit(""))
    texts = texts.withColumn("doc", F.col("doc").withField("text", placeholder))
    with_spans = _with_spans(texts, _find_spans(docs, window, max_bucket_pieces))
    has_spans = F.size("spans") > 0
    remainder = F.when(has_spans, _text_outside_spans(True)).otherwise(
        F.col("text").cast("string")
    )
    retained = with_spans.withColumn("rest", remainder).filter(
        ~has_spans | (F.col("rest") != "")
    )
    restored_doc = F.col("doc").withField("text", F.concat("doc.text", "rest"))
    return retained.select(restored_doc.alias("doc")).select("doc.*")
