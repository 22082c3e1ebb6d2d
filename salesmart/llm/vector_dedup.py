"""Exact cosine near-duplicate detection using tiled matrix products of 8-bit quantised vectors.

A unit vector u is represented as ``scale * codes + e``, storing the exact norm of e. For any pair,

    |u . v - scale_u * scale_v * (codes_u . codes_v)|  <=  |e_u| + |e_v| + |e_u| * |e_v|

by the Cauchy-Schwarz inequality. The integer dot product therefore classifies nearly every pair
exactly, and only pairs within the error bound of the threshold are recomputed in double precision.

As with any exact all-pairs comparison, the cost is quadratic in the number of distinct vectors. Work
is split into equal tiles regardless of skew, and a tile emits one row per linked vector, not per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import pack, row_sums, unpack, unpack_lists
from salesmart.llm.components import (
    connected_components,
    min_label_per_set,
    union_pairs,
    with_component_id,
)
from salesmart.llm.runtime import Batches, Workspace, map_batches, materialise
from salesmart.operators.frames import alias_columns
from salesmart.operators.joins import join_dimension

BLOCK_BYTES = 32 << 20
MAX_QUANTISED_VALUE = 127

_STRIP_ROWS = 512
_PAIR_BATCH_VALUES = 1 << 20

# Absorbs rounding error in the bound calculation, which is partly done in single precision.
_ROUNDING_TOLERANCE = 1e-6

_VECTOR_SCHEMA = "vec_id long, dimensions long, digest binary, vector binary"
_BLOCK_SCHEMA = (
    "dimensions long, block long, keys binary, ids binary, copies binary, vectors binary, "
    "codes binary, scales binary, errors binary"
)
_LINK_COUNT_SCHEMA = "key long, links long, a long, b long"


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity in double precision."""

    def rescale(vectors: np.ndarray) -> np.ndarray:
        """Scale each row by a power of two to avoid overflow without adding rounding error."""
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        return np.ldexp(vectors.astype(np.float64), -exponents)

    dot = partial(np.einsum, "ij,ij->i")
    left = rescale(left)
    right = rescale(right)
    return dot(left, right) / np.sqrt(dot(left, left) * dot(right, right))


class QuantisedVectors(NamedTuple):
    """Vectors with their 8-bit codes, scale factors and quantisation error norms."""

    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        normalised = l2_normalise(vectors)
        scales = np.abs(normalised).max(axis=1) / MAX_QUANTISED_VALUE
        codes = np.rint(normalised / scales[:, None]).astype(np.int8)
        return cls(
            vectors,
            codes,
            scales,
            np.linalg.norm(normalised - codes * scales[:, None], axis=1),
        )

    def strips(self) -> list[tuple[int, QuantisedVectors]]:
        """Split into cache-sized strips, casting codes to a float type that keeps dot products exact."""
        exact_dtype = (
            np.float32
            if self.codes.shape[1] * MAX_QUANTISED_VALUE**2 < 1 << 24
            else np.float64
        )
        upcast = self._replace(codes=self.codes.astype(exact_dtype))
        return [
            (
                start,
                QuantisedVectors(
                    *(array[start : start + _STRIP_ROWS] for array in upcast)
                ),
            )
            for start in range(0, len(self.codes), _STRIP_ROWS)
        ]


def quantisation_error_bound(
    left_errors: np.ndarray, right_errors: np.ndarray
) -> np.ndarray:
    """Return the maximum difference between the quantised and the exact cosine similarity."""
    return left_errors + right_errors + left_errors * right_errors + _ROUNDING_TOLERANCE


def _find_strip_links(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> list[np.ndarray]:
    products = left.codes @ right.codes.T
    products *= right.scales.astype(products.dtype)
    cutoffs = (
        threshold - quantisation_error_bound(left.errors, right.errors.max())
    ) / left.scales
    candidate_rows = np.flatnonzero(products.max(axis=1) >= cutoffs)
    candidate_idx, columns = np.nonzero(
        products[candidate_rows] >= cutoffs[candidate_rows, None]
    )
    rows = candidate_rows[candidate_idx]

    margin = products[rows, columns] * left.scales[rows] - threshold
    error_bound = quantisation_error_bound(left.errors[rows], right.errors[columns])
    is_linked = margin > error_bound
    ambiguous_pairs = np.flatnonzero(np.abs(margin) <= error_bound)
    batch_size = max(_PAIR_BATCH_VALUES // left.codes.shape[1], 1)
    for start in range(0, len(ambiguous_pairs), batch_size):
        pairs = ambiguous_pairs[start : start + batch_size]
        similarities = cosines(left.vectors[rows[pairs]], right.vectors[columns[pairs]])
        is_linked[pairs] = similarities >= threshold
    return [rows[is_linked], columns[is_linked]]


def find_tile_links(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of linked pairs, strip by strip. A self-comparison yields each pair once."""
    for (left_start, left_strip), (right_start, right_strip) in product(
        left.strips(), right.strips()
    ):
        if left is not right or left_start <= right_start:
            left_idx, right_idx = _find_strip_links(left_strip, right_strip, threshold)
            pair_mask = (
                left_idx + left_start < right_idx + right_start
                if left is right
                else slice(None)
            )
            if len(left_idx := left_idx[pair_mask]):
                yield left_idx + left_start, right_idx[pair_mask] + right_start


def _hash_valid_vectors(batches: Batches) -> Batches:
    """Hash each finite, non-zero vector that has an id. All other rows get a null digest."""
    for batch in filter(len, batches):
        values, offsets = unpack_lists(batch["vector"])
        is_valid = row_sums(~np.isfinite(values), offsets) == 0
        is_valid &= row_sums(values != 0, offsets) > 0
        is_valid &= batch["vec_id"].is_valid().to_numpy(zero_copy_only=False)
        digests = [
            xxhash.xxh3_128_digest(values[start:end])
            for start, end in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "dimensions": np.diff(offsets),
                "digest": pa.array(digests, pa.binary(), mask=~is_valid),
                "vector": pack(values, offsets),
            }
        )


def _pack_block(rows: pa.Table, dtype: type) -> pa.Table:
    """Serialise a block into one row, so it is quantised once and cheap to replicate across tiles."""
    vectors = unpack(rows["vector"], dtype)[0].reshape(len(rows), -1)
    arrays = {"keys": rows["key"], "ids": rows["vec_id"], "copies": rows["copies"]}
    arrays = {name: array.to_numpy() for name, array in arrays.items()}
    arrays |= QuantisedVectors.of(vectors)._asdict()
    block_key = rows.select(["dimensions", "block"]).slice(0, 1).to_pydict()
    return pa.table(
        block_key | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _compare_tile(blocks: pa.Table, dtype: type, threshold: float) -> pa.Table:
    """Return each linked vector's count of matching rows and minimum connected id within a tile."""
    dimensions = blocks["dimensions"][0].as_py()
    (keys, offsets), (ids, _), (copies, _) = (
        unpack(blocks[name], np.int64) for name in ("keys", "ids", "copies")
    )
    quantised = QuantisedVectors(
        unpack(blocks["vectors"], dtype)[0].reshape(-1, dimensions),
        unpack(blocks["codes"], np.int8)[0].reshape(-1, dimensions),
        *(unpack(blocks[name], np.float64)[0] for name in ("scales", "errors")),
    )
    sides = [
        QuantisedVectors(*(array[start:end] for array in quantised))
        for start, end in pairwise(offsets)
    ]
    link_counts = np.zeros(len(keys), np.int64)
    roots = np.arange(len(keys))
    if len(sides) == 2 or blocks["low"][0] == blocks["high"][0]:
        for left_idx, right_idx in find_tile_links(sides[0], sides[-1], threshold):
            right_idx += offsets[-2]
            np.add.at(link_counts, left_idx, copies[right_idx])
            np.add.at(link_counts, right_idx, copies[left_idx])
            union_pairs(roots, left_idx, right_idx)
    columns = {
        "key": keys,
        "links": link_counts,
        "a": ids,
        "b": min_label_per_set(ids, roots),
    }
    return pa.table(columns).filter(link_counts > 0)


def _compare_all_pairs(
    distinct_df: DataFrame, dtype: type, threshold: float, block_bytes: int
) -> DataFrame:
    """Compare all pairs of vectors, tile by tile.

    Shuffle size grows with the block count, so use only as many blocks as memory and parallelism need.
    """
    parallelism = distinct_df.sparkSession.sparkContext.defaultParallelism
    num_rows, num_values = distinct_df.agg(F.count("*"), F.sum("dimensions")).first()
    min_blocks = ceil((num_values or 0) * np.dtype(dtype).itemsize / block_bytes)
    num_blocks = max(
        min_blocks, min(isqrt(4 * parallelism), num_rows // _STRIP_ROWS), 2
    )
    blocks_df = (
        distinct_df.withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(num_blocks)))
        .groupBy("dimensions", "block")
        .applyInArrow(lambda rows: _pack_block(rows, dtype), _BLOCK_SCHEMA)
    )
    tile_key = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    replicated_df = blocks_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    # Tiles are small but CPU-heavy, so set the partition count to stop Spark coalescing them by size.
    num_partitions = min(num_blocks * (num_blocks + 1) // 2, 64 * parallelism)
    return (
        replicated_df.withColumns(tile_key)
        .repartition(num_partitions, "dimensions", *tile_key)
        .groupBy("dimensions", *tile_key)
        .applyInArrow(
            lambda tile: _compare_tile(tile, dtype, threshold), _LINK_COUNT_SCHEMA
        )
    )


def near_duplicate_vectors(
    embeddings_df: DataFrame, threshold: float = 0.9, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Link all rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other directly linked rows),
    ``component_id`` (minimum id in the connected component) and ``kept`` (whether the two ids match).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Neither are rows with a null id, which get a null component, or vectors of different dimensions.
    Identical vectors, including duplicate rows, are always linked and are deduplicated before comparison.
    Rows with the same id share a component. Other columns are ignored; empty input gives empty output.
    Each task holds two blocks, each with at most roughly ``block_bytes`` of vector data.
    """
    is_float32 = dict(embeddings_df.dtypes)["embedding"] == "array<float>"
    dtype, sql_type = (
        (np.float32, "array<float>") if is_float32 else (np.float64, "array<double>")
    )
    input_cols = alias_columns(
        vec_id=F.col("vec_id").cast("long"), vector=F.col("embedding").cast(sql_type)
    )
    with Workspace(embeddings_df.sparkSession, "vector-dedup") as workspace:
        hashed_df = workspace.store(
            map_batches(
                embeddings_df.select(*input_cols), _hash_valid_vectors, _VECTOR_SCHEMA
            )
        )
        agg_cols = alias_columns(
            vec_id=F.min("vec_id"), copies=F.count("*"), vector=F.first("vector")
        )
        grouped_df = (
            hashed_df.dropna(subset="digest")
            .groupBy("digest", "dimensions")
            .agg(*agg_cols)
        )
        distinct_df = workspace.store(
            grouped_df.withColumn("key", F.monotonically_increasing_id())
        )
        links_df = workspace.store(
            _compare_all_pairs(distinct_df, dtype, threshold, block_bytes)
        )

        link_totals_df = links_df.groupBy("key").agg(F.sum("links").alias("links"))
        degree_cols = alias_columns(
            original=F.col("vec_id"),
            n_links=F.coalesce("links", F.lit(0)) + F.col("copies") - 1,
        )
        degrees_df = distinct_df.join(link_totals_df, "key", "left").select(
            "digest", *degree_cols
        )
        nodes_df = workspace.store(
            join_dimension(
                hashed_df.select("vec_id", "digest"), degrees_df, "digest", "left"
            )
        )
        edges_df = links_df.select("a", "b").union(
            nodes_df.select("vec_id", "original")
        )
        result_df = with_component_id(
            nodes_df, connected_components(edges_df, workspace), "vec_id"
        ).select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            "component_id",
            F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
        return materialise(result_df, "near-duplicate-vectors")
