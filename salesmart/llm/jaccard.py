"""Exact Jaccard similarity join on word shingle sets, using token-combination prefix filtering.

Sets that share a signature are candidate pairs. Signatures with the same minimum set id, their
*pivot*, are grouped into a *cell*, so near-duplicates are shuffled to a few cells instead of once
per signature. A task verifies a cell's candidates and emits a spanning forest; pairs are never
materialised, and pairs that are already connected are skipped.

A cell too large for one task is split into *tiles*. The first pass replicates the pivot to every
tile, which connects a large near-duplicate cluster in linear time. The second pass compares the
sets outside the cell's largest component with the whole cell, tile by tile, so no link is missed.

When link counts are requested, every candidate pair is verified in exactly one tile.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components, with_component_id
from salesmart.llm.runtime import Workspace, map_batches, materialise
from salesmart.llm.set_profiles import build_set_profiles
from salesmart.llm.set_tiles import BOTH, FIRST, SECOND, connect_tiles, count_in_tiles
from salesmart.llm.signatures import SignatureScheme
from salesmart.operators.frames import alias_columns
from salesmart.operators.joins import join_dimension

TILE_WEIGHT = 2_000_000

# A set's weight is its shingle count plus this overhead, which also bounds the sets per tile.
_SET_OVERHEAD_WEIGHT = 500

# For parallelism, even cells that fit in one task are split into parts of about this many sets.
_SETS_PER_PART = 64

# Cross-part comparison replicates each set once per part, so it uses larger parts.
_SETS_PER_CROSS_PART = 512

_LINK_COUNT_SCHEMA = "set_id long, links long, a long, b long"


def _group_by_tile(
    assignments: DataFrame, sets: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Join members to their sets' tokens and ``extra_columns``, then repartition by tile."""
    joined = join_dimension(
        assignments, sets.select("set_id", "tokens", *extra_columns), "set_id"
    )
    member_columns = ["set_id", "component_id", "n_shingles", "signatures", "tokens"]
    available_columns = [name for name in member_columns if name in joined.columns]
    tiles = joined.select(
        F.inline("tiles"), *available_columns, *sets.select(*extra_columns).columns
    )
    return tiles.repartition("tile").sortWithinPartitions("tile", "component_id")


def _find_tile_links(
    assignments: DataFrame, sets: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    connect_fn = partial(connect_tiles, scheme=scheme)
    return map_batches(_group_by_tile(assignments, sets), connect_fn, "a long, b long")


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct set with signatures, labelled with its minimum ``doc_id``."""
    first_values = (
        F.first(name).alias(name) for name in ("n_shingles", "signatures", "tokens")
    )
    by_digest = profiles.dropna(subset=["digest", "doc_id"]).groupBy("digest")
    sets = by_digest.agg(
        *alias_columns(component_id=F.min("doc_id"), copies=F.count("*")), *first_values
    )
    return sets.withColumn("set_id", F.monotonically_increasing_id())


def _cell_members(sets: DataFrame) -> DataFrame:
    """Return one row per cell and set, with the signatures it shares with other sets there."""
    member_columns = ["set_id", "component_id", "n_shingles"]
    postings = sets.select(*member_columns, F.explode("signatures").alias("signature"))
    pivots = postings.groupBy("signature").agg(
        *alias_columns(cell=F.min("set_id"), sets=F.count("*"))
    )
    shared_postings = join_dimension(postings, pivots.filter("sets > 1"), "signature")
    members = shared_postings.groupBy("cell", *member_columns).agg(
        F.collect_list("signature").alias("signatures")
    )
    return members.withColumn("weight", F.col("n_shingles") + _SET_OVERHEAD_WEIGHT)


def _parts(
    weight: Column,
    sets: Column,
    tile_weight: int,
    tasks: int,
    part_sets: int = _SETS_PER_PART,
) -> Column:
    """Return the number of parts needed to fit in memory, or more if tasks would be left idle."""
    parts_for_parallelism = F.least(F.ceil(sets / part_sets), F.lit(isqrt(4 * tasks)))
    return F.greatest(F.ceil(weight / tile_weight), parts_for_parallelism)


def _hash_part_id(parts: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), parts)


def _assign_pivot_tiles(members: DataFrame, large_cells: DataFrame) -> DataFrame:
    """Assign each member to one tile of its cell, and replicate the pivot to all of them."""
    num_parts = F.coalesce("parts", F.lit(1))
    is_pivot = F.col("set_id") == F.col("cell")
    part_ids = F.when(is_pivot, F.sequence(F.lit(0), num_parts - 1)).otherwise(
        F.array(_hash_part_id(num_parts))
    )
    tiles = F.transform(
        part_ids,
        lambda part: F.struct(
            *alias_columns(tile=F.xxhash64("cell", part), side=F.lit(BOTH))
        ),
    )
    return join_dimension(members, large_cells, "cell", "left").withColumn(
        "tiles", tiles
    )


def _assign_part_pair_tiles(
    members: DataFrame, own: Column, parts: Column
) -> DataFrame:
    """Assign members to the tiles pairing their ``own`` part with each part id below ``parts``."""
    part = F.col("part")

    def build_tile(other_part: Column) -> Column:
        tile = F.xxhash64(
            "cell", F.least(part, other_part), F.greatest(part, other_part)
        )
        side = (
            F.when(part < other_part, FIRST)
            .when(part > other_part, SECOND)
            .otherwise(BOTH)
        )
        return F.struct(*alias_columns(tile=tile, side=side))

    tiles = F.transform(F.sequence(F.lit(0), parts - 1), build_tile)
    return members.withColumn("part", own).withColumn("tiles", tiles)


def _assign_cross_component_tiles(
    members: DataFrame, parts: Callable[[Column, Column], Column]
) -> DataFrame:
    """Assign tiles that cover every pair in a cell, except pairs within its largest component."""
    size_aggs = alias_columns(weight=F.sum("weight"), sets=F.count("*"))
    components = members.groupBy("cell", "component_id").agg(*size_aggs)
    largest = F.max(F.struct("weight", "sets", "component_id"))
    cells = components.groupBy("cell").agg(
        *alias_columns(
            largest=largest["component_id"],
            inner=parts(largest["weight"], largest["sets"]),
            outer=parts(
                F.sum("weight") - largest["weight"], F.sum("sets") - largest["sets"]
            ),
        )
    )
    inner_parts = F.col("inner")
    outer_parts = F.col("outer")
    in_largest = F.col("component_id") == F.col("largest")
    return _assign_part_pair_tiles(
        join_dimension(members, cells.filter("outer > 0"), "cell"),
        own=F.when(in_largest, outer_parts + _hash_part_id(inner_parts)).otherwise(
            _hash_part_id(outer_parts)
        ),
        parts=F.when(in_largest, outer_parts).otherwise(outer_parts + inner_parts),
    )


class _SimilarityJoin:
    """A similarity self-join over a corpus's materialised sets and cells.

    Members retain their signatures only with ``count_links``, which needs them to decide the one
    cell in which each pair is counted.
    """

    def __init__(
        self,
        profiles: DataFrame,
        scheme: SignatureScheme,
        tile_weight: int,
        work: Workspace,
        count_links: bool,
    ) -> None:
        self._scheme, self._work = scheme, work
        shuffle_partitions = int(
            profiles.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._parts = partial(_parts, tile_weight=tile_weight, tasks=shuffle_partitions)
        self._docs = profiles.select("doc_id", "n_shingles", "digest")
        self._sets = work.store(_deduplicate_sets(profiles))
        members = _cell_members(self._sets)
        self._members = work.store(
            members if count_links else members.drop("signatures")
        )
        num_parts = self._parts(F.sum("weight"), F.count("*")).alias("parts")
        cells = self._members.groupBy("cell").agg(num_parts)
        self._large_cells = work.store(cells.filter("parts > 1").hint("rebalance"))

    def _components(self, links: DataFrame) -> DataFrame:
        representatives = self._sets.select("digest", "component_id")
        duplicate_edges = join_dimension(self._docs, representatives, "digest").select(
            "doc_id", "component_id"
        )
        edges = links.select("a", "b").union(
            duplicate_edges.filter("doc_id != component_id").distinct()
        )
        return connected_components(edges, self._work)

    def connected(self) -> DataFrame:
        """Return each document's component, verifying as few candidate pairs as possible."""
        members = self._members
        sets = self._sets
        scheme = self._scheme
        links = _find_tile_links(
            _assign_pivot_tiles(members, self._large_cells), sets, scheme
        )
        components = self._components(links)
        if not self._large_cells.isEmpty():
            large_cell_members = join_dimension(members, self._large_cells, "cell")
            labelled = with_component_id(
                large_cell_members.withColumnRenamed("component_id", "id"),
                components,
                "id",
            )
            num_parts_fn = partial(self._parts, part_sets=_SETS_PER_CROSS_PART)
            links = _find_tile_links(
                _assign_cross_component_tiles(labelled, num_parts_fn), sets, scheme
            )
            components = connected_components(links.union(components), self._work)
        return with_component_id(self._docs.drop("digest"), components, "doc_id")

    def counted(self) -> DataFrame:
        """Return each document's component and ``n_links``, verifying every candidate pair."""
        num_parts = F.coalesce("parts", F.lit(1))
        members = join_dimension(self._members, self._large_cells, "cell", "left")
        all_signatures = F.col("signatures").alias("all_signatures")
        assignments = _assign_part_pair_tiles(
            members, _hash_part_id(num_parts), num_parts
        )
        tiles = _group_by_tile(assignments, self._sets, "copies", all_signatures)
        count_fn = partial(count_in_tiles, scheme=self._scheme)
        tile_links = self._work.store(map_batches(tiles, count_fn, _LINK_COUNT_SCHEMA))

        duplicate_links = self._sets.select(
            "set_id", (F.col("copies") - 1).alias("links"), "digest"
        )
        by_set = tile_links.unionByName(
            duplicate_links, allowMissingColumns=True
        ).groupBy("set_id")
        degrees = by_set.agg(
            *alias_columns(digest=F.max("digest"), n_links=F.sum("links"))
        )
        labelled = with_component_id(self._docs, self._components(tile_links), "doc_id")
        with_degrees = join_dimension(
            labelled, degrees.drop("set_id"), "digest", "left"
        )
        return with_degrees.drop("digest").fillna({"n_links": 0})


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    class_levels: tuple[int, ...] = SignatureScheme.class_levels,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Cluster documents whose word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id
    in its connected component. Shingles are built as in ``shingle_sets`` and compared by 64-bit
    hash. The threshold is inclusive. ``class_levels`` and ``tile_weight`` affect only performance.

    With ``count_links``, ``n_links`` is the number of other rows that are directly linked. This is
    quadratic in the size of a near-duplicate cluster, but the work is spread across tasks.

    Text that is null or has no words yields an empty set and no links. A row with a null id has no
    links and a null component. Rows with the same id share a component. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1"
        )
    scheme = SignatureScheme(
        Fraction(threshold).limit_denominator(1_000_000), class_levels
    )
    with Workspace(docs.sparkSession, "jaccard") as work:
        profiles = build_set_profiles(docs, shingle_words, scheme, work)
        similarity_join = _SimilarityJoin(
            profiles, scheme, tile_weight, work, count_links
        )
        return materialise(
            similarity_join.counted() if count_links else similarity_join.connected(),
            "near-duplicates",
        )
