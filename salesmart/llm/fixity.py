"""Fixity checks for web archive replicas using Merkle trees.

Each replica is hashed in place into a tree that is persisted as one table per level:

    root > file buckets > files > coarse offset ranges > fine offset ranges > records

A node's path depends only on file names and offsets, so the trees of two replicas align even if
one is corrupt. Its digest covers the names and digests of its children in sorted order. An audit
compares the roots and descends only into subtrees that differ, without rereading the archives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.runtime import Workspace, materialise, write_and_reload
from salesmart.llm.warc import scan_warc
from salesmart.operators.frames import alias_columns
from salesmart.sources.filesystem import list_dir

# Offset ranges of 256 MiB and 256 KiB limit each node's fan-out to a few thousand children.
RANGE_BITS = (28, 18)
FILE_BUCKET_DIGITS = 4

# Nodes are identified by path. NUL is a safe separator because file names cannot contain it.
_PATH_SEPARATOR = "\0"
_ROOT_NODE = "root"


def _parent_path() -> Column:
    return F.regexp_replace("node", r"\x00[^\x00]*\z", "")


def _leaf_path(range_bits: Sequence[int]) -> Column:
    file_bucket = F.substring(F.sha2("file", 256), 1, FILE_BUCKET_DIGITS)
    offset_segments = (
        F.lpad(F.hex(F.shiftright("offset", bits)), 12, "0")
        for bits in (*range_bits, 0)
    )
    return F.concat_ws(
        _PATH_SEPARATOR, F.lit(_ROOT_NODE), file_bucket, "file", *offset_segments
    )


def _build_parent_level(nodes: DataFrame) -> DataFrame:
    child_entry = F.concat_ws(
        _PATH_SEPARATOR, F.substring_index("node", _PATH_SEPARATOR, -1), F.hex("digest")
    )
    digest_input = F.array_join(F.sort_array(F.collect_list("child")), _PATH_SEPARATOR)
    children = nodes.select(*alias_columns(node=_parent_path(), child=child_entry))
    return children.groupBy("node").agg(
        F.unhex(F.sha2(digest_input, 256)).alias("digest")
    )


@dataclass(frozen=True)
class MerkleTree:
    """The persisted Merkle tree of one replica."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        archive_path: str,
        folder: str,
        range_bits: Sequence[int] = RANGE_BITS,
    ) -> MerkleTree:
        """Hash every byte of the WARC files under ``archive_path`` into a new tree in ``folder``."""
        nodes = scan_warc(spark, archive_path).withColumn(
            "node", _leaf_path(range_bits)
        )
        for depth in range(len(range_bits) + 3, -1, -1):
            nodes = _build_parent_level(
                write_and_reload(nodes, f"{folder}/level-{depth:02}")
            )
        return cls(spark, folder)

    def levels(self) -> list[DataFrame]:
        """Return a DataFrame with ``node`` and ``digest`` for each level, from root to leaves."""
        *inner_paths, leaf_path = (
            f"{self.folder}/{name}" for name in list_dir(self.spark, self.folder)
        )
        inner_levels = (
            self.spark.read.schema("node string, digest binary").parquet(path)
            for path in inner_paths
        )
        return [*inner_levels, self.spark.read.parquet(leaf_path)]

    def root(self) -> str | None:
        """Return the root hex digest, or None if the replica is empty."""
        root_row = self.levels()[0].first()
        return root_row and root_row["digest"].hex()


def _diff_level(
    expected: DataFrame, found: DataFrame, parents: DataFrame | None
) -> DataFrame:
    """Return nodes that differ or exist on only one side, limited to children of ``parents``."""
    sides = []
    for name, nodes in {"expected": expected, "found": found}.items():
        if parents is not None:
            nodes = nodes.join(parents, _parent_path() == F.col("branch"), "left_semi")
        sides.append(
            nodes.select("node", F.struct(*nodes.drop("node").columns).alias(name))
        )
    digests_match = F.col("expected.digest").eqNullSafe(F.col("found.digest"))
    return sides[0].join(sides[1], "node", "full").filter(~digests_match)


def _match_differing_records(leaf_diff: DataFrame) -> DataFrame:
    """Match differing records within each file by digest, falling back to offset."""

    def number_occurrences(side: str) -> DataFrame:
        records = leaf_diff.select(f"{side}.file", f"{side}.digest", side).dropna(
            subset=side
        )
        window = Window.partitionBy("file", "digest").orderBy(f"{side}.offset")
        return records.withColumn("copy", F.row_number().over(window))

    sides = "expected", "found"
    expected, found = map(number_occurrences, sides)
    group_keys = alias_columns(
        offset=F.coalesce("expected.offset", "found.offset"),
        moved=F.col("expected").isNotNull() & F.col("found").isNotNull(),
    )
    return (
        expected.join(found, ["file", "digest", "copy"], "full")
        .groupBy("file", *group_keys)
        .agg(*(F.first(side, ignorenulls=True).alias(side) for side in sides))
    )


def audit_replica(baseline: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Find all differences between two trees. Identical replicas, even empty ones, yield no rows.

    Returns one row per ``file`` and ``offset`` that differs, classified by ``finding``:

    - ``corrupt``: the replica's bytes at this offset are not a valid record.
    - ``altered``: the replica's record is valid but differs from the baseline's.
    - ``missing``: only the baseline has a record starting at this offset.
    - ``unexpected``: only the replica has a record starting at this offset.
    - ``moved``: the replica's file has an identical record at ``found_offset``, for example because
      earlier bytes were inserted or removed.

    Each row also has the length and SHA-256 digest from both sides, the record id and target URI,
    and ``baseline_sound``, which is false when the baseline record itself is corrupt.
    """
    *inner_levels, leaves = zip(baseline.levels(), replica.levels(), strict=True)
    expected = F.col("expected")
    found = F.col("found")
    finding = (
        F.when(F.col("moved"), "moved")
        .when(found.isNull(), "missing")
        .when(~found["sound"], "corrupt")
        .when(expected.isNull(), "unexpected")
        .otherwise("altered")
    )
    report_columns = alias_columns(
        finding=finding,
        found_offset=found["offset"],
        expected_length=expected["length"],
        found_length=found["length"],
        expected_sha256=F.lower(F.hex(expected["digest"])),
        found_sha256=F.lower(F.hex(found["digest"])),
        **{
            name: F.coalesce(expected[name], found[name])
            for name in ("record_id", "target_uri")
        },
        baseline_sound=expected["sound"],
    )
    with Workspace(baseline.spark, "fixity") as work:
        mismatched_nodes = None
        for level in inner_levels:
            mismatched_nodes = work.store(
                _diff_level(*level, mismatched_nodes).selectExpr("node AS branch")
            )
            if mismatched_nodes.isEmpty():
                leaves = [nodes.limit(0) for nodes in leaves]
                break
        records = _match_differing_records(
            work.store(_diff_level(*leaves, mismatched_nodes))
        )
        return materialise(
            records.select("file", "offset", *report_columns), "fixity-findings"
        )
