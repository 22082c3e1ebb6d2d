"""Joins that tolerate data skew, where one join key holds a large share of the rows.

Skew is mitigated in two ways: keys detected by ``with_hot_keys`` are salted, and adaptive query
execution (AQE) splits any partition that is still too large. Neither changes the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEYS_METADATA_KEY = "salesmart.hot_keys"
ROW_ID_METADATA_KEY = "salesmart.row_id"
FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"

# A key is hot if it exceeds 1 / MAX_HOT_KEYS of the sample and an estimated MIN_HOT_ROWS in total.
MAX_HOT_KEYS = 50
MIN_HOT_ROWS = 5_000
SAMPLE_FRACTION = 0.01

# A hot key's rows are spread over this many buckets, each with its own copy of the dimension row.
NUM_SALT_BUCKETS = 512

# Prime, so that evenly spaced ids don't collide. The bitset takes at most 2**21 64-bit words.
BITSET_FILTER_BITS = 2**27 - 39

# Broadcast size limit for per-label bitsets. Each word takes WORD_BYTES plus its label's length.
MAX_PACKED_BYTES = 2**25
WORD_BYTES = 32


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[str, list[int | None]]:
    """Return the hot values of each key column, estimated from a sample of the rows."""
    sample = rows.select(*keys).sample(SAMPLE_FRACTION, seed=0)
    top_k_exprs = (
        F.call_function("approx_top_k", F.col(key), F.lit(MAX_HOT_KEYS)) for key in keys
    )
    sample_size, *counts_per_column = sample.agg(F.count("*"), *top_k_exprs).first()
    threshold = max(sample_size / MAX_HOT_KEYS, MIN_HOT_ROWS * SAMPLE_FRACTION)
    return {
        key: [value for value, count in value_counts if count > threshold]
        for key, value_counts in zip(keys, counts_per_column, strict=True)
    }


def set_hot_key_metadata(
    rows: DataFrame, hot_keys: Mapping[str, Sequence[int | None]], row_id: str
) -> DataFrame:
    """Record each key column's hot values in its column metadata, for ``join_dimension``.

    The metadata propagates through later transformations, and applies as long as the unique
    ``row_id`` column is also retained.
    """
    for key, hot_values in hot_keys.items():
        salt_metadata = {ROW_ID_METADATA_KEY: row_id} if hot_values else {}
        rows = rows.withMetadata(
            key,
            {HOT_KEYS_METADATA_KEY: sorted(set(hot_values) - {None}), **salt_metadata},
        )
    return rows


def with_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_id: str, like: DataFrame | None = None
) -> DataFrame:
    """Detect hot keys and add them as metadata, unless already present as in stored silver tables.

    If given, ``like`` is sampled instead of ``rows``. It should be a table that is cheaper to scan
    and has a similar key distribution.
    """
    if all(HOT_KEYS_METADATA_KEY in rows.schema[key].metadata for key in keys):
        return rows
    return set_hot_key_metadata(
        rows, find_hot_keys(rows if like is None else like, keys), row_id
    )


def _salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Salt hot and null fact keys, and replicate hot dimension rows for every ``_salt`` value."""
    metadata = facts.schema[key].metadata
    is_hot = F.col(key).isin(metadata[HOT_KEYS_METADATA_KEY])
    fact_salt = F.when(
        is_hot | F.col(key).isNull(),
        F.pmod(F.xxhash64(metadata[ROW_ID_METADATA_KEY]), F.lit(NUM_SALT_BUCKETS)),
    )
    dimension_salts = F.sequence(
        F.lit(0), F.when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0)
    )
    return (
        facts.withColumn("_salt", fact_salt.otherwise(0).cast("int")),
        dimension.withColumn("_salt", F.explode(dimension_salts)),
    )


def _opaque_key_copy(key: str) -> Column:
    """Wrap the key in a no-op expression that the planner treats as a different column."""
    return F.greatest(key, key)


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension that is unique on ``key``, handling skewed keys.

    No join hint is used, so the dimension is broadcast only if Spark measures it as small enough.
    Otherwise AQE splits skewed partitions, under two conditions. Both sides must be shuffled for
    this join, which is not the case for a dimension just deduplicated on its key. The next
    aggregation must also not reuse the join's partitioning, unless the session forces skew join
    optimisation. Joining on opaque copies of the key satisfies both conditions.
    """
    join_keys = [key]
    if facts.schema[key].metadata.get(ROW_ID_METADATA_KEY) in facts.columns:
        facts, dimension = _salt_hot_keys(facts, dimension, key)
        join_keys.append("_salt")

    skew_join_forced = (
        facts.sparkSession.conf.get(FORCE_SKEW_JOIN_SETTING).lower() == "true"
    )
    fact_key_expr = F.col if skew_join_forced else _opaque_key_copy
    key_aliases = {name: f"_other_{name}" for name in join_keys}
    conditions = [
        fact_key_expr(name) == _opaque_key_copy(alias)
        for name, alias in key_aliases.items()
    ]
    joined = facts.join(dimension.withColumnsRenamed(key_aliases), conditions, how)
    return joined.drop("_salt", *key_aliases.values())


def with_match_flag(
    facts: DataFrame, dimension: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true if the row's ``key`` exists in the dimension."""
    dimension_keys = dimension.select(key, F.lit(True).alias(flag_column))
    return join_dimension(facts, dimension_keys, key, "left").withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def _bitset_position(value: Column) -> tuple[Column, Column]:
    """Return the word index and bit mask that locate an integer in a bitset."""
    bit_offset = value.bitwiseAND(63).cast("int")
    return F.shiftright(value, 6), F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_offset
    )


def _bitset_contains(word: Column, mask: Column) -> Column:
    return (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)


def join_label_by_bitset(
    facts: DataFrame, dimension: DataFrame, key: str, label: str
) -> DataFrame:
    """Inner join one low-cardinality string column from a dimension on an integer ``key``.

    Each label's keys are packed into 64-bit words, so a dimension with millions of rows can be
    broadcast and the facts need no shuffle. Falls back to ``join_dimension`` if the bitsets are
    too large or the session has disabled broadcast joins.
    """
    labels = dimension.select(key, label)
    if facts.sparkSession.conf.get(BROADCAST_SETTING).startswith("-"):
        return join_dimension(facts, labels, key)
    word, mask = _bitset_position(F.col(key).cast("bigint"))
    bitsets = labels.groupBy(word.alias("_word"), label).agg(
        F.bit_or(mask).alias("_bits")
    )
    [size_bytes] = bitsets.agg(
        F.sum(F.zeroifnull(F.octet_length(label)) + WORD_BYTES)
    ).first()
    if size_bytes and size_bytes > MAX_PACKED_BYTES:
        return join_dimension(facts, labels, key)
    return facts.join(F.broadcast(bitsets), _bitset_contains(word, mask)).drop(
        "_word", "_bits"
    )


def prefilter_by_bitset(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose integer ``key`` may be in ``filter_keys``, without shuffling them.

    The keys are broadcast as a bitset of bounded size. Keys that differ by a multiple of
    ``BITSET_FILTER_BITS`` share a bit, so false positives are possible but false negatives are not.
    Whether a row passes depends only on its key.
    """
    word, mask = _bitset_position(
        F.pmod(F.col(key).cast("bigint"), F.lit(BITSET_FILTER_BITS))
    )
    bitset = filter_keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return rows.join(F.broadcast(bitset), _bitset_contains(word, mask), "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided join with null-safe equality, so null keys match."""
    key_aliases = {name: f"_other_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
