import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.arrays import split_batches, iter_groups, hash_spans, pack, unpack
from salesmart.llm.components import connected_components, union_pairs
from salesmart.llm.runtime import Workspace, resolve_filesystem
from salesmart.llm.training import balanced_sample
from salesmart.operators.frames import create_literal_df
from salesmart.session import get_shared_dir
from tests.llm.corpus import reference_connected_components
from tests.support import rows_of


@settings(deadline=None)
@given(st.lists(st.binary(max_size=12)), st.integers(1, 20))
def test_split_batches_respects_size_limit_and_preserves_rows(texts, max_bytes):
    chunks = list(
        split_batches(
            [pa.record_batch({"text": pa.array(texts, pa.binary())})], size=max_bytes
        )
    )
    assert [
        text for chunk in chunks for text in pack(*unpack(chunk["text"])).to_pylist()
    ] == texts
    assert all(
        len(chunk) == 1 or len(unpack(chunk["text"])[0]) <= max_bytes
        for chunk in chunks
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)), st.integers(1, 6))
def test_iter_groups_merges_groups_across_batch_boundaries(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [group["key"].to_pylist() for group in iter_groups(batches, "key")]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


@settings(deadline=None)
@given(st.lists(st.text("a\0", min_size=1, max_size=20), min_size=1))
def test_span_hashes_are_equal_only_for_equal_bytes(words):
    data, offsets = unpack(pa.array(words))
    hashes = hash_spans(data, offsets[:-1], np.diff(offsets)).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_pairs_uses_smallest_member_as_root(edges):
    roots = np.arange(20)
    union_pairs(roots, *np.array(edges).T)
    assert dict(enumerate(roots)) == reference_connected_components(range(20), edges)


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (70, 70),
    ]
    with Workspace(spark, "test") as workspace:
        edges_df = create_literal_df(spark, [*edges, (None, 5)], "a long, b long")
        actual = dict(rows_of(connected_components(edges_df, workspace)))
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_workspace_uses_shared_storage_and_is_deleted_on_failure(spark):
    with pytest.raises(ZeroDivisionError), Workspace(spark, "test") as workspace:
        assert workspace.store(spark.range(3)).count() / 0
    assert workspace.folder.path.startswith(get_shared_dir(spark))
    assert not Path(resolve_filesystem(workspace.folder.path)[1]).exists()


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "if(id < 20, 'rare', string(id % 2)) AS label"
    )
    samples = (balanced_sample(df.repartition(n), "label", "id", 300) for n in (1, 5))
    first, second = map(rows_of, samples)
    labels = [label for _, label in first]
    assert first == second and len(first) <= 300
    assert (
        labels.count("rare") == 20 and min(labels.count("0"), labels.count("1")) > 100
    )
