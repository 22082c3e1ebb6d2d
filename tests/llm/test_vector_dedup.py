from itertools import permutations
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import vector_dedup
from salesmart.llm.vector_dedup import (
    QuantisedVectors,
    quantisation_error_bound,
    near_duplicate_vectors,
    l2_normalise,
)
from salesmart.operators.frames import create_literal_df
from tests.llm.corpus import reference_connected_components
from tests.support import ordered, rows_of


def clustered_vectors(count, width, noise=0.33):
    """Generate clustered vectors with a within-cluster cosine similarity of about 0.9."""
    rng = np.random.default_rng(width)
    centroids = rng.standard_normal((count // 10, width))
    assigned_centroids = centroids[rng.integers(len(centroids), size=count)]
    return assigned_centroids + noise * rng.standard_normal((count, width))


def embeddings(spark, rows, element_type):
    df = create_literal_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(["vector", "digest", "key", "kept"], F.lit("unrelated"))
    )


def brute_force_dedup(rows):
    unit_vectors = {
        index: l2_normalise(np.array([vector]))[0]
        for index, (vec_id, vector) in enumerate(rows)
        if vec_id is not None
        and any(vector or [])
        and np.isfinite(np.array(vector, float)).all()
    }
    pairs = [
        (a, b)
        for a, b in permutations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.9
    ]
    ids = [vec_id for vec_id, _ in rows]
    components = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in pairs]
    )
    degrees = np.bincount([a for a, _ in pairs], minlength=len(rows)).tolist()
    return ordered(
        (n, degree, components[n], n == components[n])
        for n, degree in zip(ids, degrees)
    )


@pytest.mark.parametrize("width", [1, 3, 64, 1500])
def test_quantisation_error_bound_holds_for_every_pair(width):
    vectors = clustered_vectors(200, width) ** 3
    [(_, quantised)], unit_vectors = QuantisedVectors.of(
        vectors
    ).strips(), l2_normalise(vectors)
    estimates = (quantised.codes @ quantised.codes.T) * np.outer(
        quantised.scales, quantised.scales
    )
    bounds = quantisation_error_bound(quantised.errors[:, None], quantised.errors)
    assert (abs(estimates - unit_vectors @ unit_vectors.T) <= bounds).all()


def test_tile_search_finds_all_similar_pairs_with_few_exact_comparisons(monkeypatch):
    recomputed_counts = []
    original_cosines = vector_dedup.cosines

    def spy_cosines(left, right):
        recomputed_counts.append(len(left))
        return original_cosines(left, right)

    monkeypatch.setattr(vector_dedup, "cosines", spy_cosines)
    block = QuantisedVectors.of(vectors := clustered_vectors(1300, 64))
    actual = [
        pair
        for indices in vector_dedup.find_tile_links(block, block, 0.9)
        for pair in zip(*indices)
    ]
    is_similar = np.triu(l2_normalise(vectors) @ l2_normalise(vectors).T, 1) >= 0.9
    assert sorted(actual) == list(zip(*np.nonzero(is_similar)))
    assert (
        block.codes.dtype == np.int8
        and 0 < sum(recomputed_counts) < is_similar.size / 100
    )


@pytest.mark.parametrize(
    ("element", "block_bytes"), [("float", 4000), ("double", 1 << 25)]
)
def test_components_and_link_counts_match_brute_force(spark, element, block_bytes):
    vectors = clustered_vectors(250, 16).astype(np.float32).tolist()
    extreme = 1e38 if element == "float" else 1e300
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        [nan] * 16,
        [1.0, inf],
        [1.0, None],
        [1.0, 0.1],
    ]
    edge_cases += [
        [extreme, extreme / 9],
        [1 / extreme, 0.0],
        [-1.0, 0.0],
        [1.0, 0.1, 0.0],
    ]
    rows = [*enumerate([*vectors, *[vectors[5]] * 60, *edge_cases]), (None, vectors[5])]
    rows += [(7, vectors[7]), (8, vectors[200])]
    actual = near_duplicate_vectors(embeddings(spark, rows, element), 0.9, block_bytes)
    assert rows_of(actual) == brute_force_dedup(rows)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0, -3.0, -3.0, -1.0001]),
    ]
    actual = near_duplicate_vectors(embeddings(spark, rows, "float"))
    assert rows_of(actual) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(embeddings(spark, [], "float")).isEmpty()
