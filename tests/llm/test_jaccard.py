import random
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm import set_tiles
from salesmart.llm.arrays import take_rows
from salesmart.llm.jaccard import jaccard_components
from salesmart.llm.signatures import SignatureScheme, shingle_sets
from tests.llm.corpus import (
    documents,
    replace_words,
    reference_connected_components,
    make_edge_case_rows,
    prose,
)
from tests.support import ordered, rows_of


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force(rows, width, percent):
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles(text, width) for _, text in rows]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if None not in (ids[a], ids[b])
        and (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    components = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in pairs]
    )
    degrees = np.bincount(np.ravel(pairs), minlength=len(rows)).tolist()
    return ordered(zip(ids, map(len, sets), map(components.get, ids), degrees))


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé@[ \n\xa0"), min_size=2, max_size=2), st.integers(1, 5))
def test_hashing_preserves_shingle_set_sizes_and_overlap(texts, width):
    hashes, offsets = shingle_sets(pa.array(texts), width)
    left, right = (shingles(text, width) for text in texts)
    assert np.diff(offsets).tolist() == [len(left), len(right)]
    assert len(set(hashes)) == len(left | right)


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_similar_sets_share_signature_even_if_rarest_tokens_differ(percent):
    scheme = SignatureScheme(Fraction(percent, 100), (2, 4, 6))
    rng = np.random.default_rng(percent)
    for _ in range(600):
        tokens = np.sort(
            rng.integers(2**64, size=rng.integers(1, 120), dtype=np.uint64)
        )
        levels = rng.integers(rng.integers(1, 7), 8, len(tokens))
        order = np.argsort(levels, kind="stable")
        if rng.random() < 0.3:
            rng.shuffle(order)
        differing = order[: scheme.may_lack(len(tokens))]
        drop_from_left = rng.random(len(differing)) < rng.choice([0, 0.5, 1])
        subsets = [
            np.setdiff1d(order, differing[mask])
            for mask in (drop_from_left, ~drop_from_left)
        ]
        left, right = (
            set(scheme.signatures(tokens[idx], levels[idx], len(idx)))
            for idx in subsets
        )
        assert left & right


def test_frequent_tokens_are_indexed_only_as_bounded_combinations():
    tokens = np.sort(
        np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    )
    scheme = SignatureScheme(Fraction(9, 10))
    rare, frequent = (
        scheme.signatures(tokens, np.full(20_000, n), 20_000) for n in (1, 15)
    )
    assert rare.tolist() == tokens[:2001].tolist()
    assert len(frequent) < 40_000 and not np.isin(frequent, tokens).any()


@pytest.mark.parametrize(
    ("width", "percent", "tuning"),
    [(3, 90, {}), (5, 80, {"class_levels": (2, 4), "tile_weight": 5000})],
)
def test_components_and_link_counts_match_brute_force(spark, width, percent, tuning):
    rng = random.Random(0)
    words = prose("drifting", 400).split()
    texts = [
        *(replace_words(prose("crowd", 100), n, n % 6) for n in range(120)),
        *(replace_words(prose(n // 3, 30 + 9 * (n // 3)), n, n % 3) for n in range(60)),
        *(" ".join(words[start : start + 100]) for start in range(0, 60, 5)),
        *(f"{prose('banner', 40)} {prose(n + 0.5, n % 9)}" for n in range(40)),
        *["two WORDS", "Two\twords ", "two words more"],
    ]
    rows = [*zip(rng.sample(range(500), len(texts)), texts), *make_edge_case_rows()]
    find_components = partial(
        jaccard_components, documents(spark, rows), width, percent / 100, **tuning
    )
    expected = brute_force(rows, width, percent)
    assert rows_of(find_components()) == [row[:3] for row in expected]
    assert rows_of(find_components(count_links=True)) == expected


def test_near_duplicate_cluster_is_verified_exactly_without_comparing_every_token(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    num_sets = 400
    set_size = 200
    tokens = np.tile(np.arange(set_size), (num_sets, 1))
    for row, row_tokens in enumerate(tokens):
        row_tokens[:6] = set_size + 6 * (row // 4) + np.arange(6)
        changed = rng.choice(np.arange(6, set_size), rng.integers(5, 20), replace=False)
        row_tokens[changed] = -changed
    gathered_counts = []

    def spy_take_rows(*args):
        values, offsets = take_rows(*args)
        gathered_counts.append(len(values))
        return values, offsets

    monkeypatch.setattr(set_tiles, "take_rows", spy_take_rows)
    tile = pa.record_batch(
        {
            "tile": [0] * num_sets,
            "side": [set_tiles.BOTH] * num_sets,
            "component_id": range(num_sets),
            "n_shingles": [set_size] * num_sets,
            "signatures": tokens.tolist(),
            "tokens": [row_tokens.tobytes() for row_tokens in tokens],
        }
    )
    [actual] = set_tiles.connect_tiles([tile], SignatureScheme(Fraction(4, 5)))
    sets = list(map(set, tokens.tolist()))
    ids = range(num_sets)
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if 9 * len(sets[a] & sets[b]) >= 8 * set_size
    ]
    expected = sorted(
        (a, b) for a, b in reference_connected_components(ids, edges).items() if a != b
    )
    assert 0 < len(expected) < num_sets - 1
    assert rows_of(pa.table(actual)) == expected
    assert sum(gathered_counts) < tokens.size


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "k l m n o p q r s"),
    ]
    actual = jaccard_components(
        documents(spark, [*rows, (4, "k l m n o p q r")]), 1, 0.9
    )
    assert rows_of(actual) == [(1, 10, 1), (2, 9, 1), (3, 9, 3), (4, 8, 4)]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
