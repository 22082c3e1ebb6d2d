"""Toxicity tests using synthetic abusive words: a stem with varying suffixes, and one fixed word."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.arrays import lengths_to_offsets
from salesmart.llm.recurrent import ForwardPass, init_weights
from salesmart.llm.toxicity import (
    TOXICITY_THRESHOLD,
    NetworkSettings,
    drop_toxic,
    fit_network,
    score_toxicity,
    train_toxicity_model,
)
from salesmart.llm.word_features import SlidingWindows
from salesmart.operators.frames import create_literal_df
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import ordered, rows_of


def abusive(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(3):
        position = rng.randrange(words)
        tokens.insert(
            position, f"Grox{prose(rng.random(), 1)}" if seed % 3 else "vyqq,"
        )
    return " ".join(tokens)


def make_labelled_rows(doc_ids):
    return [
        (n, (prose if n % 5 else abusive)(n, 10 + n % 50), int(n % 5 == 0))
        for n in doc_ids
    ]


def train_model_on_rows(spark, rows, extra_labels=()):
    label_rows = [*(row[::2] for row in rows), *extra_labels]
    labels = create_literal_df(spark, label_rows, "doc_id long, toxic int")
    return train_toxicity_model(documents(spark, [row[:2] for row in rows]), labels)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (900, None, 1),
        (901, "", 0),
        (902, "unlabelled", None),
        (None, "nameless", 1),
    ]
    return train_model_on_rows(
        spark,
        [*make_labelled_rows(range(400)), *make_labelled_rows(range(9)), *edge_cases],
        [(999, 1)],
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: weight.astype(float)
        for name, weight in init_weights(3, 2, 2, rng).items()
    }
    inputs = rng.standard_normal((5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    logit_grads = rng.standard_normal(4)
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, learn=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = (
                ForwardPass(weights, inputs, mask, learn=False).logits @ logit_grads
            )
            values[index] += 1e-7
            numeric_grad = (
                ForwardPass(weights, inputs, mask, learn=False).logits @ logit_grads
                - base_loss
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numeric_grad, abs=1e-5)


@settings(deadline=None)
@given(st.lists(st.integers(0, 40)), st.integers(1, 8))
def test_windows_cover_every_word_without_crossing_text_boundaries(word_counts, stride):
    offsets = lengths_to_offsets(word_counts)
    windows = SlidingWindows.over(offsets, 8, stride)
    for text_index in range(len(word_counts)):
        window_indices = range(*windows.offsets[text_index : text_index + 2])
        covered = {
            windows.starts[i] + step
            for i in window_indices
            for step in range(windows.lengths[i])
        }
        assert covered == set(range(*offsets[text_index : text_index + 2]))


def test_classifies_held_out_texts(spark, model):
    held_out = make_labelled_rows(range(2000, 2300))
    scores = dict(
        score_toxicity(documents(spark, [row[:2] for row in held_out]), model).collect()
    )
    assert (
        np.mean(
            [
                (scores[doc_id] >= TOXICITY_THRESHOLD) == toxic
                for doc_id, _, toxic in held_out
            ]
        )
        >= 0.99
    )


def test_detects_toxicity_at_any_position_in_long_text(model):
    clean = prose("long", 20_000)
    toxic = abusive(1, 30)
    texts = [f"{toxic} {clean}", f"{clean} {toxic} {clean}", f"{clean} {toxic}", clean]
    scores = model.score(pa.array(texts))
    assert (scores >= TOXICITY_THRESHOLD).tolist() == [True, True, True, False]
    assert scores[2] == pytest.approx(model.score(pa.array(texts[2:3]))[0], abs=1e-5)


def test_edge_case_rows_are_scored_and_kept(spark, model):
    docs = documents(spark, [*make_edge_case_rows(), (None, abusive(4, 20))])
    scores = rows_of(score_toxicity(docs, model))
    assert len(scores) == len(make_edge_case_rows()) + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [score for doc_id, score in scores if doc_id in (1000, 1001, 1002)] == [
        0,
        0,
        0,
    ]
    filtered = drop_toxic(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert rows_of(filtered.select("doc_id", "text")) == ordered(make_edge_case_rows())


def test_model_trained_without_toxic_examples_predicts_non_toxic(spark):
    texts = pa.array([prose(n, 20).encode() for n in range(9)])
    for model in (
        train_model_on_rows(spark, []),
        fit_network(texts, np.zeros(9, bool), NetworkSettings()),
    ):
        assert model.score(pa.array([abusive(1, 9)]))[0] < 0.1
    assert score_toxicity(documents(spark, []), model).isEmpty()
