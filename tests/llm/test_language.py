"""Language identification tests using synthetic languages built from overlapping syllable sets."""

import random

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm.language import (
    fit_language_model,
    identify_languages,
    make_codewords,
    train_language_model,
)
from salesmart.operators.frames import create_literal_df
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import ordered

SYLLABLES = [consonant + vowel for consonant in "bdklmnrsжм" for vowel in "aeiouéö"]
LANGUAGES = {f"l{n}": random.Random(n).sample(SYLLABLES, 14) for n in range(9)}


def make_samples(languages, seeds, num_words):
    return [
        (lang, prose(seed, num_words, LANGUAGES[lang]))
        for lang in languages
        for seed in seeds
    ]


def train_model(spark, rows):
    return train_language_model(
        create_literal_df(spark, rows, "lang string, text string"), 400
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_samples(LANGUAGES, range(25), 40),
        *make_samples(["l0"], range(25, 900), 40),
    ]
    return train_model(
        spark, [*rows, (None, "no language"), ("digits", "123"), ("l1", None)]
    )


@pytest.mark.parametrize("classes", [2, 4, 6, 7, 40])
def test_codewords_have_large_hamming_distance_and_no_constant_bits(classes):
    codewords = make_codewords(classes, np.random.default_rng(0))
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(classes, 1)
    ]
    assert (
        distances.min() >= codewords.shape[1] / 4
        and (abs(codewords.sum(axis=0)) < classes).all()
    )


def test_decoding_corrects_bit_errors(model):
    outputs = 3.0 * model.codewords
    outputs[:, :4] *= -1
    assert model.decode(outputs).argmax(axis=1).tolist() == list(range(len(LANGUAGES)))


def test_identifies_language_of_held_out_texts(spark, model):
    held_out = make_samples(LANGUAGES, range(5000, 5030), 12)
    docs = documents(spark, [(n, text) for n, (_, text) in enumerate(held_out)])
    rows = identify_languages(docs, model).collect()
    assert np.mean([row.lang_pred == held_out[row.doc_id][0] for row in rows]) >= 0.99
    assert np.mean([row.ambiguous for row in rows]) <= 0.05


def test_mixed_text_is_ambiguous_and_long_text_is_not_truncated(spark, model):
    def make_mixed_text(num_l1_words, num_l2_words):
        return f"{prose(1, num_l1_words, LANGUAGES['l1'])} {prose(1, num_l2_words, LANGUAGES['l2'])}"

    docs = documents(
        spark, [(1, make_mixed_text(300, 300)), (2, make_mixed_text(2000, 30_000))]
    )
    balanced, skewed = identify_languages(docs, model).orderBy("doc_id").collect()
    assert balanced.ambiguous and {balanced.lang_pred, balanced.runner_up} == {
        "l1",
        "l2",
    }
    assert (skewed.lang_pred, skewed.ambiguous) == ("l2", False)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 3 €"), (2, "字")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert ordered(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == ordered(expected)
    for row in predictions:
        assert 0 < row.score <= 1 if row.lang_pred in LANGUAGES else row.score == 0


def test_single_language_model_predicts_its_language_and_untrained_model_predicts_und(
    spark,
):
    single_language_model = fit_language_model([b"some text"], ["xx"], hash_bits=8)
    assert single_language_model.shares(pa.array(["other"])).tolist() == [[1]]
    untrained_model = train_model(spark, [])
    [row] = identify_languages(
        documents(spark, [(1, "text")]), untrained_model
    ).collect()
    assert tuple(row) == (1, "und", 0, None, True)
    assert identify_languages(documents(spark, []), untrained_model).isEmpty()
