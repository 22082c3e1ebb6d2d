"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit of the code has a logistic classifier over hashed byte
n-grams. Decoding is loss-weighted (Escalera et al., 2010): the distance to a codeword is the loss
of the classifier logits against its bits, with each bit weighted by its training accuracy for that
language. A prediction is ambiguous if the two nearest codewords are almost equally close.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import split_batches, to_lowercase_bytes, sliding_uint64
from salesmart.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    ensure_parallelism,
    text_bytes,
)
from salesmart.llm.training import MAX_EXAMPLE_BYTES, Adam, balanced_sample, sigmoid

UNDETERMINED_LANGUAGE = "und"
MAX_EXAMPLES = 3000
HASH_BITS = 12
AMBIGUITY_MARGIN = 0.5

_NGRAM_SIZES = (2, 3, 4)
_MAX_EXHAUSTIVE_CLASSES = 6
_MAX_EXCERPT_WORDS = 6
_MAX_FEATURE_VALUES_PER_BATCH = 1 << 18
_STEPS, _BATCH, _RATE = 400, 128, 0.1

_PREDICTION_SCHEMA = (
    "doc_id long, lang_pred string, score double, runner_up string, ambiguous boolean"
)


def make_codewords(num_classes: int, rng: np.random.Generator) -> np.ndarray:
    """Build a code matrix with one row of +1 and -1 per class.

    Uses an exhaustive code for a few classes, and otherwise the best separated of 100 random codes.
    """
    if num_classes <= _MAX_EXHAUSTIVE_CLASSES:
        splits = np.arange(1, 1 << max(num_classes - 1, 0))
        return (splits >> np.arange(num_classes)[:, None] & 1) * 2 - 1
    balanced_code = np.tile(
        np.resize([1, -1], (num_classes, 1)), ceil(10 * log2(num_classes))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max(),
    )


def hashed_ngram_features(texts: pa.Array, hash_bits: int) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram relative frequencies.

    Case is ignored, and ASCII digits and punctuation are treated as spaces.
    """
    data, offsets = to_lowercase_bytes(texts)
    data = np.where((data > 127) | (data - np.uint8(97) < 26), data, np.uint8(32))
    pad_width = max(_NGRAM_SIZES)
    # Pad each text with spaces so that n-grams never span two texts.
    padded = np.insert(data, np.repeat(offsets, pad_width), 32)
    bounds = offsets + pad_width * np.arange(len(offsets)) + 1
    windows = sliding_uint64(padded, "<u4").copy()
    buckets = np.empty((len(_NGRAM_SIZES), len(padded)), np.uint32)
    for hashes, size in zip(buckets, _NGRAM_SIZES, strict=True):
        np.multiply(
            (windows << 32 - 8 * size) + size, np.uint32(0x9E3779B1), out=hashes
        )
        hashes ^= hashes >> 15
        hashes *= np.uint32(0x85EBCA77)
    buckets >>= 32 - hash_bits

    counts = np.zeros((len(texts), 1 << hash_bits), np.float32)
    for row, (start, end) in zip(counts, pairwise(bounds.tolist()), strict=True):
        for chunk_start in range(start, end, _MAX_FEATURE_VALUES_PER_BATCH):
            chunk = buckets[
                :, chunk_start : min(chunk_start + _MAX_FEATURE_VALUES_PER_BATCH, end)
            ]
            row += np.bincount(chunk.ravel(), minlength=len(row))
    counts /= counts.sum(axis=1, keepdims=True)
    return np.sqrt(counts, out=counts)


@dataclass(frozen=True)
class LanguageModel:
    """Codewords, one linear classifier per bit, and per-language decoding weights."""

    languages: list[str]
    codewords: np.ndarray
    coefficients: np.ndarray
    intercepts: np.ndarray
    reliability: np.ndarray

    @property
    def hash_bits(self) -> int:
        return len(self.coefficients).bit_length() - 1

    def distances(self, logits: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each text's logits against each codeword."""
        return sum(
            np.logaddexp(0, -bit * logits)
            @ (self.reliability * (self.codewords == bit)).T
            for bit in (1, -1)
        )

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Return each text's language probabilities, a softmax over negative codeword distances."""
        distances = 2 * self.distances(
            logits
        )  # Two codewords differ in about half their bits.
        odds = np.exp(distances.min(axis=1, keepdims=True, initial=np.inf) - distances)
        return odds / odds.sum(axis=1, keepdims=True)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Run the classifiers on the texts and ``decode`` the logits to language probabilities."""
        features = hashed_ngram_features(texts, self.hash_bits)
        return self.decode(features @ self.coefficients + self.intercepts)


def _sample_excerpt(text: bytes, rng: np.random.Generator) -> bytes:
    words = text.split() or [text]
    start = rng.integers(len(words))
    return b" ".join(words[start : start + rng.integers(1, _MAX_EXCERPT_WORDS + 1)])


def fit_language_model(
    texts: list[bytes], labels: list[str], hash_bits: int
) -> LanguageModel:
    """Fit the model on the texts plus a short excerpt of each, to improve short-text accuracy."""
    rng = np.random.default_rng(0)
    languages = sorted(set(labels))
    codewords = make_codewords(len(languages), rng)
    weights = {
        "coefficients": np.zeros((1 << hash_bits, codewords.shape[1]), np.float32),
        "intercepts": np.zeros(codewords.shape[1], np.float32),
    }
    if len(languages) < 2:
        return LanguageModel(
            languages, codewords, reliability=codewords * 1.0, **weights
        )

    examples = pa.record_batch(
        {"text": [*texts, *(_sample_excerpt(text, rng) for text in texts)]}
    )
    features = np.empty((len(examples), 1 << hash_bits), np.float32)
    offset = 0
    for chunk in split_batches(
        [examples], max_rows=max(_MAX_FEATURE_VALUES_PER_BATCH >> hash_bits, 1)
    ):
        features[offset : offset + len(chunk)] = hashed_ngram_features(
            chunk["text"], hash_bits
        )
        offset += len(chunk)
    class_ids = np.array([languages.index(label) for label in labels] * 2)
    targets = codewords[class_ids] > 0
    optimiser = Adam(weights, decay=1e-3, epsilon=1e-5)
    for step in range(_STEPS):
        batch_indices = rng.integers(len(class_ids), size=_BATCH)
        inputs = features[batch_indices]
        logits = inputs @ weights["coefficients"] + weights["intercepts"]
        errors = (sigmoid(logits) - targets[batch_indices]) / _BATCH
        gradients = {
            "coefficients": inputs.T @ errors,
            "intercepts": errors.sum(axis=0),
        }
        optimiser.step(gradients, _RATE * (1 - step / _STEPS))

    is_correct = (
        features @ weights["coefficients"] + weights["intercepts"] > 0
    ) == targets
    hits = np.stack(
        [1 + is_correct[class_ids == i].sum(axis=0) for i in range(len(languages))]
    )
    reliability = hits / hits.sum(axis=1, keepdims=True)
    return LanguageModel(languages, codewords, reliability=reliability, **weights)


def _has_letter() -> Column:
    return F.col("text").cast("string").rlike(r"\p{L}")


def train_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    hash_bits: int = HASH_BITS,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a language-balanced sample of up to ``max_examples`` rows.

    Rows with no language, no letters or more than ``max_example_bytes`` of text are excluded.
    Increase ``max_examples`` and ``hash_bits`` for corpora with dozens of languages; training uses
    ``8 * max_examples * 2 ** hash_bits`` bytes of memory.
    """
    labelled = docs.select(F.col("lang").cast("string"), text_bytes())
    eligible = labelled.filter((F.length("text") <= max_example_bytes) & _has_letter())
    sample = balanced_sample(eligible, "lang", "text", max_examples).toArrow()
    return fit_language_model(
        sample["text"].to_pylist(), sample["lang"].to_pylist(), hash_bits
    )


def _predict_batches(batches: Batches, shared: Broadcast, margin: float) -> Batches:
    model: LanguageModel = shared.value
    labels = pa.array([*model.languages, None, None], pa.string())
    for chunk in split_batches(
        batches, max_rows=max(_MAX_FEATURE_VALUES_PER_BATCH >> model.hash_bits, 1)
    ):
        # Pad with two null-labelled columns so a top two exists even with fewer than two languages.
        scores = np.pad(model.shares(chunk["text"]), ((0, 0), (0, 2)))
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :2]
        top_indices[~chunk["has_letter"].to_numpy(zero_copy_only=False)] = len(
            model.languages
        )
        best_score, second_score = np.take_along_axis(
            scores, top_indices, axis=1
        ).T.copy()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels.take(top_indices[:, 0]).fill_null(
                    UNDETERMINED_LANGUAGE
                ),
                "score": best_score,
                "runner_up": labels.take(top_indices[:, 1]),
                "ambiguous": best_score - second_score < margin,
            }
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, margin: float = AMBIGUITY_MARGIN
) -> DataFrame:
    """Predict the language of each document from its full ``text``.

    Returns one row per input row: ``doc_id``, ``lang_pred``, its ``score`` from 0 to 1, the
    ``runner_up``, and ``ambiguous``, which is true if the top two scores differ by less than
    ``margin``. Ties are broken alphabetically. A text that is null or has no letters is labelled
    ``und`` with score 0, as is every text if the model has no languages. Null and duplicate ids
    pass through, other columns are ignored, and empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict = partial(_predict_batches, shared=broadcast_model, margin=margin)
    texts = ensure_parallelism(select_id_and_text(docs)).withColumn(
        "has_letter", _has_letter()
    )
    return map_batches(texts, predict, _PREDICTION_SCHEMA)
