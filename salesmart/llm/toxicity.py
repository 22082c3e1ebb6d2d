"""Scoring toxicity with a bidirectional recurrent network over word and character inputs.

Each word enters the network as its own embedding beside the summed embeddings of its character
n-grams, so unseen forms of a known stem are recognised. The network scores every overlapping window
of a text, and the text is as toxic as its worst window. Labels belong to whole texts, so training
alternates between finding each text's worst window and learning from those.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import split_batches, mix64, offsets_to_row_indices, take_rows
from salesmart.llm.recurrent import ForwardPass, init_weights
from salesmart.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    release_memory,
    ensure_parallelism,
    ship_package,
    text_bytes,
)
from salesmart.llm.training import (
    MAX_EXAMPLE_BYTES,
    Adam,
    Weights,
    balanced_sample,
    sigmoid,
)
from salesmart.llm.word_features import (
    WORD_FLAG_BIT,
    SlidingWindows,
    Words,
    feature_specificity,
)

MAX_EXAMPLES = 4000
TOXICITY_THRESHOLD = 0.7

_SCORING_BATCH_WINDOWS = 512


@dataclass(frozen=True)
class NetworkSettings:
    """The network's size, its windows in words, and how it is trained.

    ``label_noise`` is the assumed chance that a text is labelled toxic with nothing in it to show
    for that. It keeps the network from inventing reasons for such texts.
    """

    window: int = 256
    stride: int = 192
    max_features: int = 4096
    embedding: int = 6
    hidden: int = 8
    attention: int = 6
    cycles: int = 3
    steps_per_cycle: int = 60
    batch: int = 48
    rate: float = 0.03
    label_noise: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network. Its size is bounded by its settings, whatever it was trained on.

    Each feature's embedding is scaled by its ``evidence``, from 0 to 1. That keeps the network from
    recognising its training texts by their rare words.
    """

    settings: NetworkSettings
    vocabulary: np.ndarray
    evidence: np.ndarray
    weights: Weights

    def _channels(self, features: np.ndarray) -> np.ndarray:
        """Which half of the input each feature feeds: 1 for a word, 0 for an n-gram."""
        return (self.vocabulary[features] >= WORD_FLAG_BIT).astype(np.int64)

    def _embed(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(offsets) - 1, 2, self.settings.embedding), np.float32)
        places = offsets_to_row_indices(offsets), self._channels(features)
        np.add.at(
            sums,
            places,
            self.weights["embedding"][features] * self.evidence[features, None],
        )
        return np.tanh(sums).reshape(-1, 2 * self.settings.embedding)

    def _run(
        self, vectors: np.ndarray, numbers: np.ndarray, mask: np.ndarray, learn: bool
    ) -> ForwardPass:
        inputs = vectors.take(numbers, axis=0).transpose(0, 2, 1)
        return ForwardPass(self.weights, inputs, mask.astype(np.float32), learn)

    def window_logits(self, words: Words, windows: SlidingWindows) -> np.ndarray:
        """The network's output for every window."""
        vectors = self._embed(words.features, words.feature_offsets)
        by_length = np.argsort(windows.lengths, kind="stable")
        logits = np.empty(len(by_length))
        for first in range(0, len(logits), _SCORING_BATCH_WINDOWS):
            chosen = by_length[first : first + _SCORING_BATCH_WINDOWS]
            positions, mask = windows.positions(chosen)
            logits[chosen] = self._run(
                vectors, words.sequence[positions], mask, learn=False
            ).logits
        return logits

    def gradients(
        self,
        words: Words,
        windows: SlidingWindows,
        chosen: np.ndarray,
        toxic: np.ndarray,
    ) -> Weights:
        """The gradients of the mean cross-entropy of the chosen windows."""
        positions, mask = windows.positions(chosen)
        distinct, numbers = np.unique(words.sequence[positions], return_inverse=True)
        numbers = numbers.reshape(positions.shape)
        features, offsets = take_rows(words.features, words.feature_offsets, distinct)
        vectors = self._embed(features, offsets)
        run = self._run(vectors, numbers, mask, learn=True)
        believed = sigmoid(run.logits)
        target = (
            toxic * believed / (believed + self.settings.label_noise * (1 - believed))
        )
        gradients, to_inputs = run.gradients((believed - target) / len(chosen))

        columns = to_inputs.transpose(1, 0, 2)
        to_vectors = np.stack(
            [np.bincount(numbers.ravel(), each.ravel()) for each in columns], 1
        )
        to_sums = (to_vectors * (1 - vectors**2)).reshape(len(vectors), 2, -1)
        to_embedding = np.zeros(self.weights["embedding"].shape)
        np.add.at(
            to_embedding,
            features,
            to_sums[offsets_to_row_indices(offsets), self._channels(features)],
        )
        return gradients | {"embedding": to_embedding * self.evidence[:, None]}

    def score(self, texts: pa.Array) -> np.ndarray:
        """Each text's toxicity from 0 to 1: that of its worst window, or 0 without words."""
        words = Words.of(texts).within(self.vocabulary)
        windows = SlidingWindows.over(
            words.offsets, self.settings.window, self.settings.stride
        )
        logits = self.window_logits(words, windows)
        scores = np.zeros(len(texts))
        scores[np.diff(words.offsets) > 0] = sigmoid(logits[windows.best(logits)])
        return scores


def _deduplicate_examples(words: Words, toxic: np.ndarray) -> np.ndarray:
    """One text of each group of likely near copies, which share a label and two min-hashes."""
    hashes = words.features[words.feature_offsets[:-1]]
    worded = np.flatnonzero(np.diff(words.offsets))
    sketch = [
        np.minimum.reduceat(order[words.sequence], words.offsets[worded])
        for order in (hashes, mix64(hashes))
    ]
    return worded[
        np.unique(mix64(sketch[0]) + sketch[1] + toxic[worded], return_index=True)[1]
    ]


def _signed_g_statistic(holders: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Each feature's G statistic, from how many clean and toxic texts hold it; above 0 if toxic."""
    observed = np.stack([holders, totals[:, None] - holders])
    expected = (
        observed.sum(axis=1, keepdims=True) * totals[:, None] / max(totals.sum(), 1)
    )
    terms = observed * np.log(observed.clip(min=1e-9) / expected.clip(min=1e-9))
    return 2 * np.sign(holders[1] - expected[0, 1]) * terms.sum(axis=(0, 1))


def _compute_feature_evidence(
    words: Words, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The features of two or more texts, and their evidence from -1 (clean) to 1 (toxic).

    The toxic texts that the best feature explains are set aside and the rest is weighed again, for
    as long as a feature stands out from chance. So a rare kind of abuse counts like a common one.
    """
    features = pa.array(words.features).unique().to_numpy()
    words = words.within(features)
    holders = np.zeros((2, len(features)))
    for text, label in enumerate(toxic.astype(int)):
        holders[label, words.features_of(text)] += 1
    usable = np.flatnonzero(holders.sum(axis=0) > 1)
    totals = np.bincount(toxic, minlength=2)
    association = _signed_g_statistic(holders[:, usable], totals)
    evidence = (
        association * np.abs(association) / np.abs(association).max(initial=1) ** 2
    )

    chance = 2 * np.log(len(usable) + 1)
    unexplained = np.flatnonzero(toxic)
    while (best := association.max(initial=0)) > chance:
        standing = (association - chance / 2).clip(min=0) / (best - chance / 2)
        evidence = np.where(standing > 0, np.maximum(evidence, standing**2), evidence)
        explained = np.intersect1d(
            unexplained, words.texts_with(usable[association.argmax()])
        )
        unexplained = np.setdiff1d(unexplained, explained)
        totals[1] -= len(explained)
        for text in explained:
            holders[1, words.features_of(text)] -= 1
        still = holders[1, usable] > 1
        association = np.zeros(len(usable))
        association[still] = _signed_g_statistic(holders[:, usable[still]], totals)
    return features[usable], (evidence * feature_specificity(features[usable])).astype(
        np.float32
    )


def _initial_window_scores(
    words: Words, windows: SlidingWindows, evidence: np.ndarray
) -> np.ndarray:
    """A first guess at which windows are the worst, for as long as the network knows nothing."""
    distinct = len(words.feature_offsets) - 1
    by_word = np.bincount(
        offsets_to_row_indices(words.feature_offsets),
        evidence[words.features],
        distinct,
    )
    running = np.append(0, np.cumsum(by_word[words.sequence] ** 2))
    return running[windows.starts + windows.lengths] - running[windows.starts]


def fit_network(
    texts: pa.Array, toxic: np.ndarray, settings: NetworkSettings
) -> ToxicityModel:
    """Train on texts and their boolean labels. Without examples, every text scores near 0."""
    rng = np.random.default_rng(settings.seed)
    originals = _deduplicate_examples(Words.of(texts), toxic)
    words, toxic = Words.of(texts.take(originals)), toxic[originals]
    features, leaning = _compute_feature_evidence(words, toxic)
    chosen = np.lexsort((features, -np.abs(leaning)))[: settings.max_features]
    words = words.within(features[chosen])
    windows = SlidingWindows.over(words.offsets, settings.window, settings.stride)
    toxic = toxic[np.diff(words.offsets) > 0]

    evidence = np.abs(leaning[chosen])
    is_sign = leaning[chosen] > 0
    weights = init_weights(
        2 * settings.embedding, settings.hidden, settings.attention, rng
    )
    weights["embedding"] = np.zeros((len(chosen), settings.embedding), np.float32)
    weights["embedding"][:, 0] = is_sign
    model = ToxicityModel(settings, features[chosen], evidence, weights)
    if not len(toxic):
        weights["output_bias"] -= 10
        return model

    suspicion = _initial_window_scores(words, windows, evidence * is_sign)
    classes = [
        members
        for label in (False, True)
        if len(members := np.flatnonzero(toxic == label))
    ]
    optimiser = Adam(weights)
    for cycle in range(settings.cycles):
        worst = windows.best(
            model.window_logits(words, windows) if cycle else suspicion
        )
        for _ in range(settings.steps_per_cycle):
            drawn = np.concatenate(
                [rng.choice(each, settings.batch // 2) for each in classes]
            )
            gradients = model.gradients(words, windows, worst[drawn], toxic[drawn])
            optimiser.step(gradients, settings.rate / (1 + cycle))
    return model


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Learn from the texts of at most ``max_examples`` rows of ``labels``, half toxic if possible.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels, labels without a document, texts
    without words and texts of over ``max_example_bytes`` are not used. Copies count once.
    """
    marks = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    drawn = F.broadcast(balanced_sample(marks, "toxic", "doc_id", max_examples))
    texts = (
        select_id_and_text(docs)
        .join(drawn, "doc_id")
        .filter(F.length("text") <= max_example_bytes)
    )
    examples = texts.select("text", "toxic").distinct()
    sample = examples.orderBy(F.xxhash64("text"), "toxic").limit(max_examples).toArrow()
    toxic = sample["toxic"].to_numpy().astype(bool)
    return fit_network(sample["text"].combine_chunks(), toxic, settings)


def _score_batches(batches: Batches, model: Broadcast) -> Batches:
    for chunk in split_batches(batches):
        scores = model.value.score(chunk["text"])
        yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row's ``doc_id`` and the ``score`` of its whole ``text``, from 0 (clean) to 1 (toxic).

    A text that is null or has no words scores 0. Null and repeated ids pass through, other columns
    are ignored, and no rows give no rows.
    """
    score = partial(
        _score_batches, model=docs.sparkSession.sparkContext.broadcast(model)
    )
    return map_batches(
        ensure_parallelism(select_id_and_text(docs)), score, "doc_id long, score double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """The rows, with all their columns, whose ``text`` scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        parts = split_batches([pa.record_batch({"text": texts})])
        scores = np.concatenate(
            [[], *(shared.value.score(part["text"]) for part in parts)]
        )
        release_memory()
        return pa.array(scores)

    return docs.filter(toxicity(text_bytes()) < threshold)
