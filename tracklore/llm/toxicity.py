"""Toxicity scoring with a small bidirectional GRU with attention over word and character embeddings.

Each text is split into overlapping windows and gets its maximum window score, so one abusive
passage is enough to flag a text of any length. Labels apply to whole texts, so each training phase
reselects the highest-scoring window of every text (multiple-instance learning).

The network is trained in numpy on a bounded sample of the labelled rows, then broadcast. Scoring
scans the corpus once and requires no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from tracklore.llm.execution import (
    MEGABYTE,
    map_text_chunks,
    release_memory,
    store,
    text_or_empty,
)
from tracklore.llm.kernels.arrays import expand_groups, sizes_to_offsets, reduce_groups
from tracklore.llm.kernels.embeddings import UNKNOWN, Embeddings, Spellings
from tracklore.llm.kernels.recurrent import (
    Adam,
    ForwardPass,
    Weights,
    init_weights,
    sigmoid,
)
from tracklore.llm.kernels.texts import split_alphanumeric_words
from tracklore.operators.cleaning import unique_column_name
from tracklore.operators.literals import create_literal_df

THRESHOLD = 0.5

_CHUNK_BYTES = 4 * MEGABYTE
_WINDOW, _STRIDE = 32, 24
_WINDOW_BATCH_SIZE = 512
_INPUT_WIDTH, _HIDDEN_WIDTH = 8, 8
_BATCH_SIZE_PER_CLASS = 32
# Fraction of training windows whose word embeddings are dropped, to simulate out-of-vocabulary words.
_WORD_DROPOUT_RATE = 0.3
_LABEL_NOISE = 0.1
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.25


@dataclass(frozen=True)
class TrainingConfig:
    """Training schedule and size limits for the training sample, which is selected by a hash of the id."""

    texts_per_class: int = 4_000
    bytes_per_class: int = 8 * MEGABYTE
    phases: int = 4
    steps_per_phase: int = 120
    seed: int = 0


class _Windows(NamedTuple):
    """Sliding windows over a batch of texts. Each window holds indices into the distinct ``words``."""

    words: pa.Array
    tokens: np.ndarray
    token_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Windows":
        words = split_alphanumeric_words(texts)
        lengths = np.diff(words.offsets)
        window_counts = np.where(
            lengths > 0,
            1 + (np.maximum(lengths - _WINDOW, 0) + _STRIDE - 1) // _STRIDE,
            0,
        )
        text_indices, window_indices = expand_groups(window_counts)
        starts = words.offsets[text_indices] + window_indices * _STRIDE
        ends = np.minimum(starts + _WINDOW, words.offsets[text_indices + 1])
        return cls(
            *words.distinct(),
            words.offsets,
            starts,
            ends,
            sizes_to_offsets(window_counts),
        )

    def batch(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return time-major word ids for the selected windows, and a mask that is false for padding."""
        positions = self.starts[indices] + np.arange(_WINDOW)[:, None]
        ends = self.ends[indices]
        return self.tokens[np.minimum(positions, ends - 1)], positions < ends

    def map(
        self, score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Apply ``score_fn`` to each ``batch`` and return one score per window."""
        scores = np.zeros(len(self.starts))
        for start in range(0, len(scores), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            scores[batch_slice] = score_fn(*self.batch(batch_slice))
        return scores

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window, skipping texts without windows."""
        window_counts = np.diff(self.offsets)
        return np.lexsort((scores, expand_groups(window_counts)[0]))[
            self.offsets[1:][window_counts > 0] - 1
        ]


@dataclass(frozen=True)
class ToxicityModel:
    embeddings: Embeddings
    weights: Weights

    def window_logits(self, windows: _Windows, spellings: Spellings) -> np.ndarray:
        vectors = self.embeddings.vectors(spellings)
        return windows.map(
            lambda word_ids, mask: ForwardPass(
                self.weights, vectors.take(word_ids, 0).mT, mask
            ).logits
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximum window probability, or 0 for a text without words."""
        windows = _Windows.of(texts)
        logits = self.window_logits(windows, self.embeddings.spell(windows.words))
        return pa.array(reduce_groups(np.maximum, sigmoid(logits), windows.offsets))


def _init_embeddings(windows: _Windows, labels: np.ndarray) -> Embeddings:
    negative_counts, positive_counts = np.zeros((2, len(windows.words)), np.int32)
    for word_ids, is_toxic in zip(
        np.split(windows.tokens, windows.token_offsets[1:]), labels
    ):
        # Fancy indexing increments a repeated index only once, so these are document frequencies.
        (positive_counts if is_toxic else negative_counts)[word_ids] += 1
    return Embeddings(windows.words, positive_counts, negative_counts, _INPUT_WIDTH)


def _loss_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean log loss under label noise, down-weighting likely mislabelled examples."""
    target_probs = sigmoid(np.where(targets, logits, -logits))
    sample_weights = (
        (1 - _LABEL_NOISE)
        * target_probs
        / ((1 - _LABEL_NOISE) * target_probs + _LABEL_NOISE)
    )
    return sample_weights * (sigmoid(logits) - targets) / len(targets)


def fit(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the network to labelled texts. If either class has no words, the model always predicts non-toxic."""
    rng = np.random.default_rng(config.seed)
    windows = _Windows.of(texts)
    # Release the memory Arrow would otherwise retain; numpy needs it from here on.
    release_memory()
    model = ToxicityModel(
        _init_embeddings(windows, labels),
        init_weights(_INPUT_WIDTH, _HIDDEN_WIDTH, rng),
    )
    labels = labels[np.diff(windows.offsets) > 0]
    if labels.all() or not labels.any():
        model.weights["output_bias"][:] = -np.inf
        return model

    spellings = model.embeddings.spell(windows.words)
    optimiser = Adam(model.weights)
    targets = np.repeat(np.float32([1, 0]), _BATCH_SIZE_PER_CLASS)
    word_scores = model.embeddings.vectors(spellings).sum(axis=1)
    initial_scores = windows.map(
        lambda word_ids, mask: (word_scores[word_ids] * mask).sum(axis=0)
    )
    for phase in range(config.phases):
        top_windows = windows.worst(
            model.window_logits(windows, spellings) if phase else initial_scores
        )
        lr_scale = 1 - phase / config.phases
        for _ in range(config.steps_per_phase):
            sampled_windows = [
                rng.choice(top_windows[class_mask], _BATCH_SIZE_PER_CLASS)
                for class_mask in (labels, ~labels)
            ]
            word_ids, mask = windows.batch(np.concatenate(sampled_windows))
            batch_spellings = spellings.take(word_ids.ravel())
            dropout_mask = np.tile(
                rng.random(len(targets)) < _WORD_DROPOUT_RATE, _WINDOW
            )
            batch_spellings.words[dropout_mask] = UNKNOWN
            inputs = (
                model.embeddings.vectors(batch_spellings)
                .reshape(*word_ids.shape, -1)
                .mT
            )
            forward_pass = ForwardPass(model.weights, inputs, mask, for_training=True)
            weight_grads, input_grads = forward_pass.gradients(
                _loss_gradient(forward_pass.logits, targets)
            )
            optimiser.step(weight_grads, lr_scale * _NETWORK_RATE)
            model.embeddings.move(
                batch_spellings,
                -lr_scale * _EMBEDDING_RATE * input_grads.mT.reshape(word_ids.size, -1),
            )
    return model


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample distinct labelled texts. Row limits apply before texts are shuffled, byte limits before collection."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    matched_labels = store(
        matched_labels.withColumn("draw", xxhash64(lit(config.seed), "doc_id"))
    )
    toxic_sample, non_toxic_sample = (
        matched_labels.filter(col("toxic") == is_toxic)
        .orderBy("draw")
        .limit(config.texts_per_class)
        for is_toxic in (True, False)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(toxic_sample.union(non_toxic_sample)), "doc_id"
    )
    texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    texts = store(
        texts.withColumns({"draw": xxhash64("text"), "size": octet_length("text")})
    )

    selected_hashes = []
    remaining_bytes = dict.fromkeys((True, False), config.bytes_per_class)
    for row in texts.drop("text").orderBy("draw").take(2 * config.texts_per_class):
        if row.size <= remaining_bytes[row.toxic]:
            remaining_bytes[row.toxic] -= row.size
            selected_hashes.append((row.draw,))
    selected_hashes = broadcast(
        create_literal_df(docs.sparkSession, "draw long", selected_hashes)
    )
    return texts.join(selected_hashes, "draw").toArrow().sort_by("draw")


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the full texts of a sample of documents, using the ``toxic`` column of ``labels``.

    Null labels and labels without a matching document are ignored. Texts are deduplicated, and
    conflicting labels resolve to toxic. Both classes are weighted equally.
    """
    sample = _sample_training_data(docs, labels, config)
    model = fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(bool), config
    )
    del sample
    release_memory()
    return model


def _toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    return map_text_chunks(spark, model.score, "double", _CHUNK_BYTES)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, in [0, 1], and ``predicted``, which is 1 if the score is at least 0.5 and 0 otherwise.

    Every window is scored, regardless of text length. Null texts, empty texts and texts without
    words score 0. Each row is scored on its text alone, including duplicates and rows with a null
    id. Empty input gives empty output. Existing ``score`` and ``predicted`` columns are overwritten;
    all others are preserved.
    """
    scored = docs.withColumn("score", _toxicity_score(docs.sparkSession, model))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below the threshold, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        docs.withColumn(score_col, _toxicity_score(docs.sparkSession, model))
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )
