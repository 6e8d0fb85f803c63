"""A bag-of-subwords toxicity classifier.

A word's vector is the sum of the embeddings of its hashed character n-grams and of the word itself. A text's vector
is the average over its words, and a linear softmax turns that into the two class probabilities. Embeddings and softmax
are trained jointly. An out-of-vocabulary misspelling still shares most of its n-grams with the original word.
The model follows Joulin et al. 2017, "Bag of tricks for efficient text classification".
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, xxhash64

from parcelshift.llm.batches import (
    BlockFunction,
    slice_by_size,
    sizes_to_offsets,
    map_text_blocks,
)
from parcelshift.llm.corpus import null_to_empty
from parcelshift.llm.words import (
    RaggedArray,
    hash_strings,
    mix_hash,
    split_normalized_words,
)
from parcelshift.operators.joins import semi_join
from parcelshift.sources.scratch import workspace

NGRAM_SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 21
# Pad each text's average with this many zero vectors, so that one spurious n-gram cannot dominate a very short text.
PADDING_WORDS = 50
_HASH_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the labelled sample, which must fit in one task, and gradient descent hyperparameters."""

    max_rows_per_class: int = 3_000
    max_bytes: int = 20 << 20
    dimensions: int = 8
    epochs: int = 80
    learning_rate: float = 1.0
    momentum: float = 0.9
    weight_decay: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """``embeddings[i]`` is the vector of hash bucket ``buckets[i]``; all other buckets have the zero vector."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. A null or wordless text is scored by the bias alone."""
        broadcast_weights = spark.sparkContext.broadcast(
            (self.buckets, _log_odds(self.embeddings @ self.output))
        )
        bias = float(_log_odds(self.bias))

        def make_scorer() -> BlockFunction:
            # Averaging commutes with the linear layer, so each bucket is projected once instead of each text.
            buckets, projected = broadcast_weights.value
            bucket_weights = np.zeros(BUCKETS)
            bucket_weights[buckets] = projected
            return lambda texts: pa.array(
                _softmax(_SubwordMatrix.of(texts).average(bucket_weights) + bias)
            )

        return map_text_blocks(text, make_scorer, "double")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Fit a model on the full texts of a hash-based stratified sample, within the size limits in ``training``.

    Labels other than 0 and 1, null IDs and labels without a document are ignored. An ID with both labels counts as
    toxic, and duplicate rows count once. Without examples of both classes, every text gets the same score: the
    smoothed fraction of toxic labels, or 0.5 if there are no labels at all.
    """
    texts = docs.select(
        col(id_column).alias("id"), null_to_empty(text_column).alias("text")
    )
    id_type = texts.schema["id"].dataType
    valid_labels = (
        labels.select(
            col(id_column).cast(id_type).alias("id"),
            col(label_column).cast("int").alias("label"),
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sample_hash = xxhash64("id", lit(training.seed))
    with workspace(docs.sparkSession) as save:
        matched_labels = save(semi_join(valid_labels, texts, ["id"]))
        population = matched_labels.agg(
            count_if(col("label") == 0), count_if(col("label") == 1)
        ).first()
        non_toxic, toxic = (
            _sample_by_hash(
                matched_labels.filter(col("label") == label),
                sample_hash,
                training.max_rows_per_class,
                n_rows,
            )
            for label, n_rows in enumerate(population)
        )
        sample = texts.join(broadcast(non_toxic.union(toxic)), "id").distinct()
        sample = (
            sample.orderBy(sample_hash, "text")
            .limit(2 * training.max_rows_per_class)
            .coalesce(1)
        )
        fit = partial(_fit_sample, population=tuple(population), training=training)
        fitted = sample.mapInArrow(fit, "model binary").collect()
    return (
        SubwordModel(**pickle.loads(fitted[0].model))
        if fitted
        else _constant_model(population, training)
    )


def score_toxicity(
    docs: DataFrame,
    model: SubwordModel,
    text_column: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0), replacing columns of those names."""
    scored = docs.withColumn("score", model.score(docs.sparkSession, text_column))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: SubwordModel,
    text_column: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Requires no shuffle."""
    return docs.filter(model.score(docs.sparkSession, text_column) < threshold)


def _sample_by_hash(
    df: DataFrame, sample_hash: Column, sample_size: int, n_rows: int
) -> DataFrame:
    """Return the rows with the lowest 64-bit hashes, pre-filtering so tasks do not each send ``sample_size`` rows."""
    fraction = min(1.0, (2 * sample_size + 100) / max(n_rows, 1))
    return (
        df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(sample_size)
    )


@dataclass(frozen=True)
class _SubwordMatrix:
    """A sparse text-by-subword matrix, stored as two factors: each text's words and each distinct word's subwords."""

    words: RaggedArray
    subwords: RaggedArray

    @staticmethod
    def of(texts: pa.Array) -> _SubwordMatrix:
        words, vocabulary = split_normalized_words(texts)
        delimited = pc.binary_join_element_wise("<", vocabulary, ">", "")
        parts = [
            _hash_subwords(delimited[block])
            for block in slice_by_size(
                pc.utf8_length(delimited).to_numpy(), _HASH_BATCH_SIZE
            )
        ]
        buckets = np.concatenate(
            [np.empty(0, np.int32), *(part.values for part in parts)]
        )
        sizes = np.concatenate([np.empty(0, np.int64), *(part.sizes for part in parts)])
        return _SubwordMatrix(words, RaggedArray(buckets, sizes_to_offsets(sizes)))

    def average(self, subword_weights: np.ndarray) -> np.ndarray:
        word_weights = self.subwords.sums(subword_weights[self.subwords.values])
        return self.words.sums(word_weights[self.words.values]) / (
            self.words.sizes + PADDING_WORDS
        )

    def spread(self, text_grads: np.ndarray) -> np.ndarray:
        """Backpropagate gradients from texts to subwords by applying the transpose of ``average``."""
        sizes = self.words.sizes
        token_grads = np.repeat(text_grads / (sizes + PADDING_WORDS), sizes)
        word_grads = np.bincount(
            self.words.values, token_grads, len(self.subwords.sizes)
        )
        return np.bincount(
            self.subwords.values, np.repeat(word_grads, self.subwords.sizes)
        )


def _hash_subwords(words: pa.Array) -> RaggedArray:
    """Return the hash buckets of each word's character n-grams and of the whole word."""
    lengths = pc.utf8_length(words).to_numpy()
    offsets = sizes_to_offsets(lengths)
    padded = "".join(words.to_pylist()) + " " * max(NGRAM_SIZES)
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    remaining = np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])
    buckets = np.full((offsets[-1], len(NGRAM_SIZES) + 1), -1, np.int32)
    buckets[offsets[:-1], -1] = hash_strings(words) % BUCKETS
    hashes = np.zeros(offsets[-1], np.uint64)
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = mix_hash(hashes, code_points[size - 1 : size - 1 + offsets[-1]])
        if size in NGRAM_SIZES:
            buckets[:, NGRAM_SIZES.index(size)] = np.where(
                remaining >= size, hashes.astype(np.int32) & BUCKETS - 1, -1
            )
    return RaggedArray(buckets.ravel(), offsets * buckets.shape[1]).where(
        buckets.ravel() >= 0
    )


def _fit_sample(
    batches: Iterator[pa.RecordBatch],
    population: tuple[int, int],
    training: TrainingConfig,
) -> Iterator[pa.RecordBatch]:
    texts = []
    labels = []
    remaining_bytes = training.max_bytes
    for batch in batches:
        for text, label in zip(
            batch["text"].cast(pa.binary()).to_pylist(), batch["label"].to_pylist()
        ):
            if len(text) <= remaining_bytes:
                remaining_bytes -= len(text)
                texts.append(text)
                labels.append(label)
    if len(set(labels)) == 2:
        model = _fit(
            _SubwordMatrix.of(pa.array(texts, pa.string())),
            np.array(labels),
            population,
            training,
        )
        yield pa.record_batch({"model": [pickle.dumps(vars(model))]})


def _fit(
    features: _SubwordMatrix,
    labels: np.ndarray,
    population: tuple[int, int],
    training: TrainingConfig,
) -> SubwordModel:
    """Jointly fit the embeddings and softmax by full-batch gradient descent with momentum on the cross-entropy loss."""
    steps = _step_sizes(features, labels)
    is_trainable = steps > 1e-3 * steps.max()
    buckets = np.flatnonzero(is_trainable).astype(np.int32)
    if len(buckets) == 0:
        return _constant_model(population, training)
    subwords = features.subwords.where(is_trainable[features.subwords.values])
    features = _SubwordMatrix(
        features.words,
        RaggedArray((np.cumsum(is_trainable) - 1)[subwords.values], subwords.offsets),
    )
    steps = steps[buckets] / np.sqrt(_estimate_curvature(features, steps[buckets]))

    output = np.random.default_rng(training.seed).normal(size=(training.dimensions, 2))
    output /= np.linalg.norm(_log_odds(output))
    embeddings = np.zeros((len(buckets), training.dimensions), np.float32)
    sample_prior = np.log(np.bincount(labels))
    bias = sample_prior.copy()
    parameters = (embeddings, output, bias)
    velocities = [np.zeros_like(parameter) for parameter in parameters]
    class_signs = np.array([-1.0, 1.0])
    for _ in range(training.epochs):
        direction = _log_odds(output).astype(np.float32)
        errors = (
            _softmax(
                features.average(steps * (embeddings @ direction)) + _log_odds(bias)
            )
            - labels
        ) / len(labels)
        bucket_grads = (steps * features.spread(errors)).astype(np.float32)
        gradients = (
            np.outer(bucket_grads, direction) + training.weight_decay * embeddings,
            np.outer(bucket_grads @ embeddings, class_signs)
            + training.weight_decay * output,
            errors.sum() * class_signs,
        )
        for parameter, velocity, gradient in zip(parameters, velocities, gradients):
            velocity *= training.momentum
            velocity += gradient
            parameter -= training.learning_rate * velocity
    scaled_embeddings = (embeddings * steps[:, None]).astype(np.float32)
    return SubwordModel(
        buckets, scaled_embeddings, output, bias - sample_prior + np.log(population)
    )


def _step_sizes(
    features: _SubwordMatrix, labels: np.ndarray, smoothing: float = 5.0
) -> np.ndarray:
    """Return each bucket's step size: the squared log ratio of its document frequencies in the two classes.

    Only a few percent of a text's words make it toxic. With uniform step sizes the model would overfit the rest first.
    """
    doc_freqs = np.zeros((2, BUCKETS), np.float32)
    for index, label in enumerate(labels):
        doc_freqs[label][
            features.subwords.take(np.unique(features.words.row(index))).values
        ] += 1
    class_priors = (np.bincount(labels) / len(labels)).astype(np.float32)
    non_toxic, toxic = np.log(doc_freqs / class_priors[:, None] + smoothing)
    return (toxic - non_toxic) ** 2


def _estimate_curvature(features: _SubwordMatrix, steps: np.ndarray) -> float:
    """Estimate the top eigenvalue of the scaled inputs' second moments by power iteration, to bound the step size."""
    vector = np.full(len(steps), len(steps) ** -0.5)
    for _ in range(5):
        vector = (
            steps
            * features.spread(features.average(steps * vector))
            / len(features.words.sizes)
        )
        vector /= (eigenvalue := np.linalg.norm(vector))
    return eigenvalue


def _constant_model(
    population: tuple[int, int], training: TrainingConfig
) -> SubwordModel:
    dim = training.dimensions
    return SubwordModel(
        np.empty(0, np.int32),
        np.empty((0, dim)),
        np.zeros((dim, 2)),
        np.log1p(tuple(population)),
    )


def _log_odds(logits: np.ndarray) -> np.ndarray:
    return logits[..., 1] - logits[..., 0]


def _softmax(log_odds: np.ndarray) -> np.ndarray:
    """Return the positive-class probability of a two-class softmax, given the difference of the logits."""
    return np.exp(log_odds - np.logaddexp(0, log_odds))
