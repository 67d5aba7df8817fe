"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., 2013), which uses per-feature learning rates and an L1 penalty
that keeps most weights at exactly zero. Examples are partitioned into shards of bounded size, one task trains on each
shard, and Spark averages the sparse weights (Mann et al., 2009). Averaging underweights features that are rare in
every shard, so the model is then refitted on only the features with non-zero weights, which allows many more examples
per shard. The few remaining weights are broadcast, so scoring is a single scan with no shuffle.

Each feature counts once per document. Its value is its log-count ratio between the two classes (Wang and Manning,
2012), which keeps common words near zero. Ratios of words typical of non-toxic text are clipped to zero, so a few
insults contribute as much in a long, polite document as in a short one.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from roadloom.llm.arrays import hash_skipgrams
from roadloom.llm.batches import (
    Columns,
    map_text_batches,
    apply_text_udf,
    split_batches,
)
from roadloom.llm.corpus import (
    is_held_out,
    pack_rows,
    read_table,
    sanitize_text,
    get_training_split,
    unpack_rows,
)
from roadloom.llm.words import Words
from roadloom.operators.skew import repartition_for_fan_out
from roadloom.sources.scratch import materialize

# Word offsets for each feature type: unigrams, bigrams, and skip-grams with a gap of one or two words.
SKIPGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))

# The intercept is a feature of every document. It is scaled like a highly predictive word so it converges as fast.
_INTERCEPT_FEATURE = 0
_INTERCEPT_VALUE = 5.0

# Additive smoothing for the log-count ratios: extra documents per feature, spread evenly over the classes.
_PRIOR_PSEUDOCOUNT = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and size limits.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash, and keeps at most the ``max_weights``
    largest weights by magnitude. Each task trains on about ``shard_characters`` characters of text (or bytes of
    features) and ignores features found in fewer than ``min_texts`` of its documents. ``alpha`` and ``beta`` control
    the learning rates.
    """

    max_examples: int = 100_000
    max_weights: int = 100_000
    shard_characters: int = 12_000_000
    min_texts: int = 2
    epochs: int = 5
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted 32-bit feature hashes and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a 0-1 ``score`` for each row's full ``text``, and ``predicted`` (1 if ``score >= 0.5``, else 0).

        The score depends only on the text, so duplicate rows get the same score and other columns are unrestricted.
        Null or empty text is scored on the intercept alone.
        """
        lookup_weights = _broadcast_weight_lookup(docs.sparkSession, self)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            row_ids, _, weights = lookup_weights(batch)
            return {"score": _sigmoid(np.bincount(row_ids, weights, batch.num_rows))}

        scored = pack_rows(
            docs,
            apply_text_udf(score_batch, "score double", text=sanitize_text()).alias(
                "result"
            ),
        )
        return unpack_rows(
            scored,
            score="result.score",
            predicted=(col("result.score") >= 0.5).cast("int"),
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the text of ``docs``, joined on ``doc_id`` to the binary ``toxic`` column of ``labels``.

    Labels with nulls or no matching document are ignored, a document with multiple labels is toxic if any is positive,
    and duplicate rows count once. With no examples, the model always predicts non-toxic. Training is deterministic
    regardless of how the input is partitioned.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        examples.select(
            xxhash64("doc_id", "text").alias("lot"),
            "text",
            "toxic",
            length("text").alias("size"),
        )
    )
    total_chars = examples.agg(F.sum(col("size") + 1)).first()[0]
    if total_chars is None:
        return ToxicityModel(
            np.array([_INTERCEPT_FEATURE], np.uint32), np.array([-np.inf])
        )

    model = _fit_and_average(
        examples, math.ceil(total_chars / config.shard_characters), config
    )
    return (
        model
        if total_chars <= config.shard_characters
        else _refit(examples, model, config)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, get_training_split(read_table(spark, data_dir, "labels"))
    )
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _fit_and_average(
    examples: DataFrame, num_shards: int, config: TrainingConfig
) -> ToxicityModel:
    shards = repartition_for_fan_out(
        examples.withColumn("shard", pmod("lot", lit(num_shards))), "shard"
    ).groupBy("shard")
    shard_weights = shards.applyInArrow(
        lambda shard: _fit_shard(shard, config), "feature long, weight double"
    )
    # Sum as decimals so the result does not depend on row order.
    mean = F.sum(col("weight").cast("decimal(18, 9)")).cast("double") / num_shards
    averaged = shard_weights.groupBy("feature").agg(mean.alias("weight"))
    ranked = averaged.orderBy(
        col("feature") != _INTERCEPT_FEATURE, F.abs("weight").desc(), "feature"
    )
    model = ranked.limit(config.max_weights).toArrow().sort_by("feature")
    return ToxicityModel(
        model["feature"].to_numpy().astype(np.uint32), model["weight"].to_numpy()
    )


def _refit(
    examples: DataFrame, model: ToxicityModel, config: TrainingConfig
) -> ToxicityModel:
    """Retrain using only the features that have a weight in ``model``."""
    lookup_weights = _broadcast_weight_lookup(examples.sparkSession, model)

    def select_features(batch: pa.RecordBatch) -> Columns:
        row_ids, features, _ = lookup_weights(batch)
        packed = [
            row.astype("<u4").tobytes()
            for row in _split_features_by_row(row_ids, features)
        ]
        return {"lot": batch["lot"], "toxic": batch["toxic"], "features": packed}

    encoded = materialize(
        map_text_batches(
            examples, select_features, "lot long, toxic boolean, features binary"
        )
    )
    total_bytes = encoded.agg(F.sum(length("features"))).first()[0]
    return _fit_and_average(
        encoded, math.ceil(total_bytes / config.shard_characters), config
    )


def _broadcast_weight_lookup(
    spark: SparkSession, model: ToxicityModel
) -> Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]:
    """Broadcast the model and return a function giving the row, feature and weight of each match in a batch."""
    broadcast = spark.sparkContext.broadcast(
        (model.features, model.weights, _build_feature_prefilter(model.features))
    )

    def lookup_weights(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        features, weights, prefilter = broadcast.value
        row_ids, candidates = _extract_features(batch, prefilter)
        in_vocabulary, indices = _lookup_features(features, candidates)
        return row_ids[in_vocabulary], features[indices], weights[indices]

    return lookup_weights


def _extract_features(
    batch: pa.RecordBatch, prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row, feature) pairs, keeping only features that pass ``prefilter`` if given."""
    words = Words.normalised(batch["text"].to_pylist())
    hashes = words.hashes()
    row_keys = words.owners.astype(np.uint64) << 32
    pairs = [np.arange(batch.num_rows, dtype=np.uint64) << 32 | _INTERCEPT_FEATURE]
    for offsets in SKIPGRAM_OFFSETS:
        features = hash_skipgrams(hashes, offsets) >> 32
        mask = row_keys[: len(features)] == row_keys[offsets[-1] :]
        if prefilter is not None:
            mask &= prefilter[features.view(np.int64) & (len(prefilter) - 1)]
        pairs.append((row_keys[: len(features)] | features)[mask])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
    return (pairs >> 32).astype(np.int64), pairs.astype(np.uint32)


def _build_feature_prefilter(features: np.ndarray) -> np.ndarray:
    """Build a bitmap over the low hash bits so that most out-of-vocabulary features skip the binary search."""
    prefilter = np.zeros(1 << 20, bool)
    prefilter[features % len(prefilter)] = True
    return prefilter


def _lookup_features(
    vocabulary: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the features found in the sorted vocabulary, and their vocabulary indices."""
    indices = np.searchsorted(vocabulary, features)
    in_vocabulary = vocabulary.take(indices, mode="clip") == features
    return in_vocabulary, indices[in_vocabulary]


def _split_features_by_row(
    row_ids: np.ndarray, features: np.ndarray
) -> list[np.ndarray]:
    return np.split(features, np.flatnonzero(np.diff(row_ids)) + 1)


def _get_feature_lists(examples: pa.Table) -> list[np.ndarray]:
    """Return each example's features, decoded from the ``features`` column if present or else extracted from text."""
    if "features" in examples.column_names:
        return [
            np.frombuffer(packed, "<u4") for packed in examples["features"].to_pylist()
        ]
    return [
        row
        for batch in split_batches(examples.to_batches())
        for row in _split_features_by_row(*_extract_features(batch))
    ]


def _build_vocabulary(doc_features: list[np.ndarray], min_doc_freq: int) -> np.ndarray:
    """Return the sorted vocabulary: the intercept plus features found in at least ``min_doc_freq`` documents."""
    features = np.concatenate(doc_features)
    features.sort()
    shifted = features[min_doc_freq - 1 :]
    return np.union1d(
        shifted[shifted == features[: len(shifted)]], np.uint32(_INTERCEPT_FEATURE)
    )


def _fit_shard(examples: pa.Table, config: TrainingConfig) -> pa.Table:
    examples = examples.take(
        np.unique(examples["lot"].to_numpy(), return_index=True)[1]
    )
    labels, doc_features = examples["toxic"].to_numpy(), list(
        _get_feature_lists(examples)
    )
    vocabulary = _build_vocabulary(doc_features, config.min_texts)
    doc_features = [
        _lookup_features(vocabulary, features)[1] for features in doc_features
    ]
    values = _compute_log_count_ratios(doc_features, labels, len(vocabulary))
    weights = _fit_ftrl_proximal(doc_features, labels, values, config) * values
    mask = (weights != 0) | (vocabulary == _INTERCEPT_FEATURE)
    return pa.table(
        {"feature": vocabulary[mask].astype(np.int64), "weight": weights[mask]}
    )


def _compute_log_count_ratios(
    doc_features: list[np.ndarray], labels: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Compute each feature's toxic to non-toxic log-count ratio, shrinking rare features towards zero."""
    counts = np.zeros((2, vocab_size))
    for features, label in zip(doc_features, labels):
        counts[int(label), features] += 1
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_clean, log_toxic = np.log(counts / class_proportions + _PRIOR_PSEUDOCOUNT)
    return np.append(_INTERCEPT_VALUE, (log_toxic - log_clean)[1:].clip(0))


def _fit_ftrl_proximal(
    doc_features: list[np.ndarray],
    labels: np.ndarray,
    values: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Run FTRL-proximal for the configured epochs and return the weights. Each example updates only its features."""
    z_sums = np.zeros(len(values))
    grad_norms = np.zeros(len(values))

    def compute_weights(z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-config.l1, config.l1)
        return -soft_thresholded / ((config.beta + norm) / config.alpha + config.l2)

    for _ in range(config.epochs):
        for features, label in zip(doc_features, labels):
            z, norm, inputs = z_sums[features], grad_norms[features], values[features]
            weights = compute_weights(z, norm)
            gradient = (_sigmoid(weights @ inputs) - label) * inputs
            new_norm = np.sqrt(norm * norm + gradient * gradient)
            z_sums[features] = z + gradient - (new_norm - norm) / config.alpha * weights
            grad_norms[features] = new_norm
    return compute_weights(z_sums, grad_norms)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
