"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random +1/-1 vector derived from its code point, so no predefined alphabet is needed. A trigram
vector *binds* its letter vectors by rotating each according to its position and multiplying them element-wise. A text's
profile *bundles* (sums) its trigram vectors, and a language's prototype bundles the profiles of its texts. The
predicted language is the one whose prototype has the highest cosine similarity to the text's profile.

Languages that share an alphabet are far more similar than chance, while short texts score low even against their own
language. Unknown languages are therefore detected by comparing a text's score with typical scores for its length.

Training and prediction take one scan each. Only the per-task partial prototypes are shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from roadloom.llm.arrays import HASH_MULTIPLIER, mix64
from roadloom.llm.batches import (
    Columns,
    apply_text_udf,
    split_batches,
    sum_over_batches,
)
from roadloom.llm.corpus import (
    is_held_out,
    pack_rows,
    read_table,
    sanitize_text,
    get_training_split,
    unpack_rows,
)
from roadloom.llm.words import SPACE, CodePointBatch

UNDETERMINED = "und"
DIMENSIONS = 2048

# Caps the number of prototypes collected and broadcast. A column with more labels can't be a language column.
MAX_LANGUAGES = 1_000

# A text is recognised if it reaches this fraction of the typical cosine similarity for its language and length.
MIN_SIMILARITY_RATIO = 0.5

# Length bucket boundaries, in letters. Texts in the first bucket are too short for a score threshold.
_LENGTH_BUCKET_BOUNDS = (64, 256, 1_024, 4_096)
_NUM_LENGTH_BUCKETS = len(_LENGTH_BUCKET_BOUNDS) + 1

# Trigram weights are quantised to integers up to this value, so their sums are order-independent.
_WEIGHT_SCALE = 1 << 12

_TRIGRAM_BATCH_SIZE = 256


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over sorted ``languages``, with unit-norm ``prototypes`` and ``min_scores`` per length bucket."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    min_scores: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred`` and its cosine similarity ``score``, clipped at 0, to every row.

        Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages. Ties go
        to the language that sorts first. Predictions use the full ``text`` and no other column, so duplicate rows get
        the same result.
        """
        return unpack_rows(
            pack_rows(docs, self._best().alias("best")),
            lang_pred="best.language",
            score="best.score",
        )

    def keep_recognised(
        self, docs: DataFrame, min_score: float | None = None
    ) -> DataFrame:
        """Return the rows, unchanged, whose text has letters and scores at least ``min_score`` for a known language.

        The default threshold is half the language's typical score for somewhat shorter texts, which rejects unseen
        languages and gibberish. It doesn't apply to texts under 64 letters. A model with no languages can't score
        texts, so it keeps every row.
        """
        if not self.languages:
            return docs
        threshold = col("best.min_score") if min_score is None else min_score
        scored = pack_rows(docs, self._best().alias("best"))
        return unpack_rows(
            scored.filter(
                (col("best.language") != UNDETERMINED)
                & (col("best.score") >= threshold)
            )
        )

    def _best(self) -> Column:
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
        classify = partial(
            _classify_batch, np.array(self.languages), self.prototypes, self.min_scores
        )
        return apply_text_udf(
            classify,
            "language string, score double, min_score double",
            text=_text_with_letters(),
        )


def fit_language_model(docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
    """Fit one prototype per ``lang`` value from the ``text`` of all rows. ``dimensions`` must be a multiple of 64.

    Rows are weighted equally within a length bucket and are not deduplicated. Buckets are weighted by the log of their
    size, so a heavily duplicated text, which falls in a single bucket, can't dominate the prototype. Rows with a null
    label or no letters are ignored, and an empty table gives a model with no languages.
    """
    if dimensions < 256 or dimensions % 64:
        raise ValueError(
            f"the dimensions must be a multiple of 64 from 256 on, not {dimensions}"
        )
    labelled = docs.select(
        col("lang").cast("string").alias("lang"), _text_with_letters().alias("text")
    )
    labels = sorted(
        row.lang
        for row in labelled.select("lang").dropna().distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )

    # Per language and length bucket: the summed profiles, followed by the document count.
    shape = len(labels), _NUM_LENGTH_BUCKETS, dimensions + 1

    def sum_profiles_by_bucket(input_batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(shape, np.int64)
        for batch in split_batches([input_batch]):
            trigrams = _TrigramBatch(batch, dimensions)
            label_ids = pc.index_in(batch["lang"], pa.array(labels)).to_numpy()
            group_keys, group_ids = np.unique(
                label_ids * _NUM_LENGTH_BUCKETS + trigrams.classes, return_inverse=True
            )
            partial_sums = np.column_stack(
                [trigrams.bundle(group_ids, np.float64), np.bincount(group_ids)]
            )
            sums[np.divmod(group_keys, _NUM_LENGTH_BUCKETS)] += partial_sums.astype(
                np.int64
            )
        return sums

    profile_sums, doc_counts = np.split(
        sum_over_batches(labelled.dropna(), sum_profiles_by_bucket, shape),
        [dimensions],
        axis=2,
    )
    mean_profiles = profile_sums / np.maximum(doc_counts, 1)
    weighted_sums = (mean_profiles * np.log1p(doc_counts)).sum(axis=1)
    norms = np.linalg.norm(weighted_sums, axis=1)
    fitted_idx = np.flatnonzero(norms)
    prototypes = weighted_sums[fitted_idx] / norms[fitted_idx, None]
    min_scores = _compute_score_thresholds(mean_profiles[fitted_idx], prototypes)
    return LanguageModel(
        tuple(labels[i] for i in fitted_idx), prototypes.astype(np.float32), min_scores
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_model(get_training_split(docs)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _compute_score_thresholds(
    mean_profiles: np.ndarray, prototypes: np.ndarray
) -> np.ndarray:
    """Compute the minimum cosine similarity per language and length bucket from ``mean_profiles``.

    The baseline is the lowest mean similarity from the previous bucket onwards, so duplicates that inflate one bucket's
    mean don't raise the threshold. If no shorter texts were seen in training, a text only has to score above chance.
    """
    sqrt_dim = prototypes.shape[1] ** 0.5
    has_samples = mean_profiles.any(axis=2)
    similarities = np.where(
        has_samples,
        np.einsum("lcd,ld->lc", mean_profiles, prototypes) / (_WEIGHT_SCALE * sqrt_dim),
        np.inf,
    )
    suffix_min = np.minimum.accumulate(similarities[:, ::-1], axis=1)[:, ::-1]
    baseline = np.maximum.accumulate(np.where(has_samples, suffix_min, 0), axis=1)[
        :, :-1
    ]
    return np.pad(
        np.maximum(MIN_SIMILARITY_RATIO * baseline, 2 / sqrt_dim), ((0, 0), (1, 0))
    )


def _classify_batch(
    languages: np.ndarray,
    prototypes: np.ndarray,
    min_scores: np.ndarray,
    batch: pa.RecordBatch,
) -> Columns:
    trigrams = _TrigramBatch(batch, prototypes.shape[1])
    profiles = trigrams.bundle(np.arange(batch.num_rows), np.float32)
    norms = np.linalg.norm(profiles, axis=1)
    similarities = profiles @ prototypes.T / np.maximum(norms, 1)[:, None]
    best_idx = similarities.argmax(axis=1)
    return {
        "language": np.where(norms > 0, languages[best_idx], UNDETERMINED),
        "score": similarities.max(axis=1).clip(0, 1),
        "min_score": min_scores[best_idx, trigrams.classes],
    }


def _text_with_letters() -> Column:
    return sanitize_text(when(col("text").cast("string").rlike(r"\p{L}"), col("text")))


class _TrigramBatch:
    """The distinct (trigram, text) pairs in a batch, sorted by trigram. One trigram is centred on each letter.

    Each pair is weighted by the square root of the trigram's relative frequency in the text, so no single trigram
    dominates a profile and all profiles have similar norms. ``classes`` holds each text's length bucket.
    """

    def __init__(self, batch: pa.RecordBatch, dimensions: int):
        characters = CodePointBatch(batch["text"].to_pylist())
        code_points = characters.folded("LM")
        is_present = np.bincount(code_points) > 0
        alphabet = np.flatnonzero(is_present)
        letter_ids = (np.cumsum(is_present) - 1).take(code_points)
        codes = (letter_ids[:-2] * len(alphabet) + letter_ids[1:-1]) * len(
            alphabet
        ) + letter_ids[2:]
        row_idx = np.repeat(np.arange(batch.num_rows), np.diff(characters.text_starts))[
            :-1
        ]
        pairs, counts = np.unique(
            (codes * batch.num_rows + row_idx)[code_points[1:-1] != SPACE],
            return_counts=True,
        )
        codes, self._owners = np.divmod(pairs, batch.num_rows)
        text_lengths = np.bincount(self._owners, counts, batch.num_rows)
        self._weights = np.ceil(
            _WEIGHT_SCALE * np.sqrt(counts / text_lengths[self._owners])
        )
        self.classes = np.digitize(text_lengths, _LENGTH_BUCKET_BOUNDS)

        codes, self._trigrams = np.unique(codes, return_inverse=True)
        # A set bit encodes -1, so XOR is element-wise multiplication. Rolling whole 64-bit words rotates a vector.
        seeds = alphabet.astype(np.uint64)[:, None] << 32 | np.arange(
            dimensions // 64, dtype=np.uint64
        )
        vectors = mix64(seeds * HASH_MULTIPLIER).astype("<u8")
        first, middle, last = np.unravel_index(codes, (len(alphabet),) * 3)
        self._bound = (
            np.roll(vectors, 2, axis=1)[first]
            ^ np.roll(vectors, 1, axis=1)[middle]
            ^ vectors[last]
        )

    def bundle(self, group_ids: np.ndarray, dtype: type) -> np.ndarray:
        """Sum the weighted trigram vectors per group. ``group_ids`` gives each text's zero-based group index."""
        n_groups = group_ids.max() + 1
        pair_groups = group_ids[self._owners]
        negative_sums = np.zeros((n_groups, 64 * self._bound.shape[1]), dtype)
        for start in range(0, len(self._bound), _TRIGRAM_BATCH_SIZE):
            bits = np.unpackbits(
                self._bound[start : start + _TRIGRAM_BATCH_SIZE].view(np.uint8), axis=1
            )
            pair_slice = slice(
                *np.searchsorted(self._trigrams, [start, start + len(bits)])
            )
            flat_idx = (
                pair_groups[pair_slice] * len(bits) + self._trigrams[pair_slice] - start
            )
            weights = np.bincount(
                flat_idx, self._weights[pair_slice], n_groups * len(bits)
            ).reshape(n_groups, -1)
            negative_sums += weights.astype(dtype) @ bits.astype(dtype)
        return (
            np.bincount(pair_groups, self._weights, n_groups)[:, None]
            - 2 * negative_sums
        )
