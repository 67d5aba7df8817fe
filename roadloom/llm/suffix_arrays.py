"""Deduplication of long passages with sparse suffix arrays.

Only suffixes that start at a minimiser are indexed, about one in sixteen. Their positions are content-defined, so they
fall on the same words in every copy of a passage. Spark buckets the suffixes by their first words (see ``minimisers``),
and a task sorts each bucket. Comparing adjacent sorted suffixes gives the match length to the right; the same comparison
on the preceding words gives the match length to the left. A match counts if the combined length reaches the minimum.
Longer matches are found from several minimisers, and their overlapping spans merge into the full passage.

Words are compared rather than their hashes, and a match extends across any number of adjacent suffixes, so the result
equals that of a full suffix array.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadloom.llm.arrays import find_consecutive_runs
from roadloom.llm.corpus import read_table
from roadloom.llm.minimisers import (
    POSITION_SCHEMA,
    SPANS_PER_SHARD,
    SpanBucket,
    find_candidate_spans,
)
from roadloom.llm.passage_removal import remove_spans

MIN_WORDS = 50


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    suffixes_per_bucket: int = SPANS_PER_SHARD,
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also starts earlier in the corpus.

    The first occurrence is kept, ordered by ``doc_id`` and then by offset. Words are split on ASCII whitespace and
    compared verbatim. Every row is returned with the columns described in ``remove_spans``. Null, empty and short texts
    are unchanged; long texts are searched in full. Rows with the same id and text don't count as duplicates of each
    other, null ids sort last, and other columns are preserved. Empty input gives an empty result.
    """
    return remove_spans(docs, find_repeated_spans(docs, min_words, suffixes_per_bucket))


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    suffixes_per_bucket: int = SPANS_PER_SHARD,
) -> DataFrame:
    """Return the word ranges ``[start, end)`` that duplicate earlier text, by document key. Spans may overlap."""
    buckets = find_candidate_spans(docs, min_words, suffixes_per_bucket).groupBy(
        "shard", "lane"
    )
    return buckets.applyInArrow(
        lambda rows: _find_suffix_matches(SpanBucket(rows), min_words),
        f"{POSITION_SCHEMA}, end long",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 words or more and return each text with its original and removed word counts."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", "text")


class _SuffixArray:
    """A sparse suffix array over ``words``, with the longest common prefix (LCP) lengths of adjacent suffixes.

    Suffix ``i`` starts at ``starts[i]`` and has ``lengths[i]`` words, read forward (``direction`` 1) or backward (-1).
    """

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, direction: int
    ):
        offsets = np.arange(lengths.max() + 1)
        word_ids = words.take(starts[:, None] + direction * offsets, mode="clip")
        suffixes = np.where(offsets < lengths[:, None], word_ids + 1, 0).astype(">u4")
        order = np.argsort(suffixes.view(f"V{suffixes[0].nbytes}").ravel())
        previous = suffixes[order[:-1]]
        current = suffixes[order[1:]]
        self._shared = np.concatenate(
            [[0], ((previous != current) | (current == 0)).argmax(axis=1)]
        )
        self._ranks = np.argsort(order)

    def intervals(self, prefix_length: int) -> np.ndarray:
        """Return each suffix's LCP interval id, shared by exactly those with the same first ``prefix_length`` words."""
        return np.cumsum(self._shared < prefix_length)[self._ranks]


def _find_suffix_matches(bucket: SpanBucket, min_words: int) -> pa.Table:
    """Return the spans around a bucket's suffixes that match an earlier suffix for at least ``min_words`` words.

    Suffixes whose available context is identical on both sides are sorted as one entry and match each other in full.
    """
    starts = bucket.bounds[:-1] + bucket.leads
    forward = _SuffixArray(bucket.words, starts, bucket.bounds[1:] - starts, 1)
    backward = _SuffixArray(bucket.words, starts - 1, bucket.leads, -1)

    match_starts = []
    for left_length in range(bucket.leads.max() + 1):
        match_keys = forward.intervals(min_words - left_length) * (
            len(starts) + 1
        ) + backward.intervals(left_length)
        _, earliest = np.unique(match_keys, return_index=True)
        match_starts.append(np.delete(starts, earliest) - left_length)

    match_starts = np.sort(np.concatenate(match_starts))
    run_starts, run_lengths = find_consecutive_runs(match_starts)
    duplicate_span_ids, later_positions = bucket.later_places(bucket.bounds[:-1])
    partial_matches = (
        bucket.first_places(match_starts[run_starts]),
        run_lengths + min_words - 1,
    )
    full_matches = later_positions, np.diff(bucket.bounds)[duplicate_span_ids]
    return pa.concat_tables(
        pa.table(positions | {"end": positions["start"] + lengths})
        for positions, lengths in (partial_matches, full_matches)
    )
