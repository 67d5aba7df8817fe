"""Substring deduplication using Aho-Corasick automata built from repeated phrases.

1. *Verify.* The windows in a shard's distinct candidate spans are compared word by word. Windows that really repeat,
   and always occur together, are merged into a passage.
2. *Build.* A shard's passages become the patterns of one automaton, whose symbols are words.
3. *Match.* The documents are streamed through the automata, which report every occurrence.

The number of automata grows with the corpus, so matching every document against all of them would take quadratic time.
Instead, each span of a document is routed to the only automaton that can contain its phrases; see ``minimisers``.
Hashes are only used to select candidates, so the result is exact.
"""

from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from roadloom.llm.arrays import concat_ranges
from roadloom.llm.corpus import read_table
from roadloom.llm.minimisers import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    SPANS_PER_SHARD,
    SpanBucket,
    find_candidate_spans,
)
from roadloom.llm.passage_removal import build_removal_report, remove_spans

WINDOW_WORDS = 20

# The automaton takes strings, so each word in a shard is encoded as one of the million code points starting here.
_FIRST_SYMBOL_CODE_POINT = 0x10000

_OCCURRENCE_SCHEMA = f"{POSITION_SCHEMA}, end long, first_doc_key long, first_text_key long, first_start long"


def remove_repeated_phrases(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    stretches_per_shard: int = SPANS_PER_SHARD,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one. Words are split on
    ASCII whitespace and compared verbatim, and windows are evaluated on the original input. Every row is returned with
    the columns described in ``remove_spans``. Null, empty and short texts are unchanged; long texts are searched in
    full. Rows with the same id and text don't count as duplicates of each other, null ids sort last, and other columns
    are preserved. Empty input gives an empty result.
    """
    occurrences = find_phrase_occurrences(docs, window, stretches_per_shard)
    is_duplicate = struct(*POSITION_COLUMNS) != struct(
        *(col(f"first_{name}").alias(name) for name in POSITION_COLUMNS)
    )
    return remove_spans(docs, occurrences.filter(is_duplicate))


def find_phrase_occurrences(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    stretches_per_shard: int = SPANS_PER_SHARD,
) -> DataFrame:
    """Return every occurrence of each repeated phrase of at least ``window`` words, including the first.

    Each row has the document key, the word range ``[start, end)``, and the position of the phrase's first occurrence in
    the columns prefixed with ``first_``. A long passage is reported as overlapping spans.
    """
    buckets = find_candidate_spans(docs, window, stretches_per_shard).groupBy(
        "shard", "lane"
    )
    return buckets.applyInArrow(
        lambda rows: _find_bucket_occurrences(SpanBucket(rows), window),
        _OCCURRENCE_SCHEMA,
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word windows and report each document's word counts and a digest of its remaining text."""
    return build_removal_report(
        remove_repeated_phrases(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )


def _find_bucket_occurrences(bucket: SpanBucket, window: int) -> pa.Table:
    """Run each distinct span through the automaton once and apply its matches to all of its copies."""
    passage_starts, lengths = _find_repeated_passages(bucket, window)
    match_starts, passage_ids = _match_passages(bucket, passage_starts, lengths)
    later_indices, later_positions = bucket.later_places(match_starts)
    tables = []
    for matched_ids, positions in (
        (passage_ids, bucket.first_places(match_starts)),
        (passage_ids[later_indices], later_positions),
    ):
        first_positions = {
            f"first_{name}": values
            for name, values in bucket.first_places(passage_starts[matched_ids]).items()
        }
        tables.append(
            pa.table(
                positions
                | {"end": positions["start"] + lengths[matched_ids]}
                | first_positions
            )
        )
    return pa.concat_tables(tables)


def _find_repeated_passages(
    bucket: SpanBucket, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset of each repeated passage's first occurrence and its length in words.

    Adjacent windows are merged only if they always occur together, so any one window implies the whole passage.
    """
    starts = concat_ranges(bucket.bounds[:-1], np.diff(bucket.bounds) - window + 1)
    windows = sliding_window_view(bucket.words, window)[starts]
    window_bytes = pa.Array.from_buffers(
        pa.binary(windows[0].nbytes), len(windows), [None, pa.py_buffer(windows)]
    )
    window_ids = window_bytes.dictionary_encode().indices.to_numpy()
    earliest = np.flatnonzero(np.diff(np.maximum.accumulate(window_ids), prepend=-1))
    is_repeated = (
        np.bincount(window_ids, 1 + bucket.is_copied[bucket.owners[starts]]) > 1
    )

    id_by_offset = np.full(len(bucket.words), -1)
    id_by_offset[starts] = window_ids
    # Window ids are assigned in order of first occurrence, so a passage is a run of consecutive ids.
    counts = np.bincount(window_ids)
    successor_counts = np.bincount(
        window_ids, id_by_offset[starts + 1] == window_ids + 1
    )
    merge_next = (successor_counts == counts) & (
        successor_counts == np.roll(counts, -1)
    )
    first_windows = earliest[is_repeated & ~np.roll(merge_next, 1)]
    last_windows = earliest[is_repeated & ~merge_next]
    return starts[first_windows], last_windows - first_windows + window


def _match_passages(
    bucket: SpanBucket, passage_starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build an automaton from the passages, scan the spans, and return each match's offset and passage id."""
    encoded = (
        (bucket.words + _FIRST_SYMBOL_CODE_POINT)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start, end) in enumerate(
        zip(passage_starts.tolist(), (passage_starts + lengths).tolist())
    ):
        automaton.add_word(encoded[start:end], passage_id)
    automaton.make_automaton()

    matches = np.fromiter(
        chain.from_iterable(automaton.iter(encoded) if len(automaton) else ()), np.int64
    )
    ends, passage_ids = matches[::2], matches[1::2]
    starts = ends + 1 - lengths[passage_ids]
    in_same_span = bucket.owners[starts] == bucket.owners[ends]
    return starts[in_same_span], passage_ids[in_same_span]


WORDS_KEPT_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {WINDOW_WORDS - 1} FOLLOWING) AS phrase
    FROM words
), judged AS (
    SELECT *, place + {WINDOW_WORDS - 1} <= n_words
        AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS {WINDOW_WORDS - 1} PRECEDING) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
