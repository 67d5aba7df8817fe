"""Group potentially duplicate text spans by minimiser, without shuffling every window of words.

The *minimiser* of a window is its word n-gram with the smallest hash. It depends only on the window's content, so
identical windows have the same minimiser, and adjacent windows usually share one. A *span* is the text covered by the
consecutive windows that share a minimiser. Every window belongs to exactly one span, and a span whose minimiser occurs
only once in the corpus can't contain a duplicate.

Spans are hash-partitioned by minimiser into small *shards*, so all copies of a window land in the same shard. Identical
spans within a batch are merged into one row before the shuffle. Two kinds of skew are handled. If a minimiser occurs in
hundreds of distinct contexts, each of its windows becomes a separate span, partitioned by its own hash. If duplicates
still make a shard too large, it is salted into buckets identified by ``lane``, and the first occurrence of every
distinct span is replicated to each bucket.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from roadloom.functions.columns import single_bit_mask
from roadloom.llm.arrays import hash_skipgrams, concat_ranges
from roadloom.llm.batches import Columns, map_text_batches
from roadloom.llm.corpus import DOCUMENT_KEY, DOCUMENT_KEY_SCHEMA, select_keyed_texts
from roadloom.llm.words import Words
from roadloom.operators.skew import GROUP_ROWS, Lookup
from roadloom.sources.scratch import materialize

SPANS_PER_SHARD = 2_000

# This many elements in a row's ``further`` array take about as much space as one extra row.
_NUMBERS_PER_ROW = 32

# The start position of a span. Sorting by these columns gives corpus order.
POSITION_COLUMNS = [*DOCUMENT_KEY, "start"]
POSITION_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start long"


def find_candidate_spans(
    docs: DataFrame,
    window: int,
    spans_per_shard: int = SPANS_PER_SHARD,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Return all spans that may contain ``window`` consecutive words duplicated anywhere in ``docs``.

    The columns are ``POSITION_COLUMNS``, ``words`` (joined by spaces), ``lead`` (the minimiser's word offset),
    ``further`` (other positions of the same span, three numbers each), ``shard`` and ``lane``. A bucket that contains a
    window also contains that window's first occurrence in the corpus. ``is_copied`` flags a span that has duplicates,
    which may all be in other buckets.
    """
    if window < 2:
        raise ValueError(f"a window needs at least two words, not {window}")
    splitter = _SpanSplitter(window)
    texts = select_keyed_texts(docs)
    minimisers = materialize(
        map_text_batches(
            texts,
            splitter.minimisers,
            f"{DOCUMENT_KEY_SCHEMA}, minimiser long, variant byte",
        )
    )
    by_document = _filter_repeated_minimisers(minimisers, group_rows).groupBy(
        DOCUMENT_KEY
    )
    candidates = by_document.agg(
        collect_set("minimiser").alias("recurring"),
        collect_set(when(col("is_crowded"), col("minimiser"))).alias("crowded"),
    )
    schema = (
        f"{POSITION_SCHEMA}, words string, lead long, further array<long>, route long"
    )
    spans = map_text_batches(
        texts.join(materialize(candidates), DOCUMENT_KEY), splitter.stretches, schema
    )
    return _assign_span_buckets(materialize(spans), spans_per_shard)


class SpanBucket:
    """The distinct spans of one bucket, held within a task and ordered by first occurrence in the corpus.

    ``words`` is a flat array of their dictionary-encoded words. Span ``i`` occupies the offsets from ``bounds[i]`` up
    to ``bounds[i + 1]``.
    """

    def __init__(self, rows: pa.Table):
        extra_positions = (
            pc.list_flatten(rows["further"])
            .to_numpy()
            .reshape(-1, len(POSITION_COLUMNS))
        )
        positions = np.hstack(
            [[rows[name].to_numpy() for name in POSITION_COLUMNS], extra_positions.T]
        )
        row_ids = np.arange(rows.num_rows)
        extra_counts = pc.list_value_length(rows["further"]).to_numpy() // len(
            POSITION_COLUMNS
        )
        source_rows = np.concatenate([row_ids, np.repeat(row_ids, extra_counts)])
        order = np.lexsort(positions[::-1])
        row_order = order[order < rows.num_rows]
        spans = rows["words"].take(row_order).combine_chunks().dictionary_encode()
        row_span_ids = spans.indices.to_numpy()[np.argsort(row_order)]
        span_ids = row_span_ids[source_rows[order]]
        # Deduplicate positions: they can repeat due to duplicate rows or the first occurrence replicated to each bucket.
        is_distinct = np.append(True, np.diff(positions[:, order]).any(axis=0))
        span_order = order[is_distinct][
            np.argsort(span_ids[is_distinct], kind="stable")
        ]
        self._places = positions[:, span_order]
        self._copies = np.bincount(span_ids[is_distinct])
        self._earliest = np.cumsum(self._copies) - self._copies
        self.leads = rows["lead"].to_numpy()[source_rows[span_order[self._earliest]]]
        self.is_copied = (self._copies > 1) | (
            np.bincount(row_span_ids, rows["is_copied"].to_numpy()) > 0
        )

        word_lists = pc.split_pattern(spans.dictionary, " ")
        self.words = word_lists.flatten().dictionary_encode().indices.to_numpy()
        self.bounds = word_lists.offsets.to_numpy().astype(np.int64)
        self.owners = np.repeat(np.arange(len(word_lists)), np.diff(self.bounds))

    def first_places(self, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Return ``POSITION_COLUMNS`` for the words at ``offsets`` in the first occurrences of their spans."""
        return self._placed(self._earliest[self.owners[offsets]], offsets)

    def later_places(
        self, offsets: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the index into ``offsets`` and the ``POSITION_COLUMNS`` for every later occurrence of those words."""
        span_ids = self.owners[offsets]
        indices = np.repeat(np.arange(len(offsets)), self._copies[span_ids] - 1)
        return indices, self._placed(
            concat_ranges(self._earliest[span_ids] + 1, self._copies[span_ids] - 1),
            offsets[indices],
        )

    def _placed(
        self, occurrences: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        positions = dict(zip(POSITION_COLUMNS, self._places[:, occurrences]))
        return positions | {
            "start": positions["start"] + offsets - self.bounds[self.owners[offsets]]
        }


@dataclass(frozen=True)
class _SpanSplitter:
    """Splits a batch of texts into spans."""

    window: int

    @property
    def run_length(self) -> int:
        """The minimiser length in words. Longer n-grams repeat less often by chance; shorter ones give fewer spans."""
        return math.ceil(0.4 * self.window)

    def minimisers(self, batch: pa.RecordBatch) -> Columns:
        """Return each span's minimiser and six bits of its content hash."""
        words = Words.verbatim(batch["text"].to_pylist())
        ngram_hashes = hash_skipgrams(words.hashes(), range(self.run_length))
        span_starts, window_counts, minimiser_offsets = self._cut(words, ngram_hashes)
        variants = (
            self._content_hashes(ngram_hashes, span_starts, window_counts) >> 58
        ).astype(np.int8)
        columns = {
            "minimiser": ngram_hashes[minimiser_offsets].view(np.int64),
            "variant": variants,
        }
        return {
            name: batch[name].take(words.owners[span_starts]) for name in DOCUMENT_KEY
        } | columns

    def stretches(self, batch: pa.RecordBatch) -> Columns:
        """Return the spans of ``recurring`` minimisers, with one span per window for skewed (``crowded``) ones."""
        words = Words.verbatim(batch["text"].to_pylist())
        ngram_hashes = hash_skipgrams(words.hashes(), range(self.run_length))
        span_starts, window_counts, minimiser_offsets = self._cut(words, ngram_hashes)
        minimisers = ngram_hashes[minimiser_offsets].view(np.int64)
        is_skewed = np.isin(minimisers, batch["crowded"].flatten().to_numpy())
        is_unsplit = (
            np.isin(minimisers, batch["recurring"].flatten().to_numpy()) & ~is_skewed
        )
        window_starts = concat_ranges(span_starts[is_skewed], window_counts[is_skewed])
        window_hashes = self._content_hashes(ngram_hashes, window_starts, 1).view(
            np.int64
        )

        starts = np.concatenate([span_starts[is_unsplit], window_starts])
        lengths = (
            np.concatenate([window_counts[is_unsplit], np.ones_like(window_starts)])
            + self.window
            - 1
        )
        row_ids = words.owners[starts]
        positions = np.stack(
            [
                *(batch[name].to_numpy()[row_ids] for name in DOCUMENT_KEY),
                starts - words.bounds[row_ids],
            ]
        )
        columns = {
            "words": pa.array(words.phrases(starts, lengths), pa.large_string()),
            "lead": np.concatenate([minimiser_offsets[is_unsplit], window_starts])
            - starts,
            "route": np.concatenate([minimisers[is_unsplit], window_hashes]),
        }
        return _merge_duplicate_spans(positions, columns)

    def _content_hashes(
        self,
        ngram_hashes: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray | int,
    ) -> np.ndarray:
        """Hash each span by summing its n-gram hashes."""
        sums = np.cumsum(ngram_hashes)
        return (
            sums[starts + window_counts - 1 + self.window - self.run_length]
            - sums[starts]
            + ngram_hashes[starts]
        )

    def _cut(
        self, words: Words, ngram_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and minimiser offset of each span."""
        starts = words.window_starts(self.window)
        minimiser_offsets = _sliding_argmin(
            ngram_hashes, self.window - self.run_length + 1
        )[starts]
        boundaries = np.flatnonzero(np.diff(minimiser_offsets, prepend=-1))
        return (
            starts[boundaries],
            np.diff(boundaries, append=len(starts)),
            minimiser_offsets[boundaries],
        )


def _filter_repeated_minimisers(minimisers: DataFrame, group_rows: int) -> DataFrame:
    """Keep the rows whose ``minimiser`` occurs more than once, and add the ``is_crowded`` skew flag.

    Hot keys with more than ``group_rows`` rows are looked up separately, since a plain join would send each to one task.
    """
    # Spans hash into 64 variants, and it takes about 300 distinct spans to cover them all.
    is_skewed = bit_or(single_bit_mask("variant")) == -1
    counts = minimisers.groupBy("minimiser").agg(
        count("*").alias("copies"), is_skewed.alias("is_crowded")
    )
    repeated = materialize(counts.filter(col("copies") > 1))
    hot_keys = Lookup(repeated.filter(col("copies") > group_rows), "minimiser")
    return hot_keys.join(minimisers).unionByName(
        hot_keys.join(minimisers, "left_anti").join(repeated, "minimiser")
    )


def _merge_duplicate_spans(positions: np.ndarray, columns: Columns) -> Columns:
    """Deduplicate spans by ``words``, keeping the earliest and collecting the other positions in ``further``."""
    span_ids = columns["words"].dictionary_encode().indices.to_numpy()
    order = np.lexsort([*positions[::-1], span_ids])
    is_earliest = np.diff(span_ids[order], prepend=-1) > 0
    list_offsets = np.concatenate([[0], np.cumsum(np.bincount(span_ids) - 1)]) * len(
        POSITION_COLUMNS
    )
    extra_positions = pa.ListArray.from_arrays(
        list_offsets, positions[:, order[~is_earliest]].T.ravel()
    )
    all_columns = dict(zip(POSITION_COLUMNS, positions)) | columns
    return {
        name: values.take(order[is_earliest]) for name, values in all_columns.items()
    } | {"further": extra_positions}


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing the upper 32 bits. Ties go to the leftmost."""
    index_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).astype(np.int64)


def _assign_span_buckets(spans: DataFrame, spans_per_shard: int) -> DataFrame:
    num_shards = max(1, math.ceil(spans.count() / spans_per_shard))
    spans = spans.withColumn("shard", pmod(xxhash64("route"), lit(num_shards))).drop(
        "route"
    )
    shard_size = F.sum(1 + size("further") / _NUMBERS_PER_ROW)
    salt_counts = spans.groupBy("shard").agg(
        ceil(shard_size / (2 * spans_per_shard)).alias("lanes")
    )
    skewed_shards = Lookup(salt_counts.filter(col("lanes") > 1), "shard")
    # Salting with the partition id spreads even duplicate rows and, unlike a random salt, is stable across task retries.
    salt = pmod(
        xxhash64(*POSITION_COLUMNS, spark_partition_id()), coalesce("lanes", lit(1))
    ).alias("lane")
    salted = skewed_shards.join(spans, "left").select(
        *spans.columns, lit(False).alias("is_copied"), salt
    )

    by_span = skewed_shards.join(spans).groupBy("shard", "lanes", "words", "lead")
    has_duplicates = (F.sum(1 + size("further")) > 1).alias("is_copied")
    earliest = by_span.agg(
        F.min(struct(*POSITION_COLUMNS)).alias("place"), has_duplicates
    ).withColumn("further", array())
    all_salts = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    return salted.unionByName(
        earliest.select(
            "place.*", "words", "lead", "further", "shard", "is_copied", all_salts
        )
    )
