"""Detect training documents that contain benchmark passages, allowing for word substitutions.

A *spaced seed* (Ma, Tromp and Li, 2002) hashes only the words at positions where its mask has a 1. The masks are chosen
so that at least one avoids every possible placement of the allowed substitutions. Benchmark seeds are joined to
document seeds, and each hit is verified by comparing the surrounding words.

Boilerplate such as "which of the following is true" can appear in many items and documents, which skews the join.
Instead of being joined to all those items, its seeds are extended to every set of matching words that forms an overlap.

Hits are joined to a *class*: the set of items that share a seed context or an extended seed. A membership table stores
each distinct class once, and a document's matched items are the members of its distinct classes.

The corpus is scanned once and its texts are not shuffled. A size-capped Bloom filter drops seeds that can't be in the
benchmark. An oversized benchmark lets more false positives through to the join but doesn't change the result.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from roadloom.functions.columns import evaluate_once, single_bit_mask, sum_of
from roadloom.llm.arrays import hash_skipgrams
from roadloom.llm.batches import Columns, map_text_batches
from roadloom.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    document_key_columns,
    select_keyed_texts,
    pack_rows,
    read_table,
    sanitize_text,
    unpack_rows,
)
from roadloom.llm.words import Words
from roadloom.operators.skew import Lookup, join_with_fan_out, split_skewed_groups
from roadloom.sources.scratch import materialize

# Each mask selects six words. At least one matches in any 13-word window with three substitutions.
SEED_MASKS = ("111111", "11010111", "111001011", "1101100011", "1110000000111")

# Seeds with more distinct benchmark contexts than this are skewed, and expand into a few hundred extended seeds.
CROWDED_CONTEXTS = 200

# Classes larger than this are not expanded per document when only item counts are needed.
LARGE_CLASS = 200

# Approximate Bloom filter bits per seed, capped at 32 MB in total. Each seed sets one bit per shift.
_BLOOM_BITS_PER_SEED = 64
_MAX_BLOOM_BITS = 1 << 28
_BLOOM_SHIFTS = (0, 12, 24, 36)

_SEED_SCHEMA = (
    "seed long, mask long, context array<long>, start long, end long, n_words long"
)


@dataclass(frozen=True)
class MatchConfig:
    """Overlap criteria: ``window`` consecutive words with at most ``substitutions`` mismatches.

    Case and punctuation are ignored. Positions past either end of a text count as mismatches, so short items tolerate
    fewer substitutions, or none. Items shorter than ``min_item_words`` are not evidence of leakage and are never
    matched. Mask sets that could miss an overlap are rejected.
    """

    window: int = 13
    substitutions: int = 3
    min_item_words: int = 8
    masks: tuple[str, ...] = SEED_MASKS

    def __post_init__(self) -> None:
        if (
            not all(
                set(mask) <= {"0", "1"} and mask[0] == mask[-1] == "1"
                for mask in self.masks
            )
            or self.window > 31
        ):
            raise ValueError(
                "masks consist of 0 and 1 and begin and end with 1, and a window has at most 31 words"
            )
        cases = [
            (self.window, replaced)
            for replaced in combinations(range(self.window), self.substitutions)
        ]
        for length, replaced in [*cases, (self.min_item_words, ())]:
            alignments = (
                (offsets, shift)
                for offsets in self.offsets
                for shift in range(length - offsets[-1])
            )
            if all(
                any(pos - shift in offsets for pos in replaced)
                for offsets, shift in alignments
            ):
                raise ValueError(
                    f"no mask fits into {length} words of which those at {replaced} are replaced"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The word offsets selected by each mask."""
        return [
            [pos for pos, digit in enumerate(mask) if digit == "1"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    def completions(self, offsets: list[int]) -> list[int]:
        """Return a bitmask for every set of matching positions that forms an overlap containing the seed."""
        seed = {self.reach + offset for offset in offsets}
        min_matches = self.window - self.substitutions
        bitmasks = set()
        short_items = (
            (n_words, 0) for n_words in range(self.min_item_words, min_matches)
        )
        windows = (
            (self.window, substitutions)
            for substitutions in range(self.substitutions + 1)
        )
        for length, substitutions in [*windows, *short_items]:
            for start in range(max(seed) + 1 - length, self.reach + 1):
                positions = set(range(start, start + length))
                for replaced in combinations(positions - seed, substitutions):
                    bitmasks.add(
                        sum(1 << pos for pos in positions.difference(replaced))
                    )
        return sorted(bitmasks)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    crowded_contexts: int = CROWDED_CONTEXTS,
) -> DataFrame:
    """Return one row per document key and ``benchmark`` ``item_id`` whose ``text`` values overlap.

    ``start`` and ``end`` (exclusive) give the document's character span covering the overlaps, and ``matched`` is the
    number of matching words in the best window. Items with a null id are identified by text and get one row each.
    """
    overlaps, members = _find_class_overlaps(docs, benchmark, config, crowded_contexts)
    item_overlaps = _merge_overlaps(
        join_with_fan_out(materialize(overlaps), members, "class_id"), "item"
    )
    return item_overlaps.select(
        *DOCUMENT_KEY, "item.item_id", "start", "end", "matched"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag, the overlapping item count ``n_items``, and ``first_item_id`` to every row.

    Null and empty texts never match, and long texts are not truncated. Duplicate rows get the same result. Items are
    deduplicated by id, or by text if the id is null. Documents with a null id are matched like any other, and other
    columns are preserved. An empty benchmark flags nothing, and an empty corpus gives an empty result.
    """
    item_counts = materialize(
        _count_matched_items(
            *_find_class_overlaps(docs, benchmark, config, CROWDED_CONTEXTS)
        )
    )
    flagged = Lookup(item_counts, *DOCUMENT_KEY).join(
        pack_rows(docs, *document_key_columns()), "left"
    )
    n_items = coalesce("n_items", lit(0))
    return unpack_rows(
        flagged,
        contaminated=n_items > 0,
        n_items=n_items,
        first_item_id="first_item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the rest unchanged."""
    overlaps, _ = _find_class_overlaps(docs, benchmark, config, CROWDED_CONTEXTS)
    contaminated_keys = materialize(overlaps.select(DOCUMENT_KEY).distinct())
    return unpack_rows(
        Lookup(contaminated_keys, *DOCUMENT_KEY).join(
            pack_rows(docs, *document_key_columns()), "left_anti"
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document shares 10 of 13 consecutive words with a benchmark item."""
    flagged = flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "n_items", "first_item_id")


def _find_class_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, crowded_contexts: int
) -> tuple[DataFrame, DataFrame]:
    """Return overlaps (one row per document and ``class_id``) and members (one row per class and ``item``)."""
    context = ["seed", "mask", "item_context", "needed"]
    benchmark_seeds, members = _assign_set_ids(
        _extract_benchmark_seeds(benchmark, config), context, "item", "class_id"
    )
    bloom_filter = _build_bloom_filter(benchmark_seeds)
    schema = f"{DOCUMENT_KEY_SCHEMA}, {_SEED_SCHEMA}"
    hits = map_text_batches(
        select_keyed_texts(docs),
        lambda batch: _extract_seeds(batch, config, padding=1, sift=bloom_filter),
        schema,
    )
    hits = materialize(hits)

    regular_seeds, skewed_seeds = split_skewed_groups(
        benchmark_seeds, ["seed"], crowded_contexts
    )
    candidates = Lookup(regular_seeds, "seed", "mask").join(hits)
    candidates = candidates.select(
        "*", evaluate_once(equal=_word_match_mask(config.reach + config.window))
    )
    overlaps = candidates.withColumn("matched", _max_window_matches(config)).filter(
        col("matched") >= col("needed")
    )
    overlaps = overlaps.select(*DOCUMENT_KEY, "class_id", "start", "end", "matched")
    if skewed_seeds is None:
        return _merge_overlaps(overlaps, "class_id"), members

    long_seeds = _extend_seeds(
        join_with_fan_out(skewed_seeds, members, "class_id"), "item_context", config
    )
    valid_seeds = long_seeds.filter(bit_count("places") >= col("needed"))
    long_classes, long_members = _assign_set_ids(
        valid_seeds, ["long_seed"], "item", "class_id"
    )
    probes = _extend_seeds(
        Lookup(skewed_seeds.select("seed").distinct(), "seed").join(hits),
        "context",
        config,
    )
    probes = probes.select(
        *DOCUMENT_KEY, "long_seed", "start", "end", bit_count("places").alias("matched")
    )
    overlaps = overlaps.union(
        Lookup(long_classes, "long_seed").join(probes).select(overlaps.columns)
    )
    return _merge_overlaps(overlaps, "class_id"), members.union(long_members).distinct()


def _extract_benchmark_seeds(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Extract seeds from each sufficiently long ``item``, with the number of matches ``needed`` for an overlap."""
    text_key = when(isnull("item_id"), xxhash64(sanitize_text())).otherwise(0)
    items = benchmark.select(
        col("item_id").cast("long"),
        text_key.alias("text_key"),
        sanitize_text().alias("text"),
    )
    schema = f"item_id long, text_key long, {_SEED_SCHEMA}"
    seeds = map_text_batches(
        items, lambda batch: _extract_seeds(batch, config, padding=0), schema
    )
    return seeds.filter(col("n_words") >= config.min_item_words).select(
        "seed",
        "mask",
        col("context").alias("item_context"),
        least("n_words", lit(config.window - config.substitutions)).alias("needed"),
        struct("item_id", "text_key").alias("item"),
    )


def _assign_set_ids(
    df: DataFrame, keys: list[str], member_col: str, id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return a mapping from ``keys`` to the id of their member set, and a membership table for the distinct sets.

    An id combines the set's ``size`` with an incrementally aggregated 128-bit hash, so no task holds a whole set.
    """
    df = materialize(df.select(*keys, member_col).distinct())
    hash_aggs = (
        bit_xor(hash_col).alias(name)
        for name, hash_col in _hash128_columns(col(member_col)).items()
    )
    set_ids = materialize(
        df.groupBy(keys).agg(struct(count("*").alias("size"), *hash_aggs).alias(id_col))
    )
    return set_ids, Lookup(set_ids.dropDuplicates([id_col]), *keys).join(df).select(
        id_col, member_col
    )


def _merge_overlaps(overlaps: DataFrame, group_col: str) -> DataFrame:
    """Aggregate overlaps by document and ``group_col``, keeping the overall span and the highest match count."""
    by_pair = overlaps.groupBy(*DOCUMENT_KEY, group_col)
    return by_pair.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.max("matched").alias("matched"),
    )


def _count_matched_items(overlaps: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each document's distinct item count ``n_items`` and ``first_item_id`` across all its classes.

    Large classes are expanded once per distinct combination rather than once per document. Each document then adds
    only the items from its small classes that the combination doesn't cover.
    """
    overlaps = materialize(overlaps.select(*DOCUMENT_KEY, "class_id"))
    members = materialize(members)
    aggs = [count("*").alias("n_items"), F.min("item.item_id").alias("first_item_id")]
    is_large = col("class_id.size") > LARGE_CLASS
    small_class_items = (
        Lookup(members.filter(~is_large), "class_id")
        .join(overlaps)
        .select(*DOCUMENT_KEY, "item")
        .distinct()
    )
    if overlaps.filter(is_large).isEmpty():
        return small_class_items.groupBy(DOCUMENT_KEY).agg(*aggs)

    class_set_ids, classes = _assign_set_ids(
        overlaps.filter(is_large), DOCUMENT_KEY, "class_id", "mix_id"
    )
    large_class_items = materialize(
        join_with_fan_out(classes, members.filter(is_large), "class_id")
        .select("mix_id", "item")
        .distinct()
    )
    extra_items = Lookup(large_class_items, "mix_id", "item").join(
        small_class_items.join(class_set_ids, DOCUMENT_KEY, "left"), "left_anti"
    )
    counts = (
        Lookup(large_class_items.groupBy("mix_id").agg(*aggs), "mix_id")
        .join(class_set_ids)
        .drop("mix_id")
    )
    by_document = counts.unionByName(
        extra_items.groupBy(DOCUMENT_KEY).agg(*aggs)
    ).groupBy(DOCUMENT_KEY)
    return by_document.agg(
        F.sum("n_items").alias("n_items"), F.min("first_item_id").alias("first_item_id")
    )


def _extend_seeds(seeds: DataFrame, context: str, config: MatchConfig) -> DataFrame:
    """Explode each seed into one row per completion bitmask ``places``, hashing its words into ``long_seed``."""
    completions = array(
        *(
            lit(np.array(config.completions(offsets), np.int64))
            for offsets in config.offsets
        )
    )
    positions = range(config.reach + config.window)
    words = (
        when(bit_get("places", lit(pos)) == 1, col(context)[pos]) for pos in positions
    )
    exploded = seeds.withColumn("places", explode(completions[col("mask")]))
    hash_cols = _hash128_columns(col("seed"), col("places"), *words)
    return exploded.withColumn(
        "long_seed",
        struct(*(hash_col.alias(name) for name, hash_col in hash_cols.items())),
    )


def _hash128_columns(*cols: Column) -> dict[str, Column]:
    """Return the ``low`` and ``high`` halves of a 128-bit hash of ``cols``."""
    return {name: xxhash64(lit(name), *cols) for name in ("low", "high")}


def _extract_seeds(
    batch: pa.RecordBatch,
    config: MatchConfig,
    padding: int,
    sift: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Columns:
    """Extract seeds and the hashes of their context words, optionally filtering the seeds with ``sift``.

    Context positions outside the text are filled with ``padding``.
    """
    words = Words.normalised(batch["text"].to_pylist())
    hashes, results = words.hashes(), []
    for mask_id, offsets in enumerate(config.offsets):
        seeds = hash_skipgrams(hashes, offsets).view(np.int64)
        first_idx = sift(seeds) if sift else np.arange(len(seeds))
        first_idx = first_idx[
            words.owners[first_idx] == words.owners[first_idx + offsets[-1]]
        ]
        results.append(
            (
                seeds[first_idx],
                np.full_like(first_idx, mask_id),
                first_idx,
                first_idx + offsets[-1],
            )
        )
    seeds, mask_ids, first_idx, last_idx = map(np.concatenate, zip(*results))

    row_idx = words.owners[first_idx]
    context_idx = first_idx[:, None] + np.arange(-config.reach, config.window)
    in_text = (context_idx >= words.bounds[row_idx, None]) & (
        context_idx < words.bounds[row_idx + 1, None]
    )
    contexts = np.where(in_text, hashes.view(np.int64)[context_idx * in_text], padding)
    return {
        name: batch[name].take(row_idx) for name in batch.column_names if name != "text"
    } | {
        "seed": seeds,
        "mask": mask_ids,
        "context": pa.ListArray.from_arrays(
            np.arange(len(seeds) + 1) * context_idx.shape[1], contexts.ravel()
        ),
        "start": words.starts[first_idx] - words.text_starts[row_idx],
        "end": words.ends[last_idx] - words.text_starts[row_idx],
        "n_words": np.diff(words.bounds)[row_idx],
    }


def _build_bloom_filter(
    benchmark_seeds: DataFrame,
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of ``benchmark_seeds`` and return a function that applies it on executors.

    The function returns the indices of all matching seeds, plus a few false positives.
    """
    n_bits = min(
        _MAX_BLOOM_BITS,
        2 ** math.ceil(math.log2(_BLOOM_BITS_PER_SEED * (benchmark_seeds.count() + 1))),
    )
    slots = explode(
        array(
            *(
                shiftright("seed", shift).bitwiseAND(n_bits - 1)
                for shift in _BLOOM_SHIFTS
            )
        )
    )
    by_cell = benchmark_seeds.select(slots.alias("slot")).groupBy(
        shiftright("slot", 6).alias("cell")
    )
    nonzero_cells = by_cell.agg(
        bit_or(single_bit_mask(col("slot") % 64)).alias("bits")
    ).toArrow()
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    broadcast_bitset = benchmark_seeds.sparkSession.sparkContext.broadcast(bitset)

    def is_bit_set(seeds: np.ndarray, shift: int) -> np.ndarray:
        slots = seeds >> shift & (n_bits - 1)
        return (broadcast_bitset.value.take(slots >> 6) >> (slots & 63) & 1).astype(
            bool
        )

    def filter_seeds(seeds: np.ndarray) -> np.ndarray:
        candidate_idx = np.flatnonzero(is_bit_set(seeds, _BLOOM_SHIFTS[0]))
        for shift in _BLOOM_SHIFTS[1:]:
            candidate_idx = candidate_idx[is_bit_set(seeds[candidate_idx], shift)]
        return candidate_idx

    return filter_seeds


def _max_window_matches(config: MatchConfig) -> Column:
    """Return the highest number of ``equal`` bits set in any window that contains the whole seed."""
    seed_end = config.reach + lit([len(mask) for mask in config.masks])[col("mask")]
    counts = []
    for start in range(config.reach + 1):
        window_bits = col("equal").bitwiseAND((2**config.window - 1) << start)
        counts.append(when(seed_end <= start + config.window, bit_count(window_bits)))
    return greatest(lit(0), *counts)


def _word_match_mask(length: int) -> Column:
    """Return a bitmask of the positions where the document and item contexts have the same word."""
    matches = (col("context")[pos] == col("item_context")[pos] for pos in range(length))
    return sum_of(
        shiftleft(is_match.cast("long"), pos) for pos, is_match in enumerate(matches)
    )
