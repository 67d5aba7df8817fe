"""Hamming similarity self-join for 64-bit codes, using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into ``m`` parts, each with a threshold of at least -1. If the thresholds sum to ``d - m + 1``, any two
codes within distance ``d`` are within the threshold in at least one part. No such allocation misses an edge, so each
code can use its cheapest one: a low threshold, or -1 to skip the part, wherever many other codes have similar bits.
Correlated bits are grouped into the same part, which concentrates the skew in a few parts and keeps the others
selective.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from roadloom.llm.arrays import concat_ranges
from roadloom.llm.batches import Batches, Columns, map_partitions, sum_over_batches
from roadloom.operators.skew import Lookup, repartition_for_fan_out
from roadloom.sources.scratch import materialize

CODE_BITS = 64
ENTRIES_PER_TILE = 4_000

# Ratio of a tile's probe capacity to its index entry capacity.
_PROBES_PER_ENTRY = 25

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 50

# Maximum subpart width in bits. Codes are counted per subpart to bound the histogram size.
_SUBPART_BITS = 11

_CODE_BATCH_SIZE = 1_024
_CANDIDATE_BATCH_SIZE = 500_000


def find_hamming_edges(
    codes: DataFrame, max_distance: int, entries_per_tile: int = ENTRIES_PER_TILE
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all pairs within ``max_distance``.

    ``codes`` should be a materialized table of distinct ``code`` values. Each task reduces its pairs to a spanning
    forest, so a dense cluster produces about as many edges as it has members.
    """
    if not 0 <= max_distance < CODE_BITS:
        raise ValueError(
            f"the distance must be from 0 to {CODE_BITS - 1} bits, not {max_distance}"
        )
    n_codes = codes.count()
    partitioner = Pigeonholes.fit(codes, n_codes, max_distance)
    schema = "key long, code long, is_probe boolean"
    keyed_df = map_partitions(
        repartition_for_fan_out(codes, "code"), partitioner.entries_and_probes, schema
    )
    n_shards = max(
        1, math.ceil(2 * n_codes * len(partitioner.parts) / entries_per_tile)
    )
    keyed_df = materialize(keyed_df).withColumn(
        "shard", pmod(xxhash64("key"), lit(n_shards))
    )
    tiles = _tile_skewed_shards(keyed_df, entries_per_tile).groupBy(
        "shard", "block", "lane"
    )
    return tiles.applyInArrow(
        lambda tile: _verify_candidates(tile, max_distance), "node long, other long"
    )


@dataclass(frozen=True)
class Pigeonholes:
    """A partitioning of bit positions into ``parts``, with statistics on the code distribution in each.

    ``neighbours[part][subpart][value, distance]`` is the fraction of codes whose subpart is at that Hamming distance
    from the value.
    """

    count: int
    max_distance: int
    parts: list[np.ndarray]
    neighbours: list[list[np.ndarray]]

    @classmethod
    def fit(cls, codes: DataFrame, n_codes: int, max_distance: int) -> "Pigeonholes":
        """Group correlated bits and build the subpart histograms, using one pass over ``codes`` for each step."""
        cooccurrence = sum_over_batches(
            codes, _count_bit_cooccurrences, (CODE_BITS, CODE_BITS)
        ) / max(n_codes, 1)
        parts = group_correlated_bits(
            cooccurrence, _choose_num_parts(n_codes, max_distance)
        )
        subparts = [subpart for part in parts for subpart in _split_into_subparts(part)]

        def build_histograms(batch: pa.RecordBatch) -> np.ndarray:
            bits = _unpack_bits(batch["code"].to_numpy())
            return np.stack(
                [
                    np.bincount(_pack_bits(bits, subpart), minlength=1 << _SUBPART_BITS)
                    for subpart in subparts
                ]
            )

        histograms = iter(
            sum_over_batches(
                codes, build_histograms, (len(subparts), 1 << _SUBPART_BITS)
            )
            / max(n_codes, 1)
        )
        neighbours = [
            [
                _sum_by_distance(next(histograms), max_distance)
                for _ in _split_into_subparts(part)
            ]
            for part in parts
        ]
        return cls(n_codes, max_distance, parts, neighbours)

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Return the thresholds per code and part that minimise the estimated probe and verification cost."""
        bits, costs = _unpack_bits(codes), []
        for part, tables in zip(self.parts, self.neighbours):
            # Assume the subparts are independent, so their distance distributions can be convolved.
            pmf = np.eye(1, self.max_distance + 1)
            for subpart, table in zip(_split_into_subparts(part), tables):
                subpart_pmf = table[_pack_bits(bits, subpart)]
                pmf = np.stack(
                    [
                        (pmf[:, : d + 1] * subpart_pmf[:, d::-1]).sum(1)
                        for d in range(subpart_pmf.shape[1])
                    ],
                    1,
                )
            n_probes = np.array(
                [
                    _hamming_ball_size(len(part), radius)
                    for radius in range(self.max_distance + 1)
                ]
            )
            costs.append(self.count * pmf.cumsum(axis=1) + _PROBE_COST * n_probes)
        return allocate_thresholds(costs)

    def entries_and_probes(self, batches: Batches) -> Iterator[Columns]:
        """Yield an index entry for each code and part, plus a probe for every key within its threshold."""
        for batch in batches:
            for start in range(0, batch.num_rows, _CODE_BATCH_SIZE):
                codes = batch["code"].slice(start, _CODE_BATCH_SIZE).to_numpy()
                for part_id, (part, radii) in enumerate(
                    zip(self.parts, self.thresholds(codes).T)
                ):
                    keys = part_id << 32 | _pack_bits(_unpack_bits(codes), part)
                    yield {
                        "key": keys,
                        "code": codes,
                        "is_probe": np.zeros(len(codes), bool),
                    }
                    for radius in np.unique(radii[radii >= 0]):
                        probe_keys = keys[radii == radius, None] ^ _hamming_ball_masks(
                            len(part), radius
                        )
                        probe_codes = np.repeat(
                            codes[radii == radius], probe_keys.shape[1]
                        )
                        yield {
                            "key": probe_keys.ravel(),
                            "code": probe_codes,
                            "is_probe": np.ones(len(probe_codes), bool),
                        }


def group_correlated_bits(cooccurrence: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Greedily split the bits into ``n_groups`` evenly sized groups of correlated bits.

    ``cooccurrence`` holds the fraction of codes in which each pair of bits is set. A group starts with the unassigned
    bit most correlated with the other unassigned bits, then repeatedly adds the bit most correlated with the group.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    correlations = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    unassigned, groups = list(range(CODE_BITS)), []
    for slots in np.array_split(np.arange(CODE_BITS), n_groups):
        group = []
        for _ in slots:
            group.append(
                unassigned.pop(
                    correlations[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost threshold allocation by dynamic programming.

    ``costs[part][code, threshold]`` covers thresholds up to the maximum distance. A part with threshold ``t`` uses
    ``t + 1`` units of a ``distance + 1`` budget, and a part with no units costs nothing.
    """
    n_codes, budget = costs[0].shape
    min_costs = np.full((n_codes, budget + 1), np.inf)
    min_costs[:, 0] = 0
    choices = []
    for part_costs in costs:
        cost_by_units = np.pad(part_costs, ((0, 0), (1, 0)))
        options = [
            min_costs[:, used::-1] + cost_by_units[:, : used + 1]
            for used in range(budget + 1)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)

    remaining = np.full(n_codes, budget)
    thresholds = []
    for choice in reversed(choices):
        allocated = choice[np.arange(n_codes), remaining]
        thresholds.append(allocated - 1)
        remaining -= allocated
    return np.stack(thresholds[::-1], axis=1)


def _choose_num_parts(n_codes: int, max_distance: int) -> int:
    """Choose the cheapest number of parts for uniformly distributed codes. Larger inputs get fewer, wider parts.

    The number stays below the point where exact part matches would suffice, since candidates would then grow
    quadratically even on small inputs.
    """

    def estimate_cost(n_parts: int) -> float:
        width = CODE_BITS // n_parts
        n_probes = sum(
            _hamming_ball_size(width, len(units) - 1)
            for units in np.array_split(range(max_distance + 1), n_parts)
        )
        return n_probes * (_PROBE_COST + n_codes / 2**width)

    return min(range(2, max(2, max_distance // 2 + 1) + 1), key=estimate_cost)


def _tile_skewed_shards(df: DataFrame, entries_per_tile: int) -> DataFrame:
    """Salt skewed shards by ``block`` (entries) and ``lane`` (probes), replicating rows to cover every combination."""
    is_probe = col("is_probe")
    salt_counts = df.groupBy("shard").agg(
        ceil(count_if(~is_probe) / entries_per_tile).alias("blocks"),
        ceil(count_if(is_probe) / (_PROBES_PER_ENTRY * entries_per_tile)).alias(
            "lanes"
        ),
    )
    skewed_shards = Lookup(
        materialize(salt_counts.filter(greatest("blocks", "lanes") > 1)), "shard"
    )
    n_blocks = greatest("blocks", lit(1))
    n_lanes = greatest("lanes", lit(1))
    salt = pmod(xxhash64("code"), when(is_probe, n_lanes).otherwise(n_blocks))
    replica_id = explode(
        sequence(lit(0), when(is_probe, n_blocks).otherwise(n_lanes) - 1)
    )
    replicated = skewed_shards.join(df, "left").select(
        *df.columns, salt.alias("own"), replica_id.alias("each")
    )
    block, lane = (
        when(is_probe, col(a)).otherwise(col(b))
        for a, b in (("each", "own"), ("own", "each"))
    )
    return replicated.select(*df.columns, block.alias("block"), lane.alias("lane"))


def _verify_candidates(tile: pa.Table, max_distance: int) -> pa.Table:
    """Join probes to index entries on ``key`` and return a spanning forest of the pairs within ``max_distance``."""
    tile = tile.sort_by("key")
    keys = tile["key"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    codes, nodes = np.unique(tile["code"].to_numpy(), return_inverse=True)
    entry_nodes = nodes[~is_probe]
    probe_nodes = nodes[is_probe]
    starts, ends = (
        np.searchsorted(keys[~is_probe], keys[is_probe], side)
        for side in ("left", "right")
    )
    counts = ends - starts
    roots = np.arange(len(codes))
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(counts) // _CANDIDATE_BATCH_SIZE)) + 1
    )
    for chunk in np.split(np.arange(len(probe_nodes)), split_points):
        src = np.repeat(probe_nodes[chunk], counts[chunk])
        dst = entry_nodes[concat_ranges(starts[chunk], counts[chunk])]
        is_match = (
            np.bitwise_count((codes[src] ^ codes[dst]).view(np.uint64)) <= max_distance
        )
        roots = _union_components(roots, src[is_match], dst[is_match])
    has_parent = roots != np.arange(len(codes))
    return pa.table({"node": codes[has_parent], "other": codes[roots[has_parent]]})


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _unpack_bits(codes: np.ndarray) -> np.ndarray:
    return codes[:, None] >> np.arange(CODE_BITS) & 1


def _count_bit_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
    bits = _unpack_bits(batch["code"].to_numpy()).astype(float)
    return (bits.T @ bits).astype(np.int64)


def _pack_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _split_into_subparts(part: np.ndarray) -> list[np.ndarray]:
    return np.array_split(part, math.ceil(len(part) / _SUBPART_BITS))


def _sum_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Sum the histogram bins at each Hamming distance from each value, processing one bit at a time."""
    table = np.pad(histogram[:, None], ((0, 0), (0, max_distance)))
    for bit in range(_SUBPART_BITS):
        table[:, 1:] += table[np.arange(len(histogram)) ^ (1 << bit), :-1]
    return table


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _hamming_ball_masks(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    bit_masks = [1 << bit for bit in range(width)]
    return np.array(
        [
            sum(subset)
            for distance in range(radius + 1)
            for subset in combinations(bit_masks, distance)
        ]
    )
