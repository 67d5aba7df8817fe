import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit, shiftleft, xxhash64

from roadloom.llm.hamming import (
    Pigeonholes,
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from roadloom.llm.simhash import (
    drop_near_duplicates,
    simhash_fingerprint,
    find_near_duplicate_groups,
)
from roadloom.sources.scratch import materialize
from tests.llm.corpora import (
    create_documents_df,
    preserves_extra_columns,
    generate_text,
)

ORIGINAL_TEXT = generate_text("original", 2_000)
ROWS = [
    *((10 + n, f"{ORIGINAL_TEXT} {generate_text(n, 4 * n)}") for n in range(25)),
    *((100 + n, generate_text(n, 40)) for n in range(40)),
    *((1_000 + n, generate_text("copied", 30)) for n in range(200)),
    (3, ORIGINAL_TEXT.upper().replace(" ", "\n\t")),
    (4, "Ärger im Büro"),
    (5, "ärger im Büro"),
    (6, None),
    (7, ""),
    (-8, " \r\n"),
    (9, generate_text("long", 60_000)),
    *[(50, "a repeated row")] * 3,
    (51, "one id"),
    (51, "with two texts"),
    (None, ORIGINAL_TEXT),
    (None, "alone without an id"),
]


def compute_reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_pairs_within_hamming_distance(
    fingerprints, distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in product(fingerprints, fingerprints)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    doc_fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in ROWS
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    groups = find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 4)
    )
    assert max(map(len, groups.values())) > 5
    docs_with_ids = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    min_ids = {
        fp: min(
            (doc_id for doc_id, doc_fp in docs_with_ids if doc_fp in groups[fp]),
            default=None,
        )
        for fp in fingerprints
    }
    return [
        (doc_id, f"{fp:016x}", min_ids[fp], groups[fp])
        for doc_id, fp in doc_fingerprints
    ]


def test_groups_match_all_pairs_search(spark, expected):
    actual = find_near_duplicate_groups(create_documents_df(spark, ROWS)).collect()
    assert Counter(map(tuple, actual)) == Counter(row[:3] for row in expected)


def test_deduplication_keeps_one_row_per_group(spark, expected):
    deduped_rows = drop_near_duplicates(create_documents_df(spark, ROWS)).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        {group: min_id for _, _, min_id, group in expected}.values()
    )
    assert all(
        (row.doc_id, row.text) in ROWS for row in deduped_rows
    ) and preserves_extra_columns(deduped_rows)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    row = (
        spark.range(1)
        .select(simhash_fingerprint(lit("Two\n WÖRDS")), xxhash64(lit("two wÖrds")))
        .first()
    )
    assert row[0] == row[1]


def generate_clustered_fingerprints() -> list[int]:
    """Generate fingerprint chains with steps near the Hamming threshold, plus a dense cluster differing by a few bits."""
    rng, fingerprints = random.Random(2), set()
    for _ in range(60):
        fp = rng.getrandbits(64)
        for _ in range(8):
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 8)))
            fingerprints.add(fp)
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(0, 64, 2), rng.randint(3, 6)))
        for _ in range(700)
    }
    return [fp - 2**63 for fp in fingerprints]


@pytest.mark.parametrize("distance", [1, 4, 6])
def test_hamming_edges_yield_same_components_as_all_pairs_search(spark, distance):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = materialize(spark.createDataFrame(zip(fingerprints), "code long"))
    edges = find_hamming_edges(
        fingerprints_df, distance, entries_per_tile=150
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, distance)
    )


def test_threshold_allocation_minimises_cost_without_false_negatives():
    costs = list(np.random.default_rng(3).random((3, 50, 5)).cumsum(axis=2))

    def compute_cost(index: int, thresholds) -> float:
        return sum(
            partition_costs[index, threshold]
            for partition_costs, threshold in zip(costs, thresholds)
            if threshold >= 0
        )

    valid_allocations = [
        thresholds
        for thresholds in product(range(-1, 5), repeat=3)
        if sum(thresholds) == 2
    ]
    for index, allocation in enumerate(allocate_thresholds(costs)):
        assert tuple(allocation) in valid_allocations
        assert compute_cost(index, allocation) == pytest.approx(
            min(compute_cost(index, thresholds) for thresholds in valid_allocations)
        )


def test_groups_correlated_bits_into_same_partition():
    bits = np.random.default_rng(4).integers(0, 2, (2_000, 64))
    bits[:, ::4] = bits[:, :1]
    bit_partitions = group_correlated_bits(bits.T @ bits / len(bits), 3)
    assert sorted(np.concatenate(bit_partitions)) == list(range(64))
    assert set(range(0, 64, 4)) <= set(bit_partitions[0])


def test_skips_low_entropy_bit_partition(spark):
    low_entropy_bits = (col("id") % 2) * (2**22 - 1)
    fingerprints_df = materialize(
        spark.range(60_000).select(
            (shiftleft(xxhash64("id"), 22) + low_entropy_bits).alias("code")
        )
    )
    pigeonholes = Pigeonholes.fit(fingerprints_df, 60_000, 4)
    thresholds = pigeonholes.thresholds(
        fingerprints_df.limit(10).toArrow()["code"].to_numpy()
    )
    assert sorted(pigeonholes.parts[0]) == list(range(22))
    assert (thresholds[:, 0] == -1).all() and (thresholds.sum(axis=1) == 2).all()
