import math
import random

import duckdb
import pytest

from roadloom.llm.top_k import (
    TOP_INNER_PRODUCTS_SQL,
    nearest_embeddings,
    quantise,
    find_top_inner_products,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import create_documents_df

SCHEMA = "vec_id long, vector array<long>"


def compute_reference_top_k(rows: list[tuple], k: int) -> list[tuple]:
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vec_id is not None and vector is not None and None not in vector
    ]
    vectors = dict(sorted(valid_rows, reverse=True))
    results = []
    for query_id, query in sorted(vectors.items()):
        products = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        ranked = sorted(
            (-min(max(product, -(2**63)), 2**63 - 1), vec_id)
            for vec_id, product in products.items()
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(5)
    return [
        *((n, [rng.randint(-3, 3) for _ in range(7)]) for n in range(-20, 200)),
        *((300 + n, [3, 3, 3, 3, -3, 0, 1]) for n in range(100)),
        (500, [0] * 7),
        (501, []),
        (502, [5]),
        (503, [1] * 40),
        (504, None),
        (505, [1, None]),
        (None, [9] * 7),
        (506, [2] * 7),
        (506, [2] * 7),
        (506, [1] * 7),
    ]


LARGE_MAGNITUDE_ROWS = [
    (1, [2**40, 1]),
    (2, [2**20, 1]),
    (3, [2**20, 2]),
    (4, [2**40, 0]),
    (5, [-(2**40), 0]),
    (6, [-(2**41), 0]),
]


@pytest.mark.parametrize(
    ("rows", "k", "slices"),
    [
        (make_edge_case_rows(), 5, 2),
        (make_edge_case_rows(), 1, 9),
        (LARGE_MAGNITUDE_ROWS, 4, 2),
        ([(1, [1]), (2, [-2]), (3, [3])], 5, 2),
        ([], 5, 2),
    ],
    ids=[
        "ties",
        "more slices than dimensions",
        "huge components",
        "fewer than k",
        "empty",
    ],
)
def test_top_k_matches_brute_force(spark, rows, k, slices):
    vectors_df = create_documents_df(spark, rows, SCHEMA)
    assert collect_sorted_rows(
        find_top_inner_products(vectors_df, vectors_df, k, slices, block_rows=60)
    ) == compute_reference_top_k(rows, k)


def test_only_finite_vectors_are_quantised(spark):
    vectors = [
        [0.5, -0.001, 0.0039],
        [],
        None,
        [1.0, None],
        [math.nan],
        [1.0, -math.inf],
    ]
    actual = (
        spark.createDataFrame(zip(vectors), "v array<float>")
        .select(quantise("v"))
        .collect()
    )
    assert [row[0] for row in actual] == [[128, -1, 0], [], None, None, None, None]


def test_nearest_embeddings_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_rows(
            nearest_embeddings(spark, small_dir),
            connection.sql(TOP_INNER_PRODUCTS_SQL).to_arrow_table(),
        )
