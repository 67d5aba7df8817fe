"""Exact top-k inner product search using the three-phase uniform threshold algorithm (TPUT; Cao and Wang, 2004).

The dimensions are split into ``m`` slices, so an inner product is the sum of ``m`` *local scores*. Each slice yields
one list of local scores per query.

1. Collect and score the top entries of every list. The k-th best score is the *cutoff*, a lower bound for the top k.
2. Send the cutoff to every list. A candidate that reaches it must score at least ``cutoff / m`` in some list, so
   filtering on that uniform threshold produces no false negatives.
3. Look up the remaining local scores of the selected candidates to get their exact scores.

Queries and candidates are both partitioned into blocks of bounded size, and each task processes one pair of blocks (a
tile). A task holds all slices of its candidates, so phase 3 needs no shuffle and a cluster of similar vectors cannot
inflate shuffle volume. Cutoffs are stored with the query blocks because there may be too many to broadcast.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from roadloom.functions.columns import ColumnOrName, as_column
from roadloom.llm.batches import parse_arrow_schema
from roadloom.llm.corpus import read_table
from roadloom.operators.skew import repartition_for_fan_out
from roadloom.sources.scratch import materialize

TOP_K = 5
QUANTISATION_SCALE = 256
QUERY_STRIDE = 50
BLOCK_ROWS = 4_096

_QUERY_BATCH_SIZE = 128
_SCORE_SCHEMA = "query_id long, vec_id long, score long"
_LEAST, _GREATEST = -(2**63), 2**63 - 1


def quantise(vector: ColumnOrName, scale: int = QUANTISATION_SCALE) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null or non-finite."""
    components = as_column(vector).cast("array<double>")
    is_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = TOP_K,
    num_slices: int = 2,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its own
    id, ties go to the smaller id, and all candidates are returned if there are fewer than ``k``. Rows with a null id,
    vector or component are dropped, and duplicate ids keep their minimum vector. Shorter vectors are zero-padded, and
    scores are clamped to the int64 range. The result is empty if either input is empty.
    """
    if k < 1 or num_slices < 1:
        raise ValueError("k and the number of slices must be at least 1")
    queries = materialize(_get_valid_vectors(queries))
    # Identical vectors tie for every query, so keep only the first k, plus one in case the query is among them.
    row_num = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = materialize(
        _get_valid_vectors(candidates)
        .withColumn("place", row_num)
        .filter(col("place") <= k + 1)
    )
    block_counts = [
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    ]

    initial = _best(
        _BlockSearch(k, num_slices, _select_top_entries),
        queries,
        candidates,
        *block_counts,
    )
    cutoffs = initial.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), col("score").alias("cutoff")
    )
    with_cutoffs = queries.join(cutoffs, "vec_id", "left").withColumn(
        "cutoff", coalesce("cutoff", lit(_LEAST))
    )
    return _best(
        _BlockSearch(k, num_slices, _select_above_threshold),
        with_cutoffs,
        candidates,
        *block_counts,
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, by inner product of the quantised vectors."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding").alias("vector")
    )
    return find_top_inner_products(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_vector = when(forall("vector", lambda x: x.isNotNull()), col("vector"))
    return df.groupBy("vec_id").agg(F.min(valid_vector).alias("vector")).dropna()


def _select_top_entries(lists: np.ndarray, queries: pa.Table, k: int) -> np.ndarray:
    """Phase 1: select the top k entries of each list, plus one to allow for a self-match."""
    count = min(k + 1, lists.shape[2])
    mask = np.zeros(lists.shape, bool)
    np.put_along_axis(mask, np.argpartition(lists, -count)[..., -count:], True, axis=2)
    return mask


def _select_above_threshold(lists: np.ndarray, queries: pa.Table, k: int) -> np.ndarray:
    """Phase 2: select entries that score at least their query's cutoff divided by the number of slices."""
    cutoffs = queries["cutoff"].to_numpy()[:, None]
    return (lists >= (cutoffs // len(lists)).astype(lists.dtype)) | (cutoffs == _LEAST)


@dataclass(frozen=True)
class _BlockSearch:
    """Top-k search within one tile. ``pick`` returns a mask over scores of shape (slices, queries, candidates)."""

    k: int
    slices: int
    pick: Callable[[np.ndarray, pa.Table, int], np.ndarray]

    def in_tile(self, queries: pa.Table, candidates: pa.Table) -> list[pa.Table]:
        """Return each query's top k among the candidates selected from any of its lists."""
        ids = candidates["vec_id"].to_numpy()
        vectors = _to_matrix(candidates)
        offsets = range(0, queries.num_rows if len(ids) else 0, _QUERY_BATCH_SIZE)
        return [
            self._resolve(queries.slice(offset, _QUERY_BATCH_SIZE), ids, vectors)
            for offset in offsets
        ]

    def _resolve(
        self, queries: pa.Table, ids: np.ndarray, vectors: np.ndarray
    ) -> pa.Table:
        """Phase 3: sum the local scores of the selected candidates and keep the top k per query."""
        query_ids = queries["vec_id"].to_numpy()
        lists = self._local_scores(_to_matrix(queries), vectors)
        query_idx, vec_idx = np.nonzero(
            self.pick(lists, queries, self.k).any(axis=0) & (query_ids[:, None] != ids)
        )
        scores = (
            lists[:, query_idx, vec_idx]
            .sum(axis=0)
            .clip(_LEAST, _GREATEST)
            .astype(np.int64)
        )
        ranked = np.lexsort((ids[vec_idx], ~scores, query_idx))
        top_k = ranked[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < self.k
        ]
        return pa.table(
            {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": ids[vec_idx[top_k]],
                "score": scores[top_k],
            }
        )

    def _local_scores(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute exact per-slice scores, using doubles if no sum can lose precision and Python integers otherwise."""
        dims = min(queries.shape[1], vectors.shape[1])
        max_product = math.prod(
            max(int(mat.max(initial=0)), -int(mat.min(initial=0)))
            for mat in (queries, vectors)
        )
        dtype = float if dims * max_product < 2**53 else object
        sliced = (
            np.array_split(mat[:, :dims].astype(dtype), self.slices, axis=1)
            for mat in (queries, vectors)
        )
        return np.stack(
            [
                query_slice @ candidate_slice.T
                for query_slice, candidate_slice in zip(*sliced)
            ]
        )


def _best(
    search: _BlockSearch,
    queries: DataFrame,
    candidates: DataFrame,
    query_blocks: int,
    candidate_blocks: int,
) -> DataFrame:
    """Search every tile and merge the results into a ranked top k per query."""
    keys = ("query_block", "candidate_block")
    empty_table = parse_arrow_schema(_SCORE_SCHEMA).empty_table()
    query_groups = repartition_for_fan_out(
        _replicate_to_tiles(queries, *keys, query_blocks, candidate_blocks), *keys
    ).groupBy(*keys)
    candidate_groups = repartition_for_fan_out(
        _replicate_to_tiles(candidates, *keys[::-1], candidate_blocks, query_blocks),
        *keys,
    ).groupBy(*keys)
    scores = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: pa.concat_tables(
            [empty_table, *search.in_tile(left, right)]
        ),
        _SCORE_SCHEMA,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= search.k
    )


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    other_col: str,
    num_blocks: int,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row into a block, then replicate it once per block of the other table."""
    block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    other_block_id = explode(sequence(lit(0), lit(num_other_blocks - 1)))
    return df.select("*", block_id.alias(block_col), other_block_id.alias(other_col))


def _to_matrix(table: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


TOP_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({QUANTISATION_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= {TOP_K}
"""
