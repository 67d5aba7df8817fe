"""Run vectorized code in Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough that the arrays derived from one batch fit in the CPU cache.
BATCH_TEXT_BYTES = 1 << 18

# Fixed per-row overhead, so that batches of empty texts are also bounded.
_ROW_BYTES = 256

Columns = Mapping[str, np.ndarray | pa.Array | list]
Batches = Iterable[pa.RecordBatch]


def split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``BATCH_TEXT_BYTES`` of ``text``. Individual texts are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        starts = np.flatnonzero(
            np.diff(cumulative_bytes // BATCH_TEXT_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which yields the columns of ``schema`` keyed by name."""
    arrow_schema = parse_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each size-bounded batch to any number of rows of ``schema``. Requires a ``text`` column."""
    return map_partitions(df, lambda batches: map(func, split_batches(batches)), schema)


def apply_text_udf(
    func: Callable[[pa.RecordBatch], Columns], schema: str, **inputs: Column
) -> Column:
    """Compute a struct of ``schema`` per row from size-bounded batches of ``inputs``, which must include ``text``."""
    arrow_schema = parse_arrow_schema(schema)
    names = list(inputs)

    def compute(*arrays: pa.Array) -> pa.Array:
        slices = split_batches([pa.record_batch(list(arrays), names=names)])
        results = [
            pa.record_batch(func(batch), schema=arrow_schema).to_struct_array()
            for batch in slices
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on a struct field.
    return arrow_udf(compute, schema).asNondeterministic()(*inputs.values())


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the counts returned by ``func`` over all batches. Only one array of ``shape`` is collected to the driver."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        total = sum(map(func, batches), np.zeros(shape, np.int64)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield {"slot": nonzero_indices, "amount": total[nonzero_indices]}

    partial_sums = map_partitions(df, sum_partition, "slot long, amount long")
    sums = partial_sums.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    result = np.zeros(shape, np.int64)
    result.flat[sums["slot"].to_numpy()] = sums["amount"].to_numpy()
    return result


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield a partition's rows as dicts, converting only a few hundred to Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, for formats that must be read or written record by record."""
    arrow_schema = parse_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffer_size += _ROW_BYTES + sum(
                len(value) for value in row.values() if isinstance(value, (str, bytes))
            )
            if buffer_size >= 8 * BATCH_TEXT_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def parse_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string such as ``"id long, text string"`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))
