"""Resample the sources of a corpus to target weights using Poisson sampling.

A source whose target share exceeds its share of the corpus has to be upsampled, and one with a smaller target share has
to be downsampled. One step does both: each document is emitted a Poisson-distributed number of times, with its source's
sampling rate as the mean. The count is derived from a hash of the document, so rows need no numbering within their
source, a large source is spread across all tasks, and a retried task produces the same rows.

Only built-in Spark expressions are used.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    exp,
    greatest,
    length,
    lit,
    log,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from roadloom.llm.corpus import pack_rows, read_table, unpack_rows
from roadloom.operators.skew import Lookup
from roadloom.session import get_shuffle_partitions
from roadloom.sources.scratch import materialize

TEMPERATURE = 2.0

# Approximate upper bound on the amount of text that one task sorts and writes.
CHARACTERS_PER_PARTITION = 256_000_000


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size`` in characters, target ``share`` of the mixture and sampling ``rate`` of each ``source``.

    Shares are proportional to ``weights``. An unlisted source gets a zero share, and the weight of a source with no
    documents is redistributed to the others. Without weights, shares are proportional to size raised to the power of
    ``1 / temperature``, which favours small sources. The mixture is ``epochs`` times as large as the corpus.

    Null is treated as a regular source, and a null or empty text counts as one character.
    """
    if (
        not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()])
        or not temperature > 0
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, and the temperature must be positive"
        )
    text_length = greatest(length(col("text").cast("string")), lit(1))
    sizes = materialize(
        docs.groupBy(col("source").cast("string")).agg(F.sum(text_length).alias("size"))
    )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_cases = (
            when(col("source").eqNullSafe(source), float(value))
            for source, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum(weight)).first()
    if total_weight == 0:
        raise ValueError("no source of the corpus has a positive weight")
    shares = sizes.withColumn("share", weight / (total_weight or 1.0))
    return shares.withColumn(
        "rate", col("share") * float(epochs * (total_size or 0)) / col("size")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
    seed: int = 0,
    part_characters: int = CHARACTERS_PER_PARTITION,
) -> DataFrame:
    """Resample each ``source`` at its rate from ``compute_sampling_rates`` and shuffle the rows across all partitions.

    Rows keep their columns and gain a zero-based ``copy`` index and the ``shuffle_key`` they are sorted by. The result
    depends on the rows and the ``seed``, not on the input partitioning. Nulls in any column and texts of any length are
    handled like other values. Rows with the same id, source and text each get the same number of copies. Empty input
    gives an empty result.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("name")).alias("source_key")
    rates = materialize(
        compute_sampling_rates(docs, weights, temperature, epochs).select(
            source_key, "size", "rate"
        )
    )
    total_characters = rates.agg(F.sum(col("size") * col("rate"))).first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(total_characters / part_characters),
    )
    sample_hash = xxhash64(lit(seed), "doc_id", "source", "text").alias("lot")
    with_rates = Lookup(rates, "source_key").join(
        pack_rows(docs, source_key, sample_hash)
    )

    uniform = (shiftrightunsigned("lot", 12) + 0.5) / 2**52
    copies = array_repeat(lit(True), poisson_quantile(uniform, col("rate")))
    resampled = with_rates.select(
        "row", "lot", posexplode(copies).alias("copy", "is_copy")
    )
    keyed = resampled.select(
        "row", "copy", xxhash64("lot", "copy").alias("shuffle_key")
    )
    # The keys are uniform, so equal ranges give balanced partitions. A global sort would scan the corpus to find them.
    partition_id = shiftright(
        (shiftright("shuffle_key", 32) + 2**31) * num_partitions, 32
    ).cast("int")
    shuffled = keyed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
    return unpack_rows(shuffled, copy="copy", shuffle_key="shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF with the given ``mean`` exceeds ``probability``.

    Terms are kept in log space because the first one underflows a double for means of 745 and above. The sum is
    truncated ten standard deviations above the mean, where the remaining tail is below double precision.
    """

    def add_term(state: Column, count: Column) -> Column:
        total = state["total"] + exp(state["log_term"])
        log_term = state["log_term"] + log(mean / count)
        return _poisson_state(
            log_term,
            total,
            when(total <= probability, count).otherwise(state["quantile"]),
        )

    counts = sequence(lit(1), ceil(mean + 10 * sqrt(mean) + 10).cast("int"))
    quantile = aggregate(
        counts,
        _poisson_state(-mean, lit(0.0), lit(0)),
        add_term,
        lambda state: state["quantile"],
    )
    return when(mean > 0, quantile).otherwise(0)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of the documents, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def _poisson_state(log_term: Column, total: Column, quantile: Column) -> Column:
    return struct(
        log_term.cast("double").alias("log_term"),
        total.alias("total"),
        quantile.alias("quantile"),
    )
