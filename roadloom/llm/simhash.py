"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

The texts are read once, after which only 64-bit fingerprints are shuffled. Fingerprints are deduplicated before the
search, so exact duplicates add nothing to its cost. ``hamming`` finds edges between the distinct fingerprints, and the
groups are the connected components of that graph.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, lpad, min_by, struct

from roadloom.functions.columns import ColumnOrName
from roadloom.llm.batches import Columns, apply_text_udf
from roadloom.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    pack_rows,
    read_table,
    sanitize_text,
    unpack_rows,
)
from roadloom.llm.hamming import CODE_BITS, find_hamming_edges
from roadloom.operators.graph import connected_components
from roadloom.operators.skew import Lookup
from roadloom.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Matches the seed of Spark's built-in xxhash64, so shingle hashes can be reproduced in SQL.
_SEED = 42

_EDGES_PER_TASK = 100_000


def simhash_fingerprint(
    text: ColumnOrName, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes, counting repeats.

    Words are split on ASCII whitespace, and A to Z are lowercased. A shingle is ``shingle_words`` words joined by
    spaces, or all words if the text has fewer. A null text, or one without words, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words),
        "code long",
        text=sanitize_text(text).cast("binary"),
    )["code"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, its hexadecimal ``fingerprint``, and its group's smallest id as ``component_id``.

    Documents are in the same group if a path of fingerprints connects them with a Hamming distance of at most
    ``max_distance`` per step. Null and empty texts form a regular group, and long texts are hashed in full. Duplicate
    rows are all returned, a group with only null ids gets a null ``component_id``, and other columns are ignored. Empty
    input gives an empty result.
    """
    hex_code = lower(lpad(F.hex("code"), CODE_BITS // 4, "0"))
    grouped = _with_canonical_documents(docs, shingle_words, max_distance)
    return grouped.select(
        "document.doc_id",
        hex_code.alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per ``find_near_duplicate_groups`` group: the one with the smallest ``doc_id``.

    Null ids sort last. Ties between rows with the same id are broken arbitrarily but deterministically.
    """
    canonical = _with_canonical_documents(docs, shingle_words, max_distance).filter(
        col("document") == col("leader")
    )
    canonical = materialize(
        canonical.select("leader.*")
        .groupBy(DOCUMENT_KEY)
        .agg((count("*") > 1).alias("is_repeated"))
    )
    canonical_rows = pack_rows(docs, *document_key_columns()).join(
        canonical, DOCUMENT_KEY
    )
    if canonical.filter("is_repeated").isEmpty():
        return unpack_rows(canonical_rows)
    first_row = min_by("row", col("row").cast("string")).alias("row")
    deduplicated = (
        canonical_rows.filter("is_repeated").groupBy(DOCUMENT_KEY).agg(first_row)
    )
    return unpack_rows(
        canonical_rows.filter("NOT is_repeated")
        .select("row")
        .union(deduplicated.select("row"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fingerprint and near-duplicate group of every document."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def _with_canonical_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint (``code``), key and id (``document``), and canonical document (``leader``)."""
    document = struct(*document_key_columns(), "doc_id").alias("document")
    fingerprints = materialize(
        docs.select(document, simhash_fingerprint("text", shingle_words).alias("code"))
    )
    distinct_codes = materialize(
        fingerprints.groupBy("code").agg(F.min("document").alias("first"))
    )
    components = connected_components(
        find_hamming_edges(distinct_codes.select("code"), max_distance), _EDGES_PER_TASK
    )
    members = distinct_codes.join(
        components.withColumnRenamed("node", "code"), "code", "left"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "code"))
    )
    canonical = materialize(
        members.groupBy("component").agg(F.min("first").alias("leader"))
    )
    canonical_by_code = materialize(
        Lookup(canonical, "component").join(members).select("code", "leader")
    )
    return Lookup(canonical_by_code, "code").join(fingerprints)


def _compute_fingerprints(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    majority_bits = np.empty((batch.num_rows, CODE_BITS), bool)
    for row, text in enumerate(batch["text"].to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, CODE_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return {"code": np.packbits(majority_bits).view(np.int64)}
