"""Remove word spans from documents. Shared by the Aho-Corasick and suffix array deduplication methods."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    regexp_replace,
    replace,
    sha2,
    struct,
    trim,
    when,
)

from roadloom.llm.arrays import find_consecutive_runs
from roadloom.llm.batches import Columns, apply_text_udf
from roadloom.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    pack_rows,
    sanitize_text,
    unpack_rows,
)
from roadloom.llm.words import Words
from roadloom.sources.scratch import materialize

_REMOVAL_SCHEMA = "rest string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"

# ASCII whitespace other than the space character.
_CONTROL_WHITESPACE = "\t\n\v\f\r"


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the zero-based word ranges ``[start, end)`` in ``spans`` from the documents with matching keys.

    Every row is returned with the remaining ``text``, the original ``n_words``, ``n_removed``, and the ``removed``
    spans, with overlapping or adjacent spans merged. Whitespace in the remaining text is preserved, and texts without
    spans, including nulls, are unchanged.
    """
    by_document = spans.groupBy(DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    with_spans = pack_rows(docs, *document_key_columns()).join(
        materialize(by_document), DOCUMENT_KEY, "left"
    )
    cleaned = with_spans.select(
        "row",
        apply_text_udf(
            _cut, _REMOVAL_SCHEMA, text=sanitize_text("row.text"), spans=col("spans")
        ).alias("cut"),
    )
    text = coalesce("cut.rest", "row.text")
    return unpack_rows(
        cleaned,
        text=text,
        n_words="cut.n_words",
        n_removed="cut.n_removed",
        removed="cut.removed",
    )


def build_removal_report(cleaned: DataFrame) -> DataFrame:
    """Summarise ``remove_spans`` output as word counts and the SHA-256 of the kept words joined by single spaces."""
    normalised = reduce(
        lambda text, character: replace(text, lit(character), lit(" ")),
        _CONTROL_WHITESPACE,
        sanitize_text(),
    )
    # A regex is far more expensive than a substring check, and few texts need it.
    collapsed = when(
        col("text").contains("  "), regexp_replace("text", "  +", " ")
    ).otherwise(col("text"))
    digest = sha2(trim(collapsed), 256).alias("kept_sha256")
    return cleaned.withColumn("text", normalised).select(
        "doc_id", "n_words", "n_removed", digest
    )


def _cut(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].to_pylist()
    words = Words.verbatim(texts)
    spans = batch["spans"].flatten()
    doc_offsets = np.repeat(
        words.bounds[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            doc_offsets + spans.field(bound).to_numpy(), minlength=len(words.starts) + 1
        )
        for bound in ("start", "end")
    )
    removed_offsets = np.flatnonzero(np.cumsum(start_counts - end_counts))
    row_ids = words.owners[removed_offsets]

    removed = [[] for _ in texts]
    for run_start, length in zip(*find_consecutive_runs(removed_offsets + row_ids)):
        start = removed_offsets[run_start] - words.bounds[row_ids[run_start]]
        removed[row_ids[run_start]].append((start, start + length))
    return {
        "rest": [
            _remove_text_spans(texts[row], words, row, row_spans) if row_spans else None
            for row, row_spans in enumerate(removed)
        ],
        "n_words": np.diff(words.bounds),
        "n_removed": np.bincount(row_ids, minlength=len(texts)),
        "removed": removed,
    }


def _remove_text_spans(
    text: str, words: Words, row: int, spans: list[tuple[int, int]]
) -> str:
    """Remove each span and its trailing whitespace, plus its leading whitespace if the span ends the text."""
    starts = (
        words.starts[words.bounds[row] : words.bounds[row + 1]] - words.text_starts[row]
    )
    bounds = [0, *np.append(starts, len(text))[np.ravel(spans)], len(text)]
    remaining = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        remaining.rstrip(" " + _CONTROL_WHITESPACE)
        if spans[-1][1] == len(starts)
        else remaining
    )
