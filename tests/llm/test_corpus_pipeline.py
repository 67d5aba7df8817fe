from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from roadloom.sources.scratch import materialize
from tests.llm.corpora import (
    create_documents_df,
    preserves_extra_columns,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text("passage", 60)
LEAK = generate_text("leak", 15)
ORIGINAL = generate_text("original", 5_000)
CLEAN_DOCUMENTS = {n: generate_text(n, 50) for n in range(100, 200)} | {
    None: generate_text("no id", 50),
    200: generate_text("long", 60_000),
}
EDGE_CASE_DOCUMENTS = {
    1: None,
    2: "",
    3: "1234 5678 $$$",
    4: ORIGINAL,
    5: ORIGINAL,
    6: f"{ORIGINAL.upper()} mine",
    7: f"{generate_text('first', 200)} {PASSAGE}",
    8: f"{PASSAGE}\n{generate_text('second', 200)}",
    9: PASSAGE,
    10: f"{generate_text('third', 40)} {LEAK}",
}


def write_corpus(spark, corpus_dir, rows) -> str:
    create_documents_df(spark, rows, SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> dict[str, list]:
    """Return the input rows and each stage's output rows, keyed by stage name."""
    documents = [
        *CLEAN_DOCUMENTS.items(),
        *EDGE_CASE_DOCUMENTS.items(),
        (100, CLEAN_DOCUMENTS[100]),
    ]
    rows = [
        (n, text, n and "xx", n and "ab"[n % 4 == 0], n and text and len(text) or None)
        for n, text in documents
    ]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_each_filter_drops_only_expected_documents(after):
    id_counts = [Counter(row.doc_id for row in rows) for rows in after.values()][:-1]
    dropped_ids = [
        sorted((previous - current).elements())
        for previous, current in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids == [[1, 2, 3], [5, 6, 100], [9], [10]]


def test_removes_only_later_occurrence_of_passage(after):
    changed_rows = [
        row for row in after["benchmark_decontamination"] if row not in after["input"]
    ]
    expected_text = generate_text("second", 200)
    assert [(row.doc_id, row.text, row.n_chars) for row in changed_rows] == [
        (8, expected_text, len(expected_text))
    ]


def test_filters_preserve_columns_and_mixture_resamples_filtered_rows(after):
    *stage_rows, mixture_rows = after.values()
    assert len({tuple(rows[0].asDict()) for rows in stage_rows}) == 1
    assert {row[:-2] for row in mixture_rows} < set(map(tuple, stage_rows[-1]))
    assert max(row.copy for row in mixture_rows) > 0 and preserves_extra_columns(
        mixture_rows
    )


def test_empty_corpus_returns_empty_mixture(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [])).collect() == []
