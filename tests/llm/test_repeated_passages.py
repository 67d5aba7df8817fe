"""Test both passage deduplication methods against a brute-force sliding-window search."""

import random
from collections import Counter
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadloom.llm.minimisers import find_candidate_spans
from roadloom.llm.passage_removal import build_removal_report
from roadloom.llm.phrase_automata import (
    WORDS_KEPT_SQL,
    find_phrase_occurrences,
    remove_repeated_phrases,
    substring_dedup,
)
from roadloom.llm.suffix_arrays import remove_repeated_passages, suffix_array_dedup
from roadloom.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    preserves_extra_columns,
    generate_text,
)

METHODS = [remove_repeated_phrases, remove_repeated_passages]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def compute_expected_words(rows: list[tuple], window: int) -> dict[tuple, list[bytes]]:
    """Map each distinct row to the words that remain after removing repeated windows."""
    seen, words_by_row = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = split_words(row[1]), set()
        for start in range(len(words) - window + 1):
            phrase = b" ".join(words[start : start + window])
            if phrase in seen:
                removed_positions.update(range(start, start + window))
            seen.add(phrase)
        words_by_row[row] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return words_by_row


def make_edge_case_rows(window: int) -> list[tuple]:
    passage, full_window, short_phrase, common_phrase = (
        generate_text(*args)
        for args in enumerate([3 * window, window, window - 1, window + 5])
    )
    rng = random.Random(1)
    return [
        (5, f"{generate_text('a', 30)}\n{passage}\n\n{generate_text('b', 9)}"),
        (-3, f"  {passage} {generate_text('c', 30)}"),
        (6, passage.replace(" ", " \t\r\n\v\f")),
        (7, passage.upper()),
        (8, passage.replace(" ", " ")),
        (9, f"{full_window} één {short_phrase} 二"),
        (10, f"😀 {short_phrase} drei {full_window}"),
        (11, " ".join(["again"] * 4 * window)),
        (12, f"{generate_text('d', 7)} " * window),
        (13, None),
        (14, ""),
        (15, " \n "),
        (16, f"{generate_text('long', 90_000)} {full_window} end"),
        *[(17, generate_text("repeated row", 2 * window))] * 3,
        (18, generate_text("same id", 2 * window)),
        (18, f"other text {full_window}"),
        (None, f"no id {passage}"),
        (None, None),
        *(
            (100 + n, " ".join(rng.choices("xy", [9, 1], k=3 * window)))
            for n in range(30)
        ),
        *(
            (
                1_000 + n,
                f"{generate_text(n + 10, 12)} {common_phrase} {generate_text(-n - 1, 12)}",
            )
            for n in range(900)
        ),
        *((2**40 + n, generate_text("copied", window + 3)) for n in range(700)),
    ]


@pytest.mark.parametrize(
    ("remove", "window"),
    [(remove_repeated_phrases, 20), (remove_repeated_passages, 50)],
)
def test_removes_exactly_the_words_in_repeated_windows(spark, remove, window):
    rows = make_edge_case_rows(window)
    result_df = materialize(
        remove(
            create_documents_df(spark, rows).withColumn("before", col("text")),
            window,
            150,
        )
    )
    actual = result_df.collect()
    expected = compute_expected_words(rows, window)

    assert Counter((row.doc_id, row.before) for row in actual) == Counter(rows)
    assert preserves_extra_columns(actual)
    for row in actual:
        words, expected_words = (
            split_words(row.before),
            expected[row.doc_id, row.before],
        )
        removed_positions = {i for start, end in row.removed for i in range(start, end)}
        assert (
            split_words(row.text)
            == expected_words
            == [word for i, word in enumerate(words) if i not in removed_positions]
        )
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(expected_words),
        )
        assert row.n_removed or row.text == row.before
    assert (
        next(row.text for row in actual if row.doc_id == 5)
        == f"{generate_text('a', 30)}\n{generate_text('b', 9)}"
    )
    digests = Counter(
        (row[0], sha256(b" ".join(expected[row])).hexdigest()) for row in rows
    )
    assert (
        Counter(
            (row.doc_id, row.kept_sha256)
            for row in build_removal_report(result_df).collect()
        )
        == digests
    )


@pytest.mark.parametrize("remove", METHODS)
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(create_documents_df(spark, [])).collect() == []


def test_duplicates_and_common_phrases_do_not_cause_skew(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 15)} {generate_text('common', 16)} {generate_text(-n - 1, 15)}",
        )
        for n in range(3_000)
    ]
    rows += [(-n, generate_text("copied", 30)) for n in range(1, 3_000)]
    group_sizes_df = (
        find_candidate_spans(create_documents_df(spark, rows), 20, 200)
        .groupBy("shard", "lane")
        .count()
    )
    assert group_sizes_df.agg(F.max("count")).first()[0] < 500


def test_each_occurrence_references_first_occurrence(spark):
    phrase = generate_text("phrase", 20)
    rows = [
        (2, f"one two {phrase}"),
        (1, f"zero {phrase} more"),
        (3, generate_text("clean", 40)),
    ]
    occurrences_df = find_phrase_occurrences(create_documents_df(spark, rows)).select(
        "doc_key", "start", "end", "first_doc_key", "first_start"
    )
    assert sorted(map(tuple, occurrences_df.collect())) == [
        (1, 1, 21, 1, 1),
        (2, 2, 22, 1, 1),
    ]


def test_substring_dedup_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            substring_dedup(spark, small_dir),
            connection.sql(WORDS_KEPT_SQL).to_arrow_table(),
        )


def test_suffix_array_dedup_matches_brute_force(spark, small_dir):
    rows = (
        duckdb.read_parquet(f"{small_dir}/documents.parquet")
        .select("doc_id, text")
        .fetchall()
    )
    expected = {
        row[0]: words for row, words in compute_expected_words(rows, 50).items()
    }
    actual = suffix_array_dedup(spark, small_dir).collect()
    assert {row.doc_id: split_words(row.text) for row in actual} == expected
    assert any(row.n_removed for row in actual)


def test_separate_lookup_of_frequent_minimisers_returns_same_spans(spark):
    footer = generate_text("footer", 30)
    quotation = generate_text("quotation", 30)
    docs_df = create_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 25)} {quotation if n < 2 else footer}")
            for n in range(30)
        ],
    )
    split_lookup_spans, single_lookup_spans = (
        find_candidate_spans(docs_df, 20, group_rows=limit).collect()
        for limit in (5, 1_000)
    )
    assert sorted(split_lookup_spans) == sorted(single_lookup_spans)
    windows = [
        " ".join(passage.split()[start : start + 20])
        for passage in (footer, quotation)
        for start in range(11)
    ]
    assert all(
        any(window in row.words for row in split_lookup_spans) for window in windows
    )
