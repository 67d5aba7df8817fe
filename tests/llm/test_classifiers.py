"""Tests for toxicity classification and language identification, evaluated on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, lit

from roadloom.llm.corpus import read_table, get_training_split
from roadloom.llm.language_id import fit_language_model, language_predictions
from roadloom.llm.toxicity import TrainingConfig, fit_toxicity_model, toxicity_scores
from tests.llm.corpora import (
    create_documents_df,
    preserves_extra_columns,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"
LANGUAGE_SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {
    "aa": "tak mol sun",
    "bb": "kat lom nus",
    "cc": "жи ша ко",
    "dd": "山 川 木 水",
}


def test_detects_toxic_documents_in_held_out_set(spark, large_dir):
    scores = toxicity_scores(spark, large_dir)
    assert scores.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    labelled = scores.filter("held_out").join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    positive_rates = dict(labelled.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.02


def generate_comment(n: int) -> str:
    """Generate a comment. Every fourth has the synthetic insult "grak ... zub"; the rest have both words far apart."""
    before = generate_text(f"before {n}", 10)
    between = f"w{n}" if n % 4 == 0 else generate_text(n, 8)
    after = generate_text(f"after {n}", 10)
    return f"{before} Grak, {between} zub! {after}"


def test_learns_sparse_skip_gram_model_from_edge_case_labels(spark):
    rows = [
        *((n, generate_comment(n)) for n in range(600)),
        (0, generate_comment(0)),
        (600, None),
        (601, ""),
        (None, "no id"),
    ]
    label_rows = [
        *((n, int(n % 4 == 0)) for n in range(600)),
        (0, 0),
        (1, None),
        (600, 0),
        (None, 1),
        (999, 1),
    ]
    docs = create_documents_df(spark, rows)
    labels = create_documents_df(spark, label_rows, LABEL_SCHEMA)
    config = TrainingConfig(shard_characters=40_000)
    model, repartitioned_model = (
        fit_toxicity_model(df, labels, config) for df in (docs, docs.repartition(5))
    )
    np.testing.assert_array_equal(model.weights, repartitioned_model.weights)
    assert 1 < len(model.features) < 100

    unseen_rows = [
        *((n, generate_comment(n)) for n in range(1_000, 1_040)),
        (1, None),
        (3, ""),
        (3, ""),
        (None, "grak"),
    ]
    unseen_rows.append((4, f"{'fine ' * 100_000}grak you zub"))
    scored = model.score(
        create_documents_df(spark, unseen_rows).withColumn("SCORE", lit("stale"))
    ).collect()
    assert [row.predicted for row in scored] == [
        int(n is not None and n % 4 == 0) for n, _ in unseen_rows
    ]
    assert all(0 <= row.score <= 1 for row in scored) and preserves_extra_columns(
        scored
    )


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity_model(
        create_documents_df(spark, []), create_documents_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        model.score(create_documents_df(spark, [(1, "anything")])).first().predicted
        == 0
    )
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_identifies_languages_in_held_out_set(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    rows = (
        language_predictions(spark, medium_dir)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == docs.count() == len(held_out) + get_training_split(docs).count()
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (n, generate_text(n, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    rows += [rows[0], (None, None, "aa"), (1, "123", "digits"), (2, "unlabelled", None)]
    return fit_language_model(create_documents_df(spark, rows, LANGUAGE_SCHEMA))


def test_prediction_uses_letter_order_and_full_text(spark, languages):
    cases = [
        (generate_text("new", 6, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    cases += [
        cases[0],
        (None, "und"),
        ("", "und"),
        ("12 + 3 = 15!", "und"),
        ("́", "und"),
    ]
    cases.append(
        (
            f"{generate_text(1, 5_000, SYLLABLES['aa'])} {generate_text(2, 60_000, SYLLABLES['bb'])}",
            "bb",
        )
    )
    predictions = languages.predict(
        create_documents_df(
            spark, [(None, text, "wrong") for text, _ in cases], LANGUAGE_SCHEMA
        )
    ).collect()
    assert languages.languages == tuple(SYLLABLES)
    assert [row.lang_pred for row in predictions] == [lang for _, lang in cases]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") for row in predictions
    ) and preserves_extra_columns(predictions)


def test_unrecognised_documents_are_rejected(spark, languages):
    texts = [
        generate_text(1, 9, SYLLABLES["cc"]),
        "%%% 404",
        None,
        generate_text(4, 50, "αβ γδ εζ"),
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    assert languages.keep_recognised(docs, min_score=0.1).collect() == docs.take(1)


def test_unseen_language_with_shared_alphabet_is_rejected(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    model = fit_language_model(get_training_split(docs).filter("lang <> 'fr'"))
    high_quality_docs = docs.join(
        read_table(spark, medium_dir, "labels").filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    known = high_quality_docs.filter("lang <> 'fr'")
    unknown = high_quality_docs.filter("lang = 'fr' AND n_chars > 500")
    assert model.keep_recognised(known).count() == known.count()
    # A few French documents pass the filter because half of their text is in a known language.
    assert model.keep_recognised(unknown).count() < 0.05 * unknown.count()


def test_heavy_duplication_and_short_text_do_not_cause_rejection(spark):
    texts = [*(generate_text(n, 5 * 3 ** (n % 6)) for n in range(60)), "Qwx."]
    # Duplicates of a synthetic error page outnumber the other texts in its language ten to one.
    rows = [
        (n, text, "xx")
        for n, text in enumerate([*texts, *["Gateway is busy, try again. " * 20] * 600])
    ]
    docs = create_documents_df(spark, rows, LANGUAGE_SCHEMA)
    assert fit_language_model(docs).keep_recognised(docs).count() == len(rows)


def test_language_ties_are_broken_alphabetically(spark):
    docs = create_documents_df(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")], LANGUAGE_SCHEMA
    )
    assert [
        row.lang_pred for row in fit_language_model(docs).predict(docs).collect()
    ] == ["yy", "yy"]


def test_empty_training_set_predicts_undetermined_language(spark, languages):
    empty_docs = create_documents_df(spark, [], LANGUAGE_SCHEMA)
    docs = create_documents_df(spark, [(1, "words")])
    model = fit_language_model(empty_docs)
    assert (
        model.predict(docs).first().lang_pred == "und"
        and model.keep_recognised(docs).count() == 1
    )
    assert languages.predict(empty_docs).collect() == []
