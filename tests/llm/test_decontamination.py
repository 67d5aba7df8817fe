import random
import re
from collections import Counter

import pytest

from roadloom.llm import decontamination
from roadloom.llm.decontamination import (
    CROWDED_CONTEXTS,
    MatchConfig,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.corpora import (
    create_documents_df,
    preserves_extra_columns,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (n, generate_text(f"item {n}", length))
    for n, length in enumerate([40, 25, 13, 12, 10, 8, 7])
]


def count_max_window_matches(doc_text: str, item_text: str) -> int:
    """Return the maximum number of matching words in any 13-word window, across all alignments."""
    doc_words, item_words = (
        re.findall(r"\w+", text.lower()) for text in (doc_text, item_text)
    )
    max_matches = 0
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + i < len(doc_words) and doc_words[offset + i] == word
            for i, word in enumerate(item_words)
        ]
        max_matches = max(
            max_matches,
            *(sum(matches[start : start + 13]) for start in range(len(item_words))),
        )
    return max_matches


@pytest.mark.parametrize(
    "crowded_contexts", [CROWDED_CONTEXTS, 0.5], ids=["paired", "every seed lengthened"]
)
def test_overlaps_match_brute_force_alignment(spark, crowded_contexts):
    """Leaked items are deliberately corrupted by replacing up to half of their words."""
    rng, rows = random.Random(6), []
    for n in range(280):
        words = [
            word if rng.random() > n % 5 / 8 else "other"
            for word in BENCHMARK_ITEMS[n % 7][1].split()
        ]
        rows.append(
            (
                n,
                " ".join(
                    [
                        generate_text(n, n % 3 * 5),
                        *words[n % 2 :],
                        generate_text(-n, n % 4 * 3),
                    ]
                ),
            )
        )
    scores = {
        (n, item_id): count_max_window_matches(text, item)
        for n, text in rows
        for item_id, item in BENCHMARK_ITEMS[:-1]
    }
    expected = {
        pair: score
        for pair, score in scores.items()
        if score >= min(10, len(BENCHMARK_ITEMS[pair[1]][1].split()))
    }

    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_documents_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    overlaps = find_benchmark_overlaps(
        docs_df, benchmark_df, crowded_contexts=crowded_contexts
    ).collect()
    assert {(row.doc_key, row.item_id): row.matched for row in overlaps} == expected
    assert {8, 10, 11, 12, 13} == set(expected.values()) and 9 in scores.values()


def test_overlaps_with_frequent_phrases_match_all_pairs_search(spark):
    """Eight shared words alone are below the overlap threshold; eleven are above it."""
    phrases = [generate_text("stock", 8), generate_text("longer stock", 11)]
    items = [
        (n or None, f"{phrases[n % 2]} {generate_text(f'question {n}', 6)}")
        for n in range(2 * CROWDED_CONTEXTS + 20)
    ]
    rows = [
        (n, " ".join([*items[7 * n][1].split()[: 8 + n % 7], generate_text(n, 4)]))
        for n in range(42)
    ]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_documents_df(spark, items, ITEM_SCHEMA)

    overlaps = set(find_benchmark_overlaps(docs_df, benchmark_df).collect())
    assert overlaps == set(
        find_benchmark_overlaps(
            docs_df, benchmark_df, crowded_contexts=len(items)
        ).collect()
    )
    first_item_ids = {
        n: min((row.item_id for row in overlaps if row.doc_key == n), default=None)
        for n, _ in rows
    }
    assert first_item_ids == {
        n: next(
            (i for i, item in items if count_max_window_matches(text, item) >= 10), None
        )
        for n, text in rows
    }
    assert {None, 1, 14} <= set(first_item_ids.values())

    item_counts = {
        row.doc_id: row.n_items
        for row in flag_contamination(docs_df, benchmark_df).collect()
    }
    assert item_counts == {
        n: sum(count_max_window_matches(text, item) >= 10 for _, item in items)
        for n, text in rows
    }
    assert item_counts[3] == 210


@pytest.mark.parametrize(
    ("crowded_contexts", "large_class"), [(CROWDED_CONTEXTS, 200), (2, 2)]
)
def test_reports_and_counts_all_items_sharing_a_passage(
    spark, monkeypatch, crowded_contexts, large_class
):
    """The questions are synthetic, and some of their leaked copies are deliberately corrupted."""
    monkeypatch.setattr(decontamination, "CROWDED_CONTEXTS", crowded_contexts)
    monkeypatch.setattr(decontamination, "LARGE_CLASS", large_class)
    context = generate_text("context", 20)
    template = generate_text("template", 11)
    items = [
        (n, f"{[context, template][n % 2]} {generate_text(f'question {n}', 6)}")
        for n in range(8)
    ]
    items += [
        (8, " ".join(context.split()[3:17])),
        (9, " ".join(context.split()[5:13])),
        (10, items[0][1]),
    ]
    items += [
        (None, f"{template} {generate_text(f'unnamed {n}', 4)}") for n in range(2)
    ] + [(11, generate_text("apart", 15))]
    texts = [text for _, text in items] + [
        f"{context} {template} {items[-1][1]}",
        generate_text("clean", 20),
    ]
    texts += [
        " ".join(word if i % 6 else "other" for i, word in enumerate(text.split()))
        for text in texts
    ]
    scores = (
        (n, i, count_max_window_matches(text, item), len(item.split()))
        for n, text in enumerate(texts)
        for i, item in items
    )
    expected = [
        (doc_id, item_id, score)
        for doc_id, item_id, score, length in scores
        if score >= min(10, length)
    ]

    docs_df = create_documents_df(spark, list(enumerate(texts)))
    benchmark_df = create_documents_df(spark, items, ITEM_SCHEMA)
    overlaps = find_benchmark_overlaps(
        docs_df, benchmark_df, crowded_contexts=crowded_contexts
    ).collect()
    assert Counter(
        (row.doc_key, row.item_id, row.matched) for row in overlaps
    ) == Counter(expected)
    for row in flag_contamination(docs_df, benchmark_df).collect():
        item_ids = [item_id for doc_id, item_id, _ in expected if doc_id == row.doc_id]
        assert (row.n_items, row.first_item_id) == (
            len(item_ids),
            min(set(item_ids) - {None}, default=None),
        )


def test_span_uses_character_offsets_in_original_text(spark):
    leak = BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\n")
    text = f"😀 Größe: {leak}? Nothing else."
    overlap = find_benchmark_overlaps(
        create_documents_df(spark, [(1, text)]),
        create_documents_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
    ).first()
    assert text[overlap.start : overlap.end] == leak


def test_flags_and_drops_contaminated_edge_case_rows(spark):
    cjk_text = "山川木水火土金日月星雨雪風雲"
    first_item = BENCHMARK_ITEMS[0][1]
    second_item = BENCHMARK_ITEMS[1][1]
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0],
        (20, None),
        (21, ""),
        (None, generate_text("unnamed", 15)),
        (22, cjk_text),
        (23, first_item),
    ]
    cases = [
        (1, f"{second_item} and {first_item}", 3, 0),
        *[(2, second_item, 1, 1)] * 2,
        (2, "the same id, but clean", 0, None),
        (3, f"{generate_text('long', 90_000)} {second_item}", 1, 1),
        (4, generate_text("unnamed", 15), 1, None),
        (5, f"問題{cjk_text}答", 1, 22),
        (6, " ".join(first_item.split()[:7]), 0, None),
        (7, " ".join(first_item.split()[7:14]), 0, None),
        (8, None, 0, None),
        (9, "", 0, None),
        (None, first_item, 2, 0),
        (None, "clean without an id", 0, None),
    ]
    docs_df = create_documents_df(spark, [case[:2] for case in cases]).coalesce(1)
    benchmark_df = create_documents_df(spark, items, ITEM_SCHEMA)
    flagged_rows = flag_contamination(docs_df, benchmark_df).collect()
    clean_rows = drop_contaminated(docs_df, benchmark_df).collect()
    assert [
        (row.doc_id, row.text, row.n_items, row.first_item_id) for row in flagged_rows
    ] == cases
    assert [tuple(row) for row in clean_rows] == [
        row[:-3] for row in flagged_rows if not row.contaminated
    ]
    assert preserves_extra_columns(flagged_rows)


def test_empty_inputs_have_no_overlaps(spark):
    assert (
        not flag_contamination(
            create_documents_df(spark, BENCHMARK_ITEMS),
            create_documents_df(spark, [], ITEM_SCHEMA),
        )
        .first()
        .contaminated
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, []),
            create_documents_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA),
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "settings", [{"substitutions": 4}, {"masks": ("111111",)}, {"min_item_words": 5}]
)
def test_rejects_masks_that_could_miss_overlaps(settings):
    with pytest.raises(ValueError, match="no mask fits"):
        MatchConfig(**settings)
