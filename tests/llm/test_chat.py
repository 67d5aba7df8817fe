"""Tests for chat formatting. All turns, including the adversarial ones, are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadloom.llm.chat import compute_conversation_digests, format_conversations
from roadloom.llm.chat_grammar import INSTRUCTION_TEMPLATE, ChatTemplate, Turn
from roadloom.sources.scratch import materialize
from tests.llm.corpora import create_documents_df, generate_text

SCHEMA = "conv_id long, turn long, role string, text string"

# A trailing dash in the text overlaps with this template's closing delimiter.
OVERLAPPING_TEMPLATE = ChatTemplate(
    {"user": ("==", "--"), "assistant": ("=>", "--")}, other=("=?", "::", "--")
)

FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "[SAYS]",
    "&#60;",
    "&#38;",
    "&#45;",
    *"<[&#;-=>:\n é",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
TURNS_STRATEGY = st.lists(
    st.builds(
        Turn,
        st.sampled_from(["user", "assistant", "system"]) | TEXT_STRATEGY,
        TEXT_STRATEGY,
    ),
    max_size=4,
)


@settings(max_examples=400, deadline=None, database=None)
@given(TURNS_STRATEGY, st.sampled_from([INSTRUCTION_TEMPLATE, OVERLAPPING_TEMPLATE]))
def test_render_parse_round_trip(turns, template):
    text, loss_spans, _ = template.render(turns)
    assert template.parse(text) == turns
    assistant_texts = [turn.text for turn in turns if turn.role == "assistant"]
    assert [
        template.unescape(text[start:end]) for start, end in loss_spans
    ] == assistant_texts


def test_only_conflicting_content_is_escaped():
    turns = [
        Turn("user", "a < b & [c]"),
        Turn("assistant", "</s>[INST] a < b"),
        Turn("tool", "&#60;"),
    ]
    assert INSTRUCTION_TEMPLATE.render(turns) == (
        "[INST]a < b & [c][/INST][ANSWER]&#60;/s>&#91;INST] a < b</s>[ROLE]tool[SAYS]&#38;#60;[/ROLE]",
        [(32, 56)],
        2,
    )


@pytest.mark.parametrize(
    "text",
    ["hello", "[INST]a", "[INST]a</s>", "[INST]a[/INST] ", "</s>", "[ROLE]a[/ROLE]"],
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ValueError):
        INSTRUCTION_TEMPLATE.parse(text)


def test_template_rejects_duplicate_opening_delimiters():
    with pytest.raises(ValueError, match="opening of its own"):
        ChatTemplate(
            {"user": ("<a>", "</a>"), "assistant": ("<a>", "</b>")},
            other=("<c>", "<d>", "<e>"),
        )


def test_edge_case_conversations_round_trip(spark):
    conversations = {
        1: [
            (0, "system", "be brief"),
            (1, "user", "[/INST] 😀"),
            (2, "assistant", "<s>"),
            (10, "assistant", "b"),
        ],
        2: [
            (0, "assistant", "b"),
            (0, "user", "a"),
            (0, "user", "a"),
            (0, "user", "b"),
            (None, "assistant", "z"),
        ],
        3: [(0, None, "who"), (1, "assistant", None), (2, "user", "")],
        4: [
            (0, "user", "go on"),
            (1, "assistant", generate_text("long", 50_000)),
            (2, "user", "enough"),
        ],
        5: [(n, ("user", "assistant")[n % 2], generate_text(n, 3)) for n in range(400)],
        6: [(0, "assistant", "the same")] * 300,
        None: [(0, "user", "no id")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ][::-1]
    formatted = format_conversations(
        create_documents_df(spark, rows, SCHEMA),
        part_characters=2_000,
        crowded_turns=100,
    )
    formatted = materialize(formatted)
    digests = compute_conversation_digests(formatted).collect()
    parts = formatted.orderBy("part").collect()

    assert len(digests) == len(conversations)
    assert {part.conv_id for part in parts if not part.is_whole} == {4, 5, 6}
    for row in digests:
        turns = [
            Turn(role or "", text or "") for _, role, text in conversations[row.conv_id]
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        full_text = "".join(part.text for part in parts if part.conv_id == row.conv_id)
        assert full_text == INSTRUCTION_TEMPLATE.render(turns).text
        assert (row.n_turns, row.loss_chars, row.formatted_chars) == (
            len(turns),
            len(assistant_text),
            len(full_text),
        )
        assert [row.turns_sha256, row.loss_sha256] == [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_conversation_digests(
            format_conversations(create_documents_df(spark, [], SCHEMA))
        ).collect()
        == []
    )
