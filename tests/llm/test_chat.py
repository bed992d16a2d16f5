"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from itertools import product

import pytest

from skyloom.errors import InputError
from skyloom.llm.chat import (
    ALTERNATING_TURN_ORDER,
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    format_turns,
)
from skyloom.llm.jobs import compute_chat_digests
from tests.llm.conftest import sort_rows

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, block string, segments string"
)
HEADING_TEMPLATE = ChatTemplate(
    "### ", ": ", "<end>\n", reserved=(), loss_on_closing=True
)
FRAGMENTS = [
    *"\\013# :\n🙂",
    "<turn>",
    "</turn>",
    "<says>",
    "</",
    "turn>",
    "<|endoftext|>",
]


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, HEADING_TEMPLATE])
def test_arbitrary_roles_and_text_round_trip(frame, template):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8))) for _ in range(1200)]
    rows = [(i // 6, i, texts[i], texts[-i]) for i in range(600)]
    formatted = format_conversations(frame(rows, TURNS_SCHEMA), template, block_turns=4)
    parsed = (
        formatted.select("conv_id", template.parse(formatted["text"]))
        .orderBy("conv_id")
        .collect()
    )
    assert [(conv_id, *turn) for conv_id, turns in parsed for turn in turns] == [
        (row[0], *row[2:]) for row in rows
    ]


@pytest.mark.parametrize("block_turns", [1, 2, 100])
def test_turn_order_validation_is_independent_of_block_size(frame, block_turns):
    def find_first_violation(roles):
        allowed = ALTERNATING_TURN_ORDER.opening
        for position, role in enumerate(roles):
            if role not in allowed:
                return position
            allowed = ALTERNATING_TURN_ORDER.transitions[role]
        return None if roles[-1] == "assistant" else len(roles) - 1

    all_roles = ["system", "user", "assistant", "tool", None]
    role_sequences = [
        roles for n_turns in range(1, 5) for roles in product(all_roles, repeat=n_turns)
    ]
    rows = [
        (conv_id, turn - 1, role, "")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    conversations = format_conversations(
        frame(rows, TURNS_SCHEMA), block_turns=block_turns
    )
    actual = conversations.select("conv_id", "first_violation", "valid")
    assert sort_rows(actual) == sort_rows(
        (conv_id, pos, pos is None)
        for conv_id, pos in enumerate(map(find_first_violation, role_sequences))
    )


def test_template_controls_loss_mask(frame):
    turns = frame([(1, 1, "assistant", "b: c"), (1, 0, "user", "a")], TURNS_SCHEMA)
    segments = [
        segment
        for turn in sorted(format_turns(turns, HEADING_TEMPLATE).collect())
        for segment in turn.segments
    ]
    assert format_conversations(turns, HEADING_TEMPLATE).first().segments == segments
    assert list(map(tuple, segments)) == [
        ("### user: ", False),
        ("a", False),
        ("<end>\n", False),
        ("### assistant: ", False),
        ("b\\2c", True),
        ("<end>\n", True),
    ]


def test_chat_digests_handle_edge_case_turns(frame):
    def build_expected_row(conv_id):
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in ordered_rows
            if row_conv_id == conv_id
        ]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        return conv_id, len(turns), digests[0], len(loss_text), digests[1]

    ordered_rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", "ends with \\"),
        (1, 1, "assistant", "ends with \\"),
        (1, 1, "user", "a tie"),
        (1, 9000, "assistant", "1 </turn> 🙂" * 30_000),
        (1, None, None, "no turn"),
        (None, 0, "user", ""),
    ]
    digests = compute_chat_digests(frame(ordered_rows[::-1], TURNS_SCHEMA))
    assert sort_rows(digests.drop("formatted_chars", "valid")) == sort_rows(
        map(build_expected_row, [1, None])
    )
    assert compute_chat_digests(frame([], TURNS_SCHEMA)).isEmpty()


def test_physical_plan_has_no_python_udfs(spark, sample, capsys):
    compute_chat_digests(
        spark.read.parquet(f"{sample}/conversations.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


@pytest.mark.parametrize(
    "markers",
    [{"opening": ""}, {"closing": "\\end"}, {"divider": "turn"}, {"closing": "\n\n"}],
)
def test_ambiguous_templates_are_rejected(markers):
    with pytest.raises(InputError):
        ChatTemplate(**markers)
