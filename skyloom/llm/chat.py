"""Format conversations for training using only native Spark expressions.

A finite-state machine over the roles validates the turn order, and a chat template renders each turn as text segments
with a loss mask. The input DataFrame has columns ``conv_id``, ``turn`` (an integer), ``role`` and ``text``.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    floor,
    lag,
    lead,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from skyloom.errors import require

TURNS_PER_BLOCK = 4096

_ESCAPE = "\\"


@dataclass(frozen=True)
class TurnStateMachine:
    """A finite-state machine whose state is the role of the most recent turn.

    A valid conversation starts with one of the ``opening`` roles, follows ``transitions``, and ends in one of
    the ``accepting`` states.
    """

    opening: tuple[str, ...]
    transitions: Mapping[str, tuple[str, ...]]
    accepting: tuple[str, ...]

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether the transition from ``state`` to ``role`` is valid. Null represents the initial state."""
        allowed = when(state.isNull(), role.isin(*self.opening))
        for source, targets in self.transitions.items():
            allowed = allowed.when(state == source, role.isin(*targets))
        return allowed.otherwise(False)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``divider``, text, ``closing``. Loss applies to text from ``loss_roles``.

    Within roles and text, a backslash is escaped as ``\\0``, and the three markers followed by the ``reserved`` strings
    as ``\\1``, ``\\2`` and so on. Escaping is reversible and prevents content from injecting a turn.
    """

    opening: str = "<turn>"
    divider: str = "<says>"
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_closing: bool = False

    def __post_init__(self) -> None:
        tokens = self._controls
        require(len(tokens) <= 10, "a template may reserve up to six strings")
        require(
            all(token and not token[0].isdigit() for token in tokens),
            "markers must start with a non-digit",
        )
        require(
            all(a not in b for a, b in permutations(tokens, 2)),
            "no marker may hold a backslash or another one",
        )
        overlaps = (
            b.startswith(a[offset:])
            for a, b in product(tokens, repeat=2)
            for offset in range(1, len(a))
        )
        require(not any(overlaps), "no marker may end as one begins")

    @property
    def _controls(self) -> tuple[str, ...]:
        return _ESCAPE, self.opening, self.divider, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes, markers and reserved strings in ``text``."""
        for code, token in enumerate(self._controls):
            text = replace(text, lit(token), lit(f"{_ESCAPE}{code}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore text encoded by ``escape``."""
        for code, token in reversed(list(enumerate(self._controls))):
            text = replace(text, lit(f"{_ESCAPE}{code}"), lit(token))
        return text

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of (``text``, ``loss``) structs."""
        is_loss_role = role.isin(*self.loss_roles)
        parts = [
            (
                concat(lit(self.opening), self.escape(role), lit(self.divider)),
                lit(False),
            ),
            (self.escape(text), is_loss_role),
            (lit(self.closing), is_loss_role & lit(self.loss_on_closing)),
        ]
        return array(
            *[struct(part.alias("text"), loss.alias("loss")) for part, loss in parts]
        )

    def parse(self, formatted_text: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

        def parse_turn(formatted_turn: Column) -> Column:
            role = substring_index(
                substring_index(formatted_turn, self.divider, 1), self.opening, -1
            )
            text = substring_index(formatted_turn, self.divider, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted_text, re.escape(self.closing)), ""), parse_turn
        )


ALTERNATING_TURN_ORDER = TurnStateMachine(
    opening=("system", "user"),
    transitions={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant",),
    },
    accepting=("assistant",),
)
DEFAULT_TEMPLATE = ChatTemplate()


def _role_and_text_columns() -> list[Column]:
    return [coalesce(name, lit("")).alias(name) for name in ("role", "text")]


def _compute_block_entry_states(turns_df: DataFrame) -> DataFrame:
    """Compute the entry state and the number of preceding turns for each block of turns."""
    blocks_df = turns_df.groupBy("block").agg(
        count("*").alias("size"), F.max(struct("turn", "role")).alias("last")
    )
    conversation_window = Window.partitionBy("block.conv_id").orderBy(
        asc_nulls_last("block.number")
    )
    return blocks_df.select(
        "block",
        "size",
        lag("last.role").over(conversation_window).alias("entry_state"),
        (F.sum("size").over(conversation_window) - col("size")).alias("turns_before"),
        lead("size").over(conversation_window).isNull().alias("is_last_block"),
    )


def validate_turns(
    turns_df: DataFrame,
    state_machine: TurnStateMachine = ALTERNATING_TURN_ORDER,
    block_turns: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Return each turn's ``conv_id``, zero-based ``position``, ``role``, ``text`` and ``in_order`` flag.

    A turn is out of order if its transition is invalid, or if it ends the conversation in a non-accepting state.
    Turns are sorted by ``turn`` (nulls last), then by role and text. Null roles and texts become empty strings,
    duplicate rows count as separate turns, and rows with a null ``conv_id`` form a single conversation.

    Blocks of ``block_turns`` turn numbers are validated in parallel, so conversations can be arbitrarily long.
    """
    block_key = struct(
        "conv_id", floor(col("turn") / block_turns).alias("number")
    ).alias("block")
    turns_df = turns_df.select(block_key, "turn", *_role_and_text_columns())
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    row_number = F.row_number().over(block_window)
    role = col("role")
    is_allowed = state_machine.allows(
        coalesce(lag(role).over(block_window), "entry_state"), role
    )
    is_last = col("is_last_block") & (row_number == col("size"))
    return turns_df.join(_compute_block_entry_states(turns_df), "block").select(
        "block.conv_id",
        (col("turns_before") + row_number - 1).alias("position"),
        role,
        "text",
        (is_allowed & (~is_last | role.isin(*state_machine.accepting))).alias(
            "in_order"
        ),
    )


def format_turns(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    state_machine: TurnStateMachine = ALTERNATING_TURN_ORDER,
    block_turns: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Run ``validate_turns`` and replace ``text`` with ``segments``. Out-of-order turns are also formatted."""
    validated_df = validate_turns(turns_df, state_machine, block_turns)
    return validated_df.withColumn(
        "segments", template.segments(col("role"), col("text"))
    ).drop("text")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    state_machine: TurnStateMachine = ALTERNATING_TURN_ORDER,
    block_turns: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Return one row per conversation with its ``valid`` flag, ``first_violation``, ``segments`` and full ``text``.

    The segments match ``format_turns``, concatenated in order. Validation needs no text, so text is shuffled only once.
    This is the only step that requires a conversation to fit in one row; use ``format_turns`` for longer ones.
    """
    conversation_key = struct("conv_id").alias("conversation")
    validated_df = validate_turns(
        turns_df.withColumn("text", lit("")), state_machine, block_turns
    )
    violations_df = validated_df.groupBy(conversation_key).agg(
        expr("min(position) filter (where not in_order) as first_violation")
    )
    sorted_turns = sort_array(
        collect_list(struct(col("turn").isNull(), "turn", *_role_and_text_columns()))
    )
    segments = flatten(
        transform(
            sorted_turns, lambda turn: template.segments(turn["role"], turn["text"])
        )
    )
    formatted_df = turns_df.groupBy(conversation_key).agg(segments.alias("segments"))
    return formatted_df.join(violations_df, "conversation").select(
        "conversation.conv_id",
        col("first_violation").isNull().alias("valid"),
        "first_violation",
        "segments",
        array_join("segments.text", "").alias("text"),
    )
