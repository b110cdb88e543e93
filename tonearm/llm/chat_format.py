"""Repair the role sequences of conversations and render them as training text.

A valid conversation has at most one system turn, at the start, and then alternates between the
user and the assistant. `role_repair` finds the minimum-cost edits that make a conversation valid.

Conversations are processed in bounded parts, so no task has to hold a long one in full. For a
multi-part conversation, each part is reduced to a cost matrix, a tree reduction over the matrices
determines the states at the part boundaries, and the parts are then repaired independently. The
total cost is the same as for repairing the whole conversation at once.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.batches import make_row_udf, with_struct_fields
from tonearm.llm.role_repair import (
    START,
    STATES,
    RepairConfig,
    min_plus_product,
    role_to_state,
)
from tonearm.operators.ranking import rank_skewed_groups
from tonearm.operators.skew import hot_keys_from_counts, salted_lookup
from tonearm.workspace import materialize

_RENDERED_SCHEMA = (
    "text string, assistant_spans array<struct<start: long, end: long>>, n_turns long, "
    "n_merged long, n_relabelled long, n_inserted long, repair_cost long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns, ChatML by default. ``reserved`` strings are escaped with a space."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defused(self, text: str) -> str:
        for marker in self.reserved:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    repairs: RepairConfig = RepairConfig(),
    part_turns: int = 256,
) -> DataFrame:
    """Repair and render conversations, returning one row per conversation and ``part``.

    The input needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A part
    holds up to ``part_turns`` input turns, so most conversations have only part 0. Concatenating
    ``text`` in ``part`` order gives the full conversation. ``assistant_spans`` holds the code point
    ranges of the assistant's content; the other columns count the input turns and the repairs.

    No turn is dropped or truncated. Null text is treated as empty, and a null or unknown role is
    replaced with the lowest-cost one. Null turn numbers sort last and ties are broken by role and
    text, so a duplicate row counts as a second turn. Turns with a null ``conv_id`` form a single
    conversation.
    """
    if part_turns < 2:
        raise ValueError("A part must hold at least two turns.")
    turn_counts = turns.groupBy("conv_id").count().filter(F.col("count") > part_turns)
    long_conversations = materialize(turn_counts, "long_conversations")
    hot_keys = hot_keys_from_counts(long_conversations, "conv_id")
    valid_utf8_cols = (F.make_valid_utf8(name).alias(name) for name in ("role", "text"))
    turns = turns.select("conv_id", "turn", *valid_utf8_cols)
    parts = _split_into_parts(turns, part_turns, hot_keys)

    if max_turns := long_conversations.agg(F.max("count")).first()[0]:
        keyed_turns = turns.select("*", _conversation_key())
        long_keys = long_conversations.select(_conversation_key())
        long_turns = salted_lookup(
            keyed_turns, long_keys, "conversation", spread_by="turn"
        )
        long_parts = _split_into_parts(
            long_turns.drop("conversation"), part_turns, hot_keys
        )
        costs = make_row_udf(
            partial(_part_cost_matrix, repairs=repairs), "array<double>"
        )("turns.role")
        cost_matrices = long_parts.select("conversation", "part", costs.alias("costs"))
        boundary_states = _solve_boundary_states(
            cost_matrices, -(-max_turns // part_turns), part_turns, repairs
        )
        parts = parts.join(
            materialize(boundary_states, "end_states"), ["conversation", "part"], "left"
        )
    else:
        parts = _with_null_boundary_states(parts)

    render_udf = make_row_udf(
        partial(_render_part, template=template, repairs=repairs), _RENDERED_SCHEMA
    )
    rendered = with_struct_fields(
        parts, render_udf("turns.role", "turns.text", "entry", "final")
    )
    return rendered.select(
        "conversation.conv_id", "part", *rendered.drop(*parts.columns).columns
    )


def _conversation_key() -> Column:
    """Wrap ``conv_id`` in a struct to make it a null-safe join key."""
    return F.struct("conv_id").alias("conversation")


def _split_into_parts(turns: DataFrame, part_turns: int, hot_keys: list) -> DataFrame:
    """Collect the sorted ``turns`` into one row per ``conversation`` and ``part``."""
    ranked = rank_skewed_groups(
        turns, "conv_id", [F.asc_nulls_last("turn"), "role", "text"], hot=hot_keys
    )
    part = F.floor((F.col("rank") - 1) / part_turns).alias("part")
    sorted_turns = F.sort_array(F.collect_list(F.struct("rank", "role", "text"))).alias(
        "turns"
    )
    return (
        ranked.groupBy("conv_id", part)
        .agg(sorted_turns)
        .select(_conversation_key(), "part", "turns")
    )


def _with_null_boundary_states(parts: DataFrame) -> DataFrame:
    return parts.withColumns(dict.fromkeys(("entry", "final"), F.lit(None).cast("int")))


def _solve_boundary_states(
    cost_matrices: DataFrame, max_parts: int, fan_in: int, repairs: RepairConfig
) -> DataFrame:
    """Find each part's ``entry`` and ``final`` state on a min-cost path; the last ``final`` is null."""
    sorted_costs = F.sort_array(F.collect_list(F.struct("part", "costs")))[
        "costs"
    ].alias("steps")
    groups = cost_matrices.groupBy(
        "conversation", F.floor(F.col("part") / fan_in).alias("group")
    )
    groups = groups.agg(sorted_costs).withColumnRenamed("group", "part")
    if max_parts > fan_in:
        groups = materialize(groups, "part_costs")
        product_udf = make_row_udf(
            lambda steps: min_plus_product(_to_square_matrices(steps)).ravel(),
            "array<double>",
        )
        group_matrices = groups.select(
            "conversation", "part", product_udf("steps").alias("costs")
        )
        group_states = _solve_boundary_states(
            group_matrices, -(-max_parts // fan_in), fan_in, repairs
        )
        groups = groups.join(group_states, ["conversation", "part"])
    else:
        groups = _with_null_boundary_states(groups)

    def solve_group(steps: list, entry: int | None, final: int | None) -> list[tuple]:
        path = repairs.cheapest_path(_to_square_matrices(steps), entry or START, final)
        return list(pairwise([*path[:-1], final]))

    boundary_states = make_row_udf(
        solve_group, "array<struct<entry: int, final: int>>"
    )("steps", "entry", "final")
    exploded = groups.select("conversation", "part", F.posexplode(boundary_states))
    part = (F.col("part") * fan_in + F.col("pos")).alias("part")
    return exploded.select("conversation", part, "col.*")


def _to_square_matrices(flat_matrices: list[list[float]]) -> np.ndarray:
    return np.reshape(flat_matrices, (-1, len(STATES), len(STATES)))


def _part_cost_matrix(roles: list[str | None], repairs: RepairConfig) -> np.ndarray:
    return min_plus_product(
        repairs.steps[[role_to_state(role) for role in roles]]
    ).ravel()


def _render_part(
    roles: list[str | None],
    texts: list[str | None],
    entry: int | None,
    final: int | None,
    template: ChatTemplate,
    repairs: RepairConfig,
) -> tuple:
    """Repair and render one part. Its last turn is closed only if the conversation ends there."""
    input_states = [role_to_state(role) for role in roles]
    path = repairs.cheapest_path(repairs.steps[input_states], entry or START, final)
    insertions = [repairs.bridges[transition] for transition in pairwise(path)]
    trailing_states = repairs.endings[path[-1]] if final is None else ()

    def render_turn_markers(prev_state: int, states: tuple[int, ...]) -> str:
        openings = [template.opening.format(role=STATES[state]) for state in states]
        return template.closing.join(
            openings if prev_state == START else ["", *openings]
        )

    fragments, spans, length = [], [], 0
    for (prev_state, state), inserted, text in zip(pairwise(path), insertions, texts):
        is_merged = inserted is None
        prefix = (
            template.between_merged
            if is_merged
            else render_turn_markers(prev_state, (*inserted, state))
        )
        content = template.defused(text or "")
        fragments += [prefix, content]
        length += len(prefix) + len(content)
        if content and STATES[state] == "assistant":
            spans.append((length - len(content), length))
    if final is None:
        fragments += [render_turn_markers(path[-1], trailing_states), template.closing]

    n_relabelled = sum(
        input_state != state for input_state, state in zip(input_states, path[1:])
    )
    n_inserted = sum(
        len(inserted) for inserted in [*insertions, trailing_states] if inserted
    )
    cost = int(
        repairs.steps[input_states, path[:-1], path[1:]].sum()
    ) + repairs.insert * len(trailing_states)
    return (
        "".join(fragments),
        spans,
        len(roles),
        insertions.count(None),
        n_relabelled,
        n_inserted,
        cost,
    )
