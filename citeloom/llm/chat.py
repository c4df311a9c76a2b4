"""Chat formatting with minimum-cost role sequence repair.

A valid conversation is an optional system turn followed by user/assistant turn pairs. The automaton's state is the role
of the current turn. Each message can keep its role or be relabelled, be merged into the current turn, or follow
inserted empty turns; dynamic programming finds the minimum-cost valid sequence for the whole conversation.

Conversations are processed in bounded *parts*. Each part has a small state transition cost matrix, and these matrices
compose by (min, +) multiplication. A long conversation is first solved by a tree reduction over the matrices, and each
part is then repaired independently between its assigned boundary states. The result is still globally optimal.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    inline_outer,
    lit,
    lower,
    map_from_arrays,
    sort_array,
    struct,
    trim,
    try_element_at,
    udf,
)

from citeloom.operators.scaling import broadcast_if_small, skew_join
from citeloom.operators.sequences import number_rows
from citeloom.workspace import Scratch

MESSAGES_PER_PART = 256

SYSTEM, USER, ASSISTANT, START, END = range(5)
UNKNOWN = START
ROLE_NAMES = ("system", "user", "assistant")
# Common aliases for the three roles.
ROLE_ALIASES = {
    "developer": SYSTEM,
    "human": USER,
    "prompter": USER,
    "ai": ASSISTANT,
    "bot": ASSISTANT,
    "gpt": ASSISTANT,
    "model": ASSISTANT,
}
# Allowed next states for each state.
VALID_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (END, USER),
}

_NUM_STATES = 5
_PART_TYPE = (
    "struct<text:string, assistant_spans:array<struct<start:long, end:long>>, roles:array<string>, n_messages:int,"
    " n_merged:int, n_relabelled:int, n_inserted:int, repair_cost:double>"
)


class RepairCosts(NamedTuple):
    """Costs of merging a message into the current turn, relabelling its role, and inserting an empty turn."""

    merge: float = 2.0
    relabel: float = 3.0
    insert: float = 4.0


class ChatTemplate(NamedTuple):
    """Turn format, ChatML by default. ``markers`` in message text are escaped to prevent turn injection."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    markers: Sequence[str] = ("<|im_start|>", "<|im_end|>")


def _find_filler_turns(state: int, target: int) -> list[int] | None:
    """Return the fewest turns to insert between ``state`` and ``target``, or None if ``target`` is unreachable."""
    inserted = []
    while state != END and len(inserted) < _NUM_STATES:
        if target in VALID_TRANSITIONS[state]:
            return inserted
        inserted.append(state := VALID_TRANSITIONS[state][-1])
    return None


class RoleAutomaton:
    """Role state machine with repair costs stored as ``[from_state, to_state]`` matrices."""

    def __init__(self, costs: RepairCosts):
        self.costs = costs
        transition_costs = np.full((_NUM_STATES, _NUM_STATES), np.inf)
        for state, target in np.ndindex(transition_costs.shape):
            if (inserted := _find_filler_turns(state, target)) is not None:
                transition_costs[state, target] = costs.insert * len(inserted)
        self.merges = [
            costs.merge <= transition_costs[role, role]
            for role in (SYSTEM, USER, ASSISTANT)
        ]
        for role in np.flatnonzero(self.merges):
            transition_costs[role, role] = costs.merge
        self.finish = transition_costs[:, END]
        # Never relabel a message as system, since that would escalate its privileges.
        relabel_costs = np.tile(
            [np.inf, costs.relabel, costs.relabel, np.inf, np.inf], (UNKNOWN + 1, 1)
        )
        relabel_costs[[SYSTEM, USER, ASSISTANT], [SYSTEM, USER, ASSISTANT]] = 0
        self.by_role = transition_costs + relabel_costs[:, None, :]

    def cheapest_states(
        self, cost_matrices: Sequence[np.ndarray], entry_state: int, exit_state: int
    ) -> list[int]:
        """Return the state after each step of the minimum-cost (Viterbi) path. ``exit_state`` may be ``END``."""
        cost = np.where(np.arange(_NUM_STATES) == entry_state, 0, np.inf)
        backpointers = []
        for matrix in cost_matrices:
            path_costs = cost[:, None] + matrix
            backpointers.append(path_costs.argmin(axis=0))
            cost = path_costs.min(axis=0)
        states = [
            int((cost + self.finish).argmin()) if exit_state == END else exit_state
        ]
        for predecessors in backpointers[:0:-1]:
            states.append(int(predecessors[states[-1]]))
        return states[::-1]


def _min_plus_product(matrices: Iterable[np.ndarray]) -> list[float]:
    return (
        reduce(lambda left, right: (left[:, :, None] + right).min(axis=1), matrices)
        .ravel()
        .tolist()
    )


def _to_cost_matrices(steps: Sequence[Row]) -> np.ndarray:
    return np.array([step["costs"] for step in steps]).reshape(
        -1, _NUM_STATES, _NUM_STATES
    )


def repair_part(
    messages: Sequence[tuple[int, str]],
    entry_state: int,
    exit_state: int,
    automaton: RoleAutomaton,
    template: ChatTemplate,
) -> dict:
    """Repair and render ``(role, text)`` messages between two states. A turn may span either part boundary."""
    states = automaton.cheapest_states(
        [automaton.by_role[role] for role, _ in messages], entry_state, exit_state
    )
    n_relabelled = sum(role != state for (role, _), state in zip(messages, states))
    contents = [text for _, text in messages]
    for marker in template.markers:
        contents = [
            text.replace(marker, f"{marker[0]} {marker[1:]}") for text in contents
        ]

    # Each segment is a (text, is_assistant) pair.
    segments, opened_roles, n_merged, n_inserted, state = [], [], 0, 0, entry_state
    for target, content in [*zip(states, contents), *[(END, "")] * (exit_state == END)]:
        if target == state and automaton.merges[state]:
            segments.append((template.joiner, state == ASSISTANT))
            n_merged += 1
        else:
            filler_roles = [
                ROLE_NAMES[role] for role in _find_filler_turns(state, target)
            ]
            target_roles = [] if target == END else [ROLE_NAMES[target]]
            segments.append(
                ("" if state == START else template.closing, state == ASSISTANT)
            )
            segments += [
                (template.opening.format(role=name) + template.closing, False)
                for name in filler_roles
            ]
            segments += [
                (template.opening.format(role=name), False) for name in target_roles
            ]
            opened_roles += filler_roles + target_roles
            n_inserted += len(filler_roles)
        segments.append((content, target == ASSISTANT))
        state = target

    spans, offset = [], 0
    for segment, is_assistant in segments:
        if is_assistant and segment:
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] == offset else offset,
                    offset + len(segment),
                )
            )
        offset += len(segment)
    return {
        "text": "".join(segment for segment, _ in segments),
        "assistant_spans": spans,
        "roles": opened_roles,
        "n_messages": len(messages),
        "n_merged": n_merged,
        "n_relabelled": n_relabelled,
        "n_inserted": n_inserted,
        "repair_cost": float(
            np.dot(automaton.costs, (n_merged, n_relabelled, n_inserted))
        ),
    }


def _prepare_messages(conversations: DataFrame) -> DataFrame:
    """Return a null-safe ``conversation`` join key and a ``message`` struct that sorts in conversation order."""
    role_ids = {**{name: role for role, name in enumerate(ROLE_NAMES)}, **ROLE_ALIASES}
    role_map = map_from_arrays(lit(list(role_ids)), lit(list(role_ids.values())))
    message = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce(try_element_at(role_map, lower(trim("role"))), lit(UNKNOWN)).alias(
            "role"
        ),
        coalesce("text", lit("")).alias("text"),
    )
    return conversations.select(
        struct("conv_id").alias("conversation"), message.alias("message")
    )


def _collect_sorted_set(column: Column) -> Column:
    return sort_array(collect_set(column))


def _compute_boundary_states(
    parts: DataFrame,
    max_parts: int,
    fan_in: int,
    automaton: RoleAutomaton,
    scratch: Scratch,
) -> DataFrame:
    """Compute ``(conversation, part, entry, leave)`` from the ``costs`` of up to ``max_parts`` parts per conversation."""

    @udf("array<struct<part:long, entry:int, leave:int>>", useArrow=True)
    def assign_states(
        steps: list[Row], entry_state: int, exit_state: int
    ) -> list[tuple[int, int, int]]:
        boundaries = automaton.cheapest_states(
            _to_cost_matrices(steps), entry_state, exit_state
        )[:-1]
        return list(
            zip(
                (step["part"] for step in steps),
                [entry_state, *boundaries],
                [*boundaries, exit_state],
            )
        )

    groups = scratch.store(parts).groupBy(
        "conversation", expr(f"part div {fan_in}").alias("group")
    )
    groups = groups.agg(
        _collect_sorted_set(struct("part", "costs")).alias("steps")
    ).withColumnRenamed("group", "part")
    if max_parts <= fan_in:
        groups = groups.withColumns({"entry": lit(START), "leave": lit(END)})
    else:
        min_plus_udf = udf(
            lambda steps: _min_plus_product(_to_cost_matrices(steps)),
            "array<double>",
            useArrow=True,
        )
        group_costs = groups.select(
            "conversation", "part", min_plus_udf("steps").alias("costs")
        )
        boundaries = _compute_boundary_states(
            group_costs, -(-max_parts // fan_in), fan_in, automaton, scratch
        )
        groups = groups.join(boundaries, ["conversation", "part"])
    return groups.select(
        "conversation", inline_outer(assign_states("steps", "entry", "leave"))
    )


def _split_long_conversations(
    messages: DataFrame,
    max_messages: int,
    part_size: int,
    automaton: RoleAutomaton,
    scratch: Scratch,
) -> DataFrame:
    numbered = number_rows(messages.distinct(), ["conversation", "message"], scratch)
    offsets = numbered.groupBy("conversation").agg(F.min("number").alias("first"))
    with_part = skew_join(numbered, offsets, "conversation").withColumn(
        "part", expr(f"(number - first) div {part_size}")
    )
    parts = scratch.store(
        with_part.groupBy("conversation", "part").agg(
            _collect_sorted_set(col("message")).alias("messages")
        )
    )
    min_plus_udf = udf(
        lambda roles: _min_plus_product(automaton.by_role[roles]),
        "array<double>",
        useArrow=True,
    )
    costs = parts.select(
        "conversation", "part", min_plus_udf("messages.role").alias("costs")
    )
    return parts.join(
        _compute_boundary_states(
            costs, -(-max_messages // part_size), part_size, automaton, scratch
        ),
        ["conversation", "part"],
    )


def format_chats(
    conversations: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Repair the roles in ``conversations(conv_id, turn, role, text)`` at minimum cost and apply the chat template.

    Returns one row per ``messages_per_part`` messages, so usually one per conversation. Concatenating ``text`` in
    ``part`` order gives the full conversation. ``assistant_spans`` are the half-open character ranges to train on:
    assistant content and its closing marker, excluding inserted empty turns. ``roles`` lists the turns that start in
    the part, and the counts and ``repair_cost`` summarise the repairs.

    Messages are ordered by ``turn`` (nulls last), then role (system, user, assistant), then text. Duplicate rows are
    dropped. Null or unknown roles are relabelled, null text is treated as empty, and long text is not truncated. Rows
    with a null ``conv_id`` form one conversation. Empty input returns no rows. Extra columns are ignored.
    """
    if messages_per_part < 2:
        raise ValueError("A part needs room for at least two messages")
    automaton = RoleAutomaton(costs)
    messages = _prepare_messages(conversations)
    with Scratch(conversations.sparkSession, "chat") as scratch:
        long_counts = scratch.keep(
            messages.groupBy("conversation")
            .count()
            .filter(col("count") > messages_per_part)
        )
        long_keys = broadcast_if_small(long_counts.select("conversation"))
        short_conversations = messages.join(
            long_keys, "conversation", "left_anti"
        ).groupBy("conversation")
        parts = short_conversations.agg(
            _collect_sorted_set(col("message")).alias("messages")
        )
        parts = parts.withColumns(
            {"part": lit(0).cast("long"), "entry": lit(START), "leave": lit(END)}
        )
        if max_messages := long_counts.agg(F.max("count")).first()[0]:
            long_conversations = messages.join(long_keys, "conversation", "left_semi")
            parts = parts.unionByName(
                scratch.keep(
                    _split_long_conversations(
                        long_conversations,
                        max_messages,
                        messages_per_part,
                        automaton,
                        scratch,
                    )
                )
            )

    @udf(_PART_TYPE, useArrow=True)
    def render_part(
        roles: list[int], texts: list[str], entry_state: int, exit_state: int
    ) -> dict:
        return repair_part(
            list(zip(roles, texts)), entry_state, exit_state, automaton, template
        )

    rendered = parts.withColumn(
        "rendered", render_part("messages.role", "messages.text", "entry", "leave")
    )
    return rendered.select("conversation.conv_id", "part", "rendered.*")
