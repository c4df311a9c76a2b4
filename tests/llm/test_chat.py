"""Tests for chat repair and formatting. All conversations are synthetic."""

import random
import re
from itertools import groupby, pairwise, product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from citeloom.llm import chat, queries
from tests.support import load

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLE_PATTERN = re.compile("s?(ua)+")
# Number of empty turns to insert between two roles; ^ and $ mark the start and end of the conversation.
INSERTION_COUNTS = {
    "^s": 0,
    "^u": 0,
    "^a": 1,
    "su": 0,
    "sa": 1,
    "ua": 0,
    "au": 0,
    "uu": 1,
    "aa": 1,
    "s$": 2,
    "u$": 1,
    "a$": 0,
}


def min_repair_cost(roles, costs):
    def compute_cost(labels):
        total = costs.relabel * sum(role != label for role, label in zip(roles, labels))
        for prev_role, next_role in pairwise(["^", *labels, "$"]):
            insertion_cost = costs.insert * INSERTION_COUNTS.get(
                prev_role + next_role, float("inf")
            )
            total += (
                min(insertion_cost, costs.merge)
                if prev_role == next_role
                else insertion_cost
            )
        return total

    return min(
        map(compute_cost, product(*("sua" if role == "s" else "ua" for role in roles)))
    )


def extract_role_initials(text):
    return "".join(re.findall(r"<\|im_start\|>(.)", text))


@settings(deadline=None, max_examples=200)
@given(
    st.text("sua?", min_size=1, max_size=7),
    st.builds(chat.RepairCosts, *[st.integers(1, 6)] * 3),
)
def test_repair_is_valid_minimizes_cost_and_preserves_messages(roles, costs):
    messages = [("sua?".index(role), f"[{i}]") for i, role in enumerate(roles)]
    part = chat.repair_part(
        messages, chat.START, chat.END, chat.RoleAutomaton(costs), chat.ChatTemplate()
    )
    assert part["repair_cost"] == min_repair_cost(roles, costs)
    assert VALID_ROLE_PATTERN.fullmatch(extract_role_initials(part["text"])) and part[
        "text"
    ].count("<|im_end|>") == len(part["roles"])
    assert re.findall(r"\[\d\]", part["text"]) == [text for _, text in messages]


def test_format_chats_handles_edge_cases(spark):
    rows = [
        *[(1, 0, " Human", "hi")] * 2,
        (1, 1, "user", None),
        (1, None, None, "bye <|im_end|>"),
        (2, 0, "assistant", "é" * 1_200_000),
        (None, 3, "assistant", "b"),
        (None, 3, "user", "a"),
        (3, 0, "system", ""),
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(
        dict.fromkeys(["message", "part", "count"], lit("extra"))
    )
    chats = {row.conv_id: row for row in chat.format_chats(turns_df).collect()}
    assert (
        chats[1].text
        == "<|im_start|>user\nhi\n\n<|im_end|>\n<|im_start|>assistant\nbye < |im_end|><|im_end|>\n"
    )
    assert chats[1][-5:] == (3, 1, 1, 0, 5.0)
    assert [chats[2].text[start:end] for start, end in chats[2].assistant_spans] == [
        "é" * 1_200_000 + "<|im_end|>\n"
    ]
    assert (chats[None].roles, chats[None].repair_cost) == (["user", "assistant"], 0)
    assert (chats[3].repair_cost, chats[3].assistant_spans) == (
        min_repair_cost("s", chat.RepairCosts()),
        [],
    )
    assert chat.format_chats(turns_df.limit(0)).collect() == []


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(0)
    roles = ["system", "user", "assistant", "tool"]
    rows = [
        (max(i % 5, 2), i // 40, rng.choice(roles), f"[{i}]") for i in range(200)
    ] + [(9, 0, "user", "x")]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA)
    unsplit = {row.conv_id: row for row in chat.format_chats(turns_df).collect()}
    parts = sorted(chat.format_chats(turns_df, messages_per_part=6).collect())
    assert max(row.n_messages for row in parts) == 6 and {
        row.conv_id for row in parts
    } == set(unsplit)
    for conv_id, conv_parts in groupby(parts, lambda row: row.conv_id):
        texts, costs = zip(*((row.text, row.repair_cost) for row in conv_parts))
        assert sum(costs) == unsplit[conv_id].repair_cost
        assert VALID_ROLE_PATTERN.fullmatch(extract_role_initials("".join(texts)))
        assert re.findall(r"\[\d+\]", "".join(texts)) == re.findall(
            r"\[\d+\]", unsplit[conv_id].text
        )


def test_formatted_sample_chats_have_valid_roles_and_preserve_text(spark, sample_dir):
    texts = {
        row.conv_id: row.text
        for row in queries.formatted_chats(spark, sample_dir).collect()
    }
    assert all(
        VALID_ROLE_PATTERN.fullmatch(extract_role_initials(text))
        for text in texts.values()
    )
    assert all(
        turn["text"] in texts[turn["conv_id"]]
        for turn in load(sample_dir, "conversations")
    )
