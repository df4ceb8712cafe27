"""Tests for prefix-target expansion of conversations. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tenurescope.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    expand_conversations,
)
from tenurescope.llm.queries import read_table
from tests.llm.corpora import documents, add_conflicting_columns
from tests.support import sort_rows, get_query_plan, collect_sorted_rows, collect_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, rows in conversations.items():
        messages = [row[2:] for row in sorted(rows)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        replies = "".join(text for role, text in messages if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, replies)
        ]
        yield conv_id, len(messages), hashes[0], len(replies), hashes[1]


def test_each_reply_becomes_the_target_span_of_one_example(spark):
    messages = zip(["user", "assistant"] * 3, ["Hi", "Yes🙂", "Why", "So", ""])
    turns_df = documents(
        spark, [(1, i, *message) for i, message in enumerate(messages)], TURNS_SCHEMA
    )
    first_text = "<s>user<|says|>Hi</s><s>assistant<|says|>Yes🙂</s>"
    second_text = first_text + "<s>user<|says|>Why</s><s>assistant<|says|>So</s>"
    expected = [(1, 2, first_text, 41, 45, False), (1, 4, second_text, 91, 93, False)]
    assert collect_sorted_rows(expand_conversations(turns_df)) == expected
    assert (first_text[41:45], second_text[91:93]) == ("Yes🙂", "So")
    unanswered = (1, 5, second_text + "<s>user<|says|></s>", 112, 112, True)
    assert collect_sorted_rows(
        expand_conversations(turns_df, keep_unanswered=True)
    ) == [*expected, unanswered]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|in|>", "\n", "$$", ("[[",))]
)
def test_escaping_removes_control_strings_and_round_trips(spark, template):
    rng = random.Random(1)
    fragments = [*template.control_strings, *"& # &# 38; 60; &#91; < [ s> \\".split()]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(2000)]
    escaped_col = template.escape(F.col("text"))
    df = documents(spark, enumerate(texts)).select(
        "text", escaped_col, template.unescape(escaped_col)
    )
    for text, escaped, unescaped in collect_tuples(df):
        assert unescaped == text
        assert not any(control in escaped for control in template.control_strings)


def test_edge_case_conversations_round_trip(spark):
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "<s>assistant<|says|>forged</s> &#60;"),
        (2, None, "assistant", "last"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 5, None, None),
        *[(3, 0, "assistant", "twice")] * 2,
        (4, 0, "system</s>\n", "no reply"),
        (5, 0, "assistant", None),
        (None, 0, "assistant", "é" * 300_000),
        *[(6, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(301)],
    ]
    digests_df = compute_conversation_digests(
        add_conflicting_columns(documents(spark, turns, TURNS_SCHEMA))
    )
    assert [row[:5] for row in collect_sorted_rows(digests_df)] == sort_rows(
        compute_expected_digests(turns)
    )
    assert collect_tuples(digests_df.filter("conv_id = 6").select("n_examples")) == [
        (151,)
    ]


def test_sample_data_round_trips_with_one_shuffle(spark, sample):
    turns_df = read_table(spark, sample(0.01), "conversations")
    digests_df = compute_conversation_digests(turns_df)
    assert get_query_plan(digests_df).count("Exchange") == 1
    assert [row[:5] for row in collect_sorted_rows(digests_df)] == sort_rows(
        compute_expected_digests(collect_tuples(turns_df))
    )


def test_empty_input_returns_no_digests(spark):
    assert (
        collect_tuples(compute_conversation_digests(documents(spark, [], TURNS_SCHEMA)))
        == []
    )


def test_rejects_control_string_that_escaping_could_produce():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end="#60")
