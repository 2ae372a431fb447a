"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    read_columns,
    table,
    with_clashing_columns,
)
from tests.support.rows import collect_multiset, collect_rows
from tests.support.sessions import NO_COALESCE_CONF, create_isolated_session
from wardbook.llm import queries
from wardbook.llm.chat_formatting import (
    turns_to_events,
    format_conversations,
    compute_conversation_digests,
)
from wardbook.llm.chat_template import ChatTemplate

EVENTS_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*TEMPLATE.controls, *"\\<|>/s[\n😀"])
).map("".join)


def parse_messages(formatted_df):
    """Concatenate each conversation's rows in order and parse them into messages."""
    texts = {}
    for conv_id, text in collect_rows(
        formatted_df.orderBy("section", "part"), "conv_id", "text"
    ):
        texts[conv_id] = texts.get(conv_id, "") + text
    return {conv_id: list(TEMPLATE.parse(text)) for conv_id, text in texts.items()}


def reference_digests(turns):
    """Compute the expected digests directly from the turns, without rendering them."""
    by_conversation, digests = defaultdict(list), {}
    for conv_id, turn, role, text in turns:
        by_conversation[conv_id].append(
            (turn is None, turn or 0, role or "", text or "")
        )
    for conv_id, messages in by_conversation.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        loss_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        num_escapes = sum(
            transcript.count(control) for control in ("\\", *TEMPLATE.controls)
        )
        length = (
            len(transcript)
            + (len("<||></s>") - len("\n\n")) * len(messages)
            + num_escapes
        )
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        digests[
            conv_id, len(messages), transcript_hash, len(loss_text), loss_hash, length
        ] = 1
    return digests


def test_query_matches_reference_and_sql_definition(spark, folders):
    result_df = queries.conversation_digests(spark, folders["medium"])
    turns = read_columns(
        folders["medium"], "conversations", "conv_id", "turn", "role", "text"
    )
    assert collect_multiset(result_df) == reference_digests(turns)
    sql = queries.sql_definition("conversation_digests")
    assert_matches_sql(result_df, sql, folders["medium"], "conversations")


def test_digests_match_reference_for_adversarial_and_edge_case_turns(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]", r"<|user|>\n<|>", "\\"]
    choices = (
        [None, *range(-1, 40)],
        [None, *range(6)],
        [None, "user", "assistant"],
        texts,
    )
    turns = [tuple(map(rng.choice, choices)) for _ in range(400)]
    input_df = with_clashing_columns(table(spark, turns, TURNS_SCHEMA))
    assert collect_multiset(queries.digests_of_turns(input_df)) == reference_digests(
        turns
    )


def test_many_null_turn_messages_are_spread_across_partitions(spark):
    turns = [
        (None, None, ["user", "assistant"][n % 2], f"t{n % 7}") for n in range(6_000)
    ]
    turns += [(1, 0, "user", "alone")]
    events_df = turns_to_events(
        table(create_isolated_session(spark, NO_COALESCE_CONF), turns, TURNS_SCHEMA)
    )
    formatted_df = format_conversations(events_df, section_turns=50)
    partition_sizes_df = formatted_df.groupBy(spark_partition_id()).agg(
        F.sum(F.length("text")).alias("n")
    )
    assert 3 * max(sizes := collect_rows(partition_sizes_df, "n")) < sum(sizes)
    assert collect_multiset(
        compute_conversation_digests(formatted_df)
    ) == reference_digests(turns)


def test_skewed_turn_is_split_only_at_message_boundaries(spark):
    kinds = ["message", "delta", "delta", "message", "edit"]
    log = [(1, seq, 0, kinds[seq % 5], "user", f"t{seq}") for seq in range(200)]
    log += [
        (1, 150, 1, "message", "user", "abandoned"),
        (1, 200, 1, "message", "user", "last"),
    ]
    events_df = table(spark, log * 2, EVENTS_SCHEMA)
    unsplit_df, split_df = (
        format_conversations(events_df, section_turns=num_turns)
        for num_turns in (1_000, 2)
    )
    assert parse_messages(split_df) == parse_messages(unsplit_df) and (
        unsplit_df.count(),
        split_df.count(),
    ) == (1, 21)


@settings(max_examples=300)
@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS)))
def test_control_tokens_in_role_and_text_are_escaped(turns):
    rendered = [TEMPLATE.render(*turn) for turn in turns]
    assert list(TEMPLATE.parse("".join(map("".join, rendered)))) == turns
    assert not any(
        control in body for _, body, _ in rendered for control in TEMPLATE.controls
    )


@pytest.mark.parametrize(
    "markers", [{"turn_end": "###"}, {"role_end": ":"}, {"turn_start": "\\n"}]
)
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)


def test_applies_deltas_edits_and_regenerations(spark):
    log = [
        (1, 1, 0, "message", "user", "Name a frut"),
        (1, 2, 1, "message", "assistant", None),
        (1, 3, 1, "delta", None, "A what?"),
        (1, 4, 2, "message", "user", "Never mind"),
        (1, 5, 0, "edit", None, "Name a fruit"),
        (1, 6, 1, "message", "assistant", "Leek"),
        (1, 7, 1, "regenerate", None, "Ba"),
        (1, 8, 1, "delta", None, "na"),
        (1, 8, 1, "delta", None, "na"),
        (1, 9, 1, "delta", None, "na</"),
        (1, 10, 1, "delta", None, "s>"),
        (1, 11, 1, "typing", None, "..."),
    ]
    [row] = format_conversations(table(spark, reversed(log), EVENTS_SCHEMA)).collect()
    assert row.text == r"<|user|>Name a fruit</s><|assistant|>Banana<\/s></s>"
    assert [row.text[start:stop] for start, stop in row.loss_spans] == [r"Banana<\/s>"]


@pytest.mark.parametrize("sizes", [{}, {"section_turns": 3, "part_chars": 30}])
def test_out_of_order_events_match_sequential_replay(spark, sizes):
    rng, log, expected = random.Random(0), [], {}
    for conv_id in range(30):
        messages = expected[conv_id] = []
        for seq in range(60):
            kinds = ["message", "delta", "edit", "regenerate"]
            [kind] = rng.choices(kinds, [8, 8, 1, 1]) if messages else kinds[:1]
            text = f"t{seq}"
            role = rng.choice(["user", "assistant"])
            if kind == "delta":
                messages[-1] = messages[-1][0], messages[-1][1] + text
            elif kind == "message":
                messages.append((role, text))
            else:
                turn = rng.randrange(len(messages))
                messages[turn:] = [(messages[turn][0], text)]
            log.append((conv_id, seq, len(messages) - 1, kind, messages[-1][0], text))
    log += rng.sample(log, 200)
    rng.shuffle(log)
    formatted_df = format_conversations(table(spark, log, EVENTS_SCHEMA), **sizes)
    assert parse_messages(formatted_df) == expected
    assert all(collect_rows(formatted_df, "whole")) != bool(sizes)
    turn_counts = dict(
        collect_rows(compute_conversation_digests(formatted_df), "conv_id", "n_turns")
    )
    assert turn_counts == {
        conv_id: len(messages) for conv_id, messages in expected.items()
    }


def test_large_conversation_is_split_and_round_trips(spark):
    turns = [
        (7, n, ["user", "assistant"][n % 2], f"😀 {n} [INST]") for n in range(5_000)
    ]
    turns.append((7, 5_000, "assistant", "long " * 600_000))
    formatted_df = format_conversations(
        turns_to_events(table(spark, turns, TURNS_SCHEMA))
    )
    assert formatted_df.count() == 6
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
    loss_text = "".join(text for *_, role, text in turns if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    length = sum(map(len, collect_rows(formatted_df, "text")))
    assert collect_rows(compute_conversation_digests(formatted_df)) == [
        (7, 5_001, digests[0], len(loss_text), digests[1], length)
    ]


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    turns = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    turns += [(1, 0, "user", "a"), (1, -3, None, None), (None, 0, "tool", "")]
    events_df = with_clashing_columns(
        turns_to_events(table(spark, turns, TURNS_SCHEMA))
    )
    assert parse_messages(format_conversations(events_df)) == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("tool", "")],
    }


def test_handles_empty_event_log(spark):
    assert (
        compute_conversation_digests(
            format_conversations(table(spark, [], EVENTS_SCHEMA))
        ).collect()
        == []
    )
