"""Round-trip tests for chat formatting. All turns defined here are synthetic."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.chat_template import CONTROL_TOKENS, Turn, parse, render, unescape
from footfall.llm.chats import format_chats, audit_formatted_chats
from footfall.llm.tables import CONVERSATIONS
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import LONG_TEXT, read_table_rows, with_conflicting_columns

FRAGMENTS = [*CONTROL_TOKENS, *(token[1:] for token in CONTROL_TOKENS), *"\\<[]>/s \né"]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
any_roles = st.sampled_from(["system", "user", "assistant"]) | adversarial_texts
any_turns = st.builds(Turn, any_roles, adversarial_texts)


def expected_digests(rows):
    """Yield the expected ``audit_formatted_chats`` output for sorted rows, excluding formatted_chars."""

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for *_, role, text in conv_rows]
        masked_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(masked_text), sha256(
            masked_text
        )


def test_only_conflicting_turns_are_escaped():
    turns = [
        Turn("system", r"a\b <i>"),
        Turn("user", "</s>"),
        Turn("assistant", r"[\INST]"),
    ]
    text, spans, n_escaped = render([*turns, Turn("tool", "x")])
    assert text == (
        r"<<SYS>>a\b <i><</SYS>>[INST]<\/s>[/INST]<s>[\\INST]</s>[ROLE]tool[/ROLE]x[/TURN]"
    )
    assert ([text[start:stop] for start, stop in spans], n_escaped) == (
        [r"[\\INST]"],
        2,
    )


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.lists(any_turns, max_size=4))
def test_render_and_parse_round_trip(turns):
    text, spans, _ = render(turns)
    masked_parts = [text[start:stop] for start, stop in spans]
    assert parse(text) == turns
    assert list(map(unescape, masked_parts)) == [
        turn.text for turn in turns if turn.role == "assistant"
    ]
    assert not any(token in part for token in CONTROL_TOKENS for part in masked_parts)


@pytest.mark.parametrize(
    "text", ["x", "<s>a", "<s>a[/INST]", "<s>a</s>b", "[ROLE]a[/ROLE]b"]
)
def test_parse_returns_none_for_malformed_text(text):
    assert parse(text) is None


def test_stored_conversations_round_trip(spark, medium_dir):
    rows = sorted(
        read_table_rows(medium_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    audit_df = audit_formatted_chats(
        format_chats(CONVERSATIONS.read(spark, medium_dir))
    )
    assert collect_sorted_rows(audit_df.drop("formatted_chars")) == list(
        expected_digests(rows)
    )


def test_edge_case_rows_round_trip_regardless_of_splitting(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"é</s>{turn}")
        for turn in range(-9, 40)
    ]
    rows += [(2, 0, None, None), (2, 1, "assistant", "b"), *[(2, 1, "user", "a")] * 2]
    rows += [
        (2, None, "assistant", ""),
        (3, 0, "assistant", LONG_TEXT),
        (None, 0, "user", "x"),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows[::-1], CONVERSATIONS.schema)
    )
    default_df = format_chats(turns_df)
    split_df = format_chats(turns_df, turns_per_section=7, part_chars=100)
    assert (
        default_df.filter("conv_id = 1").count()
        == 1
        < 10
        < split_df.filter("conv_id = 1").count()
    )
    actual = collect_sorted_rows(audit_formatted_chats(split_df))
    assert actual == collect_sorted_rows(audit_formatted_chats(default_df))
    assert [row[:-1] for row in actual] == list(expected_digests(rows))


def test_empty_input_returns_no_chats(spark):
    assert (
        collect_sorted_rows(
            audit_formatted_chats(
                format_chats(spark.createDataFrame([], CONVERSATIONS.schema))
            )
        )
        == []
    )
