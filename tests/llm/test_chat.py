# All chat turns in this module are synthetic test data.
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from cabstand.llm.chat import (
    CONTROL_STRINGS,
    Turn,
    format_conversations,
    parse,
    render,
    summarize_formatted,
    unescape,
)
from tests.llm.support import frame, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"<[\\ \n>", "/s>", "INST]", "é"]), max_size=6
).map("".join)


def summary(conv_id, *turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(turns):
    text, spans = render(turns)
    assert parse(text) == turns
    assert [unescape(text[start:end]) for start, end in spans] == [
        t.text for t in turns if t.role == "assistant"
    ]


def test_only_conflicting_content_is_escaped():
    text, _ = render(
        [Turn("user", r"a<b [c] \n"), Turn("assistant", "x </s>[INST] y [/INST] z")]
    )
    assert text == r"<s>[INST] a<b [c] \n [/INST] x <\/s>[\INST] y [\/INST] z </s>"


@pytest.mark.parametrize(
    "text", ["", "<s>[INST] a ", "<s>[INST] a </s>", "<s>x[INST] a [/INST]", "<s>a</s>"]
)
def test_parser_rejects_malformed_input(text):
    with pytest.raises(ValueError):
        parse(text)


def test_handles_edge_case_rows_and_long_conversations(spark):
    long_text = "😀 </s>" * 50_000
    long_chat = [
        ("assistant" if turn % 2 else "user", f"turn {turn}") for turn in range(500)
    ]
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, 0, None, None),
        (None, 0, "assistant", long_text),
        *((2, turn, *message) for turn, message in enumerate(long_chat)),
    ]
    formatted = format_conversations(
        with_conflicting_columns(
            frame(spark, SCHEMA, rows[::-1]), "part", "loss_spans"
        ),
        1000,
    )
    expected = [
        summary(
            1,
            ("", ""),
            ("assistant", "a"),
            ("assistant", "a"),
            ("assistant", "b"),
            ("user", "last"),
        ),
        summary(None, ("assistant", long_text)),
        summary(2, *long_chat),
    ]
    assert_rows(
        summarize_formatted(formatted, in_order=True).drop("formatted_chars"), expected
    )
    assert_rows(
        summarize_formatted(formatted.repartition(5)).drop("formatted_chars"), expected
    )
    assert all(
        len(row.text) < 1100 for row in formatted.filter("conv_id = 2").collect()
    )


@pytest.mark.parametrize("hot_id", [7, None])
def test_skewed_conversation_is_split_across_tasks_and_preserves_turn_order(
    unmerged, hot_id
):
    turn_ids = [*range(-150, 1850), 10**15, None]
    hot_chat = [
        ("assistant" if index % 2 else "user", f"[INST] {turn}")
        for index, turn in enumerate(turn_ids)
    ]
    rows = [(hot_id, turn, *message) for turn, message in zip(turn_ids, hot_chat)] + [
        (1, 0, "user", "a"),
        (1, 999, "user", "b"),
    ]
    formatted = format_conversations(
        frame(unmerged, SCHEMA, rows[::-1]), section_turns=100
    )

    parts = formatted.withColumn("task", spark_partition_id()).collect()
    assert max(len(parse(part.text)) for part in parts) == 100
    assert len({part.task for part in parts if part.is_cut}) > 4
    assert [len(parse(part.text)) for part in parts if part.conv_id == 1] == [2]
    expected = [summary(hot_id, *hot_chat), summary(1, ("user", "a"), ("user", "b"))]
    assert_rows(
        summarize_formatted(formatted, in_order=True).drop("formatted_chars"), expected
    )
    assert_rows(
        summarize_formatted(formatted.repartition(5)).drop("formatted_chars"), expected
    )


def test_summarizing_does_not_render_conversations_twice(spark):
    formatted = format_conversations(
        frame(spark, SCHEMA, [(1, 0, "user", "a"), (1, 1, "assistant", "b")])
    )
    assert (
        get_physical_plan(summarize_formatted(formatted, in_order=True)).count(
            "NULLS LAST"
        )
        == 2
    )


def test_empty_input_returns_no_conversations(spark):
    assert_rows(summarize_formatted(format_conversations(frame(spark, SCHEMA, []))), [])
