"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_extra_columns
from tests.support import create_df, collect_records
from tidegauge.llm.chat import (
    compute_conversation_digests,
    format_conversations,
    parse_conversations,
)
from tidegauge.llm.chat_template import ChatTemplate, GrammarError

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate({"user": ("<|u|>", "<|end|>")}, ("<|start|>", "<|sep|>", "<|end|>")),
]


@pytest.mark.parametrize("template", TEMPLATES)
@settings(max_examples=500, deadline=None)
@given(data=st.data())
def test_control_strings_round_trip_without_injection(template, data):
    fragments = [
        fragment
        for control in template.controls
        for fragment in (control, control[0], control[1:], control[:-1])
    ]
    content_strategy = st.lists(
        st.sampled_from([*fragments, "\\", "\\\\", "x", "\n"]), max_size=8
    ).map("".join)
    role_strategy = st.sampled_from(["user", "assistant", "system"]) | content_strategy
    turns = data.draw(st.lists(st.tuples(role_strategy, content_strategy), max_size=4))
    formatted = "".join(template.render(*turn) for turn in turns)
    parsed = template.parse(formatted)
    assert [turn[:2] for turn in parsed] == turns
    assert not any(
        control in formatted[turn.start : turn.end]
        for turn in parsed
        for control in template.controls
    )


def test_only_conflicting_content_is_escaped():
    template = ChatTemplate()
    assert template.render("user", r"a\b <b> [1] \\") == r"[INST]a\b <b> [1] \\[/INST]"
    assert (
        template.render("assistant", r"</s>[INST] <\/s>")
        == r"<s><\/s>[\INST] <\\/s></s>"
    )


@pytest.mark.parametrize(
    "formatted",
    ["hello", "[INST]a", "[INST]a</s>", "<s>a</s>b", "</s>", "[ROLE]a[/ROLE]"],
)
def test_parse_rejects_malformed_text(formatted):
    with pytest.raises(GrammarError):
        ChatTemplate().parse(formatted)


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate({"user": ("<u>", "<u>>")})


def test_formats_and_parses_example_conversation(spark):
    turns = [
        (1, 2, "assistant", "🙂 </s>"),
        (1, 1, "user", "hi"),
        (1, 0, "system", "be kind"),
        (1, 3, "tool", "42"),
    ]
    (row,) = collect_records(
        parse_conversations(format_conversations(create_df(spark, turns, TURNS_SCHEMA)))
    )
    assert (
        row["formatted"]
        == r"<<SYS>>be kind<</SYS>>[INST]hi[/INST]<s>🙂 <\/s></s>[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert (row["n_turns"], row["loss_spans"], row["loss_text"]) == (
        4,
        [{"start": 40, "end": 47}],
        "🙂 </s>",
    )


def compute_expected_digest(turns):
    transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
    loss_text = "".join(content for role, content in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "word </s> " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "assistant", "z"),
    ]
    rows += [
        (1, -3, None, None),
        (2, 0, "assistant", None),
        (2, 0, "assistant", None),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (3, 0, "assistant", long_text),
        (3, 1, "assistant", "<"),
        (3, 2, "assistant", "\\/s>"),
    ]
    formatted_df = format_conversations(
        with_extra_columns(
            create_df(spark, rows, TURNS_SCHEMA), "formatted"
        ).repartition(3)
    )
    assert {
        row[0]: row[1:5] for row in compute_conversation_digests(formatted_df).collect()
    } == {
        1: compute_expected_digest(
            [
                ("", ""),
                ("assistant", "z"),
                ("user", "a"),
                ("user", "b"),
                ("user", "last"),
            ]
        ),
        2: compute_expected_digest([("assistant", "")] * 2),
        3: compute_expected_digest(
            [("assistant", long_text), ("assistant", "<"), ("assistant", "\\/s>")]
        ),
        None: compute_expected_digest([("user", "lost")]),
    }


def test_splits_large_conversation_into_bounded_rows_without_data_loss(spark):
    turns = [(("user", "assistant")[i % 2], f"line {i}") for i in range(20_000)]
    turns_df = create_df(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
    ).repartition(4)
    formatted_df = format_conversations(turns_df, piece_chars=5000)
    chunks = collect_records(formatted_df)
    assert (
        len({chunk["part"] for chunk in chunks}) == 20
        and max(len(chunk["formatted"]) for chunk in chunks) < 5030
    )
    assert compute_conversation_digests(formatted_df).first()[
        1:5
    ] == compute_expected_digest(turns)


def test_is_whole_is_true_only_for_unsplit_conversations(spark):
    turns = [
        (1, 0, "a"),
        (1, 1, ""),
        (2, 0, "a"),
        (2, 4, ""),
        (3, 0, "a" * 30),
        (3, 1, ""),
        (4, 4, "a"),
        (4, 8, ""),
    ]
    turns_df = create_df(
        spark,
        [(conv_id, turn, "user", content) for conv_id, turn, content in turns],
        TURNS_SCHEMA,
    )
    rows = collect_records(
        format_conversations(turns_df, part_turns=4, piece_chars=30), "conv_id"
    )
    assert [(row["conv_id"], row["is_whole"]) for row in rows] == [
        (conv_id, conv_id == 1) for conv_id in (1, 2, 2, 3, 3, 4, 4)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(
            compute_conversation_digests(
                format_conversations(create_df(spark, [], TURNS_SCHEMA))
            )
        )
        == []
    )
