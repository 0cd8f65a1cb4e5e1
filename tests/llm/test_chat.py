"""Tests for chat formatting. All conversations and attachments are synthetic."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from loanatlas.llm.chat import digest_conversations, format_conversations
from loanatlas.llm.chat_template import (
    CONTROL_STRINGS,
    AttachmentTokenRates,
    ConversationFormatter,
    Text,
    escape,
    parse_turns,
    unescape,
)
from tests.llm.corpus import with_conflicting_columns
from tests.tables import make_df, collect_sorted

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
PARTS_SCHEMA = (
    "conv_id INT, turn INT, role STRING, content ARRAY<STRUCT<type: STRING, text: STRING, "
    "ref: STRING, width: INT, height: INT, seconds: DOUBLE, pages: INT>>"
)
FRAGMENTS = [*CONTROL_STRINGS, *"\\[]<>/\ns😀", "INST", "[\\INST]"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(ROLES, st.lists(ADVERSARIAL_TEXT, max_size=4)), max_size=5))
def test_control_string_injection_cannot_alter_turns_or_loss_mask(turns):
    formatter = ConversationFormatter(AttachmentTokenRates())
    for role, parts in turns:
        formatter.add_turn(role, map(Text, parts))
        assert not any(control in escape("".join(parts)) for control in CONTROL_STRINGS)
    messages = [(role, "".join(parts)) for role, parts in turns]
    assert parse_turns(formatter.text()) == messages
    loss_texts = [
        unescape(formatter.text()[start:end]) for start, end in formatter.loss
    ]
    assert loss_texts == [
        text for role, text in messages if role == "assistant" and text
    ]


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"text": "See [IMAGE]: "},
        {"type": "image", "ref": "a.png", "width": 57, "height": 28},
        {"type": "audio", "ref": "b.wav", "seconds": 1.5},
        None,
        {"type": "document", "ref": "c.pdf", "pages": 2},
    ]
    assistant_parts = [
        {"type": "text", "text": "Here"},
        {"type": "image", "ref": "d.png", "width": 3_136, "height": 1_568},
        {"type": "text", "text": "!"},
        {"type": "video", "ref": "e.mp4"},
        {"type": "audio", "seconds": float("nan")},
    ]
    turns_df = make_df(
        spark,
        PARTS_SCHEMA,
        [
            (1, 1, "assistant", assistant_parts),
            (1, 0, "user", user_parts),
            (1, 2, "tool"),
        ],
    )
    [row] = format_conversations(turns_df, parts="content").collect()
    assert row.text == (
        r"<s>[INST]See [\IMAGE]: [IMAGE][AUDIO][DOCUMENT][/INST]"
        "[REPLY]Here[IMAGE]![DOCUMENT][AUDIO]</s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert [row.text[start:end] for start, end in row.loss] == ["Here", "!"]
    assert all(
        row.text.startswith(f"[{attachment.kind.upper()}]", attachment.start)
        for attachment in row.attachments
    )
    assert [
        (attachment.turn, attachment.ref, attachment.n_tokens)
        for attachment in row.attachments
    ] == [
        *[(0, "a.png", 3), (0, "b.wav", 38), (0, "c.pdf", 3_000)],
        *[(1, "d.png", 56 * 28), (1, "e.mp4", None), (1, None, None)],
    ]
    assert (row.n_turns, row.n_attachment_tokens) == (3, 3 + 38 + 3_000 + 56 * 28)


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, "c"),
    ]
    rows += [(1, 0, "user", "a"), (1, 1, "assistant", None), (None, 0, "system", "")]
    turns_df = with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows)).selectExpr(
        "*", "1 AS parts", "2 AS segment"
    )
    assert collect_sorted(
        format_conversations(turns_df), "conv_id", "segment", "text"
    ) == [
        (None, 0, "<s>[SYS][/SYS]"),
        (1, None, "<s>[INST]last[/INST]"),
        (
            1,
            0,
            "<s>[INST]a[/INST][INST]a[/INST][INST]b[/INST][ROLE][SAYS]c[/ROLE][REPLY]</s>",
        ),
    ]
    assert (
        digest_conversations(
            format_conversations(make_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )


def test_large_conversation_is_segmented_and_round_trips(spark):
    messages = [
        (("user", "assistant")[turn % 2], f"{turn} </s>\\") for turn in range(5_000)
    ]
    messages.append(("assistant", "é" * 1_000_000))
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(7, turn, *message) for turn, message in enumerate(messages)][::-1],
    )
    formatted_df = format_conversations(turns_df.repartition(4))
    assert collect_sorted(formatted_df, "n_turns") == [(1,), *[(1_000,)] * 5]
    loss_text = "".join(text for role, text in messages if role == "assistant")
    [digest] = collect_sorted(digest_conversations(formatted_df))
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    assert digest[:5] == (
        7,
        5_001,
        sha256(transcript),
        len(loss_text),
        sha256(loss_text),
    )


def test_turns_with_duplicate_or_null_numbers_are_split_into_bounded_pieces(spark):
    # Synthetic test data.
    rows = [
        (None, turn, "assistant", f"reply {i:02}")
        for turn in (0, None)
        for i in range(25)
    ]
    turns_df = spark.createDataFrame(
        rows[::-1], "conv_id BIGINT, turn INT, role STRING, text STRING"
    )
    formatted_df = format_conversations(turns_df, turns_per_segment=10)
    assert {
        (row.segment, row.piece): row.n_turns for row in formatted_df.collect()
    } == {
        (segment, piece): size
        for segment in (0, None)
        for piece, size in enumerate([10, 10, 5])
    }
    [digest] = digest_conversations(formatted_df).collect()
    loss_text = "".join(content for *_, content in rows)
    assert (digest.n_turns, digest.loss_sha256) == (
        50,
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )
