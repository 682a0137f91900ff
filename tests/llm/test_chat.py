"""Test chat formatting on synthetic turns: exact round trips and hand-checked multimodal output."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from crewlens.llm.chat import PART_FIELDS, ChatTemplate, format_conversations
from crewlens.llm.queries import conversation_digests

TEXT_SCHEMA = "conv_id long, turn long, role string, text string"
PART_FIELDS_DDL = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)
PARTS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_FIELDS_DDL}>>"
)


def test_adversarial_texts_round_trip_exactly(spark):
    rng = random.Random(1)
    fragments = [
        "<s>",
        "</s>",
        "[INST]",
        "<|content|>",
        "<|image|>",
        *"\\&<|/s>[$\n 😀",
    ]

    def generate_text():
        return rng.choice(
            [None, "", "".join(rng.choices(fragments, k=rng.randint(1, 12)))]
        )

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in [(None, 3), (-5, 900), *((i, 6) for i in range(60))]
    }
    conversations[99] = [("assistant", "é<" * 200_000)]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    conflicting_columns = dict.fromkeys(["parts", "turns", "segment"], lit("extra"))
    result = conversation_digests(
        spark.createDataFrame(rows, TEXT_SCHEMA).withColumns(conflicting_columns)
    )

    def compute_expected(turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        return len(turns), digests[0], len(loss_text), digests[1]

    assert {row[0]: row[1:5] for row in result.collect()} == {
        conv_id: compute_expected(turns) for conv_id, turns in conversations.items()
    }


def test_digests_are_independent_of_segment_boundaries(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    turn_numbers = {
        1: (0, 1),
        2: (255, 256),
        3: (-1, 0),
        4: (300, 301),
        5: (0, None),
        None: (0, 999),
    }
    rows = [
        (conv_id, turn, "assistant", text)
        for conv_id, turns in turn_numbers.items()
        for turn, text in zip(turns, ("b", "a"))
    ]
    actual = conversation_digests(spark.createDataFrame(rows, TEXT_SCHEMA)).collect()
    transcript_digest, loss_digest = (
        sha256(text).hexdigest() for text in (b"assistant\nb\nassistant\na\n", b"ba")
    )
    assert {row[0]: row[1:5] for row in actual} == dict.fromkeys(
        turn_numbers, (2, transcript_digest, 2, loss_digest)
    )


def test_parts_become_ordered_placeholders(spark):
    user_parts = [
        {"type": "text", "text": "see <"},
        {"type": "sticker", "text": "/s>"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "image", "width": -1},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    (row,) = format_conversations(spark.createDataFrame(rows, PARTS_SCHEMA)).collect()
    assert row.text == (
        r"<s>user<|content|>see <\&/s><|image|><|audio|></s>"
        "<s>assistant<|content|><|document|><|image|></s><s>user<|content|></s>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "<|document|><|image|>"
    ]
    assert row.attachments == [
        (0, 2, "image", "a.png", 3),
        (0, 4, "audio", "b.wav", 38),
        (1, 0, "document", "c.pdf", 1024),
        (1, 1, "image", None, 256),
    ]
    assert (row.n_turns, row.attachment_tokens) == (3, 1321)


def test_preserves_duplicate_turn_numbers_and_sorts_nulls_last(spark):
    turns = [
        (None, "user", "z"),
        (0, "user", "b"),
        *[(0, "user", "a")] * 2,
        (0, "tool", "c"),
    ]
    rows = [(1, turn, role, [{"text": text}]) for turn, role, text in turns]
    segments = format_conversations(spark.createDataFrame(rows, PARTS_SCHEMA)).orderBy(
        "segment"
    )
    texts = segments.select(ChatTemplate().turns(col("text"))["text"]).collect()
    assert [row[0] for row in texts] == [["c", "a", "a", "b"], ["z"]]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_splits_oversized_segments_into_bounded_pieces(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    messages = sorted(["copy"] * 21 + [f"line {i}" for i in range(13)] + ["a"] * 3)
    turns = [
        (conv_id, turn, text)
        for conv_id, turn in [(1, 0), (None, None)]
        for text in messages
    ]
    turns += [(1, 9, "end"), (2, 0, "b"), (2, 0, "a")]
    rows = [(conv_id, turn, "user", [{"text": text}]) for conv_id, turn, text in turns]
    random.Random(1).shuffle(rows)
    pieces = format_conversations(
        spark.createDataFrame(rows, PARTS_SCHEMA), turns_per_segment=4
    )
    texts = ChatTemplate().turns(col("text"))["text"]
    actual = {}
    for conv_id, piece_texts in (
        pieces.orderBy("segment", "piece").select("conv_id", texts).collect()
    ):
        actual.setdefault(conv_id, []).append(piece_texts)
    expected_pieces = [messages[i : i + 4] for i in range(0, len(messages), 4)]
    assert actual == {
        1: [*expected_pieces, ["end"]],
        None: expected_pieces,
        2: [["a", "b"]],
    }


def test_digests_cover_all_pieces_of_oversized_segment(spark):
    messages = sorted(str(i % 400) for i in range(700))
    rows = [(1, 0, "assistant", text) for text in messages]
    (row,) = conversation_digests(spark.createDataFrame(rows, TEXT_SCHEMA)).collect()
    assert (row.n_turns, row.loss_sha256) == (
        700,
        sha256("".join(messages).encode()).hexdigest(),
    )


def test_empty_input_returns_no_conversations(spark):
    assert conversation_digests(spark.createDataFrame([], TEXT_SCHEMA)).isEmpty()
