"""Tests for formatting and parsing conversations. All turns are synthetic."""

import base64
import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from partdemand.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from partdemand.llm.content_parts import (
    PARTS,
    Flattener,
    extract_inline_payloads,
    parse_parts,
    text_parts,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import get_executed_plan

TURN_SCHEMA = "conv_id bigint, turn bigint, role string"
CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "<|turn|>",
    "<|content|>",
    "<|image|>",
    "[INST]",
    "[/INST]",
)


def make_typed_turns_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, f"{TURN_SCHEMA}, parts {PARTS}"))


def plain(spark, rows):
    turns = table(spark, rows, f"{TURN_SCHEMA}, text string").withColumn(
        "segment", F.lit("mine")
    )
    return with_conflicting_columns(
        turns.withColumn("parts", text_parts(F.col("text")))
    )


def parse_segments(segments, template=ChatTemplate()):
    formatted = F.col("formatted")
    parsed = segments.withColumn("turns", parse_turns(formatted, template))
    parsed = parsed.withColumn(
        "loss", extract_loss_text(formatted, F.col("loss_spans"), template)
    )
    return parsed.sort("conv_id", "segment").collect()


def make_text_part(text):
    return {"type": "text", "text": text}


def test_media_parts_become_placeholders_with_attachments_and_token_counts(spark):
    question = [
        make_text_part("Compare "),
        {
            "type": "image",
            "uri": "a.png",
            "width": 2688,
            "height": 57,
            "text": "a chart",
        },
        {"type": "AUDIO", "uri": "b.wav", "seconds": 2.01},
        make_text_part(" é"),
    ]
    answer = [
        make_text_part("See"),
        {"type": "document", "uri": "c.pdf", "pages": 2},
        make_text_part("😀!"),
    ]
    (row,) = parse_segments(
        format_conversations(
            make_typed_turns_df(
                spark, [(7, 1, "assistant", answer), (7, 0, "user", question)]
            )
        )
    )
    assert row.formatted == (
        "<s><|turn|>user<|content|>Compare <|image|><|audio|> é</s>"
        "<|turn|>assistant<|content|>See<|document|>😀!</s>"
    )
    assert list(map(tuple, row.attachments)) == [
        ("image", "a.png", 48 * 2, "a chart", 34),
        ("audio", "b.wav", 51, None, 43),
        ("document", "c.pdf", 2048, None, 89),
    ]
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["See", "😀!"]
    assert row.n_tokens == 1 + (4 + 2 + 96 + 51 + 1) + (4 + 1 + 2048 + 2)
    assert [[part.text or part.type for part in turn.parts] for turn in row.turns] == [
        ["Compare ", "image", "audio", " é"],
        ["See", "document", "😀!"],
    ]


def test_edge_case_parts_have_defined_token_counts(spark):
    parts = [
        None,
        {"type": "image", "width": -1},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video", "uri": "d.mp4"},
        {"type": "image", "tokens": 5},
        {"text": "untyped"},
        make_text_part(None),
    ]
    rows = [(1, 0, "user", parts), (1, 1, None, None), (1, 2, "assistant", [])]
    (row,) = format_conversations(make_typed_turns_df(spark, rows)).collect()
    assert [(attachment.type, attachment.tokens) for attachment in row.attachments] == [
        ("image", 48 * 48),
        ("audio", 750),
        ("document", 1024),
        ("image", 5),
    ]
    assert row.formatted.endswith(
        "<|image|>untyped</s><|turn|><|content|></s><|turn|>assistant<|content|></s>"
    )
    assert (row.n_turns, row.loss_spans) == (3, [])


def test_escapes_control_tokens_within_and_across_parts(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_TOKENS,
        "<",
        "[",
        "\\",
        "\\\\",
        "/s>",
        "s>",
        "INST]",
        "|image|>",
        "x",
        "$1",
        "\n",
    ]
    messages = [
        [make_text_part("".join(rng.choices(fragments, k=3))) for _ in range(4)]
        for _ in range(500)
    ]
    rows = [(conv_id, 0, "assistant", parts) for conv_id, parts in enumerate(messages)]
    for row, parts in zip(
        parse_segments(format_conversations(make_typed_turns_df(spark, rows))), messages
    ):
        expected_text = "".join(part["text"] for part in parts)
        assert row.loss == expected_text and row.turns[0].parts == [
            ("text", expected_text)
        ]
        assert list(map(row.formatted.count, CONTROL_TOKENS)) == [1, 1, 1, 1, 0, 0, 0]


@pytest.mark.parametrize("segment_turns", [3, 256])
def test_edge_case_rows_round_trip_in_order_for_any_segment_size(spark, segment_turns):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None, "", "a<|content|>\nb"]
    turns = [None, -2, *range(12)]
    rows = [
        (
            rng.choice([None, *range(8)]),
            *map(rng.choice, (turns, roles, EDGE_CASE_TEXTS)),
        )
        for _ in range(150)
    ]
    rows += [*rows[:10], (9, 0, "assistant", "long </s>" * 100_000)]
    actual = parse_segments(
        format_conversations(plain(spark, rows), segment_turns=segment_turns)
    )
    for conv_id, expected in brute_force.group_conversations(rows).items():
        segments = [row for row in actual if row.conv_id == conv_id]
        assert {row.n_segments for row in segments} == {len(segments)}
        turns = [turn for row in segments for turn in row.turns]
        assert [
            (role, "".join(part.text for part in parts)) for role, parts in turns
        ] == expected
        assistant_texts = (text for role, text in expected if role == "assistant")
        assert "".join(row.loss for row in segments) == "".join(assistant_texts)


def test_segments_split_by_turn_count_not_turn_number(spark):
    rows = [(1, 1_600_000_000 + 1000 * turn, "user", "timed") for turn in range(4)]
    rows += [(2, None, "user", "unnumbered")] * 600
    segments = format_conversations(plain(spark, rows))
    actual = segments.select("conv_id", "segment", "n_segments", "n_turns").collect()
    assert sorted(actual) == [
        (1, 0, 1, 4),
        (2, 0, 3, 256),
        (2, 1, 3, 256),
        (2, 2, 3, 88),
    ]


def test_supports_custom_template_and_visitor(spark):
    class FixedImageTokensFlattener(Flattener):
        def image(self, part):
            return super().image(part.withField("tokens", F.lit(256)))

    template = ChatTemplate(
        "$go;", "$who:", "$says:", "$end;", "$img;", loss_roles=("bot", "tool")
    )
    rows = [(1, 0, "bot", [make_text_part("$end; <s>"), {"type": "image"}])]
    (row,) = parse_segments(
        format_conversations(
            make_typed_turns_df(spark, rows), template, FixedImageTokensFlattener()
        ),
        template,
    )
    assert row.formatted == r"$go;$who:bot$says:$\end; <s>$img;$end;"
    assert row.turns == [("bot", [("text", "$end; <s>"), ("image", None)])]
    assert (row.loss, row.attachments[0].tokens) == ("$end; <s>", 256)


@pytest.mark.parametrize("control", ["", "<<SYS>>", "<s>x", "<\\n>", "<s>"])
def test_rejects_unescapable_control_tokens(control):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(control,))


def test_parses_json_messages_and_falls_back_to_text(spark):
    message = json.dumps(
        [make_text_part("Hi"), {"type": "image", "uri": "a.png", "width": 5}]
    )
    invalid = [
        "[1, 2]",
        '[{"a": 1}]',
        '{"type": "image"}',
        message[:-9],
        f"{message}?",
        "[]",
        None,
    ]
    contents = table(
        spark, [(content,) for content in (message, *invalid)], "content string"
    )
    actual = dict(contents.select("content", parse_parts(F.col("content"))).collect())
    assert [part[:4] for part in actual.pop(message)] == [
        ("text", "Hi", None, None),
        ("image", None, "a.png", 5),
    ]
    assert all(
        [part[:2] for part in parts] == [("text", text)]
        for text, parts in actual.items()
    )


def test_extracts_nested_uris_and_identifies_inline_payloads_by_digest(spark):
    image_bytes = bytes(range(256)) * 4000
    encoded = base64.b64encode(image_bytes).decode()
    payloads = (image_bytes, b"RIFF", b"note", b"not base64!")
    uri = {
        payload: f"sha256:{hashlib.sha256(payload).hexdigest()}" for payload in payloads
    }
    cases = [
        (
            {"type": "image_url", "image_url": {"url": "a.png", "detail": "low"}},
            "image",
            "a.png",
        ),
        ({"type": "Input_Image", "image_url": "b.png"}, "image", "b.png"),
        ({"type": "audio", "path": "c.wav"}, "audio", "c.wav"),
        ({"type": "file", "file": {"file_id": "file-7"}}, "document", "file-7"),
        ({"type": "image_url", "image_url": {}}, "image", None),
        (
            {"type": "image", "url": f"data:image/png;base64,{encoded}"},
            "image",
            uri[image_bytes],
        ),
        (
            {"type": "image", "source": {"type": "base64", "data": encoded}},
            "image",
            uri[image_bytes],
        ),
        (
            {"type": "input_audio", "input_audio": {"data": "UklGRg=="}},
            "audio",
            uri[b"RIFF"],
        ),
        (
            {"type": "file", "source": {"type": "text", "data": "note"}},
            "document",
            uri[b"note"],
        ),
        (
            {"type": "input_file", "file_data": "data:text/plain,note"},
            "document",
            uri[b"note"],
        ),
        ({"type": "audio", "data": "not base64!"}, "audio", uri[b"not base64!"]),
    ]
    message = json.dumps(
        [{"type": "input_text", "text": "Hi"}, *(case[0] for case in cases)]
    )
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, text in enumerate([message, message, None, ""])
    ]
    turns = with_conflicting_columns(table(spark, rows, f"{TURN_SCHEMA}, text string"))
    segments = format_conversations(
        turns.withColumn("parts", parse_parts(F.col("text")))
    )

    row = min(segments.collect())
    assert [(item.type, item.uri) for item in row.attachments] == [
        case[1:] for case in cases
    ]
    assert "Hi<|image|>" in row.formatted and len(row.formatted) < 200
    assert sorted(extract_inline_payloads(turns).collect()) == sorted(
        zip(uri.values(), uri)
    )
    assert extract_inline_payloads(turns.limit(0)).collect() == []
    assert "Python" not in get_executed_plan(segments)


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    result = format_conversations(plain(spark, []))
    assert result.collect() == []
    plan = get_executed_plan(format_conversations(plain(spark, [(1, 0, "user", "Hi")])))
    assert "Python" not in plan and "InArrow" not in plan
