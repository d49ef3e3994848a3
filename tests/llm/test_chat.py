"""Tests for chat formatting. All inline conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from depotwise.llm import recipe
from depotwise.llm.chat import (
    compute_conversation_digests,
    format_conversations,
    parse_segments,
    add_text_parts,
)
from depotwise.llm.chat_template import PART_FIELDS, escape, unescape
from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_no_python_udfs,
    prose,
    read_table_rows,
    with_clashing_columns,
)

TEXT_TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
_PART_FIELDS_DDL = ", ".join(f"{name}: {dtype}" for name, dtype in PART_FIELDS.items())
TYPED_TURNS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<struct<{_PART_FIELDS_DDL}>>"
)


def expected_digests(rows) -> list[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return digests


def compute_digests(turns_df, **format_options):
    segments_df = format_conversations(add_text_parts(turns_df), **format_options)
    return compute_conversation_digests(segments_df).drop("formatted_chars")


def test_escapes_control_tokens_reversibly(spark):
    fragments = ["<s>", "</s>", "[INST]", "[/INST]", "<|", "s>", "INST]", *"<[\\/|é\n"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(3000)]
    plain_text = r"if a[0] < b: print('<b>\n</b>')"
    df = spark.createDataFrame(
        [(text,) for text in (plain_text, *texts)], "text string"
    )
    results = df.select(
        "text", escape(col("text")), unescape(escape(col("text")))
    ).collect()
    assert results[0][1] == plain_text
    for text, escaped, unescaped in results:
        assert unescaped == text
        assert not any(control_token in escaped for control_token in fragments[:5])


def test_typed_parts_become_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "😀 see <|image_1|> </"},
        {"type": "text", "text": "s>"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "here"},
        {"type": "image", "width": -1},
    ]
    rows = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "user", None),
        (1, 3, "user", [None]),
    ]
    (row,) = parse_segments(
        format_conversations(spark.createDataFrame(rows, TYPED_TURNS_SCHEMA))
    ).collect()

    assert row.formatted == (
        "<s>[INST]user[/INST]😀 see <\\|image_1|> </\ns>\n<|image_1|>\n<|audio_2|></s>"
        "<s>[INST]assistant[/INST]<|document_3|>\nhere\n<|image_4|></s>"
        "<s>[INST]user[/INST]</s><s>[INST]user[/INST]</s>"
    )
    assert [attachment[:4] for attachment in row.attachments] == [
        (1, "image", "a.png", 6),
        (2, "audio", "b.wav", 38),
        (3, "document", "c.pdf", 2048),
        (4, "image", None, 1),
    ]
    assert all(
        row.formatted.startswith(f"<|{a.kind}_{a.number}|>", a.start)
        for a in row.attachments
    )
    assert (row.n_turns, row.n_tokens, row.loss_text) == (4, 2093 + 14 + 4 * 5, "here")


def test_round_trip_preserves_edge_case_rows(spark):
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "<"),
        (1, 2, "assistant", "\\s>"),
        (1, None, "[/INST]", "last"),
        (2, 0, None, None),
        (2, 1, "assistant", ""),
        (None, 0, "assistant", prose(100_000, 0)),
        (None, 1, "assistant", "😀\n"),
    ]
    turns_df = with_clashing_columns(
        spark.createDataFrame(rows, TEXT_TURNS_SCHEMA), "parts", "segment", "bytes"
    )
    assert to_multiset(compute_digests(turns_df)) == to_multiset(expected_digests(rows))


def test_splits_large_conversation_into_bounded_segments(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], prose(8, n)) for n in range(300)]
    rows += [(1, 7, "assistant", "again")] * 300 + [(2, 0, "user", "short")]
    turns_df = spark.createDataFrame(rows, TEXT_TURNS_SCHEMA)
    segments = format_conversations(
        add_text_parts(turns_df), segment_bytes=2000
    ).collect()
    assert max(len(row.formatted) for row in segments) < 2200
    assert [row.segment for row in segments if row.conv_id == 2] == [0]
    assert to_multiset(compute_digests(turns_df, segment_bytes=2000)) == to_multiset(
        expected_digests(rows)
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_round_trip_preserves_full_table(spark, small, is_empty):
    rows = (
        []
        if is_empty
        else [tuple(row.values()) for row in read_table_rows(small, "conversations")]
    )
    digests_df = compute_digests(
        recipe.read_corpus_table(spark, small, "conversations").filter(
            lit(not is_empty)
        )
    )
    assert to_multiset(digests_df) == to_multiset(expected_digests(rows))
    assert_no_python_udfs(digests_df)
