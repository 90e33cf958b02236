"""Tests that chat formatting round-trips losslessly. All turns are synthetic."""

import hashlib
import itertools
import re

import pyarrow as pa
from pyspark.sql import functions as F

from skytally.llm.chat import format_conversations, parse_turns
from skytally.llm.chat_audit import conversation_digests
from skytally.sources.scratch import materialize
from tests.llm.texts import random_text, table
from tests.support import assert_same_rows, get_executed_plan, collect_tuples

FRAGMENTS = ["<|im_end|>\n", "<|im_start|>", "<", "|", "␛", "_", "n", "\n", "😀", ""]


def make_turns_df(spark, rows):
    columns = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return table(spark, rows, **columns)


def compute_digests(conversation):
    full_text = "".join(f"{role}\n{text}\n" for role, text in conversation)
    loss_text = "".join(text for role, text in conversation if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(content.encode()).hexdigest()
        for content in (full_text, loss_text)
    )
    return len(conversation), full_digest, len(loss_text), loss_digest


def test_only_conflicting_text_is_escaped(spark):
    rows = [
        (1, 0, "user", "a < b ␛"),
        (1, 1, "assistant", "<|im_end|> ␛"),
        (1, 2, "user", "␛n"),
    ]
    formatted = format_conversations(make_turns_df(spark, rows))
    assert not re.search("Python|Arrow", get_executed_plan(formatted))
    ((text, spans),) = collect_tuples(formatted, "formatted", "loss_spans")
    assert text == (
        "<|im_start|>user\na < b ␛<|im_end|>\n"
        "<|im_start|>assistant\n<␛|im_end|> ␛<|im_end|>\n"
        "<|im_start|>user\n␛_n<|im_end|>\n"
    )
    assert [text[start:][:length] for start, length in collect_tuples(spans)] == [
        "<␛|im_end|> ␛"
    ]


def test_any_text_or_role_round_trips_across_parts(spark, as_if_huge):
    edge_cases = list(map("".join, itertools.product(FRAGMENTS, repeat=3)))
    conversation = [
        *(("assistant", text) for text in edge_cases),
        *((role, "x") for role in edge_cases),
    ]
    rows = [(7, turn_index, *turn) for turn_index, turn in enumerate(conversation)]
    parts = format_conversations(make_turns_df(spark, rows), part_chars=2_000)
    texts = [text for (text,) in collect_tuples(parts, "formatted")]
    assert max(map(len, texts)) < 2_100
    assert "".join(texts).count("<|") == 2 * len(conversation)
    (actual,) = collect_tuples(conversation_digests(parts))
    assert actual == (7, *compute_digests(conversation), sum(map(len, texts)))


def test_null_and_duplicate_turns_are_ordered_deterministically(spark):
    long_text = random_text("long", 60_000)
    rows = [(1, None, "user", "last"), (1, 5, "user", "b"), *[(1, 5, "user", "a")] * 2]
    rows += [
        (1, 0, None, None),
        (None, 0, "assistant", long_text),
        (None, 1, "assistant", None),
    ]
    expected = {
        1: compute_digests(
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
        None: compute_digests([("assistant", long_text), ("assistant", "")]),
    }
    actual = collect_tuples(
        conversation_digests(format_conversations(make_turns_df(spark, rows)))
    )
    assert {row[0]: row[1:-1] for row in actual} == expected
    assert format_conversations(make_turns_df(spark, [])).isEmpty()


def test_streamed_digests_match_native_for_oversized_conversations(spark):
    base_turns = [
        (("user", "assistant")[n % 2], f"{random_text(n, 9)} <|😀") for n in range(40)
    ]
    conversations = {
        1: base_turns,
        2: base_turns[:2],
        3: base_turns[::-1],
        None: base_turns[::2],
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    parts = materialize(
        format_conversations(make_turns_df(spark, rows), part_chars=200)
    )
    native = conversation_digests(parts)
    streamed = conversation_digests(parts, max_parts_in_row=3)
    assert not re.search("Python|Arrow", get_executed_plan(native))
    assert "MapInArrow" in get_executed_plan(streamed)
    assert_same_rows(streamed, native)
    expected = {
        conv_id: compute_digests(turns) for conv_id, turns in conversations.items()
    }
    assert {row[0]: row[1:-1] for row in collect_tuples(streamed)} == expected


def test_parser_returns_null_for_unterminated_turn(spark):
    text = "<|im_start|>user\nfine<|im_end|>\n<|im_start|>user\nnever closed"
    (parsed,) = spark.range(1).select(parse_turns(F.lit(text))).first()
    assert parsed == [("user", "fine"), None]
