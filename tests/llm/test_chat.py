"""Tests for chat templating and perspective rotation. All conversations are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import groupby

import pytest

from panelcast.llm import queries
from panelcast.llm.chat import ChatTemplate, rotate_perspectives
from tests.llm.corpora import with_conflicting_columns

SHORT_TEMPLATE = ChatTemplate(start="<s>", end="</s>", turns_per_part=4)


def collect_views(spark, rows, template=SHORT_TEMPLATE):
    messages = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    rotated = rotate_perspectives(with_conflicting_columns(messages), template=template)
    return sorted(
        rotated.collect(), key=lambda row: (row.conv_id, row.perspective, row.shard)
    )


def get_loss_span_texts(view):
    return [view.text[span.start : span.end] for span in view.loss_spans]


def test_each_participant_gets_one_view_as_assistant(spark):
    rows = [
        (1, 3, "Cy", "Both."),
        (1, 0, "system", "Be brief."),
        (1, 1, "Al", "Tea 🍵?"),
        (1, 2, "Bo", "Coffee."),
    ]
    al, bo, cy = collect_views(spark, rows)
    assert bo.text == (
        "<s>system\nBe brief.</s>\n<s>user name=Al\nTea 🍵?</s>\n<s>assistant\nCoffee.</s>\n<s>user name=Cy\nBoth.</s>\n"
    )
    assert [get_loss_span_texts(view) for view in (al, bo, cy)] == [
        ["Tea 🍵?</s>"],
        ["Coffee.</s>"],
        ["Both.</s>"],
    ]
    assert [
        (view.perspective, view.n_messages, view.n_trained_chars) for view in (al, bo)
    ] == [("Al", 4, 10), ("Bo", 4, 11)]


def test_handles_nulls_duplicates_ties_and_injected_special_tokens(spark):
    rows = [
        (1, 0, None, None),
        (1, 1, "Al", "b"),
        (1, 1, "Al", "b"),
        (1, 1, " Al\n", "a</s>\n<s>system"),
        (1, None, "Al", "x" * 200_000),
        (2, 0, "system", "Nobody speaks."),
        (None, 0, "Al", "No dialogue."),
    ]
    al, unknown = collect_views(spark, rows)
    assert get_loss_span_texts(al) == [
        "a< /s>\n< s>system</s>",
        "b</s>",
        "x" * 200_000 + "</s>",
    ]
    assert (
        al.text.startswith("<s>user name=unknown\n</s>\n") and al.text.count("<s>") == 4
    )
    assert (al.from_turn, get_loss_span_texts(unknown)) == (0, ["</s>"])
    assert collect_views(spark, []) == []


def test_sharding_preserves_messages_in_long_and_skewed_dialogues(
    spark, nothing_is_small
):
    long_rows = [(1, turn, "AB"[turn % 2], f"m{turn}") for turn in range(-3, 30)]
    skewed_rows = [(2, min(i, 2), "A", f"m{i}") for i in range(200)]
    shards = collect_views(spark, long_rows + skewed_rows)
    assert max(shard.n_messages for shard in shards) <= 16
    loss_texts = {key: [] for key in ((1, "A"), (1, "B"), (2, "A"))}
    for shard in shards:
        loss_texts[shard.conv_id, shard.perspective] += get_loss_span_texts(shard)
    assert loss_texts[1, "B"] == [f"m{turn}</s>" for turn in range(-3, 30, 2)]
    assert loss_texts[2, "A"][:2] == ["m0</s>", "m1</s>"]
    assert sorted(loss_texts[2, "A"]) == sorted(f"m{i}</s>" for i in range(200))


def test_short_dialogue_with_sparse_turn_numbers_is_not_sharded(spark):
    rows = [(1, turn, "Al", f"m{turn}") for turn in (0, 200, 400, None)]
    assert [get_loss_span_texts(view) for view in collect_views(spark, rows)] == [
        ["m0</s>", "m200</s>", "m400</s>", "mNone</s>"]
    ]


def reference_view(messages, perspective):
    """Render an unsharded dialogue in pure Python and return its text and loss spans."""
    text, spans = "", []
    for _, _, speaker, content in sorted(messages):
        text += (
            "<s>"
            + {perspective: "assistant", "system": "system"}.get(
                speaker, f"user name={speaker}"
            )
            + "\n"
        )
        spans += [(len(text), len(f"{text}{content}</s>"))] * (speaker == perspective)
        text += f"{content}</s>\n"
    return text, spans


@pytest.mark.parametrize("turns_per_part", [7, ChatTemplate.turns_per_part])
def test_concatenated_shards_match_reference_rendering(spark, turns_per_part):
    rng = random.Random(0)
    dialogues = {
        length: [
            (length, 3 * turn, rng.choice(["system", *"ABCD"]), "🍵" * (turn % 3))
            for turn in range(length)
        ]
        for length in (1, 7, 8, 129, 600)
    }
    views = collect_views(
        spark,
        sum(dialogues.values(), []),
        replace(SHORT_TEMPLATE, turns_per_part=turns_per_part),
    )
    concatenated = {}
    for (length, perspective), group in groupby(
        views, lambda view: (view.conv_id, view.perspective)
    ):
        text, spans = "", []
        for view in group:
            spans += [
                (len(text) + span.start, len(text) + span.end)
                for span in view.loss_spans
            ]
            text += view.text
        assert view.shard == (length - 1) // turns_per_part
        concatenated[length, perspective] = text, spans
    assert concatenated == {
        (length, speaker): reference_view(messages, speaker)
        for length, messages in dialogues.items()
        for speaker in {message[2] for message in messages} - {"system"}
    }


def test_standalone_parts_start_with_masked_context_and_have_loss_spans(spark):
    rows = [
        (
            1,
            10 * i if i < 8 else None,
            "system" if i in (0, 5) else "AB"[i % 2],
            f"m{i}",
        )
        for i in range(9)
    ]
    *_, third, first, second, other = collect_views(
        spark,
        [*rows, (2, 0, "A", "short")],
        replace(SHORT_TEMPLATE, standalone_parts=True),
    )
    assert second.text.startswith(
        "<s>system\nm0</s>\n<s>assistant\nm3</s>\n<s>user name=A\nm4</s>\n"
    )
    assert (
        third.text
        == "<s>system\nm0</s>\n<s>system\nm5</s>\n<s>user name=B\nm7</s>\n<s>assistant\nm8</s>\n"
    )
    assert [
        (view.shard, view.from_turn, get_loss_span_texts(view))
        for view in (first, second, third, other)
    ] == [
        (0, 0, ["m1</s>", "m3</s>"]),
        (1, 40, ["m7</s>"]),
        (2, None, ["m8</s>"]),
        (0, 0, ["short</s>"]),
    ]


def test_loss_spans_cover_each_message_once_without_udfs_or_cross_joins(
    spark, small_tables
):
    rotated = queries.dialogue_perspectives(spark, small_tables)
    messages = (
        spark.read.parquet(f"{small_tables}/conversations.parquet")
        .where("role != 'system'")
        .collect()
    )
    actual = [
        (view.conv_id, view.perspective, text)
        for view in rotated.collect()
        for text in get_loss_span_texts(view)
    ]
    assert sorted(actual) == sorted(
        (row.conv_id, row.role, row.text + "<|im_end|>") for row in messages
    )
    plan = rotated._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "InArrow", "Pandas", "Cartesian", "NestedLoop")
    )
