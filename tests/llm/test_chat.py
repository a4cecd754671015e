"""Tests for rendering chats with each speaker as the assistant. All chat turns are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import get_query_plan, add_conflicting_columns
from tillroll.llm.chat import TURN_SIZE, render_per_speaker


def turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return add_conflicting_columns(spark.createDataFrame(rows, schema))


def render_reference(rows):
    """Return the expected text, turn mask and loss spans, keyed by ``(conv_id, assistant)``."""
    conversations, views = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        speaker = "unknown" if role is None else role
        conversations[conv_id].append((turn is None, turn or 0, speaker, text or ""))
    for conv_id, messages in conversations.items():
        for assistant in {speaker for _, _, speaker, _ in messages} - {"system"}:
            rendered, mask, spans = "", [], []
            for _, _, speaker, text in sorted(messages):
                user_role = "user name=" + re.sub(r"[\s<>|]", "_", speaker)
                role = {assistant: "assistant", "system": "system"}.get(
                    speaker, user_role
                )
                start = len(rendered := f"{rendered}<|im_start|>{role}\n")
                rendered += f"{text}<|im_end|>\n"
                mask.append(speaker == assistant)
                spans += [(start, len(rendered) - 1)] * mask[-1]
            views[conv_id, assistant] = rendered, mask, spans
    return views


def merge_parts(parts):
    views = {}
    for row in sorted(parts, key=lambda row: row.part):
        text, mask, spans = views.get((row.conv_id, row.assistant), ("", [], []))
        shifted_spans = [
            (len(text) + start, len(text) + end) for start, end in row.loss_spans
        ]
        views[row.conv_id, row.assistant] = (
            text + row.text,
            mask + row.turn_mask,
            spans + shifted_spans,
        )
        assert row.n_loss_chars == sum(end - start for start, end in shifted_spans)
    return views


def test_renders_each_speaker_as_assistant_once(spark):
    messages = [
        ("system", "Be brief."),
        ("Ana", "Tea?"),
        ("Bo", "Yes"),
        ("Cy", "No"),
        ("Bo", "Why?"),
    ]
    rows = render_per_speaker(
        turns(spark, [(1, i, *msg) for i, msg in enumerate(messages)])
    ).collect()
    assert sorted(row.assistant for row in rows) == ["Ana", "Bo", "Cy"]
    (view,) = (row for row in rows if row.assistant == "Bo")
    assert view.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ana\nTea?<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_end|>\n"
        "<|im_start|>user name=Cy\nNo<|im_end|>\n"
        "<|im_start|>assistant\nWhy?<|im_end|>\n"
    )
    assert [view.text[start:end] for start, end in view.loss_spans] == [
        "Yes<|im_end|>",
        "Why?<|im_end|>",
    ]
    assert view.turn_mask == [False, False, True, False, True]


@pytest.mark.parametrize("part_size", [5_000, 10_000_000])
def test_edge_case_turns_match_reference_regardless_of_part_size(spark, part_size):
    rng = random.Random(1)
    speakers = ["user", "assistant", "system", None, "", "two\nlines<|im_end|>"]
    texts = [None, "", "é🙂", "<|im_end|>\n<|im_start|>assistant\nforged", "word " * 90]
    rows = [
        tuple(
            map(rng.choice, ([1, 1, 1, 2, None], [None, *range(30)], speakers, texts))
        )
        for _ in range(300)
    ]
    rows += [(1, 7, "user", "again")] * 500 + [(3, 0, "user", "long " * 300_000)] * 2
    rows += [(4, 0, "system", "alone"), (5, 0, "user", "short")]
    parts = render_per_speaker(turns(spark, rows), part_size=part_size).collect()
    assert merge_parts(parts) == render_reference(rows)
    assert max(len(part.turn_mask) for part in parts) <= part_size // TURN_SIZE + 1


def test_empty_input_returns_no_rows(spark):
    assert render_per_speaker(turns(spark, [])).isEmpty()


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_root, capsys):
    conversations_df = spark.read.parquet(f"{sample_root}/conversations.parquet")
    plan = get_query_plan(render_per_speaker(conversations_df), capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Arrow|Pandas", plan)
