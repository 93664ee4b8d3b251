"""Test snapshot deduplication against brute force and rendering against hand-written cases. All turns are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from textwarden.cluster import create_local_df
from textwarden.llm import jobs
from textwarden.llm.chat import ChatTemplate, format_chats


def log(spark, rows):
    return create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def render_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def sort_turns_by_hash(texts) -> list[tuple[str, str]]:
    return [
        ("user", text)
        for text in sorted(
            texts, key=lambda text: hashlib.md5(f"4:user:{text}".encode()).digest()
        )
    ]


def reference_maximal_chats(chats: dict) -> dict:
    def is_prefix_or_duplicate(conv_id, turns):
        return any(
            other[: len(turns)] == turns and (other != turns or other_id < conv_id)
            for other_id, other in chats.items()
        )

    return {
        conv_id: render_chatml(turns)
        for conv_id, turns in chats.items()
        if not is_prefix_or_duplicate(conv_id, turns)
    }


def test_renders_chat_with_training_spans(spark, all_plans):
    rows = [
        (1, 1, "assistant", "Héllo 👋"),
        (1, 0, "user", "Hi"),
        (1, 2, "user", "Bye"),
        (1, 3, "assistant", ""),
    ]
    result = format_chats(log(spark, rows), ChatTemplate("[", "] ", "\n"))
    (row,) = result.collect()
    assert row[:4] == (
        1,
        0,
        4,
        "[user] Hi\n[assistant] Héllo 👋\n[user] Bye\n[assistant] \n",
    )
    assert [row.text[start:end] for start, end in row.learned_spans] == [
        "Héllo 👋\n",
        "\n",
    ]
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", all_plans(result))


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_keeps_only_maximal_conversations_for_any_turn_numbering_and_part_size(
    spark, turns_per_part
):
    rng = random.Random(0)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = {conv_id: rng.choices(turns, k=rng.randint(1, 5)) for conv_id in range(300)}
    rows = [
        (conv_id, turn_number, *turn)
        for conv_id, chat in chats.items()
        for turn_number, turn in zip(sorted(rng.sample(range(-3, 9), len(chat))), chat)
    ]
    actual = dict.fromkeys(reference_maximal_chats(chats), "")
    for row in (
        format_chats(log(spark, rows), turns_per_part=turns_per_part)
        .orderBy("part")
        .collect()
    ):
        actual[row.conv_id] += row.text
    assert actual == reference_maximal_chats(chats)


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
        (1, None, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [
        (None, 0, "user", long_text),
        (2, 0, "user", "same"),
        (3, 5, "user", "same"),
    ]
    turns_df = log(spark, rows).withColumns(
        {"part": lit(7), "conversation": lit(8), "end": lit(9)}
    )
    assert {row.conv_id: row.text for row in format_chats(turns_df).collect()} == {
        1: render_chatml([*sort_turns_by_hash("ab"), ("unknown", "")]),
        None: render_chatml([("user", long_text)]),
        2: render_chatml([("user", "same")]),
    }
    assert format_chats(turns_df.limit(0)).collect() == []


def test_splits_tied_turns_across_parts_without_data_loss(spark):
    texts = [f"text {i}" for i in range(1000)]
    rows = [(conv_id, None, "user", text) for conv_id in (1, 2) for text in texts] + [
        (2, 1, "assistant", "end")
    ]
    parts = format_chats(log(spark, rows), turns_per_part=50).orderBy("part").collect()
    assert [row[:2] for row in parts] == [(2, i) for i in range(len(parts))]
    assert max(row.n_turns for row in parts) < 100
    assert "".join(row.text for row in parts) == render_chatml(
        [*sort_turns_by_hash(texts), ("assistant", "end")]
    )


def test_job_renders_full_conversation_log(spark, data_dir):
    chats = {}
    for row in (
        pq.read_table(f"{data_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        chats.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert {
        row.conv_id: row.text
        for row in jobs.formatted_conversations(spark, data_dir).collect()
    } == reference_maximal_chats(chats)
