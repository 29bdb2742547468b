"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pytest

from tests.compare import in_order
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.made_up import create_df
from visitmart.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    expand_conversations,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "</s>",
    "<|",
    "|>",
    "[INST]",
    "<|im_end|>",
    "&#60;",
    "&#38;",
    *"&#;<|>\n\\ aé😀",
]


def generate_adversarial_turns() -> list[tuple]:
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", None, "assistant|>\n", ">"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(8))),
        )
        for conv_id in range(80)
        for turn in range(150 if conv_id == 0 else rng.randrange(6))
    ]
    edge_cases = [
        (1, None, "assistant", None),
        (2, 0, "user", "tie"),
        (None, 0, "assistant", LONG_TEXT),
    ]
    return [*rows, *rows[-5:], *edge_cases]


def reference_digests(rows: list[tuple]) -> list[tuple]:
    sorted_rows = in_order(
        [(*turn_key, role or "", text or "") for *turn_key, role, text in rows]
    )
    digests = []
    for conv_id, conv_rows in groupby(sorted_rows, lambda row: row[0]):
        turns = [row[2:] for row in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        digests.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return digests


def test_each_reply_yields_example_with_full_history(spark):
    messages = [
        ("user", "é?"),
        ("assistant", "a</s>"),
        ("user", "b?"),
        ("assistant", "c"),
    ]
    messages.append(("user", "!"))
    turns_df = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, turn, *row) for turn, row in enumerate(messages)][::-1],
    )
    examples = sorted(expand_conversations(turns_df).collect())
    first = "<|user|>\né?</s>\n<|assistant|>\na&#60;/s></s>\n"
    second = first + "<|user|>\nb?</s>\n<|assistant|>\nc</s>\n"
    assert [row.text for row in examples] == [
        first,
        second,
        second + "<|user|>\n!</s>\n",
    ]
    assert [row.text[row.loss_start : row.loss_end] for row in examples] == [
        "a&#60;/s>",
        "c",
        "",
    ]
    assert [row.trainable for row in examples] == [True, True, False]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")],
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rows = generate_adversarial_turns()
    examples_df = expand_conversations(
        with_conflicting_columns(create_df(spark, TURNS_SCHEMA, rows)), template, 20_000
    )
    digests_df = compute_conversation_digests(examples_df, template)
    assert [row[:5] for row in in_order(digests_df)] == reference_digests(rows)
    assert not any("[INST]" in row.text for row in examples_df.collect())
    plan = digests_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_long_conversation_is_spread_across_partitions(spark):
    turns_df = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, turn, "assistant", "reply " * 20) for turn in range(400)],
    )
    examples_df = expand_conversations(turns_df, task_bytes=200_000)
    partition_ids_df = examples_df.selectExpr("spark_partition_id() AS task")
    counts = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(counts) == 400 and max(counts) <= 100


def test_empty_input(spark):
    assert (
        compute_conversation_digests(
            expand_conversations(create_df(spark, TURNS_SCHEMA, []))
        ).count()
        == 0
    )
