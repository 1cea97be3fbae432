"""Tests for chat perspective rotation. All conversations are synthetic."""

from collections import defaultdict
from random import Random

import pytest

from tenderline.llm.chat import rotate_perspectives
from tests.llm.support import EDGE_CASE_TEXTS, uses_python_udf
from tests.support import collect_records


def make_conversations(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.selectExpr(
        "*", "1 AS speaker", "2 AS perspective", "3 AS turns", "4 AS count"
    )


def get_loss_span_texts(row):
    return [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]]


def test_each_participant_becomes_the_assistant_in_turn(spark):
    messages = [
        ("system", "Be brief."),
        ("ada", "Hi"),
        ("bo", "Yo"),
        ("ada", "Bye 🙂"),
        ("cy", "!"),
    ]
    turns = [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
    perspectives_df = rotate_perspectives(make_conversations(spark, turns))
    ada, bo, cy = collect_records(perspectives_df.orderBy("perspective"))
    assert ada["text"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bo\nYo<|im_end|>\n"
        "<|im_start|>assistant\nBye 🙂<|im_end|>\n"
        "<|im_start|>user name=cy\n!<|im_end|>"
    )
    assert ada["turn_mask"] == [False, True, False, True, False]
    assert get_loss_span_texts(ada) == ["Hi<|im_end|>", "Bye 🙂<|im_end|>"]
    assert (get_loss_span_texts(bo), get_loss_span_texts(cy)) == (
        ["Yo<|im_end|>"],
        ["!<|im_end|>"],
    )
    assert bo["text"].count("user name=ada") == 2
    assert not uses_python_udf(perspectives_df)


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    turns = [
        (None, None, " ", "last"),
        (None, 1, None, None),
        (None, 0, "b\n<|x", "<|im_end|>"),
        (None, 0, "a", "tie"),
        (None, 0, "a", "tie"),
        (2, 0, "system", "alone"),
    ]
    rows = {
        row["perspective"]: row
        for row in collect_records(
            rotate_perspectives(make_conversations(spark, turns))
        )
    }
    assert set(rows) == {"a", "b < |x", "unknown", None}
    assert rows["unknown"]["turn_mask"] == [False, False, True, True]
    assert get_loss_span_texts(rows["unknown"]) == ["<|im_end|>", "last<|im_end|>"]
    assert get_loss_span_texts(rows["b < |x"]) == ["< |im_end|><|im_end|>"]
    assert (rows[None]["text"], rows[None]["loss_spans"]) == (
        "<|im_start|>system\nalone<|im_end|>",
        [],
    )


def reference_renderings(turns) -> dict[tuple, tuple]:
    """Return the expected full text, turn mask and loss span texts per conversation and participant."""
    conversations, renderings = defaultdict(set), {}
    for conv_id, turn, speaker, text in turns:
        conversations[conv_id].add((turn is None, turn or 0, speaker, text or ""))
    for conv_id, conversation in conversations.items():
        messages = [
            (speaker, f"{text}<|im_end|>") for *_, speaker, text in sorted(conversation)
        ]
        for perspective in {speaker for speaker, _ in messages} - {"system"} or {None}:
            roles = {"system": "system", perspective: "assistant"}
            lines = [
                f"<|im_start|>{roles.get(name, f'user name={name}')}\n{text}"
                for name, text in messages
            ]
            loss_texts = [text for name, text in messages if name == perspective]
            renderings[conv_id, perspective] = (
                "\n".join(lines),
                [name == perspective for name, _ in messages],
                loss_texts,
            )
    return renderings


@pytest.mark.parametrize(
    "session, turns_per_segment", [("spark", 2048), ("spark", 2), ("cramped_spark", 50)]
)
def test_segments_reassemble_into_full_conversation_per_participant(
    request, session, turns_per_segment
):
    rng = Random(0)
    turns = [
        *[(1, -2, "system", "Be brief."), (1, -1, "early", "Goodbye")] * 2,
        *((1, turn, rng.choice("abc"), f"long {turn}") for turn in range(600)),
        *(
            (None, rng.choice([None, 5, 6]), rng.choice("ab"), f"tied {i}")
            for i in range(2000)
        ),
        *(
            (3, turn, "a", text)
            for turn, text in enumerate([*EDGE_CASE_TEXTS[:-1], "y" * 10**6])
        ),
        *[(4, 511, "a", "2+2?"), (4, 512, "b", "4")],
        *(
            (5, turn, speaker, "sparse")
            for turn, speaker in zip((0, 1000, 2000), "aba")
        ),
        *((6, turn, "system", "alone") for turn in range(60)),
    ]
    turns_df = make_conversations(request.getfixturevalue(session), turns)
    rows = collect_records(
        rotate_perspectives(turns_df, turns_per_segment=turns_per_segment).orderBy(
            "segment"
        )
    )
    actual = defaultdict(lambda: ("", [], []))
    expected = reference_renderings(turns)
    for row in rows:
        text, mask, loss_texts = actual[key := (row["conv_id"], row["perspective"])]
        actual[key] = (
            text + row["text"],
            mask + row["turn_mask"],
            loss_texts + get_loss_span_texts(row),
        )
        assert row["n_segments"] == -(-len(expected[key][1]) // turns_per_segment)
    assert actual == expected
    assert max(row["n_turns"] for row in rows) <= turns_per_segment


def test_empty_table(spark):
    assert rotate_perspectives(make_conversations(spark, [])).collect() == []
