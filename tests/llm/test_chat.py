import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.support import values
from tickfolio.llm.chat_layouts import Turn, normalize_turns
from tickfolio.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    format_conversations,
    summarize_formatted,
)

RECORDS_SCHEMA = "conv_id bigint, position bigint, record string"

# Synthetic chat turns.
SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Yes?")]
CONVERSION_CASES = [
    (
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"content": "Yes?", "role": "assistant"},
            ]
        },
        "messages",
        SAMPLE_TURNS,
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [
                        {"type": "text", "text": "H"},
                        {"url": "x"},
                        {"text": "i"},
                    ],
                }
            ]
        },
        "message_parts",
        SAMPLE_TURNS[:1],
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "H"}, {"url": "x"}, {"text": "i"}],
                },
                {"role": "assistant", "content": '[{"text": "only looks like parts"}]'},
                {"role": "tool", "content": None},
            ]
        },
        "mixed_messages",
        [
            ("user", "Hi"),
            ("assistant", '[{"text": "only looks like parts"}]'),
            ("tool", ""),
        ],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yes?"},
            ]
        },
        "speakers",
        SAMPLE_TURNS,
    ),
    ({"instruction": "Hi", "input": "", "output": "Yes?"}, "instruction", SAMPLE_TURNS),
    (
        {"instruction": "Hi", "input": None, "output": "Yes?"},
        "instruction",
        SAMPLE_TURNS,
    ),
    (
        {"instruction": "Add", "input": "1", "output": "2"},
        "instruction",
        [("user", "Add\n\n1"), ("assistant", "2")],
    ),
    (
        {"completion": "Yes?", "prompt": "Hi", "meta": {"prompt": "x"}},
        "prompt_completion",
        SAMPLE_TURNS,
    ),
    (
        {"system": "Be kind", "prompt": "Hi", "response": "Yes?"},
        "prompt_response",
        [("system", "Be kind"), *SAMPLE_TURNS],
    ),
    (
        {"question": {"text": "Hi", "votes": 3}, "answer": {"text": "Yes?"}},
        "question_answer",
        SAMPLE_TURNS,
    ),
    (
        {"messages": [{"role": "tool", "content": None}, {"content": "x"}]},
        "messages",
        [("tool", ""), ("", "x")],
    ),
    ({"question.text": "Hi", "answer.text": "Yes?"}, None, []),
    ({"prompt": "Hi"}, None, []),
    ([1, 2], None, []),
]


def make_message_record(role, text):
    return json.dumps({"messages": [{"role": role, "content": text}]})


def expected_summary(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def format_and_summarize(records, **options):
    formatted_df = format_conversations(normalize_turns(records), **options)
    return values(summarize_formatted(formatted_df).drop("formatted_chars"))


def test_detects_and_normalizes_each_layout(frame):
    rows = [
        (conv_id, 0, json.dumps(record))
        for conv_id, (record, _, _) in enumerate(CONVERSION_CASES)
    ]
    records = frame(
        RECORDS_SCHEMA, *rows, (98, 0, "{not json"), (99, 0, None)
    ).withColumn("layout", F.lit("extra"))
    normalized_rows = normalize_turns(records).orderBy("conv_id").collect()
    expected = [(layout, turns) for _, layout, turns in CONVERSION_CASES] + [
        (None, [])
    ] * 2
    assert [
        (row.layout, [tuple(turn) for turn in row.turns or []])
        for row in normalized_rows
    ] == expected


def test_accepts_custom_layouts_and_rejects_ambiguous_ones(frame):
    records = frame(RECORDS_SCHEMA, (1, 0, '{"a": {"b": "Hi"}}'))
    assert tuple(
        normalize_turns(records, {"own": [Turn("user", "a.b")]}).first().turns[0]
    ) == ("user", "Hi")
    with pytest.raises(ValueError, match="same fields"):
        normalize_turns(
            records, {"one": [Turn("user", "a")], "two": [Turn("assistant", "a")]}
        )


def test_applies_chat_template_and_computes_loss_spans(frame):
    records = frame(
        RECORDS_SCHEMA,
        (1, 1, make_message_record("assistant", "😀</s>")),
        (1, 0, make_message_record("user", "[INST] a\\b")),
    )
    row = format_conversations(normalize_turns(records)).first()
    assert (
        row.formatted == "<|user|>\n[\\INST] a\\\\b</s>\n<|assistant|>\n😀<\\/s></s>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["😀<\\/s>"]


def test_adversarial_roles_and_texts_round_trip(frame):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "<",
        "|",
        ">",
        "/s>",
        "\n",
        "\r",
        " ",
        "$1",
        "😀",
        "assistant",
        " ",
        "\x00",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = {
        n: [
            (rng.choice(["assistant", fuzz_text()]), fuzz_text())
            for _ in range(n % 9 + 1)
        ]
        for n in range(200)
    }
    chats[200] = [("assistant", "long </s> " * 100_000)]
    records = frame(
        RECORDS_SCHEMA,
        *(
            (n, position, make_message_record(*turn))
            for n, turns in chats.items()
            for position, turn in enumerate(turns)
        ),
    )
    assert format_and_summarize(records.repartition(3), part_size=4) == [
        expected_summary(*chat) for chat in chats.items()
    ]

    escaped = values(
        frame("text string", *((fuzz_text(),) for _ in range(500))).select(
            escape(F.col("text"))
        )
    )
    assert not any(control in text for text in escaped for control in CONTROL_STRINGS)


def test_handles_nulls_position_ties_and_duplicate_rows(frame):
    user = ("user", "a")
    answer = ("assistant", "b")
    late = ("user", "late")
    rows = [
        (1, None, late),
        (1, 0, user),
        (1, 0, answer),
        (1, 0, user),
        (1, -300, late),
        (None, 0, user),
    ]
    records = frame(
        RECORDS_SCHEMA,
        *(
            (conv_id, position, make_message_record(*turn))
            for conv_id, position, turn in rows
        ),
        (2, 0, None),
    )
    assert format_and_summarize(records) == [
        expected_summary(None, [user]),
        expected_summary(1, [late, answer, user, user, late]),
    ]
    assert format_and_summarize(frame(RECORDS_SCHEMA)) == []
