"""Tests for formatting conversations and parsing them back into turns. All turns are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, make_conflicting_columns, get_executed_plan
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    collect_dicts,
    create_df,
    stored,
)
from wardcast.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    RoleState,
    build_chat_segments,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from wardcast.llm.queries import TABLES, TURN_DIGESTS_SQL, conversation_digests

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "_": None}
TOOL_TEMPLATE = ChatTemplate(
    {
        "user": RoleState("<|user|>\n", "<|end|>\n", ("assistant",)),
        "assistant": RoleState(
            "<|assistant|>\n",
            "<|end|>\n",
            ("user", "tool"),
            True,
            loss_on_text=True,
            loss_on_closing=True,
        ),
        "tool": RoleState("<|tool|>\n", "<|end|>\n", ("assistant",)),
    },
    first_roles=("user",),
)


def create_turns_df(spark, rows):
    schema = TABLES["conversations"] | make_conflicting_columns(
        "position", "state", "segments"
    )
    return create_df(spark, [dict(zip(schema, row)) for row in rows], schema)


def test_applies_template_with_loss_only_on_assistant_text(spark):
    rows = [
        (1, 7, "assistant", "4</s>"),
        (1, -1, "system", "Be brief."),
        (1, 2, "user", "2\\2?"),
    ]
    formatted_df = format_conversations(create_turns_df(spark, rows))
    example = formatted_df.first()
    assert (
        example.text
        == "<s><<SYS>>\nBe brief.\n<</SYS>>\n[INST] 2\\\\2? [/INST][ANSWER] 4<\\/s></s>"
    )
    assert [segment.text for segment in example.segments if segment.loss] == ["4<\\/s>"]
    assert get_executed_plan(formatted_df).count("Exchange hashpartitioning") == 1
    assert not any(
        operator in get_executed_plan(formatted_df)
        for operator in ("EvalPython", "InArrow", "InPandas")
    )


def test_state_machine_finds_first_invalid_role_transition(spark):
    expected = {
        "suaua": (None, True),
        "uau": (None, False),
        "aua": (0, True),
        "uua": (1, True),
        "uasua": (2, True),
    }
    expected |= {"uat": (2, False), "u_a": (1, True), "s": (None, False)}
    rows = [
        (conv_id, turn, ROLES[role], "x")
        for conv_id, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    actual = (
        format_conversations(create_turns_df(spark, rows)).orderBy("conv_id").collect()
    )
    assert [(row.first_bad_position, row.is_complete) for row in actual] == list(
        expected.values()
    )
    assert all(row.is_valid == (row.first_bad_position is None) for row in actual)


@pytest.mark.parametrize(
    "template", [INSTRUCTION_TEMPLATE, TOOL_TEMPLATE], ids=["instructions", "tools"]
)
def test_arbitrary_text_and_roles_round_trip_without_turn_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *(control[:2] for control in template.controls),
        *"\\\\<[ \n\r$é\U0001f600\0",
        "\\E",
        "/s>",
    ]
    texts = [
        None,
        "",
        "[INST]" * 100_000,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(600)),
    ]
    rows = [
        (n % 50, n, rng.choice([*ROLES.values(), texts[-1 - n % 9]]), text)
        for n, text in enumerate(texts)
    ]
    parsed_cols = {
        "turns": parse_turns(F.col("text"), template),
        "learned": extract_loss_text(F.col("segments"), template),
    }
    actual = collect_by_id(
        format_conversations(create_turns_df(spark, rows), template).withColumns(
            parsed_cols
        ),
        "conv_id",
    )
    assistant = template.states["assistant"]
    assert len(actual) == 50
    for conv_id, example in actual.items():
        turns = [
            {"role": role or "", "text": text or ""}
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        loss_texts = (
            turn["text"] + assistant.closing * assistant.loss_on_closing
            for turn in turns
            if turn["role"] == "assistant"
        )
        assert (example["turns"], example["learned"]) == (turns, "".join(loss_texts))


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "assistant", "z"),
        *[(None, 1, "user", "a")] * 2,
    ]
    (example,) = (
        format_conversations(create_turns_df(spark, rows))
        .select("conv_id", parse_turns(F.col("text"))["text"])
        .collect()
    )
    assert example == (None, ["z", "a", "a", "b", "last"])
    assert format_conversations(create_turns_df(spark, [])).count() == 0


@pytest.mark.usefixtures("either_join")
def test_segments_are_independent_of_block_size(spark):
    rng = random.Random(1)
    turns_df = create_turns_df(
        spark,
        [
            (
                1,
                rng.choice([None, *range(-20, 200)]),
                rng.choice(list(ROLES.values())),
                str(n),
            )
            for n in range(300)
        ],
    )
    multi_block, single_block = (
        collect_dicts(
            build_chat_segments(turns_df, turns_per_block=size).orderBy("position")
        )
        for size in (3, 1000)
    )
    assert multi_block == single_block and [
        row["position"] for row in multi_block
    ] == list(range(300))


@pytest.mark.parametrize(
    "changes",
    [
        {"begin": "#"},
        {"begin": "a\\b"},
        {"begin": "INST"},
        {"begin": "##"},
        {"stranger": RoleState("[INST]", "[/X]")},
    ],
)
def test_rejects_template_that_cannot_round_trip(changes):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **changes)


def test_digests_of_parsed_output_match_source_turns(spark, small_tables):
    rows = sorted(
        stored(small_tables, "conversations"), key=itemgetter("conv_id", "turn")
    )
    expected = []
    for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
        turns = [(row["role"], row["text"] or "") for row in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        states = INSTRUCTION_TEMPLATE.states
        formatted_turns = (
            states[role].opening + text.replace("\\", "\\\\") + states[role].closing
            for role, text in turns
        )
        expected.append(
            {
                "conv_id": conv_id,
                "n_turns": len(turns),
                "turns_sha256": sha256(
                    "".join(f"{role}\n{text}\n" for role, text in turns).encode()
                ).hexdigest(),
                "loss_chars": len(loss_text),
                "loss_sha256": sha256(loss_text.encode()).hexdigest(),
                "formatted_chars": len(
                    INSTRUCTION_TEMPLATE.begin + "".join(formatted_turns)
                ),
            }
        )
    actual_df = conversation_digests(
        create_df(spark, rows, TABLES["conversations"])
    ).select(*expected[0])
    assert_same_rows(collect_dicts(actual_df), expected)
    with duckdb.connect() as conn:
        sql_result = conn.register(
            "conversations", to_arrow_table(rows, TABLES["conversations"])
        ).sql(TURN_DIGESTS_SQL)
        assert_same_rows(
            collect_dicts(actual_df.drop("formatted_chars")),
            sql_result.to_arrow_table().to_pylist(),
        )


def test_formatted_conversations_are_independent_of_block_size(spark):
    # Synthetic turns: one long conversation with an unknown role and a null turn number, plus many short ones.
    turns_df = spark.range(90).selectExpr(
        "if(id < 30, 0, nullif(id DIV 3, 20)) AS conv_id",
        "if(id < 30, nullif(id, 29), id % 3) AS turn",
        "CASE WHEN id = 17 THEN 'tool' WHEN id % 2 = 0 THEN 'user' ELSE 'assistant' END AS role",
        "'</s> ' || id AS text",
    )
    single_block, multi_block = (
        format_conversations(turns_df, turns_per_block=n).orderBy("conv_id").collect()
        for n in (99, 4)
    )
    assert multi_block == single_block and len(single_block) == 21
    assert (
        single_block[1].first_bad_position,
        len(single_block[1].segments),
        single_block[1].is_complete,
    ) == (17, 90, True)
