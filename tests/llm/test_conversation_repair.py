"""Tests for the checkpointed edit search and conversation repair. All chat turns are synthetic."""

import hashlib
import math
import random
from collections import defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormlake.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    extract_repaired_turns,
)
from stormlake.llm.queries import SCHEMAS
from stormlake.llm.turn_edits import (
    END,
    ZERO_FUTURE_COSTS,
    OPENING,
    EditCosts,
    compute_checkpoints,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan, random_prose

COSTS = EditCosts()
TURN_CODES = "suaxSUAX-"


def rows_from_codes(codes: str) -> list[tuple]:
    faults = {"-": "blank", **dict.fromkeys("SUAX", "truncated")}
    return [(code.lower(), "", faults.get(code)) for code in codes]


def cost_and_audit(edits: list) -> tuple[int, str]:
    return sum(edit.cost for edit in edits), "".join(edit.audit for edit in edits)


def make_turns_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS["conversations"]).coalesce(2)


def group_by_conversation(rows: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(tuple(row))
    return conversations


def collect_repair_reports(repairs_df, expected_df=None) -> dict:
    return {
        row[0]: tuple(row[1:])
        for row in build_repair_report(repairs_df, expected_df).collect()
    }


def random_malformed_conversation(
    conv_id, length: int, rng: random.Random
) -> list[tuple]:
    roles = ["user", "assistant"] * 5 + ["system", "tool", "User", "agent", "", None]
    texts = [*EDGE_CASE_TEXTS, "Same.", "Same.", "Done! \x0b\n", "Wide space.\xa0"]
    return [
        (
            conv_id,
            rng.choice([None, -3, *[rng.randrange(length)] * 9]),
            rng.choice(roles),
            (
                rng.choice(texts)
                if rng.random() < 0.4
                else f"Turn {rng.randrange(length)}?"
            ),
        )
        for _ in range(length)
    ]


def test_search_finds_min_cost_valid_repair():
    sequences = [
        "".join(codes)
        for length in range(3)
        for codes in product(TURN_CODES, repeat=length)
    ]
    for sequence in [*sequences, "suU", "aXs", "s-a"]:
        rows = rows_from_codes(sequence)
        expected = min(
            repair
            for repair in brute_force.enumerate_repairs(rows)
            if brute_force.is_valid_conversation(repair[2])
        )
        assert brute_force.min_cost_repair(rows) == expected
        assert (
            cost_and_audit(
                *COSTS.cheapest(sequence + END, [OPENING], ZERO_FUTURE_COSTS)
            )
            == expected[:2]
        )


@settings(max_examples=300, deadline=None)
@given(st.text(TURN_CODES, max_size=40), st.integers(1, 41))
def test_checkpointed_blocks_match_full_sequence_repair(codes, block_size):
    blocks = [codes[i : i + block_size] for i in range(0, len(codes), block_size)] or [
        ""
    ]
    blocks[-1] += END
    checkpoints = compute_checkpoints([COSTS.crossings(block) for block in blocks])
    paths = (
        COSTS.cheapest(block, [entry_state], future_costs)[0]
        for block, (entry_state, future_costs) in zip(blocks, checkpoints)
    )
    edits = [edit for path in paths for edit in path]
    assert (
        cost_and_audit(edits) == brute_force.min_cost_repair(rows_from_codes(codes))[:2]
    )


def test_cost_vectors_are_stored_per_block_and_computed_twice(monkeypatch):
    blocks = []
    original_backward = EditCosts._backward
    monkeypatch.setattr(
        EditCosts,
        "_backward",
        lambda *args: blocks.append(args[1]) or original_backward(*args),
    )
    COSTS.cheapest("uua" * 3_333 + END, [OPENING], ZERO_FUTURE_COSTS)
    assert max(map(len, blocks)) <= 101 and sum(map(len, blocks)) == 20_000


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi."),
        (1, 5, "assistant", " "),
        (1, 6, "user", "Bye."),
        (2, 0, "assistant", "Cut of"),
    ]
    repairs_df = repair_conversations(make_turns_df(spark, rows))
    expected_transcript = (
        "system:Be brief.\nuser:Hello?\nassistant:\nuser:Hi.\nassistant:Bye."
    )
    empty_digest = hashlib.sha256().hexdigest()
    assert collect_repair_reports(
        repairs_df, make_turns_df(spark, [(3, 0, None, None)] * 2)
    ) == {
        1: (
            2,
            1,
            1,
            0,
            2,
            14,
            "KKDIKDR",
            hashlib.sha256(expected_transcript.encode()).hexdigest(),
        ),
        2: (0, 0, 0, 1, 0, 4, "D", empty_digest),
        3: (0, 0, 0, 0, 0, 0, "", empty_digest),
    }
    repaired = sorted(extract_repaired_turns(repairs_df).collect())
    assert (
        "\n".join(f"{row.role}:{row.text}" for row in repaired) == expected_transcript
    )
    assert [row.turn for row in repaired] == [0, 1, None, 2, 6]
    assert get_physical_plan(build_repair_report(repairs_df)).count("Exchange") == 1


def test_custom_edit_costs_change_repair(spark):
    repairs_df = repair_conversations(
        make_turns_df(spark, [(1, 0, "assistant", "Cut of")]), EditCosts(delete=9)
    )
    assert collect_repair_reports(repairs_df)[1][5:7] == (6, "IK")
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)


@pytest.mark.parametrize("limits", [{}, {"block_rows": 6, "block_bytes": 1_000}])
def test_edge_case_rows_and_large_conversation_match_brute_force(
    spark, configure, limits
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [
        row
        for n in range(150)
        for row in random_malformed_conversation(n, 1 + n % 9, rng)
    ]
    rows += (
        random_malformed_conversation(-1, 500, rng)
        + random_malformed_conversation(None, 30, rng)
        + [(200, 1, "user", "Again.")] * 50
    )
    rows += [(201, None, "user", random_prose(1, 40_000)), (202, None, None, None)]
    conflicting_df = make_turns_df(spark, rows).selectExpr(
        "*", *(f"'mine' AS {name}" for name in ("block", "key", "rows"))
    )
    repairs_df = repair_conversations(conflicting_df, **limits)
    conversations = group_by_conversation(rows)
    assert collect_repair_reports(repairs_df) == {
        conv_id: brute_force.repair_report(turns)
        for conv_id, turns in conversations.items()
    }

    repaired = (
        extract_repaired_turns(repairs_df)
        .orderBy("block", "step")
        .select("conv_id", "role", "text")
        .collect()
    )
    annotated = {
        conv_id: brute_force.annotate_faults(turns)
        for conv_id, turns in conversations.items()
    }
    expected = {
        conv_id: brute_force.min_cost_repair(turns)[2]
        for conv_id, turns in annotated.items()
    }
    assert group_by_conversation(repaired) == {
        conv_id: turns for conv_id, turns in expected.items() if turns
    }
    max_block_rows = repairs_df.selectExpr(
        "max(size(filter(edits, made -> made.edit != 'I')))"
    ).first()[0]
    assert max_block_rows == (math.isqrt(500) + 1 if limits else 500)


def test_handles_extreme_turn_numbers_string_ids_and_empty_input(spark):
    turns_df = make_turns_df(
        spark, [(1, -(2**63), "user", "A?"), (1, 2**63 - 1, "assistant", "B.")]
    )
    turns_df = turns_df.withColumn("conv_id", turns_df["conv_id"].cast("string"))
    report_df, empty_df = (
        build_repair_report(repair_conversations(df), df)
        for df in (turns_df, turns_df.limit(0))
    )
    assert [(row.conv_id, row.gaps, row.audit) for row in report_df.collect()] == [
        ("1", None, "KK")
    ]
    assert empty_df.dtypes == report_df.dtypes and not empty_df.collect()
