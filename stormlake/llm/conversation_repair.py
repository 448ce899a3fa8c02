"""Minimum-cost structural repair of chat logs, with an audit trail of every edit.

The unit of work is a *block*: an array of consecutive rows from one conversation. A typical conversation
fits in one block and needs one shuffle. An oversized conversation of n rows is split into blocks of
sqrt(n) rows, which are searched independently. Only a small summary of each block is sent to a single task
to compute the checkpoints between blocks (see ``turn_edits``). The search in Python receives one code per
row and no text.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.functions import with_pushdown_barrier, named_columns
from stormlake.llm.columns import with_arrow_columns, bind_variables
from stormlake.llm.numbering import with_global_index
from stormlake.llm.turn_edits import (
    END,
    MUST_GO,
    ZERO_FUTURE_COSTS,
    OPENING,
    EditCosts,
    compute_checkpoints,
)
from stormlake.llm.workspace import Workspace, open_workspace
from stormlake.sources.storage import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")

_NUM_SALTS = 256
_REPORTS_PER_BATCH = 5_000
_SUMMED_FIELDS = ("n_turns", *FAULT_TYPES, "illegal", "cost")
_PREVIOUS_TURN_SCHEMA = "struct<turn: bigint, role: string>"
_TRIMMED_TEXT_SQL = r"trim(TRAILING ' \t\n\u000B\u000C\r' FROM text)"
_FAULT_TYPE_SQL = f"""CASE
    WHEN NOT text RLIKE r'[^\\x20\\x09-\\x0D]' THEN 'blank'
    WHEN seen_before THEN 'duplicate'
    WHEN right({_TRIMMED_TEXT_SQL}, 1) NOT IN ('.', '!', '?') THEN 'truncated'
END"""
_SORTED_ROWS_SQL = f"sort_array(collect_list(struct(turn, role, text, seen_before, {_FAULT_TYPE_SQL} AS fault)))"
_ROLE_INDEX_SQL = "find_in_set(left(row.role, 1), 's,u,a') + 1"
_TURN_CODE_SQL = f"""CASE
    WHEN row.fault IS NULL THEN substr('xsua', {_ROLE_INDEX_SQL}, 1)
    WHEN row.fault = 'truncated' THEN substr('XSUA', {_ROLE_INDEX_SQL}, 1)
    ELSE '{MUST_GO}'
END"""
_BLOCK_SIGNATURE_SQL = with_pushdown_barrier(
    f"concat(array_join(transform(rows, row -> {_TURN_CODE_SQL}), ''), if(is_last, '{END}', ''))"
)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    block_rows: int = 10_000,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Find the minimum-cost repair of each conversation in ``conv_id, turn, role, text`` rows.

    Rows are ordered by ``turn`` (nulls first), then role and text. Each row gets the first fault that applies:
    ``blank`` if it has no words, ``duplicate`` if an earlier row has the same role and text, or ``truncated``
    if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate rows are deleted. Other rows are kept,
    assigned a new role or deleted, and empty turns are inserted, so that the role initials match
    ``(s?(ua)+)?``. Cost ties are broken by the ASCII order of the edit initials.

    The result has one row per block: ``conv_id``, a zero-based ``block``, ``is_whole`` (true if the conversation
    was not split), and ``edits``, a list of ``edit, cost, turn, role, text, fault`` with the post-edit role.
    ``n_turns`` counts turn numbers not seen earlier, and ``illegal`` counts invalid role transitions. Pass the
    result to ``extract_repaired_turns`` or ``build_repair_report``.

    A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and repeated
    rows count as duplicates. Long texts are compared and kept in full. Other columns are ignored, and empty
    input gives empty output. A conversation that exceeds ``block_rows`` or ``block_bytes`` is split across
    tasks, which does not affect its edits.
    """
    rows = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    sizes = rows.groupBy("conv_id").agg(
        *named_columns(n_rows="count(*)", n_bytes="sum(octet_length(text))")
    )
    large_conversations = sizes.filter(
        f"n_rows > {block_rows} OR n_bytes > {block_bytes}"
    )
    large_conversations = materialize(
        large_conversations.selectExpr("conv_id AS large_id", "n_rows"), "conversations"
    )
    if large_conversations.isEmpty():
        return _apply_block_edits(_build_single_blocks(rows), costs)
    with open_workspace(turns.sparkSession, "conversations") as workspace:
        keyed_rows = _with_conversation_sizes(rows, large_conversations, workspace)
        blocks = workspace.result(
            _with_boundary_states(
                workspace.store(_split_into_blocks(keyed_rows, workspace)), costs
            )
        )
    block_dfs = _build_single_blocks(
        keyed_rows.filter("key IS NULL")
    ), blocks.selectExpr("*", "false AS is_whole")
    return DataFrame.union(
        *(_apply_block_edits(block_df, costs) for block_df in block_dfs)
    )


def extract_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return the repaired turns as ``conv_id, block, step, turn, role, text``; block and step define their order.

    ``turn`` is the original turn number, or null for an inserted turn.
    """
    steps = repairs.selectExpr("conv_id", "block", "posexplode(edits) AS (step, made)")
    retained_steps = steps.filter("made.edit != 'D'")
    return retained_steps.select(
        "conv_id", "block", "step", "made.turn", "made.role", "made.text"
    )


def build_repair_report(
    repairs: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Summarize the faults found and the edits applied in each conversation.

    ``gaps`` counts missing turn numbers between the minimum and maximum, and is null on 64-bit overflow.
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` are fault counts. ``cost`` is the total edit cost,
    ``audit`` the concatenated edit initials, and ``repaired_sha256`` the digest of the repaired ``role:text``
    lines. Any ``conv_id`` in ``expected`` that has no rows is reported as an empty conversation.

    Hashing is sequential, so the blocks of a large conversation are streamed through a single task in order.
    """
    blocks = repairs.selectExpr(
        *("conv_id", "block", "is_whole", "n_turns", "illegal"),
        *(
            f"size(filter(edits, made -> made.fault = '{fault}')) AS {fault}"
            for fault in FAULT_TYPES
        ),
        "array_min(edits.turn) AS low",
        "array_max(edits.turn) AS high",
        "aggregate(edits.cost, 0L, (total, cost) -> total + cost) AS cost",
        "array_join(edits.edit, '') AS audit",
        r"""binary(array_join(
            transform(edits, made -> if(made.edit = 'D', NULL, concat(made.role, ':', made.text))), '\n')
        ) AS lines""",
    )
    id_type = repairs.schema["conv_id"].dataType.simpleString()
    numeric_fields_ddl = ", ".join(
        f"{name} bigint" for name in (*_SUMMED_FIELDS, "low", "high")
    )
    schema = (
        f"conv_id {id_type}, {numeric_fields_ddl}, audit string, repaired_sha256 string"
    )
    split_blocks = (
        blocks.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block")
    )
    reports = (
        blocks.filter("is_whole")
        .union(split_blocks)
        .mapInArrow(_iter_report_batches, schema)
    )
    if expected is not None:
        expected_ids = expected.selectExpr("conv_id AS expected_id").distinct()
        reports = reports.join(expected_ids, F.expr("conv_id <=> expected_id"), "full")
        reports = reports.withColumn("conv_id", F.coalesce("conv_id", "expected_id"))
    return reports.selectExpr(
        "conv_id",
        "if(low IS NULL, 0L, try_cast(CAST(high AS decimal(20)) - low + 1 - n_turns AS bigint)) AS gaps",
        *(f"coalesce({name}, 0) AS {name}" for name in _SUMMED_FIELDS[1:]),
        "coalesce(audit, '') AS audit",
        "coalesce(repaired_sha256, sha2('', 256)) AS repaired_sha256",
    )


def _build_single_blocks(rows: DataFrame) -> DataFrame:
    """Aggregate each conversation into one block with the initial entry state and zero future costs."""
    seen_before = "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1 AS seen_before"
    conversations = (
        rows.repartition("conv_id").selectExpr("*", seen_before).groupBy("conv_id")
    )
    return conversations.agg(
        *named_columns(rows=_SORTED_ROWS_SQL, is_last="true")
    ).selectExpr(
        *(
            "conv_id",
            "0L AS block",
            "true AS is_whole",
            "rows",
            f"{_BLOCK_SIGNATURE_SQL} AS shape",
        ),
        f"CAST(NULL AS {_PREVIOUS_TURN_SCHEMA}) AS before",
        f"{OPENING} AS entry",
        f"CAST(array{ZERO_FUTURE_COSTS} AS array<double>) AS ahead",
    )


def _with_conversation_sizes(
    rows: DataFrame, large_conversations: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add a surrogate ``key`` and ``n_rows`` via a salted join; both are null outside large conversations."""
    keyed_conversations = large_conversations.selectExpr(
        "*", "monotonically_increasing_id() AS key"
    )
    salted_conversations = workspace.result(
        keyed_conversations.selectExpr(
            "*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS salt"
        )
    )
    join_condition = (
        f"conv_id <=> large_id AND salt = pmod(hash(turn, text), {_NUM_SALTS})"
    )
    return rows.join(salted_conversations, F.expr(join_condition), "left").drop(
        "large_id", "salt"
    )


def _split_into_blocks(keyed_rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Split large conversations into blocks of sqrt(n) rows, each with its signature (``shape``) and ``last`` row."""
    rows = keyed_rows.filter("key IS NOT NULL").selectExpr(
        "*", "monotonically_increasing_id() AS serial"
    )
    rows = with_global_index(
        workspace.store(rows), ["key", "turn", "role", "text", "serial"], workspace
    ).selectExpr(
        "*", "unhex(sha2(text, 256)) AS digest", f"position % {_NUM_SALTS} AS salt"
    )
    dedup_keys = ["key", "role", "digest"]
    first_occurrences = workspace.store(
        rows.groupBy(*dedup_keys).agg(
            *named_columns(first="min(position)", salts="collect_set(salt)")
        )
    )
    start_positions = workspace.store(
        first_occurrences.groupBy("key").agg(*named_columns(start="min(first)"))
    )
    first_occurrences = first_occurrences.join(start_positions, "key").selectExpr(
        *dedup_keys, "first", "start", "explode(salts) AS salt"
    )
    return (
        rows.join(first_occurrences, [*dedup_keys, "salt"])
        .selectExpr("*", "position > first AS seen_before")
        .groupBy(
            "key",
            "conv_id",
            *named_columns(block="(position - start) div ceil(sqrt(n_rows))"),
        )
        .agg(
            *named_columns(
                rows=_SORTED_ROWS_SQL, is_last="any(position - start = n_rows - 1)"
            )
        )
        .selectExpr(
            "*", f"{_BLOCK_SIGNATURE_SQL} AS shape", "element_at(rows, -1) AS last"
        )
    )


def _with_boundary_states(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the previous row (``before``), ``entry`` state and future costs (``ahead``) to materialized blocks."""

    def compute_transitions(signatures: pa.Array) -> dict:
        return {
            "crossings": [
                costs.crossings(signature) for signature in signatures.to_pylist()
            ]
        }

    def compute_boundary_states(conversation: pa.Table) -> pa.Table:
        sorted_blocks = conversation.sort_by("block")
        entry_states, future_costs = zip(
            *compute_checkpoints(sorted_blocks["crossings"].to_pylist())
        )
        return pa.table(
            {
                "key": sorted_blocks["key"],
                "block": sorted_blocks["block"],
                "before": sorted_blocks["last"].take(
                    pa.array([None, *range(len(sorted_blocks) - 1)], pa.int64())
                ),
                "entry": pa.array(entry_states, pa.int32()),
                "ahead": pa.array(future_costs, pa.list_(pa.float64())),
            }
        )

    summaries = blocks.selectExpr(
        "key", "block", "shape", "struct(last.turn, last.role) AS last"
    )
    transitions = with_arrow_columns(
        summaries, "crossings array<array<bigint>>", compute_transitions, "shape"
    ).drop("shape")
    schema = f"key bigint, block bigint, before {_PREVIOUS_TURN_SCHEMA}, entry int, ahead array<double>"
    return blocks.join(
        transitions.groupBy("key").applyInArrow(compute_boundary_states, schema),
        ["key", "block"],
    ).select("conv_id", "block", "rows", "shape", "before", "entry", "ahead")


def _apply_block_edits(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    """Find each block's minimum-cost edits from its entry state and apply them to its rows."""
    step_type = "array<struct<edit: string, role: string, cost: int, source: int>>"
    steps = F.arrow_udf(_make_block_editor(costs), step_type)("shape", "entry", "ahead")
    edit_sql = bind_variables(
        """named_struct(
            'edit', step.edit, 'cost', step.cost, 'turn', row.turn,
            'role', coalesce(step.role, row.role), 'text', coalesce(row.text, ''), 'fault', row.fault)""",
        row="get(rows, step.source)",
    )
    previous_row = {
        name: f"if(n = 0, before.{name}, get(rows, n - 1).{name})"
        for name in ("role", "turn")
    }
    is_illegal = f"concat(left({previous_row['role']}, 1), left(row.role, 1)) NOT IN ('su', 'ua', 'au')"
    is_new_turn = f"row.turn IS NOT NULL AND NOT row.turn <=> {previous_row['turn']}"
    return blocks.withColumn("steps", steps).selectExpr(
        *("conv_id", "block", "is_whole"),
        f"transform(steps, step -> {edit_sql}) AS edits",
        f"size(filter(rows, (row, n) -> {is_new_turn})) AS n_turns",
        f"size(filter(rows, (row, n) -> {is_illegal})) AS illegal",
    )


def _make_block_editor(costs: EditCosts) -> Callable[..., pa.Array]:
    """Return a UDF body that finds each block's edits and source rows, searching identical inputs once per batch."""
    step_type = pa.struct(
        {
            "edit": pa.string(),
            "role": pa.string(),
            "cost": pa.int32(),
            "source": pa.int32(),
        }
    )

    def find_block_edits(
        signature: str, entry_state: int, future_costs: tuple
    ) -> list[tuple]:
        (path,) = costs.cheapest(signature, [entry_state], future_costs)
        edits = (
            (row_index, edit)
            for row_index, transition in enumerate(path)
            for edit in transition.edits
        )
        return [
            (*edit, -1 if edit.initial == "I" else row_index)
            for row_index, edit in edits
        ]

    def find_batch_edits(
        signatures: pa.Array, entry_states: pa.Array, future_costs: pa.Array
    ) -> pa.Array:
        unique_blocks = {}
        blocks = zip(
            signatures.to_pylist(),
            entry_states.to_pylist(),
            map(tuple, future_costs.to_pylist()),
        )
        indices = pa.array(
            [unique_blocks.setdefault(block, len(unique_blocks)) for block in blocks],
            pa.int32(),
        )
        return pa.array(
            [find_block_edits(*block) for block in unique_blocks], pa.list_(step_type)
        ).take(indices)

    return find_batch_edits


def _iter_report_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = dict.fromkeys((*_SUMMED_FIELDS, "low", "high"), pa.int64())
    fields = {
        "conv_id": None,
        **fields,
        "audit": pa.string(),
        "repaired_sha256": pa.string(),
    }

    def iter_blocks() -> Iterator[dict]:
        for batch in batches:
            fields["conv_id"] = batch["conv_id"].type
            yield from batch.to_pylist()

    reports = (
        _build_conversation_report(conv_id, blocks)
        for conv_id, blocks in groupby(iter_blocks(), itemgetter("conv_id"))
    )
    while report_batch := list(islice(reports, _REPORTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(report_batch, pa.schema(fields))


def _build_conversation_report(conv_id, blocks: Iterator[dict]) -> dict:
    report = dict.fromkeys(_SUMMED_FIELDS, 0)
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for block in blocks:
        for name in _SUMMED_FIELDS:
            report[name] += block[name]
        if block["low"] is not None:
            report["low"], report["high"] = (
                report.get("low", block["low"]),
                block["high"],
            )
        if block["lines"]:
            digest.update(separator + block["lines"])
            separator = b"\n"
        audits.append(block["audit"])
    return {
        "conv_id": conv_id,
        **report,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }
