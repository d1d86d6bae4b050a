"""Repair conversations so that an optional system turn is followed by alternating user and assistant turns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    get,
    lag,
    lit,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_subtract,
    try_sum,
    unhex,
    when,
)

from epiloom.llm import arrays, edit_paths
from epiloom.llm.conversations import (
    SEGMENT_TURNS,
    conversation_join_key,
    assign_turn_positions,
    normalise_turns,
)
from epiloom.llm.digests import concat_sha256_by_group
from epiloom.llm.edit_paths import FINISHED, SOUND, START, STATES, TRUNCATED, UNUSABLE
from epiloom.llm.frames import record, save
from epiloom.operators.scaling import join_lookup

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
_SORT_COLUMNS = ("turn", "role", "text")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
# Approximate number of turns that a task passes to the solver at a time.
_SLICE_TURNS = 1 << 15
_PATH_SCHEMA = (
    "cost long, audit string, outcome array<struct<source: int, role: string>>"
)


def repair_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return each conversation's repaired ``messages`` (turn, role, text), fault counts and applied edits.

    Each turn is counted under the first fault that applies: ``blank``, ``duplicate`` (same role and text
    as an earlier turn) or ``truncated`` (not ending in ``.``, ``!`` or ``?``). ``gaps`` counts missing turn
    numbers, and ``illegal`` counts adjacent turns whose role initials are not su, ua or au. The ``audit``
    string has one letter per edit: Keep (cost 0), Rerole (3), Insert an empty turn (3) or Delete (4). Blank
    and duplicate turns must be deleted, and retaining a truncated turn adds 3. The repair with the minimum
    ``cost`` is applied, with ties broken by the lexicographically smallest audit. It may delete every message.

    The output has one row per ``segment`` of at most ``segment_turns`` turns, which bounds how much of a
    conversation a task holds. ``is_whole`` marks single-segment conversations. The segment size does not
    affect the repair.

    Turns are ordered by turn number (nulls first), then role, then text. A null role or text is treated as
    empty, null ids form one conversation, and repeated rows count as duplicates. Text never leaves the JVM,
    regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    short_df, long_df = assign_turn_positions(
        normalise_turns(turns), _SORT_COLUMNS, segment_turns
    )
    first_position = F.min("position").over(
        Window.partitionBy("conv_id", "role", "text")
    )
    segments = _build_segments(
        short_df.withColumn("earliest", first_position), segment_turns
    )
    repaired_df = _apply_repairs(
        segments, lit(START), lit(FINISHED), col("turns")
    ).withColumn("is_whole", lit(True))
    return (
        repaired_df
        if long_df is None
        else repaired_df.unionByName(_repair_in_segments(long_df, segment_turns))
    )


def build_repair_report(
    repaired_df: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with its ``COUNT_COLUMNS``, full ``audit`` and ``repaired_sha256``.

    The digest covers the transcript: one ``role:text`` entry per message, joined by line feeds. A ``conv_id``
    in ``conversations`` that has no turns gets zero counts and an empty audit and transcript.
    """
    lines = transform(
        "messages", lambda message: concat_ws(":", message["role"], message["text"])
    )
    segments = repaired_df.select(
        "*", conversation_join_key(), array_join(lines, "\n").alias("transcript")
    )
    split_df = segments.filter(~col("is_whole"))
    audits = sort_array(collect_list(struct("segment", "audit")))
    agg_exprs = [
        *(try_sum(name).alias(name) for name in COUNT_COLUMNS),
        array_join(audits["audit"], "").alias("audit"),
    ]
    digests = concat_sha256_by_group(
        split_df.filter(size("messages") > 0), ["key"], "segment", "transcript", "\n"
    )
    merged_df = split_df.groupBy("key").agg(*agg_exprs).join(digests, "key", "left")
    report = merged_df.union(
        segments.filter("is_whole").select(
            "key", *COUNT_COLUMNS, "audit", sha2("transcript", 256)
        )
    )
    if conversations is not None:
        conv_ids = conversations.select(col("conv_id").cast("long")).distinct()
        report = report.join(conv_ids.select(conversation_join_key()), "key", "full")
    return report.select(
        "key.conv_id",
        *(coalesce(name, lit(0)).alias(name) for name in COUNT_COLUMNS),
        coalesce("audit", lit("")).alias("audit"),
        coalesce("sha256", sha2(lit(""), 256)).alias("repaired_sha256"),
    )


def _build_segments(
    df: DataFrame, segment_turns: int, *passthrough_cols: str
) -> DataFrame:
    """Flag faults and collect each segment's ``turns``. ``earliest`` is the first position of a row's role and text."""
    last_char = right(rtrim("text", lit(" \t\n\x0b\x0c\r")), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("earliest") < col("position"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    turns = sort_array(collect_list(struct("position", *_SORT_COLUMNS, "fault"))).alias(
        "turns"
    )
    segment = expr(f"position DIV {segment_turns}").alias("segment")
    return (
        df.withColumn("fault", fault)
        .groupBy("conv_id", segment, *passthrough_cols)
        .agg(turns)
    )


def _repair_in_segments(df: DataFrame, segment_turns: int) -> DataFrame:
    """Solve each segment for every entry and exit state, choose the boundary states, and apply those paths.

    A path through a segment ends by consuming its last turn, so no path is a prefix of another. The
    lexicographically smallest audit of a conversation is therefore a concatenation of the smallest segment audits.
    """
    df = df.withColumn("said", struct("conv_id", "role", unhex(sha2("text", 256))))
    duplicates = (
        df.groupBy("said")
        .agg(F.min("position").alias("earliest"), count("*").alias("n"))
        .filter("n > 1")
    )
    segments = _build_segments(
        join_lookup(df, duplicates.drop("n"), ["said"], "left"),
        segment_turns,
        "n_turns",
    )
    segments, _ = save(segments.select("*", conversation_join_key()), "segments")

    is_last = (col("segment") + 1) * segment_turns >= col("n_turns")
    exit_states = when(is_last, lit([FINISHED])).otherwise(lit(list(STATES)))
    candidates = segments.select(
        "key", "segment", *_encode_turns(), explode(exit_states).alias("exit")
    )
    candidates = candidates.withColumn("entry", explode(lit(list(STATES))))
    candidates = candidates.withColumn(
        "path", _min_cost_path(*map(col, ("roles", "conditions", "entry", "exit")))
    )
    sorted_paths = sort_array(
        collect_list(
            struct("path.audit", array("entry", "exit", "path.cost").alias("way"))
        )
    )
    segment_paths = candidates.groupBy("key.conv_id", "segment").agg(
        sorted_paths["way"].alias("ways")
    )
    boundaries = segment_paths.groupBy("conv_id").applyInArrow(
        _choose_boundary_states, "conv_id long, segment long, entry long, exit long"
    )

    previous_turn = (
        lag("last").over(Window.partitionBy("key").orderBy("segment")).alias("previous")
    )
    last_turn = element_at("turns", -1).withField("text", lit("")).alias("last")
    previous_turn = segments.select("key", "segment", last_turn).select(
        "key", "segment", previous_turn
    )
    boundaries = boundaries.select(
        conversation_join_key(), "segment", "entry", "exit"
    ).join(previous_turn, ["key", "segment"])
    context_turns = array_compact(array_prepend("turns", col("previous")))
    repaired_df = _apply_repairs(
        segments.join(boundaries, ["key", "segment"]),
        col("entry"),
        col("exit"),
        context_turns,
    )
    return save(repaired_df, "repaired-segments")[0].withColumn("is_whole", lit(False))


def _choose_boundary_states(segments: pa.Table) -> pa.Table:
    """Choose each segment's entry and exit state in one conversation. ``ways`` lists candidate paths in audit order."""
    segments = segments.sort_by("segment")
    cost_to_go, exits_by_segment = {FINISHED: 0}, []
    for i in reversed(range(len(segments))):
        best_costs, best_exits = {}, {}
        for entry_state, exit_state, cost in segments["ways"][i].as_py():
            if (
                cost is not None
                and exit_state in cost_to_go
                and cost + cost_to_go[exit_state] < best_costs.get(entry_state, np.inf)
            ):
                best_costs[entry_state], best_exits[entry_state] = (
                    cost + cost_to_go[exit_state],
                    exit_state,
                )
        cost_to_go = best_costs
        exits_by_segment.append(best_exits)
    states = [START]
    for best_exits in reversed(exits_by_segment):
        states.append(best_exits[states[-1]])
    return (
        segments.drop_columns("ways")
        .append_column("entry", [states[:-1]])
        .append_column("exit", [states[1:]])
    )


def _apply_repairs(
    segments: DataFrame, entry_state: Column, exit_state: Column, context_turns: Column
) -> DataFrame:
    """Apply each segment's minimum-cost path. ``context_turns`` holds the preceding turn, if any, then its own turns."""
    solved_df = segments.withColumns(
        {
            "path": _min_cost_path(*_encode_turns(), entry_state, exit_state),
            "neighbours": context_turns,
        }
    )
    turn_numbers = array_distinct(array_compact("neighbours.turn"))

    def is_illegal_transition(turn: Column, index: Column) -> Column:
        previous = get("neighbours", index - 1)
        return (index > 0) & ~concat(
            previous["role"].substr(1, 1), turn["role"].substr(1, 1)
        ).isin(*_VALID_ROLE_TRANSITIONS)

    def build_message(outcome: Column) -> Column:
        source = get("turns", outcome["source"])
        text = coalesce(source["text"], lit(""))
        return record(
            turn=source["turn"],
            role=coalesce(outcome["role"], source["role"]),
            text=text,
        )

    def count_faults(fault_type: str) -> Column:
        return (
            size(F.filter("turns.fault", lambda fault: fault == fault_type))
            .cast("long")
            .alias(fault_type)
        )

    gaps = try_subtract(array_max(turn_numbers), array_min(turn_numbers)) - (
        size(turn_numbers) - 1
    )
    return solved_df.select(
        "conv_id",
        "segment",
        coalesce(gaps, lit(0)).alias("gaps"),
        *map(count_faults, FAULT_TYPES),
        size(F.filter("neighbours", is_illegal_transition))
        .cast("long")
        .alias("illegal"),
        "path.cost",
        "path.audit",
        transform("path.outcome", build_message).alias("messages"),
    )


def _encode_turns() -> list[Column]:
    """Encode ``turns`` as byte arrays of role and condition codes, the only turn data that the solver needs."""

    def encode_role(turn: Column) -> Column:
        return array_position(lit(list("sua")), turn["role"].substr(1, 1)).cast("byte")

    def encode_condition(turn: Column) -> Column:
        fault = turn["fault"]
        return (
            when(fault.isNull(), SOUND)
            .when(fault == "truncated", TRUNCATED)
            .otherwise(UNUSABLE)
            .cast("byte")
        )

    return [
        transform("turns", encode_role).alias("roles"),
        transform("turns", encode_condition).alias("conditions"),
    ]


def _min_cost_path(
    roles: Column, conditions: Column, entry_state: Column, exit_state: Column
) -> Column:
    """Return the ``cost`` (null if no path exists), the ``audit``, and each message's ``source`` turn and new ``role``."""

    @arrow_udf(_PATH_SCHEMA)
    def solve_batch(*columns: pa.Array) -> pa.Array:
        bounds = arrays.find_run_offsets(
            columns[0].offsets.to_numpy()[:-1] // _SLICE_TURNS
        )
        return pa.concat_arrays(
            [
                _solve_edit_paths(*(column[start:end] for column in columns))
                for start, end in zip(bounds, bounds[1:])
            ]
        )

    return solve_batch(roles, conditions, entry_state, exit_state)


def _solve_edit_paths(
    roles: pa.ListArray,
    conditions: pa.ListArray,
    entry_states: pa.Array,
    exit_states: pa.Array,
) -> pa.StructArray:
    codes = (column.flatten().to_numpy() for column in (roles, conditions))
    offsets = arrays.lengths_to_offsets(roles.value_lengths().to_numpy())
    paths = edit_paths.find_min_cost_paths(
        *codes, offsets, entry_states.to_numpy(), exit_states.to_numpy()
    )
    is_retained = paths.edits != edit_paths.DELETE
    edits = paths.edits[is_retained]
    is_assistant = paths.states[is_retained] == edit_paths.AFTER_ASSISTANT
    sources = pa.array(
        paths.turns[is_retained], pa.int32(), mask=edits == edit_paths.INSERT
    )
    new_roles = pa.array(["user", "assistant"]).take(
        pa.array(is_assistant.astype(int), mask=edits == edit_paths.KEEP)
    )
    outcomes = pa.StructArray.from_arrays([sources, new_roles], ["source", "role"])
    fields = {
        "cost": pa.array(
            paths.costs, pa.int64(), mask=paths.costs >= edit_paths.INFINITE_COST
        ),
        "audit": arrays.build_binary_array(
            edit_paths.EDIT_CODES[paths.edits], paths.offsets
        ).cast(pa.string()),
        "outcome": arrays.build_list_array(
            outcomes, arrays.lengths_to_offsets(is_retained)[paths.offsets]
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
