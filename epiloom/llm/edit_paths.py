"""Vectorised search for the minimum-cost edits that make the roles in each sequence of turns alternate.

Valid role initials match ``(s?(ua)+)?``, which a four-state automaton accepts. In the search graph, a node
is a (position between turns, state) pair and an arc is an edit. Dynamic programming computes each node's
cost-to-go, which identifies the arcs on all minimum-cost paths. Prefix doubling then selects the path with
the lexicographically smallest audit string (the initials of its edits).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from epiloom.llm import arrays

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Sentinel exit state for a sequence that ends its conversation and must therefore stop in an accepting state.
FINISHED = -1
# Edits in alphabetical order. _END comes first so that an audit sorts before any longer audit it is a prefix of.
_END, DELETE, INSERT, KEEP, REROLE = _EDITS = range(5)
EDIT_CODES = np.frombuffer(b"\0DIKR", np.uint8)
# Turn conditions: valid, truncated, or unusable (must be deleted).
SOUND, TRUNCATED, UNUSABLE = range(3)

_DELETE_COST = 4
_INSERT_COST = 3
_REROLE_COST = 3
_TRUNCATED_COST = 3
INFINITE_COST = 1 << 28
# Next state after an insert or rerole, indexed by current state. Each state allows only one role for these edits.
_ALTERNATION_TRANSITIONS = np.array(
    [AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER]
)
# Next state after keeping a turn, indexed by role initial (other, s, u, a) and current state; -1 if invalid.
_KEEP_TRANSITIONS = np.array(
    [
        [-1, -1, -1, -1],
        [AFTER_SYSTEM, -1, -1, -1],
        [AFTER_USER, AFTER_USER, -1, AFTER_USER],
        [-1, -1, AFTER_ASSISTANT, -1],
    ]
)


class EditPaths(NamedTuple):
    """One path per sequence, with a cost of ``INFINITE_COST`` if none exists.

    ``offsets`` delimits each path in the flat arrays of edits, their turn indices and their resulting states.
    """

    costs: np.ndarray
    offsets: np.ndarray
    edits: np.ndarray
    turns: np.ndarray
    states: np.ndarray


def find_min_cost_paths(
    roles: np.ndarray,
    conditions: np.ndarray,
    offsets: np.ndarray,
    entry_states: np.ndarray,
    exit_states: np.ndarray,
) -> EditPaths:
    """Find the minimum-cost path from entry to exit state for each sequence in ``offsets``, breaking ties by audit."""
    sequence_ids = np.arange(len(entry_states))
    lengths = np.diff(offsets)
    # A sequence of n turns has n + 1 positions.
    first_positions = offsets[:-1] + sequence_ids
    last_positions = offsets[1:] + sequence_ids
    costs, targets = _build_arcs(
        roles,
        conditions,
        arrays.concat_ranges(first_positions, lengths),
        last_positions,
        exit_states,
    )
    cost_to_go = _compute_costs_to_go(costs, targets, last_positions, lengths)

    total_costs = costs + cost_to_go[targets]
    is_optimal = (total_costs == cost_to_go.reshape(-1, len(STATES), 1)) & (
        total_costs < INFINITE_COST
    )
    nodes, edits = np.divmod(np.flatnonzero(is_optimal), len(_EDITS))
    targets = targets[is_optimal]
    start_nodes = first_positions * len(STATES) + entry_states
    best_arcs, n_edits, jump_tables = _rank_arcs(nodes, edits, targets, len(cost_to_go))

    n_edits = np.where(
        cost_to_go[start_nodes] < INFINITE_COST, n_edits[best_arcs[start_nodes]], 0
    )
    path_nodes = np.repeat(start_nodes, n_edits)
    steps = arrays.concat_ranges(np.zeros_like(sequence_ids), n_edits)
    for level, jump_table in enumerate(jump_tables):
        jump_mask = (steps >> level) & 1 == 1
        path_nodes[jump_mask] = jump_table[best_arcs[path_nodes[jump_mask]]]
    path_arcs = best_arcs[path_nodes]
    turns = path_nodes // len(STATES) - np.repeat(first_positions, n_edits)
    return EditPaths(
        cost_to_go[start_nodes],
        arrays.lengths_to_offsets(n_edits),
        edits[path_arcs],
        turns,
        targets[path_arcs] % len(STATES),
    )


def _build_arcs(
    roles: np.ndarray,
    conditions: np.ndarray,
    turn_positions: np.ndarray,
    last_positions: np.ndarray,
    exit_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost and target node of each arc, indexed by position, state and edit."""
    n_positions = len(turn_positions) + len(last_positions)
    states = np.array(STATES)
    costs = np.full((n_positions, len(STATES), len(_EDITS)), INFINITE_COST, np.int32)
    retention_costs = np.array([0, _TRUNCATED_COST, INFINITE_COST])[conditions, None]
    costs[turn_positions, :, DELETE] = _DELETE_COST
    costs[turn_positions, :, KEEP] = np.where(
        _KEEP_TRANSITIONS[roles] < 0, INFINITE_COST, retention_costs
    )
    costs[turn_positions, :, REROLE] = _REROLE_COST + retention_costs
    # An insertion at the boundary between two sequences belongs to the later one.
    costs[
        np.append(turn_positions, last_positions[exit_states == FINISHED]), :, INSERT
    ] = _INSERT_COST
    is_accepting = np.where(
        exit_states[:, None] == FINISHED,
        np.isin(states, (START, AFTER_ASSISTANT)),
        exit_states[:, None] == states,
    )
    costs[last_positions, :, _END] = np.where(is_accepting, 0, INFINITE_COST)

    stride = len(STATES)
    target_offsets = np.column_stack(
        [
            states,
            stride + states,
            _ALTERNATION_TRANSITIONS,
            np.full(stride, stride),
            stride + _ALTERNATION_TRANSITIONS,
        ]
    )
    targets = stride * np.arange(n_positions)[:, None, None] + target_offsets
    targets[turn_positions, :, KEEP] += _KEEP_TRANSITIONS[roles]
    return costs, np.minimum(targets, stride * n_positions - 1)


def _compute_costs_to_go(
    costs: np.ndarray,
    targets: np.ndarray,
    last_positions: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compute each node's minimum cost to an end node in one backward pass, vectorised across sequences."""
    cost_to_go = costs[:, :, _END].copy()
    for distance in range(lengths.max() + 1):
        positions = last_positions[lengths >= distance] - distance
        arc_costs = costs[positions]
        arc_targets = targets[positions]
        # Insertions do not advance the position. Three relaxations suffice, as a third in a row would form a cycle.
        for _ in range(3):
            cost_to_go[positions] = np.minimum(
                cost_to_go[positions],
                (arc_costs + cost_to_go.ravel()[arc_targets]).min(axis=2),
            )
    return cost_to_go.ravel()


def _rank_arcs(
    nodes: np.ndarray, edits: np.ndarray, targets: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each node's minimum-rank arc, each arc's audit length, and the jump tables from prefix doubling.

    At level k, an arc's rank is that of the smallest audit of 2^k edits starting with it, and the jump table
    holds the node where that audit ends. Sorting by (arc rank, minimum rank at that node) ranks the audits
    of twice the length.
    """
    arcs = np.arange(len(nodes))
    base = len(nodes) + len(_EDITS)
    node_offsets = arrays.find_run_offsets(nodes)[:-1]
    ranks = edits
    jump_table = targets
    n_edits = (edits != _END).astype(np.int64)
    best_arcs = np.zeros(n_nodes, np.int64)
    jump_tables = []
    while True:
        best_arcs[nodes[node_offsets]] = (
            np.minimum.reduceat(ranks * base + arcs, node_offsets) % base
        )
        next_arcs = best_arcs[jump_table]
        if not n_edits[next_arcs].any():
            return best_arcs, n_edits, jump_tables
        jump_tables.append(jump_table)
        _, ranks = np.unique(ranks * base + ranks[next_arcs], return_inverse=True)
        jump_table = jump_table[next_arcs]
        n_edits = n_edits + n_edits[next_arcs]
