"""Find the minimum-cost edits that make a conversation's roles alternate. Runs on executors.

A valid conversation is either empty, or an optional system turn followed by user/assistant turn pairs.
A four-state automaton accepts this grammar. The search represents a conversation as a string of *role
codes*, one per row: ``s``, ``u``, ``a`` or ``x`` (any other role), uppercase if the text is truncated,
``-`` for a row that must be deleted, and ``$`` after the last row.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

STATES = OPENING, INSTRUCTED, ASKED, ANSWERED = range(4)
MUST_GO, END = "-", "$"
ZERO_FUTURE_COSTS = (0.0,) * len(STATES)

_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_STATE_AFTER_EXPECTED_ROLE = (ASKED, ASKED, ANSWERED, ASKED)

StateCosts = tuple[float, ...]


class Edit(NamedTuple):
    """An edit operation: its initial (Delete, Insert, Keep or Rerole), the role it assigns if any, and its cost."""

    initial: str
    role: str | None
    cost: int


class Transition(NamedTuple):
    """The insertions before a row, the edit applied to that row, and the resulting state."""

    cost: int
    audit: str
    edits: tuple[Edit, ...]
    state: int


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free; ``truncated`` is added for each retained truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("every edit must cost something")

    def cheapest(
        self, role_codes: str, entry_states: Sequence[int], future_costs: StateCosts
    ) -> list[list[Transition]]:
        """Return the minimum-cost path from each entry state, or an empty list where none exists.

        Ties are broken by the ASCII order of the audit string. ``future_costs`` is the remaining cost
        from each state after the last code. The backward pass checkpoints this vector only every sqrt(n)
        rows. The forward pass recomputes the vectors between checkpoints and takes the first optimal
        transition for each row: one whose cost equals the decrease in remaining cost.
        """
        block_size = math.isqrt(len(role_codes)) + 1
        blocks = [
            role_codes[start : start + block_size]
            for start in range(0, len(role_codes), block_size)
        ]
        checkpoints = []
        for block in reversed(blocks):
            checkpoints.append(future_costs)
            future_costs = self._backward(block, future_costs)[0]
        paths = {
            entry_state: []
            for entry_state in entry_states
            if future_costs[entry_state] < math.inf
        }
        for block in blocks:
            remaining_costs = self._backward(block, checkpoints.pop())
            for entry_state, path in paths.items():
                state = path[-1].state if path else entry_state
                for code, current_costs, next_costs in zip(
                    block, remaining_costs, remaining_costs[1:]
                ):
                    transitions = self._moves[code][state]
                    path.append(
                        next(
                            t
                            for t in transitions
                            if t.cost + next_costs[t.state] == current_costs[state]
                        )
                    )
                    state = path[-1].state
        return [paths.get(entry_state, []) for entry_state in entry_states]

    def crossings(self, role_codes: str) -> list[tuple[int, int, int]]:
        """Return ``(entry, exit, cost)`` for the minimum-cost path between each state pair, sorted by audit string."""
        path_summaries = []
        for exit_state in STATES:
            terminal_costs = tuple(
                0 if state == exit_state else math.inf for state in STATES
            )
            for entry_state, path in enumerate(
                self.cheapest(role_codes, STATES, terminal_costs)
            ):
                if path:
                    audit = "".join(t.audit for t in path)
                    cost = sum(t.cost for t in path)
                    path_summaries.append((audit, entry_state, exit_state, cost))
        return [summary[1:] for summary in sorted(path_summaries)]

    def _backward(self, block: str, future_costs: StateCosts) -> list[StateCosts]:
        """Compute the remaining cost from each state before each row of a block and after its last row."""
        cost_vectors = [future_costs]
        for code in reversed(block):
            future_costs = tuple(
                min(t.cost + future_costs[t.state] for t in outgoing)
                for outgoing in self._moves[code]
            )
            cost_vectors.append(future_costs)
        return cost_vectors[::-1]

    @cached_property
    def _moves(self) -> dict[str, list[list[Transition]]]:
        """Transition table: per code and state, the best transition to each next state, sorted by audit string."""

        def select_best_transitions(code: str, state: int) -> list[Transition]:
            by_cost_desc = sorted(
                self._all_moves(code, state), key=lambda t: t[:2], reverse=True
            )
            return sorted(
                {t.state: t for t in by_cost_desc}.values(), key=lambda t: t.audit
            )

        return {
            code: [select_best_transitions(code, state) for state in STATES]
            for code in f"suaxSUAX{MUST_GO}{END}"
        }

    def _all_moves(self, code: str, state: int) -> Iterator[Transition]:
        """Yield all transitions with up to two insertions; a third would return to the state after the first."""
        insertions = ()
        for _ in range(3):
            for row_edits, next_state in self._row_edits(code, state):
                edits = insertions + row_edits
                audit = "".join(edit.initial for edit in edits)
                yield Transition(
                    sum(edit.cost for edit in edits), audit, edits, next_state
                )
            insertions = (*insertions, Edit("I", _EXPECTED_ROLE[state], self.insert))
            state = _STATE_AFTER_EXPECTED_ROLE[state]

    def _row_edits(
        self, code: str, state: int
    ) -> Iterator[tuple[tuple[Edit, ...], int]]:
        if code == END:
            yield from [((), state)] if state in (OPENING, ANSWERED) else []
            return
        yield (Edit("D", None, self.delete),), state
        if code == MUST_GO:
            return
        penalty = self.truncated * code.isupper()
        yield (
            Edit("R", _EXPECTED_ROLE[state], self.rerole + penalty),
        ), _STATE_AFTER_EXPECTED_ROLE[state]
        if code.lower() == _EXPECTED_ROLE[state][0]:
            yield (Edit("K", None, penalty),), _STATE_AFTER_EXPECTED_ROLE[state]
        elif code.lower() == "s" and state == OPENING:
            yield (Edit("K", None, penalty),), INSTRUCTED


def compute_checkpoints(
    block_crossings: list[list[tuple[int, int, int]]],
) -> Iterator[tuple[int, StateCosts]]:
    """Yield each block's entry state and the remaining costs after it, given the ``crossings`` of every block."""
    remaining_costs = [ZERO_FUTURE_COSTS]
    for crossings in reversed(block_crossings):
        costs = [math.inf] * len(STATES)
        for entry_state, exit_state, cost in crossings:
            costs[entry_state] = min(
                costs[entry_state], cost + remaining_costs[-1][exit_state]
            )
        remaining_costs.append(tuple(costs))
    state = OPENING
    for crossings in block_crossings:
        optimal_cost, future_costs = remaining_costs.pop()[state], remaining_costs[-1]
        yield state, future_costs
        state = next(
            dst
            for src, dst, cost in crossings
            if src == state and cost + future_costs[dst] == optimal_cost
        )
