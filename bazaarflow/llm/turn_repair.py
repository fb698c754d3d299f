"""The cheapest edits that turn a row of chat turns into a well-formed one.

Well-formed: an optional system turn, then user and assistant in turn, the
assistant last; or nothing at all. Each turn is kept, given another role or
deleted, and empty turns may be inserted. A turn is a symbol made of its role and
its fault, and a symbol moves costs between four states (nothing yet, after
system, user, assistant). Equal symbols in a row form a run, which is crossed by
cached binary powers of the symbol's min-plus transition. The edits are then
unrolled from the same powers, the ASCII-least of equally cheap ones.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, lru_cache
from itertools import groupby

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
RELABEL, DELETE, TRUNCATED, INSERT = 1, 2, 5, 5
NEVER = 1 << 50
# Symbols are 2 * role + 1 if truncated, with these roles; turns that must go have one symbol for all roles.
ROLES, OTHER_ROLE, REMOVED = {"s": 0, "u": 1, "a": 2}, 3, 8

Costs = tuple[int, ...]


def edits_of(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: edit, cost and the state after it."""
    found = [("D", DELETE, state)]
    if symbol != REMOVED:
        role, extra = symbol // 2, symbol % 2 * TRUNCATED
        if role == ROLES["s"] and state == START:
            found.append(("K", extra, SYSTEM))
        if role == (ROLES["u"] if NEXT[state] == USER else ROLES["a"]):
            found.append(("K", extra, NEXT[state]))
        found.append(("R", RELABEL + extra, NEXT[state]))
    return found


def _times(one: tuple[Costs, ...], other: tuple[Costs, ...]) -> tuple[Costs, ...]:
    columns = list(zip(*other))
    return tuple(tuple(min(a + b for a, b in zip(row, column)) for column in columns) for row in one)


def before(transition: tuple[Costs, ...], after: Costs) -> Costs:
    """The least cost to the end from each state before a transition, from those after it."""
    return tuple(min(a + b for a, b in zip(row, after)) for row in transition)


@cache
def power(symbol: int, k: int) -> tuple[Costs, ...]:
    """Costs between states over 2^k turns of one symbol, with insertions before each."""
    if k:
        return _times(power(symbol, k - 1), power(symbol, k - 1))
    costs = [[NEVER] * len(STATES) for _ in STATES]
    for state in STATES:
        at = state
        for inserted in range(len(STATES)):
            for _, cost, to in edits_of(symbol, at):
                costs[state][to] = min(costs[state][to], inserted * INSERT + cost)
            at = NEXT[at]
    return tuple(map(tuple, costs))


# To the end of a conversation from each state: what is missing is inserted.
END: Costs = (0, 2 * INSERT, INSERT, 0)


def run_lengths(symbols: Iterable[int]) -> list[tuple[int, int]]:
    return [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]


def transition(runs: list[tuple[int, int]]) -> tuple[Costs, ...]:
    """Costs between states over all ``runs``."""
    whole = tuple(tuple(0 if a == b else NEVER for b in STATES) for a in STATES)
    for symbol, length in runs:
        for k in range(length.bit_length()):
            if length >> k & 1:
                whole = _times(whole, power(symbol, k))
    return whole


@lru_cache(maxsize=1 << 14)
def _unrolled(symbol: int, k: int, state: int, after: Costs) -> tuple[str, int]:
    """The edits of 2^k turns of one symbol and the state they lead to, given the costs from there on."""
    if k:
        first, state = _unrolled(symbol, k - 1, state, _lowered(before(power(symbol, k - 1), after)))
        rest, state = _unrolled(symbol, k - 1, state, after)
        return first + rest, state
    here, edits = before(power(symbol, 0), after), ""
    while True:
        options = [(edit, cost + after[to], to) for edit, cost, to in edits_of(symbol, state)]
        options.append(("I", INSERT + here[NEXT[state]], NEXT[state]))
        edit, _, to = min(o for o in options if o[1] == here[state])
        edits, state = edits + edit, to
        if edit != "I":
            return edits, state


def _lowered(costs: Costs) -> Costs:
    """Only differences between states matter; without their common part the same costs come back often."""
    return tuple(min(c - min(costs), NEVER) for c in costs)


def cheapest_edits(runs: list[tuple[int, int]], state: int = START, after: Costs = END) -> tuple[str, int]:
    """The edits of all turns in ``runs`` and the state they lead to."""
    steps, costs = [], _lowered(after)
    for symbol, length in reversed(runs):
        for k in range(length.bit_length()):
            if length >> k & 1:
                steps.append((symbol, k, costs))
                costs = _lowered(before(power(symbol, k), costs))
    edits = []
    for symbol, k, costs in reversed(steps):
        found, state = _unrolled(symbol, k, state, costs)
        edits.append(found)
    return "".join(edits), state


def closing_inserts(state: int) -> int:
    """Turns to insert at the end of a conversation."""
    return END[state] // INSERT
