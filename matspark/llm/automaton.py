"""Regular expressions compiled into one deterministic automaton over bytes.

The patterns become a nondeterministic automaton, subset construction makes
it deterministic, and states that no input can tell apart are merged. The
result is a table of transitions, so reading a text costs one lookup a byte
for all patterns together.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from dataclasses import dataclass

import numpy as np

ALL = (1 << 256) - 1


def _member(item: tuple) -> int:
    kind, value = item
    if kind is op.LITERAL:
        return 1 << value
    if kind is op.NOT_LITERAL:
        return ALL ^ (1 << value)
    if kind is op.RANGE:
        return (1 << (value[1] + 1)) - (1 << value[0])
    if kind is op.ANY:
        return ALL ^ (1 << 10)
    if kind is op.IN:
        negated = value[0][0] is op.NEGATE
        found = 0
        for part in value[negated:]:
            found |= _member(part)
        return ALL ^ found if negated else found
    raise ValueError(f"{kind} is not supported in a scanned pattern")


def _either_case(members: int) -> int:
    for low in range(97, 123):
        if members & ((1 << low) | (1 << (low - 32))):
            members |= (1 << low) | (1 << (low - 32))
    return members


class _Graph:
    """States with byte-set edges and free moves."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[int, int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, items, at: int, fold: bool) -> int:
        """Append the pattern ``items`` behind state ``at``; returns its end."""
        for kind, value in items:
            if kind is op.SUBPATTERN:
                at = self.add(value[3], at, fold)
            elif kind is op.BRANCH:
                end = self.state()
                for choice in value[1]:
                    self.free[self.add(choice, at, fold)].append(end)
                at = end
            elif kind is op.MAX_REPEAT:
                at = self._repeat(*value, at, fold)
            else:
                members = _member((kind, value))
                end = self.state()
                self.edges[at].append((_either_case(members) if fold else members, end))
                at = end
        return at

    def _repeat(self, least: int, most, items, at: int, fold: bool) -> int:
        for _ in range(least):
            at = self.add(items, at, fold)
        if most is op.MAXREPEAT:
            loop = self.state()
            self.free[at].append(loop)
            self.free[self.add(items, loop, fold)].append(loop)
            return loop
        end = self.state()
        for _ in range(most - least):
            self.free[at].append(end)
            at = self.add(items, at, fold)
        self.free[at].append(end)
        return end

    def closure(self, states) -> frozenset[int]:
        found, left = set(states), list(states)
        while left:
            for t in self.free[left.pop()]:
                if t not in found:
                    found.add(t)
                    left.append(t)
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``table[state, byte]`` is the next state and ``accepts[state]`` has a bit
    for each pattern that ends there. State 0 is the start."""

    table: np.ndarray
    accepts: np.ndarray


def compile_patterns(patterns: list[tuple[str, bool]], anywhere: bool, once: bool = False) -> Automaton:
    """One automaton for all ``(pattern, ignore case)`` pairs.

    With ``anywhere`` a match may begin at every byte, else only at the first.
    With ``once`` the automaton stays in the state of the first match it meets,
    which keeps it small when patterns end in open repeats.
    """
    graph, starts, ends = _Graph(), [], {}
    for i, (pattern, fold) in enumerate(patterns):
        starts.append(graph.state())
        ends[graph.add(parser.parse(pattern.encode()), starts[-1], fold)] = 1 << i
    # bytes that no pattern tells apart share a column while states are built
    sets = sorted({members for edges in graph.edges for members, _ in edges})
    marks = [tuple(members >> b & 1 for members in sets) for b in range(256)]
    columns = {mark: c for c, mark in enumerate(dict.fromkeys(marks))}
    column_of = np.array([columns[m] for m in marks])
    samples = [marks.index(mark) for mark in columns]

    first = graph.closure(starts)
    numbers, left, rows = {first: 0}, [first], []
    while len(rows) < len(left):
        here, row = left[len(rows)], []
        if once and any(s in ends for s in here):
            rows.append([len(rows)] * len(samples))
            continue
        for b in samples:
            to = {t for s in here for members, t in graph.edges[s] if members >> b & 1}
            after = graph.closure(to) | (first if anywhere else frozenset())
            if after not in numbers:
                numbers[after] = len(left)
                left.append(after)
            row.append(numbers[after])
        rows.append(row)
    accepts = np.array([sum(ends.get(s, 0) for s in states) for states in left], np.int64)
    table, accepts = _merged(np.array(rows), accepts)
    return Automaton(table[:, column_of].astype(np.int32), accepts)


def _merged(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states with equal behaviour; numbers follow each class's first state."""
    _, label = np.unique(accepts, return_inverse=True)
    while True:
        _, first, finer = np.unique(np.c_[label, label[table]], axis=0, return_index=True, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == label.max():
            break
        label = finer
    order = np.argsort(first)
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    keep = first[order]
    return number[finer][table[keep]], accepts[keep]


def linked_rows(table: np.ndarray) -> list[list]:
    """Each state as a list that holds, for every byte, the next state's list."""
    rows: list[list] = [[] for _ in table]
    for row, after in zip(rows, table.tolist()):
        row.extend([rows[t] for t in after])
    return rows
