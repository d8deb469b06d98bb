"""Weighted acyclic automata that hold phrases with their counts.

An automaton is a tuple of states; a state is a tuple of arcs (label, count,
target).  State 0 has no arcs, the last one is the root.  The labels on the way
from the root spell a phrase, and the last arc has its count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

State = tuple[tuple[bytes, int, int], ...]
Automaton = tuple[State, ...]


def build(phrases: Iterable[tuple[int, bytes, int]]) -> Automaton:
    """Build an automaton from sorted phrases, each given as (length, last label, count).

    A phrase must follow the one without its last label.  Finished states with
    equal arcs are kept once.
    """
    states: dict[State, int] = {(): 0}
    arcs: list[list] = [[]]
    open_labels: list[tuple[bytes, int]] = []

    def finish() -> None:
        state = tuple(arcs.pop())
        arcs[-1].append((*open_labels.pop(), states.setdefault(state, len(states))))

    for length, label, count in phrases:
        while len(arcs) > length:
            finish()
        open_labels.append((label, count))
        arcs.append([])
    while len(arcs) > 1:
        finish()
    return (*states, tuple(arcs[0]))


def union(automata: Iterable[Automaton], least: int = 1) -> Iterator[tuple[tuple[bytes, ...], int]]:
    """The phrases of all automata in order, with summed counts of ``least`` or more.

    A phrase is never more frequent than its beginning, so nothing below a rare
    beginning is visited.
    """

    def below(phrase: tuple[bytes, ...], places: list[tuple[Automaton, int]]) -> Iterator[tuple[tuple[bytes, ...], int]]:
        counts: dict[bytes, int] = {}
        targets: dict[bytes, list[tuple[Automaton, int]]] = {}
        for states, at in places:
            for label, count, target in states[at]:
                counts[label] = counts.get(label, 0) + count
                if target:
                    targets.setdefault(label, []).append((states, target))
        for label in sorted(label for label, count in counts.items() if count >= least):
            longer = (*phrase, label)
            yield longer, counts[label]
            if label in targets:
                yield from below(longer, targets[label])

    return below((), [(states, len(states) - 1) for states in automata])
