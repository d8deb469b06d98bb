"""Suffix automata over word sequences."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Accepts every run of words of the sequences added, and knows the first sequence that holds it.

    Sequences must be added in ascending order of their owner.  A state then
    belongs to the smallest owner of its runs from the start, since a copied
    state shares all earlier occurrences with its original.
    """

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.owner: list[int | None] = [None]

    def _state(self, length: int, following: dict, link: int, owner: int | None) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.owner.append(owner)
        return len(self.next) - 1

    def _direct(self, state: int, word: object) -> int:
        """The target of ``state`` by ``word`` for runs one word longer than the state's, split off if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target], self.owner[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: Sequence, owner: int) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._direct(last, word)
                continue
            new = self._state(self.length[last] + 1, {}, 0, owner)
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = new
                last = self.link[last]
            if last >= 0:
                self.link[new] = self._direct(last, word)
            last = new

    def owners(self, words: Sequence, width: int) -> Iterator[int | None]:
        """For each word, the smallest owner of the ``width`` words that end with it (None: no owner)."""
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for word in words:
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state = following[state][word]
                matched += 1
            # Longer matches than needed give way to the state that stands for just the last words.
            while matched > width and length[link[state]] >= width:
                state = link[state]
                matched = length[state]
            yield self.owner[state] if matched >= width else None
