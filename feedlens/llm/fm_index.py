"""An FM-index over a vocabulary that finds words one error apart, for many words at a time."""

from __future__ import annotations

import numpy as np

#: Words that are looked up together.
QUERY_BLOCK = 4_096


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class WordIndex:
    """The suffixes of all words in order; each word ends with a delimiter of its own.

    A run of characters stands for the interval of suffixes that start with it.
    One binary search turns the interval's bounds into those of the run with one
    more character in front.
    """

    def __init__(self, words: list[str]):
        text = _codes("\0".join(words) + "\0")
        self.alphabet, codes = np.unique(text, return_inverse=True)
        self.words = len(words)
        self.size = size = len(codes)
        ends = codes == 0
        # Prefix doubling: ranks by ever longer starts of the suffixes, until all differ.
        rank = np.where(ends, np.cumsum(ends) - 1, codes + self.words)
        span = 1
        while True:
            after = np.zeros(size, np.int64)
            after[:-span] = rank[span:] + 1
            key = rank * np.int64(size + self.words + len(self.alphabet) + 1) + np.where(ends, 0, after)
            order = np.argsort(key, kind="stable")
            fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = np.empty(size, np.int64)
            rank[order] = fresh
            if fresh[-1] == size - 1:
                break
            span *= 2
        self.before = codes[order - 1]
        by_code = np.argsort(self.before, kind="stable")
        self.steps = self.before[by_code] * np.int64(size) + by_code
        self.word_at = (np.cumsum(ends) - ends)[order]

    def extend(self, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with the character ``code`` put in front of their runs."""
        base = code * np.int64(self.size)
        return np.searchsorted(self.steps, base + low), np.searchsorted(self.steps, base + high)

    def _followers(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an interval's number and a character that can stand in front of it."""
        letters = len(self.alphabet)
        wide = high - low > letters
        number = np.flatnonzero(wide)
        owner, code = np.repeat(number, letters - 1), np.tile(np.arange(1, letters), len(number))
        number = np.flatnonzero(~wide)
        rows, of = _expand(low[number], high[number])
        near = np.unique(number[of] * np.int64(letters) + self.before[rows])
        near = near[near % letters > 0]
        return np.concatenate([owner, near // letters]), np.concatenate([code, near % letters])

    def one_error(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) one insertion, deletion or replacement apart.

        The last ``exact[i]`` characters of query ``i`` must end the word
        unchanged; the error lies in front of them.
        """
        found = [self._block(queries[i : i + QUERY_BLOCK], exact[i : i + QUERY_BLOCK], i) for i in range(0, len(queries), QUERY_BLOCK)]
        pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        return pairs // self.words, pairs % self.words

    def _block(self, queries: list[str], exact: np.ndarray, offset: int) -> np.ndarray:
        text = _codes("".join(queries))
        letters = np.searchsorted(self.alphabet, text)
        known = self.alphabet[np.minimum(letters, len(self.alphabet) - 1)] == text
        letters = np.where(known, letters, len(self.alphabet))  # an unknown letter leads to an empty interval
        size = np.fromiter(map(len, queries), np.int64, len(queries))
        start = np.cumsum(size) - size

        query = np.arange(len(queries))
        left, low, high = size.copy(), np.zeros(len(queries), np.int64), np.full(len(queries), self.words)

        def read(query, left, low, high):
            """One more character of each query, as it is."""
            low, high = self.extend(low, high, letters[start[query] + left - 1])
            alive = low < high
            return query[alive], left[alive] - 1, low[alive], high[alive]

        ready = []
        while len(query):
            done = size[query] - left == exact[query]
            ready.append([x[done] for x in (query, left, low, high)])
            query, left, low, high = read(*(x[~done] for x in (query, left, low, high)))

        query, left, low, high = map(np.concatenate, zip(*ready))
        erring = []
        while len(query):
            own = np.where(left > 0, letters[start[query] + np.maximum(left, 1) - 1], -1)
            of, code = self._followers(low, high)
            new_low, new_high = self.extend(low[of], high[of], code)
            alive = new_low < new_high
            of, code, new_low, new_high = of[alive], code[alive], new_low[alive], new_high[alive]
            erring.append((query[of], left[of], new_low, new_high))  # the word has one character more
            other = (code != own[of]) & (left[of] > 0)
            erring.append((query[of][other], left[of][other] - 1, new_low[other], new_high[other]))
            more = left > 0
            erring.append((query[more], left[more] - 1, low[more], high[more]))  # the word has one less
            same = code == own[of]
            query, left, low, high = query[of][same], left[of][same] - 1, new_low[same], new_high[same]

        out = [np.zeros(0, np.int64)]
        query, left, low, high = map(np.concatenate, zip(*erring)) if erring else [np.zeros(0, np.int64)] * 4
        while len(query):
            whole = left == 0
            rows, of = _expand(low[whole], high[whole])
            ends = self.before[rows] == 0
            out.append((query[whole][of[ends]] + offset) * np.int64(self.words) + self.word_at[rows[ends]])
            query, left, low, high = read(*(x[~whole] for x in (query, left, low, high)))
        return np.unique(np.concatenate(out))


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All rows of the intervals, and the number of the interval that each is in."""
    width = high - low
    of = np.repeat(np.arange(len(low)), width)
    return np.arange(len(of)) - np.repeat(np.cumsum(width) - width, width) + np.repeat(low, width), of
