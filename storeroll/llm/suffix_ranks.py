"""An index of words that finds those with a given beginning and at most one error in the rest.

The words are written one after the other, each behind a delimiter, and the
places of this text are ranked by what stands before them, read backwards. All
places behind the same letters then have neighbouring ranks, so a piece of a
word is an interval of ranks, and one more letter narrows it to another
interval with two look-ups (an FM-index). Over reversed words the same index
extends to the left. A search for one error in two halves takes one of either
kind: each starts from the half that is free of errors and never turns
around, so the two need not be kept in step.

All searches of a call advance together, letter by letter, as arrays.
"""

from __future__ import annotations

import numpy as np

#: Searches that advance together.
BATCH = 20_000


class Letters:
    """Words as one array of small numbers, one per code point; 0 is kept for the delimiter."""

    def __init__(self, words: list[str], alphabet: np.ndarray | None = None):
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.alphabet = np.unique(codes) if alphabet is None else alphabet
        places = np.searchsorted(self.alphabet, codes)
        known = self.alphabet[np.minimum(places, len(self.alphabet) - 1)] == codes if len(self.alphabet) else np.zeros(len(codes), bool)
        self.codes = np.where(known, places + 1, len(self.alphabet) + 1)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths


def _ranked(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` in their order, by doubling the length that is compared."""
    ranks, step = text.astype(np.int64), 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-step] = ranks[step:] + 1
        keys = ranks * (len(text) + ranks.max() + 2) + after
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        if new[-1] == len(text) - 1:
            return order
        ranks[order] = new
        step *= 2


class SuffixRanks:
    """The index over ``words``, which must all be different."""

    def __init__(self, words: list[str]):
        letters = Letters(words)
        self.alphabet = letters.alphabet
        text = np.zeros(len(letters.codes) + len(words) + 1, np.int64)
        text[np.arange(len(letters.codes)) + np.repeat(np.arange(len(words)), letters.lengths) + 1] = letters.codes
        ends = np.flatnonzero(text == 0)
        self._n = len(text) + 1
        order = _ranked(text[::-1])
        before = np.roll(text[::-1], 1)[order]
        self._keys = np.sort(before * self._n + np.arange(len(text)))
        place = len(text) - 1 - order[: len(ends)]  # delimiters have the lowest ranks
        self._word = np.searchsorted(ends, place) - 1

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The rank intervals after one more letter."""
        return np.searchsorted(self._keys, letter * self._n + low), np.searchsorted(self._keys, letter * self._n + high)

    def _follow(self, letters: Letters, word: np.ndarray, at: np.ndarray, until: np.ndarray, low: np.ndarray, high: np.ndarray):
        """(kept, low, high): the searches that stay non-empty while the letters from ``at`` to ``until`` of their words are added."""
        kept = np.arange(len(word))
        done = [(kept[:0], low[:0], high[:0])]
        while len(kept):
            ended = at[kept] >= until[kept]
            done.append((kept[ended], low[ended], high[ended]))
            kept, low, high = kept[~ended], low[~ended], high[~ended]
            low, high = self.extend(low, high, letters.codes[letters.starts[word[kept]] + at[kept]])
            at = at.copy()
            at[kept] += 1
            filled = low < high
            kept, low, high = kept[filled], low[filled], high[filled]
        return tuple(map(np.concatenate, zip(*done, strict=True)))

    def _erred(self, letters: Letters, word: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray):
        """(word, at, low, high) of all ways to make one error at the letters ``at``: leave one out, replace it, or put one in before it."""
        inside = at < letters.lengths[word]
        ways = [(word[inside], at[inside] + 1, low[inside], high[inside])]
        nodes, node = np.unique(low * self._n + high, return_inverse=True)
        choices = np.arange(1, len(self.alphabet) + 1)
        lows, highs = self.extend((nodes // self._n)[:, None], (nodes % self._n)[:, None], choices)
        search, choice = np.nonzero((lows < highs)[node])
        word, at, low, high = word[search], at[search], lows[node[search], choice], highs[node[search], choice]
        ways.append((word, at, low, high))
        inside = np.flatnonzero(at < letters.lengths[word])
        inside = inside[letters.codes[letters.starts[word[inside]] + at[inside]] != choices[choice[inside]]]
        ways.append((word[inside], at[inside] + 1, low[inside], high[inside]))
        return tuple(map(np.concatenate, zip(*ways, strict=True)))

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(i, j): pairs of words[i] and the j-th word of the index that start with the same ``exact[i]``
        letters and differ by exactly one letter put in, left out or replaced after them."""
        found = [np.zeros(0, np.int64)]
        for start in range(0, len(words), BATCH):
            part = words[start : start + BATCH]
            letters, begun = Letters(part, self.alphabet), exact[start : start + BATCH]
            word, at = np.arange(len(part)), np.zeros(len(part), np.int64)
            low, high = self.extend(at, at + self._n - 1, 0)
            kept, low, high = self._follow(letters, word, at, begun, low, high)
            word, at = word[kept], begun[kept]
            while len(word):
                erred, place, low_, high_ = self._erred(letters, word, at, low, high)
                kept, low_, high_ = self._follow(letters, erred, place, letters.lengths[erred], low_, high_)
                low_, high_ = self.extend(low_, high_, 0)
                whole = low_ < high_
                found.append(np.unique((erred[kept[whole]] + start) * len(self._word) + self._word[low_[whole]]))
                open_ = at < letters.lengths[word]
                word, at, low, high = word[open_], at[open_], low[open_], high[open_]
                kept, low, high = self._follow(letters, word, at, at + 1, low, high)
                word, at = word[kept], at[kept] + 1
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self._word), pairs % len(self._word)
