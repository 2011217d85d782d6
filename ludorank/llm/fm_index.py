"""An FM-index over a sequence of small integers, built and searched with NumPy.

The index keeps the Burrows-Wheeler transform of the sequence as a wavelet tree
(one row of bit counts per level) and every eighth suffix position.  All search
phrases advance together, one symbol per step.
"""

from __future__ import annotations

import numpy as np

#: Three numbers up to this length fit into one 63-bit sort key.
MAX_LENGTH = (1 << 21) - 2
SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the sequence's suffixes in lexicographic order.

    Prefix doubling: a sort by the first symbols, then ever longer comparisons
    for the suffixes that are still tied.
    """
    n = len(symbols)
    width = int(n + 1).bit_length()
    bits = max(1, int(symbols.max()).bit_length())
    depth = max(1, (63 - width) // bits)
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(depth, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(depth):
        key = (key << bits) | padded[k : k + n]
    packed = np.sort((key << width) | np.arange(n))
    order, key = packed & ((1 << width) - 1), packed >> width
    rank = np.zeros(n + 1, np.int64)
    slots, keys = np.arange(n), key
    while True:
        # Suffixes with equal keys share the rank of the first of them.
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))] + 1
        single = new & np.concatenate([new[1:], [True]])
        slots = slots[~single]
        if not len(slots):
            return order
        tied = order[slots]
        keys = (rank[tied] << width) | rank[np.minimum(tied + depth, n)]
        packed = np.sort((keys << width) | np.arange(len(tied)))
        order[slots], keys = tied[packed & ((1 << width) - 1)], packed >> width
        depth *= 2


class FMIndex:
    """Index of ``symbols``; they are 1 or more, 0 is the end mark that the index adds."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.concatenate([symbols, [0]]).astype(np.int32)
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels, self.zeros = [], []
        self.bits = max(1, int(symbols.max()).bit_length())
        row = self.last
        for level in range(self.bits - 1, -1, -1):
            one = (row >> level) & 1 == 1
            self.levels.append(np.concatenate([[0], np.cumsum(one, dtype=np.int32)]))
            self.zeros.append(len(row) - int(self.levels[-1][-1]))
            row = np.concatenate([row[~one], row[one]])
        sampled = order % SAMPLE_EVERY == 0
        self.sampled = sampled
        self.sample_rank = np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, (ones, zeros) in enumerate(zip(self.levels, self.zeros, strict=True)):
            up = ones[places]
            places = np.where((symbols >> (self.bits - 1 - level)) & 1 == 1, zeros + up, places - up)
        return places

    def step(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where suffixes sort that have the symbol in front of those before ``places``."""
        return self.before[symbols] + self._descend(symbols, places) - self._descend(symbols, np.zeros_like(places))

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one suffix that start with each phrase (a row of symbols)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        alive = np.flatnonzero((phrases < len(self.before) - 1).all(axis=1))
        high[np.setdiff1d(np.arange(len(phrases)), alive)] = 0
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[alive, column]
            low[alive], high[alive] = self.step(symbols, low[alive]), self.step(symbols, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Sequence positions of suffixes: walk back to the nearest sampled one."""
        found = np.zeros(len(places), np.int64)
        waiting, walked = np.arange(len(places)), 0
        places = places.copy()
        while len(waiting):
            done = self.sampled[places]
            found[waiting[done]] = self.samples[self.sample_rank[places[done]]] + walked
            waiting, places = waiting[~done], places[~done]
            places = self.step(self.last[places], places)
            walked += 1
        return found
