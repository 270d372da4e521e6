"""Cutting a histogram of lengths into as few full sequences as possible.

The configuration program has a variable for each multiset of lengths that fits
a sequence, and asks that every length be covered as often as it occurs.  Its
size depends on the sequence length alone, so it is solved on the driver however
many documents there are.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

#: One configuration: how often it is used, and its lengths with their counts.
Configuration = tuple[int, dict[int, int]]


class _Knapsack:
    """The most valuable multisets of ``lengths`` within ``capacity``, by dynamic programming."""

    def __init__(self, lengths: np.ndarray, values: np.ndarray, capacity: int):
        self.lengths = lengths
        self.best, self.last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
        for room in range(1, capacity + 1):
            self.best[room] = self.best[room - 1]
            if n := fits[room]:
                total = self.best[room - lengths[:n]] + values[:n]
                k = int(total.argmax())
                if total[k] > self.best[room]:
                    self.best[room], self.last[room] = total[k], k
        #: Of each length, the value of the best configuration that holds it.
        self.with_length = self.best[capacity - lengths] + values

    def holding(self, k: int, capacity: int) -> tuple[tuple[int, int], ...]:
        """The best configuration that holds length number ``k``."""
        chosen, room = Counter([k]), capacity - int(self.lengths[k])
        while room > 0:
            if (j := int(self.last[room])) < 0:
                room -= 1
            else:
                chosen[j] += 1
                room -= int(self.lengths[j])
        return tuple(sorted(chosen.items()))


def _relaxed(lengths: np.ndarray, demand: np.ndarray, capacity: int, rounds: int, slack: float) -> dict[tuple, float]:
    """Fractional uses of configurations, by multiplicative weights.

    A length's price starts at its share of a sequence and shrinks as the length
    is covered ahead of the others.  Each round adds every configuration worth
    within ``slack`` of the most at these prices.
    """
    covered, uses = np.zeros(len(lengths)), defaultdict(float)
    for done in range(1, rounds + 1):
        prices = lengths / capacity * np.exp(-4 * (covered - covered.min()) / np.sqrt(done))
        knapsack = _Knapsack(lengths, prices, capacity)
        added = np.zeros(len(lengths))
        shares = []
        for k in np.flatnonzero(knapsack.with_length >= (1 - slack) * knapsack.with_length.max()):
            held = knapsack.holding(int(k), capacity)
            share = demand[k] / dict(held)[k]
            shares.append((held, share))
            for j, n in held:
                added[j] += share * n / demand[j]
        scale = 1 / added.max()  # no length gains more than its demand in a round
        covered += added * scale
        for held, share in shares:
            uses[held] += share * scale
    return {held: n / covered.min() if covered.min() else n / rounds for held, n in uses.items()}


def _best_fit(left: dict[int, int], capacity: int) -> list[Configuration]:
    """Pieces in falling length, each into the fullest open sequence that has room."""
    open_by_room: list[list[Counter]] = [[] for _ in range(capacity + 1)]
    rooms = np.zeros(capacity + 1, bool)
    for length in sorted(left, reverse=True):
        for _ in range(left[length]):
            room = length + int(rooms[length:].argmax())
            held = open_by_room[room].pop() if rooms[room] else Counter()
            rooms[room] = bool(open_by_room[room])
            after = (room if held else capacity) - length
            held[length] += 1
            open_by_room[after].append(held)
            rooms[after] = True
    return [(1, dict(held)) for sequences in open_by_room for held in sequences]


def pack_histogram(counts: dict[int, int], capacity: int, rounds: int = 60, slack: float = 0.02) -> list[Configuration]:
    """Configurations that together hold exactly ``counts`` pieces of each length.

    Solves the relaxed program, uses each configuration the whole number of times
    its share comes to, and packs the few pieces that rounding leaves by best
    fit.  All lengths must lie between 1 and ``capacity``.
    """
    lengths = np.array(sorted(length for length, n in counts.items() if n), np.int64)
    left = np.array([counts[int(length)] for length in lengths], np.int64)
    if not len(lengths):
        return []
    used = []
    for held, share in sorted(_relaxed(lengths, left, capacity, rounds, slack).items(), key=lambda x: -x[1]):
        if times := min(int(share), *(int(left[k]) // n for k, n in held)):
            for k, n in held:
                left[k] -= times * n
            used.append((times, {int(lengths[k]): n for k, n in held}))
    return used + _best_fit({int(length): int(n) for length, n in zip(lengths, left) if n}, capacity)
