"""Forecasts and lasting shifts of one host's free memory, as walkers over its windows."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import product

import numpy as np

#: Smoothing factors for level and slope, in the order in which ties are broken.
LEVEL_FACTORS, SLOPE_FACTORS = (1.0, 0.5, 0.2, 0.1), (0.0, 0.05, 0.2)
HORIZON_SECONDS = 60

GIB = float(1 << 30)
#: What a shift must save in squared GiB: one of 1 GiB pays off once it lasts over two minutes on both sides.
SHIFT_PENALTY = 60.0


class MemoryForecast:
    """Forecasts with a smoothed level and slope, for all pairs of factors at once.

    Each window forecasts free memory HORIZON_SECONDS later. Where a window then
    exists, the forecast's error counts, and the pair with the smallest error so far is used.
    Only forecasts that are still to come true are kept.
    """

    def __init__(self) -> None:
        pairs = np.array(list(product(LEVEL_FACTORS, SLOPE_FACTORS)))
        self.a, self.b = pairs.T
        self.level = self.slope = self.forecast = np.zeros(len(pairs))
        self.squares, self.errors = np.zeros(len(pairs)), 0
        self.second: int | None = None
        self.pending: deque[tuple[int, np.ndarray]] = deque()

    def see(self, second: int, free: int) -> None:
        value = float(free)
        if self.second is None:
            self.level = np.full(len(self.a), value)
        else:
            passed = second - self.second
            expected = self.level + passed * self.slope
            level = self.a * value + (1 - self.a) * expected
            self.slope = self.b * (level - self.level) / passed + (1 - self.b) * self.slope
            self.level = level
        while self.pending and self.pending[0][0] <= second:
            due, forecast = self.pending.popleft()
            if due == second:
                self.squares += (forecast - value) ** 2
                self.errors += 1
        self.second, self.forecast = second, self.level + HORIZON_SECONDS * self.slope
        self.pending.append((second + HORIZON_SECONDS, self.forecast))

    def rows(self) -> Iterator[tuple[int, float, float | None]]:
        best = int(np.argmin(self.squares)) if self.errors else 0
        yield self.second, float(self.forecast[best]), float(np.sqrt(self.squares[best] / self.errors)) if self.errors else None


def best_levels(values: np.ndarray, penalty: float) -> list[int]:
    """Where new levels start in the split of ``values`` with the lowest cost.

    The cost is the squared distance from the levels' means, plus ``penalty`` for each level after the
    first. Of equally good splits, that with the fewest levels wins, then the earliest shifts.
    A start that is worse than the best split so far by itself can't get better and is dropped.
    """
    size = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values * values))
    slack = 1e-9 * (1.0 + penalty)
    cost, levels, before = np.zeros(size + 1), np.zeros(size + 1, dtype=np.int64), np.zeros(size + 1, dtype=np.int64)
    cost[0] = -penalty
    starts = np.array([0])

    def shifts(end: int) -> list[int]:
        found = []
        while end := int(before[end]):
            found.append(end)
        return found[::-1]

    for end in range(1, size + 1):
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + np.maximum(spread, 0.0)
        least = total.min()
        equal = starts[total <= least + slack]
        if len(equal) > 1:
            equal = equal[levels[equal] == levels[equal].min()]
        start = int(equal[0]) if len(equal) == 1 else min(equal.tolist(), key=lambda s: [*shifts(s), s])
        cost[end], levels[end], before[end] = least + penalty, levels[start] + 1, start
        starts = np.append(starts[total <= cost[end] + slack], end)
    return shifts(size)


class LevelShifts:
    """Lasting shifts of a host's free memory; keeps the host's readings, one a second at most."""

    def __init__(self, penalty: float = SHIFT_PENALTY) -> None:
        self.penalty = penalty
        self.seconds: list[int] = []
        self.free: list[int] = []

    def see(self, second: int, free: int) -> None:
        self.seconds.append(second)
        self.free.append(free)

    def rows(self) -> Iterator[tuple[int, float, float]]:
        distance = np.array([f - self.free[0] for f in self.free], dtype=np.float64) / GIB
        bounds = [0, *best_levels(distance - distance.mean(), self.penalty), len(self.free)]
        means = [sum(self.free[a:b]) / (b - a) for a, b in zip(bounds, bounds[1:])]
        for start, old, new in zip(bounds[1:], means, means[1:]):
            yield self.seconds[start], old, new
