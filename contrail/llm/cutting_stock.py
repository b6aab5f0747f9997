"""Fill bins of one size with pieces of few sizes, by column generation.

A pattern says how many pieces of each size share a bin. The linear program
covers the demand for each size with the fewest bins; new patterns enter it as
long as a knapsack over the sizes' prices finds one worth more than a bin.
Fractions of the solution are rounded down and what is left is packed greedily,
so all work depends on the number of sizes, not of pieces.
"""

from __future__ import annotations

import numpy as np


def best_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits into ``room``, and its value."""
    value, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = np.searchsorted(sizes, space, "right")
        value[space] = value[space - 1]
        if fits:
            gains = value[space - sizes[:fits]] + prices[:fits]
            best = int(gains.argmax())
            if gains[best] > value[space] + 1e-12:
                value[space], taken[space] = gains[best], best
    pattern, space = np.zeros(len(sizes)), room
    while space > 0:
        if taken[space] < 0:
            space -= 1
        else:
            pattern[taken[space]] += 1
            space -= sizes[taken[space]]
    return float(value[room]), pattern


def fractional_patterns(sizes: np.ndarray, demand: np.ndarray, room: int,
                        excess: float = 0.002) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (as columns) and how often to use each, fractions allowed.

    If the best new pattern is worth ``v`` bins, no solution needs fewer than
    1/v of the bins used now; the search ends when that leaves ``excess`` to gain.
    A search that is cut short still gives valid patterns.
    """
    # Slightly different demands keep equal ratios, and so endless exchanges, away.
    demand = demand + 0.01 * np.random.default_rng(0).random(len(demand))
    patterns = np.diag(room // sizes).astype(float)
    inverse, uses = np.diag(1 / patterns.diagonal()), demand / patterns.diagonal()
    for _ in range(20 * len(sizes)):
        value, pattern = best_pattern(sizes, inverse.sum(axis=0), room)
        if value <= 1 + excess:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        uses = np.maximum(uses - ratio[out] * change, 0)
        uses[out] = ratio[out]
        patterns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return patterns, uses


def fill_bins(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns with the number of bins for each; together they hold exactly ``demand``."""
    if not len(sizes):
        return []
    patterns, uses = fractional_patterns(sizes, demand.astype(float), room)
    left, plan = demand.astype(np.int64), []
    for pattern, times in zip(patterns.T.astype(np.int64), np.floor(uses + 1e-7).astype(np.int64), strict=True):
        used = pattern > 0
        times = min(int(times), int((left[used] // pattern[used]).min())) if used.any() else 0
        if times > 0:
            plan.append((pattern, times))
            left = left - times * pattern
    while left.any():
        pattern, space = np.zeros(len(sizes), np.int64), room
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], space // sizes[k])
            space -= pattern[k] * sizes[k]
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        plan.append((pattern, times))
        left = left - times * pattern
    return plan
