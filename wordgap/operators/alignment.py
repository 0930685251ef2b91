"""Align two sequences of lines by their lengths.

Both sides are cut, in order, into groups of 1+1, 1+0, 0+1, 1+2 or 2+1 lines.  A
group costs the difference of its sides' lengths, and ``PENALTY`` more unless it is
1+1.  Dynamic programming finds the cheapest cut.

Only states near the diagonal are looked at.  Every group but 1+1 moves one step
off it, so a cut that leaves the band pays the penalty for each step out and back.
If that exceeds the cost found within the band, no better cut lies outside; else the
band is widened to where it does.  The rows of the table are computed twice, the
second time a block at a time, so memory grows with the band and the square root of
the number of lines, not with their product.
"""

from __future__ import annotations

import math

import numpy as np

PENALTY = 20
#: Lines taken from the left and right side by each kind of group; the first of
#: equally cheap kinds is preferred.
KINDS = ((1, 1), (1, 0), (0, 1), (1, 2), (2, 1))
_FAR = np.int64(1) << 60


class _Band:
    """Costs from every state near the diagonal to the end.

    Row ``i`` has the states with ``i`` left lines used; entry ``k + 1`` of it has
    ``i + low + k`` right lines used.  The first and last entry lie outside the band.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, width: int):
        self.left, right = np.r_[left, 0, 0].astype(np.int64), right.astype(np.int64)
        self.n, self.m = len(left), len(right)
        self.low = min(0, self.m - self.n) - width
        self.size = abs(self.m - self.n) + 2 * width + 1
        # The right lines of row i are the slice from i on, with room for places off either end.
        around = -self.low, self.n + self.low + self.size + 1 - self.m
        self.right = np.pad(right, around)
        # Cost of using all right lines up to a place in groups of 0+1.
        self.alone = np.pad(np.r_[0, np.cumsum(right + PENALTY)], around, "edge")

    def row(self, i: int, after: np.ndarray, second: np.ndarray, kinds: bool = False):
        """The costs of row ``i`` from rows ``i + 1`` and ``i + 2``.

        With ``kinds``, also the preferred kind of group in each state.
        """
        a, one, next_one = self.left[i], self.right[i:i + self.size], self.right[i + 1:i + 1 + self.size]
        costs = np.empty((len(KINDS), self.size), np.int64)
        costs[0] = np.abs(one - a) + after[1:-1]
        costs[1] = after[:-2] + (a + PENALTY)
        costs[2] = _FAR
        costs[3] = np.abs(one + next_one - a) + after[2:] + PENALTY
        costs[4] = np.abs(one - (a + self.left[i + 1])) + second[:-2] + PENALTY
        best = np.full(self.size + 2, _FAR)
        inner = best[1:-1]
        costs.min(0, out=inner)
        if i == self.n:
            inner[self.m - i - self.low] = 0
        # Using right lines alone up to a later state of the row, then going on from there.
        alone = self.alone[i:i + self.size]
        inner += alone
        np.minimum.accumulate(inner[::-1], out=inner[::-1])
        inner -= alone
        inner[:max(0, -i - self.low)] = _FAR
        inner[self.m - i - self.low + 1:] = _FAR
        if not kinds:
            return best
        costs[2] = one + best[2:] + PENALTY
        return best, costs.argmin(0).astype(np.int8)

    def solve(self) -> tuple[int, list[int] | None]:
        """The least cost, and the kinds of the groups if no cut outside the band can match it."""
        block = math.isqrt(self.n) + 1
        nothing = np.full(self.size + 2, _FAR)
        after, second, kept = nothing, nothing, {}
        for i in range(self.n, -1, -1):
            if i % block == block - 1 or i == self.n:
                kept[i // block] = after, second
            after, second = self.row(i, after, second), after
        total = int(after[1 - self.low])
        outside = PENALTY * (self.size + 1)
        if total >= outside and self.size < 2 * (self.n + self.m) + 1:
            return total, None
        found, i, j = [], 0, 0
        for number in range(self.n // block + 1):
            after, second = kept[number]
            first, table = number * block, []
            for row in range(min(first + block - 1, self.n), first - 1, -1):
                best, kinds = self.row(row, after, second, kinds=True)
                after, second = best, after
                table.append(kinds)
            table.reverse()
            while (i, j) != (self.n, self.m) and i < first + block:
                kind = int(table[i - first][j - i - self.low])
                found.append(kind)
                i, j = i + KINDS[kind][0], j + KINDS[kind][1]
        return total, found


def align_lengths(left: np.ndarray, right: np.ndarray, width: int = 32) -> list[int]:
    """The cheapest cut of two sequences of lengths, as places in ``KINDS``.

    Of equally cheap cuts, it is the one whose first differing group has the kind
    listed first.
    """
    while True:
        total, kinds = _Band(left, right, width).solve()
        if kinds is not None:
            return kinds
        # Wide enough for a cost of ``total``, which a wider band can only lower.
        width = total // (2 * PENALTY) + 1
