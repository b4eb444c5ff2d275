"""Which lengths share a sequence: bin packing over a histogram of lengths.

A histogram has at most as many entries as the capacity, however many pieces it
counts, so the plan is small and quick for any corpus.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

#: Lengths over this part of the capacity are large; they are rounded up to so many sizes.
LARGE, GROUPS = 1 / 3, 64


@dataclass
class Bins:
    """``count`` sequences that hold pieces of the same lengths."""

    count: int
    lengths: tuple[int, ...]


def configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """How often to use which combination of sizes, by column generation for the linear relaxation, rounded down.

    Each turn prices a piece of every size by the current solution and adds the
    combination that is worth most, found by dynamic programming over the capacity.
    """
    k = len(sizes)
    basis = np.diag([float(capacity // s) for s in sizes])
    need = np.array(demand, float)
    amount = np.linalg.solve(basis, need)
    for _ in range(60 * k):
        price = np.linalg.solve(basis.T, np.ones(k))
        worth, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        fits = np.array(sizes)
        for room in range(min(sizes), capacity + 1):
            usable = fits <= room
            gain = np.where(usable, worth[np.where(usable, room - fits, 0)] + price, -1.0)
            best = int(gain.argmax())
            worth[room], pick[room] = (gain[best], best) if gain[best] > worth[room - 1] else (worth[room - 1], -1)
        if worth[capacity] <= 1 + 1e-9:
            break
        column, room = np.zeros(k), capacity
        while room > 0:
            if pick[room] >= 0:
                column[pick[room]] += 1
                room -= sizes[pick[room]]
            else:
                room -= 1
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = column
        amount = np.maximum(np.linalg.solve(basis, need), 0)
    return [(int(amount[j] + 1e-6), [i for i in range(k) for _ in range(round(basis[i, j]))]) for j in range(k) if amount[j] >= 1 - 1e-6]


def plan(histogram: dict[int, int], capacity: int) -> list[Bins]:
    """Sequences of at most ``capacity`` for all pieces in ``histogram`` (length to count).

    Large lengths are sorted into groups of equal numbers of pieces and rounded up
    to the longest of their group.  The best combinations of these few sizes are
    filled with actual lengths, which always fit; what is left, and all small
    pieces, go where they fit best.
    """
    left = {n: c for n, c in histogram.items() if c > 0 and n > 0}
    large = sorted((n for n in left if capacity * LARGE < n < capacity), reverse=True)
    total, seen, groups = sum(left[n] for n in large), 0, defaultdict(list)
    for n in large:
        groups[seen * GROUPS // total].append(n)
        seen += left[n]
    members = list(groups.values())
    room: dict[int, list[Bins]] = defaultdict(list)

    def put(bins: Bins) -> None:
        if bins.count:
            room[capacity - sum(bins.lengths)].append(bins)

    for count, slots in configurations([g[0] for g in members], [sum(left[n] for n in g) for g in members], capacity) if members else []:
        parts = [Bins(count, ())]
        for place, slot in enumerate(slots, 1):
            filled = []
            for part in parts:
                rest = part.count
                # The last place takes up the room that the others' rounding left.
                most = capacity - sum(part.lengths) if place == len(slots) else members[slot][0]
                while rest:
                    n = next((n for n in large if n <= most and left[n]), None)
                    if n is None:
                        filled.append(Bins(rest, part.lengths))
                        break
                    use = min(rest, left[n])
                    left[n] -= use
                    rest -= use
                    filled.append(Bins(use, (*part.lengths, n)))
            parts = filled
        for part in parts:
            if part.lengths:
                put(part)

    for n in sorted(left, reverse=True):
        while left[n]:
            best = min((r for r, b in room.items() if r >= n and b), default=None)
            if best is None:
                each = min(capacity // n, left[n])
                use = left[n] // each
                put(Bins(use, (n,) * each))
                left[n] -= use * each
                continue
            bins = room[best].pop()
            use = min(bins.count, left[n])
            left[n] -= use
            put(Bins(use, (*bins.lengths, n)))
            put(Bins(bins.count - use, bins.lengths))
    return [b for same in room.values() for b in same]
