"""Suffix arrays by grouping: no recursion, no renaming of the text.

Suffixes start in groups by first symbol.  Taking groups from the greatest down, each suffix of a group points to
the nearest position before it in a smaller group, and the positions pointed to move behind their old group's
rest: they go on with the greater prefix just handled.  At the end groups hold suffixes with equal Lyndon
prefixes, and one ascending sweep along the pointers puts each group in order.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> list[int]:
    """Start positions of all suffixes in ascending order.  The last symbol must be smaller than all others."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.flatnonzero(np.diff(symbols[order], prepend=symbols[order[0]] - 1))
    size = np.diff(first, append=n)
    group, place = np.empty(n, np.int64), np.empty(n, np.int64)  # by position: its group's start, its own index
    group[order], place[order] = np.repeat(first, size), np.arange(n)
    ends = [0] * n  # by group start
    for start, count in zip(first.tolist(), size.tolist()):
        ends[start] = start + count
    order, group, place, before = order.tolist(), group.tolist(), place.tolist(), [-1] * n
    _group_by_lyndon_prefix(order, group, place, before, ends)
    return _in_order(group, before)


def _group_by_lyndon_prefix(order, group, place, before, ends) -> None:
    end = len(order)
    jump = before.copy()  # like ``before``, but shortened past positions that no longer matter
    while end:
        start = group[order[end - 1]]
        members = order[start:end] if end - start == 1 else sorted(order[start:end])
        end = start
        pointed: dict[int, int] = {}
        for position in members:
            lower = position - 1
            if lower >= 0 and group[lower] >= start:
                lower = jump[near := lower]
                while lower >= 0 and group[lower] >= start:
                    jump[near] = lower = jump[lower]
            before[position] = jump[position] = lower
            if lower >= 0:
                pointed[lower] = pointed.get(lower, 0) + 1
        if len(pointed) == 1:
            _split(list(pointed), order, group, place, ends)
        elif pointed:
            counts = set(pointed.values())
            for times in sorted(counts, reverse=True):  # those pointed to more often are greater
                _split(list(pointed) if len(counts) == 1 else [p for p, n in pointed.items() if n == times],
                       order, group, place, ends)


def _split(moved, order, group, place, ends) -> None:
    """Put ``moved`` behind the rest of their groups, as new groups."""
    if len(moved) == 1:
        position = moved[0]
        own = group[position]
        last = ends[own] - 1
        if last > own:
            ends[own], group[position], ends[last] = last, last, last + 1
            at, other = place[position], order[last]
            order[at], order[last], place[other], place[position] = other, position, at, last
        return
    by_group: dict[int, list[int]] = {}
    for position in moved:
        by_group.setdefault(group[position], []).append(position)
    for own, positions in by_group.items():
        end = ends[own]
        new = end - len(positions)
        if new == own:
            continue  # the whole group moves, so nothing changes
        last = end
        for position in positions:
            last -= 1
            at, other = place[position], order[last]
            order[at], order[last], place[other], place[position] = other, position, at, last
            group[position] = new
        ends[own], ends[new] = new, end


def _in_order(group: list[int], before: list[int]) -> list[int]:
    n = len(group)
    result, free, placed = [n - 1] + [-1] * (n - 1), list(range(n)), bytearray(n)
    free[0], placed[n - 1] = 1, 1
    for k in range(n):
        position = result[k] - 1
        while position >= 0 and not placed[position]:
            own = group[position]
            result[free[own]] = position
            free[own] += 1
            placed[position] = 1
            position = before[position]
    return result
