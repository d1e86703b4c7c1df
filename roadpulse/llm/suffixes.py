"""Linear-time suffix sorting by groups, without recursion or renaming.

Suffixes are first grouped by their first symbol. Groups are taken from the greatest down; each
suffix points to the nearest earlier one in a smaller group, and the suffixes pointed to move up
within their own group, the further the more pointers they get. In the end each group holds the
suffixes that begin with one Lyndon word. A second sweep from the smallest suffix up follows the
same pointers and writes each group's members in order.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order; the last symbol must be the one smallest."""
    order, group, end = _initial_groups(symbols)
    previous = _lyndon_groups(order, group, end)
    return _ordered(order, group, previous)


def _initial_groups(symbols: np.ndarray) -> tuple[list[int], list[int], dict[int, int]]:
    """Suffixes by first symbol, the first place of each one's group, and each group's last place."""
    order = np.argsort(symbols, kind="stable")
    first = np.searchsorted(symbols[order], symbols)
    last = np.searchsorted(symbols[order], symbols, side="right") - 1
    return order.tolist(), first.tolist(), dict(zip(first.tolist(), last.tolist()))


def _lyndon_groups(order: list[int], group: list[int], end: dict[int, int]) -> list[int]:
    """Refine the groups in place; returns each suffix's pointer to the nearest smaller group."""
    place = [0] * len(order)
    for at, suffix in enumerate(order):
        place[suffix] = at
    previous = [-1] * len(order)
    last = len(order) - 1
    while last >= 0:
        first = group[order[last]]
        pointed: dict[int, int] = {}
        for suffix in sorted(order[first:last + 1]):
            at = suffix - 1
            while at >= 0 and group[at] >= first:
                at = previous[at]
            previous[suffix] = at
            if at >= 0:
                pointed[at] = pointed.get(at, 0) + 1
        ranked = sorted(((-count, group[suffix]), suffix) for suffix, count in pointed.items())
        for (_, own), members in groupby(ranked, key=lambda x: x[0]):
            border = end[own]
            moved = [suffix for _, suffix in members]
            for suffix in moved:
                other, hole = order[border], place[suffix]
                order[hole], place[other] = other, hole
                order[border], place[suffix] = suffix, border
                border -= 1
            if border >= own:
                end[border + 1], end[own] = end[own], border
                for suffix in moved:
                    group[suffix] = border + 1
        last = first - 1
    return previous


def _ordered(order: list[int], group: list[int], previous: list[int]) -> np.ndarray:
    """Write the suffixes of each group in order, starting from the smallest suffix."""
    free = list(range(len(order)))
    placed = [False] * len(order)
    out = [-1] * len(order)
    out[0] = order[0]
    placed[order[0]] = True
    for at in range(len(order)):
        suffix = out[at] - 1
        while suffix >= 0 and not placed[suffix]:
            own = group[suffix]
            out[free[own]] = suffix
            free[own] += 1
            placed[suffix] = True
            suffix = previous[suffix]
    return np.array(out)
