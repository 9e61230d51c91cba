"""Suffix arrays by linear grouping.

Suffixes are grouped by their longest Lyndon prefix. Groups are processed in descending
order: every member points to the nearest earlier suffix of a lower group, and the suffixes
pointed to move into higher groups of their own, by how often they are pointed to. A second
scan then emits the order within each group from the suffixes that follow the prefixes. No
part of the text is renamed or sorted recursively.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in ascending order.

    ``text`` is a sequence of small whole numbers whose last one is its only smallest.
    """
    n = len(text)
    if n < 2:
        return list(range(n))
    order = sorted(range(n), key=text.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * (n + 1)
    start = 0
    for at, i in enumerate(order):
        if text[i] != text[order[start]]:
            start = at
        place[i], group[i] = at, start
        size[start] += 1
    lower, hits = [-1] * n, [0] * n  # the nearest earlier suffix of a lower group
    end = n
    while end:
        start = group[order[end - 1]]
        pointed = []
        for i in sorted(order[start:end]) if end - start > 1 else order[start:end]:
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = lower[p]
            lower[i] = p
            if p >= 0:
                if not hits[p]:
                    pointed.append(p)
                hits[p] += 1
        end = start
        if len(pointed) > 1:
            pointed.sort(key=hits.__getitem__, reverse=True)
        low = 0
        while low < len(pointed):
            often, high = hits[pointed[low]], low
            while high < len(pointed) and hits[pointed[high]] == often:
                p = pointed[high]
                home = group[p]
                size[home] -= 1
                last, at = home + size[home], place[p]
                other = order[last]
                order[at], order[last], place[other], place[p] = other, p, at, last
                high += 1
            moved = pointed[low:high]
            for p, home in zip(moved, [group[p] + size[group[p]] for p in moved]):
                group[p] = home
                size[home] += 1
                hits[p] = 0
            low = high
    out, front, done = [0] * n, list(range(n)), [False] * n
    out[0], done[n - 1] = n - 1, True
    for i in range(n):
        s = out[i] - 1
        while s >= 0 and not done[s]:
            done[s] = True
            home = group[s]
            out[front[home]] = s
            front[home] += 1
            s = lower[s]
    return out
