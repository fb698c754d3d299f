"""Suffix arrays in linear time by grouping.

Suffixes are first put into groups by their longest prefix that is a Lyndon
word. Groups start as first characters and are handled from the largest down:
every suffix of a group points to the nearest earlier suffix in a smaller
group, and each suffix pointed to moves up within its group by the number of
these pointers, as its prefix grows by as many copies of the group's. A second
pass goes through the suffixes in their final order and puts whatever lies
before each of them at the next free place of its group. Nothing is renamed
or sorted recursively.
"""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """Start positions of all suffixes in order. The last element must be the only smallest one."""
    n = len(text)
    by_first: dict[int, list[int]] = {}
    for i, c in enumerate(text):
        by_first.setdefault(c, []).append(i)
    order, group, place, size = [], [0] * n, [0] * n, [0] * (n + 1)
    for c in sorted(by_first):
        start = len(order)
        members = by_first[c]
        size[start] = len(members)
        for i in members:
            group[i] = start
            place[i] = len(order)
            order.append(i)

    before = [-1] * n
    end = n
    while end > 1:
        start = group[order[end - 1]]
        members = order[start:end]
        pointers: dict[int, int] = {}
        members.sort()
        for i in members:
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = before[p]
            before[i] = p
            if p >= 0:
                pointers[p] = pointers.get(p, 0) + 1
        end = start
        levels: dict[int, list[int]] = {}
        for p, count in pointers.items():
            levels.setdefault(count, []).append(p)
        for count in sorted(levels, reverse=True):
            moving = levels[count]
            for p in moving:
                g = group[p]
                size[g] -= 1
                to, at = g + size[g], place[p]
                other = order[to]
                order[at], order[to] = other, p
                place[other], place[p] = at, to
            for p in moving:
                new = group[p] + size[group[p]]
                group[p] = new
            for p in moving:
                size[group[p]] += 1

    free = list(range(n + 1))
    done = bytearray(n)
    result = [0] * n
    result[0] = n - 1
    done[n - 1] = 1
    for rank in range(n):
        i = result[rank] - 1
        while i >= 0 and not done[i]:
            g = group[i]
            result[free[g]] = i
            free[g] += 1
            done[i] = 1
            i = before[i]
    return result
