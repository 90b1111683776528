"""Suffix array in linear time by grouping, without sorting recursively renamed texts."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in lexicographic order.

    First every suffix is put into the group of its longest Lyndon prefix. Groups are
    processed from the highest down: each member points to the nearest suffix before it in a
    lower group, whose known prefix the member's prefix extends; suffixes pointed to move to
    a new group right above their old one, the further up the more members point to them.
    Then the groups are emptied in order: once a suffix has its place, those that continue
    with it take the first free place of their groups.
    """
    n = len(text)
    counts: dict[int, int] = {}
    for symbol in text:
        counts[symbol] = counts.get(symbol, 0) + 1
    first: dict[int, int] = {}
    size = [0] * n  # of the group that starts at this index of `order`
    total = 0
    for symbol in sorted(counts):
        first[symbol] = total
        size[total] = counts[symbol]
        total += counts[symbol]
    group = [first[symbol] for symbol in text]
    order = sorted(range(n), key=text.__getitem__)
    place = [0] * n
    for at, i in enumerate(order):
        place[i] = at

    smaller = [-1] * n
    end = n
    while end:
        start = group[order[end - 1]]
        hits: dict[int, int] = {}
        for i in sorted(order[start:end]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                hits[j] = hits.get(j, 0) + 1
        end = start
        moves: dict[tuple[int, int], list[int]] = {}
        for j, count in hits.items():
            old = group[j]
            if size[old] > 1:
                moves.setdefault((count, old), []).append(j)
        for (_, old), moved in sorted(moves.items(), reverse=True):
            at = old + size[old]
            fresh = at - len(moved)
            if fresh == old:
                continue
            for j in moved:
                at -= 1
                other, hole = order[at], place[j]
                order[hole], place[other] = other, hole
                order[at], place[j] = j, at
                group[j] = fresh
            size[old], size[fresh] = fresh - old, len(moved)

    free = list(range(n))
    result = [n] * (n + 1)  # begins with the empty suffix
    for at in range(n + 1):
        j = result[at] - 1
        while j >= 0 and group[j] >= 0:
            result[free[group[j]] + 1] = j
            free[group[j]] += 1
            group[j] = -1
            j = smaller[j]
    return result[1:]
