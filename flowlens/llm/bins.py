"""Best-fit bins of whole-number sizes, improved by exchanges between bins.

Sizes up to the capacity are bits of one large number, so "the largest item that
still fits" or "two items that add up to this" are a few operations on it.
"""

from __future__ import annotations

from collections import defaultdict


def _highest(bits: int) -> int:
    return bits.bit_length() - 1


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items, by number, from the largest down, each in the fullest bin that has room for it."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        fitting = rooms >> size << size
        if fitting:
            room = _highest(fitting & -fitting)
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(item)
        by_room[room - size].append(number)
        rooms |= 1 << (room - size)
    return bins


class _Loose:
    """The items of all bins that may still give some away, by size."""

    def __init__(self, capacity: int):
        self.capacity, self.items = capacity, defaultdict(dict)
        self.sizes = self.mirrored = 0      # bit s, or bit capacity - s, for every size s at hand

    def add(self, item: int, size: int) -> None:
        self.items[size][item] = None
        self.sizes |= 1 << size
        self.mirrored |= 1 << (self.capacity - size)

    def remove(self, item: int, size: int) -> None:
        del self.items[size][item]
        if not self.items[size]:
            self.sizes ^= 1 << size
            self.mirrored ^= 1 << (self.capacity - size)

    def one(self, size: int) -> int:
        return next(iter(self.items[size]))

    def pair(self, total: int) -> tuple[int, int] | None:
        """Two items whose sizes add up to ``total``."""
        if total > self.capacity:
            return None
        both = self.sizes & (self.mirrored >> (self.capacity - total))
        while both:
            size = _highest(both)
            if 2 * size < total:
                break
            if 2 * size != total:
                return self.one(size), self.one(total - size)
            if len(self.items[size]) > 1:
                first, second, *_ = self.items[size]
                return first, second
            both ^= 1 << size
        return None


def _exchange(own: list[int], gap: int, sizes: list[int], loose: _Loose) -> tuple[list[int], list[int]] | None:
    """Items to take in and to give away so that a bin with ``gap`` left gets fuller: exactly full if there is a way."""
    given = [([], 0)] + [([i], sizes[i]) for i in own]
    for away, size in given:                                    # a move, or one for one
        if size + gap <= loose.capacity and loose.sizes >> (size + gap) & 1:
            return [loose.one(size + gap)], away
    for away, size in given:                                    # two for one, or two moves
        if found := loose.pair(size + gap):
            return list(found), away
    for k, a in enumerate(own):                                 # one for two
        for b in own[:k]:
            total = sizes[a] + sizes[b] + gap
            if total <= loose.capacity and loose.sizes >> total & 1:
                return [loose.one(total)], [a, b]
    best, gain = None, 0
    for away, size in given:                                    # not full, but fuller
        size_in = _highest(loose.sizes & ((1 << (size + gap)) - 1))
        if size_in - size > gain:
            best, gain = ([loose.one(size_in)], away), size_in - size
    return best


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put items of 1 to ``capacity`` into few bins: best fit, then local search.

    Underfull bins, the fullest first, exchange items with those that are less
    full or still to come: one for one, two for one, one for two, or a plain
    move.  An exchange must raise the sum of squared fills, so room gathers in
    ever fewer bins until some are empty.
    """
    bins = best_fit(sizes, capacity)
    fill = [sum(sizes[i] for i in b) for b in bins]
    contents = [dict.fromkeys(b) for b in bins]
    holder, loose = {}, _Loose(capacity)
    for number, items in enumerate(bins):
        if fill[number] < capacity:
            for item in items:
                holder[item] = number
                loose.add(item, sizes[item])
    for number in sorted((n for n in range(len(bins)) if fill[n] < capacity), key=lambda n: -fill[n]):
        own = contents[number]
        for item in own:
            loose.remove(item, sizes[item])
        while own and fill[number] < capacity:
            found = _exchange(list(own), capacity - fill[number], sizes, loose)
            if not found:
                break
            taken, given = found
            gain = sum(sizes[i] for i in taken) - sum(sizes[i] for i in given)
            others = {holder[i] for i in taken}
            after = dict.fromkeys([number, *others])
            for n in after:
                after[n] = fill[n] - sum(sizes[i] for i in taken if holder[i] == n)
            host = min(others, key=lambda n: after[n])          # what is given away goes to one of the givers
            after[number] = fill[number] + gain
            after[host] += sum(sizes[i] for i in given)
            if after[host] > capacity or sum(f * f for f in after.values()) <= sum(fill[n] ** 2 for n in after):
                break
            for item in taken:
                loose.remove(item, sizes[item])
                del contents[holder[item]][item]
                own[item] = None
                holder[item] = number
            for item in given:
                del own[item]
                contents[host][item] = None
                holder[item] = host
                loose.add(item, sizes[item])
            for n, f in after.items():
                fill[n] = f
    return [list(items) for items in contents if items]
