"""Suffix arrays by induced sorting, and the common prefixes of neighbours.

A suffix is of the smaller type if it sorts before the one that starts a place
later, else of the larger type.  The leftmost suffixes of the smaller type cut the
text into short substrings.  Their sorted names form a text of at most half the
length, which is sorted by recursion, and from its order that of all suffixes
follows in two scans.

The scans are made on slices instead of single entries: a slice may be
handled at once as long as nothing that it places falls into the slice itself.
"""

from __future__ import annotations

import numpy as np


#: Entries that a slice tries to cover at least.
SLICE = 128


def _scan(order: np.ndarray, heads: np.ndarray, symbols: np.ndarray, wanted: np.ndarray) -> None:
    """Go through `order` and put each entry's `wanted` predecessor at the head of its symbol's bucket.

    Entries below 1 have no predecessor.  `order` may be a reversed view."""
    at, size, n = 0, SLICE, len(order)
    numbers = np.arange(n)
    while at < n:
        end = min(n, at + size)
        before = order[at:end] - 1
        places = ((before >= 0) & wanted[before]).nonzero()[0]
        if len(places):
            before = before[places]
            bucket = symbols[before]
            head = heads[bucket]
            inside = (head < end).nonzero()[0]
            if len(inside):
                # The slice ends where its own entries begin to fall, but after the first that does so.
                end = max(at + int(places[inside[0]]) + 1, int(head[inside].min()))
                count = int(places.searchsorted(end - at))
                before, bucket = before[:count], bucket[:count]
            by_bucket = bucket.argsort(kind="stable")
            bucket = bucket[by_bucket]
            target = heads[bucket] + numbers[:len(bucket)] - bucket.searchsorted(bucket)
            order[target] = before[by_bucket]
            # Of several values for one bucket the last one stays.
            heads[bucket] = target + 1
        size = max(SLICE, 2 * (end - at))
        at = end


def _induce(text: np.ndarray, flipped: np.ndarray, smaller: np.ndarray, sizes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in (some) order."""
    n = len(text)
    order = np.full(n, -1, np.int32)
    ends = np.cumsum(sizes)
    # Seeds lie at the end of their buckets, in their order.
    by_bucket = seeds[np.argsort(text[seeds], kind="stable")]
    counts = np.bincount(text[by_bucket], minlength=len(sizes))
    order[np.repeat(ends - np.cumsum(counts), counts) + np.arange(len(by_bucket))] = by_bucket
    heads = ends - sizes
    last = text[n - 1]
    order[heads[last]] = n - 1
    heads[last] += 1
    _scan(order, heads, text, ~smaller)
    # The second scan runs backwards, so it sees the array and the symbols reversed.
    order[order >= 0] = np.where(smaller[order[order >= 0]], -1, order[order >= 0])
    _scan(order[::-1], (n - ends)[::-1].copy(), flipped, smaller)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start places of the suffixes of `text` (small non-negative integers) in sorted order.

    The end of the text sorts before every symbol."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    sizes = np.bincount(text)
    if len(sizes) == n and sizes.max() == 1:
        order = np.empty(n, np.int32)
        order[text] = np.arange(n, dtype=np.int32)
        return order
    # Equal neighbours have the type of the last of their run.
    changes = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rising = np.append(text[changes[:-1]] < text[changes[:-1] + 1], False)
    smaller = np.repeat(rising, np.diff(changes, prepend=-1))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    flipped = (len(sizes) - 1 - text.astype(np.int64)).astype(text.dtype)
    if len(leftmost) > 1:
        leftmost = leftmost[suffix_array(_names(text, leftmost, len(sizes)))]
    return _induce(text, flipped, smaller, sizes, leftmost)


def _names(text: np.ndarray, leftmost: np.ndarray, symbols: int) -> np.ndarray:
    """The rank of each leftmost smaller substring, which ends with the first symbol of the next one.

    Several symbols make up one number.  Substrings that begin alike are told apart by their next symbols;
    where one has ended, it sorts last, since a suffix of the smaller type follows others with its symbol."""
    bits = symbols.bit_length()
    many = 64 // bits
    lengths = np.append(np.diff(leftmost) + 1, len(text) - leftmost[-1] + 1)
    padded = np.append(text, np.zeros(1, text.dtype))

    def part(chosen: np.ndarray, at: int) -> np.ndarray:
        number = np.zeros(len(chosen), np.uint64)
        for k in range(at, at + many):
            place = np.minimum(leftmost[chosen] + k, len(text))
            # 0 stands for the end of the text, the highest number for the end of the substring.
            symbol = np.where(place < len(text), padded[place].astype(np.int64) + 1, 0)
            number = number << np.uint64(bits) | np.where(k < lengths[chosen], symbol, (1 << bits) - 1).astype(np.uint64)
        return number

    chosen, ranks, at = np.arange(len(leftmost)), np.zeros(len(leftmost), np.int64), 0
    while len(chosen):
        number = part(chosen, at)
        by_number = np.lexsort((number, ranks[chosen])) if at else np.argsort(number)
        chosen, number = chosen[by_number], number[by_number]
        old = ranks[chosen]
        first_old = np.concatenate([[True], old[1:] != old[:-1]])
        first_new = first_old | np.concatenate([[True], number[1:] != number[:-1]])
        places = np.arange(len(chosen))
        # A rank is the number of substrings that sort before.
        ranks[chosen] = old + np.maximum.accumulate(np.where(first_new, places, 0)) - np.maximum.accumulate(
            np.where(first_old, places, 0))
        at += many
        group = np.cumsum(first_new) - 1
        open_groups = np.bincount(group, lengths[chosen] > at) > 0
        open_groups &= np.bincount(group) > 1
        chosen = chosen[open_groups[group]]
    used = np.zeros(len(leftmost), bool)
    used[ranks] = True
    return (np.cumsum(used) - 1)[ranks].astype(np.int32)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place of a byte text, how many bytes its suffix shares with the one sorted before it.

    In text order, a value is at least the one before it less one, and equal to that where both
    suffixes follow the same byte.  So only the others are compared, eight bytes at a time."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    before = np.empty(n, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    fresh = np.ones(n, bool)
    fresh[1:] = (before[1:] <= 0) | (text[:-1] != text[before[1:] - 1])
    # A suffix follows the first one only in order, not in the text.
    fresh[1:] |= before[:-1] < 0
    words = np.ndarray((n,), "<u8", buffer=np.concatenate([text, np.zeros(8, np.uint8)]).tobytes(), strides=(1,))
    places = np.flatnonzero(fresh)
    shared = np.zeros(len(places), np.int64)
    active = np.flatnonzero(before[places] >= 0)
    while len(active):
        a = places[active] + shared[active]
        b = before[places[active]] + shared[active]
        room = n - np.maximum(a, b)
        inside = room > 0
        active, a, b, room = active[inside], a[inside], b[inside], room[inside]
        unlike = words[a] ^ words[b]
        lowest = unlike & (~unlike + np.uint64(1))
        equal = np.where(unlike == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        shared[active] += np.minimum(equal, room)
        active = active[(equal == 8) & (room > 8)]
    full = np.repeat(shared + places, np.diff(np.append(places, n)))
    return full - np.arange(n)
