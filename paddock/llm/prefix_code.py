"""Canonical length-limited Huffman codes for token ids, and their bit streams."""

from __future__ import annotations

import numpy as np

#: Longest code in bits; the decoding table has two to this power entries.
MAX_BITS = 18
#: Ids between two bit offsets at which decoding can start.
STEP = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The best code lengths up to `max_bits` for symbols with these counts; 0 for a count of zero.

    Package-merge: on each level the packages of the level below, pairs of its
    cheapest items, compete with the symbols.  Only how many symbols are among
    the cheapest items of each level has to be remembered."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols need codes of more than {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    levels, items = [], weights
    is_symbol = np.ones(len(weights), bool)
    for _ in range(max_bits - 1):
        levels.append(is_symbol)
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        items, is_symbol = both[order], order < len(weights)
    levels.append(is_symbol)
    take = 2 * len(used) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id, which the lengths alone determine."""
    codes = np.zeros(len(lengths), np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    sizes = lengths[order].astype(np.uint64)
    if len(order):
        ends = np.cumsum(np.uint64(1) << (np.uint64(32) - sizes))
        starts = np.concatenate([[np.uint64(0)], ends[:-1]]).astype(np.uint64)
        codes[order] = starts >> (np.uint64(32) - sizes)
    return codes


class Encoder:
    def __init__(self, lengths: np.ndarray):
        self.lengths, self.codes = lengths.astype(np.int64), canonical_codes(lengths).astype(np.uint64)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> list[tuple[bytes, list[int]]]:
        """For each run of `sizes` ids: its bits from a byte's start, and the bit offset of every `STEP`-th id."""
        if not len(ids):
            return [(b"", []) for _ in sizes]
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        first = np.concatenate([[0], np.cumsum(sizes)])
        total = np.concatenate([[0], ends])[first]
        n_bytes = (np.diff(total) + 7) // 8
        begin = np.concatenate([[0], np.cumsum(n_bytes)])
        place = ends - bits + np.repeat(8 * begin[:-1] - total[:-1], sizes)
        # Each code lies in one 32-bit word or in two; codes never overlap, so sums put them together.
        word, shift = place >> 5, (64 - (place & 31) - bits).astype(np.uint64)
        value = self.codes[ids] << shift
        n_words = int(place[-1] >> 5) + 2
        words = np.bincount(word, (value >> np.uint64(32)).astype(np.float64), n_words)
        words += np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), n_words)
        stream = words.astype(np.uint32).astype(">u4").tobytes()
        return [(stream[a:b], (place[i:j:STEP] - 8 * a).tolist())
                for a, b, i, j in zip(begin[:-1].tolist(), begin[1:].tolist(), first[:-1].tolist(), first[1:].tolist())]


class Decoder:
    """Looks up the next `max_bits` bits in a table of ids and code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.bits = max(1, int(lengths.max(initial=0)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = 1 << (self.bits - lengths[order].astype(np.int64))
        self.ids = np.zeros(1 << self.bits, np.uint32)
        self.steps = np.ones(1 << self.bits, np.int64)
        filled = int(spans.sum())
        self.ids[:filled] = np.repeat(order, spans)
        self.steps[:filled] = np.repeat(lengths[order], spans)

    def decode(self, stream: bytes, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of all stretches, in order: `counts` ids (at most `STEP`) from each bit offset.

        All stretches advance together, one id at a time."""
        data = np.frombuffer(stream + b"\0" * 4, np.uint8).astype(np.uint32)
        windows = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at, last = offsets.astype(np.int64), len(windows) - 1
        out = np.empty((int(counts.max(initial=0)), len(at)), np.uint32)
        for row in out:
            code = (windows[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.bits)
            row[:] = self.ids[code]
            at += self.steps[code]
        return out.T[np.arange(len(out)) < counts[:, None]]
