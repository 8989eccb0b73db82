"""Suffix arrays of byte strings by induced sorting, a whole bucket at a time."""

from __future__ import annotations

import numpy as np


def load_words(data: np.ndarray) -> np.ndarray:
    """At every position the eight bytes from there on as one number; zeros follow the end."""
    n = len(data)
    padded = np.zeros(n + 16, np.uint8)
    padded[:n] = data
    out = np.empty(n, np.uint64)
    for k in range(min(8, n)):
        part = out[k::8]
        part[:] = padded[k : k + 8 * len(part)].view("<u8")
    return out


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it. The last symbol is the smallest and counts as such."""
    n = len(text)
    differs = np.r_[text[1:] != text[:-1], True]
    upwards = np.r_[text[1:] > text[:-1], True]
    # A run of equal symbols is decided where it ends.
    ends = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    return upwards[ends]


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order.

    The larger suffixes are found from the front, each from the suffix after
    it, and the smaller ones from the back. A bucket is worked on as a whole;
    only suffixes that stay in their bucket need another turn.
    """
    n, symbols = len(text), len(starts) - 1
    order = np.full(n, -1, leftmost.dtype)
    first = text[leftmost]
    tails = np.searchsorted(first, np.arange(symbols + 1))
    heads = starts[:-1].copy()

    def spread(block: np.ndarray, kind: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        before = block[block > 0] - 1
        before = before[small[before] == kind]
        symbol = text[before]
        by = np.argsort(symbol, kind="stable")
        symbol = symbol[by]
        edges = np.flatnonzero(np.r_[True, symbol[1:] != symbol[:-1]]) if len(symbol) else np.zeros(0, np.int64)
        return before[by], symbol[edges], np.r_[edges, len(symbol)]

    for c in range(symbols):
        done = starts[c]
        while True:
            block = order[done : heads[c]]
            last = not len(block)
            if last:
                block = leftmost[tails[c] : tails[c + 1]]
            done = heads[c]
            found, into, edges = spread(block, False)
            for k, s in enumerate(into.tolist()):
                part = found[edges[k] : edges[k + 1]]
                order[heads[s] : heads[s] + len(part)] = part
                heads[s] += len(part)
            if last:
                break
    larger = heads
    ends = starts[1:].copy()
    for c in range(symbols - 1, -1, -1):
        done = starts[c + 1]
        while True:
            block = order[ends[c] : done]
            last = not len(block)
            if last:
                block = order[starts[c] : larger[c]]
            done = ends[c]
            found, into, edges = spread(block[::-1], True)
            for k, s in enumerate(into.tolist()):
                part = found[edges[k] : edges[k + 1]]
                order[ends[s] - len(part) : ends[s]] = part[::-1]
                ends[s] -= len(part)
            if last:
                break
    order[0] = n - 1
    return order


def _order_names(names: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``names`` in order of their first ``depth`` names.

    Each round compares three times as many names as the one before, or twice
    as many where three ranks don't fit into one number.
    """
    rank, reach = names, 1
    while True:
        size = int(rank.max()) + 2
        steps = 3 if size < 1 << 21 else 2
        key = rank
        for k in range(1, steps):
            following = np.zeros_like(rank)
            following[: max(len(rank) - k * reach, 0)] = rank[k * reach :] + 1
            key = key * size + following
        order = np.argsort(key)
        ranked = key[order]
        changes = np.r_[False, ranked[1:] != ranked[:-1]]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(changes)
        reach *= steps
        if reach >= depth or reach >= len(names) or changes[1:].all():
            return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` in the order of their first ``depth`` symbols.

    ``text`` holds small non-negative numbers; the last must be the only 0.
    Suffixes are classed as smaller or larger than the one after them. The
    substrings between leftmost smaller suffixes are sorted by induction and
    named; the order of the names gives that of these suffixes, from which all
    others are induced.
    """
    small = _smaller_than_next(text)
    starts = np.r_[0, np.cumsum(np.bincount(text))]
    leftmost = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32 if len(text) < 1 << 31 else np.int64)
    rough = _induce(text, small, leftmost[np.argsort(text[leftmost], kind="stable")], starts)
    place = np.full(len(text), -1, leftmost.dtype)
    place[leftmost] = np.arange(len(leftmost))
    order = place[rough]
    order = order[order >= 0]
    # Equal substrings have equal lengths and sums of powers.
    sums = np.r_[np.uint64(0), np.cumsum(_mixed(text))]
    length = np.diff(np.r_[leftmost, len(text)])
    ends = np.minimum(leftmost + length + 1, len(text))
    value = (sums[ends] - sums[leftmost]) * _inverse_powers(leftmost)
    a, b = order[1:], order[:-1]
    names = np.empty(len(leftmost), np.int64)
    names[order] = np.cumsum(np.r_[False, (value[a] != value[b]) | (length[a] != length[b])])
    if len(leftmost) > 1 and names.max() + 1 < len(names):
        order = _order_names(names, depth // 2 + 1)
    return _induce(text, small, leftmost[order], starts)


_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(text: np.ndarray) -> np.ndarray:
    spread = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    return (spread ^ (spread >> np.uint64(29))) * _powers(_BASE, len(text))


def _inverse_powers(at: np.ndarray) -> np.ndarray:
    return _powers(_INVERSE, int(at.max()) + 1)[at] if len(at) else np.zeros(0, np.uint64)
