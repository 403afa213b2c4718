"""Suffix arrays and common prefixes of byte strings, in numpy."""

from __future__ import annotations

import numpy as np


def _first_difference(words: np.ndarray, a: np.ndarray, b: np.ndarray, known: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, up to ``most``; ``known`` bytes are equal."""
    out = known.copy()
    active = np.flatnonzero(out < most)
    while len(active):
        x = words[a[active] + out[active]] ^ words[b[active] + out[active]]
        same = x == 0
        low = x & (~x + np.uint64(1))
        out[active] += np.where(same, 8, np.bitwise_count(low - np.uint64(1)) >> 3)
        active = active[same]
        active = active[out[active] < most]
    return np.minimum(out, most)


def _words(text: np.ndarray, extra: int) -> np.ndarray:
    """The 8 bytes from each place on as one number, with ``extra`` places beyond the end."""
    padded = np.concatenate([text, np.zeros(extra + 8, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(np.uint64).ravel()


def _descend(text: np.ndarray, seeds: list[np.ndarray], wanted: np.ndarray, order: range, start: int | None) -> list[np.ndarray]:
    """One induction pass: suffixes of the ``wanted`` kind, by first byte, in sorted order.

    Buckets are visited in ``order``.  Each suffix found there puts the one
    before it next in its own bucket.  Those that stay in the bucket are
    visited in turn; the bucket's ``seeds`` come last.
    """
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    if start is not None:
        buckets[text[start]].append(np.array([start]))

    def push(found: np.ndarray, own: int) -> np.ndarray:
        before = found[found > 0] - 1
        before = before[wanted[before]]
        first = text[before]
        stay = before[first == own]
        leave = first != own
        before, first = before[leave], first[leave]
        if len(before):
            by = np.argsort(first, kind="stable")
            before, first = before[by], first[by]
            cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
            for byte, part in zip(first[np.concatenate([[0], cuts])], np.split(before, cuts), strict=True):
                buckets[byte].append(part)
        return stay

    for byte in order:
        now = np.concatenate(buckets[byte]) if buckets[byte] else np.zeros(0, np.int64)
        while len(now):
            now = push(now, byte)
            if len(now):
                buckets[byte].append(now)
        if len(seeds[byte]):
            push(seeds[byte], byte)
    return [np.concatenate(b) if b else np.zeros(0, np.int64) for b in buckets]


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, induced from the leftmost-smaller ones."""
    first = text[leftmost]
    seeds = [leftmost[first == byte] for byte in range(256)]
    larger = _descend(text, seeds, ~smaller, range(256), len(text) - 1)
    small = _descend(text, [b[::-1] for b in larger], smaller, range(255, -1, -1), None)
    return np.concatenate([part for byte in range(256) for part in (larger[byte], small[byte][::-1])])


def _order_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of numbers, by sorting ever longer prefixes."""
    rank, step = names.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-step or None] = rank[step:] + 1 if step < len(rank) else 0
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        fresh = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        rank = np.empty_like(rank)
        rank[order] = fresh
        if fresh[-1] == len(rank) - 1:
            return order
        step *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (uint8) in lexicographic order; the end sorts first.

    Suffixes are smaller or larger than the next one.  The substrings between
    leftmost smaller ones are sorted and named, the string of their names is
    sorted in turn, and its order induces that of all suffixes.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    change = np.append(text[1:] != text[:-1], True)
    end = np.where(change, np.arange(n), n)
    end = np.minimum.accumulate(end[::-1])[::-1]
    smaller = text < np.append(text, 0)[end + 1]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    rough = _induce(text, smaller, leftmost)
    rough = rough[is_leftmost[rough]]
    size = np.zeros(n, np.int64)
    size[leftmost] = np.append(np.diff(leftmost), n - 1 - leftmost[-1]) + 1
    a, b = rough[:-1], rough[1:]
    equal = (size[a] == size[b]) & (a != leftmost[-1]) & (b != leftmost[-1])
    at = np.flatnonzero(equal)
    longest = int(size[leftmost].max())
    words = _words(text, longest)
    equal[at] = _first_difference(words, a[at], b[at], np.zeros(len(at), np.int64), longest) >= size[a[at]]
    name = np.zeros(n, np.int64)
    name[rough] = np.concatenate([[0], np.cumsum(~equal)])
    return _induce(text, smaller, leftmost[_order_names(name[leftmost])])


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Common prefix of each suffix in ``order`` with the one before it, up to ``most`` bytes.

    Worked out in text order: a suffix shares at least one byte less than the
    suffix before it in the text did, so every eighth place is compared from the
    start and the others go on from their neighbour.
    """
    n = len(text)
    words = _words(text, most + 8)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    for k in range(8):
        at = np.arange(k, n, 8)
        known = np.maximum(shared[at - 1] - 1, 0) if k else np.zeros(len(at), np.int64)
        has = before[at] >= 0
        at, known = at[has], known[has]
        limit = n - np.maximum(at, before[at])
        shared[at] = np.minimum(_first_difference(words, at, before[at], np.minimum(known, limit), most), limit)
    return shared[order]


def repeated_windows(text: np.ndarray, valid: np.ndarray, size: int) -> np.ndarray:
    """Which ``valid`` places start a string of ``size`` bytes that another valid place starts too."""
    order = suffix_array(text)
    shared = common_prefixes(text, order, size)
    at = np.flatnonzero(valid[order])
    out = np.zeros(len(text), bool)
    if len(at) > 1:
        # Between two valid suffixes, the least common prefix on the way is theirs.
        same = np.minimum.reduceat(shared[:at[-1] + 1], at[:-1] + 1) >= size
        out[order[at[1:][same]]] = True
        out[order[at[:-1][same]]] = True
    return out
