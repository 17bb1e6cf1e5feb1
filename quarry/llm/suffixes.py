"""Enhanced suffix arrays over a collection of short texts, in NumPy.

Suffixes are ranked by prefix doubling.  A suffix never compares equal beyond the
end of its own text.  The common-prefix intervals of the array are found by a
stack scan; an interval whose members have different left neighbours is a maximal
repeat."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SuffixArray(NamedTuple):
    """``order``: all positions by suffix.  ``levels``: for each prefix length, the
    rank of every position's prefix of that length."""

    order: np.ndarray
    levels: dict[int, np.ndarray]


def _ranked(values: np.ndarray, bits: int, single: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Dense ranks of ``values`` (below 2^bits), and the sorted order.  Entries marked
    in ``single`` share their rank with no other, even if their values are equal."""
    n = len(values)
    width = n.bit_length()
    if bits + width <= 63:  # value and position fit one integer, which sorts fastest
        packed = np.sort((values << width) | np.arange(n))
        order, values = packed & ((1 << width) - 1), packed >> width
    else:
        order = np.argsort(values, kind="stable")
        values = values[order]
    new = values[1:] != values[:-1]
    if single is not None:
        alone = single[order]
        new |= alone[1:] | alone[:-1]
    ranks = np.empty(n, dtype=np.int64)
    ranks[order] = np.concatenate(([0], np.cumsum(new)))
    return ranks, order


def suffix_array(symbols: np.ndarray, left: np.ndarray, step: int, bits: int, longest: int) -> SuffixArray:
    """Sort all suffixes of the concatenated texts.

    ``left[i]``: symbols from i to the end of its text; each text is followed by
    one terminator position, where it is 0.  A terminator sorts after all symbols, which
    must be below 2^bits - 1, and equals no other.  The first sort takes ``step``
    symbols at once; doubling goes on until ``longest`` is covered."""
    n = len(symbols)
    symbols = np.where(left == 0, (1 << bits) - 1, symbols).astype(np.int64)
    codes = np.zeros(n, dtype=np.int64)
    for i in range(step):
        codes[:n - i] |= np.where(left[:n - i] >= i, symbols[i:], 0) << (bits * (step - 1 - i))
    ranks, order = _ranked(codes, bits * step, left < step)
    levels, size = {step: ranks}, step
    while size < longest:
        width = n.bit_length()
        pairs = ranks << width
        pairs[:n - size] |= ranks[size:]
        ranks, order = _ranked(pairs, 2 * width)
        size *= 2
        levels[size] = ranks
    return SuffixArray(order, levels)


def common_prefixes(array: SuffixArray, symbols: np.ndarray, left: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at a and b, pair by pair."""
    length, last = np.zeros(len(a), dtype=np.int64), len(symbols) - 1
    for size in sorted(array.levels, reverse=True):
        rank = array.levels[size]
        length += size * (rank[np.minimum(a + length, last)] == rank[np.minimum(b + length, last)])
    for _ in range(min(array.levels) - 1):
        x, y = np.minimum(a + length, last), np.minimum(b + length, last)
        length += (symbols[x] == symbols[y]) & (left[x] > 0) & (left[y] > 0)
    return length


def prefix_intervals(prefixes: list[int]) -> list[tuple[int, int, int]]:
    """All common-prefix intervals (first, last, length) of consecutive suffixes,
    given the common prefix of each suffix with the one before it.  A stack holds
    the intervals that are still open, outermost first."""
    found, stack = [], []
    for i, length in enumerate([*prefixes, 0], start=1):
        first = i - 1
        while stack and stack[-1][1] > length:
            first, depth = stack.pop()
            found.append((first, i - 1, depth))
        if length and (not stack or stack[-1][1] < length):
            stack.append((first, length))
    return found


def maximal_repeats(texts: list[bytes], shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal repeats of at least ``shortest`` bytes with all their occurrences.

    Returns one entry per occurrence: its group, its text, its offset there and the
    repeat's length.  An occurrence at the start of a text counts as having a left
    neighbour of its own, as the text before it is not known here."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"\0".join([*texts, b""]), dtype=np.uint8)
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    begin = np.concatenate(([0], np.cumsum(sizes + 1)))
    left = begin[owner + 1] - 1 - np.arange(len(data))
    # UTF-8 has no byte 255, so that eight bits also hold the terminator.
    array = suffix_array(data, left, 5, 8 if data.max() < 255 else 9, int(sizes.max()))
    at = array.order[left[array.order] >= shortest]
    none = np.zeros(0, dtype=np.int64)
    if len(at) < 2:
        return none, none, none, none
    prefix = common_prefixes(array, data, left, at[:-1], at[1:])
    # Outermost intervals: stretches whose neighbours share at least ``shortest``.
    group = np.concatenate(([0], np.cumsum(prefix < shortest)))
    before = np.where(at == begin[owner[at]], -1 - at, data[at - 1].astype(np.int64))
    edge = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    # Members that all follow the same byte repeat in the interval one byte earlier.
    diverse = np.minimum.reduceat(before, edge) != np.maximum.reduceat(before, edge)
    stop = np.concatenate((edge[1:], [len(at)]))
    spans = []
    shared = prefix.tolist()
    for first, last in zip(edge[diverse].tolist(), stop[diverse].tolist()):
        if last - first == 2:
            spans.append((first, first + 1, shared[first]))
        else:
            spans += [(first + a, first + b, depth) for a, b, depth in prefix_intervals(shared[first:last - 1])]
    if not spans:
        return none, none, none, none
    first, last, depth = np.array(spans).T
    count = last - first + 1
    member = np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
    edges = np.concatenate(([0], np.cumsum(count)[:-1]))
    keep = np.repeat(np.minimum.reduceat(before[member], edges) != np.maximum.reduceat(before[member], edges), count)
    place = at[member][keep]
    return np.repeat(np.arange(len(first)), count)[keep], owner[place], place - begin[owner[place]], np.repeat(depth, count)[keep]
