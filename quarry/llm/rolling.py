"""Hashes over sequences in NumPy: words and lines of a byte buffer, fixed-length
grams, and the window minima that give equal windows equal keys.

Every function works on one slice of documents at a time, so its memory follows
the slice and not the table.  Hash sums are taken modulo 2^64 on purpose."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that one slice holds, unless a single document is longer.
SLICE_BYTES = 1 << 17
_POSITION_BITS = 28
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240817).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: dict[int, np.ndarray] = {}


class Units(NamedTuple):
    """A slice of documents as a sequence of units (bytes, words or lines): a
    64-bit code per unit, the n+1 limits of the documents counted in units, and
    each unit's byte range within the slice."""

    codes: np.ndarray
    limits: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64; the longest table so far is kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(1 << 18, 1 << (n - 1).bit_length()), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any span follows in constant time."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(_BASE, len(codes)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the units start..end for every span; equal spans get equal hashes
    wherever they lie."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts]
               + (ends - starts).astype(np.uint64))


def byte_units(data: np.ndarray, bounds: np.ndarray) -> Units:
    at = np.arange(len(data))
    return Units(_BYTE_CODES[data], bounds, at, at + 1)


def word_units(data: np.ndarray, bounds: np.ndarray) -> Units:
    """Runs of bytes other than ASCII white space, never across documents."""
    inside = np.concatenate(([False], ~_WHITE[data], [False]))
    starts = inside[1:] & ~inside[:-1]
    starts[bounds[:-1]] |= inside[1:][bounds[:-1]]
    starts = np.flatnonzero(starts[:-1])
    ends = inside[:-1] & ~inside[1:]
    ends[bounds[1:]] |= inside[:-1][bounds[1:]]
    ends = np.flatnonzero(ends)
    return Units(span_hashes(prefix_sums(_BYTE_CODES[data]), starts, ends), np.searchsorted(starts, bounds), starts, ends)


def line_units(data: np.ndarray, bounds: np.ndarray) -> Units:
    """Lines that hold more than white space, without their line breaks."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate((bounds[:-1], breaks + 1)))
    starts = starts[starts < len(data)]
    ends = np.concatenate((starts[1:], [len(data)])).astype(np.int64)[:len(starts)]
    ends = ends - (data[ends - 1] == 10)
    dark = np.concatenate(([0], np.cumsum(~_WHITE[data])))
    held = dark[ends] > dark[starts]
    starts, ends = starts[held], ends[held]
    return Units(span_hashes(prefix_sums(_BYTE_CODES[data]), starts, ends), np.searchsorted(starts, bounds), starts, ends)


def words_before(data: np.ndarray, lines: Units) -> np.ndarray:
    """Words before each line and, last, in all lines of a slice."""
    dark = ~_WHITE[data]
    dark[1:] &= ~dark[:-1]  # first bytes of words
    dark[lines.starts] = ~_WHITE[data[lines.starts]]
    begun = np.concatenate(([0], np.cumsum(dark)))
    return np.concatenate(([0], np.cumsum(begun[lines.ends] - begun[lines.starts])))


def window_minima(codes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``window`` units: the position and the hash of its
    smallest ``gram``-unit gram (the leftmost on ties).  Both depend on the
    window's content alone, so equal windows get equal hashes at equal offsets."""
    sums = prefix_sums(codes)
    n = len(codes) - gram + 1
    grams = mix((sums[gram:] - sums[:n]) * powers(_INVERSE, n))
    low = np.uint64((1 << _POSITION_BITS) - 1)
    least = (grams & ~low) | np.arange(n, dtype=np.uint64)
    width, span = 1, window - gram + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    position = (least & low).astype(np.int64)
    return position, grams


def anchored_runs(codes: np.ndarray, limits: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive window starts that share one smallest gram, their anchor.

    No window crosses the documents' ``limits``.  Returns each run's first start,
    the end of its last window and its 64-bit key.  Two equal windows always lie
    in runs of the same key, so runs can be dealt out by key without losing a match."""
    none = np.zeros(0, dtype=np.int64)
    if len(codes) < window:
        return none, none, none
    position, grams = window_minima(codes, window, gram)
    fits = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(fits, limits[:-1], 1)
    np.add.at(fits, np.maximum(limits[1:] - window + 1, limits[:-1]), -1)
    starts = np.flatnonzero(np.cumsum(fits)[:len(position)])
    if not len(starts):
        return none, none, none
    held = position[starts]
    first = np.concatenate(([0], np.flatnonzero(held[1:] != held[:-1]) + 1))
    last = np.concatenate((first[1:], [len(starts)])) - 1
    return starts[first], starts[last] + window, grams[held[first]].view(np.int64)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into slices of about SLICE_BYTES: first row,
    end row, the slice's bytes and its n+1 document limits.  Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of ranges as sorted, non-touching ranges."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate(([True], starts[1:] > ends[:-1]))
    return starts[first], ends[np.concatenate((np.flatnonzero(first)[1:] - 1, [len(ends) - 1]))]
