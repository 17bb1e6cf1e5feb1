"""An FM-index over word sequences, in NumPy: a wavelet tree over the
Burrows-Wheeler transform answers rank queries, and backward search extends a match
by one word to the left.  All queries of a batch advance together."""

from __future__ import annotations

import numpy as np

from quarry.llm.suffixes import common_prefixes, suffix_array


class WaveletTree:
    """Rank queries over an integer sequence: one bit vector per bit of the
    alphabet, most significant bit first.  Bits are packed in words of 64, each with
    the number of ones before it."""

    def __init__(self, values: np.ndarray, bits: int) -> None:
        self.bits, self.zeros, self.words, self.counts = bits, [], [], []
        for level in range(bits - 1, -1, -1):
            bit = (values >> level) & 1
            packed = np.zeros(len(bit) // 64 * 8 + 8, dtype=np.uint8)
            packed[:-(-len(bit) // 8)] = np.packbits(bit.astype(bool), bitorder="little")
            self.words.append(packed.view("<u8"))
            ones = np.bitwise_count(self.words[-1])
            self.counts.append((np.cumsum(ones, dtype=np.int32) - ones).astype(np.int32))
            self.zeros.append(int(len(bit) - bit.sum()))
            values = np.concatenate((values[bit == 0], values[bit == 1]))

    def ones(self, i: int, end: np.ndarray) -> np.ndarray:
        """Ones before each end in the i-th bit vector."""
        word = end >> 6
        below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.counts[i][word].astype(np.int64) + np.bitwise_count(self.words[i][word] & below)

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each end."""
        begin = np.zeros_like(end)
        for i, level in enumerate(range(self.bits - 1, -1, -1)):
            one = ((symbol >> level) & 1).astype(bool)
            b, e = self.ones(i, begin), self.ones(i, end)
            begin = np.where(one, self.zeros[i] + b, begin - b)
            end = np.where(one, self.zeros[i] + e, end - e)
        return end - begin


class FMIndex:
    """Index over texts given as word numbers from 1 on.  ``owners`` is the document
    of each text, as a number that grows with the document's id."""

    def __init__(self, texts: np.ndarray, sizes: np.ndarray, owners: np.ndarray) -> None:
        begin = np.concatenate(([0], np.cumsum(sizes + 1)))
        text = np.repeat(np.arange(len(sizes)), sizes + 1)
        self.n = len(text)
        left = begin[text + 1] - 1 - np.arange(self.n)
        words = np.zeros(self.n, dtype=np.int64)
        words[left > 0] = texts
        bits = int(words.max() + 1).bit_length()
        array = suffix_array(words, left, 1, bits, int(sizes.max(initial=1)))
        order = array.order
        self.prefix = np.zeros(self.n + 1, dtype=np.int64)  # with the suffix before; 0 at both ends
        self.prefix[1:-1] = common_prefixes(array, words, left, order[:-1], order[1:])
        # Terminators sort last and are never searched for.
        self.counts = np.concatenate(([0], np.cumsum(np.bincount(words[left > 0], minlength=1 << bits))))
        before = np.where(order == begin[text[order]], 0, words[order - 1])
        self.tree = WaveletTree(before, bits)
        self.least = [owners[text[order]]]  # smallest owner in stretches of 2^i suffixes
        while 2 ** len(self.least) <= self.n:
            last, half = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))
        self.shortest = [self.prefix]  # smallest common prefix in stretches of 2^i
        while 2 ** len(self.shortest) <= self.n + 1:
            last, half = self.shortest[-1], 2 ** (len(self.shortest) - 1)
            self.shortest.append(np.minimum(last[:-half], last[half:]))

    def first_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest owner among the suffixes low..high-1 of each (non-empty) interval."""
        size = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for i in np.unique(size):
            at = size == i
            out[at] = np.minimum(self.least[i][low[at]], self.least[i][high[at] - 2 ** i])
        return out

    def extend(self, low: np.ndarray, high: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: the interval of word + match for each interval of a match."""
        base = self.counts[word]
        return base + self.tree.rank(word, low), base + self.tree.rank(word, high)

    def parent(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The next larger interval of each interval, and the length its suffixes share."""
        depth = np.maximum(self.prefix[low], self.prefix[high])
        low, high = low.copy(), high.copy()
        for i in range(len(self.shortest) - 1, -1, -1):
            step, table = 2 ** i, self.shortest[i]
            # prefix[low-step+1 .. low] and prefix[high .. high+step-1] all reach depth.
            down = low - step + 1
            go = (down > 0) & (table[np.maximum(down, 0)] >= depth)
            low = np.where(go, low - step, low)
            up = high + step - 1
            go = (up < self.n) & (table[np.minimum(high, len(table) - 1)] >= depth)
            high = np.where(go, high + step, high)
        return low, high, depth

    def matching_statistics(self, texts: np.ndarray, begin: np.ndarray, sizes: np.ndarray, owners: np.ndarray,
                            threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matches of at least ``threshold`` words with a text of a smaller owner.

        Every query is read from its last word to its first.  The longest match that
        starts at the current word is kept as an interval; where it can't grow to the
        left, it is cut on the right to the next larger interval.  Returns query,
        first word and end of each match that can't grow to the left."""
        query, at = np.arange(len(sizes)), sizes - 1
        low, high, length = np.zeros(len(sizes), np.int64), np.full(len(sizes), self.n), np.zeros(len(sizes), np.int64)
        found = []
        while len(query):
            word = texts[begin[query] + at]
            a, b = self.extend(low, high, word)
            grows = b > a
            grows[grows] = self.first_owner(a[grows], b[grows]) < owners[query[grows]]
            stuck = ~grows
            done = (stuck | (at == 0)) & (length + grows >= threshold)
            start = at[done] + stuck[done]
            found.append((query[done], start, start + (length + grows)[done]))
            cut = stuck & (length > 0)
            low[grows], high[grows] = a[grows], b[grows]
            length += grows
            if cut.any():
                low[cut], high[cut], length[cut] = self.parent(low[cut], high[cut])
            at -= ~cut  # a cut match tries the same word again
            left = at >= 0
            query, at, low, high, length = query[left], at[left], low[left], high[left], length[left]
        return tuple(np.concatenate(c) for c in zip(*found)) if found else (query, at, at)
