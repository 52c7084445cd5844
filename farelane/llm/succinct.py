"""Ascending numbers in Elias-Fano form, and n-gram levels made of them."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa

U = np.uint64
_CODEC = pa.Codec("zstd", compression_level=1)


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes. Bytes of one rank lie together, and leading ones that are all 0 are left out."""
    values = np.ascontiguousarray(values, U)
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return bytes([width]) + len(values).to_bytes(8, "little") + _CODEC.compress(planes, asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    width, n = data[0], int.from_bytes(data[1:9], "little")
    out = np.zeros((n, 8), np.uint8)
    if n:
        out[:, :width] = np.frombuffer(_CODEC.decompress(data[9:], width * n), np.uint8).reshape(width, n).T
    return out.view(U).ravel()


def _select(words: np.ndarray, before: np.ndarray, k: np.ndarray, flip: bool) -> np.ndarray:
    """Position of the k-th set bit (of the k-th clear one with ``flip``); ``before`` counts them up to each word."""
    at = np.searchsorted(before, k, side="right") - 1
    word = ~words[at] if flip else words[at]
    left, place = k - before[at], 64 * at
    for step in (32, 16, 8, 4, 2, 1):
        count = np.bitwise_count(word & U((1 << step) - 1))
        beyond = left >= count
        left = left - count * beyond
        word = np.where(beyond, word >> U(step), word)
        place = place + step * beyond
    return place


class Ascending:
    """Sorted numbers: the low bytes as they are, the high parts in unary, about two bits each."""

    def __init__(self, low: np.ndarray, words: np.ndarray):
        self.low, self.words = low, words
        self.shift = U(8 * low.shape[1])
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])[:-1]
        self.ones, self.zeros = ones, 64 * np.arange(len(words)) - ones

    @classmethod
    def of(cls, values: np.ndarray) -> Ascending:
        values = np.asarray(values, U)
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = min(7, -(-max(0, (top // max(n, 1)).bit_length()) // 8))
        high = (values >> U(8 * width)).astype(np.int64)
        bits = np.zeros(-(-(n + (top >> 8 * width) + 2) // 64) * 64, bool)
        bits[high + np.arange(n)] = True
        low = np.ascontiguousarray(values.view(np.uint8).reshape(n, 8)[:, :width])
        return cls(low, np.packbits(bits, bitorder="little").view(U))

    def _low(self, i: np.ndarray) -> np.ndarray:
        out = np.zeros(len(i), U)
        for byte in range(self.low.shape[1]):
            out |= self.low[i, byte].astype(U) << U(8 * byte)
        return out

    def at(self, i: np.ndarray) -> np.ndarray:
        """The i-th numbers."""
        high = _select(self.words, self.ones, i, False) - i
        return high.astype(U) << self.shift | self._low(i)

    def successor(self, x: np.ndarray, start: np.ndarray | int, end: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first number that is not below x within [start, end), and whether it equals x."""
        last = int(self.zeros[-1]) + 64 - int(np.bitwise_count(self.words[-1])) - 1
        high = np.minimum(x >> self.shift, U(last)).astype(np.int64)
        begin = np.where(high > 0, _select(self.words, self.zeros, np.maximum(high - 1, 0), True) + 1 - high, 0)
        stop = _select(self.words, self.zeros, high, True) - high
        lo, hi = np.clip(begin, start, end), np.clip(stop, start, end)
        stop, low = hi.copy(), x & ((U(1) << self.shift) - U(1))
        while (open_ := np.flatnonzero(lo < hi)).size:
            middle = (lo[open_] + hi[open_]) // 2
            less = self._low(middle) < low[open_]
            lo[open_[less]] = middle[less] + 1
            hi[open_[~less]] = middle[~less]
        found = lo < stop
        found[found] = self._low(lo[found]) == low[found]
        return lo, found & (x >> self.shift == high.astype(U))


class Level:
    """One level of an n-gram trie: contexts, where the words after each begin, the words, and a byte for each.

    A word is stored relative to its context: the context's rank goes in front
    of it, so the words of all contexts form one ascending row, and a lookup
    searches only between the pointers of its context.
    """

    PARTS = ("contexts", "pointers", "words")

    def __init__(self, contexts: Ascending, pointers: Ascending, words: Ascending, values: np.ndarray):
        self.contexts, self.pointers, self.words, self.values = contexts, pointers, words, values

    @staticmethod
    def save(folder: str, contexts: np.ndarray, rank: np.ndarray, words: np.ndarray, values: np.ndarray) -> None:
        """``rank`` (of the context) and ``words`` (below 2**32) are sorted together; ``contexts`` are sorted too."""
        pointers = np.searchsorted(rank, np.arange(len(contexts) + 1))
        keys = rank.astype(U) << U(32) | words.astype(U)
        for name, part in zip(Level.PARTS, (contexts, pointers, keys)):
            coded = Ascending.of(part)
            np.save(Path(folder, f"{name}-low.npy"), coded.low)
            np.save(Path(folder, f"{name}-high.npy"), coded.words)
        np.save(Path(folder, "values.npy"), values)

    @staticmethod
    def open(folder: str) -> Level:
        """The level with its files mapped into memory, so that only what lookups touch is read."""
        read = lambda name: np.asarray(np.load(Path(folder, f"{name}.npy"), mmap_mode="r" if Path(folder, f"{name}.npy").stat().st_size > 4096 else None))
        return Level(*(Ascending(read(f"{n}-low"), read(f"{n}-high")) for n in Level.PARTS), read("values"))

    def find(self, contexts: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Values of words after contexts, 0 where unknown; ``sizes[i]`` of the words belong to context i."""
        out = np.zeros(len(words), self.values.dtype)
        if not len(self.values) or not len(words):
            return out
        rank, known = self.contexts.successor(contexts, 0, len(self.contexts.low))
        rank = np.where(known, rank, 0)
        start, end = self.pointers.at(rank).astype(np.int64), self.pointers.at(rank + 1).astype(np.int64)
        asked = np.flatnonzero(np.repeat(known, sizes))
        rank, start, end = (np.repeat(x, sizes)[asked] for x in (rank, start, end))
        place, found = self.words.successor(rank.astype(U) << U(32) | words[asked].astype(U), start, end)
        out[asked[found]] = self.values[place[found]]
        return out
