"""Hashes of the words of many texts and of runs of words, computed by numpy on whole buffers.

Words are runs of bytes other than space, tab, LF, VT, FF and CR.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SLICE = 1 << 17
BASE = 0x9E3779B97F4A7C15
STEPS = np.array([0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F], np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * STEPS[0]
    hashes = (hashes ^ (hashes >> np.uint64(29))) * STEPS[1]
    return hashes ^ (hashes >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    up, down = (np.full(size, factor, np.uint64) for factor in (BASE, pow(BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Words:
    """The words of several texts (UTF-8 bytes; None counts as empty).

    ``hashes``, ``starts`` and ``ends`` have an entry for each word, places
    being in ``buffer``; text ``k`` has the words ``first[k]`` to ``first[k + 1]``.
    """

    def __init__(self, texts: list[bytes | None]):
        texts = [text or b"" for text in texts]
        self.buffer = b" ".join([*texts, b""]) if texts else b""
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        data = np.frombuffer(self.buffer, np.uint8)
        inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = np.empty(len(self.starts), np.uint64)
        begin = 0
        while begin < len(self.starts):  # slices of whole words keep the 64-bit arrays small
            low = self.starts[begin]
            end = max(begin + 1, int(np.searchsorted(self.ends, low + SLICE, "right")))
            size = int(self.ends[end - 1] - low)
            up, down = _powers(max(SLICE, 1 << size.bit_length()))
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum((data[low : low + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
            starts, ends = self.starts[begin:end] - low, self.ends[begin:end] - low
            self.hashes[begin:end] = (sums[ends] - sums[starts]) * down[starts]
            begin = end
        self.hashes = mixed(self.hashes)

    def text_of_word(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def words_left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hashes))


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive values, built from runs of half the length."""
    if n == 1:
        return hashes
    half = n // 2
    short = runs(hashes, half)
    if len(short) <= half:
        return hashes[:0]
    both = mixed(short[:-half] * np.uint64(BASE + 2 * n) + short[half:])
    return both if n % 2 == 0 else mixed(both[:-1] * STEPS[0] + hashes[n - 1 :])
