"""Runs of repeated words: stretches that repeat a phrase over and over.

Every run, however long its period, contains a Lyndon word of the length of
its period that can't be made longer, under one of the two orders of the
words. Sorting suffixes by groups yields these Lyndon words directly; each is
then widened to both sides as far as the text goes on repeating it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from lexitally.llm.words import STEPS, Words, mixed

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

#: Texts are read in groups of about this many bytes, a longer one alone.
BYTES_AT_ONCE = 4 << 20

#: Repetitive stretches are searched in groups of about this many words, a longer one alone.
WORDS_AT_ONCE = 200_000

PRIMES, BASE = (2147483629, 2147483587), 1_000_003


def parts_by_bytes(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose values in ``column`` have about ``size`` bytes, a larger value alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """For each place, the length of the longest Lyndon word that starts there.

    Places start in groups by their own value, and groups are taken from the
    highest to the lowest. Each group's word is then final. What stands right
    before one or more of its places takes them all into its own word, and
    moves to a new group just above its old one. Every place is taken in once.

    ``ranks`` are 0, 1, 2, ... with none left out.
    """
    n = len(ranks)
    lengths, before, group = [1] * n, list(range(-1, n - 1)), list(ranks)
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    now = len(members) - 1
    while now >= 0:
        grown = []
        for place in members[now]:
            if group[place] != now:
                continue
            left = before[place]
            if left >= 0 and group[left] == now:
                continue  # taken in together with the first of its row
            size, end = lengths[place], place
            while end < n and group[end] == now:
                end += size
            if end < n:
                before[end] = left
            if left >= 0:
                lengths[left] = end - left
                grown.append((group[left], end - place, left))
        grown.sort()
        for old, longer in groupby(grown, key=itemgetter(0)):
            lower = old  # what took in more places is higher
            for _, some in groupby(longer, key=itemgetter(1)):
                new, higher = len(members), above[lower]
                members.append([place for *_, place in some])
                for place in members[new]:
                    group[place] = new
                below.append(lower)
                above.append(higher)
                above[lower] = below[higher] = lower = new
        members[now] = []
        now = below[now]
    return lengths


@lru_cache(maxsize=4)
def _powers(prime: int, size: int) -> np.ndarray:
    """Powers of a base modulo ``prime``; ``size`` is a power of two."""
    found = np.ones(size, np.int64)
    step, power = 1, BASE
    while step < size:
        found[step : 2 * step] = found[:step] * power % prime
        step, power = 2 * step, power * power % prime
    return found


class Sameness:
    """Compares parts of a row of small whole numbers by sums that tell them apart, whatever their length."""

    def __init__(self, values: np.ndarray):
        self._powers = [_powers(prime, 1 << len(values).bit_length()) for prime in PRIMES]
        sums = [np.cumsum((values + 1) * powers[: len(values)] % prime) for prime, powers in zip(PRIMES, self._powers)]
        self._sums = [np.concatenate([[0], some]) for some in sums]

    def same(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` values from ``left`` on equal those from ``right`` on; left must be smaller."""
        equal = np.ones(len(left), bool)
        for prime, powers, sums in zip(PRIMES, self._powers, self._sums):
            one, other = sums[left + length] - sums[left], sums[right + length] - sums[right]
            equal &= one % prime * powers[right - left] % prime == other % prime
        return equal

    def extent(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How far values go on being equal from both places, or before them (``back``), up to ``most``."""
        found = np.zeros(len(left), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step:
            longer = found + step
            fits = np.flatnonzero(longer <= most)
            shift = longer[fits] if back else 0
            equal = self.same(left[fits] - shift, right[fits] - shift, longer[fits])
            found[fits[equal]] += step
            step >>= 1
        return found


def _repetitive(hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of words, as (start, end), outside of which no run can be.

    Two neighbouring words of a run come together in it at least
    ``LEAST_PERIODS - 1`` times. Pairs that are rarer in their stretch end it, which makes
    other pairs rarer in turn. Counts are of hashes cut to fit a table, so they may only be too high.
    """
    pairs = mixed(hashes[:-1] * STEPS[0] + hashes[1:])
    inside = np.ones(len(hashes), bool)
    inside[first[1:-1][first[1:-1] < len(hashes)] - 1] = False
    at = np.flatnonzero(inside[:-1])
    while len(at):
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        sizes = np.diff(np.append(starts, len(at)))
        stretch = np.repeat(np.arange(len(starts), dtype=np.uint64), sizes)
        cells = (mixed(pairs[at] + stretch * STEPS[1]) >> np.uint64(64 - (4 * len(at)).bit_length())).astype(np.int64)
        kept = (np.bincount(cells)[cells] >= LEAST_PERIODS - 1) & np.repeat(sizes >= LEAST_WORDS - 1, sizes)
        before, at = len(at), at[kept]
        if len(at) > 0.95 * before:
            break
    starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    ends = np.append(starts[1:], len(at))[: len(starts)] - 1
    return [(s, e) for s, e in zip(at[starts].tolist(), (at[ends] + 2).tolist()) if e - s >= LEAST_WORDS]


def _runs_of(hashes: np.ndarray, stretches: list[tuple[int, int]]) -> np.ndarray:
    """``(start, length, period)`` of the runs in stretches of words, as rows in that order."""
    parts = [hashes[start:end] for start, end in stretches]
    _, words = np.unique(np.concatenate(parts), return_inverse=True)
    sizes = np.array([len(part) for part in parts])
    ends = np.cumsum(sizes + 1) - 1  # a stretch ends with a value smaller than all words
    values = np.zeros(len(words) + len(parts), np.int64)
    inside = np.ones(len(values), bool)
    inside[ends] = False
    values[inside] = words + 1
    begin, end = np.repeat(ends - sizes, sizes + 1), np.repeat(ends, sizes + 1)
    offset = np.repeat([start for start, _ in stretches], sizes + 1) - begin
    sameness, found = Sameness(values), []
    for ranks in (values, np.where(inside, words.max() + 2 - values, 0)):
        period = np.array(lyndon_lengths(ranks.tolist()))
        # Of a run's Lyndon words, the first has the rest of its periods behind it.
        at = np.flatnonzero(inside & (np.arange(len(values)) + (LEAST_PERIODS - 1) * period <= end))
        at = at[sameness.same(at, at + period[at], (LEAST_PERIODS - 2) * period[at])]
        period = period[at]
        start = at - sameness.extent(at, at + period, at - begin[at], back=True)
        stop = at + period + sameness.extent(at, at + period, end[at] - at - period)
        found.append(np.stack([start + offset[at], stop - start, period], axis=1))
    found = np.unique(np.concatenate(found), axis=0)
    return found[found[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * found[:, 2])]


def runs_of_texts(texts: list[bytes | None]) -> list[np.ndarray]:
    """The runs of each text: ``(start, length, period)`` in words, by start, then length."""
    words = Words(texts)
    stretches, found = _repetitive(words.hashes, words.first), [np.zeros((0, 3), np.int64)]
    begin = size = 0
    for k, (start, end) in enumerate(stretches, 1):
        size += end - start
        if size > WORDS_AT_ONCE or k == len(stretches):
            found.append(_runs_of(words.hashes, stretches[begin:k]))
            begin, size = k, 0
    runs = np.concatenate(found)
    cuts = np.searchsorted(runs[:, 0], words.first)
    return [runs[a:b] - [first, 0, 0] for a, b, first in zip(cuts, cuts[1:], words.first.tolist())]


def collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The text's words joined by single spaces, each run cut down to its first period."""
    words = text.split()
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, np.cumsum(change)[:-1] == 0))


def find_runs(docs: DataFrame, text_col: str = "text", name: str = "runs", collapsed_name: str = "collapsed") -> DataFrame:
    """Add the runs of each text and the text without the repetitions.

    A run is a stretch of at least ``LEAST_WORDS`` consecutive words that
    repeats its first ``period`` words (the smallest such number) at least
    ``LEAST_PERIODS`` times, the last time perhaps in part, and that neither
    neighbouring word continues. ``name`` lists ``(start, length, period)`` in
    words, by start, then period. ``collapsed_name`` holds the words joined by
    single spaces, without those that a run holds behind its first period.

    All rows and other columns stay; columns called like the new ones are
    replaced. A null or empty text has no runs and an empty ``collapsed_name``.
    Each text is read whole, on its own, without a shuffle.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in parts_by_bytes(whole, text_col, BYTES_AT_ONCE):
                texts = [text or b"" for text in batch.column(text_col).cast(pa.binary()).to_pylist()]
                found = runs_of_texts(texts)
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                columns = np.concatenate([np.zeros((0, 3), np.int64), *found]).T
                runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
                short = pa.array(list(map(collapsed, texts, found)), pa.binary()).cast(pa.string())
                yield batch.append_column(name, pa.ListArray.from_arrays(pa.array(offsets), runs)).append_column(collapsed_name, short)

    docs = docs.drop(name, collapsed_name)
    run = StructType().add("start", "long").add("length", "long").add("period", "long")
    schema = StructType([*docs.schema.fields]).add(name, ArrayType(run)).add(collapsed_name, "string")
    return docs.mapInArrow(find, schema)
