"""Exact removal of passages that an earlier document has too, by fixed-block anchors.

A passage counts from ``window`` words on. Any such window covers a whole
block of half its length that starts at a multiple of that length in the
document it comes from. So it is enough to index those non-overlapping blocks
and to probe them with every rolling window of half length:

1. Each group of documents sends the hashes of its blocks and rolling windows
   to hash buckets, each distinct hash once however many documents hold it.
2. A bucket answers with the blocks that occur in two documents.
3. Around those hits the groups extend to full windows and send their hashes,
   with the smallest document id for each.
4. A bucket answers with the smallest id over all groups, and every window
   that also starts in a document with a smaller id is removed.

A passage that a third of all documents share thus reaches a bucket once per
group, and no pairs of documents are formed. The documents are shuffled once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexitally.llm.words import Words, runs

WINDOW = 50
GROUP_BYTES = 4 << 20
LOW_HALF = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)
LAST_ID = np.iinfo(np.int64).max


def _bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Buckets ascend with the hash, so a sorted array falls into one slice for each."""
    return ((hashes >> HALF) * np.uint64(n_buckets) >> HALF).astype(np.int64)


def _slices(hashes: np.ndarray, n_buckets: int) -> list[tuple[int, slice]]:
    buckets = _bucket(hashes, n_buckets)
    present, starts = np.unique(buckets, return_index=True)
    return [(int(b), slice(s, e)) for b, s, e in zip(present, starts, [*starts[1:], len(buckets)])]


def _batch(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) if rows else [[]] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


class _Group:
    """The words of a group's documents in ascending id order; a null id counts as the largest."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str):
        self.table = table.sort_by(id_col)  # nulls last
        self.words = Words(pa.compute.cast(self.table.column(text_col), pa.binary()).to_pylist())
        ids = self.table.column(id_col).cast(pa.int64()).fill_null(LAST_ID).to_numpy()
        self.ids = ids[self.words.text_of_word()] if len(ids) else ids
        self.left = self.words.words_left()

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``n`` words within one document."""
        starts = np.flatnonzero(self.left >= n)
        return starts, runs(self.words.hashes, n)[starts] if len(starts) else np.zeros(0, np.uint64)

    def distinct(self, starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct hashes, the order that sorts, where each begins, and whether two ids hold it."""
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        begin = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])
        ids = self.ids[starts[order]]
        last = np.concatenate([begin[1:], [len(ordered)]])[: len(begin)] - 1
        return ordered[begin], order, begin, ids[begin] != ids[last]


_PROBES = pa.schema([("bucket", pa.int64()), ("group", pa.int64()), ("keys", pa.binary()), ("marks", pa.binary())])
_SHARED = pa.schema([("group", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary())])
_WINDOWS = pa.schema(
    [("bucket", pa.int64()), ("group", pa.int64()), ("keys", pa.binary()), ("ids", pa.binary()), ("marks", pa.binary())]
)
_EARLIEST = pa.schema([("group", pa.int64()), ("keys", pa.binary()), ("ids", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"`{f.name}` {'binary' if f.type == pa.binary() else 'bigint'}" for f in schema)


def _shared_blocks(table: pa.Table) -> pa.Table:
    """Of one bucket: for each group, those of its hashes that are a block somewhere and occur in two documents."""
    keys, marks = _joined(table, "keys", "<u4"), _joined(table, "marks", np.uint8)
    sizes = [len(k) // 4 for k in table.column("keys").to_pylist()]
    kinds, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_block = np.bincount(place, marks & 1, len(kinds)) > 0
    in_two = (counts > 1) | (np.bincount(place, marks & 2, len(kinds)) > 0)
    shared, end, rows = (is_block & in_two)[place], 0, []
    for group, bucket, size in zip(table.column("group").to_pylist(), table.column("bucket").to_pylist(), sizes):
        begin, end = end, end + size
        if len(found := keys[begin:end][shared[begin:end]]):
            rows.append((group, bucket, found.tobytes()))
    return _batch(_SHARED, rows)


def _earliest_ids(table: pa.Table) -> pa.Table:
    """Of one bucket: for each group, its windows that start in an earlier document, with the smallest id."""
    keys, ids, marks = (_joined(table, c, k) for c, k in (("keys", "<u8"), ("ids", "<i8"), ("marks", np.uint8)))
    sizes = [len(k) // 8 for k in table.column("keys").to_pylist()]
    kinds, place = np.unique(keys, return_inverse=True)
    least = np.full(len(kinds), LAST_ID)
    np.minimum.at(least, place, ids)
    least = least[place]
    wanted, end, rows = (least < ids) | (marks > 0), 0, []
    for group, size in zip(table.column("group").to_pylist(), sizes):
        begin, end = end, end + size
        if (here := wanted[begin:end]).any():
            rows.append((group, keys[begin:end][here].tobytes(), least[begin:end][here].tobytes()))
    return _batch(_EARLIEST, rows)


def _covered(length: int, starts: np.ndarray, n: int) -> np.ndarray:
    """Which of ``length`` places lie in a run of ``n`` from one of the starts."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + n, length), -1)
    return np.cumsum(change)[:-1] > 0


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word covered by a ``window``-word run that also starts in a document with a smaller id.

    Runs are judged on the input, not on what is left. All rows and columns
    stay; ``text`` loses the words and the white space behind them, and
    ``n_words`` and ``n_removed`` are added (replacing columns of these
    names). A null text stays null and has no words. A null id counts as the
    largest; rows with equal ids don't remove each other's text.
    """
    if window % 2:
        raise ValueError("window must be even")
    block = window // 2
    docs = docs.drop("n_words", "n_removed")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = 1 + size // GROUP_BYTES  # of groups and of buckets
    group_col = "group of documents"
    row_hash = F.xxhash64(id_col, F.octet_length(text_col))
    grouped = docs.withColumn(group_col, F.pmod(row_hash, F.lit(n)))

    def probes(key: tuple, table: pa.Table) -> pa.Table:
        group = _Group(table, id_col, text_col)
        starts, hashes = group.windows(block)
        kinds, order, begin, in_two = group.distinct(starts, hashes)
        in_text = starts - group.words.first[group.words.text_of_word()[starts]]
        is_block = (in_text % block == 0)[order].astype(np.uint8)
        marks = (np.maximum.reduceat(is_block, begin) if len(begin) else is_block) | (in_two.astype(np.uint8) << 1)
        keys, number = (kinds & LOW_HALF).astype("<u4"), key[0].as_py()
        return _batch(_PROBES, [(b, number, keys[s].tobytes(), marks[s].tobytes()) for b, s in _slices(kinds, n)])

    def windows(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows or not shared.num_rows:
            return _batch(_WINDOWS, [])
        group = _Group(table, id_col, text_col)
        starts, hashes = group.windows(block)
        hits = np.zeros(len(hashes), bool)
        order = np.argsort(hashes)
        ordered = hashes[order]
        places = dict(_slices(ordered, n))
        for bucket, keys in zip(shared.column("bucket").to_pylist(), shared.column("keys").to_pylist()):
            here = places[bucket]
            hits[order[here]] = np.isin((ordered[here] & LOW_HALF).astype("<u4"), np.frombuffer(keys, "<u4"))
        # A window reaches from half its length before a hit up to the hit itself.
        near = _covered(len(group.left), np.maximum(starts[hits] - block, 0), block + 1)
        starts, hashes = group.windows(window)
        starts, hashes = starts[near[starts]], hashes[near[starts]]
        kinds, order, begin, in_two = group.distinct(starts, hashes)
        ids, number = group.ids[starts[order[begin]]].astype("<i8"), key[0].as_py()
        found = [(b, number, kinds[s].tobytes(), ids[s].tobytes(), in_two[s].tobytes()) for b, s in _slices(kinds, n)]
        return _batch(_WINDOWS, found)

    def cut(key: tuple, table: pa.Table, earliest: pa.Table) -> pa.Table:
        group = _Group(table, id_col, text_col)
        words, removed = group.words, np.zeros(len(group.left), bool)
        if earliest.num_rows:
            keys, ids = _joined(earliest, "keys", "<u8"), _joined(earliest, "ids", "<i8")
            order = np.argsort(keys)
            keys, ids = keys[order], ids[order]
            starts, hashes = group.windows(window)
            place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            repeated = (keys[place] == hashes) & (ids[place] < group.ids[starts])
            removed = _covered(len(removed), starts[repeated], window)
        total = np.concatenate([[0], np.cumsum(removed)])
        n_removed = total[words.first[1:]] - total[words.first[:-1]]
        texts = group.table.column(text_col).to_pylist()
        for k in np.flatnonzero(n_removed):
            texts[k] = _kept(words, removed, k).decode()
        result = group.table.drop_columns([group_col])
        result = result.set_column(result.column_names.index(text_col), text_col, pa.array(texts, pa.string()))
        result = result.append_column("n_words", pa.array(np.diff(words.first), pa.int64()))
        return result.append_column("n_removed", pa.array(n_removed, pa.int64()))

    by_group = grouped.groupBy(group_col)
    shared = by_group.applyInArrow(probes, _ddl(_PROBES)).groupBy("bucket").applyInArrow(_shared_blocks, _ddl(_SHARED))
    found = by_group.cogroup(shared.groupBy("group")).applyInArrow(windows, _ddl(_WINDOWS))
    earliest = found.groupBy("bucket").applyInArrow(_earliest_ids, _ddl(_EARLIEST))
    counts = [T.StructField(name, T.LongType()) for name in ("n_words", "n_removed")]
    result = T.StructType([*docs.schema.fields, *counts])
    return by_group.cogroup(earliest.groupBy("group")).applyInArrow(cut, result)


def _kept(words: Words, removed: np.ndarray, k: int) -> bytes:
    """Text ``k`` without its removed words, each cut up to the next word."""
    first, last = words.first[k], words.first[k + 1]
    gone = removed[first:last]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    at, end, parts = words.offsets[k], words.offsets[k + 1] - 1, []
    for begin, stop in zip(edges[::2], edges[1::2]):
        parts.append(words.buffer[at : words.starts[first + begin]])
        at = words.starts[first + stop] if first + stop < last else end
    return b"".join([*parts, words.buffer[at:end]])
