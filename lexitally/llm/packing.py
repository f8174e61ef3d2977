"""Packing documents into training sequences by bounded-space online best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.tokenizing import REMEMBERED_BYTES, encoder_for

OPEN_BINS = 512
PIECES_PER_TASK = 50_000

#: Texts whose pieces a task holds before it passes them on.
TEXTS_AT_ONCE = 500


class OpenBins:
    """A fixed number of open bins, found by free space through a bitset.

    Bit ``f`` is set while some open bin has ``f`` free tokens, so the best
    fit for a length is the lowest set bit at or above it. When every bin is
    taken and none fits, the fullest closes.
    """

    def __init__(self, capacity: int, most_open: int = OPEN_BINS):
        self._capacity, self._most_open = capacity, most_open
        self._bits, self._open, self._made = 0, 0, 0
        self._with_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        bins = self._with_free[free]
        number = bins.pop()
        if not bins:
            self._bits ^= 1 << free
        self._open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the offset in it for a piece of ``length`` (1 to the capacity)."""
        fitting = self._bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self._open == self._most_open:
                self._take((self._bits & -self._bits).bit_length() - 1)
            free, number = self._capacity, self._made
            self._made += 1
        if left := free - length:
            self._with_free[left].append(number)
            self._bits |= 1 << left
            self._open += 1
        return number, self._capacity - free


def cut_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    with_ids: bool = False,
    remembered_bytes: int = REMEMBERED_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode whole texts, each followed by ``end_id``, and cut those longer than a sequence.

    ``(doc_id, piece, start, length, ids_crc32[, ids])``. Only the first piece
    of a cut document may be shorter than ``capacity``. A null text counts as
    empty and gives one piece with the end id alone; repeated rows and null
    ids are kept as rows of their own. ``remembered_bytes`` bounds what each
    worker remembers of words already encoded: less memory costs time.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(tokenizer, remembered_bytes), np.uint32(end_id).tobytes()
        for batch in (whole.slice(k, TEXTS_AT_ONCE) for whole in batches for k in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            rows, pieces = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                n = len(ids) // 4
                first = (n - 1) % capacity + 1
                for piece, stop in enumerate(range(first, n + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    some = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(some)))
                    if with_ids:
                        pieces.append(np.frombuffer(some, "<i4"))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(pieces, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
    return texts.mapInArrow(cut, schema + ", ids array<int>" * with_ids)


def pack_pieces(pieces: DataFrame, n_pieces: int, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    About ``n_pieces`` rows are spread over tasks of ``PIECES_PER_TASK``, each
    packing its own sequences, so that the few half-empty bins left at the end
    of a task don't count. Sequences have no gaps.
    """
    at = pieces.columns.index("length")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = OpenBins(capacity), TaskContext.get().partitionId() << 33
        for batch in batches:
            placed = [bins.place(length) for length in batch.column(at).to_pylist()]
            numbers = pa.array([base + number for number, _ in placed], pa.int64())
            offsets = pa.array([offset for _, offset in placed], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, numbers, offsets], [*names, "sequence_id", "offset"])

    names = pieces.columns
    types = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    spread = pieces.repartition(max(1, -(-n_pieces // PIECES_PER_TASK)))
    return spread.mapInArrow(pack, types + ", sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, **options) -> DataFrame:
    """Cut (see ``cut_into_pieces`` for ``options``) and pack all documents of a table."""
    return pack_pieces(cut_into_pieces(docs, tokenizer, end_id, capacity, **options), docs.count(), capacity)
