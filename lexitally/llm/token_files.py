"""Compressed token files: documents in id order, coded in blocks that decode in parallel.

A token file set is a Parquet folder. Each row is a segment of consecutive
documents with one frequency table and its coded blocks, so a segment can be
decoded by itself; Spark's committer makes a rewritten or retried task safe.
Segments are ordered by ``(part, segment)``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lexitally.llm.rans import Decoder, Encoder, FrequencyTable
from lexitally.llm.tokenizing import encoder_for, groups_of

SEGMENT_TOKENS = 1 << 22
BLOCK_TOKENS = 1 << 20

_CHECKPOINT = pa.struct([("row", pa.int32()), ("word", pa.int32()), ("states", pa.binary())])
_BLOCK = pa.struct(
    [("n_tokens", pa.int32()), ("crc32", pa.int64()), ("words", pa.binary()), ("checkpoints", pa.list_(_CHECKPOINT))]
)
_SEGMENT = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("precision", pa.int32()),
        ("symbols", pa.list_(pa.int32())),
        ("slots", pa.list_(pa.int32())),
        ("blocks", pa.list_(_BLOCK)),
    ]
)
SEGMENTS = from_arrow_schema(_SEGMENT)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int | None, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending id order.

    ``tokenizer`` is a tokenizer file's JSON. ``end_id`` is appended to each
    document (None: nothing). A null text counts as empty; a null id sorts
    first; rows with equal ids each stay a document of their own. An empty
    table gives an empty file set. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), encoder_for(tokenizer)
        end = b"" if end_id is None else np.uint32(end_id).tobytes()
        doc_ids, held, tokens, segment = [], [], 0, 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                doc_ids.append(doc_id)
                held.append(ids + end)
                tokens += len(held[-1]) // 4
                if tokens >= SEGMENT_TOKENS:
                    yield _segment(part, segment, doc_ids, held)
                    doc_ids, held, tokens, segment = [], [], 0, segment + 1
        if doc_ids:
            yield _segment(part, segment, doc_ids, held)

    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
    ordered = texts.repartitionByRange(texts.columns[0]).sortWithinPartitions(texts.columns[0])
    ordered.mapInArrow(encode, SEGMENTS).write.option("compression", "none").parquet(path)


def _segment(part: int, segment: int, doc_ids: list, held: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(held), "<u4")
    table = FrequencyTable.of(ids)
    encoder = Encoder(table)
    row = {
        "part": part,
        "segment": segment,
        "n_tokens": len(ids),
        "doc_ids": doc_ids,
        "doc_tokens": [len(h) // 4 for h in held],
        "precision": table.precision,
        "symbols": table.symbols,
        "slots": table.slots,
        "blocks": [encoder.block(ids[k : k + BLOCK_TOKENS]) for k in range(0, len(ids), BLOCK_TOKENS)],
    }
    return pa.RecordBatch.from_pylist([row], _SEGMENT)


def _documents(row: dict) -> Iterator[tuple[int, int, np.ndarray]]:
    """(doc id, first token within the segment, ids) of each document of a segment row."""
    decoder = Decoder(FrequencyTable(np.array(row["symbols"], int), np.array(row["slots"], int), row["precision"]))
    ids = np.concatenate([np.zeros(0, "<u4"), *(decoder.block(b) for b in row["blocks"])])
    start = 0
    for doc_id, n in zip(row["doc_ids"], row["doc_tokens"]):
        yield doc_id, start, ids[start : start + n]
        start += n


def _with_starts(spark: SparkSession, path: str, documents: DataFrame) -> DataFrame:
    """Turn starts within a segment into starts within the whole file set.

    Only one number per part meets in a single task.
    """
    sizes = spark.read.schema(SEGMENTS).parquet(path).select("part", "segment", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    within = Window.partitionBy("part").orderBy("segment")
    bases = sizes.join(parts, "part").select(
        "part", "segment", (F.col("before_part") + F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("base")
    )
    placed = documents.join(bases, ["part", "segment"]).withColumn("start", F.col("base") + F.col("start"))
    return placed.drop("part", "segment", "base")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids: ``(doc_id, start, ids)``, start counted over the whole file set."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                for some in groups_of(_documents(row), 1000):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([row["part"]] * len(some), pa.int32()),
                            pa.array([row["segment"]] * len(some), pa.int32()),
                            pa.array([d for d, _, _ in some], pa.int64()),
                            pa.array([s for _, s, _ in some], pa.int64()),
                            pa.array([i.astype("<i4") for _, _, i in some], pa.list_(pa.int32())),
                        ],
                        ["part", "segment", "doc_id", "start", "ids"],
                    )

    stored = spark.read.schema(SEGMENTS).parquet(path)
    schema = "part int, segment int, doc_id bigint, start bigint, ids array<int>"
    return _with_starts(spark, path, stored.mapInArrow(decode, schema))


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Every document's place and checksum: ``(doc_id, start, n_tokens, ids_crc32)``.

    The checksum covers the decoded ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                found = [(d, s, len(i), zlib.crc32(i.tobytes())) for d, s, i in _documents(row)]
                places = [pa.array([row[c]] * len(found), pa.int32()) for c in ("part", "segment")]
                columns = [pa.array(c, pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(
                    places + columns, ["part", "segment", "doc_id", "start", "n_tokens", "ids_crc32"]
                )

    stored = spark.read.schema(SEGMENTS).parquet(path)
    schema = "part int, segment int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return _with_starts(spark, path, stored.mapInArrow(decode, schema))
