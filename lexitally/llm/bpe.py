"""Byte-pair encoding and decoding with contiguous rank arrays.

A short piece is held as two small arrays: where its parts begin, and the merge
rank of each part with the next. The lowest rank is looked for by scanning,
that boundary is deleted, and the two neighbouring ranks are refreshed. For
the dozen characters of a usual piece this beats any heap. Pieces longer than
``SCANNED`` characters use a heap over linked parts, as scanning would take
time in the square of their length.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.tokenizing import CHARACTER_OF, ChunkEncoder

SCANNED = 128
NO_MERGE = 1 << 40


class RankedMerges:
    """Merges of a byte-level BPE model file; calling it turns a piece into ids."""

    def __init__(self, model: dict):
        self._ids: dict[str, int] = model["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self._ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self._suffix = model.get("end_of_word_suffix") or ""

    def __call__(self, piece: str) -> list[int]:
        parts = [*piece[:-1], piece[-1] + self._suffix]
        return [self._ids[p] for p in (self._scan if len(parts) <= SCANNED else self._heap)(parts)]

    def _scan(self, parts: list[str]) -> list[str]:
        rank = self._ranks.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != NO_MERGE:
            k = ranks.index(lowest)
            parts[k] += parts.pop(k + 1)
            del ranks[k]
            if k:
                ranks[k - 1] = rank((parts[k - 1], parts[k]), NO_MERGE)
            if k < len(ranks):
                ranks[k] = rank((parts[k], parts[k + 1]), NO_MERGE)
        return parts

    def _heap(self, parts: list[str | None]) -> list[str]:
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[int, int, str, str]] = []

        def offer(k: int) -> None:
            if k >= 0 and after[k] < len(parts):
                pair = parts[k], parts[after[k]]
                if (rank := self._ranks.get(pair)) is not None:
                    heapq.heappush(queue, (rank, k, *pair))

        for k in range(len(parts)):
            offer(k)
        while queue:
            _, k, left, right = heapq.heappop(queue)
            if parts[k] != left or after[k] == len(parts) or parts[after[k]] != right:
                continue  # one of the two has been merged since
            gone = after[k]
            parts[k], parts[gone], after[k] = left + right, None, after[gone]
            if after[k] < len(parts):
                before[after[k]] = k
            offer(before[k])
            offer(k)
        return [p for p in parts if p is not None]


class Codec:
    """Encodes UTF-8 texts to ids and decodes ids as the tokenizer file's own decoder does."""

    def __init__(self, spec: str):
        described = json.loads(spec)
        self._encoder = ChunkEncoder(spec, RankedMerges(described["model"]))
        tokens = {i: token for token, i in described["model"]["vocab"].items()}
        tokens.update({token["id"]: token["content"] for token in described.get("added_tokens", [])})
        self._joins_bytes = (described.get("decoder") or {}).get("type") == "ByteLevel"
        if self._joins_bytes:
            tokens = {i: token.translate(_BYTE_OF).encode("latin-1", "replace") for i, token in tokens.items()}
        else:
            tokens = {i: token.encode() for i, token in tokens.items()}
        self._tokens = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]

    def encode(self, text: bytes | None) -> bytes:
        return self._encoder.encode(text)

    def decode(self, ids: bytes) -> bytes:
        """The decoded text in UTF-8. Without a decoder in the file, tokens are joined by spaces."""
        tokens = map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(tokens).decode("utf-8", "replace").encode() if self._joins_bytes else b" ".join(tokens)


#: The byte that each character of a byte-level file stands for, where they differ.
_BYTE_OF = {character: byte for byte, character in CHARACTER_OF.items()}


@lru_cache(maxsize=2)
def codec_for(spec: str) -> Codec:
    """The worker's codec for this tokenizer, kept between tasks."""
    return Codec(spec)


def _columns_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` of every row; a null text gives no ids, a null id stays null.

    ``tokenizer`` is a byte-level BPE tokenizer file's JSON. Repeated rows are
    each encoded; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(tokenizer)
        for batch in batches:
            ids = [np.frombuffer(codec.encode(text.as_py()), "<i4") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return _columns_of(docs, id_col, text_col).mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(rows: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(doc_id, text)`` from ``(doc_id, ids)``; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(tokenizer)
        for batch in batches:
            texts = [codec.decode(np.array(ids.as_py() or [], "<u4").tobytes()).decode() for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    ids = rows.select(F.col(id_col).cast("bigint"), F.col(ids_col).cast("array<int>"))
    return ids.mapInArrow(decode, "doc_id bigint, text string")


def round_trip_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, decode its ids, and give checksums of both.

    ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: the ids are hashed as
    little-endian unsigned 32-bit integers, the decoded text as UTF-8. Rows
    are treated as by ``encode_texts``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(tokenizer)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py())
                counts.append(len(ids) // 4)
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_text.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_text)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _columns_of(docs, id_col, text_col).mapInArrow(digest, schema)
