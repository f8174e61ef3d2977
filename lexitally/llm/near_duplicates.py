"""Near-duplicate groups: MinHash signatures, banding, and exact confirmation.

1. Every text becomes the set of its distinct five-word shingles and a
   signature of many universal hash minima. Equal sets continue as one.
2. Signatures are cut into bands; texts that agree in a whole band are compared
   by signature. Those that agree well enough form families.
3. Within families, links are decided on the full shingle sets.
4. Linked texts are joined into components by alternating stars.

Large buckets and families are spread over cells of bounded size. A cell
returns no pairs but, for each member, the smallest id it is connected to,
which keeps every connection. Texts that are already connected need not meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.components import connected_components
from lexitally.llm.scratch import stored
from lexitally.llm.words import BASE, Words, mixed, runs

SHINGLE_WORDS = 5
BANDS, ROWS = 25, 5

#: Members of a group are compared in blocks of this many bytes. One weighs its bytes, and at least
#: ``LEAST_WEIGHT``, so a block has about 512 members at most.
BLOCK_WEIGHT, LEAST_WEIGHT = 8 << 20, 16 << 10
MINIMA_AT_ONCE = 4096

#: Full sets are compared where the share of equal minima is at most this much below the wanted
#: similarity. Of the pairs that are similar enough, at most four in a million fall short of it.
MARGIN = 0.17


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, Words]]:
    """Ids and lower-cased words of about 1,000 texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            some = batch.slice(start, 1000)
            yield some, Words([text and text.lower() for text in some.column("text").to_pylist()])


def _shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer than five words make one shingle together."""
    hashes = runs(words.hashes, SHINGLE_WORDS)
    for first, last in zip(words.first[:-1], words.first[1:]):
        if last - first >= SHINGLE_WORDS:
            yield np.unique(hashes[first : last - SHINGLE_WORDS + 1])
        else:
            yield runs(words.hashes[first:last], int(last - first)) if last > first else hashes[:0]


class _Minima:
    """Minima of ``BANDS * ROWS`` universal hash functions ``a * x + b`` over a set."""

    def __init__(self):
        drawn = np.random.default_rng(5).integers(0, 1 << 32, (2, BANDS * ROWS), np.uint64).astype(np.uint32)
        self._factors, self._terms = (drawn[0] | np.uint32(1))[:, None], drawn[1][:, None]

    def of(self, shingles: np.ndarray) -> np.ndarray:
        values, least = (shingles >> np.uint64(32)).astype(np.uint32), None
        for start in range(0, len(values), MINIMA_AT_ONCE):
            hashed = self._factors * values[start : start + MINIMA_AT_ONCE]
            hashed += self._terms
            some = hashed.min(axis=1)
            least = some if least is None else np.minimum(least, some)
        return least


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    minima, salts = _Minima(), mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
    for some, words in _texts(batches):
        counts, keys, bands, signatures = [], [], [], []
        for shingles in _shingle_sets(words):
            counts.append(len(shingles))
            if not len(shingles):
                keys.append(None), bands.append(None), signatures.append(None)
                continue
            least = minima.of(shingles)
            keys.append(np.array([shingles.sum(), mixed(shingles ^ salts[0]).sum()]).tobytes())
            band = salts
            for column in least.reshape(BANDS, ROWS).T.astype(np.uint64):
                band = mixed(band * np.uint64(BASE) + column)
            bands.append(band.view(np.int64))
            signatures.append(least.astype(np.uint8).tobytes())
        columns = [pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
        columns.append(pa.array(signatures, pa.binary()))
        yield pa.RecordBatch.from_arrays([some.column("doc_id"), *columns], ["doc_id", *_SIGNATURE_COLUMNS])


_SIGNATURE_COLUMNS = ["n_shingles", "set_key", "bands", "signature"]
_SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, signature binary"


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for some, words in _texts(batches):
        shingles = pa.array([s.tobytes() for s in _shingle_sets(words)], pa.binary())
        yield pa.RecordBatch.from_arrays([some.column("family"), some.column("doc_id"), shingles], ["family", "doc_id", "shingles"])


def _connected(members: DataFrame, key: str, weight: Column, held: DataFrame, link: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(node, component)`` over the links between members of the same group.

    ``held`` has what ``link`` compares, by ``doc_id``. Each group is dealt into
    blocks by ``weight``. First every block meets the group's first one, which
    connects most of a group of variants in proportion to its size. Then only
    the members outside a group's largest component meet the whole group.
    """
    groups = members.groupBy(key).agg(F.count("doc_id").alias("n"), F.sum(weight).alias("weight")).where("n > 1")
    groups = stored(groups.select(key, F.ceil(F.col("weight") / BLOCK_WEIGHT).alias("n_blocks")), "groups")
    block = F.pmod(F.xxhash64("doc_id"), "n_blocks")

    dealt = members.join(groups, key).select(key, "doc_id", "n_blocks", block.alias("block"))
    last = F.col("n_blocks") - 1
    met = F.when(F.col("block") == 0, F.sequence(F.least(F.lit(1), last), last)).otherwise(F.array("block"))
    cells = dealt.select(key, "doc_id", F.explode(met).alias("met")).select(F.xxhash64(key, "met").alias("cell"), "doc_id")
    found = connected_components(link(cells.join(held, "doc_id")))

    large = groups.where("n_blocks > 2")
    if large.isEmpty():
        return found
    dealt = members.withColumn("weight", weight).join(large, key).withColumn("block", block)
    dealt = dealt.join(found, F.col("doc_id") == F.col("node"), "left").withColumn("part", F.coalesce("component", "doc_id"))
    parts = dealt.groupBy(key, "part").agg(F.count("doc_id").alias("n"), F.sum("weight").alias("weight"))
    largest = parts.groupBy(key).agg(F.max(F.struct("n", "part", "weight")).alias("main"), F.sum("weight").alias("all"))
    apart = F.ceil((F.col("all") - F.col("main.weight")) / BLOCK_WEIGHT)
    largest = stored(largest.select(key, F.col("main.part").alias("main"), apart.alias("n_apart")).where("n_apart > 0"), "groups")
    if largest.isEmpty():
        return found
    dealt = dealt.join(largest, key)
    every = dealt.withColumn("apart", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_apart") - 1)))
    others = dealt.where("part != main").withColumn("apart", F.pmod(F.xxhash64("doc_id", F.lit(1)), "n_apart"))
    others = others.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)))
    cells = every.select(key, "apart", "block", "doc_id").union(others.select(key, "apart", "block", "doc_id"))
    cells = cells.select(F.xxhash64(key, "apart", "block").alias("cell"), "doc_id")
    return connected_components(link(cells.join(held, "doc_id")).union(found.select("node", "component")))


def _linked(cells: DataFrame, payload: str, alike: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Connect the members of each cell that ``alike`` marks in its square matrix: ``(a, b)`` with ``b`` the smallest."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _cells(batches, payload):
            links = [np.zeros((2, 0), np.int64)]
            for ids, held in found:
                least = _least_connected(ids, alike(held))
                other = least != ids
                links.append(np.stack([ids[other], least[other]]))
            a, b = np.concatenate(links, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a bigint, b bigint")


def _cells(batches: Iterator[pa.RecordBatch], payload: str) -> Iterator[list[tuple[np.ndarray, list[bytes]]]]:
    """The cells of sorted rows, batch by batch; one that runs into the next batch waits for its rest."""
    waiting: tuple | None = None
    for batch in batches:
        cells, ids = batch.column("cell").to_numpy(), batch.column("doc_id").to_numpy()
        held, found = batch.column(payload).to_pylist(), []
        edges = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if waiting and waiting[0] == cells[start]:
                waiting = (waiting[0], np.concatenate([waiting[1], ids[start:end]]), waiting[2] + held[start:end])
            else:
                if waiting:
                    found.append(waiting[1:])
                waiting = (cells[start], ids[start:end], held[start:end])
        yield found
    if waiting:
        yield [waiting[1:]]


def _least_connected(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each member, the smallest id it reaches over links."""
    least, open_ = ids.copy(), np.ones(len(ids), bool)
    for k in np.argsort(ids):
        if open_[k]:
            front = np.zeros(len(ids), bool)
            front[k] = True
            while front.any():
                open_ &= ~front
                least[front] = ids[k]
                front = linked[front].any(axis=0) & open_
    return least


def _alike_signatures(percent: int) -> Callable[[list[bytes]], np.ndarray]:
    """Whether so many minima are equal that sets may be ``percent`` alike."""
    wanted = (percent / 100 - MARGIN) * BANDS * ROWS

    def alike(signatures: list[bytes]) -> np.ndarray:
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)
        if len(matrix) <= 32:
            return (matrix[:, None] == matrix).sum(axis=2) >= wanted
        equal = np.zeros((len(matrix),) * 2, np.uint8)
        for column in matrix.T:
            equal += column[:, None] == column
        return equal >= wanted

    return alike


def _alike_sets(percent: int) -> Callable[[list[bytes]], np.ndarray]:
    """Whether sets have ``100 * common >= percent * all``, counted exactly by matrix products."""

    def alike(held: list[bytes]) -> np.ndarray:
        sizes = np.array([len(h) // 8 for h in held])
        kinds, column, counts = np.unique(np.frombuffer(b"".join(held), "<u8"), return_inverse=True, return_counts=True)
        row, several = np.repeat(np.arange(len(held)), sizes), counts[column] > 1
        place = (np.cumsum(counts > 1) - 1)[column[several]]
        order = np.argsort(place, kind="stable")
        row, place = row[several][order], place[order]
        common = np.zeros((len(held),) * 2)
        for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
            here = slice(*np.searchsorted(place, [start, start + 4096]))
            present = np.zeros((len(held), min(4096, int(place[-1]) + 1 - start)), np.float32)
            present[row[here], place[here] - start] = 1
            common += present @ present.T
        return 100 * common >= percent * (sizes[:, None] + sizes - common)

    return alike


def near_duplicate_components(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts linked by a similarity of their shingle sets of at least ``percent`` (80 or more).

    ``(doc_id, n_shingles, component_id, kept)`` for every row: ``component_id``
    is the smallest id reachable over links, and the row that has it is kept.
    Texts without words are linked with nothing. Rows repeated as they are get
    equal results; an id should not stand for different texts. A row with a null
    id has a null ``component_id`` and is kept.
    """
    if percent < 80:
        raise ValueError("the bands are laid out for a similarity of 80 percent or more")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(_signatures, _SIGNATURE_SCHEMA), "signatures")
    sets = signed.where("doc_id is not null and n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    sets = stored(sets, "shingle-sets")
    distinct = signed.join(sets.select("doc_id"), "doc_id", "left_semi")

    buckets = distinct.select("doc_id", F.explode("bands").alias("band"))
    signatures = distinct.select("doc_id", "signature")
    alike = partial(_linked, payload="signature", alike=_alike_signatures(percent))
    families = _connected(buckets, "band", F.lit(LEAST_WEIGHT), signatures, alike)

    members = texts.join(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "doc_id")
    shingled = stored(members.mapInArrow(_sets, "family bigint, doc_id bigint, shingles binary"), "families")
    members = shingled.select("family", "doc_id", F.length("shingles").alias("size"))
    alike = partial(_linked, payload="shingles", alike=_alike_sets(percent))
    weight = F.greatest("size", F.lit(LEAST_WEIGHT))
    linked = _connected(members, "family", weight, shingled.select("doc_id", "shingles"), alike)

    grouped = sets.join(linked, F.col("doc_id") == F.col("node"), "left")
    grouped = grouped.select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "set_key").join(grouped, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
