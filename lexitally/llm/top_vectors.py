"""Exact nearest vectors by refining histograms of all scores.

Candidates and queries are laid out in blocks, every candidate block meets
every query block, and a block pair is scored by one matrix product. No score
is kept. Instead each pass counts scores in bins per query: the first over the
whole range, the next over the bin that holds the k-th highest score, until a
bin is one score wide. A last pass picks what reaches that score; ties go to
the smaller id.

Blocks meet in groups of bounded size, which tasks get by a shuffle: the
vectors are never gathered in one place, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.scratch import stored

CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 512

#: Blocks are dealt into groups; each group of candidates meets each group of queries in one call.
#: There are at least so many groups of candidates, if there are blocks for them, to keep tasks busy.
CANDIDATE_BLOCKS_PER_GROUP = 32
QUERY_BLOCKS_PER_GROUP = 64
LEAST_GROUPS = 64

BITS_PER_PASS = 8
NO_SCORE = -(1 << 62)


def scaled_vectors(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, v)`` with ``v = floor(scale * x)`` per component, as double precision.

    Rows without an id, and those whose vector is null or holds a null or
    non-finite component, are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    found = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~odd)
    return found.select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("v")
    )


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Pack ``(vec_id, v)`` rows into stored matrices of at most ``size`` rows, numbered from 0."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                some = batch.slice(start, size)
                rows = some.column(1).to_pylist()
                width = max(map(len, rows))
                matrix = np.zeros((len(rows), width), "<i8")
                for k, row in enumerate(rows):
                    matrix[k, : len(row)] = row
                most = np.maximum(matrix, ~matrix).max(initial=0)  # ~x is -x - 1
                matrix = matrix.astype("<i2" if most < 1 << 15 else "<i4" if most < 1 << 31 else "<i8")
                row = {"key": key, "ids": some.column(0).to_pylist(), "width": width, "matrix": matrix.tobytes()}
                yield pa.RecordBatch.from_pylist([row], schema)
                key += 1

    schema = pa.schema([("key", pa.int64()), ("ids", pa.list_(pa.int64())), ("width", pa.int32()), ("matrix", pa.binary())])
    packed = stored(vectors.mapInArrow(pack, "key bigint, ids array<bigint>, width int, matrix binary"), name)
    numbered = packed.select("key", (F.row_number().over(Window.orderBy("key")) - 1).alias("block"))
    return stored(packed.join(numbered, "key").drop("key"), name)


def _matrix(block: dict) -> np.ndarray:
    shape = len(block["ids"]), block["width"]
    return np.ndarray(shape, f"<i{len(block['matrix']) // max(1, shape[0] * shape[1]) or 8}", block["matrix"]).astype("<i8")


def _scores(asked: dict, others: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and all scores of a block pair; a vector has no score with itself."""
    queries, candidates = _matrix(asked), _matrix(others)
    width = min(queries.shape[1], candidates.shape[1])  # a shorter vector lacks only zeros
    queries, candidates = queries[:, :width], candidates[:, :width]
    if width * float(abs(queries).max(initial=0)) * float(abs(candidates).max(initial=0)) < 2**53:
        scores = (queries.astype(float) @ candidates.T.astype(float)).astype(np.int64)  # exact, and much faster
    else:
        scores = queries @ candidates.T
    q_ids, c_ids = np.array(asked["ids"]), np.array(others["ids"])
    own = np.flatnonzero(np.isin(q_ids, c_ids))
    if len(own):
        scores[own] = np.where(q_ids[own, None] == c_ids, NO_SCORE, scores[own])
    return q_ids, c_ids, scores


def _bounds(asked: dict) -> tuple[np.ndarray, np.ndarray]:
    """Each query's chosen bin so far and how many of its results lie in that bin."""
    known = {b["query_id"]: (b["bin"], b["wanted"]) for b in asked["bounds"]}
    found = np.array([known.get(i, (0, 0)) for i in asked["ids"]], np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    ``vectors`` is ``(vec_id, v array<bigint>)`` without null ids; ``is_query``
    picks the queries. Rows that share an id have no score with each other; each
    is a candidate, and as queries they get the best of all their scores. Returns ``(query_id, rank, vec_id, score)``, rank from
    1, ties by smaller ``vec_id``; a query with fewer candidates gets them
    all, and an empty table gives no rows.
    """
    candidates = _blocks(vectors, CANDIDATES_PER_BLOCK, "vector-blocks")
    queries = _blocks(vectors.where(is_query), QUERIES_PER_BLOCK, "query-blocks")
    norm = vectors.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()[0] or 0.0
    n_candidates, n_queries = candidates.count(), queries.count()
    groups = max(min(n_candidates, LEAST_GROUPS), -(-n_candidates // CANDIDATE_BLOCKS_PER_GROUP), 1)
    asking = max(1, -(-n_queries // QUERY_BLOCKS_PER_GROUP))

    def meet(bounds: DataFrame, work: Callable[[dict, list[dict]], np.ndarray], schema: str) -> DataFrame:
        """Give ``work`` each query block, with its bounds, and the candidate blocks of each group in turn."""

        def score(asked: pa.Table, others: pa.Table) -> pa.Table:
            blocks = others.to_pylist()
            found = [work(block, blocks) for block in asked.to_pylist()]
            columns = np.concatenate([np.empty((3, 0), np.int64), *found], axis=1)
            return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        names = [column.split()[0] for column in schema.split(", ")]
        by_block = bounds.groupBy("block").agg(F.collect_list(F.struct("query_id", "bin", "wanted")).alias("bounds"))
        asked = queries.join(by_block.hint("merge"), "block").withColumn("asking", F.col("block") % asking)
        asked = asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        others = candidates.withColumn("group", (F.col("block") % groups).cast("int"))
        others = others.withColumn("asking", F.explode(F.sequence(F.lit(0), F.lit(asking - 1))))
        sides = [side.withColumn("asking", F.col("asking").cast("int")).groupBy("asking", "group") for side in (asked, others)]
        return sides[0].cogroup(sides[1]).applyInArrow(score, schema)

    bounds = stored(
        queries.select(F.explode("ids").alias("query_id"), "block").select(
            "query_id", "block", F.lit(0).cast("bigint").alias("bin"), F.lit(k).alias("wanted")
        ),
        "score-bins",
    )
    shift = -(-(int(norm).bit_length() + 1) // BITS_PER_PASS) * BITS_PER_PASS  # no score exceeds the largest square
    first = True
    while shift:
        shift -= BITS_PER_PASS
        counted = meet(bounds, _counter(shift, first), "query_id bigint, bin bigint, n bigint")
        bounds = stored(_refined(counted, bounds), "score-bins")
        first = False
    found = meet(bounds, _reaching, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _counter(shift: int, first: bool) -> Callable[[dict, list[dict]], np.ndarray]:
    """Counts scores in bins of ``2**shift`` inside each query's current bin: rows of query id, bin and number."""

    def count(asked: dict, blocks: list[dict]) -> np.ndarray:
        chosen, wanted = _bounds(asked)
        found = [np.empty((3, 0), np.int64)]
        for others in blocks:
            ids, _, scores = _scores(asked, others)
            inside = scores != NO_SCORE
            if not first:
                inside &= scores >> (shift + BITS_PER_PASS) == chosen[:, None]
            bins = np.where(inside, scores >> shift, NO_SCORE)
            # Bins below a block's own k-th highest score can't hold the k-th of all blocks.
            most = min(int(wanted.max()), bins.shape[1])
            least = np.partition(bins, -most, axis=1)[:, -most]
            at, place = np.nonzero((bins >= least[:, None]) & inside)
            kinds, counts = np.unique(np.stack([ids[at], bins[at, place]]), axis=1, return_counts=True)
            found.append(np.vstack([kinds, counts]))
        return np.concatenate(found, axis=1)

    return count


def _refined(counted: DataFrame, bounds: DataFrame) -> DataFrame:
    """Choose each query's next bin: the one that holds the last of its wanted scores."""
    totals = counted.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
    higher = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    totals = totals.withColumn("above", F.sum("n").over(higher) - F.col("n"))
    wanted = bounds.select("query_id", "block", "wanted")
    reached = totals.join(wanted.hint("merge"), "query_id").where(F.col("above") < F.col("wanted"))
    last = reached.groupBy("query_id", "block").agg(F.min_by(F.struct("bin", "above", "wanted"), "bin").alias("b"))
    return last.select("query_id", "block", "b.bin", (F.col("b.wanted") - F.col("b.above")).cast("int").alias("wanted"))


def _reaching(asked: dict, blocks: list[dict]) -> np.ndarray:
    """Candidates above each query's k-th highest score, and the ties that may be wanted: rows of both ids and score."""
    least, wanted = _bounds(asked)
    found = [np.empty((3, 0), np.int64)]
    for block in blocks:
        ids, others, scores = _scores(asked, block)
        order = np.argsort(others)
        others, scores = others[order], scores[:, order]
        tied = scores == least[:, None]
        tied &= np.cumsum(tied, axis=1) <= wanted[:, None]
        at, place = np.nonzero(((scores > least[:, None]) | tied) & (scores != NO_SCORE) & (wanted > 0)[:, None])
        found.append(np.stack([ids[at], others[place], scores[at, place]]))
    return np.concatenate(found, axis=1)
