"""Centroid clustering in whole numbers, with inner products kept up to date from round to round.

Every vector carries its exact inner product with each centroid. When a
centroid moves, only its components that changed are multiplied and added to
these products, so late rounds, in which few components change, cost little.
Integers make the result the same however the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.scratch import stored

#: Components may be this large at most, so that squared distances of 64 components fit 64 bits.
LARGEST_COMPONENT = 1 << 27

STATE = "vec_id bigint, v array<int>, products array<bigint>, cluster int, distance bigint"


def whole_vectors(vectors: DataFrame, scale: int, dims: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, v)`` with ``v = floor(scale * x)`` per component, as double precision.

    Rows whose vector is null, has not exactly ``dims`` components or holds a
    null or non-finite one are left out. A component too large for exact
    distances raises an error rather than giving wrong ones.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))

    def whole(x):
        scaled = F.floor(x * scale)
        return F.when(F.abs(x * scale) < LARGEST_COMPONENT, scaled.cast("int")).otherwise(
            F.raise_error(F.lit("a vector component is too large to cluster exactly")).cast("int")
        )

    kept = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) == dims) & sound)
    return kept.select(F.col(id_col).cast("bigint").alias("vec_id"), F.transform(vector, whole).alias("v"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 together with ``seed``; fewer if there are fewer.

    Vectors without an id start no centroid.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.where(F.col("vec_id").isNotNull()).select("v", drawn.alias("drawn")).orderBy("drawn", "v").limit(k)
    return np.array([row["v"] for row in rows.collect()], np.int64)


def _rows_of(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists_of(rows: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel(), kind))


def _moved(state: DataFrame, before: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """Bring all inner products up to date and put each vector to its nearest centroid (ties: the first)."""
    k, dims = centroids.shape
    changes = centroids - before
    changed = [np.flatnonzero(change) for change in changes]
    lengths = (centroids * centroids).sum(1)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _rows_of(batch.column("v"), dims).astype(np.int64)
            products = _rows_of(batch.column("products"), k).copy()
            for number, places in enumerate(changed):
                if len(places):
                    products[:, number] += vectors[:, places] @ changes[number, places]
            distances = lengths - 2 * products
            cluster = distances.argmin(1)
            nearest = distances[np.arange(len(distances)), cluster] + (vectors * vectors).sum(1)
            columns = [_lists_of(products, pa.int64()), pa.array(cluster, pa.int32()), pa.array(nearest, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v"), *columns], batch.schema.names)

    return state.mapInArrow(move, STATE)


def _sums(state: DataFrame, k: int, dims: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Exact component sums, sizes and summed distances of the clusters: ``k`` rows, whatever the input."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, cluster = _rows_of(batch.column("v"), dims), batch.column("cluster").to_numpy()
            distance = batch.column("distance").to_numpy()
            for number in np.unique(cluster):
                some = cluster == number
                high, low = divmod(distance[some], 1 << 32)  # whole distances may add up to more than 64 bits hold
                inertia = str((int(high.sum()) << 32) + int(low.sum()))
                row = {"cluster": number, "size": some.sum(), "sums": vectors[some].sum(0, dtype=np.int64), "inertia": inertia}
                yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("cluster", pa.int32()), ("size", pa.int64()), ("sums", pa.list_(pa.int64())), ("inertia", pa.string())])
    parts = state.select("v", "cluster", "distance").mapInArrow(add, "cluster int, size bigint, sums array<bigint>, inertia string")
    total = [F.sum(F.col("sums")[place].cast("decimal(38,0)")) for place in range(dims)]
    inertia = F.sum(F.col("inertia").cast("decimal(38,0)"))
    rows = parts.groupBy("cluster").agg(F.sum("size").alias("size"), inertia.alias("inertia"), F.array(*total).alias("sums"))
    sizes, inertias, sums = np.zeros(k, np.int64), [0] * k, np.zeros((k, dims), object)
    for row in rows.collect():
        sizes[row["cluster"]], inertias[row["cluster"]] = row["size"], int(row["inertia"])
        sums[row["cluster"]] = [int(x) for x in row["sums"]]
    return sums, sizes, inertias


def cluster_vectors(vectors: DataFrame, dims: int, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Put whole-number vectors (see ``whole_vectors``) into ``k`` clusters by ``rounds`` of averaging.

    Returns ``(vec_id, cluster, distance, centroid, cluster_inertia, inertia)``
    with a row for every input row, repeated and null ids included: the
    nearest centroid by squared distance (ties: the smaller number), that
    distance, the centroid's components, and the distances summed over the
    cluster and over all. A centroid is the floored mean of its vectors; one
    that loses them all stays where it is. An empty table gives no rows.

    The vectors with their products are persisted on the executors (in memory,
    beyond it on disk). A lost executor's share is worked out again from the
    input and the centroids so far, without a shuffle. Only sums per cluster
    reach the driver.
    """
    centroids = first_centroids(vectors, k, seed)
    schema = "vec_id bigint, cluster int, distance bigint, centroid array<bigint>, cluster_inertia bigint, inertia bigint"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema)
    k, before = len(centroids), np.zeros_like(centroids)
    none = [F.array_repeat(F.lit(0).cast("bigint"), k).alias("products"), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")]
    state, held = vectors.select("vec_id", "v", *none), None
    for number in range(rounds + 1):
        state = _moved(state, before, centroids).persist(StorageLevel.MEMORY_AND_DISK)
        sums, sizes, inertias = _sums(state, k, dims)
        if held is not None:
            held.unpersist()
        held, before = state, centroids
        if number < rounds:
            means = [sums[c] // int(sizes[c]) if sizes[c] else centroids[c] for c in range(k)]
            centroids = np.array(means, np.int64)
    found = stored(state.select("vec_id", "cluster", "distance"), "clusters")
    state.unpersist()

    def of_cluster(values: list) -> Column:
        return F.element_at(F.array(*values), F.col("cluster") + 1)

    return found.select(
        "*",
        of_cluster([F.array(*[F.lit(int(x)).cast("bigint") for x in centroid]) for centroid in centroids]).alias("centroid"),
        of_cluster([F.lit(inertia).cast("bigint") for inertia in inertias]).alias("cluster_inertia"),
        F.lit(sum(inertias)).cast("bigint").alias("inertia"),
    )
