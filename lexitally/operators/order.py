"""Ordering counts within their initial-letter bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sort_buckets(counts: DataFrame, range_partitions: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Physically order ``(bucket, word, ...)`` rows within each bucket by word.

    String order in Spark is the order of UTF-8 bytes, so ``Never`` precedes
    ``never``. By default each bucket ends up in one partition, as a
    one-file-per-bucket writer needs; with ``range_partitions`` the rows are
    range-partitioned on ``(bucket, word)`` so that partitions in order hold
    consecutive runs of each bucket. ``by`` names columns above the bucket.
    """
    if range_partitions is None:
        placed = counts.repartition(*by, "bucket")
    else:
        placed = counts.repartitionByRange(range_partitions, *by, "bucket", "word")
    return placed.sortWithinPartitions(*by, "bucket", "word")


_INDEX_BITS = 33


def rank_in_bucket(counts: DataFrame, range_partitions: int | None = None) -> DataFrame:
    """Add ``pos``: the word's rank within its bucket by UTF-8 bytes, from 1.

    A window over ``bucket`` alone would leave each bucket, and the largest
    one may hold most words, to a single task. Instead the rows are
    range-partitioned on ``(bucket, word)`` and sorted, each row takes its
    index within its partition, and a small table of per-partition, per-bucket
    row counts (at most partitions x buckets rows) gives every partition the
    number of rows of the same bucket before it. The ranged table is
    checkpointed so that both uses see the same partitioning.
    """
    spark = counts.sparkSession
    n = range_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        counts.repartitionByRange(n, "bucket", "word")
        .sortWithinPartitions("bucket", "word")
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row", _INDEX_BITS))
        .withColumn("_idx", F.col("_row") - F.shiftleft("_part", _INDEX_BITS))
        .checkpoint(eager=True)
    )
    runs = ranged.groupBy("_part", "bucket").agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("bucket").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        "_part", "bucket", "_first", "_before"
    )
    joined = ranged.join(F.broadcast(offsets), ["_part", "bucket"])
    pos = (F.col("_idx") - F.col("_first") + F.col("_before") + 1).cast("int")
    return joined.withColumn("pos", pos).drop("_row", "_part", "_idx", "_first", "_before")
