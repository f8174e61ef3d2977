"""Folding stored partial count batches into totals.

Counting runs store their partial counts as batches of ``(batch_id, shard,
word, cnt, written_at)`` rows. A run restarted after a failure may write a
batch again with a later ``written_at``; only the latest write of each batch
counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_writes(batches: DataFrame) -> DataFrame:
    """``(batch_id, written_at)`` of the latest write of every batch.

    One row per batch: a partial aggregate per task, then one exchange on
    ``batch_id``. The result is as small as the number of batches, so Spark's
    adaptive execution broadcasts it to the join below once its measured size
    is under the broadcast threshold, and shuffles otherwise.
    """
    return batches.groupBy("batch_id").agg(F.max("written_at").alias("written_at"))


def latest_rows(batches: DataFrame) -> DataFrame:
    """The valid rows of each batch's latest write, as they are.

    Rows with a null word or count are dropped; the latest writes are kept by
    a semi-join against ``latest_writes``, which Spark applies to the rows as
    they are scanned.
    """
    valid = batches.where(F.col("word").isNotNull() & F.col("cnt").isNotNull())
    return valid.join(latest_writes(batches), ["batch_id", "written_at"], "left_semi")


def counted_rows(batches: DataFrame, keys: Sequence[str] = ("word",)) -> DataFrame:
    """Valid rows of each batch's latest write, pre-summed per batch and ``keys``.

    Repeated rows of one write are summed, so there is one row per batch,
    write and key: ``(batch_id, written_at, keys..., cnt)``.
    """
    rows = latest_rows(batches)
    return rows.groupBy("batch_id", "written_at", *keys).agg(F.sum("cnt").alias("cnt"))


def fold_batches(batches: DataFrame) -> DataFrame:
    """Word totals over stored batches: ``(word, cnt, batches)``.

    ``batches`` is the number of distinct batches that contribute to a word.
    A batch written twice counts once. Counting distinct batches needs the
    rows grouped by batch and word first; ``word_totals`` gives the sums
    alone with one shuffle fewer.
    """
    rows = counted_rows(batches)
    return rows.groupBy("word").agg(
        F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("batches")
    )


def word_totals(batches: DataFrame) -> DataFrame:
    """Word totals over stored batches: ``(word, cnt)``, a batch written twice once."""
    return latest_rows(batches).groupBy("word").agg(F.sum("cnt").alias("cnt"))


def shard_totals(batches: DataFrame) -> DataFrame:
    """Word totals per shard over stored batches: ``(shard, word, cnt)``."""
    return latest_rows(batches).groupBy("shard", "word").agg(F.sum("cnt").alias("cnt"))
