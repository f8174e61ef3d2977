"""Running totals held in Spark's streaming state, with the totals that each micro-batch changed.

A streaming aggregation keeps one total per key in the state store (saved
with every checkpoint, so a restart resumes with it). In update mode each
micro-batch emits only the keys whose totals changed; the sink appends them
to ``changes/epoch=<id>``. A micro-batch replayed after a restart has the
same input and the same starting state, so it appends the same rows again,
which changes no total. The current total of a key is its row of the highest epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexitally.sources.files import plain_name


def run_running_totals(
    stream: DataFrame,
    keys: Sequence[str],
    changes: str,
    checkpoint: str,
    value: Column | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``cnt`` per ``keys`` current: the row count, or the sum of ``value``.

    Changed totals of every micro-batch are appended to ``changes/epoch=<id>``.
    """
    total = F.count(F.lit(1)) if value is None else F.sum(value)
    totals = stream.groupBy(*keys).agg(total.alias("cnt"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").parquet(f"{changes}/epoch={epoch_id}")

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_totals(spark: SparkSession, changes: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The latest total of every key: ``(keys..., cnt)``.

    ``schema`` describes these columns for a stream with no rows yet.
    """
    try:
        log = spark.read.parquet(plain_name(changes))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return log.groupBy(*keys).agg(F.max_by("cnt", "epoch").alias("cnt"))
