"""The most frequent words of an endless stream, in memory of fixed size.

A summary holds at most a fixed number of words with counts. To add a
micro-batch, its counts are added to the summary's; then the largest count that no
longer has room is taken off all others, and what is left without a count goes.
Each count so falls short of the true one by at most the number of all words
divided by the size of the summary, whatever the order of the stream.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexitally.operators.counts import count_words
from lexitally.sources.files import plain_name

#: Words in a summary: counts are short by 1 in 50,000 words at most.
SUMMARY_WORDS = 50_000

SUMMARY = "word string, cnt bigint, total bigint"


def read_summary(spark: SparkSession, summaries: str, before: int | None = None) -> DataFrame:
    """The latest summary, or the latest one before a micro-batch: ``(word, cnt, total)``, empty before the first.

    ``total`` is the number of all words so far. A micro-batch replayed after a restart has written the
    same rows again, which count once.
    """
    try:
        stored = spark.read.parquet(plain_name(summaries))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], SUMMARY)
        raise
    stored = stored if before is None else stored.where(F.col("epoch") < before)
    last = stored.select(F.max("epoch")).first()[0]
    return stored.where(F.col("epoch") == last).select("word", "cnt", "total").distinct()


def added(summary: DataFrame, words: DataFrame, size: int) -> DataFrame:
    """The summary with more ``(word)`` rows taken in. No more than ``size`` counts reach the driver."""
    fresh = count_words(words)
    old, new = summary.select(F.coalesce(F.max("total"), F.lit(0))).scalar(), fresh.select(F.coalesce(F.sum("cnt"), F.lit(0))).scalar()
    both = summary.select("word", "cnt").unionByName(fresh).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    largest = both.orderBy(F.desc("cnt")).limit(size + 1)
    excess = largest.select(F.when(F.count("*") > size, F.min("cnt")).otherwise(F.lit(0))).scalar()
    left = largest.select("word", (F.col("cnt") - excess).alias("cnt"), (old + new).alias("total"))
    return left.where("cnt > 0")


def run_frequent_words(words: DataFrame, summaries: str, checkpoint: str, size: int = SUMMARY_WORDS) -> StreamingQuery:
    """Start summing up a stream of ``(word)`` rows until what has arrived is read; one summary is written per micro-batch.

    Each starts from the one before it, so a restart neither loses nor repeats rows. Earlier ones are no longer needed.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        summary = read_summary(batch.sparkSession, summaries, before=epoch)
        added(summary, batch, size).write.mode("append").parquet(f"{summaries}/epoch={epoch}")

    writer = words.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def frequent_words(summary: DataFrame, share: float) -> DataFrame:
    """``(word, cnt)``: the words whose count in the summary is at least ``share`` of all words."""
    return summary.where(F.col("cnt") >= share * F.col("total")).select("word", F.col("cnt").cast("double").alias("cnt"))
