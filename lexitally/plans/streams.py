"""Streaming queries: running totals over tables read as streams, and an inbox.

Each function runs its stream until everything that has arrived is processed
(an available-now trigger), then returns the totals as a DataFrame. Run
again with the same ``work`` folder, a function resumes from its checkpoint
and only adds what arrived since.

The table streams keep their totals in Spark's streaming state and write the
totals each micro-batch changed (``lexitally.streaming.running``). The inbox
merges every micro-batch into a stored totals table per word
(``lexitally.streaming.totals``), which is the table users read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import DEFAULT_LETTERS
from lexitally.operators.batches import word_totals
from lexitally.operators.tokens import assign_bucket, kept_tokens, tokenize
from lexitally.plans import duckdb_sql as q
from lexitally.sources.tables import fresh_folder
from lexitally.sources.totals import read_totals
from lexitally.streaming.frequent import frequent_words, read_summary, run_frequent_words
from lexitally.streaming.running import current_totals, run_running_totals
from lexitally.streaming.totals import (
    kept_word_partial,
    run_into_totals,
    stream_folder_lines,
    stream_table,
)

_WORD_TOTALS = "word string, cnt bigint"


def _totals_or_empty(spark: SparkSession, table: str, schema: str) -> DataFrame:
    totals = read_totals(spark, table)
    return totals if totals is not None else spark.createDataFrame([], schema)


def streamed_line_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running kept-word counts over ``text_lines`` read as a stream.

    The totals live in the stream's state; every micro-batch logs the totals
    it changed. Returns ``(bucket, word, cnt)`` after all arrived rows.
    """
    work = work or fresh_folder(spark, "line-stream")
    tokens = kept_tokens(stream_table(spark, root, "text_lines"), "line")
    query = run_running_totals(tokens, ["word"], f"{work}/changes", f"{work}/checkpoint")
    query.awaitTermination()
    totals = current_totals(spark, f"{work}/changes", ["word"], _WORD_TOTALS)
    return assign_bucket(totals).select("bucket", "word", "cnt")


def streamed_record_source_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running kept-word counts per sending system over ``text_records`` as a stream.

    Returns ``(source, word, cnt)``.
    """
    work = work or fresh_folder(spark, "record-stream")
    tokens = kept_tokens(stream_table(spark, root, "text_records"), "text", keep=["source"])
    keys = ["source", "word"]
    query = run_running_totals(tokens, keys, f"{work}/changes", f"{work}/checkpoint")
    query.awaitTermination()
    return current_totals(spark, f"{work}/changes", keys, "source string, word string, cnt bigint")


HOURLY_COUNTS_SQL = (
    "WITH records AS (SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', created_at)) AS h, timezone('UTC', received_at) AS r, text "
    "FROM text_records), "
    f"kept AS ({q.kept('(SELECT h, coalesce(r > h + INTERVAL 25 HOUR, false) AS is_late, text FROM records)', 'text', 'h', 'is_late')}) "
    "SELECT h AS hour, word, count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late FROM kept GROUP BY h, word"
)

_MICROS_PER_HOUR = 3_600_000_000


def streamed_hourly_counts(spark: SparkSession, root: str, work: str | None = None, late_hours: int = 24) -> DataFrame:
    """Kept words per UTC hour of writing while records arrive: ``(hour, word, on_time, late)``.

    Words of records received more than ``late_hours`` after the end of their
    hour are counted apart. Late ones are never dropped, so the stream has no
    watermark; its state grows with the hours and words seen. Records without
    a time of writing form the group with a null hour, all on time.
    """
    work = work or fresh_folder(spark, "hourly-stream")
    written, received = F.unix_micros("created_at"), F.unix_micros("received_at")
    hour = written - F.pmod(written, F.lit(_MICROS_PER_HOUR))
    late = F.coalesce(received > hour + (late_hours + 1) * _MICROS_PER_HOUR, F.lit(False))
    records = stream_table(spark, root, "text_records")
    tokens = kept_tokens(records, "text", keep=[F.timestamp_micros(hour).alias("hour"), late.alias("is_late")])
    keys = ["hour", "is_late", "word"]
    run_running_totals(tokens, keys, f"{work}/changes", f"{work}/checkpoint").awaitTermination()
    totals = current_totals(spark, f"{work}/changes", keys, "hour timestamp, is_late boolean, word string, cnt bigint")
    sides = [F.sum(F.when(F.col("is_late") == flag, F.col("cnt")).otherwise(0)).alias(name) for name, flag in (("on_time", False), ("late", True))]
    return totals.groupBy("hour", "word").agg(*sides)


def streamed_batch_totals(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Word totals over ``count_batches`` read as a stream: ``(word, cnt)``.

    The state keeps sums per batch write and word, since rows of one write
    may arrive in different micro-batches and a later write of a batch
    replaces the earlier one; the totals fold them with each batch counted
    once. Rows with a null word or count are kept in the state so that the
    latest write of every batch is known, and ignored by the fold.
    """
    work = work or fresh_folder(spark, "batch-stream")
    rows = stream_table(spark, root, "count_batches").select("batch_id", "written_at", "word", "cnt")
    keys = ["batch_id", "written_at", "word"]
    query = run_running_totals(rows, keys, f"{work}/changes", f"{work}/checkpoint", value=F.col("cnt"))
    query.awaitTermination()
    schema = "batch_id bigint, written_at timestamp, word string, cnt bigint"
    stored = current_totals(spark, f"{work}/changes", keys, schema)
    return word_totals(stored)


def streamed_frequent_words(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Words that make up about a thousandth or more of ``text_lines``, read as a stream: ``(word, cnt)``.

    All words with a share of at least 0.1 percent are there and none below
    0.09. Counts are short by less than 3 percent. State has a fixed size.
    """
    work = work or fresh_folder(spark, "frequent-words")
    words = tokenize(stream_table(spark, root, "text_lines"), "line")
    query = run_frequent_words(words, f"{work}/summaries", f"{work}/checkpoint")
    query.awaitTermination()
    return frequent_words(read_summary(spark, f"{work}/summaries"), 0.00095)


def inbox_totals(
    spark: SparkSession,
    folder: str,
    work: str,
    letters: str = DEFAULT_LETTERS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the kept-word totals of an inbox folder up to date: ``(bucket, word, cnt)``.

    New files directly in ``folder`` are read once each, by the text-file
    rules, and their counts are merged into the totals table under ``work``.
    Call it whenever files may have arrived; progress is kept in ``work``.
    """
    stream = stream_folder_lines(spark, folder, max_files_per_trigger)
    partial = kept_word_partial("line", letters=letters)
    query = run_into_totals(stream, partial, ["word"], f"{work}/totals", f"{work}/checkpoint")
    query.awaitTermination()
    totals = _totals_or_empty(spark, f"{work}/totals", _WORD_TOTALS)
    return assign_bucket(totals, letters).select("bucket", "word", "cnt")
