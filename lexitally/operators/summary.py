"""Per-bucket summaries of kept words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import DEFAULT_LETTERS
from lexitally.operators.tokens import assign_bucket, kept_tokens


def bucket_summary(counts: DataFrame) -> DataFrame:
    """``(bucket, words, tokens)`` from ``(bucket, word, cnt)`` counts.

    ``words`` is the number of distinct words in the bucket, ``tokens`` the
    sum of their counts. The input is already one row per word, so this is a
    second, tiny aggregation over at most one row per bucket and task.
    """
    return counts.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("words"), F.sum("cnt").alias("tokens")
    )


def approx_distinct_words(
    df: DataFrame,
    text_col: Column | str,
    letters: str = DEFAULT_LETTERS,
    relative_error: float = 0.01,
) -> DataFrame:
    """Estimated distinct kept words per bucket: ``(bucket, distinct_words)``.

    A HyperLogLog++ sketch per bucket is built inside every task and only the
    sketches are shuffled, so the cost does not grow with the vocabulary and
    no exact distinct set is ever gathered. ``relative_error`` is the
    sketch's relative standard deviation.
    """
    tokens = assign_bucket(kept_tokens(df, text_col, letters=letters), letters)
    return tokens.groupBy("bucket").agg(
        F.approx_count_distinct("word", rsd=relative_error).cast("double").alias("distinct_words")
    )
