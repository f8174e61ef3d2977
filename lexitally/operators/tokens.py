"""Turning text into token rows and classifying them by initial letter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import (
    DEFAULT_LETTERS,
    bucket_of,
    has_initial,
    kept_token_array,
    token_array,
)

Cols = Sequence[Column | str]


def tokenize(df: DataFrame, text_col: Column | str, keep: Cols = ()) -> DataFrame:
    """One row per whitespace token of ``text_col``: ``(keep..., word)``.

    Tokens keep their case and punctuation. Null, empty and blank texts give
    no rows.
    """
    return df.select(*keep, F.explode(token_array(text_col)).alias("word"))


def filter_initial(
    df: DataFrame, letters: str = DEFAULT_LETTERS, word_col: str = "word"
) -> DataFrame:
    """Keep rows whose word starts with one of ``letters``, in either case."""
    return df.where(has_initial(word_col, letters))


def kept_tokens(
    df: DataFrame,
    text_col: Column | str,
    keep: Cols = (),
    letters: str = DEFAULT_LETTERS,
) -> DataFrame:
    """``tokenize`` followed by ``filter_initial``, fused into one regex scan.

    Only kept tokens are generated, so the rows that never count are never
    built; the result equals ``filter_initial(tokenize(df, text_col, keep))``.
    """
    return df.select(*keep, F.explode(kept_token_array(text_col, letters)).alias("word"))


def assign_bucket(
    df: DataFrame, letters: str = DEFAULT_LETTERS, word_col: str = "word"
) -> DataFrame:
    """Add ``bucket``: the position of the word's initial in ``letters``, from 0.

    Words whose first character is not one of the letters (in ASCII, either
    case) and null words get a null bucket.
    """
    return df.withColumn("bucket", bucket_of(word_col, letters))
