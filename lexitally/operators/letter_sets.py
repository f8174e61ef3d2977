"""Counting by letter sets that users request at run time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import letters_valid, lowering_token_array, simple_lower_initial
from lexitally.operators.counts import count_words


def pair_by_letter(counts: DataFrame, pairs: DataFrame, cells: int) -> DataFrame:
    """Join ``counts`` to ``pairs`` on ``letter``, spread over about ``cells`` tasks per letter.

    A join on the letter alone would leave all the work of a letter, and
    with it the whole result for that letter, to one task, and no more than
    26 tasks in all. Instead every letter's join is split into a grid of
    ``a x b`` cells: each word goes to one of ``a`` word groups (by a hash of
    the word) and is copied to each of ``b`` set groups; each set's letter
    row goes to one of ``b`` set groups (by a hash of the set) and is copied
    to each of ``a`` word groups. Every (word, set) pair meets in exactly one
    cell. The copies cost ``b`` times the words and ``a`` times the pairs.
    """
    a = b = max(1, math.isqrt(max(cells, 1)))
    left = counts.select(
        "*",
        F.pmod(F.xxhash64("word"), F.lit(a)).cast("int").alias("_a"),
        F.explode(F.sequence(F.lit(0), F.lit(b - 1))).alias("_b"),
    )
    right = pairs.select(
        "*",
        F.pmod(F.xxhash64("set_id"), F.lit(b)).cast("int").alias("_b"),
        F.explode(F.sequence(F.lit(0), F.lit(a - 1))).alias("_a"),
    )
    return left.join(right, ["letter", "_a", "_b"]).drop("_a", "_b")


def _shuffle_partitions(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return int(value) if str(value).isdigit() else 200


def check_letter_sets(sets: DataFrame, letters_col: str = "letters") -> DataFrame:
    """``(set_id, valid)`` for every requested set.

    A set is valid when it is non-null, non-empty, made only of a to z and has
    no letter twice; order does not matter.
    """
    return sets.select("set_id", letters_valid(letters_col).alias("valid"))


def set_letters(sets: DataFrame, letters_col: str = "letters") -> DataFrame:
    """``(set_id, bucket, letter)`` for every letter of every valid set.

    Invalid sets are dropped here, before any count uses them.
    """
    valid = sets.where(letters_valid(letters_col))
    return valid.select(
        "set_id", F.posexplode(F.split(F.col(letters_col), "")).alias("bucket", "letter")
    ).select("set_id", F.col("bucket").cast("int").alias("bucket"), "letter")


def counts_by_letter_set(
    df: DataFrame, text_col: Column | str, sets: DataFrame, letters_col: str = "letters"
) -> DataFrame:
    """Kept-word counts for every valid set: ``(set_id, bucket, word, cnt)``.

    A token is kept for a set when the one-to-one lower case of its first
    character is one of the set's letters; ``bucket`` is that letter's
    position in the set. Words are counted once, over the tokens whose
    initial lowers to a letter some valid set uses (at most the 26 letters a
    to z), which the tokenizing regex picks out so that no other token
    becomes a row. Only the counted vocabulary is joined to the table of set
    letters, over a grid of cells (``pair_by_letter``) so that no letter is
    left to one task.
    """
    pairs = set_letters(sets, letters_col)
    used = "".join(sorted(pairs.agg(F.collect_set("letter")).first()[0]))
    if used:
        words = df.select(F.explode(lowering_token_array(text_col, used)).alias("word"))
    else:
        words = df.select(F.lit(None).cast("string").alias("word")).where(F.lit(False))
    counts = count_words(words).withColumn("letter", simple_lower_initial("word"))
    joined = pair_by_letter(counts, pairs, max(1, _shuffle_partitions(df) // max(len(used), 1)))
    return joined.select("set_id", "bucket", "word", "cnt")
