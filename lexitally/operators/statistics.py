"""Statistics of word use: words that belong together, changes over time, likely misspellings."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.operators.search import neighbours
from lexitally.sources.tables import fresh_folder


def log_likelihood(*cells: tuple[Column, Column]) -> Column:
    """How far counts are from expected ones: ``2 * sum(o * ln(o / e))`` over pairs ``(o, e)``; a count of 0 adds 0."""
    return 2 * reduce(add, [F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells])


def associated_pairs(words: DataFrame, words_col: str, least_score: float) -> DataFrame:
    """Neighbouring words that stand together more often than chance: ``(left_word, right_word, cnt, score)``.

    ``words_col`` holds an array of words per row. Pairs are counted and
    written once, so the sums and joins read one row per distinct pair.
    """
    counted, path = neighbours(words, words_col, []).where("next_word is not null"), fresh_folder(words.sparkSession, "word-pairs")
    counted = counted.groupBy(F.col("word").alias("left_word"), F.col("next_word").alias("right_word"))
    counted.agg(F.count("*").alias("cnt")).write.parquet(path)
    pairs = words.sparkSession.read.parquet(path)
    left = pairs.groupBy("left_word").agg(F.sum("cnt").alias("r"))
    right = pairs.groupBy("right_word").agg(F.sum("cnt").alias("c"))
    total = pairs.select(F.coalesce(F.sum("cnt"), F.lit(0))).scalar().cast("double")
    found = pairs.join(left, "left_word").join(right, "right_word").withColumn("n", total)
    cnt, r, c, n = (F.col(name).cast("double") for name in ("cnt", "r", "c", "n"))
    score = log_likelihood(
        (cnt, r * c / n), (r - cnt, r * (n - c) / n), (c - cnt, (n - r) * c / n), (n - r - c + cnt, (n - r) * (n - c) / n)
    )
    found = found.where(cnt * n > r * c).withColumn("score", score).where(F.col("score") >= least_score)
    return found.select("left_word", "right_word", "cnt", "score")


def daily_jumps(counts: DataFrame, least_score: float) -> DataFrame:
    """Words whose share of a day's words differs from the day before: ``(day, word, previous, cnt, score)``.

    ``counts`` are ``(day, word, cnt)``, one row each. Days without a day before them are left out. Each
    count is set beside the next day's by one aggregation, without joining the words of two days.
    """
    zero, next_day = F.lit(0).cast("bigint"), F.date_add("day", 1).alias("day")
    both = counts.select("day", "word", "cnt", zero.alias("previous"))
    both = both.unionByName(counts.select(next_day, "word", zero.alias("cnt"), F.col("cnt").alias("previous")))
    both = both.groupBy("day", "word").agg(F.sum("cnt").alias("cnt"), F.sum("previous").alias("previous"))
    totals = counts.groupBy("day").agg(F.sum("cnt").alias("all_now"))
    before = totals.select(next_day, F.col("all_now").alias("all_before"))
    found = both.join(totals.join(before, "day"), "day")
    a, b, all_a, all_b = (F.col(name).cast("double") for name in ("cnt", "previous", "all_now", "all_before"))
    share = (a + b) / (all_a + all_b)
    score = log_likelihood((a, all_a * share), (b, all_b * share), (all_a - a, all_a * (1 - share)), (all_b - b, all_b * (1 - share)))
    return found.select("day", "word", "previous", "cnt", score.alias("score")).where(F.col("score") >= least_score)


def one_slip_apart(word: Column, other: Column) -> Column:
    """Whether one letter inserted, removed or replaced, or two neighbours swapped, turns one word into the other."""
    places = F.sequence(F.lit(1), F.greatest(F.length(word) - 1, F.lit(1)))

    def swapped(i: Column) -> Column:
        return F.concat(word.substr(F.lit(1), i - 1), word.substr(i + 1, F.lit(1)), word.substr(i, F.lit(1)), word.substr(i + 2, F.length(word)))

    swap = (F.length(word) == F.length(other)) & (F.length(word) > 1) & F.exists(places, lambda i: swapped(i) == other)
    return (word != other) & ((F.levenshtein(word, other) == 1) | swap)


def likely_misspellings(counts: DataFrame, least_letters: int = 4, times: int = 100) -> DataFrame:
    """Words one slip away from a far more frequent one: ``(word, cnt, suggestion, suggestion_cnt)``.

    ``counts`` are ``(word, cnt)``. A suggestion is at least ``times`` as frequent; the most frequent one is
    given (ties: the first in order). Words one slip apart have a form in common, the word itself or with one letter left out, so
    only words that share a form are compared.
    """

    def forms(word: Column) -> Column:
        left_out = F.transform(
            F.sequence(F.lit(1), F.length(word)),
            lambda i: F.xxhash64(F.concat(word.substr(F.lit(1), i - 1), word.substr(i + 1, F.length(word)))),
        )
        return F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(word)), left_out)))

    most = counts.select(F.coalesce(F.max("cnt"), F.lit(0))).scalar()
    rare = counts.where((F.length("word") >= least_letters) & (F.col("cnt") * times <= most))
    rare = rare.select("word", "cnt", forms(F.col("word")).alias("form"))
    known = counts.where(F.col("cnt") >= times)
    known = known.select(F.col("word").alias("suggestion"), F.col("cnt").alias("suggestion_cnt"), forms(F.col("word")).alias("form"))
    found = rare.join(known, "form").where(F.col("suggestion_cnt") >= F.col("cnt") * times)
    found = found.where(one_slip_apart(F.col("word"), F.col("suggestion")))
    best = F.min(F.struct((-F.col("suggestion_cnt")).alias("less"), "suggestion")).alias("best")
    return found.groupBy("word", "cnt").agg(best).select(
        "word", "cnt", F.col("best.suggestion").alias("suggestion"), (-F.col("best.less")).alias("suggestion_cnt")
    )


def daily_word_summaries(words: DataFrame) -> DataFrame:
    """One row per day, ``(day, words)``, for ``(day, word)`` rows: how many words it uses by the day of their last use before.

    ``words`` lists ``(previous, n)``, ``previous`` being null for words not used before. These numbers suffice
    to count the distinct words of any range of days, and take no more room however many words there are.
    """
    used = words.select("day", "word").distinct()
    used = used.select("day", F.lag("day").over(Window.partitionBy("word").orderBy("day")).alias("previous"))
    counted = used.groupBy("day", "previous").agg(F.count("*").alias("n"))
    return counted.groupBy("day").agg(F.collect_list(F.struct("previous", "n")).alias("words"))


def distinct_words_between(summaries: DataFrame) -> DataFrame:
    """``(first_day, last_day, distinct_words)`` for every two days of ``daily_word_summaries``, exactly.

    A word of a range counts on the first of its days there, when its last use was before the range. Everything
    here has at most a row per pair of days; the list of days passes through the driver.
    """
    days = [row["day"] for row in summaries.select("day").orderBy("day").collect()]
    if not days:
        return summaries.sparkSession.createDataFrame([], "first_day date, last_day date, distinct_words double")
    known = F.array(*[F.lit(day) for day in days])
    # A word last used on the n-th day is new to ranges that start on the day after it or later.
    start = F.coalesce(F.get(known, F.array_position(known, F.col("previous")).cast("int")), F.lit(days[0]))
    new = summaries.select("day", F.inline("words")).select("day", start.alias("first_day"), "n")
    first_days = F.explode(F.filter(known, lambda first: first <= F.col("day"))).alias("first_day")
    grid = summaries.select("day", first_days, F.lit(0).cast("bigint").alias("n"))
    new = new.unionByName(grid).groupBy("day", "first_day").agg(F.sum("n").alias("n"))
    new = new.withColumn("n", F.sum("n").over(Window.partitionBy("day").orderBy("first_day")))
    total = F.sum("n").over(Window.partitionBy("first_day").orderBy("day")).cast("double")
    return new.select("first_day", F.col("day").alias("last_day"), total.alias("distinct_words"))
