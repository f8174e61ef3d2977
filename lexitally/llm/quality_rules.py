"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Each rule rejects a document when one of its measures, such as the share of
capital letters, is above a cutoff. A cutoff is allowed for a group of
documents (a language, say) only if labelled documents show, at a stated
confidence, that it rejects no more than a stated share of the group's good
documents. The bound is exact for any number of labels; too few of them allow no cutoff.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"

#: Documents with fewer words, or with a larger percentage of words in repeated 3-word windows, always fail.
LEAST_WORDS, MOST_REPEATED = 50, 50

#: The rules' measures, each a share from 0 to 1.
MEASURES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "repeated words": "try_divide(n_repeat_words, n_words)",
    "repeated lines": "try_divide(n_dup_lines, n_lines)",
}

#: Cutoffs tried for each rule: 1/LEVELS, 2/LEVELS and so on.
LEVELS = 100

#: Of a group's good documents all rules together reject this share at most, with this chance of being wrong in any group.
MOST_LOST, DOUBT = 0.05, 0.05


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by counts: words, their characters, symbols, capitals, lines and repetitions.

    ``n_dup_lines`` are lines with a word that equal an earlier one;
    ``n_repeat_words`` are words in 3-word windows found twice or more in the
    text. A null text counts as empty. All rows and other columns stay; columns named like the
    counts are replaced. Everything is worked out in the row itself.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words"]
    rows = docs.withColumn(text_col, F.coalesce(text_col, F.lit(""))).drop(*counts)
    text, others = F.col(text_col), [F.col(f"`{c}`") for c in rows.columns if c != text_col]

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    rows = rows.select(
        *others,
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
        (F.length(text) - without(r"[#*$%&|<>]+")).alias("n_symbols"),
        without(r"\P{Lu}+").alias("n_capitals"),
        lines.alias("_lines"),
    )
    # Arrays that a function reads for each element are columns of their own, so that they are made once.
    words, places = F.col("_words"), F.sequence(F.lit(0), F.greatest(F.size("_words") - 3, F.lit(0)))
    window = F.transform(places, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    rows = rows.select(
        *others,
        "n_symbols",
        "n_capitals",
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        F.size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        window.alias("_windows"),
    )
    windows = F.col("_windows")
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
    rows = rows.withColumn("_placed", F.when(some_repeat, placed)).drop("_windows")
    placed = F.col("_placed")

    def repeats(window: Column, at: Column) -> Column:
        return F.coalesce(window["h"] == F.get(placed, at - 1)["h"], F.lit(False)) | F.coalesce(
            window["h"] == F.get(placed, at + 1)["h"], F.lit(False)
        )

    starts = F.sort_array(F.transform(F.filter(placed, repeats), lambda window: window["i"]))
    none = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))

    def cover(done: Column, start: Column) -> Column:
        covered = done["covered"] + start + 3 - F.greatest(start, done["end"])
        return F.struct(covered.alias("covered"), (start + 3).alias("end"))

    repeated = F.coalesce(F.aggregate(starts, none, cover)["covered"], F.lit(0))
    rows = rows.withColumn("n_repeat_words", repeated)
    return rows.select(*others, *[F.col(c).cast("bigint").alias(c) for c in counts])


def fails_always() -> Column:
    """Whether a measured document is too short or repeats itself too much, whatever its group."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _level(measure: str) -> Column:
    """How many cutoffs a measure is above; a measure of nothing is above none."""
    return F.greatest(F.ceil(F.expr(measure) * LEVELS) - 1, F.lit(0)).cast("int")


def _log_factorial(n: Column) -> Column:
    """ln(n!), exact to about 12 digits."""
    n = n.cast("double")
    series = n * F.log(n) - n + F.log(2 * math.pi * n) / 2 + 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def chance_of_at_most(lost: Column, n: Column, share: float) -> Column:
    """The chance that of ``n`` documents at most ``lost`` are rejected if each is with probability ``share``.

    Terms of the binomial distribution are added from the largest down, until
    they no longer change the sum. Where ``lost`` is above the mean the chance
    is a half or more, and 1 is returned.
    """
    first = _log_factorial(n) - _log_factorial(lost) - _log_factorial(n - lost)
    first = F.exp(first + lost * math.log(share) + (n - lost) * math.log1p(-share))
    one = F.lit(1).cast("bigint")
    reach = F.ceil(40 * F.sqrt(n * share + 1)).cast("bigint")
    ahead = F.sequence(F.greatest(lost, one), F.greatest(lost - reach, one), -one)
    start = F.struct(first.alias("term"), first.alias("sum"))

    def add(done: Column, k: Column) -> Column:
        term = done["term"] * k / (n - k + 1) * ((1 - share) / share)
        return F.struct(term.alias("term"), (done["sum"] + term).alias("sum"))

    total = F.when(lost > 0, F.aggregate(ahead, start, add)["sum"]).otherwise(first)
    return F.when(lost > n * share, F.lit(1.0)).otherwise(total)


def certified_cutoffs(measured: DataFrame, labels: DataFrame, group_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """``(group, rule, level)``: the cutoffs that labelled documents allow, each being ``level / LEVELS``.

    ``labels`` has ``id_col`` and ``quality`` (1 good, 0 poor; others are ignored, and an
    id with both is good). Cutoffs of a rule are tested from the most
    lenient to the strictest until one fails, which needs no correction for
    their number; the doubt allowed is shared among all rules of all groups,
    the losses allowed among the rules. Of the cutoffs that pass, the one that best tells
    poor documents from good ones is taken; one that rejects no larger share
    of the poor than of the good is of no use and left out.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy(id_col).agg(F.max("quality").alias("quality"))
    rules = [F.struct(F.lit(rule).alias("rule"), _level(measure).alias("level")) for rule, measure in MEASURES.items()]
    judged = measured.where(~fails_always()).join(known, id_col)
    judged = judged.select(F.col(group_col).alias("group"), "quality", F.inline(F.array(*rules)))
    good, poor = F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)
    counted = judged.groupBy("group", "rule", "level").agg(good.alias("good"), poor.alias("poor"))
    # A few hundred rows a group from here on.
    whole = Window.partitionBy("group", "rule")
    above = whole.orderBy(F.desc("level"))
    counted = counted.select(
        "*",
        *[F.sum(c).over(above).alias(f"{c}_lost") for c in ("good", "poor")],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("good", "poor")],
    )
    tests = counted.select(F.count_distinct(F.struct("group")) * len(MEASURES)).scalar()
    chance = chance_of_at_most(F.col("good_lost"), F.col("good_all"), MOST_LOST / len(MEASURES))
    gain = F.col("poor_lost") / F.col("poor_all") - F.col("good_lost") / F.col("good_all")
    allowed = counted.where((F.col("level") > 0) & (F.col("good_all") > 0) & (F.col("poor_all") > 0))
    allowed = allowed.where(chance <= DOUBT / tests).withColumn("gain", gain).where("gain > 0")
    return allowed.groupBy("group", "rule").agg(F.max_by("level", F.struct("gain", "level")).alias("level"))


def apply_rules(measured: DataFrame, cutoffs: DataFrame, group_col: str = "lang", name: str = "kept") -> DataFrame:
    """Add ``name``: whether a measured document passes the fixed rules and its group's cutoffs.

    A group without cutoffs only has the fixed rules.
    """
    by_rule = F.map_from_entries(F.collect_list(F.struct("rule", "level")))
    limits = cutoffs.groupBy("group").agg(by_rule.alias("_levels")).withColumnRenamed("group", "_group")
    found = measured.drop(name).join(limits, F.col(group_col).eqNullSafe(F.col("_group")), "left")
    rejected = F.lit(False)
    for rule, measure in MEASURES.items():
        rejected |= F.coalesce(_level(measure) >= F.col("_levels")[rule], F.lit(False))
    return found.withColumn(name, ~fails_always() & ~rejected).drop("_group", "_levels")


def judge_documents(docs: DataFrame, labels: DataFrame, group_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every text once, choose cutoffs from the labelled ones, and add ``kept`` to the counts.

    One row for every row of ``docs``. The counts and the cutoffs are written to the shared folder.
    """
    measured = stored(measure_texts(docs.select(id_col, group_col, text_col), text_col), "text-measures")
    cutoffs = stored(certified_cutoffs(measured, labels, group_col, id_col), "cutoffs")
    return apply_rules(measured, cutoffs, group_col)
