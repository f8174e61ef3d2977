"""The filtered word-count job: a folder of text files in, bucketed count files out.

``count_job`` reads every text file directly in the input folder, keeps the
tokens whose initial is one of the letters, counts each exact word and writes
one sorted ``word TAB cnt`` file per initial letter. Three routes for the
counts are available; all give the same rows and the same bytes.

``presum="task"``
    Count the kept tokens by word. Spark sums within every task before the
    shuffle (the map-side combine), so each task ships one row per distinct
    word it saw. This is the default and the cheapest route.
``presum="line"``
    Tally every line on its own first (inside its row, no shuffle), then sum
    the per-line tallies by word.
``presum="file"``
    Tally per input file first, then sum the per-file tallies by word. The
    per-file tallies are a table of their own (see ``tally_shards``), useful
    when they are kept, at the price of a second shuffle.

A route that shuffles every token unsummed is deliberately not offered: it
moves the most data and sends every occurrence of a hot word to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.functions.text import DEFAULT_LETTERS
from lexitally.operators.counts import (
    initial_counts,
    merge_counts,
    tally_shards,
    tally_within_rows,
)
from lexitally.operators.letter_sets import counts_by_letter_set
from lexitally.operators.tokens import assign_bucket
from lexitally.sources.files import (
    read_lines,
    read_written_counts,
    read_written_set_counts,
    write_counts,
)

PRESUM_ROUTES = ("task", "line", "file")


def job_counts(lines: DataFrame, letters: str = DEFAULT_LETTERS, presum: str = "task") -> DataFrame:
    """``(bucket, word, cnt)`` for ``(file, line)`` rows by the chosen route."""
    if presum == "task":
        return initial_counts(lines, "line", letters)
    if presum == "line":
        partial = tally_within_rows(lines, "line", letters=letters)
    elif presum == "file":
        partial = tally_shards(lines, "line", "file", letters).drop("shard")
    else:
        raise ValueError(f"presum must be one of {PRESUM_ROUTES}, got {presum!r}")
    return assign_bucket(merge_counts(partial), letters).select("bucket", "word", "cnt")


def count_job(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    letters: str = DEFAULT_LETTERS,
    presum: str = "task",
    range_partitions: int | None = None,
) -> DataFrame:
    """Run the job and return its output read back as ``(bucket, word, cnt)``.

    Fails before reading anything if ``output_folder`` exists, and fails if
    ``input_folder`` does not. See ``write_counts`` for the file layout.
    """
    if presum not in PRESUM_ROUTES:
        raise ValueError(f"presum must be one of {PRESUM_ROUTES}, got {presum!r}")
    lines = read_lines(spark, input_folder)
    counts = job_counts(lines, letters, presum)
    write_counts(counts, output_folder, range_partitions=range_partitions)
    return read_written_counts(spark, output_folder)


def letter_set_job(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    sets: DataFrame,
    range_partitions: int | None = None,
) -> DataFrame:
    """The job for every valid requested letter set, in one pass over the input.

    ``sets`` holds ``(set_id, letters)``; invalid sets are skipped. Each
    valid set gets its own output ``output_folder/set_id=S/`` laid out like
    the job's (one sorted ``word TAB cnt`` file per letter, in the set's
    letter order). Returns the output read back as ``(set_id, bucket, word,
    cnt)``.
    """
    lines = read_lines(spark, input_folder)
    counts = counts_by_letter_set(lines, "line", sets)
    write_counts(counts, output_folder, range_partitions=range_partitions, by=["set_id"])
    return read_written_set_counts(spark, output_folder)


def merge_outputs(
    spark: SparkSession,
    folders: list[str],
    output_folder: str | None = None,
    letters: str = DEFAULT_LETTERS,
    range_partitions: int | None = None,
) -> DataFrame:
    """Fold several job outputs into one set of totals: ``(bucket, word, cnt)``.

    Each folder is a ``write_counts`` output (for example one run per day).
    With ``output_folder`` the totals are written as a new output in the same
    layout, byte-equal to one run over all the inputs of the folded runs.
    """
    if not folders:
        raise ValueError("merge_outputs needs at least one folder")
    parts = [read_written_counts(spark, f).select("word", "cnt") for f in folders]
    totals = assign_bucket(merge_counts(*parts), letters).select("bucket", "word", "cnt")
    if output_folder is None:
        return totals
    write_counts(totals, output_folder, range_partitions=range_partitions)
    return read_written_counts(spark, output_folder)
