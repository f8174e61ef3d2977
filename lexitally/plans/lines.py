"""Queries over ``text_lines``: the lines a text scan read from landed files.

Each function takes the session and the folder holding the tables and
returns a DataFrame; nothing is collected. Every line row counts as given,
so the lines of a file read twice count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.operators.counts import count_words, distinct_row_counts, initial_counts, tally_by
from lexitally.operators.order import rank_in_bucket
from lexitally.operators.summary import approx_distinct_words, bucket_summary
from lexitally.operators.tokens import tokenize
from lexitally.sources.files import read_bucket_lines, read_written_lines, write_counts
from lexitally.sources.tables import fresh_folder, load_table
from lexitally.plans import duckdb_sql as q

# The same results stated in DuckDB SQL, over the tables registered as views by name.
LINE_INITIAL_COUNTS_SQL = q.bucketed("text_lines", "line")
LINE_TOKEN_COUNTS_SQL = q.counts(q.tokens("text_lines", "line"))
LINE_BUCKET_RANKS_SQL = (
    "SELECT bucket, word, cnt, CAST(row_number() OVER (PARTITION BY bucket ORDER BY word) AS INTEGER) AS pos "
    f"FROM ({LINE_INITIAL_COUNTS_SQL})"
)
LINE_BUCKET_SUMMARY_SQL = (
    "SELECT bucket, count(*) AS words, CAST(sum(cnt) AS BIGINT) AS tokens "
    f"FROM ({LINE_INITIAL_COUNTS_SQL}) GROUP BY bucket"
)
TOP_LINE_WORDS_SQL = (
    "SELECT bucket, CAST(row_number() OVER (PARTITION BY bucket ORDER BY cnt DESC, word) AS INTEGER) AS pos, word, cnt "
    f"FROM ({LINE_INITIAL_COUNTS_SQL}) QUALIFY pos <= 100"
)
LINE_COUNT_FILE_LINES_SQL = (
    f"SELECT bucket, word || chr(9) || CAST(cnt AS VARCHAR) AS line FROM ({LINE_INITIAL_COUNTS_SQL})"
)
DISTINCT_LINE_INITIAL_COUNTS_SQL = q.bucketed("(SELECT DISTINCT * FROM text_lines)", "line")
FILE_TALLY_SQL = q.counts(q.kept("text_lines", "line", "file_id"), "file_id")
LINE_TALLY_SQL = q.counts(q.kept("text_lines", "line", "file_id", "line_no"), "file_id", "line_no")
LANDING_SHARD_TALLY_SQL = (
    "WITH latest AS (SELECT file_id, max(listed_at) AS listed_at FROM text_files GROUP BY file_id), "
    "shards AS (SELECT f.file_id, min(f.shard) AS shard FROM text_files f JOIN latest l "
    "ON f.file_id = l.file_id AND f.listed_at = l.listed_at GROUP BY f.file_id), "
    f"kept AS ({q.kept('text_lines', 'line', 'file_id')}) "
    "SELECT s.shard, k.word, count(*) AS cnt FROM kept k LEFT JOIN shards s ON k.file_id = s.file_id "
    "GROUP BY s.shard, k.word"
)


def _lines(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return load_table(spark, root, "text_lines", columns=list(columns) or ["line"])


def line_initial_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts with buckets over all lines: ``(bucket, word, cnt)``."""
    return initial_counts(_lines(spark, root), "line")


def distinct_line_initial_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts with buckets over the lines, each exact duplicate row once.

    A file read twice, or a line stored twice, adds its words once. Rows are
    compared whole (file, position and text); the de-duplication is one
    aggregation on the position and a hash of the text, beside which only the
    kept words are moved.
    """
    lines = load_table(spark, root, "text_lines", ["file_id", "line_no", "line"])
    return distinct_row_counts(lines, "line")


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every exact token, no initial filter: ``(word, cnt)``."""
    return count_words(tokenize(_lines(spark, root), "line"))


def line_bucket_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts ranked within their bucket: ``(bucket, word, cnt, pos)``."""
    return rank_in_bucket(line_initial_counts(spark, root)).select("bucket", "word", "cnt", "pos")


def line_bucket_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct kept words and kept tokens per bucket: ``(bucket, words, tokens)``."""
    return bucket_summary(line_initial_counts(spark, root))


def line_distinct_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct kept words per bucket: ``(bucket, distinct_words)``."""
    return approx_distinct_words(_lines(spark, root), "line")


def file_tally(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts per landed file: ``(file_id, word, cnt)``."""
    return tally_by(_lines(spark, root, "file_id", "line"), "line", ["file_id"])


def line_tally(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts per scanned line: ``(file_id, line_no, word, cnt)``."""
    lines = _lines(spark, root, "file_id", "line_no", "line")
    return tally_by(lines, "line", ["file_id", "line_no"])


def file_shards(files: DataFrame) -> DataFrame:
    """``(file_id, shard)`` from a file listing that may list a file again.

    A file's shard is the one of its latest listing; among listings at that
    same time the smallest non-null shard wins.
    """
    latest = files.groupBy("file_id").agg(F.max("listed_at").alias("listed_at"))
    current = files.join(latest, ["file_id", "listed_at"], "left_semi")
    return current.groupBy("file_id").agg(F.min("shard").alias("shard"))


def with_landing_shards(spark: SparkSession, root: str, tallies: DataFrame) -> DataFrame:
    """Add to rows with a ``file_id`` the ``shard`` their file landed in, null if unlisted."""
    files = load_table(spark, root, "text_files", ["file_id", "shard", "listed_at"])
    return tallies.join(file_shards(files), "file_id", "left")


def landing_shard_tally(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts per landing folder: ``(shard, word, cnt)``.

    Lines are first tallied per file, which shrinks them to one row per file
    and word, and the tallies are joined to the file listing. Files missing
    from the listing, or listed with no shard, form the null shard.
    """
    joined = with_landing_shards(spark, root, file_tally(spark, root))
    return joined.groupBy("shard", "word").agg(F.sum("cnt").alias("cnt"))


def top_line_words(spark: SparkSession, root: str, most: int = 100) -> DataFrame:
    """The ``most`` frequent kept words of each initial letter: ``(bucket, pos, word, cnt)``.

    Equal counts are ranked by the UTF-8 bytes of the word. Spark keeps only
    the leading rows of each task before the bucket's words meet.
    """
    order = Window.partitionBy("bucket").orderBy(F.desc("cnt"), "word")
    ranked = line_initial_counts(spark, root).withColumn("pos", F.row_number().over(order))
    return ranked.where(F.col("pos") <= most).select("bucket", "pos", "word", "cnt")


def written_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Write the kept-word counts, one file per bucket, and read them back.

    Output goes to a new folder under the shared folder; returns
    ``(bucket, line)`` with line ``word TAB cnt``.
    """
    out = fresh_folder(spark, "counts")
    write_counts(line_initial_counts(spark, root), out)
    return read_bucket_lines(spark, out)


def ranged_line_counts(spark: SparkSession, root: str, range_partitions: int | None = None) -> DataFrame:
    """Write the kept-word counts with several files per bucket and read them back.

    The counts are range-partitioned on ``(bucket, word)`` so that every
    partition is sorted and written by its own task. Returns
    ``(bucket, part, line)``.
    """
    n = range_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = fresh_folder(spark, "ranged-counts")
    write_counts(line_initial_counts(spark, root), out, range_partitions=n)
    return read_written_lines(spark, out)
