"""Queries over ``text_records``: free-text records sent by other systems.

Records delivered twice are counted twice; null texts give no tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.counts import (
    distinct_row_counts,
    initial_counts,
    tally_by,
    tally_lines,
    tally_shards,
    word_weights,
)
from lexitally.operators.letter_sets import check_letter_sets, counts_by_letter_set
from lexitally.operators.tokens import kept_tokens, tokenize
from lexitally.sources.files import read_written_set_counts, write_counts
from lexitally.sources.tables import fresh_folder, load_table
from lexitally.plans import duckdb_sql as q

# The same results stated in DuckDB SQL, over the tables registered as views by name.
RECORD_TOKENS_SQL = q.tokens("text_records", "text", "record_id")
RECORD_KEPT_TOKENS_SQL = q.kept("text_records", "text", "record_id")
RECORD_LINE_TALLY_SQL = q.counts(
    q.kept(f"({q.lines('text_records', 'text', 'record_id')})", "line", "record_id", "line_no"),
    "record_id",
    "line_no",
)
RECORD_SOURCE_TALLY_SQL = (
    f"SELECT source AS shard, word, cnt FROM ({q.counts(q.kept('text_records', 'text', 'source'), 'source')})"
)
RECORD_SOURCE_COUNTS_SQL = q.counts(q.kept("text_records", "text", "source"), "source")
RECORD_INITIAL_COUNTS_SQL = q.bucketed("text_records", "text")
DISTINCT_RECORD_INITIAL_COUNTS_SQL = q.bucketed("(SELECT DISTINCT * FROM text_records)", "text")
RECORD_DAY_TALLY_SQL = q.counts(
    q.kept(
        "(SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, text FROM text_records)", "text", "day"
    ),
    "day",
)
RECORD_WORD_WEIGHTS_SQL = (
    f"WITH used AS (SELECT record_id, word, cnt AS tf FROM ("
    f"{q.counts(q.kept('(SELECT DISTINCT * FROM text_records)', 'text', 'record_id'), 'record_id')})), "
    "spread AS (SELECT word, count(*) AS df FROM used GROUP BY word) "
    "SELECT record_id, word, tf, df, "
    "tf * ln(((SELECT count(DISTINCT record_id) FROM text_records) + 1) / (df + 1)) AS weight "
    "FROM used JOIN spread USING (word)"
)
_VALID_LETTERS = (
    "coalesce(regexp_full_match(letters, '[a-z]+') "
    "AND length(list_distinct(string_split(letters, ''))) = length(letters), false)"
)
LETTER_SET_VALIDITY_SQL = f"SELECT set_id, {_VALID_LETTERS} AS valid FROM letter_sets"
LETTER_SET_COUNTS_SQL = (
    f"WITH sets AS (SELECT set_id, string_split(letters, '') AS a FROM letter_sets WHERE {_VALID_LETTERS}), "
    "pairs AS (SELECT set_id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS bucket, unnest(a) AS letter "
    "FROM sets), "
    f"counted AS ({q.counts(q.tokens('text_records', 'text'))}) "
    "SELECT p.set_id, p.bucket, c.word, c.cnt FROM counted c "
    "JOIN pairs p ON substr(lower(substr(c.word, 1, 1)), 1, 1) = p.letter"
)

_MICROS_PER_DAY = 86_400_000_000


def _records(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return load_table(spark, root, "text_records", columns=list(columns))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros, day = F.unix_micros(c), F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day), day).cast("int"))


def record_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every record: ``(record_id, word)``."""
    return tokenize(_records(spark, root, "record_id", "text"), "text", ["record_id"])


def record_kept_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens whose initial is m to q in either case: ``(record_id, word)``."""
    return kept_tokens(_records(spark, root, "record_id", "text"), "text", ["record_id"])


def record_line_tally(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts per record line: ``(record_id, line_no, word, cnt)``."""
    return tally_lines(_records(spark, root, "record_id", "text"), "text", ["record_id"])


def record_source_tally(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts per sending system: ``(shard, word, cnt)``."""
    return tally_shards(_records(spark, root, "source", "text"), "text", "source")


def record_initial_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts with buckets over all records: ``(bucket, word, cnt)``."""
    return initial_counts(_records(spark, root, "text"), "text")


def distinct_record_initial_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts with buckets over the records, each exact copy once.

    A record delivered twice as an exact copy (every column equal) adds its
    words once.
    """
    return distinct_row_counts(load_table(spark, root, "text_records"), "text")


def record_word_weights(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weight of every kept word of every record: ``(record_id, word, tf, df, weight)``.

    Shows what a record is about; a record delivered twice as an exact copy
    counts once.
    """
    return word_weights(load_table(spark, root, "text_records"), "text", "record_id")


def record_day_tally(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts per UTC day of creation: ``(day, word, cnt)``.

    Records with no creation time form the group with a null day.
    """
    records = _records(spark, root, "created_at", "text")
    return tally_by(records, "text", [utc_day("created_at").alias("day")])


def letter_set_validity(spark: SparkSession, root: str) -> DataFrame:
    """``(set_id, valid)`` for every requested letter set."""
    return check_letter_sets(load_table(spark, root, "letter_sets"))


def record_letter_set_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts for every valid requested letter set.

    Returns ``(set_id, bucket, word, cnt)``; invalid sets give no rows.
    """
    sets = load_table(spark, root, "letter_sets", ["set_id", "letters"])
    return counts_by_letter_set(_records(spark, root, "text"), "text", sets)


def record_letter_set_files(
    spark: SparkSession, root: str, range_partitions: int | None = None
) -> DataFrame:
    """Write the letter-set counts of the records as per-set count files.

    Every valid set gets ``set_id=S/bucket=N/`` folders under a new folder in
    the shared folder, each with one sorted ``word TAB cnt`` file (or several
    with ``range_partitions``). Returns the files read back as ``(set_id,
    bucket, word, cnt)``, which equal ``record_letter_set_counts``.
    """
    out = fresh_folder(spark, "letter-set-counts")
    counts = record_letter_set_counts(spark, root)
    write_counts(counts, out, range_partitions=range_partitions, by=["set_id"])
    return read_written_set_counts(spark, out)
