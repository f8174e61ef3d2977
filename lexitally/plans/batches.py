"""Queries over stored count batches and requested letter sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.batches import fold_batches, shard_totals, word_totals
from lexitally.operators.counts import initial_counts, sum_counts
from lexitally.operators.tokens import assign_bucket
from lexitally.sources.tables import fresh_folder, load_table
from lexitally.sources.totals import upsert_totals
from lexitally.plans import duckdb_sql as q

# The same results stated in DuckDB SQL, over the tables registered as views by name.
BATCH_BUCKETS_SQL = (
    f"SELECT batch_id, word, cnt, CASE WHEN {q.KEPT} THEN {q.BUCKET} END AS bucket FROM count_batches"
)
BATCH_WORD_SUMS_SQL = (
    "SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM count_batches "
    "WHERE word IS NOT NULL AND cnt IS NOT NULL GROUP BY word"
)
BATCH_WORD_TOTALS_SQL = (
    "SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt, count(DISTINCT batch_id) AS batches "
    f"FROM ({q.latest_batch_rows()}) GROUP BY word"
)
BATCH_WORD_TOTALS_ONLY_SQL = f"SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM ({q.latest_batch_rows()}) GROUP BY word"
BATCH_SHARD_TOTALS_SQL = (
    f"SELECT shard, word, CAST(sum(cnt) AS BIGINT) AS cnt FROM ({q.latest_batch_rows()}) GROUP BY shard, word"
)
STORED_PLUS_FRESH_TOTALS_SQL = (
    "SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM ("
    f"SELECT word, cnt FROM ({BATCH_WORD_TOTALS_ONLY_SQL}) UNION ALL "
    f"SELECT word, cnt FROM ({q.counts(q.kept('text_records', 'text'))})) GROUP BY word"
)


def _batches(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "count_batches")


def batch_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Every stored count row with its bucket: ``(batch_id, word, cnt, bucket)``."""
    rows = _batches(spark, root).select("batch_id", "word", "cnt")
    return assign_bucket(rows)


def batch_word_sums(spark: SparkSession, root: str) -> DataFrame:
    """Sum of every stored row per word, rewrites included: ``(word, cnt)``."""
    return sum_counts(_batches(spark, root).select("word", "cnt"))


def batch_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Word totals with each batch counted once: ``(word, cnt, batches)``."""
    return fold_batches(_batches(spark, root))


def batch_shard_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-shard word totals with each batch counted once: ``(shard, word, cnt)``."""
    return shard_totals(_batches(spark, root))


def merge_fresh_record_counts(spark: SparkSession, root: str, table: str | None = None, batch_key: str | None = None) -> DataFrame:
    """Merge fresh kept-word counts of the records into the stored totals.

    The stored totals start as the folded count batches. The fresh counts of
    ``text_records`` are merged in under ``batch_key``, which names this
    delivery of records; merging the same delivery again changes nothing. A
    ``table`` that is kept needs one, since the same folder may hold other
    records later. Returns ``(word, cnt)`` totals.
    """
    if table and not batch_key:
        raise ValueError("a totals table that is kept needs a batch_key for each delivery")
    table = table or fresh_folder(spark, "word-totals")
    stored = word_totals(_batches(spark, root))
    upsert_totals(spark, table, stored, batch_key="count_batches")
    records = load_table(spark, root, "text_records", ["text"])
    fresh = initial_counts(records, "text").select("word", "cnt")
    return upsert_totals(spark, table, fresh, batch_key or f"text_records of {root}")
