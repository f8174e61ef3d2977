"""Queries over the shared text corpora: documents, web pages, conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.counts import initial_counts, tally_lines, tally_shards
from lexitally.sources.tables import load_table
from lexitally.plans import duckdb_sql as q

# The same results stated in DuckDB SQL, over the tables registered as views by name.
DOCUMENT_INITIAL_COUNTS_SQL = q.bucketed("documents", "text")
DOCUMENT_SOURCE_TALLY_SQL = (
    f"SELECT source AS shard, word, cnt FROM ({q.counts(q.kept('documents', 'text', 'source'), 'source')})"
)
DOCUMENT_LINE_TALLY_SQL = q.counts(
    q.kept(f"({q.lines('documents', 'text', 'doc_id')})", "line", "doc_id", "line_no"), "doc_id", "line_no"
)
PAGE_INITIAL_COUNTS_SQL = q.bucketed("pages", "html")
CONVERSATION_ROLE_TALLY_SQL = (
    f"SELECT role AS shard, word, cnt FROM ({q.counts(q.kept('conversations', 'text', 'role'), 'role')})"
)


def document_initial_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts with buckets over all documents: ``(bucket, word, cnt)``."""
    return initial_counts(load_table(spark, root, "documents", ["text"]), "text")


def document_source_tally(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts per document source: ``(shard, word, cnt)``."""
    docs = load_table(spark, root, "documents", ["source", "text"])
    return tally_shards(docs, "text", "source")


def document_line_tally(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts per document line: ``(doc_id, line_no, word, cnt)``.

    ``doc_id`` is unique in ``documents``, so each line is tallied inside its
    own row and the query runs without a shuffle.
    """
    docs = load_table(spark, root, "documents", ["doc_id", "text"])
    return tally_lines(docs, "text", ["doc_id"], keys_unique=True)


def page_initial_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts with buckets over raw page markup: ``(bucket, word, cnt)``.

    Markup is not stripped: ``<p>more`` is one token and starts with ``<``.
    """
    return initial_counts(load_table(spark, root, "pages", ["html"]), "html")


def conversation_role_tally(spark: SparkSession, root: str) -> DataFrame:
    """Kept-word counts per speaker role over all turns: ``(shard, word, cnt)``."""
    turns = load_table(spark, root, "conversations", ["role", "text"])
    return tally_shards(turns, "text", "role")
