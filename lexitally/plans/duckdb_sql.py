"""Pieces of DuckDB SQL that state the counting rules independently of Spark.

The query modules state their results in SQL built from these pieces; the tests run it
with DuckDB over the same Parquet tables, registered as views under their
table names, and compare the results with the Spark queries.
"""

from __future__ import annotations

# A token is a maximal run of characters other than space, tab, LF, CR, FF.
TOKEN_RE = r"[^ \t\n\r\f]+"

# Line ends inside one text value.
LINE_END_RE = r"\r\n|\r|\n"

# A kept word starts with m, n, o, p or q in ASCII, either case.
KEPT = "substr(word, 1, 1) IN ('m', 'n', 'o', 'p', 'q', 'M', 'N', 'O', 'P', 'Q')"

# Position of the kept word's lower-cased initial in 'mnopq', from 0.
BUCKET = "CAST(strpos('mnopq', lower(substr(word, 1, 1))) - 1 AS INTEGER)"


def _select(keys: tuple[str, ...]) -> str:
    return "".join(f"{k}, " for k in keys)


def tokens(table: str, text: str, *keys: str) -> str:
    """``(keys..., word)``: every token of ``table.text``."""
    return f"SELECT {_select(keys)}unnest(regexp_extract_all({text}, '{TOKEN_RE}')) AS word FROM {table}"


def kept(table: str, text: str, *keys: str) -> str:
    """``(keys..., word)``: the kept tokens of ``table.text``."""
    return f"SELECT * FROM ({tokens(table, text, *keys)}) WHERE {KEPT}"


def lines(table: str, text: str, *keys: str) -> str:
    """``(keys..., line_no, line)``: the lines of ``table.text``, numbered from 0."""
    return (
        f"SELECT {_select(keys)}CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS line_no, "
        f"unnest(a) AS line FROM (SELECT {_select(keys)}regexp_split_to_array({text}, '{LINE_END_RE}') AS a "
        f"FROM {table})"
    )


def counts(source: str, *keys: str) -> str:
    """``(keys..., word, cnt)``: occurrences per keys and word of a token query."""
    group = _select(keys)
    return f"SELECT {group}word, count(*) AS cnt FROM ({source}) GROUP BY {group}word"


def bucketed(table: str, text: str) -> str:
    """``(bucket, word, cnt)``: kept-word counts of ``table.text`` with buckets."""
    return f"SELECT {BUCKET} AS bucket, word, cnt FROM ({counts(kept(table, text))})"


def latest_batch_rows() -> str:
    """Valid rows of the latest write of every stored batch."""
    return (
        "SELECT b.* FROM count_batches b JOIN "
        "(SELECT batch_id, max(written_at) AS written_at FROM count_batches GROUP BY batch_id) l "
        "ON b.batch_id = l.batch_id AND b.written_at = l.written_at "
        "WHERE b.word IS NOT NULL AND b.cnt IS NOT NULL"
    )
