"""Queries that search the texts and show how their words are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import token_array
from lexitally.operators.counts import count_words, distinct_row_tokens, distinct_row_words
from lexitally.operators.search import find_phrases, neighbours, rank_documents, write_phrase_index
from lexitally.operators.statistics import (
    associated_pairs,
    daily_jumps,
    daily_word_summaries,
    distinct_words_between,
    likely_misspellings,
)
from lexitally.operators.tokens import kept_tokens
from lexitally.plans import duckdb_sql as q
from lexitally.plans.records import utc_day
from lexitally.sources.tables import fresh_folder, load_table

#: Scores that chance exceeds once in a hundred and once in a thousand times.
ONE_PERCENT, ONE_IN_A_THOUSAND = 6.63, 10.83

#: A token made wholly of ASCII letters.
LETTERS_ONLY = r"(?<![^ \t\n\r\f])[A-Za-z]+(?![^ \t\n\r\f])"

# The same results stated in DuckDB SQL, over the tables registered as views by name.
_DOCUMENT_WORDS = f"SELECT doc_id, regexp_extract_all(text, '{q.TOKEN_RE}') AS a FROM documents"
PHRASE_PLACES_SQL = (
    f"WITH searched AS (SELECT DISTINCT a[i] AS w1, a[i + 1] AS w2 FROM (SELECT a, unnest(range(1, len(a))) AS i "
    f"FROM (SELECT regexp_extract_all(text, '{q.TOKEN_RE}') AS a FROM benchmark))), "
    f"places AS (SELECT doc_id, i - 1 AS pos, a[i] AS w1, a[i + 1] AS w2 FROM (SELECT doc_id, a, unnest(range(1, len(a))) AS i "
    f"FROM ({_DOCUMENT_WORDS}))) "
    "SELECT w1 || ' ' || w2 AS phrase, doc_id, CAST(pos AS INTEGER) AS pos FROM places JOIN searched USING (w1, w2)"
)
RANKED_DOCUMENTS_SQL = (
    f"WITH docs AS (SELECT doc_id, a, len(a) AS len FROM ({_DOCUMENT_WORDS}) WHERE len(a) > 0), "
    "used AS (SELECT doc_id, len, word, count(*) AS tf FROM (SELECT doc_id, len, unnest(a) AS word FROM docs) GROUP BY ALL), "
    "spread AS (SELECT word, count(*) AS df FROM used GROUP BY word), "
    f"searched AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(text, '{q.TOKEN_RE}')) AS word FROM benchmark), "
    "scored AS (SELECT item_id, doc_id, sum(ln(1 + ((SELECT count(*) FROM docs) - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE)) "
    "* tf * 2.2::DOUBLE / (tf + 1.2::DOUBLE * (0.25::DOUBLE + 0.75::DOUBLE * len / (SELECT avg(len) FROM docs)))) AS score "
    "FROM searched JOIN used USING (word) JOIN spread USING (word) GROUP BY item_id, doc_id) "
    "SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, doc_id) AS INTEGER) AS pos, "
    "doc_id, score FROM scored QUALIFY pos <= 10"
)


def _log_likelihood_sql(*cells: tuple[str, str]) -> str:
    parts = [f"CASE WHEN {seen} > 0 THEN ({seen}) * ln(({seen}) / ({expected})) ELSE 0 END" for seen, expected in cells]
    return f"2 * ({' + '.join(parts)})"


WORD_PAIRS_SQL = (
    "WITH pairs AS (SELECT a[i] AS left_word, a[i + 1] AS right_word, count(*) AS cnt FROM (SELECT a, unnest(range(1, len(a))) AS i "
    f"FROM (SELECT regexp_extract_all(line, '{q.TOKEN_RE}') AS a FROM (SELECT DISTINCT * FROM text_lines))) GROUP BY ALL), "
    "summed AS (SELECT *, cnt::DOUBLE AS x, (sum(cnt) OVER (PARTITION BY left_word))::DOUBLE AS r, "
    "(sum(cnt) OVER (PARTITION BY right_word))::DOUBLE AS c, (sum(cnt) OVER ())::DOUBLE AS n FROM pairs) "
    "SELECT left_word, right_word, cnt, "
    + _log_likelihood_sql(
        ("x", "r * c / n"), ("r - x", "r * (n - c) / n"), ("c - x", "(n - r) * c / n"), ("n - r - c + x", "(n - r) * (n - c) / n")
    )
    + f" AS score FROM summed WHERE x * n > r * c AND score >= {ONE_IN_A_THOUSAND}"
)
WORD_JUMPS_SQL = (
    "WITH kept AS ("
    + q.counts(
        q.kept(
            "(SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, text FROM (SELECT DISTINCT * FROM text_records) "
            "WHERE created_at IS NOT NULL)",
            "text",
            "day",
        ),
        "day",
    )
    + "), totals AS (SELECT day, sum(cnt)::DOUBLE AS n FROM kept GROUP BY day), "
    "days AS (SELECT t.day, t.n AS n1, p.n AS n0 FROM totals t JOIN totals p ON p.day = t.day - 1), "
    "words AS (SELECT day, word FROM kept UNION SELECT day + 1, word FROM kept), "
    "both_days AS (SELECT d.day, w.word, coalesce(p.cnt, 0)::DOUBLE AS b, coalesce(k.cnt, 0)::DOUBLE AS a, n1, n0, (a + b) / (n1 + n0) AS s "
    "FROM days d JOIN words w ON w.day = d.day LEFT JOIN kept k ON k.day = d.day AND k.word = w.word "
    "LEFT JOIN kept p ON p.day = d.day - 1 AND p.word = w.word) "
    "SELECT day, word, CAST(b AS BIGINT) AS previous, CAST(a AS BIGINT) AS cnt, "
    + _log_likelihood_sql(("a", "n1 * s"), ("b", "n0 * s"), ("n1 - a", "n1 * (1 - s)"), ("n0 - b", "n0 * (1 - s)"))
    + f" AS score FROM both_days WHERE score >= {ONE_PERCENT}"
)
DISTINCT_WORDS_SQL = (
    "WITH used AS (SELECT DISTINCT day, word FROM ("
    + q.kept("(SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, text FROM text_records WHERE created_at IS NOT NULL)", "text", "day")
    + ")), days AS (SELECT DISTINCT day FROM used) "
    "SELECT a.day AS first_day, b.day AS last_day, count(DISTINCT word)::DOUBLE AS distinct_words "
    "FROM days a JOIN days b ON a.day <= b.day JOIN used u ON u.day BETWEEN a.day AND b.day GROUP BY a.day, b.day"
)
MISSPELLINGS_SQL = (
    "WITH counted AS (SELECT lower(word) AS word, count(*) AS cnt FROM "
    f"({q.tokens('(SELECT DISTINCT * FROM text_lines)', 'line')}) WHERE regexp_full_match(word, '[A-Za-z]+') GROUP BY 1), "
    "near AS (SELECT r.word, r.cnt, k.word AS suggestion, k.cnt AS suggestion_cnt FROM counted r JOIN counted k "
    "ON length(r.word) >= 4 AND k.cnt >= 100 * r.cnt AND abs(length(k.word) - length(r.word)) <= 1 "
    "AND damerau_levenshtein(r.word, k.word) = 1) "
    "SELECT word, cnt, suggestion, suggestion_cnt FROM near "
    "QUALIFY row_number() OVER (PARTITION BY word ORDER BY suggestion_cnt DESC, suggestion) = 1"
)


def phrase_places(spark: SparkSession, root: str) -> DataFrame:
    """Every place of every pair of neighbouring benchmark words in the documents: ``(phrase, doc_id, pos)``.

    The documents are indexed first; the phrases are answered from the stored index.
    """
    path = fresh_folder(spark, "phrase-index")
    write_phrase_index(load_table(spark, root, "documents", ["doc_id", "text"]), "text", "doc_id", path)
    searched = load_table(spark, root, "benchmark", ["text"]).select(token_array("text").alias("words"))
    pairs = neighbours(searched, "words", []).where("next_word is not null")
    return find_phrases(spark, path, pairs.select(F.array("word", "next_word").alias("words")), "doc_id")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark text best: ``(item_id, pos, doc_id, score)``."""
    docs, searches = load_table(spark, root, "documents"), load_table(spark, root, "benchmark")
    return rank_documents(docs, searches, "text", "doc_id", "item_id")


def word_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring words of the scanned lines that chance doesn't explain; lines stored twice count once."""
    words = distinct_row_words(load_table(spark, root, "text_lines"), "line", token_array("line"))
    return associated_pairs(words, "_words", ONE_IN_A_THOUSAND)


def word_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Kept words of the records whose share jumps from one UTC day to the next; copies of a record count once."""
    records = load_table(spark, root, "text_records").where("created_at is not null")
    words = distinct_row_tokens(records, "text", ["created_at"]).select(utc_day("created_at").alias("day"), "word")
    return daily_jumps(words.groupBy("day", "word").agg(F.count("*").alias("cnt")), ONE_PERCENT)


def misspelt_words(spark: SparkSession, root: str) -> DataFrame:
    """Rare words of the scanned lines one slip away from one a hundred times as frequent, whatever their case."""
    letters = F.regexp_extract_all("line", F.lit(LETTERS_ONLY), F.lit(0))
    words = distinct_row_words(load_table(spark, root, "text_lines"), "line", letters)
    return likely_misspellings(count_words(words.select(F.explode("_words").alias("word")).select(F.lower("word").alias("word"))))


def distinct_words_by_period(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct kept words the records of any range of days use: ``(first_day, last_day, distinct_words)``.

    A summary of each day is stored; the ranges are answered from the stored summaries.
    """
    records = load_table(spark, root, "text_records", ["created_at", "text"]).where("created_at is not null")
    words = kept_tokens(records, "text", keep=[utc_day("created_at").alias("day")])
    path = fresh_folder(spark, "daily-words")
    daily_word_summaries(words).write.parquet(path)
    return distinct_words_between(spark.read.parquet(path))
