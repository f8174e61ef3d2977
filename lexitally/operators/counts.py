"""Counting words: overall, per line, per shard, and merging partial counts.

Every count is a ``groupBy().agg()``. Spark plans it as a partial aggregate
inside each map task (the map-side combine) followed by one exchange on the
grouping keys and a final aggregate, so a hot word or a hot shard reaches the
shuffle as at most one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import DEFAULT_LETTERS, kept_token_array, line_array
from lexitally.operators.tokens import assign_bucket, kept_tokens

Cols = Sequence[Column | str]


def count_words(tokens: DataFrame, word_col: str = "word") -> DataFrame:
    """Occurrences of each exact word: ``(word, cnt)``, ``cnt`` a bigint."""
    return tokens.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def sum_counts(counts: DataFrame, keys: Sequence[str] = ("word",)) -> DataFrame:
    """Total ``cnt`` per ``keys``, skipping rows with a null word or count.

    Sums are exact 64-bit integers; with ANSI mode on (Spark's default) an
    overflow of the 64-bit range raises rather than wraps.
    """
    valid = counts.where(F.col("word").isNotNull() & F.col("cnt").isNotNull())
    return valid.groupBy(*keys).agg(F.sum(F.col("cnt").cast("bigint")).alias("cnt"))


def merge_counts(*tables: DataFrame) -> DataFrame:
    """Fold any number of ``(word, cnt)`` tables into one total per word.

    Addition is associative and commutative, so the result does not depend on
    how the partial tables were cut or in which order they come.
    """
    if not tables:
        raise ValueError("merge_counts needs at least one table")
    parts = [t.select("word", F.col("cnt").cast("bigint").alias("cnt")) for t in tables]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return sum_counts(union)


def tally_by(
    df: DataFrame,
    text_col: Column | str,
    keys: Cols,
    letters: str = DEFAULT_LETTERS,
) -> DataFrame:
    """Kept-word counts per group of ``keys``: ``(keys..., word, cnt)``.

    Null keys form their own group; every input row counts, so repeated
    rows count again.
    """
    tokens = kept_tokens(df, text_col, keep=keys, letters=letters)
    names = tokens.columns[:-1]
    return tokens.groupBy(*names, "word").agg(F.count(F.lit(1)).alias("cnt"))


def tally_shards(
    df: DataFrame,
    text_col: Column | str,
    shard_col: Column | str,
    letters: str = DEFAULT_LETTERS,
) -> DataFrame:
    """Kept-word counts per shard: ``(shard, word, cnt)``.

    The shard is any data column: a file, a source system, a day. Summing
    ``cnt`` over shards gives the overall counts.
    """
    shard = (F.col(shard_col) if isinstance(shard_col, str) else shard_col).alias("shard")
    return tally_by(df, text_col, [shard], letters)


def split_lines(df: DataFrame, text_col: Column | str, keys: Cols = ()) -> DataFrame:
    """One row per line of ``text_col``: ``(keys..., line_no, line)``.

    Lines end at CRLF, CR or LF; ``line_no`` counts from 0 with blank lines
    included. A trailing line end yields one empty last line, which holds no
    tokens.
    """
    return df.select(*keys, F.posexplode(line_array(text_col)).alias("line_no", "line"))


def tally_lines(
    df: DataFrame,
    text_col: Column | str,
    keys: Cols,
    letters: str = DEFAULT_LETTERS,
    keys_unique: bool = False,
) -> DataFrame:
    """Term frequencies of kept words per line: ``(keys..., line_no, word, cnt)``.

    ``keys`` identify a record; rows that repeat a record add up, which takes
    one aggregation keyed by record, line and word. When the caller knows
    that ``keys`` are unique in ``df`` (``keys_unique``), every line is
    tallied inside its own row instead, and the result needs no shuffle.
    """
    lines = split_lines(df, text_col, keys)
    names = lines.columns[:-1]
    if keys_unique:
        return tally_within_rows(lines, "line", names, letters)
    return tally_by(lines, "line", names, letters)


def initial_counts(
    df: DataFrame, text_col: Column | str, letters: str = DEFAULT_LETTERS
) -> DataFrame:
    """Kept-word counts with buckets: ``(bucket, word, cnt)``.

    The aggregation runs on ``word`` alone; the bucket is derived afterwards
    from the much smaller result, so the skew of the letters (one initial may
    hold most tokens) never limits the aggregation's parallelism.
    """
    counts = count_words(kept_tokens(df, text_col, letters=letters))
    return assign_bucket(counts, letters).select("bucket", "word", "cnt")


def tally_within_rows(
    df: DataFrame,
    text_col: Column | str,
    keys: Cols = (),
    letters: str = DEFAULT_LETTERS,
) -> DataFrame:
    """Kept-word counts inside each row on its own: ``(keys..., word, cnt)``.

    Each row's kept tokens are sorted and counted by runs of equal words, so
    a row with a word ``k`` times yields one ``(word, k)`` row and no shuffle
    is needed. Rows that repeat the same keys are not combined; use
    ``tally_by`` for that.

    The sorted tokens and the run starts are projected as columns of their
    own before the lambdas read them, so each is computed once per row.
    """
    sorted_ = df.select(*keys, F.sort_array(kept_token_array(text_col, letters)).alias("_s"))
    names = sorted_.columns[:-1]
    s, n = F.col("_s"), F.size("_s")
    starts = sorted_.select(
        *names,
        "_s",
        F.filter(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: (i <= n) & F.coalesce(F.get(s, i - 1) != F.get(s, i - 2), F.lit(True)),
        ).alias("_st"),
    )
    st_col = F.col("_st")
    runs = F.transform(
        st_col,
        lambda st, k: F.struct(
            F.get(s, st - 1).alias("word"),
            (F.coalesce(F.get(st_col, k + 1), n + 1) - st).cast("bigint").alias("cnt"),
        ),
    )
    exploded = starts.select(*names, F.explode(runs).alias("_run"))
    return exploded.select(*names, "_run.word", "_run.cnt")


def distinct_row_words(df: DataFrame, text_col: str, words: Column) -> DataFrame:
    """The distinct rows of ``df`` with ``words``, an array made of the text, as ``_words`` in its place.

    Rows are compared by a SHA-256 of the text and all other columns, so the
    shuffle carries the words but not the text.
    """
    others = [c for c in df.columns if c != text_col]
    rows = df.select(*others, F.sha2(text_col, 256).alias("_text"), words.alias("_words"))
    return rows.dropDuplicates([*others, "_text"]).drop("_text")


def distinct_row_tokens(
    df: DataFrame, text_col: str, keep: Sequence[str] = (), letters: str = DEFAULT_LETTERS
) -> DataFrame:
    """The kept tokens of the distinct rows of ``df``: ``(keep..., word)``."""
    rows = distinct_row_words(df, text_col, kept_token_array(text_col, letters))
    return rows.select(*keep, F.explode("_words").alias("word"))


def distinct_row_counts(df: DataFrame, text_col: str, letters: str = DEFAULT_LETTERS) -> DataFrame:
    """``initial_counts`` over the distinct rows of ``df``: ``(bucket, word, cnt)``."""
    words = distinct_row_tokens(df, text_col, letters=letters)
    return assign_bucket(count_words(words), letters).select("bucket", "word", "cnt")


def word_weights(df: DataFrame, text_col: str, id_col: str, letters: str = DEFAULT_LETTERS) -> DataFrame:
    """How telling each kept word is for its document (TF-IDF): ``(id_col, word, tf, df, weight)``.

    ``tf`` is the number of times the document uses the word, ``df`` the number
    of documents that do, and ``weight = tf * ln((n + 1) / (df + 1))`` with
    ``n`` documents in all. Rows with the same id are one document; exact
    copies of a row count once. Documents without a kept word count in ``n``
    but have no rows.
    """
    used = distinct_row_tokens(df, text_col, [id_col], letters).groupBy(id_col, "word").agg(F.count("*").alias("tf"))
    # Reads tf, so that both sides of the join share one shuffle of the counts.
    spread = used.groupBy("word").agg(F.count_if(F.col("tf") > 0).alias("df"))
    documents = df.select(F.count_distinct(id_col)).scalar()
    weight = F.col("tf") * F.log((documents + 1) / (F.col("df") + 1))
    return used.join(spread, "word").select(id_col, "word", "tf", "df", weight.alias("weight"))
