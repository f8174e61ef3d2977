"""Finding phrases and ranking documents over indexed words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.text import token_array
from lexitally.sources.tables import fresh_folder

#: About so many words are ranked at a time by a task, which keeps its memory bounded however many texts there are.
WORDS_PER_TASK = 500_000


def neighbours(words: DataFrame, words_col: str, keep: list[str]) -> DataFrame:
    """``(keep..., pos, word, next_word)`` for each entry of an array column; the last one's neighbour is null."""
    w = F.col(words_col)
    pairs = F.transform(w, lambda word, i: F.struct(i.alias("pos"), word.alias("word"), F.get(w, i + 1).alias("next_word")))
    return words.select(*keep, F.inline(pairs))


def write_phrase_index(docs: DataFrame, text_col: str, id_col: str, path: str) -> None:
    """Store every word of every text with its position and the word after it.

    Each task sorts the words of its own texts into files of their own, so
    nothing is shuffled, equal values beside each other compress well, and a
    search skips the parts of the files that can't hold its words.
    """
    words = neighbours(docs.select(id_col, token_array(text_col).alias("_words")), "_words", [id_col])
    words.sortWithinPartitions("word", "next_word", id_col, "pos").write.parquet(path)


def find_phrases(spark: SparkSession, path: str, phrases: DataFrame, id_col: str) -> DataFrame:
    """Every place where a phrase stands in the texts of an index: ``(phrase, id_col, pos)``.

    ``phrases`` has a column ``words``, arrays of one word or more. A phrase is
    looked up by its pairs of neighbouring words; a place counts if all of
    them stand there one after the other. Repeated phrases count once.
    """
    index = spark.read.parquet(path)
    wanted = phrases.where(F.size("words") > 0).select("words", F.array_join("words", " ").alias("phrase")).distinct()
    single = wanted.where(F.size("words") == 1).select("phrase", F.get("words", F.lit(0)).alias("word"))
    found = index.join(single, "word").select("phrase", id_col, "pos")
    several = wanted.where(F.size("words") > 1).select("phrase", "words", (F.size("words") - 1).alias("pairs"))
    pairs = neighbours(several, "words", ["phrase", "pairs"]).where("next_word is not null").withColumnRenamed("pos", "at")
    starts = index.join(pairs, ["word", "next_word"]).select("phrase", "pairs", id_col, (F.col("pos") - F.col("at")).alias("pos"))
    # Two words are found by one pair, and need no counting.
    longer = starts.where("pairs > 1").groupBy("phrase", "pairs", id_col, "pos").count().where("count = pairs")
    return found.unionByName(starts.where("pairs = 1").drop("pairs")).unionByName(longer.select("phrase", id_col, "pos"))


def rank_documents(docs: DataFrame, searches: DataFrame, text_col: str, id_col: str, search_id: str, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each search best: ``(search_id, pos, id_col, score)``.

    ``searches`` has ``search_id`` and ``text_col``. Scores are BM25 sums over the search's distinct words, which
    favour rare words and short documents. They rank by 6 decimals, equal ones by id. Ids are
    unique. Each task keeps its own best ``k`` documents of a search, and only these are compared between tasks.
    """
    texts = docs.select(id_col, token_array(text_col).alias("_words")).where(F.size("_words") > 0)
    total = texts.agg(F.count("*").alias("n"), F.avg(F.size("_words")).alias("mean")).first()
    wanted = searches.select(search_id, F.explode(F.array_distinct(token_array(text_col))).alias("word")).distinct()
    searched = wanted.select("word").distinct()
    spread = texts.select(F.explode(F.array_distinct("_words")).alias("word")).join(searched, "word", "left_semi")
    spread = spread.groupBy("word").agg(F.count("*").alias("df"))
    # Whole texts are spread by id: all their words, and later their scores, then meet where they are.
    parts = max(1, -(-int(total["n"] * (total["mean"] or 0)) // WORDS_PER_TASK))
    whole = docs.select(id_col, text_col).repartition(parts, id_col).select(id_col, token_array(text_col).alias("_words"))
    used = whole.select(id_col, F.size("_words").alias("len"), F.explode("_words").alias("word"))
    used = used.join(searched, "word", "left_semi").groupBy(id_col, "len", "word").agg(F.count("*").alias("tf"))
    rarity = F.log(1 + (total["n"] - F.col("df") + 0.5) / (F.col("df") + 0.5))
    path = fresh_folder(docs.sparkSession, "search-words")
    wanted.join(spread, "word").select(search_id, "word", rarity.alias("rarity")).write.parquet(path)
    # Read back, its size is known: Spark sends it to the texts if it is small, which then stay where they are.
    weights = docs.sparkSession.read.parquet(path)
    length = 0.25 + 0.75 * F.col("len") / F.lit(total["mean"] or 1.0)
    part = F.col("rarity") * F.col("tf") * 2.2 / (F.col("tf") + 1.2 * length)
    scored = used.join(weights, "word").groupBy(search_id, id_col).agg(F.sum(part).alias("score"))
    best = Window.partitionBy(search_id).orderBy(F.desc(F.round("score", 6)), id_col)
    return scored.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= k).select(search_id, "pos", id_col, "score")
