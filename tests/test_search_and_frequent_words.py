"""Phrases of any length, and frequent words of a stream that is stopped and resumed."""

import random
from collections import Counter

from lexitally.functions.text import token_array
from lexitally.operators.search import find_phrases, rank_documents, write_phrase_index
from lexitally.operators.tokens import tokenize
from lexitally.streaming.frequent import added, frequent_words, read_summary, run_frequent_words
from lexitally.streaming.totals import stream_table


def test_phrases_of_one_to_four_words(spark, scratch):
    draw = random.Random(2)
    texts = {k: " ".join(draw.choices("abc", k=draw.randint(0, 40))) for k in range(50)} | {98: None, 99: "a"}
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    write_phrase_index(docs, "text", "id", f"{scratch}/index")
    phrases = ["a", "a b", "a a a", "c b a c", "a a a", "", "never here"]
    wanted = spark.createDataFrame([(p,) for p in phrases], "text string").select(token_array("text").alias("words"))
    expected = []
    for phrase in filter(None, set(phrases)):
        w = phrase.split()
        for k, text in texts.items():
            words = (text or "").split()
            expected += [(phrase, k, i) for i in range(len(words)) if words[i : i + len(w)] == w]
    assert sorted(map(tuple, find_phrases(spark, f"{scratch}/index", wanted, "id").collect())) == sorted(expected)


def test_texts_are_ranked_in_parts_of_bounded_size(spark, monkeypatch):
    texts = [(k, " ".join(["cat"] * (k % 5 + 1) + ["dog"] * (5 - k % 5))) for k in range(60)]
    docs, searches = spark.createDataFrame(texts, "id long, text string"), spark.createDataFrame([(1, "cat")], "item int, text string")
    whole = rank_documents(docs, searches, "text", "id", "item", k=3)
    monkeypatch.setattr("lexitally.operators.search.WORDS_PER_TASK", 10)
    parts = rank_documents(docs, searches, "text", "id", "item", k=3)
    assert "hashpartitioning(id" in (plan := parts._jdf.queryExecution().executedPlan().toString())
    assert ", 36)" in plan  # 60 texts of 6 words
    assert [(r.pos, r.id) for r in parts.orderBy("pos").collect()] == [(1, 4), (2, 9), (3, 14)]
    assert sorted(parts.collect()) == sorted(whole.collect())


def test_frequent_words_of_a_stream_across_restarts(spark, scratch):
    draw, seen = random.Random(3), Counter()
    for _ in range(3):
        lines = [" ".join(f"w{min(int(draw.paretovariate(0.7)), 10**6)}" for _ in range(200)) for _ in range(40)]
        seen.update(word for line in lines for word in line.split())
        spark.createDataFrame([(line,) for line in [*lines, None]], "line string").coalesce(2).write.mode("append").parquet(f"{scratch}/t.parquet")
        words = tokenize(stream_table(spark, scratch, "t", max_files_per_trigger=1), "line")
        run_frequent_words(words, f"{scratch}/summaries", f"{scratch}/ck", size=300).awaitTermination()
    summary = read_summary(spark, f"{scratch}/summaries")
    counts, total = {row.word: row.cnt for row in summary.collect()}, sum(seen.values())
    assert len(counts) <= 300 and summary.first().total == total
    assert all(seen[word] - total / 300 <= counts.get(word, 0) <= seen[word] for word in seen)
    # A micro-batch that is run again after a crash changes nothing.
    last = spark.read.parquet(f"{scratch}/summaries").selectExpr("max(epoch)").first()[0]
    summary.write.mode("append").parquet(f"{scratch}/summaries/epoch={last}")
    assert {row.word: row.cnt for row in read_summary(spark, f"{scratch}/summaries").collect()} == counts
    assert {row.word for row in frequent_words(summary, 0.01).collect()} >= {w for w, n in seen.items() if n >= total * 0.014}
    nothing = spark.createDataFrame([], "word string")
    assert added(read_summary(spark, f"{scratch}/none"), nothing, 5).count() == 0
