"""Properties every route and layout must share, checked on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import rows_of
from lexitally.operators import (
    count_words,
    fold_batches,
    initial_counts,
    kept_tokens,
    merge_counts,
    rank_in_bucket,
    sort_buckets,
    tally_by,
    tally_lines,
    tally_shards,
    tally_within_rows,
)
from lexitally.plans.job import PRESUM_ROUTES, job_counts
from lexitally.sources.tables import load_table


def _documents(spark, data_root):
    return load_table(spark, f"{data_root}/sf0.01", "documents", ["doc_id", "source", "text"])


def test_four_routes_agree(spark, data_root):
    docs = _documents(spark, data_root)
    direct = rows_of(count_words(kept_tokens(docs, "text")))
    per_line = tally_lines(docs, "text", ["doc_id"]).select("word", "cnt")
    per_shard = tally_shards(docs, "text", "source").select("word", "cnt")
    negative = F.xxhash64("doc_id") < 0
    halves = [count_words(kept_tokens(docs.where(cond), "text")) for cond in (negative, ~negative)]
    assert rows_of(merge_counts(per_line)) == direct
    assert rows_of(merge_counts(per_shard)) == direct
    assert rows_of(merge_counts(*halves)) == direct
    in_rows = tally_within_rows(docs, "text", ["doc_id"]).select("word", "cnt")
    assert rows_of(merge_counts(in_rows)) == direct


def test_job_routes_agree(spark, data_root):
    docs = _documents(spark, data_root).select(F.col("source").alias("file"), F.col("text").alias("line"))
    results = [rows_of(job_counts(docs, presum=p)) for p in PRESUM_ROUTES]
    assert results[0] == results[1] == results[2]


def test_in_row_tally_matches_grouped_tally(spark):
    texts = [(1, "me me Me no me, no"), (2, ""), (3, None), (4, "qq"), (5, "x y z"), (6, "mm mm mm mm")]
    df = spark.createDataFrame(texts, "id long, text string")
    assert rows_of(tally_within_rows(df, "text", ["id"])) == rows_of(tally_by(df, "text", ["id"]))


def test_result_does_not_depend_on_partitioning(spark, data_root):
    docs = _documents(spark, data_root)
    base = rows_of(initial_counts(docs, "text"))
    for n in (1, 3, 17):
        assert rows_of(initial_counts(docs.repartition(n), "text")) == base


def test_sum_of_counts_is_number_of_kept_tokens(spark, data_root):
    docs = _documents(spark, data_root)
    kept = kept_tokens(docs, "text").count()
    total = initial_counts(docs, "text").agg(F.sum("cnt")).first()[0]
    assert total == kept == 59898


def test_tally_levels(spark):
    rows = [(1, "a", "me me\nme no"), (2, "b", "me"), (3, "b", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert rows_of(tally_lines(df, "text", ["doc_id"])) == [
        (1, 0, "me", 2), (1, 1, "me", 1), (1, 1, "no", 1), (2, 0, "me", 1),
    ]
    assert rows_of(tally_shards(df, "text", "source")) == [("a", "me", 3), ("a", "no", 1), ("b", "me", 1)]
    assert rows_of(merge_counts(tally_shards(df, "text", "source"))) == [("me", 4), ("no", 1)]


def test_rank_in_bucket_matches_window(spark, data_root):
    docs = _documents(spark, data_root)
    counts = initial_counts(docs, "text")
    ranked = rank_in_bucket(counts, range_partitions=13)
    expected = counts.selectExpr("bucket", "word", "cnt", "row_number() OVER (PARTITION BY bucket ORDER BY word) AS pos")
    assert rows_of(ranked.select("bucket", "word", "cnt", "pos")) == rows_of(expected)


def test_sort_buckets_orders_each_partition(spark):
    words = ["never", "Never", "mmm", "MIND", "me", "qq", "oopen", "new"]
    counts = initial_counts(spark.createDataFrame([(" ".join(words),)], "text string"), "text")
    parts = sort_buckets(counts).rdd.glom().collect()
    for part in parts:
        keys = [(r.bucket, r.word.encode()) for r in part]
        assert keys == sorted(keys)
    assert sum(len(p) for p in parts) == len(set(words))


def test_counting_plan_is_partial_aggregate_without_python(spark, data_root):
    plan = initial_counts(_documents(spark, data_root), "text")._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_batch_written_twice_counts_once(spark):
    rows = [
        (1, "s", "me", 2, "2026-01-01 00:00:00"),
        (1, "s", "me", 2, "2026-01-02 00:00:00"),
        (1, "s", "me", 1, "2026-01-02 00:00:00"),
        (2, "t", "me", 5, "2026-01-01 00:00:00"),
        (2, "t", None, 5, "2026-01-01 00:00:00"),
        (2, "t", "no", None, "2026-01-01 00:00:00"),
        (3, "t", "mm", 2147483647, "2026-01-01 00:00:00"),
        (4, "t", "mm", 2147483647, "2026-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "batch_id long, shard string, word string, cnt long, written_at string")
    df = df.withColumn("written_at", F.to_timestamp("written_at"))
    assert rows_of(fold_batches(df)) == [("me", 8, 2), ("mm", 4294967294, 2)]


def test_word_totals_equal_the_fold_without_batch_counts(spark, data_root):
    from lexitally.operators import word_totals

    for scale in ("sf0.01", "odd"):
        stored = spark.read.parquet(f"{data_root}/{scale}/count_batches.parquet")
        assert rows_of(word_totals(stored)) == rows_of(fold_batches(stored).select("word", "cnt"))


def test_pair_by_letter_meets_every_pair_once(spark):
    from lexitally.operators.letter_sets import pair_by_letter

    counts = spark.createDataFrame(
        [(f"m{i}", i, "m") for i in range(40)] + [("kx", 1, "k")], "word string, cnt bigint, letter string"
    )
    pairs = spark.createDataFrame(
        [(s, 0, "m") for s in range(30)] + [(99, 1, "k"), (98, 2, "q")], "set_id bigint, bucket int, letter string"
    )
    plain = rows_of(counts.join(pairs, "letter").select("set_id", "bucket", "word", "cnt"))
    for cells in (1, 2, 9, 50):
        grid = pair_by_letter(counts, pairs, cells).select("set_id", "bucket", "word", "cnt")
        assert rows_of(grid) == plain
    assert len(plain) == 40 * 30 + 1
