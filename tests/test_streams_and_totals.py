"""Stored totals and streams: merges happen once per batch, restarts lose nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from lexitally.plans.streams import inbox_totals
from lexitally.sources.totals import read_deliveries, read_totals, upsert_totals
from lexitally.streaming.totals import (
    batch_write_partial,
    kept_word_partial,
    run_into_totals,
    stream_folder_lines,
)
from lexitally.operators import fold_batches


def _counts(spark, pairs):
    return spark.createDataFrame(pairs, "word string, cnt bigint")


def test_upsert_adds_each_batch_once(spark, scratch):
    table = f"{scratch}/totals"
    assert read_totals(spark, table) is None
    upsert_totals(spark, table, _counts(spark, [("me", 2), ("no", 1)]), "a")
    upsert_totals(spark, table, _counts(spark, [("me", 3), ("qq", 2147483647)]), "b")
    again = upsert_totals(spark, table, _counts(spark, [("me", 100)]), "b")
    assert rows_of(again) == [("me", 5), ("no", 1), ("qq", 2147483647)]
    upsert_totals(spark, table, _counts(spark, [("qq", 1)]), "c")
    assert rows_of(read_totals(spark, table)) == [("me", 5), ("no", 1), ("qq", 2147483648)]
    assert read_deliveries(spark, table).select("delivery").distinct().count() == 3


def test_delivery_cut_short_is_completed(spark, scratch):
    table = f"{scratch}/totals"
    upsert_totals(spark, table, _counts(spark, [("me", 2), ("no", 4)]).coalesce(1), "a")
    # As if the writer had died with its file in place but the job not ended.
    (folder,) = [name for name in os.listdir(table) if name.startswith("delivery=")]
    os.remove(f"{table}/{folder}/_SUCCESS")
    upsert_totals(spark, table, _counts(spark, [("me", 2), ("no", 4), ("qq", 1)]), "a")
    assert rows_of(read_totals(spark, table)) == [("me", 2), ("no", 4), ("qq", 1)]


def _land(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, f".tmp-{name}")
    with open(tmp, "w") as f:
        f.write(text)
    os.replace(tmp, os.path.join(folder, name))


def test_inbox_counts_each_file_once_across_restarts(spark, scratch):
    inbox, work = f"{scratch}/inbox", f"{scratch}/work"
    _land(inbox, "a.txt", "me me no")
    _land(inbox, "_hidden.txt", "me")
    _land(f"{inbox}/sub", "c.txt", "me")
    first = inbox_totals(spark, inbox, work)
    assert rows_of(first) == [(0, "me", 2), (1, "no", 1)]
    # Nothing new: a restart adds nothing.
    assert rows_of(inbox_totals(spark, inbox, work)) == rows_of(first)
    _land(inbox, "b.txt", "me qq\nMe")
    _land(inbox, "d.txt", "oo")
    after = inbox_totals(spark, inbox, work, max_files_per_trigger=1)
    assert rows_of(after) == [(0, "Me", 1), (0, "me", 3), (1, "no", 1), (2, "oo", 1), (4, "qq", 1)]


def test_replayed_micro_batch_is_not_counted_twice(spark, scratch):
    inbox, work = f"{scratch}/inbox", f"{scratch}/work"
    _land(inbox, "a.txt", "me me")
    inbox_totals(spark, inbox, work)
    # Replaying epoch 0 (as after a crash between the merge and the commit of
    # the stream's progress) must leave the totals as they are.
    replay = spark.createDataFrame([("me", 2)], "word string, cnt bigint")
    upsert_totals(spark, f"{work}/totals", replay, f"{work}/checkpoint epoch-0")
    assert rows_of(read_totals(spark, f"{work}/totals")) == [("me", 2)]


def test_stream_of_batches_folds_rewrites(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    schema = "batch_id long, shard string, word string, cnt long, written_at timestamp"
    waves = [
        [(1, "s", "me", 2, "2026-01-01 00:00:00"), (2, "t", "no", 4, "2026-01-01 00:00:00")],
        [(1, "s", "me", 3, "2026-01-01 00:00:00"), (1, "s", None, 1, "2026-01-01 00:00:00")],
        [(1, "s", "me", 7, "2026-01-05 00:00:00"), (2, "t", "no", None, "2026-01-01 00:00:00")],
    ]
    keys = ["batch_id", "written_at", "word"]
    for wave in waves:
        df = spark.createDataFrame(wave, schema.replace("timestamp", "string"))
        df.withColumn("written_at", F.to_timestamp("written_at")).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        run_into_totals(stream, batch_write_partial, keys, f"{work}/totals", f"{work}/ck").awaitTermination()
    stored = read_totals(spark, f"{work}/totals")
    batch = spark.read.parquet(landing)
    assert rows_of(fold_batches(stored).select("word", "cnt")) == rows_of(fold_batches(batch).select("word", "cnt"))
    assert rows_of(fold_batches(batch).select("word", "cnt")) == [("me", 7), ("no", 4)]


def test_line_stream_matches_batch_count(spark, scratch):
    inbox, work = f"{scratch}/inbox", f"{scratch}/work"
    texts = ["me no me", "MIND the gap", "", "qq qq oo", "peter Peter p."]
    for i, t in enumerate(texts):
        _land(inbox, f"f{i}.txt", t)
        stream = stream_folder_lines(spark, inbox)
        run_into_totals(stream, kept_word_partial("line"), ["word"], f"{work}/totals", f"{work}/ck").awaitTermination()
    expected = {}
    for t in texts:
        for w in t.split():
            if w[0] in "mnopqMNOPQ":
                expected[w] = expected.get(w, 0) + 1
    assert dict(rows_of(read_totals(spark, f"{work}/totals"))) == expected


def test_running_totals_resume_from_state(spark, scratch):
    from lexitally.operators.tokens import kept_tokens
    from lexitally.streaming.running import current_totals, run_running_totals

    inbox, work = f"{scratch}/inbox", f"{scratch}/work"
    texts = ["me no me", "MIND the gap", "", "qq qq oo", "me"]
    for i, t in enumerate(texts):
        _land(inbox, f"f{i}.txt", t)
        tokens = kept_tokens(stream_folder_lines(spark, inbox), "line")
        run_running_totals(tokens, ["word"], f"{work}/changes", f"{work}/ck").awaitTermination()
    totals = current_totals(spark, f"{work}/changes", ["word"], "word string, cnt bigint")
    assert rows_of(totals) == [("MIND", 1), ("me", 3), ("no", 1), ("oo", 1), ("qq", 2)]
    # Each epoch logs only the words it changed.
    log = spark.read.parquet(f"{work}/changes")
    last = log.agg(F.max("epoch")).first()[0]
    assert rows_of(log.where(F.col("epoch") == last).select("word", "cnt")) == [("me", 3)]


def test_running_totals_replayed_epoch_changes_nothing(spark, scratch):
    from lexitally.streaming.running import current_totals

    changes = f"{scratch}/changes"
    spark.createDataFrame([("me", 2), ("no", 1)], "word string, cnt bigint").write.parquet(f"{changes}/epoch=0")
    spark.createDataFrame([("me", 5)], "word string, cnt bigint").write.parquet(f"{changes}/epoch=1")
    # Replaying epoch 1 appends the same rows to its folder again.
    spark.createDataFrame([("me", 5)], "word string, cnt bigint").write.mode("append").parquet(f"{changes}/epoch=1")
    assert rows_of(current_totals(spark, changes, ["word"], "word string, cnt bigint")) == [("me", 5), ("no", 1)]


def test_running_totals_of_an_empty_log(spark, scratch):
    from lexitally.streaming.running import current_totals

    empty = current_totals(spark, f"{scratch}/none", ["word"], "word string, cnt bigint")
    assert empty.count() == 0 and empty.columns == ["word", "cnt"]


def test_running_batch_writes_fold_like_the_table(spark, scratch):
    from lexitally.streaming.running import current_totals, run_running_totals

    landing, work = f"{scratch}/landing", f"{scratch}/work"
    schema = "batch_id long, shard string, word string, cnt long, written_at timestamp"
    waves = [
        [(1, "s", "me", 2, "2026-01-01 00:00:00"), (2, "t", "no", 4, "2026-01-01 00:00:00")],
        [(1, "s", "me", 3, "2026-01-01 00:00:00"), (1, "s", None, 1, "2026-01-01 00:00:00")],
        [(1, "s", "me", 7, "2026-01-05 00:00:00"), (2, "t", "no", None, "2026-01-01 00:00:00")],
    ]
    keys = ["batch_id", "written_at", "word"]
    for wave in waves:
        df = spark.createDataFrame(wave, schema.replace("timestamp", "string"))
        df.withColumn("written_at", F.to_timestamp("written_at")).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing).select(*keys, "cnt")
        run_running_totals(stream, keys, f"{work}/changes", f"{work}/ck", value=F.col("cnt")).awaitTermination()
    stored = current_totals(
        spark, f"{work}/changes", keys, "batch_id bigint, written_at timestamp, word string, cnt bigint"
    )
    batch = spark.read.parquet(landing)
    assert rows_of(fold_batches(stored).select("word", "cnt")) == rows_of(fold_batches(batch).select("word", "cnt"))


def test_stream_query_rerun_returns_the_same_totals(spark, data_root, scratch):
    from lexitally.plans.streams import streamed_record_source_counts

    root, work = f"{data_root}/sf0.001", f"{scratch}/work"
    first = rows_of(streamed_record_source_counts(spark, root, work))
    assert rows_of(streamed_record_source_counts(spark, root, work)) == first


def test_running_totals_survive_a_crash_before_the_commit(spark, scratch):
    from lexitally.operators.tokens import kept_tokens
    from lexitally.streaming.running import current_totals, run_running_totals

    inbox, work = f"{scratch}/inbox", f"{scratch}/work"

    def run():
        tokens = kept_tokens(stream_folder_lines(spark, inbox), "line")
        run_running_totals(tokens, ["word"], f"{work}/changes", f"{work}/ck").awaitTermination()

    _land(inbox, "a.txt", "me no me")
    run()
    _land(inbox, "b.txt", "me qq")
    run()
    # As if the stream died after its sink wrote epoch 1 but before it
    # recorded the epoch as done: the restart runs epoch 1 again.
    commits = f"{work}/ck/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    epoch = spark.read.parquet(f"{work}/changes").where(F.col("epoch") == last)
    assert epoch.count() == 4
    totals = current_totals(spark, f"{work}/changes", ["word"], "word string, cnt bigint")
    assert rows_of(totals) == [("me", 3), ("no", 1), ("qq", 1)]


def test_merges_from_the_same_state_all_count(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    table = f"{scratch}/totals"
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda n: upsert_totals(spark, table, _counts(spark, [("me", n)]), f"run {n}"), (1, 10, 100)))
    assert rows_of(read_totals(spark, table)) == [("me", 111)]


def test_two_streams_share_a_table(spark, scratch):
    for name in ("one", "two"):
        _land(f"{scratch}/{name}", "a.txt", "me no")
        stream = stream_folder_lines(spark, f"{scratch}/{name}")
        partial = kept_word_partial("line")
        run_into_totals(stream, partial, ["word"], f"{scratch}/totals", f"{scratch}/ck-{name}").awaitTermination()
    assert rows_of(read_totals(spark, f"{scratch}/totals")) == [("me", 2), ("no", 2)]


def test_second_delivery_of_records_is_added(spark, data_root, scratch):
    from lexitally.plans.batches import merge_fresh_record_counts

    root = f"{data_root}/sf0.001"
    first, again, other = (
        dict(rows_of(merge_fresh_record_counts(spark, root, f"{scratch}/totals", key))) for key in ("a", "a", "b")
    )
    assert first == again and sum(other.values()) > sum(first.values())


def test_kept_totals_need_a_name_for_each_delivery(spark, data_root, scratch):
    from lexitally.plans.batches import merge_fresh_record_counts

    with pytest.raises(ValueError, match="batch_key"):
        merge_fresh_record_counts(spark, f"{data_root}/sf0.001", f"{scratch}/totals")


def test_table_stream_reads_files_in_several_batches(spark, scratch):
    from lexitally.streaming.totals import stream_table

    for n in range(3):
        spark.createDataFrame([(f"me w{n}",)], "line string").coalesce(1).write.mode("append").parquet(f"{scratch}/t.parquet")
    stream, epochs = stream_table(spark, scratch, "t", max_files_per_trigger=1), []
    query = stream.writeStream.foreachBatch(lambda batch, epoch: epochs.append(batch.count()))
    query.option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start().awaitTermination()
    assert epochs == [1, 1, 1]
