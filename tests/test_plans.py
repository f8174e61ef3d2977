"""The physical plans keep the properties the queries rely on at scale."""

from __future__ import annotations

import gzip
import os
import re

from lexitally import read_lines
from lexitally.operators import initial_counts, tally_lines, tally_shards
from lexitally.plans import batches, corpus
from lexitally.sources.tables import load_table


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_count_has_one_hash_exchange_after_a_partial_aggregate(spark, data_root):
    docs = load_table(spark, f"{data_root}/sf0.01", "documents", ["text"])
    plan = _planned(initial_counts(docs, "text"))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert plan.index("Exchange hashpartitioning(word") < plan.index("partial_count")
    assert "ReadSchema: struct<text:string>" in plan
    assert "Python" not in plan


def test_shard_tally_presums_before_the_shuffle(spark, data_root):
    docs = load_table(spark, f"{data_root}/sf0.01", "documents", ["source", "text"])
    plan = _planned(tally_shards(docs, "text", "source"))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "partial_count" in plan


def test_document_line_tally_needs_no_shuffle(spark, data_root):
    plan = _planned(corpus.document_line_tally(spark, f"{data_root}/sf0.01"))
    assert "Exchange hashpartitioning" not in plan
    docs = load_table(spark, f"{data_root}/sf0.01", "documents", ["doc_id", "text"])
    assert "Exchange hashpartitioning" in _planned(tally_lines(docs, "text", ["doc_id"]))


def test_latest_batch_writes_are_broadcast_when_small(spark, data_root):
    plan = _executed(batches.batch_word_totals(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_subfolder_files_are_never_opened(spark, scratch):
    with open(os.path.join(scratch, "a.txt.gz"), "wb") as f:
        f.write(gzip.compress(b"ma mb"))
    os.makedirs(os.path.join(scratch, "sub"))
    # Made-up bytes that are not gzip data: opening the file would fail the job.
    with open(os.path.join(scratch, "sub", "broken.gz"), "wb") as f:
        f.write(b"not gzip data")
    assert sorted(r.line for r in read_lines(spark, scratch).collect()) == ["ma mb"]


def test_shard_word_tally_joins_tallies_not_lines(spark, data_root):
    from lexitally.plans import lines

    plan = _planned(lines.landing_shard_tally(spark, f"{data_root}/sf0.01"))
    assert "Exchange hashpartitioning(file_id" in plan
    assert not re.search(r"Exchange hashpartitioning.*\n[^\n]*line#", plan)


def test_distinct_rows_are_found_without_shuffling_their_text(spark, data_root):
    from lexitally.plans import lines

    distinct = lines.distinct_line_initial_counts(spark, f"{data_root}/sf0.01")
    below = _planned(distinct).split("Exchange hashpartitioning(file_id")[1]
    assert "_text" in below.split("\n")[1] and not re.search(r"\bline#", below.split("\n")[1])


def test_batch_sums_without_distinct_batches_shuffle_once(spark, data_root):
    from lexitally.operators import shard_totals, word_totals

    stored = load_table(spark, f"{data_root}/sf0.01", "count_batches")
    for totals in (word_totals(stored), shard_totals(stored)):
        big_side = _planned(totals).split("BroadcastExchange")[0]
        assert len(re.findall(r"Exchange hashpartitioning", big_side)) == 1


def test_letter_set_counts_shuffle_once_and_broadcast_the_set_letters(spark, data_root):
    from lexitally.operators import counts_by_letter_set

    root = f"{data_root}/sf0.01"
    records = load_table(spark, root, "text_records", ["text"])
    sets = load_table(spark, root, "letter_sets", ["set_id", "letters"])
    plan = _planned(counts_by_letter_set(records, "text", sets))
    big_side = plan.split("BroadcastExchange")[0]
    assert len(re.findall(r"Exchange hashpartitioning\(word", big_side)) == 1
    assert plan.index("Exchange hashpartitioning(word") < plan.index("partial_count")
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan
