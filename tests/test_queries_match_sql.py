"""Every named query against the same result stated in DuckDB SQL, on the test tables.

``sf0.01`` is the regular sample; ``odd`` holds nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from helpers import columns_of_sql, duck, rows_of, rows_of_sql
from lexitally.plans import audits, batches, corpus, insights, lines, outputs, records, streams

CASES = [
    (lines.line_initial_counts, lines.LINE_INITIAL_COUNTS_SQL),
    (lines.line_token_counts, lines.LINE_TOKEN_COUNTS_SQL),
    (lines.line_bucket_ranks, lines.LINE_BUCKET_RANKS_SQL),
    (lines.line_bucket_summary, lines.LINE_BUCKET_SUMMARY_SQL),
    (lines.top_line_words, lines.TOP_LINE_WORDS_SQL),
    (lines.file_tally, lines.FILE_TALLY_SQL),
    (lines.line_tally, lines.LINE_TALLY_SQL),
    (lines.landing_shard_tally, lines.LANDING_SHARD_TALLY_SQL),
    (lines.written_line_counts, lines.LINE_COUNT_FILE_LINES_SQL),
    (records.record_tokens, records.RECORD_TOKENS_SQL),
    (records.record_kept_tokens, records.RECORD_KEPT_TOKENS_SQL),
    (records.record_line_tally, records.RECORD_LINE_TALLY_SQL),
    (records.record_source_tally, records.RECORD_SOURCE_TALLY_SQL),
    (records.record_initial_counts, records.RECORD_INITIAL_COUNTS_SQL),
    (records.record_day_tally, records.RECORD_DAY_TALLY_SQL),
    (records.letter_set_validity, records.LETTER_SET_VALIDITY_SQL),
    (records.record_letter_set_counts, records.LETTER_SET_COUNTS_SQL),
    (records.record_letter_set_files, records.LETTER_SET_COUNTS_SQL),
    (batches.batch_buckets, batches.BATCH_BUCKETS_SQL),
    (batches.batch_word_sums, batches.BATCH_WORD_SUMS_SQL),
    (batches.batch_word_totals, batches.BATCH_WORD_TOTALS_SQL),
    (batches.batch_shard_totals, batches.BATCH_SHARD_TOTALS_SQL),
    (batches.merge_fresh_record_counts, batches.STORED_PLUS_FRESH_TOTALS_SQL),
    (corpus.document_initial_counts, corpus.DOCUMENT_INITIAL_COUNTS_SQL),
    (corpus.document_source_tally, corpus.DOCUMENT_SOURCE_TALLY_SQL),
    (corpus.document_line_tally, corpus.DOCUMENT_LINE_TALLY_SQL),
    (corpus.page_initial_counts, corpus.PAGE_INITIAL_COUNTS_SQL),
    (corpus.conversation_role_tally, corpus.CONVERSATION_ROLE_TALLY_SQL),
    (streams.streamed_line_counts, lines.LINE_INITIAL_COUNTS_SQL),
    (streams.streamed_record_source_counts, records.RECORD_SOURCE_COUNTS_SQL),
    (streams.streamed_batch_totals, batches.BATCH_WORD_TOTALS_ONLY_SQL),
    (streams.streamed_hourly_counts, streams.HOURLY_COUNTS_SQL),
    (audits.rescan_list, audits.RESCAN_LIST_SQL),
    (insights.phrase_places, insights.PHRASE_PLACES_SQL),
    (insights.distinct_words_by_period, insights.DISTINCT_WORDS_SQL),
    (insights.misspelt_words, insights.MISSPELLINGS_SQL),
    (audits.stored_count_differences, audits.STORED_COUNT_DIFFERENCES_SQL),
    (records.record_word_weights, records.RECORD_WORD_WEIGHTS_SQL),
    (outputs.merged_line_and_record_outputs, outputs.MERGED_OUTPUT_COUNTS_SQL),
    (lines.distinct_line_initial_counts, lines.DISTINCT_LINE_INITIAL_COUNTS_SQL),
    (records.distinct_record_initial_counts, records.DISTINCT_RECORD_INITIAL_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, scale, query, sql):
    tables = f"{data_root}/{scale}"
    con = duck(tables)
    result = query(spark, tables)
    assert result.columns == columns_of_sql(con, sql)
    assert rows_of(result) == rows_of_sql(con, sql)


SCORED = [
    (insights.ranked_documents, insights.RANKED_DOCUMENTS_SQL),
    (insights.word_pairs, insights.WORD_PAIRS_SQL),
    (insights.word_jumps, insights.WORD_JUMPS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", SCORED, ids=[q.__name__ for q, _ in SCORED])
def test_scored_query_matches_sql(spark, data_root, scale, query, sql):
    """Rows are equal; scores, the last column, are sums of doubles and equal to 9 digits."""
    tables = f"{data_root}/{scale}"
    con = duck(tables)
    result = query(spark, tables)
    assert result.columns == columns_of_sql(con, sql)
    found, expected = rows_of(result), rows_of_sql(con, sql)
    assert [row[:-1] for row in found] == [row[:-1] for row in expected]
    assert [row[-1] for row in found] == pytest.approx([row[-1] for row in expected], rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimate_within_five_percent(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    exact = dict(
        (b, w) for b, w, _ in rows_of_sql(duck(tables), lines.LINE_BUCKET_SUMMARY_SQL)
    )
    estimate = dict(rows_of(lines.line_distinct_estimate(spark, tables)))
    assert estimate.keys() == exact.keys()
    for bucket, words in exact.items():
        assert abs(estimate[bucket] - words) <= 0.05 * words


def test_ranged_files_concatenate_to_sorted_buckets(spark, data_root):
    tables = f"{data_root}/sf0.01"
    written = lines.ranged_line_counts(spark, tables, range_partitions=16).collect()
    by_bucket: dict[int, list] = {}
    for r in written:
        by_bucket.setdefault(r.bucket, []).append(r)
    assert max(len({r.part for r in rs}) for rs in by_bucket.values()) > 1
    expected = rows_of_sql(duck(tables), lines.LINE_COUNT_FILE_LINES_SQL)
    assert sorted(((r.bucket, r.line) for r in written), key=repr) == expected
    for rows in by_bucket.values():
        # Lines in file order, within a file in written order, must be sorted by
        # the UTF-8 bytes of the word.
        parts = sorted({r.part for r in rows})
        assert parts == list(range(len(parts)))
        words = [r.line.split("\t")[0].encode() for r in sorted(rows, key=lambda r: r.part)]
        assert words == sorted(words)
