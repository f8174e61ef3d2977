"""DataFrame-to-DataFrame operators; each composes with ``DataFrame.transform``."""

from lexitally.operators.batches import (
    counted_rows,
    fold_batches,
    latest_rows,
    latest_writes,
    shard_totals,
    word_totals,
)
from lexitally.operators.counts import (
    count_words,
    initial_counts,
    merge_counts,
    split_lines,
    sum_counts,
    tally_by,
    tally_lines,
    tally_shards,
    tally_within_rows,
    word_weights,
)
from lexitally.operators.letter_sets import (
    check_letter_sets,
    counts_by_letter_set,
    pair_by_letter,
    set_letters,
)
from lexitally.operators.order import rank_in_bucket, sort_buckets
from lexitally.operators.summary import approx_distinct_words, bucket_summary
from lexitally.operators.tokens import assign_bucket, filter_initial, kept_tokens, tokenize

__all__ = [
    "approx_distinct_words",
    "assign_bucket",
    "bucket_summary",
    "check_letter_sets",
    "count_words",
    "counted_rows",
    "counts_by_letter_set",
    "filter_initial",
    "fold_batches",
    "initial_counts",
    "kept_tokens",
    "latest_rows",
    "latest_writes",
    "merge_counts",
    "pair_by_letter",
    "rank_in_bucket",
    "set_letters",
    "shard_totals",
    "sort_buckets",
    "split_lines",
    "sum_counts",
    "tally_by",
    "tally_lines",
    "tally_shards",
    "tally_within_rows",
    "tokenize",
    "word_totals",
    "word_weights",
]
