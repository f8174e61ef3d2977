"""Token-frequency analytics on Spark.

Split text on whitespace, keep the words whose initial letter is in a chosen
set (m, n, o, p and q by default), count them overall, per line, per shard or
per letter set, merge stored partial counts, and write sorted tab-separated
count files with one bucket per letter.
"""

from lexitally.functions.text import DEFAULT_LETTERS
from lexitally.operators import (
    assign_bucket,
    count_words,
    filter_initial,
    initial_counts,
    merge_counts,
    sort_buckets,
    tally_lines,
    tally_shards,
    tokenize,
)
from lexitally.plans.job import count_job
from lexitally.sources import read_lines, write_counts

__all__ = [
    "DEFAULT_LETTERS",
    "assign_bucket",
    "count_job",
    "count_words",
    "filter_initial",
    "initial_counts",
    "merge_counts",
    "read_lines",
    "sort_buckets",
    "tally_lines",
    "tally_shards",
    "tokenize",
    "write_counts",
]
