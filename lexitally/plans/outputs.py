"""Queries over written count outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.plans import duckdb_sql as q
from lexitally.plans.job import merge_outputs
from lexitally.plans.lines import line_initial_counts
from lexitally.plans.records import record_initial_counts
from lexitally.sources.files import write_counts
from lexitally.sources.tables import fresh_folder

# The same results stated in DuckDB SQL, over the tables registered as views by name.
MERGED_OUTPUT_COUNTS_SQL = (
    f"SELECT {q.BUCKET} AS bucket, word, count(*) AS cnt FROM ("
    f"SELECT word FROM ({q.kept('text_lines', 'line')}) UNION ALL "
    f"SELECT word FROM ({q.kept('text_records', 'text')})) GROUP BY word"
)


def merged_line_and_record_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Write the counts of the scanned lines and of the records as two outputs,
    then fold both outputs into one new output: ``(bucket, word, cnt)``.

    The result equals one count over the lines and the records together.
    """
    lines_out = fresh_folder(spark, "counts-lines")
    records_out = fresh_folder(spark, "counts-records")
    write_counts(line_initial_counts(spark, root), lines_out)
    write_counts(record_initial_counts(spark, root), records_out)
    return merge_outputs(spark, [lines_out, records_out], fresh_folder(spark, "counts-merged"))
