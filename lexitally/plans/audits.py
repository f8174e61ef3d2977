"""Checks on the counts: was every file read as expected, and do stored counts still hold?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import kept_token_array
from lexitally.operators.batches import latest_rows
from lexitally.operators.counts import distinct_row_tokens
from lexitally.plans import duckdb_sql as q
from lexitally.plans.lines import with_landing_shards
from lexitally.sources.files import decoded_path, path_below, path_of, read_stored_lines
from lexitally.sources.tables import load_table

# The same result stated in DuckDB SQL, over the tables registered as views by name.
STORED_COUNT_DIFFERENCES_SQL = (
    "WITH latest AS (SELECT file_id, max(listed_at) AS listed_at FROM text_files GROUP BY file_id), "
    "shards AS (SELECT file_id, min(shard) AS shard FROM text_files JOIN latest USING (file_id, listed_at) "
    "GROUP BY file_id), "
    f"kept AS ({q.kept('(SELECT DISTINCT * FROM text_lines)', 'line', 'file_id')}), "
    f"both_sides AS (SELECT shard, word, cnt AS stored, 0 AS recounted FROM ({q.latest_batch_rows()}) "
    "UNION ALL SELECT shard, word, 0, 1 FROM kept LEFT JOIN shards USING (file_id)) "
    "SELECT shard, word, CAST(sum(stored) AS BIGINT) AS stored, CAST(sum(recounted) AS BIGINT) AS recounted "
    "FROM both_sides GROUP BY shard, word HAVING sum(stored) != sum(recounted)"
)


RESCAN_LIST_SQL = (
    "WITH listed AS (SELECT file_id, path FROM text_files WHERE NOT regexp_matches(path, '(^|/)[_.][^/]*$') "
    "QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY listed_at DESC, path) = 1), "
    "scanned AS (SELECT file_id, count(*) AS lines, count(*) FILTER (readable = 0) AS unreadable FROM "
    "(SELECT file_id, line_no, count(line) AS readable FROM text_lines GROUP BY file_id, line_no) GROUP BY file_id) "
    "SELECT file_id, path, coalesce(lines, 0) AS lines, coalesce(unreadable, 0) AS unreadable "
    "FROM listed FULL JOIN scanned USING (file_id) WHERE lines IS NULL OR unreadable > 0"
)


def rescan_list(spark: SparkSession, root: str) -> DataFrame:
    """Landed files to scan again: ``(file_id, path, lines, unreadable)``.

    Those that were never scanned (0 lines), and those with a line that is
    null in every scan. Files whose names start with ``_`` or ``.`` are not
    scanned and not listed. ``path`` is the latest listed one. The lines are
    first reduced to whether each was read, so a large file is no large group.
    """
    name = F.regexp_extract("path", "[^/]*$", 0)
    files = load_table(spark, root, "text_files", ["file_id", "path", "listed_at"]).where(~F.substring(name, 1, 1).isin("_", "."))
    latest = F.min(F.struct((-F.unix_micros("listed_at")).alias("age"), "path"))["path"].alias("path")
    scanned = load_table(spark, root, "text_lines", ["file_id", "line_no", "line"]).groupBy("file_id", "line_no")
    scanned = scanned.agg(F.count("line").alias("readable")).groupBy("file_id")
    scanned = scanned.agg(F.count("*").alias("lines"), F.count_if(F.col("readable") == 0).alias("unreadable"))
    both = files.groupBy("file_id").agg(latest).join(scanned, "file_id", "full")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "unreadable")]
    return both.where("lines is null or unreadable > 0").select("file_id", "path", *numbers)


def stored_count_differences(spark: SparkSession, root: str) -> DataFrame:
    """Where the stored count batches differ from a recount of the lines: ``(shard, word, stored, recounted)``.

    The stored side takes each batch's latest write; the recount takes exact
    copies of a line once. A side that lacks the shard and word has 0. Both
    sides meet in one aggregation, so neither has to be joined to the other
    and null shards form one group.
    """
    zero = F.lit(0).cast("bigint")
    stored = latest_rows(load_table(spark, root, "count_batches"))
    stored = stored.select("shard", "word", F.col("cnt").alias("stored"), zero.alias("recounted"))
    words = distinct_row_tokens(load_table(spark, root, "text_lines"), "line", ["file_id"])
    per_file = words.groupBy("file_id", "word").agg(F.count("*").alias("recounted"))
    recounted = with_landing_shards(spark, root, per_file).select("shard", "word", zero.alias("stored"), "recounted")
    sums = [F.sum(side).alias(side) for side in ("stored", "recounted")]
    return stored.unionByName(recounted).groupBy("shard", "word").agg(*sums).where("stored != recounted")


def file_report(spark: SparkSession, folder: str, listing: DataFrame, relative_to: str) -> DataFrame:
    """What reading ``folder`` makes of every listed file: ``(file, read, lines, damaged_lines, kept)``.

    ``listing`` has one row per file with its path below ``relative_to`` in
    ``file``. Files directly in the folder are read unless their name starts
    with ``_`` or ``.``; for others the numbers are null. A damaged line holds
    bytes that are not valid UTF-8. ``kept`` counts the kept tokens, so its sum
    is that of the job's counts. A file without lines has 0 throughout.
    """
    line = F.make_valid_utf8("value")
    found = read_stored_lines(spark, folder).groupBy("uri").agg(
        F.count("*").alias("lines"),
        F.count_if(~F.is_valid_utf8("value")).alias("damaged_lines"),
        F.sum(F.size(kept_token_array(line)).cast("bigint")).alias("kept"),
    )
    numbers = ["lines", "damaged_lines", "kept"]
    found = found.select(path_below(decoded_path("uri"), relative_to).alias("file"), *numbers)
    prefix = path_of(folder)[len(path_of(relative_to).rstrip("/")) + 1 :] + "/"
    name = F.substring(F.col("file"), len(prefix) + 1, 1 << 30)
    read = F.col("file").startswith(prefix) & ~F.contains(name, F.lit("/")) & ~F.substring(name, 1, 1).isin("_", ".")
    report = listing.select("file", read.alias("read")).join(found, "file", "left")
    return report.select("file", "read", *(F.when(F.col("read"), F.coalesce(n, F.lit(0))).alias(n) for n in numbers))
