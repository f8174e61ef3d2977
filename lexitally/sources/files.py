"""Reading text files and writing bucketed count files."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.operators.order import sort_buckets

_SCHEME_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]+:(//[^/]*)?"


def path_of(location: str) -> str:
    """The path of a location, without scheme or authority, normalised."""
    path = re.sub(_SCHEME_AUTHORITY, "", location)
    if not path.startswith("/"):
        path = posixpath.abspath(path)
    return posixpath.normpath(path)


def decoded_path(uri: Column | str = "_metadata.file_path") -> Column:
    """Decoded path (no scheme, no authority) of a file location, by default that of each row's file.

    Spark reports file locations as encoded URIs; ``+`` is protected before
    decoding so that it is not taken for a space.
    """
    uri = F.col(uri) if isinstance(uri, str) else uri
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, _SCHEME_AUTHORITY, "")


def plain_name(path: str) -> str:
    """``path`` for Spark's readers, which take some characters for a pattern, as a name with these characters."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def _matches(spark: SparkSession, path: str) -> tuple[list[str], list[tuple[str, str]]]:
    """The files, and the folders with their URIs, that a path or glob names; files with hidden names are left out.

    A path that exists is taken as it is, whatever characters it holds.
    """
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    found = [system.getFileStatus(location)] if system.exists(location) else system.globStatus(location) or []
    files, folders = [], []
    for status in found:
        name = status.getPath().toString()
        if status.isDirectory():
            folders.append((name, status.getPath().toUri().toString()))
        elif not status.getPath().getName().startswith(("_", ".")):
            files.append(name)
    return files, folders


def _spellings(folder: str) -> list[str]:
    """A folder's URI with a final slash; without a host it may have one or three slashes behind the scheme."""
    folder = folder.rstrip("/") + "/"
    without_host = re.match(r"([A-Za-z][A-Za-z0-9+.-]*:)(?://)?/(?!/)", folder)
    if not without_host:
        return [folder]
    path = folder[without_host.end() :]
    return [f"{without_host[1]}/{path}", f"{without_host[1]}///{path}"]


def path_below(path: Column, root: str | None) -> Column:
    """``path`` relative to ``root``; a path elsewhere stays whole, as all do without a root."""
    if root is None:
        return path
    prefix = path_of(root).rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def read_lines(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """One row per line of the text files that ``path`` names: ``(file, line)``.

    ``path`` is a file, a folder or a glob; names may hold any characters, and
    an existing one is never taken for a pattern. A folder stands for the files
    directly inside it. Text-file rules: names starting with ``_`` or ``.``
    are skipped, as are subfolders; ``.gz`` files are decompressed; LF, CR
    and CRLF end lines and the last line needs no end; a leading UTF-8
    byte-order mark is dropped; each maximal invalid UTF-8 subsequence
    becomes U+FFFD. An empty file gives no rows; a path that names nothing is
    an error.

    ``file`` is the file's path, relative to ``relative_to`` when given.
    """
    location = path_below(decoded_path("uri"), relative_to)
    return read_stored_lines(spark, path).select(location.alias("file"), F.make_valid_utf8("value").alias("line"))


def read_stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of ``read_lines`` with their bytes and file locations as stored: ``(uri, value)``.

    Subfolders are excluded by comparing the raw file location with the
    folder's, which Spark also does while listing, so their files are never
    opened; reading with recursive lookup keeps a ``key=value`` subfolder
    from being taken for a table partition.
    """
    files, folders = _matches(spark, path)
    parts = []
    if folders:
        names = [plain_name(name) for name, _ in folders]
        raw, uri = spark.read.option("recursiveFileLookup", "true").text(names), F.col("_metadata.file_path")
        ends = [end for _, folder in folders for end in _spellings(folder)]
        direct = [uri.startswith(end) & (F.locate("/", uri, len(end) + 1) == 0) for end in ends]
        parts.append(raw.where(reduce(or_, direct)))
    if files or not folders:
        parts.append(spark.read.text([plain_name(name) for name in files] or path))
    rows = [part.select(F.col("_metadata.file_path").alias("uri"), "value") for part in parts]
    return reduce(DataFrame.unionByName, rows)


def count_lines(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., bucket, value)`` rows where value is ``word TAB cnt``, no quoting."""
    return counts.select(
        *by,
        "bucket",
        F.concat(F.col("word"), F.lit("\t"), F.col("cnt").cast("string")).alias("value"),
    )


def write_counts(
    counts: DataFrame,
    path: str,
    range_partitions: int | None = None,
    mode: str = "errorifexists",
    by: Sequence[str] = (),
) -> None:
    """Write ``(by..., bucket, word, cnt)`` as ``path/bucket=N/part-*`` text files.

    Each line is ``word TAB cnt`` followed by LF, in UTF-8, with no header or
    quoting; lines are sorted by the UTF-8 bytes of ``word``. Empty buckets
    get no folder. The job fails if ``path`` exists (``mode``), and the
    output becomes visible only when Spark commits the whole job.

    ``by`` names columns that get a folder level above the bucket, one
    output per value (for example ``set_id``: ``path/set_id=S/bucket=N/``).

    By default every bucket is written by one task into one file. With
    ``range_partitions`` the rows are range-partitioned on ``(by...,
    bucket, word)`` into that many partitions, so a large vocabulary is
    sorted and written in parallel; a bucket's files then concatenate in
    name order to the same bytes as the single file.
    """
    folders = [*by, "bucket"]
    if range_partitions is not None and range_partitions < 1:
        raise ValueError("range_partitions must be at least 1")
    ordered = sort_buckets(counts.where(F.col("bucket").isNotNull()), range_partitions, by)
    count_lines(ordered, by).write.mode(mode).partitionBy(*by, "bucket").text(path)


def _read_output(spark: SparkSession, path: str, by: Sequence[str] = ()) -> DataFrame:
    """The raw lines of a ``write_counts`` output; an output without buckets has none."""
    raw = spark.read.text(plain_name(path))
    if "bucket" in raw.columns:
        return raw.select("*", F.col("_metadata.file_name").alias("file_name"))
    columns = ", ".join(f"`{c}` string" for c in ["value", *by, "bucket", "file_name"])
    return spark.createDataFrame([], columns)


def read_bucket_lines(spark: SparkSession, path: str, by: Sequence[str] = ()) -> DataFrame:
    """The lines of a ``write_counts`` output with their folders: ``(by..., bucket, line)``."""
    raw = _read_output(spark, path, by)
    return raw.select(*by, F.col("bucket").cast("int").alias("bucket"), F.col("value").alias("line"))


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a ``write_counts`` output: ``(bucket, part, line)``.

    ``part`` is the file's position within its bucket in name order, from 0.
    It is computed on the small table of file names and joined back, so no
    task ever holds a whole bucket.
    """
    raw = _read_output(spark, path).select(
        F.col("bucket").cast("int").alias("bucket"),
        "file_name",
        F.col("value").alias("line"),
    )
    files = raw.select("bucket", "file_name").distinct()
    ranked = files.withColumn(
        "part",
        (F.row_number().over(Window.partitionBy("bucket").orderBy("file_name")) - 1).cast("int"),
    )
    return raw.join(F.broadcast(ranked), ["bucket", "file_name"]).select("bucket", "part", "line")


def read_written_counts(spark: SparkSession, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Parse a ``write_counts`` output back into ``(by..., bucket, word, cnt)``."""
    raw = _read_output(spark, path, by)
    fields = F.split(F.col("value"), "\t", 2)
    return raw.select(
        *by,
        F.col("bucket").cast("int").alias("bucket"),
        fields.getItem(0).alias("word"),
        fields.getItem(1).cast("bigint").alias("cnt"),
    )


def read_written_set_counts(spark: SparkSession, path: str) -> DataFrame:
    """Parse a per-set ``write_counts`` output back into ``(set_id, bucket, word, cnt)``."""
    written = read_written_counts(spark, path, by=["set_id"])
    return written.withColumn("set_id", F.col("set_id").cast("bigint"))
