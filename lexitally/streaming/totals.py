"""Running totals kept current while input arrives as a stream.

Every stream here has the same shape: a file source (new Parquet or text
files in a folder), a stateless transform of each micro-batch into partial
counts, and a ``foreachBatch`` sink that merges them into a stored totals
table (``lexitally.sources.totals``) as a delivery named by the checkpoint
folder and the epoch, so several streams can share a table.

Restarts are exact. The checkpoint folder records which files each
micro-batch read; a micro-batch cut short is replayed with the same files
and the same epoch id, and the totals table skips an epoch it has already
merged. Nothing is kept in streaming state, so the totals table is the only
copy of the running counts and can be read at any time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexitally.functions.text import DEFAULT_LETTERS
from lexitally.operators.counts import tally_by
from lexitally.sources.files import decoded_path, path_of, plain_name
from lexitally.sources.tables import table_path
from lexitally.sources.totals import upsert_totals


#: Parquet files that a table stream reads per micro-batch: a restart repeats that much at most.
FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Table ``name`` under ``root`` as a streaming source of its Parquet files.

    The schema is taken from the table as it is now. The path is given as a
    one-file glob, so the table may be a single file or a folder of files.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    glob = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("basePath", root).option("maxFilesPerTrigger", max_files_per_trigger).parquet(glob)


def stream_folder_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files directly in ``folder`` as a stream of ``(file, line)`` rows.

    The same text-file rules as ``read_lines`` apply; each file is read once,
    in the micro-batch after it appears.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(plain_name(folder))
    path = decoded_path()
    direct = raw.where(F.regexp_replace(path, "/[^/]*$", "") == F.lit(path_of(folder)))
    return direct.select(path.alias("file"), F.make_valid_utf8("value").alias("line"))


def run_into_totals(
    stream: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start merging ``partial(micro_batch)`` counts into the totals ``table``.

    ``partial`` turns a micro-batch into ``(keys..., cnt)`` rows. With
    ``available_now`` the query processes what has arrived and stops;
    otherwise it runs with a ``processing_time`` trigger until stopped.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        upsert_totals(batch.sparkSession, table, partial(batch), f"{checkpoint} epoch-{epoch_id}", keys)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def kept_word_partial(
    text_col: str = "line", keys: Sequence[str] = (), letters: str = DEFAULT_LETTERS
) -> Callable[[DataFrame], DataFrame]:
    """Micro-batch transform to kept-word counts per ``keys`` and word."""

    def partial(batch: DataFrame) -> DataFrame:
        return tally_by(batch, text_col, list(keys), letters)

    return partial


def batch_write_partial(batch: DataFrame) -> DataFrame:
    """Micro-batch transform of stored count rows to sums per batch write and word.

    All rows are kept, null words and counts included, so that the latest
    write of every batch is still known when the totals are folded.
    """
    return batch.groupBy("batch_id", "written_at", "word").agg(F.sum("cnt").alias("cnt"))
