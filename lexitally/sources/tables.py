"""Loading the Parquet tables a query reads, and naming its working folders."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(
    spark: SparkSession,
    root: str,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read table ``name`` under ``root``, projecting ``columns`` at the scan."""
    df = spark.read.parquet(table_path(root, name))
    return df if columns is None else df.select(*columns)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide working folder: the session's ``spark.checkpoint.dir``.

    Every executor must be able to reach it, so it is the place for files a
    job writes and reads back and for streaming progress. Raises if the
    session names none.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the shared folder."""
    return f"{shared_folder(spark)}/lexitally/{name}-{uuid.uuid4().hex}"
