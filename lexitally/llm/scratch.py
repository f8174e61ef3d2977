"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lexitally.sources.tables import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table.

    Later steps read the files instead of repeating the work, also after an
    executor is lost. The folder stays for whoever cleans the shared folder,
    since results may be read lazily from it.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
