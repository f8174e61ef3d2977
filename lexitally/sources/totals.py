"""A stored totals table that deliveries of counts are added to, each of them once.

The table is a Parquet folder with one partition per delivery, ``delivery=<key>/``,
holding its ``(keys..., cnt)`` rows. The totals are the sum over all of them.

A delivery that is complete is not written again. One whose writing was cut
short is written once more beside what was left of it; since both hold the
same counts, each counts once. Deliveries written at the same time have
folders of their own and don't disturb each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.sources.files import plain_name


def read_deliveries(spark: SparkSession, table: str) -> DataFrame | None:
    """All stored rows, ``(keys..., cnt, delivery)``, or None for a table never added to."""
    try:
        return spark.read.parquet(plain_name(table))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_totals(spark: SparkSession, table: str) -> DataFrame | None:
    """The totals over all deliveries, ``(keys..., cnt)``, or None for a table never added to."""
    stored = read_deliveries(spark, table)
    if stored is None:
        return None
    keys = [c for c in stored.columns if c not in ("cnt", "delivery")]
    # Rows of a key meet once; both aggregations follow there.
    once = stored.repartition(*keys).groupBy("delivery", *keys).agg(F.max("cnt").alias("cnt"))
    return once.groupBy(*keys).agg(F.sum("cnt").alias("cnt"))


def _is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether Spark finished writing ``folder``."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return mark.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(mark)


def upsert_totals(
    spark: SparkSession,
    table: str,
    fresh: DataFrame,
    batch_key: str,
    keys: Sequence[str] = ("word",),
) -> DataFrame:
    """Add ``fresh`` ``(keys..., cnt)`` counts, one row per key, to the totals, once per ``batch_key``.

    Returns the new totals, or the unchanged ones when ``batch_key`` was
    added before.
    """
    folder = f"{table}/delivery=k{hashlib.sha256(batch_key.encode()).hexdigest()[:32]}"
    if not _is_complete(spark, folder):
        fresh.select(*keys, F.col("cnt").cast("bigint").alias("cnt")).write.mode("append").parquet(folder)
    return read_totals(spark, table)
