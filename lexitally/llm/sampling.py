"""Bounded samples of rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(rows: DataFrame, ids: DataFrame, size: int, id_col: str = "doc_id") -> DataFrame:
    """The rows of at most ``size`` of the ``ids``, chosen by a hash of the id; other columns of ``ids`` are added.

    Only the chosen ids are sent to the tasks, ``size`` of them at most.
    """
    chosen = ids.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(size)
    return rows.join(F.broadcast(chosen), id_col)
