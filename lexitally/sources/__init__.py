"""Reading inputs and writing outputs: text folders, count files, Parquet tables, totals."""

from lexitally.sources.files import (
    read_lines,
    read_written_counts,
    read_written_lines,
    read_written_set_counts,
    write_counts,
)
from lexitally.sources.tables import fresh_folder, load_table, shared_folder
from lexitally.sources.totals import read_totals, upsert_totals

__all__ = [
    "fresh_folder",
    "load_table",
    "read_lines",
    "read_totals",
    "read_written_counts",
    "read_written_lines",
    "read_written_set_counts",
    "shared_folder",
    "upsert_totals",
    "write_counts",
]
