"""Running totals over streams of files, restartable from a checkpoint."""

from lexitally.streaming.running import current_totals, run_running_totals
from lexitally.streaming.totals import run_into_totals, stream_folder_lines, stream_table

__all__ = [
    "current_totals",
    "run_into_totals",
    "run_running_totals",
    "stream_folder_lines",
    "stream_table",
]
