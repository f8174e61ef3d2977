"""The command line runs the job and the per-letter-set job; it runs in its own process."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq

from test_job_output import SAMPLE_INPUT, SAMPLE_OUTPUT, _bucket_bytes


def _run(*args):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([repo, os.environ.get("PYTHONPATH", "")]))
    return subprocess.run(
        [sys.executable, "-m", "lexitally", *args], env=env, capture_output=True, text=True, timeout=600
    )


def test_command_line_job_and_letter_sets(scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/helloWorld.txt", "w") as f:
        f.write(SAMPLE_INPUT)
    done = _run(f"{scratch}/in", f"{scratch}/out")
    assert done.returncode == 0, done.stderr[-2000:]
    assert _bucket_bytes(f"{scratch}/out") == SAMPLE_OUTPUT
    assert "bucket 0: 4 words" in done.stdout
    again = _run(f"{scratch}/in", f"{scratch}/out")
    assert again.returncode == 1 and "lexitally:" in again.stderr

    sets = pa.table({"set_id": pa.array([1, 2, 3], pa.int64()), "letters": ["mnopq", "qp", "mm"]})
    pq.write_table(sets, f"{scratch}/sets.parquet")
    by_set = _run(f"{scratch}/in", f"{scratch}/by-set", "--letter-sets", f"{scratch}/sets.parquet")
    assert by_set.returncode == 0, by_set.stderr[-2000:]
    assert _bucket_bytes(f"{scratch}/by-set/set_id=1") == SAMPLE_OUTPUT
    assert _bucket_bytes(f"{scratch}/by-set/set_id=2") == {0: SAMPLE_OUTPUT[4], 1: SAMPLE_OUTPUT[3]}
    assert not os.path.exists(f"{scratch}/by-set/set_id=3")
