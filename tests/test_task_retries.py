"""A failed task attempt is retried without changing counts or written files.

Runs in its own process, since it needs a Spark session that allows task
retries (``local[4,2]``) and the tests share one session without them.
"""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent(
    """
    import glob, os, sys, tempfile
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F
    from lexitally.operators import initial_counts
    from lexitally.sources import write_counts

    data, scratch = sys.argv[1], sys.argv[2]
    spark = (SparkSession.builder.master("local[4,2]")
             .config("spark.sql.shuffle.partitions", "4")
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")

    @F.udf("string")
    def fail_first_attempt(text):
        # Stands in for a lost executor: the first attempt of task 0 dies.
        ctx = TaskContext.get()
        if ctx.partitionId() == 0 and ctx.attemptNumber() == 0:
            open(f"{scratch}/failed-stage-{ctx.stageId()}", "w").close()
            raise RuntimeError("injected task failure")
        return text

    docs = spark.read.parquet(f"{data}/documents.parquet").select("text").repartition(4)
    clean = sorted(initial_counts(docs, "text").collect())
    flaky = docs.select(fail_first_attempt("text").alias("text"))
    assert sorted(initial_counts(flaky, "text").collect()) == clean
    write_counts(initial_counts(docs, "text"), f"{scratch}/clean")
    write_counts(initial_counts(flaky, "text"), f"{scratch}/flaky")

    def files(root):
        found = {}
        for path in sorted(glob.glob(f"{root}/**", recursive=True)):
            if os.path.isfile(path) and not os.path.basename(path).startswith((".", "_")):
                folder = os.path.relpath(os.path.dirname(path), root)
                found[folder] = found.get(folder, b"") + open(path, "rb").read()
        return found

    assert files(f"{scratch}/flaky") == files(f"{scratch}/clean")
    assert not glob.glob(f"{scratch}/flaky/_temporary*")
    assert len(glob.glob(f"{scratch}/failed-stage-*")) >= 2
    print("retried-ok")
    """
)


def test_failed_attempt_is_retried_with_equal_results(data_root, scratch):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([repo, os.environ.get("PYTHONPATH", "")]))
    run = subprocess.run(
        [sys.executable, "-c", SCRIPT, f"{data_root}/sf0.01", scratch],
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert run.returncode == 0, run.stderr[-3000:]
    assert "retried-ok" in run.stdout
