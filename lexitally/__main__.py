"""Command line: run the filtered word-count job.

    python -m lexitally INPUT_FOLDER OUTPUT_FOLDER [--letters mnopq]
        [--presum task|line|file] [--range-partitions N]
    python -m lexitally INPUT_FOLDER OUTPUT_FOLDER --letter-sets SETS
        [--range-partitions N]

or, on a cluster, ``spark-submit --py-files lexitally.zip lexitally/__main__.py``
with the same arguments.

Reads the text files directly in INPUT_FOLDER and writes one sorted
``word TAB count`` file per initial letter under OUTPUT_FOLDER, which must
not exist yet. With ``--letter-sets``, SETS names a Parquet table of
``(set_id, letters)`` requests and every valid set gets its own output
``OUTPUT_FOLDER/set_id=S/``. Exits with status 0 on success and 1 on failure.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lexitally.functions.text import DEFAULT_LETTERS, check_letters
from lexitally.plans.job import PRESUM_ROUTES, count_job, letter_set_job
from lexitally.sources.files import read_bucket_lines


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lexitally", description=__doc__.split("\n\n")[0])
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    parser.add_argument("--letters", default=DEFAULT_LETTERS, type=check_letters)
    parser.add_argument("--presum", default="task", choices=PRESUM_ROUTES)
    parser.add_argument("--range-partitions", type=int, default=None)
    parser.add_argument("--letter-sets", default=None, metavar="SETS")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("lexitally-count").getOrCreate()
    try:
        if args.letter_sets is not None:
            sets = spark.read.parquet(args.letter_sets).select("set_id", "letters")
            letter_set_job(
                spark, args.input_folder, args.output_folder, sets, range_partitions=args.range_partitions
            )
            return 0
        count_job(
            spark,
            args.input_folder,
            args.output_folder,
            letters=args.letters,
            presum=args.presum,
            range_partitions=args.range_partitions,
        )
        buckets = read_bucket_lines(spark, args.output_folder).groupBy("bucket").count()
        for row in buckets.orderBy("bucket").collect():
            print(f"bucket {row['bucket']}: {row['count']} words")
    except Exception as err:
        print(f"lexitally: {err}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
