"""The job's files, byte for byte, for a sample input and for every route."""

from __future__ import annotations

import glob
import os

import pytest

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lexitally import count_job, read_lines
from lexitally.plans.job import PRESUM_ROUTES, letter_set_job, merge_outputs

# A sample input: one line with digits, symbols, mixed case and repeats, and
# no final line end.
SAMPLE_INPUT = (
    "12, 2 %$ @#$$% sfd hello world .omg .#dlkjalsdk alkdjflaksfj jfdj sd www eeee "
    "mello never new oopen Never MIND me Peter peter question quell qq mmm never peter mmm oopen"
)

# Its expected output: one file per initial letter m, n, o, p, q, each line
# "word TAB count LF", sorted by the bytes of the word.
SAMPLE_OUTPUT = {
    0: b"MIND\t1\nme\t1\nmello\t1\nmmm\t2\n",
    1: b"Never\t1\nnever\t2\nnew\t1\n",
    2: b"oopen\t2\n",
    3: b"Peter\t1\npeter\t2\n",
    4: b"qq\t1\nquell\t1\nquestion\t1\n",
}


def _bucket_bytes(out: str) -> dict[int, bytes]:
    """Concatenate each bucket's files in name order."""
    result = {}
    for folder in sorted(glob.glob(os.path.join(out, "bucket=*"))):
        bucket = int(folder.rsplit("=", 1)[1])
        parts = sorted(p for p in os.listdir(folder) if not p.startswith((".", "_")))
        result[bucket] = b"".join(open(os.path.join(folder, p), "rb").read() for p in parts)
    return result


def _file_counts(out: str) -> dict[int, int]:
    return {
        int(f.rsplit("=", 1)[1]): len([p for p in os.listdir(f) if not p.startswith((".", "_"))])
        for f in glob.glob(os.path.join(out, "bucket=*"))
    }


@pytest.mark.parametrize("presum", PRESUM_ROUTES)
def test_sample_output_byte_for_byte(spark, scratch, presum):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/helloWorld.txt", "w") as f:
        f.write(SAMPLE_INPUT)
    rows = count_job(spark, f"{scratch}/in", f"{scratch}/out", presum=presum).collect()
    assert len(rows) == 13 and sum(r.cnt for r in rows) == 17
    assert _bucket_bytes(f"{scratch}/out") == SAMPLE_OUTPUT
    assert set(_file_counts(f"{scratch}/out").values()) == {1}
    assert os.path.exists(f"{scratch}/out/_SUCCESS")


def test_empty_bucket_has_no_folder(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w") as f:
        f.write("me qq me")
    count_job(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert _bucket_bytes(f"{scratch}/out") == {0: b"me\t2\n", 4: b"qq\t1\n"}


def test_ranged_files_concatenate_to_single_file_bytes(spark, scratch):
    os.makedirs(f"{scratch}/in")
    words = [f"{c}{i:04d}{s}" for c in "mnopqMQ" for i in range(300) for s in ("", "x", ".")]
    with open(f"{scratch}/in/a.txt", "w") as f:
        f.write(" ".join(words + words[::7]))
    count_job(spark, f"{scratch}/in", f"{scratch}/single").collect()
    count_job(spark, f"{scratch}/in", f"{scratch}/ranged", range_partitions=23).collect()
    assert max(_file_counts(f"{scratch}/ranged").values()) > 1
    assert _bucket_bytes(f"{scratch}/ranged") == _bucket_bytes(f"{scratch}/single")


def test_merged_outputs_equal_one_run(spark, scratch):
    for name in ("a", "b", "all"):
        os.makedirs(f"{scratch}/{name}")
    texts = {"a": "me Me no\nqq me", "b": "no no Peter\r\npeter oo"}
    for name, text in texts.items():
        for folder in (name, "all"):
            with open(f"{scratch}/{folder}/{name}.txt", "w") as f:
                f.write(text)
    count_job(spark, f"{scratch}/a", f"{scratch}/out-a").collect()
    count_job(spark, f"{scratch}/b", f"{scratch}/out-b").collect()
    count_job(spark, f"{scratch}/all", f"{scratch}/out-all").collect()
    merge_outputs(spark, [f"{scratch}/out-a", f"{scratch}/out-b"], f"{scratch}/out-merged").collect()
    assert _bucket_bytes(f"{scratch}/out-merged") == _bucket_bytes(f"{scratch}/out-all")


def _python_set_counts(text, sets):
    """Per-set counts by the rules, in plain Python: {set_id: {bucket: bytes}}."""
    tokens = [t for t in text.replace("\t", " ").replace("\r", " ").replace("\n", " ").replace("\f", " ").split(" ") if t]
    result = {}
    for set_id, letters in sets:
        if not letters or not letters.isascii() or not letters.isalpha() or not letters.islower():
            continue
        if len(set(letters)) != len(letters):
            continue
        counts = {}
        for t in tokens:
            initial = t[0].lower()[:1]
            if initial in letters:
                counts[t] = counts.get(t, 0) + 1
        files = {}
        for word in sorted(counts, key=lambda w: w.encode("utf-8")):
            bucket = letters.index(word[0].lower()[:1])
            files[bucket] = files.get(bucket, b"") + f"{word}\t{counts[word]}\n".encode("utf-8")
        if files:
            result[set_id] = files
    return result


@pytest.mark.parametrize("range_partitions", [None, 7])
def test_letter_set_job_writes_one_output_per_valid_set(spark, scratch, range_partitions):
    from lexitally.plans.job import letter_set_job

    os.makedirs(f"{scratch}/in")
    text = SAMPLE_INPUT + "\nKelvin \u212aelvin kk Ink ink \u0130nk \u00f1u"
    with open(f"{scratch}/in/a.txt", "w") as f:
        f.write(text)
    sets = [(1, "mnopq"), (2, "qk"), (3, "ki"), (4, "kk"), (5, "K"), (6, ""), (7, None), (8, "zy")]
    frame = spark.createDataFrame(sets, "set_id bigint, letters string")
    out = f"{scratch}/out"
    rows = letter_set_job(spark, f"{scratch}/in", out, frame, range_partitions=range_partitions).collect()
    expected = _python_set_counts(text, sets)
    written = {}
    for folder in sorted(glob.glob(os.path.join(out, "set_id=*"))):
        written[int(folder.rsplit("=", 1)[1])] = _bucket_bytes(folder)
    assert written == expected
    assert written[1] == SAMPLE_OUTPUT
    assert sum(r.cnt for r in rows) == sum(
        int(line.split(b"\t")[1]) for files in expected.values() for b in files.values() for line in b.splitlines()
    )
    if range_partitions is None:
        for folder in glob.glob(os.path.join(out, "set_id=*")):
            assert set(_file_counts(folder).values()) == {1}


def test_input_may_be_a_file_a_folder_or_a_glob(spark, scratch):
    folder = f"{scratch}/in"
    os.makedirs(f"{folder}/sub")
    os.makedirs(f"{folder}/k=v")
    texts = {"a b.txt": "ma", "b.txt": "mb", "_h.txt": "mh", "c.log": "mc", "sub/d.txt": "md", "k=v/e.txt": "me"}
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w") as file:
            file.write(text)
    cases = {"": "ma mb mc", "/": "ma mb mc", "/a b.txt": "ma", "/*.txt": "ma mb", "/s*": "md", "/*": "ma mb mc md me"}
    for path, words in cases.items():
        assert sorted(r.line for r in read_lines(spark, folder + path).collect()) == words.split(), path
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, f"{folder}/none*")


@pytest.mark.parametrize("text", ["", "apple zebra 12"])
def test_output_without_kept_words_reads_back_empty(spark, scratch, text):
    from lexitally.sources.files import read_written_lines

    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w") as file:
        file.write(text)
    counts = count_job(spark, f"{scratch}/in", f"{scratch}/out")
    assert counts.columns == ["bucket", "word", "cnt"] and counts.count() == 0
    assert read_written_lines(spark, f"{scratch}/out").count() == 0
    sets = spark.createDataFrame([(1, "ab")], "set_id bigint, letters string")
    by_set = letter_set_job(spark, f"{scratch}/in", f"{scratch}/sets", sets.where("letters = 'x'"))
    assert by_set.columns == ["set_id", "bucket", "word", "cnt"] and by_set.count() == 0


def test_days_are_exact_far_from_now(spark):
    from lexitally.plans.records import utc_day

    micros = spark.createDataFrame([(86_400_000_000 * d - 1,) for d in (0, 1, 200_000)], "m bigint")
    days = micros.select(utc_day(F.timestamp_micros("m")).cast("string").alias("d")).collect()
    assert [r.d for r in days] == ["1969-12-31", "1970-01-01", "2517-07-31"]
