"""Tokenizing, filtering and reading rules on small inputs built here."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.errors import AnalysisException

from lexitally import count_job, read_lines
from lexitally.functions.text import check_letters
from lexitally.operators import (
    assign_bucket,
    count_words,
    filter_initial,
    initial_counts,
    kept_tokens,
    merge_counts,
    tokenize,
)


def _write(folder: str, name: str, content: bytes) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(content)


def _file_counts(spark, folder: str) -> dict[str, int]:
    lines = read_lines(spark, folder)
    return {r.word: r.cnt for r in initial_counts(lines, "line").collect()}


def _text_counts(spark, text: str) -> dict[str, int]:
    df = spark.createDataFrame([(text,)], "text string")
    return {r.word: r.cnt for r in initial_counts(df, "text").collect()}


CASES = [
    ("case and punctuation", 'me Me ME me, me. "me .omg m',
     {"ME": 1, "Me": 1, "m": 1, "me": 1, "me,": 1, "me.": 1}),
    ("delimiters", "ma\tmb\fmc  md\vme no\u00a0pe \u2003qa",
     {"ma": 1, "mb": 1, "mc": 1, "md\vme": 1, "no\u00a0pe": 1}),
    ("unicode initials", "\u00f1u \u00d6lig \uff2de m\u00fc mz m\uff5e m\U0001f600 \u212aelvin \u0130i",
     {"mz": 1, "m\u00fc": 1, "m\uff5e": 1, "m\U0001f600": 1}),
    ("no quoting", 'm"x m\\y m,z', {'m"x': 1, "m,z": 1, "m\\y": 1}),
    ("byte-order mark joins the first token", "\ufeffma mb", {"mb": 1}),
    ("nothing kept", "apple zebra 12", {}),
    ("empty", "", {}),
]


@pytest.mark.parametrize("name,text,expected", CASES, ids=[c[0] for c in CASES])
def test_text_counts(spark, name, text, expected):
    assert _text_counts(spark, text) == expected


def test_null_text_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,), ("mm",)], "text string")
    assert tokenize(df, "text").count() == 1
    assert kept_tokens(df, "text").count() == 1


def test_fused_filter_equals_tokenize_then_filter(spark):
    texts = [("x me,  Me\tna\fo p  q\r\nqq .m m.",), ("",), (None,), ("\ufeffmm nn",)]
    df = spark.createDataFrame(texts, "text string")
    composed = sorted(filter_initial(tokenize(df, "text")).collect())
    fused = sorted(kept_tokens(df, "text").collect())
    assert composed == fused


def test_bucket_of_words(spark):
    words = ["me", "Never", "oopen", "Peter", "qq", "apple", "\uff2de", "\u212aey", "Key", None]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r.word: r.bucket for r in assign_bucket(df).collect()}
    assert got == {"me": 0, "Never": 1, "oopen": 2, "Peter": 3, "qq": 4,
                   "apple": None, "\uff2de": None, "\u212aey": None, "Key": None, None: None}


def test_letters_parameter_orders_buckets(spark):
    df = spark.createDataFrame([("zeta apple Zoo bee",)], "text string")
    got = {(r.bucket, r.word, r.cnt) for r in initial_counts(df, "text", letters="zb").collect()}
    assert got == {(0, "zeta", 1), (0, "Zoo", 1), (1, "bee", 1)}


@pytest.mark.parametrize("letters", ["", "MN", "mm", "m n", "ñ", None])
def test_invalid_letters_rejected(letters):
    with pytest.raises(ValueError):
        check_letters(letters)


def test_line_endings(spark, scratch):
    _write(scratch, "a.txt", b"ma\r\nmb\rmc\n\nma")
    assert _file_counts(spark, scratch) == {"ma": 2, "mb": 1, "mc": 1}
    assert sorted(r.line for r in read_lines(spark, scratch).collect()) == ["", "ma", "ma", "mb", "mc"]


def test_byte_order_mark_dropped(spark, scratch):
    _write(scratch, "a.txt", b"\xef\xbb\xbfma mb\n")
    assert _file_counts(spark, scratch) == {"ma": 1, "mb": 1}


def test_invalid_utf8_replaced(spark, scratch):
    # Deliberately corrupted bytes, made up for this test.
    _write(scratch, "a.txt", b"m\xff m\xfe m\xe2\x82 n\xff\xfe")
    assert _file_counts(spark, scratch) == {"m\ufffd": 3, "n\ufffd\ufffd": 1}
    (line,) = read_lines(spark, scratch).collect()
    assert line.line == b"m\xff m\xfe m\xe2\x82 n\xff\xfe".decode("utf-8", "replace")


def test_empty_file_and_no_kept_words(spark, scratch):
    _write(scratch, "empty.txt", b"")
    _write(scratch, "other.txt", b"apple zebra 12")
    assert read_lines(spark, scratch).where("line != ''").count() == 1
    assert _file_counts(spark, scratch) == {}


def test_folder_rules(spark, scratch):
    _write(scratch, "a.txt", b"ma")
    _write(scratch, "b.txt.gz", gzip.compress(b"ma mz"))
    _write(scratch, "_h", b"mh")
    _write(scratch, ".h", b"mh")
    _write(scratch, "sub/c.txt", b"msub")
    _write(scratch, "k=v/d.txt", b"mkv")
    _write(scratch, "sp ace+plus%.txt", b"mspace")
    assert _file_counts(spark, scratch) == {"ma": 2, "mz": 1, "mspace": 1}
    files = {r.file for r in read_lines(spark, scratch, relative_to=scratch).collect()}
    assert files == {"a.txt", "b.txt.gz", "sp ace+plus%.txt"}


def test_missing_input_and_existing_output(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, os.path.join(scratch, "missing")).collect()
    _write(scratch, "in/a.txt", b"ma")
    os.makedirs(os.path.join(scratch, "out"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        count_job(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out"))


def test_wide_counts_do_not_wrap(spark):
    a = spark.createDataFrame([("m", 2147483647)], "word string, cnt bigint")
    b = spark.createDataFrame([("m", 1)], "word string, cnt int")
    assert merge_counts(a, b).collect()[0].cnt == 2147483648


def test_count_words_keeps_exact_tokens(spark):
    df = spark.createDataFrame([("Me me me, me",)], "text string")
    assert {r.word: r.cnt for r in count_words(tokenize(df, "text")).collect()} == {
        "Me": 1, "me": 2, "me,": 1,
    }


def test_letter_set_initials_agree_with_spark_lowering_over_all_code_points(spark):
    from pyspark.sql import functions as F

    from lexitally.functions.text import lowering_token_array, simple_lower_initial

    alphabet = "abcdefghijklmnopqrstuvwxyz"
    points = spark.range(0, 0x110000).where((F.col("id") < 0xD800) | (F.col("id") > 0xDFFF))
    chars = points.select("id", F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32").alias("ch"))
    marked = chars.select(
        "id",
        simple_lower_initial("ch").isin(list(alphabet)).alias("lowers"),
        (F.size(lowering_token_array("ch", alphabet)) == 1).alias("matched"),
    )
    assert marked.where("lowers != matched").count() == 0
    outside = sorted(r.id for r in marked.where("lowers and id >= 128").collect())
    assert outside == [0x130, 0x212A]
    assert marked.where("lowers").count() == 52 + 2
