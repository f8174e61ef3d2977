"""The ready-made corpus queries: every column they return, held against plain Python."""

import hashlib
import os
import re
import zlib
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lexitally.llm import queries

LONG = " ".join(f"word{k * k % 97}é" for k in range(900))
#: Made up for the test, personal data included.
TEXTS = {
    2: "Write to ann.lee@mail.example.org or call +44 20 7946 0958 today, please.",
    3: None,
    5: "",
    6: "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; host 10.0.0.7 and not 10.0.0.700. Ask bo@x.example",
    9: LONG,
    10: "A new start. " + LONG + " And\tan  end\n",
    11: "the same line\nthe same line\n#1 | 50% of the same line\n",
    14: "Émile said: 漢字 \U0001f600 don't!",
    15: "A new start. " + LONG + " And\tan  end\n",
}
RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with small tables."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in TEXTS.items()], "doc_id bigint, text string, lang string, source string")
    docs.withColumn("n_chars", F.length("text").cast("bigint")).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, 0) for i in TEXTS]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pages = [(1, "u", "<article><p>One caf&eacute;.</p><p>Two</p></article>"), (2, None, None)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_tables(spark, tables, tmp_path_factory):
    """The same tables without rows."""
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "pages"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def sha(value):
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ids_of(name, text):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library.no_truncation(), library.no_padding()
    return library.encode(text or "", add_special_tokens=False).ids, library


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).orderBy(columns[0], *columns[1:2]).collect()]


def test_token_files_list_what_the_library_encodes(spark, tables):
    expected, start = [], 0
    for k, text in TEXTS.items():
        ids = ids_of("word_bpe_49k.json", text)[0] + [1]
        expected.append((k, start, len(ids), zlib.crc32(array("I", ids).tobytes())))
        start += len(ids)
    found = queries.document_token_files(spark, tables)
    assert rows(found, "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_round_trips_give_checksums_of_ids_and_text(spark, tables):
    expected = []
    for k, text in TEXTS.items():
        ids, library = ids_of("word_bpe_49k.json", text)
        expected.append((k, len(ids), sha(array("I", ids).tobytes()), sha(library.decode(ids, skip_special_tokens=False))))
    found = queries.document_round_trips(spark, tables)
    assert rows(found, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_packed_pieces_hold_what_the_library_encodes(spark, tables):
    found = queries.packed_documents(spark, tables).orderBy("doc_id", "piece").collect()
    places = {}
    for k, text in TEXTS.items():
        ids, start = ids_of("byte_bpe_50k.json", text)[0] + [0], 0
        pieces = [r for r in found if r.doc_id == k]
        assert len(pieces) == -(-len(ids) // 2048)
        for number, r in enumerate(pieces):
            assert (r.piece, r.start) == (number, start)
            assert r.ids_crc32 == zlib.crc32(array("I", ids[start : start + r.length]).tobytes())
            places.setdefault(r.sequence_id, []).append((r.offset, r.length))
            start += r.length
        assert start == len(ids)
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 2048


def test_personal_data_is_counted_and_listed_by_kind(spark, tables):
    def holds(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    found = {r.doc_id: r for r in queries.document_personal_data(spark, tables).collect()}
    assert found.keys() == TEXTS.keys()
    for k, text in TEXTS.items():
        spans = {kind: [m.span() for m in re.finditer(rule, text or "") if holds(kind, m[0])] for kind, rule in RULES.items()}
        listed = [f"{kind}:{start}:{end}" for kind, places in spans.items() for start, end in places]
        assert [found[k][f"n_{kind}"] for kind in RULES] == [len(places) for places in spans.values()]
        assert found[k].base_sha256 == sha(",".join(listed))
        assert set(listed) <= set(found[k].spans.split(","))


def test_repeats_are_removed_and_the_rest_is_listed(spark, tables):
    seen, expected = set(), []
    for k, text in TEXTS.items():
        found = words(text)
        windows = [tuple(found[i : i + 50]) for i in range(len(found) - 49)]
        gone = {j for i, window in enumerate(windows) if window in seen for j in range(i, i + 50)}
        seen.update(windows)
        expected.append((k, len(found), len(gone), sha(" ".join(w for j, w in enumerate(found) if j not in gone))))
    assert rows(queries.documents_without_repeats(spark, tables), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_rule_verdicts_count_what_the_text_holds(spark, tables):
    expected = []
    for k, text in TEXTS.items():
        found, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        counts = (len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated))
        expected.append((k, *counts, failed))
    found = queries.document_rule_verdicts(spark, tables)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert rows(found, "doc_id", *columns) == expected
    assert found.where("base_failed and kept").isEmpty()


def test_quality_holds_out_every_fifth_document(spark, tables):
    found = queries.document_quality(spark, tables).collect()
    assert {r.doc_id: r.held_out for r in found} == {k: zlib.crc32(str(k).encode()) % 5 == 0 for k in TEXTS}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)


def test_page_texts_come_with_their_length(spark, tables):
    found = rows(queries.page_main_texts(spark, tables), "page_id", "url", "text", "n_chars")
    assert found == [(1, "u", "One café.\nTwo", 13), (2, None, "", 0)]


@pytest.mark.parametrize(
    "query",
    [
        queries.document_token_files,
        queries.document_personal_data,
        queries.document_round_trips,
        queries.document_fingerprints,
        queries.documents_without_repeats,
        queries.page_main_texts,
        queries.packed_documents,
        queries.near_duplicate_documents,
        queries.document_quality,
        queries.document_rule_verdicts,
        corpus_pipeline.run,
    ],
)
def test_tables_without_rows_give_results_without_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).count() == 0
