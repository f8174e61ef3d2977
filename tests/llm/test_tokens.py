"""Token ids, token files and packing, held against the tokenizers library."""

import os
import random
import tracemalloc
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexitally.llm import bpe, packing, rans, token_files, tokenizing
from lexitally.llm.tokenizing import ChunkEncoder, read_spec

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
#: Made up to hold every kind of white space, case, mark and special token.
ATOMS = [" ", "  ", "\n", "\t", "\xa0", " ", "\x1c", "a", "The", "\xe9", "é", "İ", "Σ", "1"]
ATOMS += ["٣", "漢", "\U0001f600", "'s", "'", "<|endoftext|>", "<|", "!", "x" * 200]


def spec(name):
    return read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name))


def odd_texts(count):
    draw = random.Random(4)
    return ["".join(draw.choice(ATOMS) for _ in range(draw.randint(0, 25))) for _ in range(count)]


@pytest.fixture()
def docs(spark):
    rows = [(7, "The cat sat."), (3, None), (9, ""), (4, "mm " * 3000), (4, "mm " * 3000), (None, "no id"), (-2, "été")]
    return spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id bigint, text string, start string")


@pytest.mark.parametrize("name", FILES)
def test_ids_and_decoding_equal_the_library(name):
    library, chunks, codec = Tokenizer.from_str(spec(name)), ChunkEncoder(spec(name)), bpe.Codec(spec(name))
    for text in odd_texts(1500):
        ids = library.encode(text, add_special_tokens=False).ids
        expected = array("I", ids).tobytes()
        assert chunks.encode(text.encode()) == codec.encode(text.encode()) == expected
        assert codec.decode(expected).decode() == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", FILES)
def test_forgetting_chunks_changes_no_ids(name):
    library, chunks = Tokenizer.from_str(spec(name)), ChunkEncoder(spec(name), remembered_bytes=2000)
    for text in odd_texts(300):
        ids = library.encode(text, add_special_tokens=False).ids
        assert chunks.encode(text.encode()) == array("I", ids).tobytes()


@pytest.mark.parametrize("name", FILES)
def test_lines_of_words_equal_the_library(name):
    library, chunks = Tokenizer.from_str(spec(name)), ChunkEncoder(spec(name))
    words = ["The", "cat's", "(sat)", "été,", "\x00", "12.5", "''s", "漢字", "--", "x"]
    draw = random.Random(5)
    for _ in range(300):
        text = "\n".join(" ".join(draw.choices(words, k=draw.randint(1, 6))) for _ in range(draw.randint(1, 4)))
        assert chunks.encode(text.encode()) == array("I", library.encode(text, add_special_tokens=False).ids).tobytes()


def test_a_word_with_a_mark_behind_it_is_not_merged_again():
    merged = []
    encoder = ChunkEncoder(spec("byte_bpe_50k.json"), lambda piece: merged.append(piece) or [0], remembered_bytes=1 << 17)
    words = ["".join(random.Random(k).choices("abcdefgh", k=9)) for k in range(200)]
    for mark in ["", ".", ","]:
        for word in words:
            encoder.encode(f"x {word}{mark}".encode())
    assert all(merged.count(f"Ġ{word}") == 1 for word in words)


def test_text_without_spaces_stays_within_the_memory_allowed():
    letters = [chr(0x4E00 + k) for k in range(3000)]
    draw, encoder = random.Random(1), ChunkEncoder(spec(FILES[0]), remembered_bytes=1 << 17)
    tracemalloc.start()
    for _ in range(300):  # 30 sentences of up to 60 characters each
        encoder.encode(" ".join("".join(draw.choices(letters, k=draw.randint(5, 60))) for _ in range(30)).encode())
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 1 << 19


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 300_000])
def test_coded_blocks_decode_from_any_checkpoint(n):
    ids = np.minimum(np.random.default_rng(n).geometric(0.01, n), 49_000).astype("<u4")
    table = rans.FrequencyTable.of(ids)
    block = rans.Encoder(table).block(ids)
    decoder = rans.Decoder(table)
    assert (decoder.block(block) == ids).all()
    for k, mark in enumerate(block["checkpoints"]):
        some = decoder.from_checkpoint(block, k)
        assert (some == ids[mark["row"] * rans.LANES :][: len(some)]).all()
    if n:
        with pytest.raises(ValueError):
            decoder.block(block | {"crc32": block["crc32"] ^ 1})


def test_token_files_give_back_every_document_in_id_order(spark, scratch, docs):
    library = Tokenizer.from_str(spec(FILES[0]))
    token_files.write_token_files(docs, scratch + "/ids", spec(FILES[0]), end_id=1)
    digests = token_files.token_file_digests(spark, scratch + "/ids").orderBy("start").collect()
    whole = {r.start: r.ids for r in token_files.read_token_files(spark, scratch + "/ids").collect()}
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    start = 0
    assert len(digests) == len(rows)
    for found, row in zip(digests, rows):
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [1]
        checksum = zlib.crc32(array("I", ids).tobytes())
        assert tuple(found[c] for c in ("doc_id", "start", "n_tokens", "ids_crc32")) == (row.doc_id, start, len(ids), checksum)
        assert whole[start] == ids
        start += len(ids)
    token_files.write_token_files(docs.limit(0), scratch + "/none", spec(FILES[0]), end_id=1)
    assert token_files.token_file_digests(spark, scratch + "/none").count() == 0


def test_texts_survive_encoding_and_decoding(spark, docs):
    encoded = bpe.encode_texts(docs, spec(FILES[1]))
    back = sorted(r.text for r in bpe.decode_ids(encoded, spec(FILES[1])).collect())
    assert back == sorted(r.text or "" for r in docs.collect())


def test_packing_fills_sequences_without_gaps(docs):
    packed = packing.pack_documents(docs, spec(FILES[1]), end_id=0, capacity=64, with_ids=True).collect()
    by_sequence = {}
    for piece in sorted(packed, key=lambda p: p.offset):
        assert by_sequence.get(piece.sequence_id, 0) == piece.offset and len(piece.ids) == piece.length
        assert piece.length == 64 or piece.piece == 0
        by_sequence[piece.sequence_id] = piece.offset + piece.length
    assert max(by_sequence.values()) <= 64
    assert len({(p.doc_id, p.piece) for p in packed if p.piece == 0}) == docs.select("doc_id").distinct().count()
    assert packing.pack_documents(docs.where(F.lit(False)), spec(FILES[1]), end_id=0).count() == 0


def test_bins_are_nearly_full():
    draw, bins, used = random.Random(1), packing.OpenBins(2048), {}
    for _ in range(40_000):
        length = min(2048, int(draw.expovariate(1 / 600)) + 1)
        number, offset = bins.place(length)
        assert used.get(number, 0) == offset
        used[number] = offset + length
    assert max(used.values()) <= 2048
    assert len(used) <= 1.01 * sum(used.values()) / 2048


@pytest.mark.parametrize("name", FILES)
def test_texts_encoded_together_equal_the_library(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "TOGETHER_BYTES", 700)
    library, chunks = Tokenizer.from_str(spec(name)), ChunkEncoder(spec(name), remembered_bytes=20_000)
    texts = [None, "", "H\u0331 h\u0331 E\u0301", "The the THE the, " * 100, *odd_texts(1500), None]
    column = pa.array(["left out", *(text and text.encode() for text in texts)], pa.binary())[1:]
    expected = [array("I", library.encode(text or "", add_special_tokens=False).ids).tobytes() for text in texts]
    assert list(chunks.encode_all(column)) == expected
    assert list(chunks.encode_all(column[:0])) == []


def test_a_word_of_many_texts_is_looked_up_once():
    class Counted(tokenizing.Remembered):
        looked_up = 0

        def __getitem__(self, key):
            self.looked_up += 1
            return super().__getitem__(key)

    chunks = ChunkEncoder(spec("word_bpe_49k.json"))
    chunks._chunk_ids = Counted(chunks._encode_word)
    column = pa.array([b"the cat and the hat"] * 1000)
    assert len(set(chunks.encode_all(column))) == 1
    assert chunks._chunk_ids.looked_up == 4
