"""Token ids of whole texts, looked up chunk by chunk.

A pre-tokenizer never joins text across white space, so the ids of a text are
the ids of its white-space-bounded chunks in order. Every distinct chunk is
encoded once per Python worker; after that it is a dictionary lookup, several
times faster than encoding each text afresh.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: Unicode white space, as a regular-expression class body.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: A run without white space and the one space before it, or a white-space run
#: short of the character that starts the next chunk.
SPACED_CHUNK = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")

#: How byte-level tokenizers split text when their file names no pattern of its own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A pattern with this alternative keeps any run of letters in one piece.
LETTER_RUN = re.compile(r"\| ?\[?\\p\{L\}\]?\+\|")

#: Up to here, characters that show are in composed form already, whatever follows them (the Latin alphabets).
LAST_COMPOSED = "\u024f"

#: Byte-level files write bytes that don't print as the characters from U+0100 on, in byte order.
_PRINTED = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
CHARACTER_OF = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _PRINTED)}

#: Memory for the ids of chunks and pieces already seen that a worker uses before it forgets those
#: not asked for of late; at most twice as much is held.
REMEMBERED_BYTES = 128 << 20

#: Longer chunks and pieces, such as sentences written without spaces, seldom come again and are not remembered.
LONGEST_REMEMBERED = 100

#: Texts are encoded together up to this many bytes (a longer one alone).
TOGETHER_BYTES = 8 << 20

#: What an entry takes in a dictionary besides its key and the ids themselves.
ENTRY_BYTES = 97


def read_spec(path: str) -> str:
    """The tokenizer file's JSON, to be sent to the tasks (it has a fixed size of a few MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Remembered(dict):
    """Values by key, worked out when first asked for; those in use outlast ``turn_over``.

    ``bytes_held`` is what the entries since the last ``turn_over`` take, keys and values included.
    """

    def __init__(self, work_out: Callable):
        super().__init__()
        self._work_out = work_out
        self._older: dict = {}
        self.bytes_held = 0

    def __missing__(self, key):
        if len(key) > LONGEST_REMEMBERED:
            return self._work_out(key)
        value = self._older.get(key)
        if value is None:
            value = self._work_out(key)
        self[key] = value
        self.bytes_held += getsizeof(key) + len(value) + ENTRY_BYTES
        return value

    def turn_over(self) -> None:
        """Forget what was not asked for since the last time."""
        self._older = dict(self)
        self.clear()
        self.bytes_held = 0


def _key_of(chunk: str) -> str:
    """A word behind a space goes by the word alone, any other chunk by a space and itself."""
    return chunk[1:] if chunk[0] == " " and not chunk.isspace() else " " + chunk


def _spaced_chunks(text: str) -> list[str]:
    """Keys of a text's chunks in order; a line's first word may come with the line end before it."""
    if " ".join(text.split()) != text.replace("\n", " "):
        return [_key_of(chunk) for chunk in SPACED_CHUNK.findall(text)]
    words = text.replace("\n", " \n").split(" ")  # no other white space, and never two in a row
    words[0] = " " + words[0]
    return words


class ChunkEncoder:
    """Encodes texts given as UTF-8 bytes to little-endian unsigned 32-bit ids.

    Equal to ``Tokenizer.encode(text, add_special_tokens=False).ids`` for
    byte-level BPE files, with truncation and padding off. ``merge`` turns one
    pre-tokenized piece into ids (default: the library's model). Ids of
    chunks are remembered in about ``remembered_bytes``, at most twice that.
    """

    def __init__(self, spec: str, merge: Callable[[str], list[int]] | None = None, remembered_bytes: int = REMEMBERED_BYTES):
        described = json.loads(spec)
        # Few pieces need room: rare ones come back in their whole chunks.
        self._chunk_bytes, self._piece_bytes = remembered_bytes * 7 // 8, remembered_bytes // 8
        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokenize = self._tokenizer.model.tokenize
        self._merge = merge or (lambda piece: [token.id for token in tokenize(piece)])
        self._added = {token["content"].encode(): token["id"] for token in described.get("added_tokens", [])}
        split = described["pre_tokenizer"]
        self._keeps_spaces = split["type"] == "ByteLevel"
        self._lowers = described.get("normalizer") is not None
        pattern = BYTE_LEVEL_PATTERN if self._keeps_spaces else split["pretokenizers"][0]["pattern"]["Regex"]
        self._pattern = regex.compile(pattern)
        self._keeps_letters = LETTER_RUN.search(pattern) is not None
        self._chunk_ids = Remembered(self._encode_spaced if self._keeps_spaces else self._encode_word)
        self._piece_ids = Remembered(lambda piece: array("I", self._merge(piece.replace(" ", "Ġ"))).tobytes())

    def _chunks(self, text: bytes) -> list:
        return _spaced_chunks(text.decode()) if self._keeps_spaces else text.split()

    def _pieces(self, text: str) -> list[str]:
        """The text's pre-tokenized pieces, each byte written as one printable character."""
        if not text.isprintable() or not (text.isascii() or max(text) <= LAST_COMPOSED):
            normal = self._tokenizer.normalizer.normalize_str(text) if self._lowers else text
            return [piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        text = text.lower() if self._lowers else text  # most text takes this way
        word = text[1:] if self._keeps_spaces and text[0] == " " else text
        pieces = [text] if self._keeps_letters and word.isalpha() else self._pattern.findall(text)
        return pieces if text.isascii() else [p.encode().decode("latin-1").translate(CHARACTER_OF) for p in pieces]

    def _encode(self, text: str) -> bytes:
        pieces = self._pieces(text)
        return self._piece_ids[pieces[0]] if len(pieces) == 1 else b"".join(map(self._piece_ids.__getitem__, pieces))

    def _encode_word(self, chunk: bytes) -> bytes:
        """The ids of a chunk, for files whose pieces have no spaces; ASCII pieces are looked up as chunks too."""
        if chunk.isascii() and (text := chunk.decode()).isprintable():
            text = text.lower() if self._lowers else text
            if self._keeps_letters and text.isalpha():
                return array("I", self._merge(text)).tobytes()
            if len(pieces := self._pattern.findall(text)) > 1:
                return b"".join([self._chunk_ids[piece.encode()] for piece in pieces])
        return self._encode(chunk.decode())

    def _encode_spaced(self, key: str) -> bytes:
        """The ids of a chunk by its key (see ``_spaced_chunks``), for files whose pieces keep their space.

        In ASCII text such pieces are chunks too, so a word with a mark behind
        it takes the ids remembered for the word alone.
        """
        if key.isascii() and key.isalpha():
            return array("I", self._merge("Ġ" + key)).tobytes()
        if key[0] == "\n":
            return self._chunk_ids[" \n"] + self._chunk_ids[" " + key[1:]]
        chunk = key[1:] if key[0] == " " else " " + key
        if chunk.isascii() and chunk.isprintable() and len(pieces := self._pattern.findall(chunk)) > 1:
            return b"".join([self._chunk_ids[_key_of(piece)] for piece in pieces])
        return self._encode(chunk)

    def _encode_with_added(self, text: bytes) -> bytes:
        """A text that spells out an added token: the token stands for itself, between texts of their own."""
        pattern = b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        parts = re.split(b"(" + pattern + b")", text)
        return b"".join(
            array("I", [self._added[part]]).tobytes() if part in self._added else self._encode(part.decode())
            for part in parts
            if part
        )

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a text; a missing text (None) counts as empty."""
        if not text:
            return b""
        if b"<|" in text and any(token in text for token in self._added):
            return self._encode_with_added(text)
        ids = b"".join(map(self._chunk_ids.__getitem__, self._chunks(text)))
        self._forget()
        return ids

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of a binary column. A word that several texts have is looked up once for all of them."""
        if self._keeps_spaces:
            yield from (self.encode(text.as_py()) for text in texts)
            return
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + TOGETHER_BYTES, "right")))
            yield from self._encode_together(texts.slice(start, end - start))
            start = end

    def _encode_together(self, texts: pa.Array) -> Iterator[bytes]:
        texts = pc.fill_null(texts, b"").cast(pa.string())
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary
        if self._lowers:  # others are composed first, which depends on their case
            distinct = pc.if_else(pc.string_is_ascii(distinct), pc.ascii_lower(distinct), distinct)
        ids = list(map(self._chunk_ids.__getitem__, distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)))
        self._forget()
        ends = np.cumsum([0, *map(len, ids)]) // 4
        of_word = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        found = of_word.take(words.indices)
        places = found.offsets.to_numpy()[split.offsets.to_numpy() - split.offsets[0].as_py()]
        found = found.values.to_numpy()
        added = [pc.match_substring(texts, token.decode()).to_numpy(zero_copy_only=False) for token in self._added]
        added = np.any([np.zeros(len(texts), bool), *added], axis=0)
        for k, (first, last) in enumerate(zip(places[:-1].tolist(), places[1:].tolist())):
            yield self._encode_with_added(texts[k].as_py().encode()) if added[k] else found[first:last].tobytes()

    def _forget(self) -> None:
        """Keep what is remembered within its bounds."""
        if self._chunk_ids.bytes_held > self._chunk_bytes:
            self._chunk_ids.turn_over()
        if self._piece_ids.bytes_held > self._piece_bytes:
            self._piece_ids.turn_over()


@lru_cache(maxsize=2)
def encoder_for(spec: str, remembered_bytes: int = REMEMBERED_BYTES) -> ChunkEncoder:
    """The worker's encoder for this tokenizer, kept between tasks."""
    return ChunkEncoder(spec, remembered_bytes=remembered_bytes)


def groups_of(items, size: int) -> Iterator[list]:
    """Consecutive lists of at most ``size`` items."""
    items = iter(items)
    while some := list(islice(items, size)):
        yield some
