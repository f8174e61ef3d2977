"""Personal data in texts: rules for e-mail, IP, card and phone numbers, and a trained tagger for what they miss."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.sampling import sampled
from lexitally.llm.tagger import STEP, WINDOW, SpanTagger, classes_of, spans_of, with_neighbours

KINDS = ("email", "ip", "card", "phone")

#: Documents and windows that the tagger is trained on, at most.
TRAINING_TEXTS, TRAINING_WINDOWS = 4000, 8000

#: Every kind of span holds one of these characters.
TELLTALE = re.compile(r"[0-9@]")
#: Characters read on either side of a telltale one.
CONTEXT = 48
#: The tagger reads longer stretches in parts of this size, which overlap by more than a span is long.
PART, OVERLAP = 4096, 256
#: Characters that the tagger reads at once, each stretch counted as long as the longest.
TAGGED_AT_ONCE = 1 << 18

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_DIGITS = "0123456789"

SPANS = "array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>"


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)[::-1]
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches from left to right; each at-sign is looked at once, so odd texts take no longer."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
        free = domain.end() if start < at and domain else at + 1
        at = text.find("@", free)


def spans_by_rule(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` in code points, by kind and start; matches that fail a kind's check are dropped."""
    if not TELLTALE.search(text):
        return []
    found = [(0, *span) for span in _emails(text)]
    for kind, pattern, check in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if check(m[0])]
    return found


def _spans_by_form(text: str) -> list[tuple[int, int, int]]:
    """As by rule, but with every number as long as a card's: no tagger can learn the checksum, which is tested later."""
    cards = [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(_digits(m[0])) <= 19]
    return [span for span in spans_by_rule(text) if span[0] != 2] + cards


def _stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text within reach of a telltale character."""
    found: list[list[int]] = []
    for m in TELLTALE.finditer(text):
        start, end = max(0, m.start() - CONTEXT), min(len(text), m.end() + CONTEXT)
        if found and start <= found[-1][1]:
            found[-1][1] = end
        else:
            found.append([start, end])
    return [(start, end) for start, end in found]


def _checked(kind: int, text: str, start: int, end: int) -> tuple[int, int] | None:
    """The part of a tagged span, widened to whole numbers, that can be of its kind; None if there is none."""
    if kind == 0:
        return (start, end) if next(_emails(text[start:end]), None) == (0, end - start) else None
    while start > 0 and text[start] in _DIGITS and text[start - 1] in (_DIGITS + "+" if kind == 3 else _DIGITS):
        start -= 1
    while end < len(text) and text[end - 1] in _DIGITS and text[end] in _DIGITS:
        end += 1
    pattern, check = ((_IP, _is_ip), (_CARD, _is_card), (_PHONE, _is_phone))[kind - 1]
    found = pattern.search(text[start:end])
    return (start + found.start(), start + found.end()) if found and check(found[0]) else None


def _parts(text: str) -> Iterator[tuple[int, int, int, int]]:
    """``(start, end, first, last)``: the parts to tag, and where a span must start to count for this part."""
    for start, end in _stretches(text):
        for first in range(start, end, PART):
            last = min(end, first + PART)
            yield max(start, first - OVERLAP), min(end, last + OVERLAP), first, last


def _tagged(texts: list[str], tagger: SpanTagger) -> list[list[tuple[int, int, int]]]:
    """``(start, end, kind)`` of the spans that the tagger finds and whose form is that of their kind, by place."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    places = sorted(((k, *part) for k, text in enumerate(texts) for part in _parts(text)), key=lambda p: p[2] - p[1])
    while places:
        count = max(1, TAGGED_AT_ONCE // (places[-1][2] - places[-1][1]))
        some, places = places[-count:], places[:-count]
        tags = tagger.tag([classes_of(texts[k][start:end]) for k, start, end, *_ in some])
        for (k, offset, _, first, last), tagged in zip(some, tags):
            for kind, start, end in spans_of(tagged):
                if first <= start + offset < last and (span := _checked(kind, texts[k], start + offset, end + offset)):
                    found[k].append((*span, kind))
    return [sorted(spans) for spans in found]


def find_spans(texts: list[str], tagger: SpanTagger | None) -> list[list[tuple[int, int, int, bool]]]:
    """``(kind, start, end, by rule)`` of each text, by kind and start.

    The tagger adds spans that touch none found by rule and have the form of
    their kind; it never removes one.
    """
    found = [[(*span, True) for span in spans_by_rule(text)] for text in texts]
    for spans, tagged in zip(found, _tagged(texts, tagger) if tagger else []):
        by_start = sorted((start, end) for _, start, end, _ in spans)
        starts, reach = [start for start, _ in by_start], list(accumulate((end for _, end in by_start), max))
        free = 0
        for start, end, kind in tagged:
            before = bisect_left(starts, end)
            if start >= free and (not before or reach[before - 1] <= start):
                spans.append((kind, start, end, False))
                free = end
    return [sorted(spans) for spans in found]


def redact(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with every span replaced by its kind in angle brackets, such as ``<EMAIL>``.

    Of spans that overlap, only the part behind the earlier one is replaced.
    """
    parts, at = [], 0
    for start, end, kind in sorted((start, end, KINDS[kind]) for kind, start, end, _ in spans):
        if end > at:
            parts += [text[at:start], f"<{kind.upper()}>"]
            at = end
    return "".join([*parts, text[at:]])


def train_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SpanTagger | None:
    """Train on spans that the rules label in a bounded sample of documents; None if there is nothing to learn from."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = [], []
            for text in batch.column("text").to_pylist():
                tags = np.zeros(len(text), np.uint8)
                for kind, start, end in _spans_by_form(text):
                    tags[start:end] = 2 * kind + 2
                    tags[start] = 2 * kind + 1
                classes = classes_of(text)
                for start, end in _stretches(text):
                    for begin in range(start, end, STEP):
                        x.append(classes[begin : begin + WINDOW].tobytes().ljust(WINDOW, b"\0"))
                        y.append(tags[begin : begin + WINDOW].tobytes().ljust(WINDOW, b"\0"))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), pa.array(y, pa.binary())], ["x", "y"])

    texts = docs.select(id_col, F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
    rows = sampled(texts, texts.select(id_col), TRAINING_TEXTS, id_col).select("text")
    found = rows.mapInArrow(windows, "x binary, y binary").orderBy(F.xxhash64("x"), "x", "y").limit(TRAINING_WINDOWS)
    found = found.toPandas()
    x, y = (np.frombuffer(b"".join(found[c]), np.uint8).reshape(-1, WINDOW) for c in ("x", "y"))
    return SpanTagger(len(KINDS)).train(*with_neighbours(x, y, len(x))) if y.any() else None


def find_personal_data(
    docs: DataFrame, tagger: SpanTagger | None, text_col: str = "text", name: str = "spans", redacted: str | None = None
) -> DataFrame:
    """Add ``name``, the personal data in each text: kind, start, end (code points), and whether a rule found it.

    With ``redacted`` a column of that name, which may be ``text_col``, gets the text
    with each span replaced by its kind, such as ``<EMAIL>``. Rows and other
    columns stay as they are; columns called like the new ones are replaced. A null text has no
    spans and stays null.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())])
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            found = find_spans([text or "" for text in texts], tagger)
            rows = [[dict(zip(("kind", "start", "end", "by_rule"), (KINDS[s[0]], *s[1:]))) for s in spans] for spans in found]
            if redacted:
                hidden = pa.array([text and redact(text, spans) for text, spans in zip(texts, found)], pa.string())
                batch = batch.drop_columns([redacted]) if redacted == text_col else batch
                batch = batch.append_column(redacted, hidden)
            yield batch.append_column(name, pa.array(rows, pa.list_(kind)))

    docs = docs.drop(*{name, redacted or name} - {text_col})
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != redacted]
    result = ", ".join([*kept, *[f"`{redacted}` string"] * bool(redacted), f"`{name}` {SPANS}"])
    return docs.mapInArrow(find, result)
