"""Column expressions for splitting text and classifying words.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation on the JVM and never
crosses into a Python worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate tokens: space, tab, line feed, carriage
# return and form feed (the default delimiter set of a Java StringTokenizer).
# Vertical tab, no-break space, U+FEFF and other Unicode spaces are ordinary
# token characters.
DELIMITERS = " \t\n\r\f"

# The initial letters counted by default, in bucket order: m is bucket 0,
# q is bucket 4.
DEFAULT_LETTERS = "mnopq"

# A token is a maximal run of non-delimiter characters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Line ends of text held in one value: CRLF, a lone CR or a lone LF.
LINE_END_PATTERN = r"\r\n|\r|\n"

_LETTERS_RE = re.compile(r"\A[a-z]+\Z")


def check_letters(letters: str) -> str:
    """Return ``letters`` if it is a usable letter set, else raise ``ValueError``.

    A letter set is a non-empty string of distinct lower-case ASCII letters;
    its order is the bucket order.
    """
    if not isinstance(letters, str) or not _LETTERS_RE.match(letters):
        raise ValueError(f"letters must be lower-case ASCII a-z, got {letters!r}")
    if len(set(letters)) != len(letters):
        raise ValueError(f"letters must not repeat a letter, got {letters!r}")
    return letters


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(text: Column | str) -> Column:
    """All tokens of ``text`` as an array, in order; null text gives null."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), F.lit(0))


def kept_token_pattern(letters: str = DEFAULT_LETTERS) -> str:
    """Regex matching exactly the tokens whose first character is in ``letters``.

    The filter is fused into the tokenizer: a match must start at the beginning
    of the text or right after a delimiter, and its first character must be
    one of the letters in either case. Tokens with other initials are never
    materialised as rows.
    """
    check_letters(letters)
    initials = letters + letters.upper()
    return rf"(?<![^ \t\n\r\f])[{initials}][^ \t\n\r\f]*"


def kept_token_array(text: Column | str, letters: str = DEFAULT_LETTERS) -> Column:
    """Tokens of ``text`` whose ASCII initial is in ``letters``, either case."""
    return F.regexp_extract_all(_col(text), F.lit(kept_token_pattern(letters)), F.lit(0))


# The only characters outside ASCII whose one-to-one lower case is an ASCII
# letter: U+0130 (capital I with dot above) lowers to i, U+212A (Kelvin
# sign) lowers to k.
NON_ASCII_LOWERING_TO_ASCII = {"i": "\u0130", "k": "\u212a"}


def lowering_token_pattern(letters: str) -> str:
    """Regex matching exactly the tokens whose initial lowers one-to-one into ``letters``.

    Like ``kept_token_pattern``, with the non-ASCII capitals that lower to one
    of the letters added to the initials, so that it keeps what
    ``simple_lower_initial`` maps into ``letters``.
    """
    check_letters(letters)
    extra = "".join(NON_ASCII_LOWERING_TO_ASCII.get(c, "") for c in letters)
    initials = letters + letters.upper() + extra
    return rf"(?<![^ \t\n\r\f])[{initials}][^ \t\n\r\f]*"


def lowering_token_array(text: Column | str, letters: str) -> Column:
    """Tokens of ``text`` whose one-to-one lower-cased initial is in ``letters``."""
    return F.regexp_extract_all(_col(text), F.lit(lowering_token_pattern(letters)), F.lit(0))


def line_array(text: Column | str) -> Column:
    """The lines of ``text``, split at CRLF, CR or LF. Null text gives null."""
    return F.split(_col(text), LINE_END_PATTERN)


def first_char(word: Column | str) -> Column:
    """First character (code point) of ``word``."""
    return F.substring(_col(word), 1, 1)


def has_initial(word: Column | str, letters: str = DEFAULT_LETTERS) -> Column:
    """True when the first character of ``word`` is an ASCII letter of ``letters``.

    Case is ignored for the test only. Non-ASCII look-alikes (full-width
    letters, the Kelvin sign, accented letters) do not match.
    """
    check_letters(letters)
    return first_char(word).isin(*(letters + letters.upper()))


def bucket_of(word: Column | str, letters: str = DEFAULT_LETTERS) -> Column:
    """0-based position of the word's ASCII initial in ``letters``, else null."""
    check_letters(letters)
    both = [F.lit(c) for c in letters + letters.upper()]
    pos = F.array_position(F.array(*both), first_char(word))
    n = len(letters)
    return F.when(pos > 0, ((pos - 1) % n).cast("int")).otherwise(F.lit(None).cast("int"))


def simple_lower_initial(word: Column | str) -> Column:
    """One-to-one Unicode lower case of the word's first character.

    ``lower`` applies full case mapping, under which U+0130 becomes two code
    points; keeping the first of them yields its simple mapping ``i``. The
    Kelvin sign U+212A lowers to ``k`` either way.
    """
    return F.substring(F.lower(first_char(word)), 1, 1)


def letters_valid(letters: Column | str) -> Column:
    """True when a letter-set string is non-null, non-empty, a-z only, no repeats."""
    c = _col(letters)
    only_az = c.rlike(r"\A[a-z]+\z")
    distinct = F.size(F.array_distinct(F.split(c, ""))) == F.length(c)
    return F.coalesce(only_az & distinct, F.lit(False))
