"""Random texts: the Spark operators against a plain-Python statement of the rules."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lexitally.operators import kept_tokens, tally_by, tally_lines, tokenize

# Characters chosen to hit the rules: the five delimiters, other Unicode
# spaces, a byte-order mark, letters m-q and their neighbours in both cases,
# look-alikes (full-width M, Kelvin sign, dotted capital I), accents,
# punctuation and an emoji.
ALPHABET = list(" \t\n\r\f\v\u00a0\u2003\ufeff") + list("mnopqMNOPQlrLRaz.,'\"") + [
    "\uff2d", "\u212a", "\u0130", "\u00f1", "\u00d6", "\U0001f600", "7",
]

TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40) | st.none(), min_size=1, max_size=25)


def _tokens(text):
    return re.findall(r"[^ \t\n\r\f]+", text or "")


def _kept(text):
    return [t for t in _tokens(text) if t[0] in "mnopqMNOPQ"]


def _lines(text):
    if text is None:
        return []
    return re.split(r"\r\n|\r|\n", text)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_tokens_and_tallies_match_python(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert sorted(tuple(r) for r in tokenize(df, "text", ["id"]).collect()) == sorted(
        (i, t) for i, x in enumerate(texts) for t in _tokens(x)
    )
    assert sorted(tuple(r) for r in kept_tokens(df, "text", ["id"]).collect()) == sorted(
        (i, t) for i, x in enumerate(texts) for t in _kept(x)
    )
    expected_rows = Counter((i, t) for i, x in enumerate(texts) for t in _kept(x))
    assert {(r.id, r.word): r.cnt for r in tally_by(df, "text", ["id"]).collect()} == dict(expected_rows)
    expected_lines = Counter(
        (i, n, t) for i, x in enumerate(texts) for n, line in enumerate(_lines(x)) for t in _kept(line)
    )
    got_lines = {(r.id, r.line_no, r.word): r.cnt for r in tally_lines(df, "text", ["id"]).collect()}
    assert got_lines == dict(expected_lines)
    in_rows = {(r.id, r.line_no, r.word): r.cnt for r in tally_lines(df, "text", ["id"], keys_unique=True).collect()}
    assert in_rows == dict(expected_lines)


SETS = st.lists(
    st.text(alphabet=list("mnkiqzaMK ,\u00f1\n"), max_size=6) | st.none(), min_size=1, max_size=6
)


def _valid(letters):
    return letters is not None and re.fullmatch(r"[a-z]+", letters) is not None and len(set(letters)) == len(letters)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS, sets=SETS)
def test_letter_set_counts_match_python(spark, texts, sets):
    from lexitally.operators import check_letter_sets, counts_by_letter_set

    df = spark.createDataFrame([(t,) for t in texts], "text string")
    sets_df = spark.createDataFrame(list(enumerate(sets)), "set_id long, letters string")
    assert {r.set_id: r.valid for r in check_letter_sets(sets_df).collect()} == {
        i: _valid(s) for i, s in enumerate(sets)
    }
    counts = Counter(t for x in texts for t in _tokens(x))
    expected = {}
    for i, letters in enumerate(sets):
        if not _valid(letters):
            continue
        for word, cnt in counts.items():
            initial = word[0].lower()[0]
            if initial in letters:
                expected[(i, word)] = (letters.index(initial), cnt)
    got = {(r.set_id, r.word): (r.bucket, r.cnt) for r in counts_by_letter_set(df, "text", sets_df).collect()}
    assert got == expected
