"""Quality rules, runs of repeated words and centroid clusters, held against brute force."""

import hashlib
import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexitally.llm import quality_rules as rules
from lexitally.llm.clusters import cluster_vectors, whole_vectors
from lexitally.llm.periodic_runs import find_runs, lyndon_lengths, runs_of_texts

DRAW = random.Random(4)
ODD_TEXTS = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "    é", "a a a a a a a", "x\ny\n\nx\n x\nx"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def measures(text):
    words, seen, again, covered = words_of(text), set(), 0, set()
    windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    for k in range(len(words) - 2):
        if windows[tuple(words[k : k + 3])] > 1:
            covered |= {k, k + 1, k + 2}
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    for line in lines:
        again += line in seen
        seen.add(line)
    capitals = sum(c.isupper() for c in text or "")
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), len("".join(words)), symbols, capitals, len(lines), again, len(covered)


def test_text_measures(spark):
    texts = ODD_TEXTS + [" ".join(DRAW.choice(["to", "be,", "OR", "#no|t"]) for _ in range(n)) for n in (10, 60, 300)]
    texts.append("long words " * 100_000 + "end")
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, n_words string")
    found = {row[0]: tuple(row)[1:] for row in rules.measure_texts(docs.union(docs)).collect()}
    assert found == {k: measures(text) for k, text in enumerate(texts)}
    assert rules.measure_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.01, 0.2])
def test_binomial_chances_are_exact(spark, share):
    cases = [(lost, n) for n in (1, 15, 21, 400) for lost in (0, 1, 3, int(n * share)) if lost <= n * share]
    found = spark.createDataFrame(cases, "lost bigint, n bigint").select("lost", "n", rules.chance_of_at_most(F.col("lost"), F.col("n"), share))
    for lost, n, chance in found.collect():
        p = Fraction(share)
        exact = sum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(lost + 1))
        assert chance == pytest.approx(float(exact), rel=1e-8)


def test_rules_reject_only_where_labels_allow_it(spark):
    def text(kind, k):
        words = [f"{DRAW.choice('abcdefgh')}{DRAW.randrange(9999)}" for _ in range(60)]
        return " ".join(w.upper() if kind == "loud" else w for w in words)

    docs, labels = [], []
    for group, good, loud_good in (("many", 500, 0), ("few", 60, 0), ("loud", 500, 50), (None, 500, 0)):
        for k in range(good + 40):
            poor = k >= good
            docs.append((len(docs), group, text("loud" if poor or k < loud_good else "plain", k)))
            labels.append((len(docs) - 1, int(not poor)))
    docs += [(len(docs), "new", text("loud", 0)), (None, "many", None), (len(docs) + 1, "many", "too short")]
    schema = "doc_id bigint, lang string, text string"
    labels = spark.createDataFrame([*labels, labels[0], (None, 1), (5, None)], "doc_id bigint, quality int")
    judged = rules.judge_documents(spark.createDataFrame(docs, schema), labels).toPandas()
    known = labels.dropna().distinct().toPandas()
    kept = judged.merge(known, on="doc_id").groupby(["lang", "quality"], dropna=False).kept.mean()
    assert len(judged) == len(docs)
    assert kept["many", 1] == 1 and kept["many", 0] == 0
    assert kept["few", 0] == 1, "too few labels to reject anything"
    assert kept["loud", 1] > 0.95, "rejecting all capitals would lose a tenth of the good ones"
    assert not judged[judged.lang.isna() & (judged.n_capitals > 50)].kept.any()
    assert judged[judged.lang == "new"].kept.all() and not judged[judged.n_words < 50].kept.any()
    empty = rules.judge_documents(spark.createDataFrame([], schema), labels.limit(0))
    assert empty.count() == 0


def test_lyndon_lengths():
    for _ in range(300):
        values = [DRAW.randrange(3) for _ in range(DRAW.randint(0, 12))]
        values = [sorted(set(values)).index(v) for v in values]
        longest = []
        for i in range(len(values)):
            parts = [values[i:j] for j in range(i + 1, len(values) + 1)]
            longest.append(max(len(p) for p in parts if all(p < p[k:] for k in range(1, len(p)))))
        assert lyndon_lengths(values) == longest


def runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for k in range(len(words) - q + 1):
            if k == len(words) - q or words[k] != words[k + q]:
                if k + q - start >= max(6, 4 * q) and not any(s <= start and k + q <= s + n for s, n, p in found):
                    found.append((start, k + q - start, q))
                start = k + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive():
    words = []
    for _ in range(DRAW.randint(0, 6)):
        phrase = [DRAW.choice("abc") for _ in range(DRAW.randint(1, 6))]
        words += (phrase * 9)[: DRAW.randint(1, 40)]
    return " ".join(words)


def test_runs_of_words(spark):
    thue_morse = " ".join("ab"[bin(k).count("1") % 2] for k in range(5000))
    texts = [*ODD_TEXTS, thue_morse, "so on and " * 150_000, *(repetitive() for _ in range(300))]
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id bigint, text string, runs int")
    found = {row.doc_id: row for row in find_runs(docs).collect()}
    for k, text in enumerate(texts):
        words = words_of(text)
        expected = runs(words) if len(words) < 1000 else [(0, len(words), 3)] if text[0] == "s" else []
        again = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(run) for run in found[k].runs] == expected
        assert found[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in again)
    assert find_runs(docs.limit(0)).count() == 0 and runs_of_texts([]) == []


def test_clusters_equal_plain_rounds_of_averaging(spark):
    rows = [(k % 180, [DRAW.gauss(k % 5, 1) for _ in range(6)]) for k in range(200)]
    odd = [(1, None), (2, []), (3, [1.0] * 5), (4, [1.0] * 5 + [None]), (5, [math.nan] * 6), (6, [math.inf] + [0.0] * 5)]
    rows += [(None, [0.5] * 6), (None, [0.5] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = cluster_vectors(whole_vectors(vectors, 1024, 6), dims=6, k=4, rounds=5).toPandas()
    values = np.array([np.floor(1024 * np.array(v)) for _, v in rows], np.int64)
    drawn = sorted((hashlib.sha256(f"3:{k}".encode()).hexdigest(), tuple(v)) for (k, _), v in zip(rows, values) if k is not None)
    centroids = np.array([v for _, v in drawn[:4]])
    for turn in range(6):
        distances = ((values[:, None] - centroids) ** 2).sum(2)
        nearest = distances.argmin(1)
        if turn < 5:
            groups = [values[nearest == c] for c in range(4)]
            centroids = np.array([g.sum(0) // len(g) if len(g) else c for g, c in zip(groups, centroids)])
    expected = [(-1 if k is None else k, c, d) for (k, _), c, d in zip(rows, nearest, distances.min(1))]
    assert sorted(zip(found.vec_id.fillna(-1), found.cluster, found.distance)) == sorted(expected)
    assert set(found.inertia) == {distances.min(1).sum()}
    for c, some in found.groupby("cluster"):
        assert set(some.cluster_inertia) == {some.distance.sum()} and list(some.centroid.iloc[0]) == list(centroids[c])


def test_clusters_of_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0])], "vec_id bigint, embedding array<float>")
    whole = whole_vectors(vectors, 8, 2)
    assert [tuple(row)[1:3] for row in cluster_vectors(whole, dims=2, k=8, rounds=2).collect()] == [(0, 0)] * 2
    assert cluster_vectors(whole.limit(0), dims=2).count() == 0
    with pytest.raises(Exception, match="too large"):
        whole_vectors(vectors, 1 << 40, 2).collect()
