"""Repeats, near duplicates, fingerprints, components and vector search, held against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from lexitally.llm import components, fingerprints, near_duplicates
from lexitally.llm.components import connected_components
from lexitally.llm.near_duplicates import near_duplicate_components
from lexitally.llm.repeats import remove_repeats
from lexitally.llm.scratch import stored
from lexitally.llm.top_vectors import nearest_vectors, scaled_vectors

DRAW = random.Random(9)
WORDS = [f"w{k}é" for k in range(400)]


def passage(n):
    return [DRAW.choice(WORDS) for _ in range(n)]


def edited(words, count):
    words = list(words)
    for k in DRAW.sample(range(len(words)), count):
        words[k] = f"new{DRAW.random()}"
    return words


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def frame(spark, texts):
    """Documents with a clashing extra column, from texts in id order."""
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, n_words string")


def test_repeated_passages_are_cut_where_an_earlier_document_has_them(spark):
    common, tail = passage(70), passage(30)
    texts = [" ".join(passage(a) + common + tail[:b] + passage(c)) for a, b, c in [(0, 0, 9), (13, 30, 0), (40, 30, 5), (7, 0, 60)]]
    texts += [None, "", " \n", " ".join(common[:49]), " ".join(common[5:55]), "  ".join(passage(60)), " ".join(common * 2)]
    found = {r.doc_id: r for r in remove_repeats(frame(spark, texts)).collect()}
    first = {}
    for k, text in enumerate(texts):
        words = (text or "").split()
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), k)
    for k, text in enumerate(texts):
        words = (text or "").split()
        starts = [i for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < k]
        gone = {j for i in starts for j in range(i, i + 50)}
        assert (found[k].n_words, found[k].n_removed) == (len(words), len(gone))
        assert (found[k].text or "").split() == [w for j, w in enumerate(words) if j not in gone]
        assert gone or found[k].text == text
    assert remove_repeats(frame(spark, texts).limit(0)).count() == 0


def test_near_duplicates_form_exact_components(spark):
    base = passage(120)
    texts = [" ".join(edited(base, n)) for n in (1, 2, 3, 2, 1, 4, 0, 0, 6)] + [None, "", "Two words", "two WORDS", "two"]
    texts += [" ".join(passage(n)) for n in (80, 200, 5, 4)] + [" ".join(base).upper()]
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 85 * len(one | other):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicate_components(frame(spark, texts), percent=85).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(k, len(s), component[k], component[k] == k) for k, s in enumerate(sets)]
    assert near_duplicate_components(frame(spark, texts).limit(0)).count() == 0


def test_large_groups_lose_no_link_when_their_blocks_are_small(spark, monkeypatch):
    monkeypatch.setattr("lexitally.llm.near_duplicates.BLOCK_WEIGHT", 3 * near_duplicates.LEAST_WEIGHT)
    common = passage(150)
    families = [common[:110] + passage(40) for _ in range(3)] + [passage(90)]
    texts = [" ".join(edited(DRAW.choice(families), DRAW.randrange(5))) for _ in range(120)]
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    linked = [(a, b) for a, one in enumerate(sets) for b, other in enumerate(sets) if 100 * len(one & other) >= 80 * len(one | other)]
    for _ in texts:
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    found = near_duplicate_components(frame(spark, texts + texts[:5]), percent=80).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == component + component[:5]
    repeated = near_duplicate_components(frame(spark, texts[:9]).union(frame(spark, texts[:9])), percent=80)
    assert repeated.count() == 18 and repeated.distinct().count() == 9


def test_components_of_paths_stars_and_odd_links(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (None, 3), (200, 199), (199, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 130)} | {199: 199, 200: 199}
    assert found == expected


def test_components_write_no_round_that_changes_nothing_and_few_files(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(stored(df, name)) or written[-1])
    star = [(k, 0) for k in range(1, 50)]
    for links, rounds in ((star, 0), (star + [(7, 3)], 1)):
        written.clear()
        found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
        assert sorted(map(tuple, found.collect())) == [(k, 0) for k in range(50)]
        assert len(written) == 1 + rounds
    assert len(written[-1].inputFiles()) <= spark.sparkContext.defaultParallelism


def test_fingerprints_estimate_resemblance_and_merge(spark):
    base = passage(900)
    texts = [" ".join(base), " ".join(base[:450] + passage(450)), None, "", " ".join(base), "three short words"]
    rows = fingerprints.with_fingerprint(frame(spark, texts), "text", "sketch").cache()
    a, b = (rows.where(F.col("doc_id") == k).select(F.col("sketch").alias(name)) for k, name in ((0, "a"), (1, "b")))
    pair = a.join(b, F.lit(True)).select(
        fingerprints.resemblance(F.col("a"), F.col("b")).alias("near"),
        fingerprints.containment(F.col("a"), F.col("b")).alias("inside"),
        fingerprints.distinct_shingles(F.col("a")).alias("n"),
    ).first()
    one, other = shingles(texts[0]), shingles(texts[1])
    assert abs(pair.near - len(one & other) / len(one | other)) < 0.15
    assert abs(pair.inside - len(one & other) / len(one)) < 0.25
    assert abs(pair.n - len(one)) < 0.3 * len(one)
    sketches = [r.sketch for r in rows.orderBy("doc_id").collect()]
    assert sketches[0] == sketches[4] and sketches[2] == sketches[3] == [] and len(sketches[5]) == 1
    merged = fingerprints.merge_fingerprints(rows.withColumn("all", F.lit(1)), "all", "sketch").first().sketch
    assert merged == sorted(set(sum(sketches, [])))[: fingerprints.SKETCH_SIZE]


def test_edited_text_borrows_from_the_next_document(spark):
    found = fingerprints.compare_with_edits(frame(spark, ["abcdefgh", None, "xyz", "one two é"])).orderBy("doc_id").collect()
    edited_texts = ["abcdef", "", "xyz", "one twoab"]
    hashes = [r[0] for r in spark.createDataFrame([(t,) for t in edited_texts], "t string").select(F.sha2("t", 256)).collect()]
    assert [r.edited_sha256 for r in found] == hashes
    assert [r.n_chars for r in found] == [8, 0, 3, 9]


def test_nearest_vectors_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = [draw.normal(size=8).tolist() for _ in range(60)] + [[0.5] * 8] * 40
    vectors[3], vectors[5], vectors[6] = None, [1.0, None] + [0.0] * 6, [float("nan")] + [0.0] * 7
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    found = nearest_vectors(scaled_vectors(rows, 1024), F.col("vec_id") % 10 == 0, k=7)
    usable = {k: np.floor(1024 * np.array(v, np.float32).astype(float)) for k, v in enumerate(vectors) if k not in (3, 5, 6)}
    expected = []
    for q in range(0, 100, 10):
        best = sorted((-int(usable[q] @ v), k) for k, v in usable.items() if k != q)[:7]
        expected += [(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert [tuple(r) for r in found.orderBy("query_id", "rank").collect()] == expected
    assert nearest_vectors(scaled_vectors(rows.limit(0), 1024), F.lit(True)).count() == 0


def test_every_document_is_compared_once_whatever_its_id(spark):
    rows = [(None, "abcdefgh"), (None, "ijkl"), (3, "mnop"), (3, "mnop"), (3, "qrstuvwx"), (5, None), (5, None), (6, "yz")]
    found = fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in found) == sorted((i or 0, len(t or "")) for i, t in rows)


def test_nearest_vectors_with_null_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr("lexitally.llm.top_vectors.CANDIDATES_PER_BLOCK", 4)
    draw = np.random.default_rng(6)
    ids = [None, 1, 2, 3, 7, 4, None, 5, 7, 6, 8, 9, 7, 10]
    rows = [(i, [float(x) for x in draw.integers(-9, 9, 5)]) for i in ids]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").coalesce(1)
    found = nearest_vectors(scaled_vectors(table, scale=1), F.col("vec_id").isin(1, 7), k=5).collect()
    for query in (1, 7):
        scores = [(-int(np.dot(v, w)), j) for i, v in rows if i == query for j, w in rows if j not in (None, query)]
        expected = [(rank, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:5], 1)]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query) == expected


def test_nearest_vectors_meet_in_bounded_groups_without_a_broadcast(spark, monkeypatch):
    sizes = {"CANDIDATES_PER_BLOCK": 8, "QUERIES_PER_BLOCK": 2, "CANDIDATE_BLOCKS_PER_GROUP": 3, "QUERY_BLOCKS_PER_GROUP": 2, "LEAST_GROUPS": 2}
    for name, size in sizes.items():
        monkeypatch.setattr(f"lexitally.llm.top_vectors.{name}", size)
    vectors = np.random.default_rng(8).integers(-900, 900, (90, 4))
    rows = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = nearest_vectors(scaled_vectors(rows, scale=1), F.col("vec_id") % 9 == 0, k=4)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    expected = []
    for q in range(0, 90, 9):
        best = sorted((-int(vectors[q] @ v), k) for k, v in enumerate(vectors) if k != q)[:4]
        expected += [(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert [tuple(r) for r in found.orderBy("query_id", "rank").collect()] == expected
