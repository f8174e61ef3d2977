"""Bottom-k fingerprints of word shingles, built from Spark's own functions only.

A text's fingerprint is the ``k`` smallest hashes of its distinct shingles (runs
of five words; a shorter text is one shingle). Fingerprints of parts merge into
the fingerprint of the whole, and estimate how many distinct shingles there
are, how alike two texts are, and how much of one is contained in another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.scratch import stored

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
HASH_BITS = 48
SALTS = 64

#: Words are separated by space, tab, LF, VT, FF and CR.
_SEPARATORS = "[\\x20\\x09-\\x0D]+"


def with_fingerprint(rows: DataFrame, text_col: str, name: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Add ``name``: the ascending array of the text's smallest shingle hashes.

    A null text, or one without words, gets an empty array. Equal texts get
    equal fingerprints. Existing columns are kept; ``name`` must be new.
    """
    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), _SEPARATORS), lambda w: w != "")
    # Each step is a projection of its own, so that no array is computed once per element.
    rows = rows.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    hashes = F.col(name)
    long = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (SHINGLE_WORDS - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *(hashes[i + k] for k in range(1, SHINGLE_WORDS))),
    )
    short = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
    rows = rows.withColumn(name, F.when(F.size(hashes) >= SHINGLE_WORDS, long).otherwise(short))
    cut = F.transform(F.col(name), lambda h: F.shiftrightunsigned(h, 64 - HASH_BITS))
    return rows.withColumn(name, F.slice(F.sort_array(F.array_distinct(cut)), 1, size))


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The fingerprint of both parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_fingerprints(rows: DataFrame, key: str, fingerprint: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One fingerprint per ``key`` from those of its parts: ``(key, fingerprint)``.

    A key's parts are first merged in ``SALTS`` random groups, so a key that
    holds most rows is not left to one task.
    """
    hashes = rows.select(F.col(key), F.explode(fingerprint).alias("hash"), (F.rand(7) * SALTS).cast("int").alias("salt"))
    smallest = hashes.distinct()
    for by in ([key, "salt"], [key]):
        ranked = smallest.select(*by, "hash").distinct()
        order = F.row_number().over(Window.partitionBy(*by).orderBy("hash"))
        smallest = ranked.withColumn("place", order).where(F.col("place") <= size).drop("place")
    return smallest.groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias(fingerprint))


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 if neither has any."""
    union = merged(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    estimate = (size - 1) * F.lit(2.0**HASH_BITS) / F.element_at(a, -1)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(estimate)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too (0 to 1; 1 if ``a`` has none)."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(fingerprint: Column) -> Column:
    """Hexadecimal form: 12 digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), HASH_BITS // 4, "0")), "")


def following_ids(rows: DataFrame, id_col: str) -> DataFrame:
    """Each unique id with the next larger one, the last with the first: ``(id_col, next_id)``.

    Ids are sorted in ranges; between ranges only their first ids are compared.
    Other columns of ``rows`` are kept. Null ids are left out.
    """
    ranges = rows.where(F.col(id_col).isNotNull()).repartitionByRange(id_col)
    placed = stored(ranges.withColumn("part", F.spark_partition_id()), "id-ranges")
    firsts = placed.groupBy("part").agg(F.min(id_col).alias("first"))
    in_order = Window.orderBy("part")
    lowest = F.min("first").over(Window.partitionBy())
    firsts = firsts.select("part", F.coalesce(F.lead("first").over(in_order), lowest).alias("after_part"))
    within = F.lead(id_col).over(Window.partitionBy("part").orderBy(id_col))
    followed = placed.withColumn("next_id", within).join(firsts, "part")
    return followed.withColumn("next_id", F.coalesce("next_id", "after_part")).drop("part", "after_part")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints react to an edit and to another text, for each document.

    The edited text has its last quarter replaced by as much of the start of
    the next document (by id; after the last comes the first). Returns
    ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next)``, one row for each document. A null text counts as
    empty. Null ids come first, documents that share an id are in the order of
    their texts' hashes, and equal ones count as one when the next is looked up.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Unlike a plain column, a struct with a null in it equals another one like it.
    texts = texts.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"), "text")
    needed = following_ids(texts.select("key", F.length("text").alias("n_chars")).distinct(), "key").select(
        F.col("key").alias("edited_key"), F.col("next_id").alias("key"), F.floor(F.col("n_chars") / 4).alias("n_cut")
    )
    lent = with_fingerprint(texts.join(needed, "key"), "text", "next_fingerprint").select(
        F.col("edited_key").alias("key"), "n_cut", F.expr("substring(text, 1, n_cut)").alias("head"), "next_fingerprint"
    )
    both = texts.join(lent.dropDuplicates(["key"]), "key").withColumn("n_chars", F.length("text").cast("bigint"))
    both = both.withColumn("edited", F.expr("concat(substring(text, 1, n_chars - n_cut), head)"))
    both = with_fingerprint(with_fingerprint(both, "text", "own"), "edited", "changed")
    return both.select(
        "key.doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next_fingerprint")).alias("near_next"),
    )
