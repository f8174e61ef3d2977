"""Corpus-preparation queries over the standard tables, each ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm import (
    bpe,
    clusters,
    fingerprints,
    near_duplicates,
    packing,
    page_text,
    personal_data,
    quality,
    quality_rules,
    repeats,
    token_files,
    top_vectors,
)
from lexitally.llm.tokenizing import read_spec
from lexitally.sources.tables import fresh_folder, table_path


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def _tokenizer(name: str) -> str:
    return read_spec(os.path.join(os.environ["TOKENIZER_DIR"], name))


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as compressed token files and list what reading them back gives."""
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, tables, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.token_file_digests(spark, path)


def document_round_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document to ids, decode them, and list checksums of both."""
    return bpe.round_trip_digests(_table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = top_vectors.scaled_vectors(_table(spark, tables, "embeddings"), scale=1024)
    return top_vectors.nearest_vectors(vectors, F.col("vec_id") % 100 == 0, k=10)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and with the next document."""
    return fingerprints.compare_with_edits(_table(spark, tables, "documents"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=0)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document has, and list what is kept."""
    kept = repeats.remove_repeats(_table(spark, tables, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose five-word shingles are at least 85 percent the same."""
    return near_duplicates.near_duplicate_components(_table(spark, tables, "documents"), percent=85)


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = page_text.extract_main_text(_table(spark, tables, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's quality by a model that never saw the labels of every fifth document."""
    docs, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.train_quality_model(docs, labels.where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    predicted = (F.col("score") >= 0.3).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Find e-mail, IP, card and phone numbers in every document."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train_tagger(docs))
    by_rule = F.filter("spans", lambda span: span["by_rule"])

    def count(kind: str) -> Column:
        return F.size(F.filter(by_rule, lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.sha2(listed(by_rule), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, personal_data.KINDS), base, listed(F.col("spans")).alias("spans"))


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Put all sound 64-component vectors into eight clusters, exactly, by ten rounds of averaging."""
    vectors = clusters.whole_vectors(_table(spark, tables, "embeddings"), scale=1024, dims=64)
    found = clusters.cluster_vectors(vectors, dims=64, k=8, rounds=10, seed=3)
    centroid = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid.alias("centroid_sha256"))


def document_rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document by quality rules that lose few good documents of any language."""
    docs, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality_rules.judge_documents(docs, labels)
    return judged.select("doc_id", *counts, quality_rules.fails_always().alias("base_failed"), "kept")
