"""From raw documents to packed training sequences, in stages that each keep a written table.

1. Documents of poor quality go.
2. Of each group of near duplicates one document stays.
3. Passages of 50 words and more that an earlier document has are cut.
4. Personal data is replaced by its kind.
5. What is left is tokenized and packed into sequences of 2048 tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm import near_duplicates, packing, personal_data, quality, repeats
from lexitally.llm.scratch import stored
from lexitally.llm.tokenizing import read_spec
from lexitally.sources.tables import table_path

#: Documents whose likelihood of good quality is lower are rejected.
LEAST_QUALITY = 0.3

#: What a worker remembers of words already encoded. Workers of the earlier stages still hold memory then.
TOKENIZER_MEMORY = 16 << 20


def _with_text(docs: DataFrame, text) -> DataFrame:
    """Replace the text, and the length that goes with it."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents of good quality, as learned from the labelled ones."""
    labels = spark.read.parquet(table_path(tables, "labels"))
    scored = quality.score_quality(docs, quality.train_quality_model(docs, labels), name="likelihood of good quality")
    return scored.where(F.col("likelihood of good quality") >= LEAST_QUALITY).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group whose shingles are at least 80 percent the same."""
    found = near_duplicates.near_duplicate_components(docs, percent=80)
    return docs.join(found.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut long passages that a document with a smaller id has too."""
    return _with_text(repeats.remove_repeats(docs), F.col("text")).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace e-mail, IP, card and phone numbers by marks such as ``<EMAIL>``."""
    tagger = personal_data.train_tagger(docs)
    found = personal_data.find_personal_data(docs, tagger, name="personal data", redacted="text")
    return _with_text(found, F.col("text")).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of at most 2048 tokens."""
    tokenizer = read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack_documents(docs, tokenizer, end_id=0, with_ids=True, remembered_bytes=TOKENIZER_MEMORY)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", one_of_each),
    ("repeated passages", new_passages),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written to the shared folder and read by the next."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
