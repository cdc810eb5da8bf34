"""From raw documents to training sequences.

Five stages, each working on all documents that the one before kept:

1. ``language``: drop documents without a recognisable language.
2. ``exact_copies``: keep one of all documents with the same text.
3. ``near_copies``: keep one document of each group of near copies.
4. ``mixture``: take each source as often as its weight asks for, in training order.
5. ``packing``: tokenize everything and cut it into sequences of 2048 tokens.

:func:`run` applies them to the stored documents. Each stage's result is written
to the shared folder, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noiselab.llm import exact_copies, jobs, language, mixing, packing, similar_documents, staging


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language the labelled ones don't tell: no letters, or equally like several languages."""
    dictionaries = language.fit(docs)
    return docs.where(language.identify(F.col("text"), dictionaries)["accepted"])


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest id."""
    return exact_copies.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents that share 80% of their five-word shingles, keep the one with the smallest id."""
    return similar_documents.drop_similar(docs, words=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut sources to their target weights and put documents in training order."""
    return mixing.take(docs, jobs.rotating_schedules(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document's pieces with their places in the training sequences."""
    return packing.pack(docs, jobs.tokenizer("word_bpe_49k.json"), jobs.PACKING_END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", keep_one_exact_copy),
    ("near_copies", keep_one_near_copy),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents stored in a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staging.written(stage(spark, docs, sf_dir), name)
    return docs
